"""Connected components of a large undirected graph, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it reaches: ``node``, ``component``.

    ``links`` has long columns ``a`` and ``b``. Each step links a node's larger neighbours,
    then its smaller ones, to the smallest of them, until every component is a star. The
    number of steps grows with the logarithm of the graph's size. Self-links and repeated
    links are allowed; nodes without a link to another are not returned.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = saved(links, "links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # Here a is the larger end of every link, so its neighbours are the smaller ones.
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (
            links.join(least, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .filter("a <> b")
            .distinct()
        )
        links = saved(links, "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
