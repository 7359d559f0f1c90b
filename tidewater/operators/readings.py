"""Readings of the measures compared within and between sites.

A reading is a row with ``measure`` and ``value`` besides its result, date and site.

Medians are exact and discrete: the smallest value that at least half of the values don't
exceed. They are read off sorted counts, so a site with most of the readings is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.geo import nearest_places
from tidewater.operators.joins import with_known_size
from tidewater.operators.profile import exact_quantiles, sorted_counts
from tidewater.sources.tables import DATE, RESULT_ID, SITE

#: Makes the median distance from the median comparable with a standard deviation.
NORMAL_SPREAD = 1.4826


def medians(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Per group the median of ``value`` as ``out``, and the number of values as ``n``."""
    counts = sorted_counts(df.select(*by, value), by, value)
    return exact_quantiles(counts, by, value, {out: 0.5}, size="n")


def unusual_readings(readings: DataFrame, least: int = 10, limit: float = 3.0) -> DataFrame:
    """Readings further than ``limit`` robust deviations from the median of their site and measure.

    Sites with fewer than ``least`` values of a measure aren't judged. Where over half of the
    values are the same, every other one is listed, without a score.
    """
    by = [SITE, "measure"]
    usual = with_known_size(medians(readings, by, "value", "site_median").filter(F.col("n") >= least).drop("n"))
    apart = with_known_size(readings.join(usual, by).withColumn("_apart", F.abs(F.col("value") - F.col("site_median"))))
    spread = with_known_size(medians(apart, by, "_apart", "_spread").drop("n"))
    score = F.when(F.col("_spread") > 0, (F.col("value") - F.col("site_median")) / (NORMAL_SPREAD * F.col("_spread")))
    scored = apart.join(spread, by).withColumn("score", score)
    listed = scored.filter((F.abs("score") > limit) | (F.col("score").isNull() & (F.col("_apart") > 0)))
    return listed.select(RESULT_ID, DATE, SITE, "measure", "value", "site_median", "score")


def site_trends(readings: DataFrame) -> DataFrame:
    """Per site and measure whether values rise or fall over the years (seasonal Kendall test).

    Monthly medians are compared between years for the same calendar month only, so
    seasons don't look like trends. ``slope`` is the median yearly change, and ``z`` how far the
    ``score`` (rising minus falling pairs) is from chance.
    """
    by = [SITE, "measure"]
    dated = readings.select(*by, F.year(DATE).alias("year"), F.month(DATE).alias("month"), "value")
    monthly = with_known_size(medians(dated, [*by, "year", "month"], "value", "x").drop("n"))
    later = monthly.select(*by, "month", F.col("year").alias("later"), F.col("x").alias("y"))
    pairs = monthly.join(later, [*by, "month"]).filter("later > year").withColumn("change", F.col("y") - F.col("x"))
    found = pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.signum("change")).cast("long").alias("score"),
        F.round(F.median(F.col("change") / (F.col("later") - F.col("year"))), 6).alias("slope"),
    )
    years = monthly.groupBy(*by, "month").agg(F.count(F.lit(1)).alias("n"))
    variance = years.groupBy(*by).agg(F.sum(F.expr("n * (n - 1) * (2 * n + 5) / 18")).alias("_variance"))
    z = F.when(F.col("score") == 0, 0.0).otherwise((F.col("score") - F.signum("score")) / F.sqrt("_variance"))
    return found.join(variance, by).select(*by, "pairs", "score", "slope", z.alias("z"))


def neighbour_contrast(readings: DataFrame, locations: DataFrame, measure: str = "pH", neighbours: int = 5) -> DataFrame:
    """Each located site's median pH against that of its nearest sites.

    A large difference hints at wrong coordinates, a faulty probe or unusual water.
    """
    usual = medians(readings.filter(F.col("measure") == measure), [SITE], "value", "site_pH").drop("n")
    sites = with_known_size(usual.join(locations, SITE))
    near = nearest_places(sites.select(SITE, "lon", "lat"), SITE, neighbours)
    others = sites.select(F.col(SITE).alias("neighbour"), F.col("site_pH").alias("_pH"))
    values = F.array_sort(F.collect_list("_pH"))
    around = near.join(others, "neighbour").groupBy(SITE).agg(
        F.count(F.lit(1)).cast("int").alias("neighbours"), F.max("km").alias("farthest_km"),
        F.get(values, F.floor((F.count(F.lit(1)) - 1) / 2).cast("int")).alias("neighbour_pH"),
    )
    joined = sites.join(around, SITE, "left").fillna(0, ["neighbours"])
    return joined.select(SITE, "site_pH", "neighbours", "farthest_km", "neighbour_pH",
                         (F.col("site_pH") - F.col("neighbour_pH")).alias("difference"))
