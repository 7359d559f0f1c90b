"""Exact duplicates: group by a 128-bit content hash and compare the bytes in each group.

Equal texts are merged within each task before the shuffle, so a text that a third of all
rows share costs one row per task. After it only hashes and ids travel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import saved


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every document.

    Of equal texts the document with the smallest (or ``keep="largest"``) id stays, and
    ``keep_id`` names it. NULL texts count as empty and equal each other. Texts that share
    a hash but differ in a byte are never grouped. Rows that repeat an id and its text are
    one document: each counts in ``group_size``, and they stay or go together. Of equal
    texts without any id all stay; beside a copy with an id they go. Columns of ``docs``
    with the three names are replaced; an empty table gives an empty result.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    text = F.coalesce(F.col(text_column), F.lit(""))
    hashed = docs.withColumn("_hash", content_hash(text))
    rows = hashed.select(F.col(id_column).alias("_id"), text.alias("_body"), "_hash")

    # One row for each hash that several documents share; several texts there are a collision.
    shared = saved(
        _equal_texts(rows, keep)
        .groupBy("_hash")
        .agg(F.count(F.lit(1)).alias("texts"), F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .filter("group_size > 1"),
        "shared-hashes",
    )
    plain = shared.filter("texts = 1").drop("texts")
    collided = shared.filter("texts > 1").select("_hash")
    if collided.isEmpty():
        marked = hashed.join(plain, "_hash", "left")
    else:
        apart = _equal_texts(rows.join(collided, "_hash"), keep)
        marked = hashed.join(collided, "_hash", "left_anti").join(plain, "_hash", "left").unionByName(
            hashed.withColumn("_body", text).join(apart, ["_hash", "_body"]).drop("_body")
        )
    keep_id = F.coalesce("keep_id", id_column)
    return marked.select(
        *docs.columns,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col(id_column).eqNullSafe(keep_id).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """One document for each distinct text: that with the smallest (or largest) id.

    Texts are shuffled once, with the rest of their rows, whatever the number of copies.
    Rows without an id go when a copy has one; of rows that repeat an id, any one stays.
    NULL texts count as empty.
    """
    text, known = F.coalesce(F.col(text_column), F.lit("")), F.col(id_column).isNotNull()
    row = F.struct(*[c for c in docs.columns if c != text_column], F.col(text_column).isNull().alias("_null"))
    best = F.min_by(row, F.struct(~known, id_column)) if keep == "smallest" else F.max_by(row, F.struct(known, id_column))
    kept = docs.groupBy(F.md5(text).alias("_hash"), text.alias("_body")).agg(best.alias("_row"))
    body = F.when(~F.col("_row._null"), F.col("_body")).alias(text_column)
    return kept.select(*[body if c == text_column else F.col("_row")[c].alias(c) for c in docs.columns])


def _equal_texts(rows: DataFrame, keep: str) -> DataFrame:
    """One row per distinct text. Its bytes are part of the key, so a hash alone never groups."""
    choose = {"smallest": F.min, "largest": F.max}[keep]
    return rows.groupBy("_hash", "_body").agg(choose("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
