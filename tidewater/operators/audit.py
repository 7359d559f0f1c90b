"""Merging and auditing exports, duplicate handling and result versions.

Audits group on a digest of the whole row, so long comments aren't shuffled. Spark's
partial aggregation collapses repeated rows on the map side: even a group of copies
holding a large share of the table is shuffled as one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.values import row_digest
from tidewater.sources.tables import EXPORT, LOADED, RESULT_ID, VALUE


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows distinct over ``cols`` (all columns by default); NULL equals NULL."""
    return df.select(*(cols or df.columns)).distinct()


def row_counts(results: DataFrame, source_col: str = EXPORT) -> DataFrame:
    """How often each export delivered each distinct row: ``_row`` (its digest), the export and ``n``."""
    content = [c for c in results.columns if c != source_col]
    return results.groupBy(row_digest(results, content).alias("_row"), source_col).agg(F.count(F.lit(1)).alias("n"))


def add_row_counts(known: DataFrame, new: DataFrame, source_col: str = EXPORT) -> DataFrame:
    """``row_counts`` of all results, from those of the known ones and the newly delivered rows."""
    return known.unionByName(row_counts(new, source_col)).groupBy("_row", source_col).agg(F.sum("n").alias("n"))


def audit_exports(counts: DataFrame, source_col: str = EXPORT) -> DataFrame:
    """Per export: rows, distinct rows, exact repeats and rows also delivered by another export.

    ``counts`` comes from ``row_counts``. One more row with a NULL export stands for the whole table; there
    ``overlap_rows`` counts the distinct rows (ignoring the export) that two or more exports delivered.
    """
    # How many exports delivered each distinct content row.
    exports_per_row = counts.groupBy("_row").agg(
        F.count(F.lit(1)).alias("exports"),
        F.collect_list(F.struct(F.col(source_col).alias("export"), F.col("n").alias("n"))).alias("parts"),
    )
    parts = exports_per_row.select(
        "exports", F.explode("parts").alias("p")
    ).select(F.col("p.export").alias(source_col), F.col("p.n").alias("n"), "exports")
    by_export = parts.groupBy(source_col).agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("exports") >= 2, F.col("n")).otherwise(0)).cast("long").alias("overlap_rows"),
    )
    total = exports_per_row.agg(
        F.sum(F.aggregate("parts", F.lit(0).cast("long"), lambda acc, p: acc + p["n"])).cast("long").alias("rows"),
        F.sum("exports").cast("long").alias("distinct_rows"),
        F.count(F.when(F.col("exports") >= 2, True)).alias("overlap_rows"),
    ).select(F.lit(None).cast("string").alias(source_col), "*")
    return by_export.unionByName(total).select(
        source_col, "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "overlap_rows",
    )


def latest_versions(results: DataFrame, key: str = RESULT_ID, version: str = LOADED,
                    drop: Sequence[str] = (EXPORT,)) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are the same version; the remaining columns break the
    tie deterministically. Partial aggregation keeps one candidate per key per map task,
    so a key with very many versions does not pile up in one task.
    """
    cols = [c for c in results.columns if c not in (key, version, *drop)]
    best = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in cols]))
    out = results.groupBy(key).agg(best.alias("_v"))
    ordered = [c for c in results.columns if c not in drop]
    return out.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in ordered])


def merge_latest(current: DataFrame, updates: DataFrame, key: str = RESULT_ID,
                 version: str = LOADED) -> DataFrame:
    """Upsert ``updates`` into ``current`` by ``key``: a row replaces the stored one only
    if its ``version`` is greater, so a late older version never overwrites a newer one."""
    return latest_versions(current.unionByName(updates), key, version, drop=())


def revision_history(results: DataFrame, key: str = RESULT_ID, version: str = LOADED,
                     value: str = VALUE) -> DataFrame:
    """Results loaded in two or more versions: first and latest load times and values."""
    versions = results.groupBy(key, version).agg(F.min(value).alias("_value"))
    out = versions.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(version).alias("first_loaded"),
        F.max(version).alias("last_loaded"),
        F.min_by("_value", version).alias("first_value"),
        F.max_by("_value", version).alias("last_value"),
    ).filter(F.col("versions") >= 2)
    return out.withColumn("value_changed", ~F.col("first_value").eqNullSafe(F.col("last_value")))
