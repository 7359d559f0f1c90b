"""Consolidating result exports into one table, and appending new exports exactly once.

Each export is stored in its own partition folder of the consolidated table, and a
ledger records which exports are complete. Appending an export overwrites only its own
partition, and only then writes the ledger entry, so a job stopped at any point can be
rerun: the partition is rewritten whole and no export is ever added twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.values import row_digest
from tidewater.operators.clean import rename_columns
from tidewater.session import path_exists
from tidewater.sources.csv import CSV_OPTIONS, read_csv
from tidewater.sources.snapshots import write_next
from tidewater.sources.tables import EXPORT, FILE_UNIT, RAW_UNIT, RESULTS_SCHEMA, UNIT

LEDGER_SCHEMA = T.StructType([
    T.StructField(EXPORT, T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("appended_at", T.TimestampType()),
])


def read_exports(spark: SparkSession, paths: Sequence[str], schema: T.StructType,
                 fmt: str = "parquet", source_col: str = EXPORT) -> DataFrame:
    """Read several exports of one layout with a declared schema.

    CSV headers must name the schema's columns in order; reading another layout fails.
    When the schema has no ``source_col``, it is filled with the export's file name.
    """
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS).options(multiLine="true", enforceSchema="false")
    df = reader.load(list(paths))
    if source_col not in schema.fieldNames():
        df = df.withColumn(source_col, F.regexp_extract(F.col("_metadata.file_name"), r"^([^.]*)", 1))
    return df


def read_export_file(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one headed CSV export (a file or a folder of parts), matching columns by name.

    The header may list the columns of ``schema`` in any order. One that lacks a column,
    adds one or names one twice is refused with an error that names the file.
    """
    header = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path).columns
    if sorted(header) != sorted(schema.fieldNames()):
        lacks, adds = sorted(set(schema.fieldNames()) - set(header)), sorted(set(header) - set(schema.fieldNames()))
        raise ValueError(f"the header of {path} doesn't fit: it lacks {lacks} and adds {adds}")
    # Every further part's header is compared with the first one's while it is read.
    rows = read_csv(spark, path, T.StructType([schema[c] for c in header]), enforce_schema=False)
    return rows.select(*[f"`{c}`" for c in schema.fieldNames()])


def merge_export_files(spark: SparkSession, files: Mapping[str, str], folder: str) -> DataFrame:
    """Merge downloaded export files (name -> path) into one written results table.

    All headers are checked before any row is read. Rows are counted per file as they are
    read, and the counts are written beside the table with the number of merged rows; the
    merge fails if they differ.
    """
    fields = [T.StructField(FILE_UNIT, f.dataType) if f.name == RAW_UNIT else f for f in RESULTS_SCHEMA if f.name != EXPORT]
    merged, counts = None, {name: Observation() for name in files}
    for name, path in files.items():
        rows = read_export_file(spark, path, T.StructType(fields)).observe(counts[name], F.count(F.lit(1)).alias("rows"))
        rows = rename_columns(rows, {FILE_UNIT: UNIT}).withColumn(EXPORT, F.lit(name))
        merged = rows if merged is None else merged.unionByName(rows)
    if merged is None:
        raise ValueError("there is no export file to merge")
    table = write_next(spark, f"{folder}/results", merged)
    total = table.count()
    audit = [(name, seen.get["rows"], total) for name, seen in counts.items()]
    spark.createDataFrame(audit, f"{EXPORT} string, file_rows long, merged_rows long").write.mode("overwrite").json(f"{folder}/audit")
    if sum(rows for _, rows, _ in audit) != total:
        raise RuntimeError(f"the merged table has {total} rows, which is not the sum over its files; see {folder}/audit")
    return table


def consolidate(merged: DataFrame, source_col: str = EXPORT) -> tuple[DataFrame, DataFrame]:
    """The consolidated table (duplicates kept, unit column renamed) and its audit.

    ``merged`` is the stacked exports. The audit is one aggregation over whole rows:
    per export its row count, and overall the total and the number of distinct rows
    (all raw columns, NULL equal to NULL). It is reported, not enforced: a table with
    repeated rows is still consolidated whole.
    """
    digests = merged.select(source_col, row_digest(merged, merged.columns).alias("_row"))
    per_row = digests.groupBy(source_col, "_row").agg(F.count(F.lit(1)).alias("n"))
    per_export = per_row.groupBy(source_col).agg(F.sum("n").cast("long").alias("rows"))
    totals = per_row.agg(F.sum("n").cast("long").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
    audit = per_export.agg(
        F.sum("rows").cast("long").alias("export_rows_sum"),
        F.count(F.lit(1)).alias("exports"),
    ).crossJoin(totals)
    return rename_columns(merged, {RAW_UNIT: UNIT}), audit


def audit_report(audit: DataFrame, written: DataFrame) -> DataFrame:
    """The consolidation audit with the written table's row count and both verdicts."""
    written_rows = written.agg(F.count(F.lit(1)).alias("written_rows"))
    return audit.crossJoin(written_rows).select(
        "exports", "export_rows_sum", "total_rows", "written_rows", "distinct_rows",
        ((F.col("export_rows_sum") == F.col("written_rows")) & (F.col("total_rows") == F.col("written_rows")))
        .alias("counts_match"),
        (F.col("distinct_rows") == F.col("total_rows")).alias("no_duplicates"),
    )


def _ledger_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/_ledger"


def appended_exports(spark: SparkSession, table_path: str) -> DataFrame:
    """The ledger: one row per export already appended to the table at ``table_path``."""
    if path_exists(spark, _ledger_path(table_path)):
        return spark.read.schema(LEDGER_SCHEMA).json(_ledger_path(table_path))
    return spark.createDataFrame([], LEDGER_SCHEMA)


def append_export(spark: SparkSession, table_path: str, export: DataFrame, name: str,
                  source_col: str = EXPORT) -> bool:
    """Append the rows of export ``name`` to the consolidated table, at most once.

    Returns False if the ledger already lists the export. Otherwise the export's
    partition is (re)written whole with dynamic partition overwrite, then the ledger
    entry is written. Internal repeats of the export are kept.
    """
    done = appended_exports(spark, table_path).filter(F.col(source_col) == F.lit(name)).limit(1).count()
    if done:
        return False
    rows = rename_columns(export, {RAW_UNIT: UNIT}).withColumn(source_col, F.lit(name))
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(source_col).parquet(f"{table_path.rstrip('/')}/data")
    written = _stored(spark, table_path, source_col).filter(F.col(source_col) == F.lit(name)).count()
    entry = spark.createDataFrame([(name, written)], f"{source_col} string, rows long").withColumn(
        "appended_at", F.current_timestamp()
    )
    entry.coalesce(1).write.mode("append").json(_ledger_path(table_path))
    return True


def _stored(spark: SparkSession, table_path: str, source_col: str) -> DataFrame:
    """The stored exports; their names stay text even where all are digits."""
    path = f"{table_path.rstrip('/')}/data"
    found = spark.read.parquet(path).schema
    schema = T.StructType([T.StructField(source_col, T.StringType()) if f.name == source_col else f for f in found])
    return spark.read.schema(schema).parquet(path)


def read_consolidated(spark: SparkSession, table_path: str, columns: Sequence[str], source_col: str = EXPORT) -> DataFrame:
    """The consolidated table in its column order (the export column is the partition)."""
    return _stored(spark, table_path, source_col).select(*columns)
