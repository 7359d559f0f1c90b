"""Structured Streaming versions of the ingestion jobs over arriving result files.

Result files land in a folder as they are loaded; the stream reads them in arrival
order, as many per micro-batch as ``BATCH_BYTES`` holds, since each batch costs seconds
however little it reads. Every job keeps its progress and state in a checkpoint folder,
so it can be stopped at any point and restarted without losing or repeating rows:

- the file sink's commit log makes appended output exactly-once;
- ``foreachBatch`` sinks overwrite their own ``batch_id`` partition, so a replayed
  batch replaces what a failed attempt may have left.

No watermark drops late rows: results loaded long after their sampling day still
count, at the price of state that keeps every key seen (RocksDB holds it on disk).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.values import row_digest
from tidewater.operators.audit import latest_versions, merge_latest
from tidewater.operators.clean import rename_columns
from tidewater.plans.samples import keep_plausible, unbounded_samples
from tidewater.session import input_files
from tidewater.sources.snapshots import keep_current
from tidewater.sources.tables import (DATE, EVENT, EXPORT, LOADED, NAME, RAW_UNIT, RESULT_ID, RESULTS_SCHEMA,
                                      SITE, UNIT)

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: How much of the waiting files one micro-batch takes, unless a number of files is given.
BATCH_BYTES = 512 << 20


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed), not on the JVM heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def results_stream(spark: SparkSession, landing: str, schema: T.StructType = RESULTS_SCHEMA,
                   files_per_batch: int | None = None) -> DataFrame:
    """The result files under ``landing`` as a stream, oldest file first."""
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}
    return spark.readStream.schema(schema).options(latestFirst="false", **limit).parquet(landing)


def _written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a stream has written at ``path``: an empty table if no row has arrived yet."""
    if not input_files(spark, path):
        return spark.createDataFrame([], schema)
    # The batch that wrote a row is known from its folder, and given back only if asked for.
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch_partition(path: str):
    """A foreachBatch writer that replaces the batch's own partition (idempotent on replay)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def consolidate_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Append each result unless an equal row (ignoring the export) was already written.

    The state keeps a 32-byte digest of every distinct row, not the row.
    Runs until the files present are processed, then returns the output table.
    """
    use_rocksdb_state(spark)
    rows = rename_columns(results_stream(spark, landing, files_per_batch=files_per_batch), {RAW_UNIT: UNIT})
    rows = rows.drop(EXPORT)
    deduped = rows.withColumn("_row", row_digest(rows, rows.columns)).dropDuplicates(["_row"]).drop("_row")
    query = (deduped.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", out)
             .trigger(availableNow=True).start())
    _run(query)
    return _written(spark, out, rows.schema)


def latest_versions_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Keep each result's latest loaded version; each batch upserts by ResultIdentifier.

    Each batch writes the latest version of the identifiers it holds. The current table is kept
    beside those, and a row replaces the stored one only if its load time is greater, so a late
    older version never overwrites a newer one. No state is held between batches.
    """
    rows = rename_columns(results_stream(spark, landing, files_per_batch=files_per_batch), {RAW_UNIT: UNIT}).drop(EXPORT)
    write = _write_batch_partition(out)
    query = (rows.writeStream.foreachBatch(lambda batch, batch_id: write(latest_versions(batch, drop=()), batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)

    def read(files: Sequence[str]) -> DataFrame:
        return spark.read.schema(rows.schema).parquet(*files) if files else spark.createDataFrame([], rows.schema)

    current = keep_current(spark, f"{out.rstrip('/')}-current", input_files(spark, out), read,
                           lambda log: latest_versions(log, drop=()), merge_latest)
    return current.select(*rows.columns)


def daily_site_counts_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Running counts per (sampling day, site): results received and distinct characteristics."""
    use_rocksdb_state(spark)
    rows = results_stream(spark, landing, files_per_batch=files_per_batch)
    keyed = rows.filter(F.col(DATE).isNotNull() & F.col(SITE).isNotNull())
    counts = keyed.groupBy(DATE, SITE).agg(
        F.count(F.lit(1)).alias("results"), F.collect_set(NAME).alias("_names")
    ).select(DATE, SITE, "results", F.size("_names").cast("long").alias("characteristics"))
    query = (counts.writeStream.outputMode("update").foreachBatch(_write_batch_partition(out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    return read_latest(spark, out, [DATE, SITE], counts.schema)


def clean_samples_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """The clean samples of all results received so far, corrected as late rows arrive.

    The state holds each sample's first value per measure with its place in the order, so a
    row counts alike whenever it comes. Each batch writes the samples it touched, those that
    fail the bounds too: the latest entry decides, so a sample can go and come back.
    """
    use_rocksdb_state(spark)
    samples = unbounded_samples(results_stream(spark, landing, files_per_batch=files_per_batch))
    query = (samples.writeStream.outputMode("update").foreachBatch(_write_batch_partition(out))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)
    return keep_plausible(read_latest(spark, out, [DATE, SITE], samples.schema)).withColumnRenamed("storm", EVENT)


def read_latest(spark: SparkSession, changes: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current table of a change log written per batch: the latest batch's row per key.

    It is kept beside the log, so each call reads only the batches written since the last one.
    """
    logged = T.StructType([*schema, T.StructField("batch_id", T.LongType())])
    rest = [c for c in logged.fieldNames() if c not in keys]

    def read(files: Sequence[str]) -> DataFrame:
        if not files:
            return spark.createDataFrame([], logged)
        return spark.read.schema(logged).option("basePath", changes).parquet(*files)

    def latest(log: DataFrame) -> DataFrame:
        rows = log.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("_v"))
        return rows.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in logged.fieldNames()])

    current = keep_current(spark, f"{changes.rstrip('/')}-current", input_files(spark, changes), read, latest,
                           lambda known, new: latest(known.unionByName(new)))
    return current.drop("batch_id")


def quarantine_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, reason,
                      files_per_batch: int | None = None) -> DataFrame:
    """Tag each arriving result with ``reason`` (a Column, NULL when accepted) and route it.

    Accepted rows go to ``out/accepted``, the others with their reason to
    ``out/quarantine``; both are written per batch, so a replay cannot double them.
    """
    rows = results_stream(spark, landing, files_per_batch=files_per_batch).withColumn("reason", reason)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
            f"{out}/accepted/batch_id={batch_id}")
        batch.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    query = (rows.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)
    return read_routed(spark, out)


def read_routed(spark: SparkSession, out: str) -> DataFrame:
    """Accepted and quarantined rows together: ResultIdentifier, LastUpdated, export_file, reason."""
    fields = [RESULTS_SCHEMA[c] for c in (RESULT_ID, LOADED, EXPORT)]
    accepted = _written(spark, f"{out}/accepted", T.StructType(fields)).withColumn("reason", F.lit(None).cast("string"))
    return accepted.unionByName(_written(spark, f"{out}/quarantine", T.StructType([*fields, T.StructField("reason", T.StringType())])))
