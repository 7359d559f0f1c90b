"""A table kept as numbered snapshots: each merge writes the next one, readers take the
latest complete one.

A table can be kept current with a folder to which files are added: each snapshot records the files it
was made from, so the next merge reads only new ones.

A snapshot counts only once its ``_SUCCESS`` marker exists, so a merge stopped halfway
leaves the previous snapshot current, and rerunning it writes the same next snapshot
again. Older snapshots stay in place for readers that still hold them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import path_exists


def _snapshot(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/snapshot={number:08d}"


def latest_snapshot(spark: SparkSession, root: str) -> int | None:
    """Number of the latest complete snapshot under ``root``, or None."""
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    numbers = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("snapshot=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            numbers.append(int(name.split("=", 1)[1]))
    return max(numbers) if numbers else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest complete snapshot, or None when the table has none yet."""
    number = latest_snapshot(spark, root)
    return None if number is None else spark.read.parquet(_snapshot(root, number))


def write_next(spark: SparkSession, root: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as the next snapshot, in a folder per ``partition_by`` value, and return it read back."""
    number = latest_snapshot(spark, root)
    path = _snapshot(root, 0 if number is None else number + 1)
    df.write.mode("overwrite").parquet(path, partitionBy=partition_by)
    return spark.read.parquet(path)


def keep_current(
    spark: SparkSession,
    root: str,
    files: Mapping[str, str],
    read: Callable[[Sequence[str]], DataFrame],
    build: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Bring the table at ``root`` up to date with the input ``files`` (path -> state) and return it.

    Files that weren't there before are read and merged into the latest snapshot; without any it is
    returned as it is. Where a file that it was made from has changed or gone, the table is
    built anew from all files, so it never keeps rows that its input no longer has.
    """
    number = latest_snapshot(spark, root)
    record = f"{root.rstrip('/')}/inputs={{:08d}}"
    known: dict[str, str] = {}
    if number is not None and path_exists(spark, record.format(number)):
        known = dict(spark.read.schema("file string, state string").json(record.format(number)).collect())
    current = None if number is None else read_current(spark, root)
    if current is not None and known == dict(files):
        return current
    if current is not None and known and known.items() <= files.items():
        table = merge(current, read([path for path in files if path not in known]))
    else:
        table = build(read(list(files)))
    # The record is of use only once the snapshot of its number is complete.
    listed = spark.createDataFrame(sorted(files.items()), "file string, state string")
    listed.write.mode("overwrite").json(record.format(0 if number is None else number + 1))
    return write_next(spark, root, table)
