"""Session helpers: the shared working folder jobs write their tables and reports to."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Bytes of input files whose rows one task may hold: some 400,000 results, which take about 150 MB.
TASK_BYTES = 8 * 2**20


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder named by ``spark.checkpoint.dir``, or else the one set in code.

    Spark adds a new random folder to either in each session; without it, a restarted
    session finds what the one before has written.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    directory = spark.sparkContext.getCheckpointDir()
    return re.sub(r"/[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}/?$", "", directory) if directory else None


def workspace(spark: SparkSession) -> str:
    """Return the shared folder for job outputs, the same one in every session.

    On a cluster the folder named by ``spark.checkpoint.dir`` must be set, since every
    executor and a restarted driver must see the same files. Only a local-mode session
    without one gets a fresh folder under the system temp directory.
    """
    directory = _configured_checkpoint_dir(spark)
    if directory:
        return directory.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
    return _configured_checkpoint_dir(spark).rstrip("/")


def input_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The data files at ``path`` (or below it), each with its size and modification time."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, str] = {}
    if fs.exists(hadoop_path):
        # A mounted path is listed where it leads to; the names given back are the caller's.
        root = fs.resolvePath(hadoop_path)
        files = fs.listFiles(root, True)
        while files.hasNext():
            status = files.next()
            below = status.getPath().toString()[len(root.toString()) :]
            if not any(part.startswith(("_", ".")) for part in below.split("/")):
                found[path.rstrip("/") + below] = f"{status.getLen()} {status.getModificationTime()}"
    return found


@contextmanager
def small_tasks(spark: SparkSession, files: Mapping[str, str]) -> Iterator[None]:
    """Tables written inside are made by tasks that each take a bounded part of the input ``files``.

    Spark's own parts grow with the input (to 128 MB), and so does the memory of tasks that group or
    sort their rows. Here their number grows instead. A session that asks for more tasks gets them.
    """
    count = sum(int(state.split()[0]) for state in files.values()) // TASK_BYTES + 1
    reading, shuffling = "spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions"
    before = {key: spark.conf.get(key, None) for key in (reading, shuffling)}
    try:
        spark.conf.set(reading, max(count, int(before[reading] or spark.sparkContext.defaultParallelism)))
        spark.conf.set(shuffling, max(count, int(spark.conf.get(shuffling))))
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def folder_key(path: str) -> str:
    """A short name for a folder, the same one whatever it holds."""
    return hashlib.sha1((path if "://" in path else os.path.abspath(path)).encode()).hexdigest()[:12]


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over one state of its inputs.

    Stable so that a rerun of a restartable job finds its own checkpoint, ledger and
    output again, in a new session too; keyed by the input files' names, sizes and times,
    so changed tables are never answered from old results.
    """
    key = hashlib.sha1()
    for path in inputs:
        files = sorted(f"{file[len(path.rstrip('/')) :]} {state}" for file, state in input_files(spark, path).items())
        key.update("\n".join([folder_key(path), *files, ""]).encode())
    return f"{workspace(spark)}/tidewater/{job}/{key.hexdigest()[:12]}"


def local_session(cores: int = 8, partitions: int = 8, app: str = "tidewater") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
