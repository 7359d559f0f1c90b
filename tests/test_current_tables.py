"""Tables that are kept current as files arrive, and jobs without any results. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater import session
from tidewater.plans import jobs
from tidewater.plans.samples import quarantine_reason
from tidewater.sources.snapshots import latest_snapshot
from tidewater.sources.tables import RESULTS_SCHEMA
from tidewater.streaming import results_stream as S


def results(spark, versions):
    """One result row per (id, value, day on which it was loaded)."""
    rows = [(i, "org", "p", dt.date(2023, 1, 1), f"S{i}", "pH", value, "std units", "Storm", None, dt.datetime(2023, 2, day), "a")
            for i, value, day in versions]
    return spark.createDataFrame(rows, RESULTS_SCHEMA).coalesce(1)


def values(df):
    return {r["ResultIdentifier"]: r["ResultMeasureValue"] for r in df.collect()}


def test_added_files_are_merged_and_replaced_ones_forgotten(spark, tmp_path):
    path, table = f"{tmp_path}/wq_results.parquet", f"{tmp_path}/current"
    results(spark, [(1, "7.0", 5), (2, "6.0", 5)]).write.parquet(path)
    assert values(jobs.latest_result_versions(spark, str(tmp_path), table)) == {1: "7.0", 2: "6.0"}
    assert values(jobs.latest_result_versions(spark, str(tmp_path), table)) == {1: "7.0", 2: "6.0"}
    assert latest_snapshot(spark, table) == 0
    results(spark, [(1, "7.1", 9), (2, "5.0", 1), (3, "8.0", 2)]).write.mode("append").parquet(path)
    merged = jobs.latest_result_versions(spark, str(tmp_path), table)
    assert values(merged) == {1: "7.1", 2: "6.0", 3: "8.0"} and latest_snapshot(spark, table) == 1
    results(spark, [(4, "7.7", 1)]).write.mode("overwrite").parquet(path)
    assert values(jobs.latest_result_versions(spark, str(tmp_path), table)) == {4: "7.7"}
    # What an earlier run returned stays readable.
    assert values(merged) == {1: "7.1", 2: "6.0", 3: "8.0"}


def test_a_change_log_is_read_from_where_it_was_left(spark, tmp_path):
    log = f"{tmp_path}/log"
    spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string").write.parquet(f"{log}/batch_id=0")
    schema = spark.read.parquet(f"{log}/batch_id=0").schema
    assert sorted(map(tuple, S.read_latest(spark, log, ["k"], schema).collect())) == [(1, "a"), (2, "b")]
    spark.createDataFrame([(2, "c")], "k int, v string").write.parquet(f"{log}/batch_id=1")
    assert sorted(map(tuple, S.read_latest(spark, log, ["k"], schema).collect())) == [(1, "a"), (2, "c")]
    # A batch that is written again after a stop replaces what it had written.
    spark.createDataFrame([(3, "d")], "k int, v string").write.mode("overwrite").parquet(f"{log}/batch_id=1")
    assert sorted(map(tuple, S.read_latest(spark, log, ["k"], schema).collect())) == [(1, "a"), (2, "b"), (3, "d")]


STREAMS = [
    S.consolidate_stream, S.latest_versions_stream, S.daily_site_counts_stream, S.clean_samples_stream,
    lambda *args: S.quarantine_stream(*args, quarantine_reason()),
]


@pytest.mark.parametrize("stream", range(len(STREAMS)))
def test_streams_without_results_give_empty_tables(spark, tmp_path, stream):
    landing = f"{tmp_path}/landing"
    results(spark, []).write.parquet(landing)
    found = STREAMS[stream](spark, landing, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert found.count() == 0 and len(found.columns) >= 4


def test_no_results_give_no_current_versions(spark, tmp_path):
    results(spark, []).write.parquet(f"{tmp_path}/wq_results.parquet")
    assert jobs.latest_result_versions(spark, str(tmp_path)).count() == 0
    assert jobs.clean_samples(spark, str(tmp_path)).agg(F.count("pH")).first()[0] == 0


def test_audits_add_new_files_to_the_kept_digests(spark, tmp_path):
    path, table = f"{tmp_path}/wq_results.parquet", f"{tmp_path}/digests"
    old = results(spark, [(1, "7.0", 5), (1, "7.0", 5), (2, "6.0", 5)])
    old.write.parquet(path)
    assert {tuple(r) for r in jobs.audit_exports(spark, str(tmp_path), table).collect()} == {("a", 3, 2, 1, 0), (None, 3, 2, 1, 0)}
    results(spark, [(1, "7.0", 5), (3, "8.0", 5)]).withColumn("export_file", F.lit("b")).write.mode("append").parquet(path)
    found = {tuple(r) for r in jobs.audit_exports(spark, str(tmp_path), table).collect()}
    assert found == {("a", 3, 2, 1, 2), ("b", 2, 2, 0, 1), (None, 5, 4, 1, 1)}
    assert latest_snapshot(spark, table) == 1


@pytest.mark.parametrize("stream", range(len(STREAMS)))
def test_waiting_files_are_taken_together(spark, tmp_path, stream):
    landing, checkpoint = f"{tmp_path}/landing", f"{tmp_path}/checkpoint"
    for day in (1, 2, 3):
        results(spark, [(day, "7.0", day)]).write.mode("append").parquet(landing)
    # A sample that reports only its pH isn't a clean one.
    expected = 0 if STREAMS[stream] is S.clean_samples_stream else 3
    assert STREAMS[stream](spark, landing, f"{tmp_path}/out", checkpoint).count() == expected
    assert len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()]) == 1


@pytest.mark.parametrize("job", [jobs.deduplicate_results, jobs.latest_result_versions])
def test_more_results_are_read_by_more_tasks_not_by_larger_ones(spark, tmp_path, monkeypatch, job):
    files = 3 * spark.sparkContext.defaultParallelism
    rows = results(spark, [(i, "7.0", 5) for i in range(files)])
    rows.repartitionByRange(files, "ResultIdentifier").write.parquet(f"{tmp_path}/wq_results.parquet")
    monkeypatch.setattr(session, "TASK_BYTES", 1000)
    before = {key: spark.conf.get(key, None) for key in ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions")}
    spark.sparkContext.setJobGroup(job.__name__, "counting the tasks that read")
    try:
        assert job(spark, str(tmp_path)).count() == files
        tracker = spark.sparkContext.statusTracker()
        stages = [stage for i in tracker.getJobIdsForGroup(job.__name__) for stage in tracker.getJobInfo(i).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max(found.numTasks for found in map(tracker.getStageInfo, stages) if found) >= files
    assert before == {key: spark.conf.get(key, None) for key in before}
