"""Merging delivered export files by their headers. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.sources.csv import write_csv
from tidewater.sources.exports import merge_export_files
from tidewater.sources.tables import EXPORT, FILE_UNIT, RAW_UNIT, RESULTS_SCHEMA, UNIT


@pytest.fixture(scope="module")
def rows(spark):
    when = dt.datetime(2023, 1, 2, 3, 4, 5, 678901)
    odd = (1, "org", None, dt.date(2023, 1, 1), "S,1", "pH", ' 7"2 ', "std units", "Storm", "två\nrader, \"citat\"", when, "202301")
    none = (None,) * 11 + ("202302",)
    return spark.createDataFrame([odd, odd, none], RESULTS_SCHEMA).withColumnRenamed(RAW_UNIT, FILE_UNIT)


def delivered(rows, folder, name, columns):
    write_csv(rows.filter(F.col(EXPORT) == name).select(*[f"`{c}`" for c in columns]), f"{folder}/{name}")
    return f"{folder}/{name}"


def test_values_stand_under_their_own_column_whatever_the_order(spark, rows, tmp_path):
    columns = [c for c in rows.columns if c != EXPORT]
    files = {"202301": delivered(rows, tmp_path, "202301", columns[::-1]), "202302": delivered(rows, tmp_path, "202302", columns)}
    merged = merge_export_files(spark, files, f"{tmp_path}/out")
    want = rows.withColumnRenamed(FILE_UNIT, UNIT)
    assert merged.dtypes == want.dtypes
    assert sorted(map(str, merged.collect())) == sorted(map(str, want.collect()))
    audit = spark.read.schema(f"{EXPORT} string, file_rows long, merged_rows long").json(f"{tmp_path}/out/audit")
    assert sorted(map(tuple, audit.collect())) == [("202301", 2, 3), ("202302", 1, 3)]


@pytest.mark.parametrize("change", ["lacks", "adds"])
def test_a_file_with_another_header_is_named_and_refused(spark, rows, tmp_path, change):
    columns = [c for c in rows.columns if c != EXPORT]
    path = delivered(rows, tmp_path, "202301", columns[1:] if change == "lacks" else rows.columns)
    with pytest.raises(ValueError, match="202301"):
        merge_export_files(spark, {"202301": path}, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()
