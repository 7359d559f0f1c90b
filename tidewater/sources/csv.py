"""CSV sources and sinks: headed exports, quoted per RFC 4180, and small reports.

Fields that need it are wrapped in double quotes and embedded quotes are doubled, so
commas, quotes, long comments and non-ASCII text survive a write and read-back. An
empty field reads as NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    # Values are written as they are: no trimming of leading or trailing spaces.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Timestamps keep microseconds and their offset, so they read back to the same instant.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
FILE_ROWS = 100_000


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None,
             multiline: bool = True, enforce_schema: bool = True) -> DataFrame:
    """Read headed CSV files; with ``schema`` no inference pass runs and types are enforced.

    ``multiline`` lets quoted fields hold line breaks (long free-text comments). Without
    ``enforce_schema`` a file whose header differs from the schema's names is an error.
    """
    reader = spark.read.options(**CSV_OPTIONS).options(multiLine=multiline, enforceSchema=enforce_schema)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path if isinstance(path, str) else list(path))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV part files of at most ``FILE_ROWS`` rows, without a row index.

    A file whose fields may hold line breaks is read back by one task, so no file may grow with the table.
    """
    df.write.mode(mode).options(**CSV_OPTIONS, maxRecordsPerFile=FILE_ROWS).csv(path)


def with_report_index(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Prefix an unnamed 0-based row index in ``order_by`` order.

    Reports hold tens of rows, so numbering them in one partition is cheap.
    """
    index = (F.row_number().over(Window.orderBy(*order_by)) - 1).alias("")
    return df.select(index, *df.columns)


def write_report(df: DataFrame, path: str, order_by: Sequence[str], drop: Sequence[str] = ()) -> None:
    """Write a small report as one headed CSV file led by an unnamed 0-based index.

    Columns in ``drop`` only order the rows and aren't written.
    """
    write_csv(with_report_index(df, order_by).drop(*drop).coalesce(1), path)


def read_report(spark: SparkSession, path: str, schema: T.StructType, index: str | None = None) -> DataFrame:
    """Read a report written by :func:`write_report`; ``index`` names its index column, else it is dropped."""
    full = T.StructType([T.StructField(index or "_index", T.IntegerType())] + list(schema.fields))
    rows = read_csv(spark, path, full, multiline=False).orderBy(index or "_index")
    return rows if index else rows.drop("_index")
