"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference (one less pass over the data) and
makes a changed export layout fail loudly instead of silently shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw long-format results: one row per reported result, as exported.
RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("ResultIdentifier", T.LongType()),
        T.StructField("OrganizationIdentifier", T.StringType()),
        T.StructField("ProviderName", T.StringType()),
        T.StructField("ActivityStartDate", T.DateType()),
        T.StructField("MonitoringLocationIdentifier", T.StringType()),
        T.StructField("CharacteristicName", T.StringType()),
        T.StructField("ResultMeasureValue", T.StringType()),
        T.StructField("ResultMeasureUnitCode", T.StringType()),
        T.StructField("HydrologicEvent", T.StringType()),
        T.StructField("ResultCommentText", T.StringType()),
        T.StructField("LastUpdated", T.TimestampType()),
        T.StructField("export_file", T.StringType()),
    ]
)

# Stored responses of the site-location service, one row per request.
SITE_LOOKUPS_SCHEMA = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("MonitoringLocationIdentifier", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# Stored responses of the reverse geocoder, one row per request.
GEOCODE_LOOKUPS_SCHEMA = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

# Region boundaries: closed rings of (x = longitude, y = latitude) points.
STATE_SHAPES_SCHEMA = T.StructType(
    [
        T.StructField("region_id", T.IntegerType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("rings", T.ArrayType(T.ArrayType(POINT))),
    ]
)

SCHEMAS = {
    "wq_results": RESULTS_SCHEMA,
    "site_lookups": SITE_LOOKUPS_SCHEMA,
    "geocode_lookups": GEOCODE_LOOKUPS_SCHEMA,
    "state_shapes": STATE_SHAPES_SCHEMA,
}

RAW_UNIT = "ResultMeasureUnitCode"
#: The unit column's header in downloaded export files.
FILE_UNIT = "ResultMeasure/MeasureUnitCode"
UNIT = "ResultMeasureUnits"
DATE = "ActivityStartDate"
SITE = "MonitoringLocationIdentifier"
NAME = "CharacteristicName"
VALUE = "ResultMeasureValue"
EVENT = "HydrologicEvent"
EXPORT = "export_file"
LOADED = "LastUpdated"
RESULT_ID = "ResultIdentifier"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wq_results")
