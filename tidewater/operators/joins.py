"""Join helper: small tables whose size Spark knows when it plans a join."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tidewater.session import workspace


def with_known_size(df: DataFrame) -> DataFrame:
    """Write ``df`` to the workspace and read it back.

    Spark then plans from the table's bytes: below its broadcast threshold the other side
    isn't shuffled, above it the join shuffles and skewed keys are split. Use on aggregates
    that are small by nature but not provably so.
    """
    path = f"{workspace(df.sparkSession)}/tidewater/join-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
