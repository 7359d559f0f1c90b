"""Regression metrics as one aggregate: RMSE and R2 (1 - SSE/SST) together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Per ``by`` group: samples, RMSE and R2.

    R2 uses the scored rows' own label mean and is NULL when the label has no spread
    (SST = 0). Both come from a single pass.
    """
    y = F.col(label).cast("double")
    err = y - F.col(prediction).cast("double")
    mse = F.avg(err * err)
    aggs = [
        F.count(F.lit(1)).alias("samples"),
        F.sqrt(mse).alias("RMSE"),
        (F.lit(1.0) - F.try_divide(mse, F.var_pop(y))).alias("R2"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
