"""Mean imputation learned on the training split only.

Statistics are one row (global) or one row per group (state), so they are broadcast
after a size check and applied with a join and ``when``; held-out rows never influence
them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.joins import with_known_size


def means(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean of each column (NULLs ignored, zeros counted), overall or per ``by``."""
    aggs = [F.avg(F.col(c)).alias(c) for c in cols]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def _missing(c: str, missing: str):
    col = F.col(c)
    if missing == "zero":
        return col == 0
    if missing == "null":
        return col.isNull() | F.isnan(col)
    if missing == "both":
        return col.isNull() | F.isnan(col) | (col == 0)
    raise ValueError(f"unknown missing rule {missing!r}")


def impute_global_mean(df: DataFrame, cols: Sequence[str], train_filter, missing: str = "null") -> DataFrame:
    """Fill missing values of ``cols`` in every row with the training mean of the column.

    ``train_filter`` selects the training rows. The mean keeps the column's type, so a
    32-bit column gets the mean narrowed to 32 bits.
    """
    stats = means(df.filter(train_filter), cols).select(*[F.col(c).alias(f"_mean_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(stats))
    types = dict(df.dtypes)
    replaced = {
        c: F.when(_missing(c, missing), F.col(f"_mean_{c}").cast(types[c])).otherwise(F.col(c)) for c in cols
    }
    return joined.withColumns(replaced).select(*df.columns)


def impute_group_mean(df: DataFrame, cols: Sequence[str], by: str, train_filter, missing: str = "zero") -> DataFrame:
    """Replace missing values of ``cols`` with the training mean of the row's group.

    Means include the values being replaced (zeros count) and a NULL group is a group of
    its own. A group absent from training uses the NULL group's mean, and if training has
    no NULL group either, the global training mean.
    """
    train = df.filter(train_filter)
    group_stats = with_known_size(
        means(train, cols, [by]).select(
            F.col(by).alias("_g"), F.lit(True).alias("_seen"), *[F.col(c).alias(f"_g_{c}") for c in cols]
        )
    )
    fallback = (
        means(train, cols).select(*[F.col(c).alias(f"_a_{c}") for c in cols])
        .crossJoin(means(train.filter(F.col(by).isNull()), cols).select(*[F.col(c).alias(f"_n_{c}") for c in cols]))
    )
    joined = df.join(group_stats, df[by].eqNullSafe(group_stats["_g"]), "left").crossJoin(F.broadcast(fallback))
    types = dict(df.dtypes)
    replaced = {}
    for c in cols:
        mean = F.coalesce(F.when(F.col("_seen"), F.col(f"_g_{c}")), F.col(f"_n_{c}"), F.col(f"_a_{c}"))
        replaced[c] = F.when(_missing(c, missing), mean.cast(types[c])).otherwise(F.col(c))
    return joined.withColumns(replaced).select(*df.columns)
