"""Standardisation of features: (x - mean) / sample standard deviation.

Statistics are one row per fitting group (the training split, or each split), joined
back as a broadcast; a feature with zero spread (or a single row) scales to 0, as
MLlib's scaler does.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stats(df: DataFrame, cols: Mapping[str, str], by: str | None) -> DataFrame:
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"_m_{c}"), F.stddev_samp(x).alias(f"_s_{c}")]
    return df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)


def _scaled(c: str) -> F.Column:
    x, m, s = F.col(c).cast("double"), F.col(f"_m_{c}"), F.col(f"_s_{c}")
    return F.when(x.isNull(), F.lit(None)).when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((x - m) / s)


def standardize_by(df: DataFrame, cols: Mapping[str, str], fit_filter) -> DataFrame:
    """Scale every row with the statistics of the rows selected by ``fit_filter``.

    ``cols`` maps an input column to its scaled output column.
    """
    stats = _stats(df.filter(fit_filter), cols, None)
    joined = df.crossJoin(F.broadcast(stats))
    return joined.withColumns({out: _scaled(c) for c, out in cols.items()}).drop(*stats.columns)


def standardize_per_group(df: DataFrame, cols: Mapping[str, str], group: str) -> DataFrame:
    """Scale each row with the statistics of its own ``group`` (for example its split).

    The number of groups is small and fixed by the caller (three splits), so the
    statistics table is broadcast.
    """
    stats = _stats(df, cols, group)
    joined = df.join(F.broadcast(stats), group, "left")
    return joined.withColumns({out: _scaled(c) for c, out in cols.items()}).drop(
        *[c for c in stats.columns if c != group]
    )
