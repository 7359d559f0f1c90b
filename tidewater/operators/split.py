"""Reproducible train / validation / test assignment and cross-validation folds.

Both are pure functions of a sample's key and a seed, so they do not change with row
order, partitioning or a rerun after a lost executor (unlike ``randomSplit``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")


def unit_hash(seed: int, date_col: str, site_col: str) -> Column:
    """u in [0, 1): the first 8 hex digits of MD5('seed|YYYY-MM-DD|site') over 2^32."""
    return _unit(F.concat_ws("|", F.lit(str(seed)), F.date_format(F.col(date_col), "yyyy-MM-dd"), F.col(site_col)))


def _unit(text: Column) -> Column:
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("long") / F.lit(float(2 ** 32))


def site_fold(seed: int, site_col: str, folds: int = 3) -> Column:
    """The fold in [0, folds) of a site, shared by all its samples, from the hash of 'seed|site'."""
    return F.floor(_unit(F.concat_ws("|", F.lit(str(seed)), F.col(site_col))) * folds).cast("int")


def split_label(u: Column, weights: Sequence[float] = (0.6, 0.2, 0.2), names: Sequence[str] = SPLITS) -> Column:
    """The split whose cumulative weight interval holds ``u``."""
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = None
    for bound, name in zip(bounds, names):
        expr = F.when(u < F.lit(bound), name) if expr is None else expr.when(u < F.lit(bound), name)
    return F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])


def assign_split(df: DataFrame, date_col: str, site_col: str, weights: Sequence[float] = (0.6, 0.2, 0.2),
                 seed: int = 123, out: str = "split") -> DataFrame:
    """Add ``out``: 'train', 'validation' or 'test' from the key's hash and ``seed``."""
    return df.withColumn(out, split_label(unit_hash(seed, date_col, site_col), weights))


def assign_folds(df: DataFrame, keys: Sequence[str], folds: int = 3, seed: int = 7, out: str = "fold") -> DataFrame:
    """Add ``out`` in [0, folds): a fold of about equal size, fixed by the key and ``seed``."""
    return df.withColumn(out, F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(folds)).cast("int"))
