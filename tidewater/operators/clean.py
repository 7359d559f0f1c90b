"""Renaming and row filters of the sample build."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns of ``mapping`` that exist; other columns keep name and place."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def require(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    condition = None
    for c in cols:
        term = F.col(f"`{c}`").isNotNull()
        condition = term if condition is None else condition & term
    return df if condition is None else df.filter(condition)


def keep_values(df: DataFrame, col: str, allowed: Iterable[str]) -> DataFrame:
    """Keep rows whose ``col`` equals one of ``allowed`` exactly (case and spaces matter)."""
    return df.filter(F.col(f"`{col}`").isin(list(allowed)))


def range_condition(col: str, lo: float | None, hi: float | None, keep_nulls: bool = False) -> Column:
    c = F.col(f"`{col}`")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return (c.isNull() | cond) if keep_nulls else (c.isNotNull() & cond)


def keep_ranges(
    df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]], keep_nulls: bool = False
) -> DataFrame:
    """Keep rows whose every bounded column lies within its inclusive (lo, hi) bounds.

    A ``None`` bound is open. NULL fails unless ``keep_nulls``.
    """
    condition = None
    for col, (lo, hi) in bounds.items():
        term = range_condition(col, lo, hi, keep_nulls)
        condition = term if condition is None else condition & term
    return df if condition is None else df.filter(condition)


def range_violations(df: DataFrame, col: str, keys: Sequence[str], lo: float | None = None,
                     hi: float | None = None) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside (lo, hi): their keys and the value."""
    c = F.col(f"`{col}`")
    outside = F.lit(False)
    if lo is not None:
        outside = outside | (c < F.lit(lo))
    if hi is not None:
        outside = outside | (c > F.lit(hi))
    return df.filter(c.isNotNull() & outside).select(*keys, col)
