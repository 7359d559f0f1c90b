"""Long-to-wide reshaping of measurements into one row per sample.

The pivot is one aggregation over the sample key: for each wanted characteristic it
keeps the first non-NULL value text under an explicit ordering, so the result does not
depend on row arrival order. Partial aggregation runs before the shuffle, so a hot
site or a group of copied rows collapses on the map side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.values import any_flag


def pivot_first(
    df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    value_col: str,
    names: Mapping[str, str],
    order_by: Sequence[str],
    flags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per ``keys`` with the first value of each characteristic in ``names``.

    ``names`` maps a characteristic (compared exactly) to its output column. "First"
    is the smallest ``order_by`` tuple among the group's rows of that characteristic
    with a non-NULL value, ties going to the smaller value text; absent gives NULL.
    Rows of other characteristics still make a sample. ``flags`` maps an output column
    to a row condition; it is 1 when any row of the sample meets it, else 0.
    """
    name, value = F.col(f"`{name_col}`"), F.col(f"`{value_col}`")
    ordering = [F.col(f"`{c}`") for c in order_by] + [value]
    aggs = []
    for characteristic, out in names.items():
        wanted = (name == F.lit(characteristic)) & value.isNotNull()
        aggs.append(F.min_by(value, F.when(wanted, F.struct(*ordering))).alias(out))
    for out, condition in (flags or {}).items():
        aggs.append(any_flag(condition).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def collect_lists(
    df: DataFrame,
    keys: Sequence[str],
    cols: Mapping[str, str],
    order_by: Sequence[str],
) -> DataFrame:
    """Per ``keys``, aligned lists of ``cols`` (source column -> output list).

    Element i of every list comes from the same row; NULLs are kept as elements and
    repeats are kept. Elements are ordered by ``order_by`` and then by the listed
    values, NULLs first, so equal orderings can only swap identical elements.
    """
    fields = [F.col(f"`{c}`").alias(f"o{i}") for i, c in enumerate(order_by)]
    fields += [F.col(f"`{src}`").alias(f"v{i}") for i, src in enumerate(cols)]
    rows = F.array_sort(F.collect_list(F.struct(*fields)))
    out = df.groupBy(*keys).agg(rows.alias("_rows"))
    return out.select(*keys, *[_field_list("_rows", f"v{i}").alias(dst) for i, dst in enumerate(cols.values())])


def _field_list(rows: str, field: str) -> Column:
    return F.transform(rows, lambda r: r[field])
