"""Column expressions for reading measurement values and reshaping sample lists.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number, optionally signed, with an optional exponent. Text that
# Spark's cast would also accept (``7.5f``, ``NaN``, ``Infinity``) is not a number here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

INFINITY = float("inf")
WHITE_SPACE = " \t\n\v\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text with leading and trailing white space removed (tabs and newlines too)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_decimal_text(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number; NULL text gives NULL."""
    return trimmed(c).rlike(DECIMAL_PATTERN)


def parse_number(c: Column | str, dtype: str = "double") -> Column:
    """The value of a decimal text as ``dtype``; NULL for words, junk, NaN and overflow.

    ``' 7.2 '`` reads as 7.2; ``'7.2.1'``, ``'1,250'``, ``'<0.5'`` and ``'NaN'`` read as NULL.
    A number too large for ``dtype`` (infinite after the cast) is NULL as well.
    """
    text = trimmed(c)
    value = text.try_cast(dtype)
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(INFINITY)), value)


def recode(c: Column | str, mapping: Mapping[str, float], dtype: str = "float") -> Column:
    """Map exact words to numbers, and parse every other text as a number."""
    c = _col(c)
    out = None
    for word, number in mapping.items():
        out = (F.when(c == word, F.lit(number).cast(dtype)) if out is None
               else out.when(c == word, F.lit(number).cast(dtype)))
    parsed = parse_number(c, dtype)
    return parsed if out is None else out.otherwise(parsed)


def any_flag(condition: Column) -> Column:
    """Aggregate: 1 when any row of the group meets ``condition``, otherwise 0."""
    return F.max(F.when(condition, F.lit(1)).otherwise(F.lit(0)))


def row_digest(df: DataFrame, cols: Sequence[str]) -> Column:
    """SHA-256 (32 bytes) of the row's ``cols``: equal exactly when all of them are.

    NULL equals NULL and differs from an empty text; times count to the microsecond.
    Grouping by the digest keeps long texts out of shuffles and state.
    """
    times = {f.name for f in df.schema if isinstance(f.dataType, T.TimestampType)}
    fields = [(F.unix_micros(f"`{c}`") if c in times else F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(cols)]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def month_start(c: Column | str) -> Column:
    """First day of the date's calendar month."""
    return F.trunc(_col(c), "month")
