"""One spelling and one unit per measure, for results that the exact sample filters drop."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.values import parse_number, trimmed


def _plain(text: Column | str) -> Column:
    return F.lower(trimmed(text))


def harmonise(df: DataFrame, name_col: str, unit_col: str, value_col: str,
              units: Mapping[str, Mapping[str, Callable[[Column], Column]]],
              words: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Add ``measure``, ``value`` (double, in the measure's unit) and ``reason`` to its results.

    ``units`` maps each measure to its known units and the conversion of each; names and
    units match whatever their case and outer white space, and results of other measures
    are left out. ``words`` lists, per measure, texts that stand for numbers. ``reason``
    says why a result has no value: ``bad_unit``, ``no_value`` or ``unreadable``.
    """
    # Texts are cleaned once per row, not in every branch: the branches then make a small method that the JVM compiles.
    measure = F.lit(None).cast("string")
    for name in units:
        measure = F.when(F.col("_name") == name.lower(), F.lit(name)).otherwise(measure)
    found = df.withColumn("_name", _plain(name_col)).filter(F.col("_name").isin([name.lower() for name in units]))
    found = found.withColumn("measure", measure)
    number = parse_number(value_col, "double")
    for name, numbers in words.items():
        for word, meant in numbers.items():
            stands = (F.col("measure") == name) & (F.col(value_col) == word)
            number = F.when(stands, F.lit(meant).cast("double")).otherwise(number)
    found = found.withColumns({"_unit": _plain(unit_col), "_number": number})
    value, known = F.lit(None).cast("double"), F.lit(False)
    for name, conversions in units.items():
        for unit, convert in conversions.items():
            fits = (F.col("measure") == name) & F.coalesce(F.col("_unit") == unit.lower(), F.lit(False))
            value, known = F.when(fits, convert(F.col("_number"))).otherwise(value), known | fits
    reason = (
        F.when(~known, "bad_unit")
        .when(F.col(value_col).isNull(), "no_value")
        .when(F.col("value").isNull(), "unreadable")
    )
    return found.withColumn("value", value).withColumn("reason", reason).drop("_name", "_unit", "_number")
