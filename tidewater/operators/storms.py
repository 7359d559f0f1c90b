"""How storms change the water: each storm sample against the last routine one before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def storm_response(samples: DataFrame, date_col: str, site_col: str, storm_col: str, measures: Sequence[str]) -> DataFrame:
    """Per storm sample ``routine_date``, ``days`` since then and ``<measure>_change``.

    Without an earlier routine sample of the same site all of them are NULL. A site has one
    sample a day at most, so the window over it stays small however many results it reports.
    """
    before = Window.partitionBy(site_col).orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    routine = F.when(F.col(storm_col) == 0, F.struct(date_col, *measures))
    paired = samples.withColumn("_routine", F.last(routine, ignorenulls=True).over(before)).filter(F.col(storm_col) == 1)
    changes = [(F.col(m).cast("double") - F.col("_routine")[m].cast("double")).alias(f"{m}_change") for m in measures]
    routine_date = F.col("_routine")[date_col]
    return paired.select(date_col, site_col, routine_date.alias("routine_date"),
                         F.datediff(date_col, routine_date).alias("days"), *changes)
