"""Profiling and data-quality reports over raw results and samples.

Counts use two-level aggregation (a distinct count is a grouped count of groups), so
partial aggregation absorbs hot keys. Exact quantiles are read off a running count over
one part of the sorted distinct values, so no task ranks or collects a whole group;
approximate ones use Spark's quantile sketch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.values import parse_number, trimmed
from tidewater.operators.joins import with_known_size


def value_counts(df: DataFrame, cols: Sequence[str], out: str = "rows") -> DataFrame:
    """Row count per distinct combination of ``cols`` (NULL is a group of its own)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keys are emitted once."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def sorted_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """How often each group has each value (``_c``, NULL too), written in sorted parts (``_part``).

    One group that holds most rows is spread over many parts, each of about the same size.
    """
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    return with_known_size(counts.repartitionByRange(*by, value).withColumn("_part", F.spark_partition_id()))


def exact_quantiles(counts: DataFrame, by: Sequence[str], value: str, probabilities: Mapping[str, float],
                    size: str | None = None) -> DataFrame:
    """Per group: for each p, the smallest value v with at least p of the values <= v, and their number as ``size``.

    ``counts`` comes from ``sorted_counts``; NULL values are ignored. Each part of a group is ranked by itself.
    """
    known = counts.filter(F.col(value).isNotNull())
    # Parts are cut from sorted rows, so only the first and the last group of a part can go on in another one.
    group = F.struct(*by)
    ends = known.groupBy("_part").agg(F.array(F.min(group), F.max(group)).alias("_ends"))
    ends = ends.select(F.explode("_ends").alias("_group")).distinct().select("_group.*")
    sizes = null_safe_join(known, F.broadcast(ends), by, "inner").groupBy(*by, "_part").agg(F.sum("_c").alias("_size"))
    parts = Window.partitionBy(*by).orderBy("_part")
    starts = sizes.select(
        *by, "_part", F.sum("_size").over(Window.partitionBy(*by)).alias("_all"),
        (F.sum("_size").over(parts.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_size")).alias("_before"))
    part = Window.partitionBy(*by, "_part")
    running = part.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = null_safe_join(known, F.broadcast(starts), [*by, "_part"]).select(
        *by, value, "_c", F.coalesce("_all", F.sum("_c").over(part)).alias("_n"),
        (F.coalesce("_before", F.lit(0)) + F.sum("_c").over(running)).alias("_cum"))
    aggs, wanted = [], F.lit(False)
    for name, p in probabilities.items():
        target = F.ceil(F.col("_n") * F.lit(p))
        hit = (F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target)
        aggs.append(F.min(F.when(hit, F.col(value))).alias(name))
        wanted = wanted | hit
    if size:
        aggs.append(F.max("_n").alias(size))
    return ranked.filter(wanted).groupBy(*by).agg(*aggs)


QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def characteristic_summary(results: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Per group: rows, values (numeric texts), mean, sample stddev, min, exact quartiles, max.

    The results are read once, to count each value; everything else comes from the counts.
    """
    counts = sorted_counts(results.select(*by, parse_number(value, "double").alias("_x")), by, "_x")
    x, c = F.col("_x"), F.col("_c")
    basic = counts.groupBy(*by).agg(
        F.sum(c).alias("rows"), F.coalesce(F.sum(F.when(x.isNotNull(), c)), F.lit(0)).alias("values"),
        F.sum(x * c).alias("_total"), F.min(x).alias("min"), F.max(x).alias("max"),
    ).withColumn("mean", F.try_divide("_total", "values")).drop("_total")
    apart = null_safe_join(counts, basic.select(*by, "mean", "values"), by)
    squares = F.sum(c * (x - F.col("mean")) ** 2)
    spread = apart.groupBy(*by).agg(F.sqrt(F.try_divide(squares, F.max("values") - 1)).alias("stddev"))
    return null_safe_join(null_safe_join(basic, spread, by), exact_quantiles(counts, by, "_x", QUARTILES), by)


def approximate_quartiles(results: DataFrame, by: Sequence[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Per group: rows, values (numeric texts) and approximate quartiles, in one aggregation."""
    parsed = results.select(*by, parse_number(value, "double").alias("_x"))
    found = parsed.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.count("_x").alias("values"),
        F.percentile_approx("_x", list(QUARTILES.values()), accuracy).alias("_q"),
    )
    return found.select(*by, "rows", "values", *[F.get("_q", F.lit(i)).alias(name) for i, name in enumerate(QUARTILES)])


def stack(df: DataFrame, keep: Sequence[str], name_col: str, columns: Mapping[str, Mapping[str, Column]]) -> DataFrame:
    """Unpivot: one output row per entry of ``columns`` (label -> output columns)."""
    entries = [
        F.struct(F.lit(label).alias(name_col), *[c.alias(k) for k, c in fields.items()])
        for label, fields in columns.items()
    ]
    return df.select(*keep, F.explode(F.array(*entries)).alias("_e")).select(*keep, "_e.*")


def variants(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Raw values that share a normalized form (trimmed, lower-case) with another raw value.

    ``fields`` maps an output label to a column. One row per (field, raw value) in a
    group of two or more distinct raw values, with the raw value's row count.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("field"), F.col(f"`{c}`").alias("raw_value")) for label, c in fields.items()
    ])).alias("_p")).select("_p.*").filter(F.col("raw_value").isNotNull())
    counts = pairs.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("normalized", F.lower(trimmed("raw_value")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("field", "normalized"))
    return counts.withColumn("_k", spellings).filter(F.col("_k") >= 2).select(
        "field", "raw_value", "normalized", "rows"
    )
