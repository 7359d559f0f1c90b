"""The sample build: raw results to one clean row per (sampling day, site).

Steps: drop rows without a date or site, keep the allowed events and units, pivot the
first value of each of the four measures per sample (one aggregation, one shuffle),
flag samples with any storm row, parse the value texts as 32-bit floats (recoding pH
words where the preset says so), then apply the preset's plausibility bounds and drop
samples without a pH. Bounds run after the pivot because they reject whole samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.values import is_decimal_text, parse_number, recode
from tidewater.operators.clean import keep_ranges, keep_values, rename_columns, require
from tidewater.operators.harmonise import harmonise
from tidewater.operators.joins import with_known_size
from tidewater.operators.reshape import pivot_first
from tidewater.plans import presets as P
from tidewater.sources.tables import (DATE, EVENT, EXPORT, LOADED, NAME, RAW_UNIT, RESULT_ID, SITE, UNIT,
                                      VALUE)

SAMPLE_ORDER = (RESULT_ID, LOADED)


def filter_results(results: DataFrame) -> DataFrame:
    """Rows usable by the sample build: with date and site, an allowed event and unit."""
    df = rename_columns(results, {RAW_UNIT: UNIT})
    df = require(df, [DATE, SITE])
    df = keep_values(df, EVENT, P.KEPT_EVENTS)
    return keep_values(df, UNIT, P.KEPT_UNITS)


def pivot_samples(filtered: DataFrame) -> DataFrame:
    """One row per sample with the chosen value text of each measure and the storm flag."""
    return pivot_first(
        filtered.select(DATE, SITE, NAME, VALUE, EVENT, *SAMPLE_ORDER),
        keys=[DATE, SITE],
        name_col=NAME,
        value_col=VALUE,
        names=P.MEASURES,
        order_by=SAMPLE_ORDER,
        flags={"storm": F.col(EVENT) == F.lit(P.STORM_EVENT)},
    )


def read_samples(pivoted: DataFrame, preset: P.Preset) -> DataFrame:
    """Parse the chosen texts into 32-bit floats; words, junk and NaN become NULL."""
    columns = {
        "temperature": parse_number("temperature", "float"),
        "conductance": parse_number("conductance", "float"),
        "oxygen": parse_number("oxygen", "float"),
        "storm": F.col("storm").cast("float"),
        P.LABEL: recode(P.LABEL, preset.recode_words, "float"),
    }
    return pivoted.select(DATE, SITE, *[c.alias(n) for n, c in columns.items()])


def prepare_samples(results: DataFrame, preset: P.Preset = P.STATE_MEAN) -> DataFrame:
    """Clean samples of ``preset``: bounds applied, pH present.

    Columns: ActivityStartDate, MonitoringLocationIdentifier, temperature, conductance,
    oxygen, storm, pH (all measures float).
    """
    return keep_plausible(unbounded_samples(results, preset), preset)


def keep_plausible(samples: DataFrame, preset: P.Preset = P.STATE_MEAN) -> DataFrame:
    """Samples within the preset's bounds that have a pH."""
    return require(keep_ranges(samples, preset.bounds), [P.LABEL])


def unbounded_samples(results: DataFrame, preset: P.Preset = P.STATE_MEAN) -> DataFrame:
    """Samples after parsing but before any bound or label filter."""
    return read_samples(pivot_samples(filter_results(results)), preset)


def quarantine_reason():
    """The first reason a raw result cannot feed the sample build, or NULL."""
    value = F.col(VALUE)
    readable = is_decimal_text(value) | ((F.col(NAME) == "pH") & value.isin(list(P.PH_WORDS)))
    return (
        F.when(F.col(DATE).isNull(), "no_date")
        .when(F.col(SITE).isNull(), "no_site")
        .when(~F.coalesce(F.col(EVENT).isin(list(P.KEPT_EVENTS)), F.lit(False)), "bad_event")
        .when(~F.coalesce(F.col(RAW_UNIT).isin(list(P.KEPT_UNITS)), F.lit(False)), "bad_unit")
        .when(value.isNull(), "no_value")
        .when(~F.coalesce(readable, F.lit(False)), "unreadable")
    )


def current_readings(results: DataFrame) -> DataFrame:
    """Each result's latest version as ``measure`` and ``value``, if it has a value, a date and a site.

    Of versions loaded at the same time, the one from the export that sorts last counts.
    """
    row = F.struct(DATE, SITE, NAME, RAW_UNIT, VALUE)
    latest = results.groupBy(RESULT_ID).agg(F.max_by(row, F.struct(LOADED, EXPORT)).alias("_row")).select(RESULT_ID, "_row.*")
    found = harmonise(latest, NAME, RAW_UNIT, VALUE, P.CONVERSIONS, {"pH": P.PH_WORDS})
    # Values are checked when they are read again: a filter before would convert each of them twice.
    return with_known_size(require(found, [DATE, SITE]).select(RESULT_ID, DATE, SITE, "measure", "value")).filter(F.col("value").isNotNull())
