"""Runnable jobs over a folder of input tables.

Each job takes a SparkSession and the folder that holds ``wq_results``,
``site_lookups``, ``geocode_lookups`` and ``state_shapes`` (Parquet), and returns a
DataFrame. Jobs that produce a table write it under the session's shared working
folder (``spark.checkpoint.dir``) and return what was written, read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.responses import site_outcome
from tidewater.functions.values import month_start, parse_number
from tidewater.models import regressors as R
from tidewater.models.tuning import best_params, tune_boosting_rounds
from tidewater.operators import audit as A
from tidewater.operators import clean as C
from tidewater.operators import geo as G
from tidewater.operators import impute as I
from tidewater.operators import profile as Q
from tidewater.operators import readings as W
from tidewater.operators import storms as S
from tidewater.operators.clean import keep_ranges
from tidewater.operators.harmonise import harmonise
from tidewater.operators.joins import with_known_size
from tidewater.operators.metrics import regression_metrics
from tidewater.operators.reshape import collect_lists
from tidewater.operators.scale import standardize_by
from tidewater.operators.split import site_fold
from tidewater.plans import methods as M
from tidewater.plans import presets as P
from tidewater.plans.samples import (current_readings, filter_results, pivot_samples, prepare_samples, quarantine_reason,
                                     read_samples, unbounded_samples)
from tidewater.session import folder_key, input_files, job_folder, small_tasks, workspace
from tidewater.sources import csv as CSV
from tidewater.sources import exports as X
from tidewater.sources.snapshots import keep_current, read_current, write_next
from tidewater.sources.tables import (DATE, EVENT, EXPORT, LOADED, NAME, RAW_UNIT, RESULT_ID, RESULTS_SCHEMA, SITE,
                                      UNIT, VALUE, read_table, table_path)

RESULT_COLUMNS = [
    RESULT_ID, "OrganizationIdentifier", "ProviderName", DATE, SITE, NAME, VALUE, UNIT, EVENT,
    "ResultCommentText", LOADED, EXPORT,
]
KEYS = [DATE, SITE]


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wq_results")


def _written(spark: SparkSession, df: DataFrame, path: str, columns=None) -> DataFrame:
    """Write ``df`` as the next snapshot of the table at ``path`` and return it.

    Results that an earlier run returned stay readable, and a stopped run leaves them whole.
    """
    out = write_next(spark, path, df)
    return out.select(*columns) if columns else out


# ---------------------------------------------------------------------------
# Consolidation, duplicates and versions
# ---------------------------------------------------------------------------

def consolidate_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the exports into one table (duplicates kept), audit it and rename the unit column.

    The results table holds every export's rows (read with the declared schema), so the
    merge reads it once. The audit compares the per-export counts and the number of
    distinct rows with the written table; it is written next to the table and reported,
    not enforced.
    """
    merged = _results(spark, folder)
    consolidated, audit = X.consolidate(merged)
    out = job_folder(spark, "consolidate_exports", folder)
    table = _written(spark, consolidated, f"{out}/results", RESULT_COLUMNS)
    X.audit_report(audit, table).write.mode("overwrite").json(f"{out}/audit")
    return table


def _result_files(spark: SparkSession, folder: str) -> tuple[dict[str, str], Callable[[Sequence[str]], DataFrame]]:
    """The files of the results table, and a reader of some of them."""
    path = table_path(folder, "wq_results")
    return input_files(spark, path), lambda files: spark.read.schema(RESULTS_SCHEMA).parquet(*(files or [path]))


def audit_exports(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Per export and overall: rows, distinct rows, repeats and rows shared with another export.

    Digests of all rows are kept (at ``table``, or for the folder), so auditing a newly
    arrived export reads its rows and the digests, not the rows of older exports.
    """
    root = table or f"{workspace(spark)}/tidewater/row_digests/{folder_key(folder)}"
    return A.audit_exports(keep_current(spark, root, *_result_files(spark, folder), A.row_counts, A.add_row_counts))


def deduplicate_results(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct result row once, ignoring which export delivered it (written)."""
    results = C.rename_columns(_results(spark, folder), {RAW_UNIT: UNIT}).drop(EXPORT)
    out = job_folder(spark, "deduplicate_results", folder)
    with small_tasks(spark, _result_files(spark, folder)[0]):
        return _written(spark, A.distinct_rows(results), f"{out}/results", RESULT_COLUMNS[:-1])


def latest_result_versions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Current results: each ResultIdentifier's most recently loaded version.

    Result files that were added since the last run are merged into the current results table (at
    ``table``, or one kept for the folder) by identifier: a row replaces the stored one only if
    it was loaded later, so an older version arriving late changes nothing. If earlier
    files were replaced, the table is built anew. Each change is the table's next snapshot.
    """
    files, read = _result_files(spark, folder)

    def versions(paths: Sequence[str]) -> DataFrame:
        return C.rename_columns(read(paths), {RAW_UNIT: UNIT}).drop(EXPORT)

    root = table or f"{workspace(spark)}/tidewater/current_results/{folder_key(folder)}"
    with small_tasks(spark, files):
        current = keep_current(spark, root, files, versions, lambda rows: A.latest_versions(rows, drop=()), A.merge_latest)
    return current.select(*RESULT_COLUMNS[:-1])


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Results revised after their first load, with first and latest values and times."""
    return A.revision_history(_results(spark, folder))


def rename_single_export(spark: SparkSession, folder: str, export: str = "wqx_export_2022_h1") -> DataFrame:
    """The small data set: one export's rows unchanged, with the unit column renamed (written)."""
    rows = C.rename_columns(_results(spark, folder).filter(F.col(EXPORT) == export), {RAW_UNIT: UNIT})
    out = job_folder(spark, "rename_single_export", folder)
    return _written(spark, rows, f"{out}/results", RESULT_COLUMNS)


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the consolidated results as headed CSV and read them back with the declared schema."""
    results = C.rename_columns(_results(spark, folder), {RAW_UNIT: UNIT}).select(*RESULT_COLUMNS)
    path = f"{_run_folder(spark, 'csv_round_trip', folder)}/csv"
    CSV.write_csv(results, path)
    return CSV.read_csv(spark, path, results.schema)


def quarantine_bad_results(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every raw result with the first reason it fails; write accepted and quarantined rows."""
    tagged = _results(spark, folder).withColumn("reason", quarantine_reason())
    out = job_folder(spark, "quarantine_bad_results", folder)
    accepted = _written(spark, tagged.filter(F.col("reason").isNull()).drop("reason"), f"{out}/accepted")
    accepted = accepted.withColumn("reason", F.lit(None).cast("string"))
    quarantined = _written(spark, tagged.filter(F.col("reason").isNotNull()), f"{out}/quarantine")
    cols = [RESULT_ID, LOADED, EXPORT, "reason"]
    return accepted.select(*cols).unionByName(quarantined.select(*cols))


def harmonise_results(spark: SparkSession, folder: str) -> DataFrame:
    """All results of the four measures in one spelling and unit, or the reason why not (written).

    Converted and unconvertible results are written in one pass, to folders of their own.
    """
    found = harmonise(_results(spark, folder), NAME, RAW_UNIT, VALUE, P.CONVERSIONS, {"pH": P.PH_WORDS})
    found = found.select(RESULT_ID, LOADED, EXPORT, "measure", "value", "reason",
                         F.when(F.col("reason").isNull(), "converted").otherwise("unconvertible").alias("outcome"))
    out = job_folder(spark, "harmonise_results", folder)
    return write_next(spark, f"{out}/results", found, partition_by="outcome").drop("outcome")


# ---------------------------------------------------------------------------
# Lookups and regions
# ---------------------------------------------------------------------------

def _locations(spark: SparkSession, folder: str) -> DataFrame:
    return G.resolve_site_locations(read_table(spark, folder, "site_lookups"))


def _geo_states(spark: SparkSession, folder: str) -> DataFrame:
    return G.geocode_states(read_table(spark, folder, "geocode_lookups"))


def resolve_site_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The site location table: one lon and lat per site from its latest usable answer (written)."""
    out = job_folder(spark, "resolve_site_locations", folder)
    return _written(spark, _locations(spark, folder), f"{out}/locations")


def geocode_states(spark: SparkSession, folder: str) -> DataFrame:
    """The point-to-state table from stored reverse-geocoding answers."""
    return _geo_states(spark, folder)


def parse_site_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored site answer with coordinates or a failure reason."""
    return G.parse_site_responses(read_table(spark, folder, "site_lookups"))


def parse_geocode_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored geocoder answer with a state or a failure reason."""
    return G.parse_geocode_responses(read_table(spark, folder, "geocode_lookups"))


def lookup_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Site answers per (status, outcome): requests, distinct requests and sites affected."""
    parsed = read_table(spark, folder, "site_lookups").select(
        "status", "lookup_id", SITE, site_outcome("status", "body").alias("outcome")
    )
    return parsed.groupBy("status", "outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("lookup_id").alias("distinct_requests"),
        F.count_distinct(SITE).alias("sites"),
    )


def site_location_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sites whose successful answers disagree over time: moved coordinates and the kept pair."""
    parsed = G.parse_site_responses(read_table(spark, folder, "site_lookups")).filter(F.col("outcome") == "ok")
    per_site = parsed.groupBy(SITE).agg(
        F.count_distinct("lon", "lat").alias("answers"),
        F.max_by(F.struct("lon", "lat"), F.struct("requested_at", "lookup_id")).alias("kept"),
        F.min_by(F.struct("lon", "lat"), F.struct("requested_at", "lookup_id")).alias("first"),
    )
    return per_site.filter(F.col("answers") >= 2).select(
        SITE, "answers", F.col("kept.lon").alias("kept_lon"), F.col("kept.lat").alias("kept_lat"),
        F.col("first.lon").alias("first_lon"), F.col("first.lat").alias("first_lat"),
    )


def shape_states(spark: SparkSession, folder: str) -> DataFrame:
    """Each located site's region from the region boundaries (NULL outside every region)."""
    return G.shape_states(_locations(spark, folder), read_table(spark, folder, "state_shapes"))


def geocode_shape_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per located site: geocoder state, polygon state and whether they agree."""
    return G.geocode_shape_agreement(_locations(spark, folder), _geo_states(spark, folder),
                                     read_table(spark, folder, "state_shapes"))


def site_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Sites of the clean samples still lacking a usable site answer, with the request path."""
    samples = prepare_samples(_results(spark, folder), P.STATE_MEAN)
    return G.site_lookup_keys(samples, read_table(spark, folder, "site_lookups"))


def geocode_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Located points without a status-200 geocoder answer, with how many sites share each."""
    return G.geocode_lookup_keys(_locations(spark, folder), read_table(spark, folder, "geocode_lookups"))


def _run_folder(spark: SparkSession, job: str, folder: str) -> str:
    """A fresh folder for one run of ``job``, so concurrent readers of a previous run are safe."""
    return f"{job_folder(spark, job, folder)}/run-{uuid.uuid4().hex[:12]}"


def _state_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Clean state-mean samples (written once) with the State of their site."""
    clean = M.materialize(spark, prepare_samples(_results(spark, folder), P.STATE_MEAN),
                          f"{_run_folder(spark, 'clean_samples', folder)}/state_mean")
    return M.state_samples(clean, read_table(spark, folder, "site_lookups"),
                           read_table(spark, folder, "geocode_lookups"))


def _split_samples(spark: SparkSession, folder: str, preset: P.Preset, run: str | None = None,
                   pivoted: DataFrame | None = None) -> DataFrame:
    """The preset's clean samples with State and split, written under a run folder."""
    state = preset.imputation == "state"
    return M.split_model_samples(
        spark, _results(spark, folder),
        read_table(spark, folder, "site_lookups") if state else None,
        read_table(spark, folder, "geocode_lookups") if state else None,
        preset, run or _run_folder(spark, f"samples_{preset.name}", folder), pivoted,
    )


def unresolved_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Sample sites whose State cannot be found, the failing step and their sample count."""
    samples = prepare_samples(_results(spark, folder), P.STATE_MEAN)
    per_site = samples.groupBy(SITE).agg(F.count(F.lit(1)).alias("samples"))
    lookups = read_table(spark, folder, "site_lookups")
    asked = lookups.select(SITE).distinct().withColumn("_asked", F.lit(True))
    located = G.site_states(per_site, _locations(spark, folder), _geo_states(spark, folder))
    joined = per_site.join(located, SITE, "left").join(asked, SITE, "left")
    reason = (
        F.when(F.col("_asked").isNull(), "never_requested")
        .when(F.col("lon").isNull(), "no_location")
        .otherwise("no_state")
    )
    return joined.filter(F.col("State").isNull()).select(SITE, reason.alias("reason"), "samples")


# ---------------------------------------------------------------------------
# Samples and profiles
# ---------------------------------------------------------------------------

def collect_sample_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, aligned lists of the filtered rows' names, value texts and events."""
    rows = filter_results(_results(spark, folder))
    return collect_lists(rows, KEYS, {NAME: "names", VALUE: "value_texts", EVENT: "events"},
                         order_by=[RESULT_ID, LOADED])


def clean_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The clean state-mean samples: one row per site and day with the four measures and storm flag."""
    return prepare_samples(_results(spark, folder), P.STATE_MEAN)


def _model_columns(samples: DataFrame, *extra: str) -> DataFrame:
    """Samples with the storm flag as the models' float column ``HydrologicEvent``."""
    return samples.withColumn("HydrologicEvent", F.col("storm").cast("float")).select(
        *KEYS, *extra, "temperature", "conductance", "oxygen", "HydrologicEvent", "pH")


def model_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The clean state-mean samples with the columns that the models name."""
    return _model_columns(prepare_samples(_results(spark, folder), P.STATE_MEAN))


def samples_with_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean sample with the state the geocoder reported for its site, spelt as reported."""
    samples = _model_columns(_state_samples(spark, folder), "State")
    return samples.select(*[c for c in samples.columns if c != "State"], "State")


def impute_state_mean(spark: SparkSession, folder: str) -> DataFrame:
    """State-mean samples with zero measures replaced by the training mean of their state."""
    return _model_columns(M.impute(_split_samples(spark, folder, P.STATE_MEAN), P.STATE_MEAN), "split", "State")


def impute_global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Global-mean samples with missing measures replaced by their training means."""
    return _model_columns(M.impute(_split_samples(spark, folder, P.GLOBAL_MEAN), P.GLOBAL_MEAN), "split")


def split_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean sample with its reproducible train / validation / test split."""
    samples = prepare_samples(_results(spark, folder), P.STATE_MEAN)
    return M.split_samples(samples).select(*KEYS, "split")


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Samples whose pH (after word recoding, before bounds) is above 14."""
    samples = unbounded_samples(_results(spark, folder), P.STATE_MEAN)
    return C.range_violations(samples, P.LABEL, KEYS, hi=14.0)


def bound_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per plausibility bound: samples with a NULL measure and samples outside the bound."""
    samples = unbounded_samples(_results(spark, folder), P.STATE_MEAN)
    header = {"pH": "pH", "temperature": "Temperature, water", "conductance": "Specific conductance",
              "oxygen": "Oxygen"}
    aggs = [F.count(F.lit(1)).alias("total_samples")]
    for col, (lo, hi) in P.BOUNDS.items():
        c = F.col(col)
        outside = F.lit(False)
        if lo is not None:
            outside = outside | (c < lo)
        if hi is not None:
            outside = outside | (c > hi)
        aggs += [F.count_if(c.isNull()).alias(f"{col}_null"), F.count_if(c.isNotNull() & outside).alias(f"{col}_out")]
    counts = samples.agg(*aggs)
    return Q.stack(counts, [], "measure", {
        header[col]: {"null_samples": F.col(f"{col}_null"), "out_of_range": F.col(f"{col}_out"),
                      "total_samples": F.col("total_samples")}
        for col in P.BOUNDS
    })


def null_label_count(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of the global-mean build before its pH filter, and how many lack a pH."""
    samples = unbounded_samples(_results(spark, folder), P.GLOBAL_MEAN)
    return samples.agg(F.count(F.lit(1)).alias("samples"), F.count_if(F.col(P.LABEL).isNull()).alias("null_pH"))


def _keyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return C.require(_results(spark, folder), KEYS)


def unit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Results per characteristic and raw unit (exact spellings; NULL unit is its own group)."""
    rows = _keyed_rows(spark, folder).select(NAME, F.col(RAW_UNIT).alias("unit"))
    return Q.value_counts(rows, [NAME, "unit"])


def characteristic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per characteristic and unit: counts, mean, stddev, min, exact quartiles and max."""
    rows = _keyed_rows(spark, folder).select(NAME, F.col(RAW_UNIT).alias("unit"), VALUE)
    out = Q.characteristic_summary(rows, [NAME, "unit"], VALUE)
    return out.select(NAME, "unit", "rows", "values", "mean", "stddev", "min", "q1", "median", "q3", "max")


def characteristic_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per characteristic and unit: exact counts and approximate quartiles (quantile sketch)."""
    rows = _keyed_rows(spark, folder).select(NAME, F.col(RAW_UNIT).alias("unit"), VALUE)
    return Q.approximate_quartiles(rows, [NAME, "unit"], VALUE)


def characteristic_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Names, units and events that differ from another spelling only by case or white space."""
    return Q.variants(_results(spark, folder), {"name": NAME, "unit": RAW_UNIT, "event": EVENT})


def unit_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Kept results of the four measures whose unit is not the measure's own unit."""
    rows = filter_results(_results(spark, folder))
    expected = F.create_map(*[F.lit(x) for kv in P.EXPECTED_UNITS.items() for x in kv])
    mismatched = rows.filter(F.col(NAME).isin(list(P.EXPECTED_UNITS)) & (F.col(UNIT) != expected[F.col(NAME)]))
    per_sample = mismatched.groupBy(NAME, F.col(UNIT).alias("unit"), *KEYS).agg(F.count(F.lit(1)).alias("n"))
    return per_sample.groupBy(NAME, "unit").agg(F.sum("n").cast("long").alias("rows"),
                                                 F.count(F.lit(1)).alias("samples"))


def junk_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Non-numeric value texts per characteristic: how often and at how many sites."""
    rows = _results(spark, folder).filter(F.col(VALUE).isNotNull() & parse_number(VALUE).isNull())
    per_site = rows.groupBy(NAME, F.col(VALUE).alias("value_text"), SITE).agg(F.count(F.lit(1)).alias("n"))
    return per_site.groupBy(NAME, "value_text").agg(F.sum("n").cast("long").alias("rows"),
                                                    F.count(SITE).alias("sites"))


def site_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per site: samples, samples reporting all four measures, and their share."""
    rows = filter_results(_results(spark, folder))
    has = {n: F.max(((F.col(NAME) == n) & F.col(VALUE).isNotNull()).cast("int")) for n in P.MEASURES}
    per_sample = rows.groupBy(*KEYS).agg(*[h.alias(f"_h{i}") for i, h in enumerate(has.values())])
    complete = F.lit(True)
    for i in range(len(has)):
        complete = complete & (F.col(f"_h{i}") == 1)
    per_site = per_sample.groupBy(SITE).agg(F.count(F.lit(1)).alias("samples"),
                                            F.count_if(complete).alias("complete"))
    return per_site.withColumn("share", F.col("complete") / F.col("samples"))


def top_sites_by_samples(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` sites with the most clean samples, ranked (ties by site id)."""
    samples = prepare_samples(_results(spark, folder), P.STATE_MEAN)
    counts = samples.groupBy(SITE).agg(F.count(F.lit(1)).alias("samples"))
    top = counts.orderBy(F.col("samples").desc(), F.col(SITE).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("samples").desc(), F.col(SITE).asc()))
    return top.select(rank.alias("rank"), SITE, "samples")


def repeated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Samples reporting one of the four measures with two or more different value texts."""
    rows = filter_results(_results(spark, folder)).filter(
        F.col(NAME).isin(list(P.MEASURES)) & F.col(VALUE).isNotNull()
    )
    per_value = rows.groupBy(*KEYS, NAME, VALUE).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(RESULT_ID, LOADED)).alias("_first")
    )
    per_measure = per_value.groupBy(*KEYS, NAME).agg(
        F.sum("n").cast("long").alias("readings"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min_by(VALUE, F.struct("_first", VALUE)).alias("chosen_value"),
    )
    return per_measure.filter(F.col("distinct_values") >= 2)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per export and sampling month: rows, late (>30 days) and very late (>365) loads, max delay."""
    rows = _results(spark, folder).filter(F.col(DATE).isNotNull())
    loaded_day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(LOADED)) / F.lit(86_400_000_000)).cast("int"))
    delay = F.datediff(loaded_day, F.col(DATE))
    with_delay = rows.select(EXPORT, month_start(DATE).alias("month"), delay.alias("d"))
    return with_delay.groupBy(EXPORT, "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("d") > 30).alias("late_rows"),
        F.count_if(F.col("d") > 365).alias("very_late_rows"),
        F.max("d").cast("int").alias("max_delay_days"),
    )


# ---------------------------------------------------------------------------
# State-level summaries of the clean samples
# ---------------------------------------------------------------------------

def state_sample_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Clean samples, distinct sites and storm samples per State and month."""
    samples = _state_samples(spark, folder).withColumn("month", month_start(DATE))
    per_site = samples.groupBy("State", "month", SITE).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("storm") == 1).alias("s")
    )
    return per_site.groupBy("State", "month").agg(
        F.sum("n").cast("long").alias("samples"), F.count(F.lit(1)).alias("sites"),
        F.sum("s").cast("long").alias("storm_samples"),
    )


def monthly_state_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature, conductance, oxygen and pH of clean samples per State and month."""
    samples = _state_samples(spark, folder).withColumn("month", month_start(DATE))
    return samples.groupBy("State", "month").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("temperature").alias("mean_temperature"), F.avg("conductance").alias("mean_conductance"),
        F.avg("oxygen").alias("mean_oxygen"), F.avg("pH").alias("mean_pH"),
    )


def storm_effect_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Mean pH of storm and routine samples per State, and the difference."""
    samples = _state_samples(spark, folder)
    storm = F.col("storm") == 1
    out = samples.groupBy("State").agg(
        F.count_if(~storm).alias("routine_samples"), F.count_if(storm).alias("storm_samples"),
        F.avg(F.when(~storm, F.col("pH"))).alias("routine_mean_pH"),
        F.avg(F.when(storm, F.col("pH"))).alias("storm_mean_pH"),
    )
    return out.withColumn("difference", F.col("storm_mean_pH") - F.col("routine_mean_pH"))


def storm_response(spark: SparkSession, folder: str) -> DataFrame:
    """Each storm sample's measures compared with the site's last routine sample before it."""
    samples = prepare_samples(_results(spark, folder), P.STATE_MEAN)
    return S.storm_response(samples, DATE, SITE, "storm", ["temperature", "conductance", "oxygen", "pH"])


def approx_distinct_sites_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sites per State and month (HyperLogLog++, 1% relative error)."""
    samples = _state_samples(spark, folder).withColumn("month", month_start(DATE))
    return samples.groupBy("State", "month").agg(F.approx_count_distinct(SITE, 0.01).alias("approx_sites"))


def approx_median_ph_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per State: exact sample count and sketch-based median and 90th percentile of pH."""
    samples = _state_samples(spark, folder)
    out = samples.groupBy("State").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("pH", [0.5, 0.9], 10000).alias("_q"),
    )
    return out.select("State", "samples", F.get("_q", 0).cast("float").alias("p50"),
                      F.get("_q", 1).cast("float").alias("p90"))


def unusual_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far outside the usual range of their own site, such as unit mix-ups and probe faults."""
    return W.unusual_readings(current_readings(_results(spark, folder)))


def site_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and measure whether values rise or fall over the years, seasons aside."""
    return W.site_trends(current_readings(_results(spark, folder)))


def neighbour_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's usual pH against that of its five nearest sites."""
    return W.neighbour_contrast(current_readings(_results(spark, folder)), _locations(spark, folder))


# ---------------------------------------------------------------------------
# Model inputs and models
# ---------------------------------------------------------------------------

def _model_inputs(spark: SparkSession, folder: str, preset: P.Preset, path: str | None = None,
                  pivoted: DataFrame | None = None) -> DataFrame:
    """The preset's model table, written once per run (to ``path`` if given) and cached for the fitting loops."""
    run = _run_folder(spark, f"model_inputs_{preset.name}", folder)
    return M.model_table(spark, _split_samples(spark, folder, preset, run, pivoted), preset, path or f"{run}/model_table")


SCALED_COLUMNS = [*KEYS, "split", "temperature_scaled", "conductance_scaled", "oxygen_scaled",
                  "storm_scaled", "pH"]


def scale_features_train(spark: SparkSession, folder: str) -> DataFrame:
    """Global-mean samples standardised with training-split statistics."""
    imputed = M.impute(_split_samples(spark, folder, P.GLOBAL_MEAN), P.GLOBAL_MEAN)
    return M.scale(imputed, P.GLOBAL_MEAN).select(*SCALED_COLUMNS)


def scale_features_per_split(spark: SparkSession, folder: str) -> DataFrame:
    """State-mean samples standardised within each split by its own statistics."""
    imputed = M.impute(_split_samples(spark, folder, P.STATE_MEAN), P.STATE_MEAN)
    return M.scale(imputed, P.STATE_MEAN).select(*SCALED_COLUMNS)


def baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The constant training-mean pH predictor scored on each split."""
    imputed = M.impute(_split_samples(spark, folder, P.STATE_MEAN), P.STATE_MEAN)
    train_mean = imputed.filter(F.col("split") == "train").agg(F.avg(F.col("pH").cast("double")).alias(R.PREDICTION))
    scored = imputed.crossJoin(F.broadcast(train_mean))
    return regression_metrics(scored, "pH", R.PREDICTION, by=["split"]).select("split", "samples", "RMSE", "R2")


def _held_out_predictions(spark: SparkSession, folder: str, estimator) -> DataFrame:
    table = _model_inputs(spark, folder, P.STATE_MEAN)
    model = estimator.fit(table.filter(F.col("split") == "train"))
    table.unpersist()
    held_out = table.filter(F.col("split").isin("validation", "test"))
    return model.transform(held_out).select(*KEYS, "split", "pH", R.PREDICTION)


def fit_linear_model(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and intercept of the linear pH model on scaled features (written report)."""
    table = _model_inputs(spark, folder, P.STATE_MEAN)
    try:
        model = R.linear(P.LABEL).fit(table.filter(F.col("split") == "train"))
    finally:
        table.unpersist()
    path = f"{_run_folder(spark, 'fit_linear_model', folder)}/linear_coefficients"
    CSV.write_report(R.linear_coefficients(spark, model, P.FEATURE_HEADERS), path, ["Intercept"])
    return R.linear_coefficients(spark, model, ["temperature", "conductance", "oxygen", "HydrologicEvent"])


def fit_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Regression tree (depth 5, 32 bins) fitted on train; validation and test predictions."""
    return _held_out_predictions(spark, folder, R.tree(P.LABEL))


def fit_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Random forest (20 trees, depth 5) fitted on train; held-out predictions."""
    return _held_out_predictions(spark, folder, R.forest(P.LABEL))


def fit_gradient_boosting(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient-boosted trees (20 rounds, step 0.1, depth 5) fitted on train; held-out predictions."""
    return _held_out_predictions(spark, folder, R.boosted(P.LABEL))


def _comparison(spark: SparkSession, folder: str, preset: P.Preset, method: int | None,
                pivoted: DataFrame | None = None) -> DataFrame:
    table = _model_inputs(spark, folder, preset, pivoted=pivoted)
    split_of = {name: "validation" for name in P.MODEL_LABELS}
    report, _ = M.compare(spark, table, split_of, method)
    table.unpersist()
    return report


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """The four default regressors on state-mean inputs, all scored on validation."""
    return _comparison(spark, folder, P.STATE_MEAN, None).select("Model", "RMSE", "R2")


def _pivoted(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """The results' pivoted samples, written once for all that starts from them."""
    with small_tasks(spark, _result_files(spark, folder)[0]):
        return M.materialize(spark, pivot_samples(filter_results(_results(spark, folder))), f"{run}/pivoted")


def compare_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Validation error of each model under the global-mean (1) and state-mean (2) preparations.

    Both start from the same pivoted samples, which are written once.
    """
    pivoted = _pivoted(spark, folder, _run_folder(spark, "compare_methods", folder))
    one = _comparison(spark, folder, P.GLOBAL_MEAN, 1, pivoted)
    two = _comparison(spark, folder, P.STATE_MEAN, 2, pivoted)
    return one.unionByName(two).select("Method", "Model", "samples", "RMSE", "R2")


def _run(spark: SparkSession, folder: str, preset: P.Preset, job: str) -> DataFrame:
    out = M.Outputs(job_folder(spark, job, folder))
    table = _model_inputs(spark, folder, preset, out.inputs)
    try:
        return M.run_method(spark, table, preset, out)
    finally:
        table.unpersist()


def state_mean_model_run(spark: SparkSession, folder: str) -> DataFrame:
    """The state-mean method end to end: reports written and the tuned tree saved."""
    return _run(spark, folder, P.STATE_MEAN, "state_mean_model_run")


def global_mean_model_run(spark: SparkSession, folder: str) -> DataFrame:
    """The global-mean method end to end: reports written and the tuned tree saved."""
    return _run(spark, folder, P.GLOBAL_MEAN, "global_mean_model_run")


def raw_feature_model_run(spark: SparkSession, folder: str) -> DataFrame:
    """The state-mean method on unscaled features, all scored on validation, 4x5 grid."""
    return _run(spark, folder, P.STATE_MEAN_RAW, "raw_feature_model_run")


def _state_mean_outputs(spark: SparkSession, folder: str) -> M.Outputs:
    """Outputs of the state-mean run over ``folder``, running it first if it has not finished."""
    out = M.Outputs(job_folder(spark, "state_mean_model_run", folder))
    if not out.complete(spark):
        state_mean_model_run(spark, folder)
    return out


def tune_tree_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 3-fold RMSE of the tree over maxDepth 1-6 x minInstancesPerNode 1-8 (written report)."""
    return M.read_tuning(spark, _state_mean_outputs(spark, folder))


def best_tree_params(spark: SparkSession, folder: str) -> DataFrame:
    """The tuning grid point with the lowest cross-validated RMSE (earliest on ties)."""
    return best_params(tune_tree_cv(spark, folder))


def final_tree_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE and R2 of the tree with the best tuned parameters, fitted on train."""
    return M.read_final(spark, _state_mean_outputs(spark, folder))


def _scored_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every state-mean sample scored with the saved tuned tree (reloaded), with its State.

    The samples are the inputs that the model run has written, so nothing is prepared again.
    """
    out = _state_mean_outputs(spark, folder)
    scored = M.load_tree(out.model).transform(read_current(spark, out.inputs)).select(*KEYS, "split", "State", "pH", R.PREDICTION)
    return _written(spark, scored, f"{_run_folder(spark, 'score_samples', folder)}/predictions")


def score_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample scored with the saved tuned tree, reloaded from storage (written)."""
    return _scored_samples(spark, folder).select(*KEYS, "split", "pH", R.PREDICTION)


def tuned_tree_split_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned tree's RMSE and R2 on each split; a much lower train error shows overfitting."""
    scored = _scored_samples(spark, folder)
    return regression_metrics(scored, P.LABEL, R.PREDICTION, by=["split"]).select("split", "samples", "RMSE", "R2")


def predict_missing_ph(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned tree's pH for samples that report the other measures but no usable pH (written).

    They are prepared together with the clean samples, whose training rows alone set the
    means and the scaling. Both come from the same pivoted samples.
    """
    model = M.load_tree(_state_mean_outputs(spark, folder).model)
    run = _run_folder(spark, "predict_missing_ph", folder)
    pivoted = _pivoted(spark, folder, run)
    bounds = {c: b for c, b in P.BOUNDS.items() if c != P.LABEL}
    lacking = keep_ranges(read_samples(pivoted, P.STATE_MEAN).filter(F.col(P.LABEL).isNull()), bounds)
    lacking = M.state_samples(M.materialize(spark, lacking, f"{run}/lacking"), read_table(spark, folder, "site_lookups"),
                              read_table(spark, folder, "geocode_lookups")).withColumn("split", F.lit("unlabelled"))
    together = M.impute(_split_samples(spark, folder, P.STATE_MEAN, run, pivoted).unionByName(lacking), P.STATE_MEAN)
    scaled = standardize_by(together, M.SCALED, F.col("split") == "train").filter(F.col("split") == "unlabelled")
    predicted = model.transform(R.assemble(scaled, list(M.SCALED.values()))).select(*KEYS, "State", R.PREDICTION)
    return _written(spark, predicted, f"{run}/predictions")


def state_model_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned tree's test error per State: samples, RMSE and mean signed error."""
    scored = _scored_samples(spark, folder).filter(F.col("split") == "test")
    err = F.col(R.PREDICTION) - F.col("pH").cast("double")
    return scored.groupBy("State").agg(
        F.count(F.lit(1)).alias("samples"), F.sqrt(F.avg(err * err)).alias("RMSE"), F.avg(err).alias("mean_error")
    )


def tune_boosting_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 3-fold RMSE of gradient-boosted trees over maxDepth 3-6 x maxIter 10, 20, 40."""
    table = _model_inputs(spark, folder, P.STATE_MEAN)
    try:
        return tune_boosting_rounds(table.filter(F.col("split") == "train"), R.boosted(P.LABEL), [3, 4, 5, 6], [10, 20, 40], P.LABEL)
    finally:
        table.unpersist()


def measure_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much worse the tuned tree predicts validation pH when it is retrained without a measure."""
    out = _state_mean_outputs(spark, folder)
    best = best_params(M.read_tuning(spark, out)).first()
    table, estimators = read_current(spark, out.inputs), {}
    for name in (None, *M.SCALED):
        column = f"without_{name}"
        table = R.assemble(table, [scaled for feature, scaled in M.SCALED.items() if feature != name], column)
        estimators[name or "none"] = R.tree(P.LABEL, column, best["maxDepth"], min_instances=best["minInstancesPerNode"])
    table = table.cache()
    models = R.fit_all(estimators, table.filter(F.col("split") == "train"))
    held_out = table.filter(F.col("split") == "validation")
    scores = {name: regression_metrics(model.transform(held_out), P.LABEL, R.PREDICTION).first() for name, model in models.items()}
    table.unpersist()
    rows = [(name, m["RMSE"], m["R2"], m["RMSE"] - scores["none"]["RMSE"]) for name, m in scores.items()]
    return spark.createDataFrame(rows, "left_out string, RMSE double, R2 double, RMSE_increase double")


def unseen_site_errors(spark: SparkSession, folder: str) -> DataFrame:
    """How well each regressor predicts pH at sites of which it has seen no sample.

    Sites are dealt to three folds; each is predicted by models fitted on the other two,
    whose samples alone set the means that replace zeros. Features aren't scaled.
    """
    run = _run_folder(spark, "unseen_site_errors", folder)
    samples = _state_samples(spark, folder).withColumn("fold", site_fold(P.SPLIT_SEED, SITE))
    samples = M.materialize(spark, samples, f"{run}/samples")
    for fold in range(3):
        seen = F.col("fold") != fold
        filled = M.scale(I.impute_group_mean(samples, P.IMPUTED, "State", seen), P.STATE_MEAN_RAW)
        table = R.assemble(filled, list(M.SCALED.values())).cache()
        for name, model in R.fit_all(R.default_estimators(P.LABEL), table.filter(seen)).items():
            scored = model.transform(table.filter(~seen)).select(F.lit(name).alias("Model"), SITE, P.LABEL, R.PREDICTION)
            scored.write.mode("append").parquet(f"{run}/predictions")
        table.unpersist()
    predicted = spark.read.parquet(f"{run}/predictions")
    sites = predicted.groupBy("Model").agg(F.count_distinct(SITE).alias("sites"))
    return regression_metrics(predicted, P.LABEL, R.PREDICTION, by=["Model"]).join(sites, "Model").select("Model", "samples", "sites", "RMSE", "R2")


def compare_imputations(spark: SparkSession, folder: str) -> DataFrame:
    """How closely means over all, state, state and month, or site match known validation values.

    All means are taken over training samples. Groups without any use their state's mean.
    Zeros count as missing, so they aren't compared.
    """
    samples = _split_samples(spark, folder, P.STATE_MEAN).withColumn("month", F.month(DATE))
    train, is_train = samples.filter("split = 'train'"), F.col("split") == "train"
    known = {m: F.when(is_train, F.col(m).cast("double")) for m in P.IMPUTED}
    for method in ("global", "state"):
        samples = samples.withColumns({f"{method}_{m}": x for m, x in known.items()})
    samples = I.impute_global_mean(samples, [f"global_{m}" for m in P.IMPUTED], is_train)
    samples = I.impute_group_mean(samples, [f"state_{m}" for m in P.IMPUTED], "State", is_train, missing="null")
    for method, by in {"state_month": ["State", "month"], "site": [SITE]}.items():
        found = with_known_size(train.groupBy(*by).agg(*[F.avg(m).alias(f"{method}_{m}") for m in P.IMPUTED]))
        samples = Q.null_safe_join(samples, found, by)
    errors = {}
    for measure in P.IMPUTED:
        compared = (F.col("split") == "validation") & (F.col(measure) != 0)
        for method in ("global", "state", "state_month", "site"):
            error = F.coalesce(f"{method}_{measure}", f"state_{measure}") - F.col(measure)
            errors[measure, method] = F.struct(
                F.lit(measure).alias("measure"), F.lit(method).alias("method"),
                F.count_if(compared).alias("samples"), F.sqrt(F.avg(F.when(compared, error * error))).alias("RMSE"))
    return samples.agg(F.array(*errors.values()).alias("_all")).select(F.explode("_all").alias("_e")).select("_e.*")


def complete_samples(spark: SparkSession, folder: str) -> DataFrame:
    """All samples without gaps: missing measures filled, missing pH predicted, and filled ones named (written).

    Measures that are missing or zero become their state's training mean, as in the model's
    inputs, and the saved tree predicts the pH of samples that report none.
    """
    model = M.load_tree(_state_mean_outputs(spark, folder).model)
    run = _run_folder(spark, "complete_samples", folder)
    samples = keep_ranges(unbounded_samples(_results(spark, folder)), P.BOUNDS, keep_nulls=True)
    samples = samples.filter(F.coalesce(*P.BOUNDS).isNotNull())
    samples = M.state_samples(M.materialize(spark, samples, f"{run}/reported"), read_table(spark, folder, "site_lookups"),
                              read_table(spark, folder, "geocode_lookups"))
    # Only samples that report everything are the models' training samples.
    whole = F.lit(True)
    for measure in P.BOUNDS:
        whole = whole & F.col(measure).isNotNull()
    is_train = (F.col("split") == "train") & F.col("_whole")
    gaps = F.array_compact(F.array(*[F.when(F.col(m).isNull() | (F.col(m) == 0), F.lit(m)) for m in P.IMPUTED]))
    samples = M.split_samples(samples).withColumns({"_whole": whole, "filled": gaps})
    samples = M.materialize(spark, I.impute_group_mean(samples, P.IMPUTED, "State", is_train, missing="both"), f"{run}/filled")
    scaled = R.assemble(standardize_by(samples, M.SCALED, is_train), list(M.SCALED.values()))
    predicted = model.transform(scaled).withColumn(R.PREDICTION, F.when(F.col(P.LABEL).isNull(), F.col(R.PREDICTION)))
    return _written(spark, _model_columns(predicted, "State", R.PREDICTION, "filled").select(
        *KEYS, "State", *P.IMPUTED, "HydrologicEvent", P.LABEL, R.PREDICTION, "filled"), f"{run}/samples")
