"""Reference SQL (DuckDB dialect) stating what the jobs of :mod:`tidewater.plans.jobs` return.

Each constant is one self-contained query over views named after the input tables
(``wq_results``, ``site_lookups``, ``geocode_lookups``). The tests run them in DuckDB
and compare with the Spark jobs; they are written independently of the Spark code,
as plain SQL over the raw tables.
"""

from __future__ import annotations


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _number(expr: str, dtype: str = "FLOAT") -> str:
    """A decimal text read as ``dtype``; NULL for anything else, NaN or overflow."""
    t = _trim(expr)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({t} AS {dtype})) THEN TRY_CAST({t} AS {dtype}) END)")


FILTERED_CTE = """filtered AS (
  SELECT * FROM wq_results
  WHERE ActivityStartDate IS NOT NULL AND MonitoringLocationIdentifier IS NOT NULL
    AND HydrologicEvent IN ('Storm', 'Routine sample')
    AND ResultMeasureUnitCode IN ('std units', 'deg C', 'mg/l', 'uS/cm @25C')
)"""


def _first(name: str) -> str:
    return (f"first(ResultMeasureValue ORDER BY ResultIdentifier, LastUpdated, ResultMeasureValue) "
            f"FILTER (WHERE CharacteristicName = '{name}' AND ResultMeasureValue IS NOT NULL)")


PIVOTED_CTE = f"""pivoted AS (
  SELECT ActivityStartDate, MonitoringLocationIdentifier,
    {_first('Temperature, water')} AS t,
    {_first('Specific conductance')} AS c,
    {_first('Oxygen')} AS o,
    {_first('pH')} AS p,
    max(CASE WHEN HydrologicEvent = 'Storm' THEN 1 ELSE 0 END) AS storm
  FROM filtered GROUP BY ActivityStartDate, MonitoringLocationIdentifier
)"""

UNBOUNDED_CTE = f"""unbounded AS (
  SELECT ActivityStartDate, MonitoringLocationIdentifier,
    {_number('t')} AS temperature, {_number('c')} AS conductance, {_number('o')} AS oxygen,
    CAST(storm AS FLOAT) AS storm,
    CASE WHEN p = 'None' THEN CAST(0 AS FLOAT) WHEN p = 'Mild' THEN CAST(3 AS FLOAT)
         WHEN p = 'Moderate' THEN CAST(5 AS FLOAT) ELSE {_number('p')} END AS pH
  FROM pivoted
)"""

SAMPLES_CTE = """samples AS (
  SELECT * FROM unbounded
  WHERE pH BETWEEN 0 AND 14 AND temperature <= 80 AND conductance <= 100000 AND oxygen <= 100
)"""

SAMPLES_WITH = f"WITH {FILTERED_CTE},\n{PIVOTED_CTE},\n{UNBOUNDED_CTE},\n{SAMPLES_CTE}"

LOCATIONS_CTE = """site_points AS (
  SELECT MonitoringLocationIdentifier, lookup_id, requested_at,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.features[0].geometry.coordinates[0]') AS DOUBLE) END AS lon,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.features[0].geometry.coordinates[1]') AS DOUBLE) END AS lat
  FROM site_lookups WHERE status = 200 AND body IS NOT NULL
),
locations AS (
  SELECT MonitoringLocationIdentifier,
    arg_max(lon, (requested_at, lookup_id)) AS lon, arg_max(lat, (requested_at, lookup_id)) AS lat
  FROM site_points WHERE lon IS NOT NULL AND lat IS NOT NULL
  GROUP BY MonitoringLocationIdentifier
)"""

GEO_CTE = """geo_answers AS (
  SELECT latitude, longitude, lookup_id, requested_at,
    CASE WHEN json_valid(body) THEN json_extract_string(body, '$.address.state') END AS state
  FROM geocode_lookups WHERE status = 200
),
geo AS (
  SELECT latitude, longitude, arg_max(state, (requested_at, lookup_id)) AS state
  FROM geo_answers WHERE state IS NOT NULL GROUP BY latitude, longitude
)"""

ATTACHED_CTE = """attached AS (
  SELECT s.*, g.state AS State
  FROM samples s
  LEFT JOIN locations l USING (MonitoringLocationIdentifier)
  LEFT JOIN geo g ON g.latitude = l.lat AND g.longitude = l.lon
)"""

SPLIT_EXPR = """CASE
    WHEN CAST(('0x' || substr(md5('123|' || strftime(ActivityStartDate, '%Y-%m-%d') || '|' || MonitoringLocationIdentifier), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.6 THEN 'train'
    WHEN CAST(('0x' || substr(md5('123|' || strftime(ActivityStartDate, '%Y-%m-%d') || '|' || MonitoringLocationIdentifier), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8 THEN 'validation'
    ELSE 'test' END"""

IMPUTED_CTE = f"""split_rows AS (
  SELECT *, {SPLIT_EXPR} AS split FROM attached
),
state_means AS (
  SELECT State, true AS seen, avg(temperature) AS mt, avg(conductance) AS mc, avg(oxygen) AS mo
  FROM split_rows WHERE split = 'train' GROUP BY State
),
null_means AS (SELECT mt, mc, mo FROM state_means WHERE State IS NULL),
all_means AS (
  SELECT avg(temperature) AS mt, avg(conductance) AS mc, avg(oxygen) AS mo FROM split_rows WHERE split = 'train'
),
imputed AS (
  SELECT s.ActivityStartDate, s.MonitoringLocationIdentifier, s.split, s.State,
    CASE WHEN s.temperature = 0 THEN CAST(coalesce(CASE WHEN g.seen THEN g.mt END, n.mt, a.mt) AS FLOAT) ELSE s.temperature END AS temperature,
    CASE WHEN s.conductance = 0 THEN CAST(coalesce(CASE WHEN g.seen THEN g.mc END, n.mc, a.mc) AS FLOAT) ELSE s.conductance END AS conductance,
    CASE WHEN s.oxygen = 0 THEN CAST(coalesce(CASE WHEN g.seen THEN g.mo END, n.mo, a.mo) AS FLOAT) ELSE s.oxygen END AS oxygen,
    s.storm, s.pH
  FROM split_rows s
  LEFT JOIN state_means g ON s.State IS NOT DISTINCT FROM g.State
  CROSS JOIN all_means a
  LEFT JOIN null_means n ON true
)"""

STATE_WITH = f"{SAMPLES_WITH},\n{LOCATIONS_CTE},\n{GEO_CTE},\n{ATTACHED_CTE}"


def _scaled(col: str, by: str) -> str:
    over = f"OVER (PARTITION BY {by})" if by else "OVER ()"
    return (f"CASE WHEN stddev_samp(CAST({col} AS DOUBLE)) {over} = 0 THEN 0.0 ELSE "
            f"(CAST({col} AS DOUBLE) - avg(CAST({col} AS DOUBLE)) {over}) / stddev_samp(CAST({col} AS DOUBLE)) {over} END")


UNIT_COUNTS_SQL = """SELECT CharacteristicName, ResultMeasureUnitCode AS unit, count(*) AS rows
FROM wq_results
WHERE ActivityStartDate IS NOT NULL AND MonitoringLocationIdentifier IS NOT NULL
GROUP BY CharacteristicName, ResultMeasureUnitCode"""

JUNK_VALUE_REPORT_SQL = f"""SELECT CharacteristicName, ResultMeasureValue AS value_text, count(*) AS rows,
  count(DISTINCT MonitoringLocationIdentifier) AS sites
FROM wq_results
WHERE ResultMeasureValue IS NOT NULL AND {_number('ResultMeasureValue', 'DOUBLE')} IS NULL
GROUP BY CharacteristicName, ResultMeasureValue"""

CHARACTERISTIC_NAME_VARIANTS_SQL = f"""WITH raw AS (
  SELECT 'name' AS field, CharacteristicName AS raw_value FROM wq_results
  UNION ALL SELECT 'unit', ResultMeasureUnitCode FROM wq_results
  UNION ALL SELECT 'event', HydrologicEvent FROM wq_results
), counted AS (
  SELECT field, raw_value, lower({_trim('raw_value')}) AS normalized, count(*) AS rows
  FROM raw WHERE raw_value IS NOT NULL GROUP BY field, raw_value
)
SELECT field, raw_value, normalized, rows FROM counted
WHERE (field, normalized) IN (
  SELECT field, normalized FROM counted GROUP BY field, normalized HAVING count(*) >= 2
)"""

UNIT_MISMATCH_REPORT_SQL = f"""WITH {FILTERED_CTE}
SELECT CharacteristicName, ResultMeasureUnitCode AS unit, count(*) AS rows,
  count(DISTINCT (ActivityStartDate, MonitoringLocationIdentifier)) AS samples
FROM filtered
WHERE (CharacteristicName = 'Temperature, water' AND ResultMeasureUnitCode <> 'deg C')
   OR (CharacteristicName = 'Specific conductance' AND ResultMeasureUnitCode <> 'uS/cm @25C')
   OR (CharacteristicName = 'Oxygen' AND ResultMeasureUnitCode <> 'mg/l')
   OR (CharacteristicName = 'pH' AND ResultMeasureUnitCode <> 'std units')
GROUP BY CharacteristicName, ResultMeasureUnitCode"""

SITE_COMPLETENESS_SQL = f"""WITH {FILTERED_CTE},
per_sample AS (
  SELECT MonitoringLocationIdentifier,
    bool_or(CharacteristicName = 'Temperature, water' AND ResultMeasureValue IS NOT NULL)
    AND bool_or(CharacteristicName = 'Specific conductance' AND ResultMeasureValue IS NOT NULL)
    AND bool_or(CharacteristicName = 'Oxygen' AND ResultMeasureValue IS NOT NULL)
    AND bool_or(CharacteristicName = 'pH' AND ResultMeasureValue IS NOT NULL) AS complete
  FROM filtered GROUP BY ActivityStartDate, MonitoringLocationIdentifier
)
SELECT MonitoringLocationIdentifier, count(*) AS samples, count(*) FILTER (WHERE complete) AS complete,
  count(*) FILTER (WHERE complete) / count(*) AS share
FROM per_sample GROUP BY MonitoringLocationIdentifier"""

REPEATED_READINGS_SQL = f"""WITH {FILTERED_CTE}
SELECT ActivityStartDate, MonitoringLocationIdentifier, CharacteristicName,
  count(*) AS readings, count(DISTINCT ResultMeasureValue) AS distinct_values,
  first(ResultMeasureValue ORDER BY ResultIdentifier, LastUpdated, ResultMeasureValue) AS chosen_value
FROM filtered
WHERE CharacteristicName IN ('Temperature, water', 'Specific conductance', 'Oxygen', 'pH')
  AND ResultMeasureValue IS NOT NULL
GROUP BY ActivityStartDate, MonitoringLocationIdentifier, CharacteristicName
HAVING count(DISTINCT ResultMeasureValue) >= 2"""

LATE_ARRIVAL_REPORT_SQL = """WITH d AS (
  SELECT export_file, date_trunc('month', ActivityStartDate)::DATE AS month,
    date_diff('day', ActivityStartDate, CAST(timezone('UTC', LastUpdated) AS DATE)) AS delay
  FROM wq_results WHERE ActivityStartDate IS NOT NULL
)
SELECT export_file, month, count(*) AS rows, count(*) FILTER (WHERE delay > 30) AS late_rows,
  count(*) FILTER (WHERE delay > 365) AS very_late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY export_file, month"""

REVISION_HISTORY_SQL = """WITH v AS (
  SELECT ResultIdentifier, LastUpdated, min(ResultMeasureValue) AS value
  FROM wq_results GROUP BY ResultIdentifier, LastUpdated
)
SELECT ResultIdentifier, count(*) AS versions, min(LastUpdated) AS first_loaded, max(LastUpdated) AS last_loaded,
  arg_min_null(value, LastUpdated) AS first_value, arg_max_null(value, LastUpdated) AS last_value,
  arg_min_null(value, LastUpdated) IS DISTINCT FROM arg_max_null(value, LastUpdated) AS value_changed
FROM v GROUP BY ResultIdentifier HAVING count(*) >= 2"""

RESULT_COLUMNS_SQL = ("ResultIdentifier, OrganizationIdentifier, ProviderName, ActivityStartDate, "
                      "MonitoringLocationIdentifier, CharacteristicName, ResultMeasureValue, "
                      "ResultMeasureUnitCode AS ResultMeasureUnits, HydrologicEvent, ResultCommentText, LastUpdated")

CONSOLIDATE_EXPORTS_SQL = f"SELECT {RESULT_COLUMNS_SQL}, export_file FROM wq_results"

RENAME_SINGLE_EXPORT_SQL = f"SELECT {RESULT_COLUMNS_SQL}, export_file FROM wq_results WHERE export_file = 'wqx_export_2022_h1'"

DEDUPLICATE_RESULTS_SQL = f"SELECT DISTINCT {RESULT_COLUMNS_SQL} FROM wq_results"

LATEST_RESULT_VERSIONS_SQL = f"""SELECT DISTINCT ON (ResultIdentifier) {RESULT_COLUMNS_SQL}
FROM wq_results ORDER BY ResultIdentifier, LastUpdated DESC"""

QUARANTINE_BAD_RESULTS_SQL = """SELECT ResultIdentifier, LastUpdated, export_file,
  CASE WHEN ActivityStartDate IS NULL THEN 'no_date'
       WHEN MonitoringLocationIdentifier IS NULL THEN 'no_site'
       WHEN HydrologicEvent IS NULL OR HydrologicEvent NOT IN ('Storm', 'Routine sample') THEN 'bad_event'
       WHEN ResultMeasureUnitCode IS NULL OR ResultMeasureUnitCode NOT IN ('std units', 'deg C', 'mg/l', 'uS/cm @25C') THEN 'bad_unit'
       WHEN ResultMeasureValue IS NULL THEN 'no_value'
       WHEN NOT (regexp_full_match(regexp_replace(ResultMeasureValue, '^\\s+|\\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 OR (CharacteristicName = 'pH' AND ResultMeasureValue IN ('None', 'Mild', 'Moderate'))) THEN 'unreadable'
  END AS reason
FROM wq_results"""

AUDIT_EXPORTS_SQL = """WITH per_row AS (
  SELECT ResultIdentifier, OrganizationIdentifier, ProviderName, ActivityStartDate, MonitoringLocationIdentifier,
    CharacteristicName, ResultMeasureValue, ResultMeasureUnitCode, HydrologicEvent, ResultCommentText, LastUpdated,
    export_file, count(*) AS n
  FROM wq_results GROUP BY ALL
), per_content AS (
  SELECT *, count(*) OVER (PARTITION BY ResultIdentifier, OrganizationIdentifier, ProviderName, ActivityStartDate,
    MonitoringLocationIdentifier, CharacteristicName, ResultMeasureValue, ResultMeasureUnitCode, HydrologicEvent,
    ResultCommentText, LastUpdated) AS exports
  FROM per_row
)
SELECT export_file, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS repeated_rows,
  sum(CASE WHEN exports >= 2 THEN n ELSE 0 END)::BIGINT AS overlap_rows
FROM per_content GROUP BY export_file
UNION ALL
SELECT NULL, sum(n)::BIGINT, count(*), (sum(n) - count(*))::BIGINT,
  (SELECT count(*) FROM (SELECT DISTINCT ResultIdentifier, OrganizationIdentifier, ProviderName, ActivityStartDate,
    MonitoringLocationIdentifier, CharacteristicName, ResultMeasureValue, ResultMeasureUnitCode, HydrologicEvent,
    ResultCommentText, LastUpdated, exports FROM per_content WHERE exports >= 2))
FROM per_content"""

RESOLVE_SITE_LOCATIONS_SQL = f"WITH {LOCATIONS_CTE}\nSELECT MonitoringLocationIdentifier, lon, lat FROM locations"

GEOCODE_STATES_SQL = f"WITH {GEO_CTE}\nSELECT latitude, longitude, state FROM geo"

SITE_PARSED_CTE = """site_parsed AS (
  SELECT lookup_id, MonitoringLocationIdentifier, requested_at, status, body,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.features[0].geometry.coordinates[0]') AS DOUBLE) END AS x,
    CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.features[0].geometry.coordinates[1]') AS DOUBLE) END AS y
  FROM site_lookups
),
site_outcomes AS (
  SELECT lookup_id, MonitoringLocationIdentifier, requested_at, status,
    CASE WHEN status = 200 AND x IS NOT NULL AND y IS NOT NULL THEN 'ok'
         WHEN status <> 200 THEN 'http_error'
         WHEN body IS NULL THEN 'no_body'
         WHEN NOT json_valid(body) THEN 'bad_json'
         ELSE 'no_features' END AS outcome,
    CASE WHEN status = 200 AND x IS NOT NULL AND y IS NOT NULL THEN x END AS lon,
    CASE WHEN status = 200 AND x IS NOT NULL AND y IS NOT NULL THEN y END AS lat
  FROM site_parsed
)"""

PARSE_SITE_RESPONSES_SQL = f"""WITH {SITE_PARSED_CTE}
SELECT lookup_id, MonitoringLocationIdentifier, requested_at, outcome, lon, lat FROM site_outcomes"""

PARSE_GEOCODE_RESPONSES_SQL = """WITH p AS (
  SELECT lookup_id, latitude, longitude, status,
    CASE WHEN status = 200 AND json_valid(body) THEN json_extract_string(body, '$.address.state') END AS state,
    CASE WHEN json_valid(body) THEN json_exists(body, '$.error') ELSE false END AS has_error
  FROM geocode_lookups
)
SELECT lookup_id, latitude, longitude,
  CASE WHEN state IS NOT NULL THEN 'ok' WHEN status <> 200 THEN 'http_error'
       WHEN has_error THEN 'error' ELSE 'no_state' END AS outcome,
  state
FROM p"""

LOOKUP_FAILURE_REPORT_SQL = f"""WITH {SITE_PARSED_CTE}
SELECT status, outcome, count(*) AS requests, count(DISTINCT lookup_id) AS distinct_requests,
  count(DISTINCT MonitoringLocationIdentifier) AS sites
FROM site_outcomes GROUP BY status, outcome"""

SITE_LOCATION_HISTORY_SQL = f"""WITH {SITE_PARSED_CTE},
ok AS (SELECT * FROM site_outcomes WHERE outcome = 'ok')
SELECT MonitoringLocationIdentifier, count(DISTINCT (lon, lat)) AS answers,
  arg_max(lon, (requested_at, lookup_id)) AS kept_lon, arg_max(lat, (requested_at, lookup_id)) AS kept_lat,
  arg_min(lon, (requested_at, lookup_id)) AS first_lon, arg_min(lat, (requested_at, lookup_id)) AS first_lat
FROM ok GROUP BY MonitoringLocationIdentifier HAVING count(DISTINCT (lon, lat)) >= 2"""

SITE_LOOKUP_KEYS_SQL = f"""{SAMPLES_WITH},
{LOCATIONS_CTE}
SELECT DISTINCT MonitoringLocationIdentifier, 'linked-data/wqp/' || MonitoringLocationIdentifier AS request_key
FROM samples WHERE MonitoringLocationIdentifier NOT IN (SELECT MonitoringLocationIdentifier FROM locations)"""

GEOCODE_LOOKUP_KEYS_SQL = f"""WITH {LOCATIONS_CTE}
SELECT lat, lon, count(*) AS sites FROM locations l
WHERE NOT EXISTS (SELECT 1 FROM geocode_lookups g WHERE g.status = 200 AND g.latitude = l.lat AND g.longitude = l.lon)
GROUP BY lat, lon"""

UNRESOLVED_SITES_SQL = f"""{STATE_WITH}
SELECT a.MonitoringLocationIdentifier,
  CASE WHEN a.MonitoringLocationIdentifier NOT IN (SELECT MonitoringLocationIdentifier FROM site_lookups) THEN 'never_requested'
       WHEN a.MonitoringLocationIdentifier NOT IN (SELECT MonitoringLocationIdentifier FROM locations) THEN 'no_location'
       ELSE 'no_state' END AS reason,
  count(*) AS samples
FROM attached a WHERE a.State IS NULL GROUP BY a.MonitoringLocationIdentifier"""

COLLECT_SAMPLE_LISTS_SQL = f"""WITH {FILTERED_CTE}
SELECT ActivityStartDate, MonitoringLocationIdentifier,
  list(CharacteristicName ORDER BY ResultIdentifier, LastUpdated, CharacteristicName NULLS FIRST, ResultMeasureValue NULLS FIRST, HydrologicEvent NULLS FIRST) AS names,
  list(ResultMeasureValue ORDER BY ResultIdentifier, LastUpdated, CharacteristicName NULLS FIRST, ResultMeasureValue NULLS FIRST, HydrologicEvent NULLS FIRST) AS value_texts,
  list(HydrologicEvent ORDER BY ResultIdentifier, LastUpdated, CharacteristicName NULLS FIRST, ResultMeasureValue NULLS FIRST, HydrologicEvent NULLS FIRST) AS events
FROM filtered GROUP BY ActivityStartDate, MonitoringLocationIdentifier"""

SPLIT_SAMPLES_SQL = f"""{SAMPLES_WITH}
SELECT ActivityStartDate, MonitoringLocationIdentifier, {SPLIT_EXPR} AS split FROM samples"""

RANGE_VIOLATIONS_SQL = f"""WITH {FILTERED_CTE},
{PIVOTED_CTE},
{UNBOUNDED_CTE}
SELECT ActivityStartDate, MonitoringLocationIdentifier, pH FROM unbounded WHERE pH > 14"""

BOUND_FAILURES_SQL = f"""WITH {FILTERED_CTE},
{PIVOTED_CTE},
{UNBOUNDED_CTE}
SELECT 'pH' AS measure, count(*) FILTER (WHERE pH IS NULL) AS null_samples,
  count(*) FILTER (WHERE pH < 0 OR pH > 14) AS out_of_range, count(*) AS total_samples FROM unbounded
UNION ALL SELECT 'Temperature, water', count(*) FILTER (WHERE temperature IS NULL),
  count(*) FILTER (WHERE temperature > 80), count(*) FROM unbounded
UNION ALL SELECT 'Specific conductance', count(*) FILTER (WHERE conductance IS NULL),
  count(*) FILTER (WHERE conductance > 100000), count(*) FROM unbounded
UNION ALL SELECT 'Oxygen', count(*) FILTER (WHERE oxygen IS NULL),
  count(*) FILTER (WHERE oxygen > 100), count(*) FROM unbounded"""

NULL_LABEL_COUNT_SQL = f"""WITH {FILTERED_CTE},
{PIVOTED_CTE}
SELECT count(*) AS samples, count(*) FILTER (WHERE {_number('p')} IS NULL) AS null_pH FROM pivoted"""

TOP_SITES_BY_SAMPLES_SQL = f"""{SAMPLES_WITH},
counts AS (SELECT MonitoringLocationIdentifier, count(*) AS samples FROM samples GROUP BY MonitoringLocationIdentifier)
SELECT CAST(row_number() OVER (ORDER BY samples DESC, MonitoringLocationIdentifier) AS INTEGER) AS rank,
  MonitoringLocationIdentifier, samples
FROM counts ORDER BY samples DESC, MonitoringLocationIdentifier LIMIT 10"""

CHARACTERISTIC_SUMMARY_SQL = f"""WITH v AS (
  SELECT CharacteristicName, ResultMeasureUnitCode AS unit, {_number('ResultMeasureValue', 'DOUBLE')} AS x
  FROM wq_results WHERE ActivityStartDate IS NOT NULL AND MonitoringLocationIdentifier IS NOT NULL
)
SELECT CharacteristicName, unit, count(*) AS rows, count(x) AS "values", avg(x) AS mean, stddev_samp(x) AS stddev,
  min(x) AS min, quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.5) AS median, quantile_disc(x, 0.75) AS q3,
  max(x) AS max
FROM v GROUP BY CharacteristicName, unit"""

STATE_SAMPLE_COVERAGE_SQL = f"""{STATE_WITH}
SELECT State, date_trunc('month', ActivityStartDate)::DATE AS month, count(*) AS samples,
  count(DISTINCT MonitoringLocationIdentifier) AS sites, count(*) FILTER (WHERE storm = 1) AS storm_samples
FROM attached GROUP BY State, month"""

MONTHLY_STATE_MEANS_SQL = f"""{STATE_WITH}
SELECT State, date_trunc('month', ActivityStartDate)::DATE AS month, count(*) AS samples,
  avg(temperature) AS mean_temperature, avg(conductance) AS mean_conductance, avg(oxygen) AS mean_oxygen,
  avg(pH) AS mean_pH
FROM attached GROUP BY State, month"""

STORM_EFFECT_BY_STATE_SQL = f"""{STATE_WITH}
SELECT State, count(*) FILTER (WHERE storm = 0) AS routine_samples, count(*) FILTER (WHERE storm = 1) AS storm_samples,
  avg(pH) FILTER (WHERE storm = 0) AS routine_mean_pH, avg(pH) FILTER (WHERE storm = 1) AS storm_mean_pH,
  avg(pH) FILTER (WHERE storm = 1) - avg(pH) FILTER (WHERE storm = 0) AS difference
FROM attached GROUP BY State"""

SCALE_FEATURES_PER_SPLIT_SQL = f"""{STATE_WITH},
{IMPUTED_CTE}
SELECT ActivityStartDate, MonitoringLocationIdentifier, split,
  {_scaled('temperature', 'split')} AS temperature_scaled,
  {_scaled('conductance', 'split')} AS conductance_scaled,
  {_scaled('oxygen', 'split')} AS oxygen_scaled,
  {_scaled('storm', 'split')} AS storm_scaled,
  pH
FROM imputed"""

BASELINE_METRICS_SQL = f"""{STATE_WITH},
{IMPUTED_CTE},
p AS (SELECT avg(CAST(pH AS DOUBLE)) AS p FROM imputed WHERE split = 'train')
SELECT split, count(*) AS samples, sqrt(avg(power(CAST(pH AS DOUBLE) - p, 2))) AS RMSE,
  CASE WHEN var_pop(CAST(pH AS DOUBLE)) = 0 THEN NULL
       ELSE 1 - avg(power(CAST(pH AS DOUBLE) - p, 2)) / var_pop(CAST(pH AS DOUBLE)) END AS R2
FROM imputed CROSS JOIN p GROUP BY split"""

CLEAN_SAMPLES_SQL = f"""{SAMPLES_WITH}
SELECT ActivityStartDate, MonitoringLocationIdentifier, temperature, conductance, oxygen, storm, pH FROM samples"""

_NAME, _UNIT = f"lower({_trim('CharacteristicName')})", f"lower({_trim('ResultMeasureUnitCode')})"

HARMONISE_RESULTS_SQL = f"""WITH units(measure, unit, factor, shift) AS (VALUES
  ('Temperature, water', 'deg c', 1.0::DOUBLE, 0), ('Temperature, water', 'deg f', 5::DOUBLE / 9, 32),
  ('Specific conductance', 'us/cm @25c', 1, 0), ('Specific conductance', 'us/cm', 1, 0),
  ('Specific conductance', 'umho/cm', 1, 0), ('Specific conductance', 'ms/cm', 1000, 0),
  ('Oxygen', 'mg/l', 1, 0), ('pH', 'std units', 1, 0)
), named AS (
  SELECT w.*, m.measure,
    CASE WHEN m.measure = 'pH' AND ResultMeasureValue = 'None' THEN 0
         WHEN m.measure = 'pH' AND ResultMeasureValue = 'Mild' THEN 3
         WHEN m.measure = 'pH' AND ResultMeasureValue = 'Moderate' THEN 5
         ELSE {_number('ResultMeasureValue', 'DOUBLE')} END AS x
  FROM wq_results w JOIN (SELECT DISTINCT measure FROM units) m ON {_NAME} = lower(m.measure)
)
SELECT ResultIdentifier, LastUpdated, export_file, n.measure, (x - shift) * factor AS value,
  CASE WHEN u.unit IS NULL THEN 'bad_unit' WHEN ResultMeasureValue IS NULL THEN 'no_value'
       WHEN x IS NULL THEN 'unreadable' END AS reason
FROM named n LEFT JOIN units u ON u.measure = n.measure AND u.unit = {_UNIT}"""

STORM_RESPONSE_SQL = f"""{SAMPLES_WITH},
storms AS (
  SELECT s.*, (SELECT max(r.ActivityStartDate) FROM samples r WHERE r.storm = 0
    AND r.MonitoringLocationIdentifier = s.MonitoringLocationIdentifier
    AND r.ActivityStartDate < s.ActivityStartDate) AS routine_date
  FROM samples s WHERE s.storm = 1
)
SELECT s.ActivityStartDate, s.MonitoringLocationIdentifier, s.routine_date,
  CAST(s.ActivityStartDate - s.routine_date AS INTEGER) AS days,
  s.temperature::DOUBLE - r.temperature::DOUBLE, s.conductance::DOUBLE - r.conductance::DOUBLE,
  s.oxygen::DOUBLE - r.oxygen::DOUBLE, s.pH::DOUBLE - r.pH::DOUBLE
FROM storms s LEFT JOIN samples r ON r.MonitoringLocationIdentifier = s.MonitoringLocationIdentifier
  AND r.ActivityStartDate = s.routine_date"""

READINGS_WITH = f"""WITH harmonised AS ({HARMONISE_RESULTS_SQL}),
latest AS (
  SELECT DISTINCT ResultIdentifier, LastUpdated, export_file, ActivityStartDate AS day, MonitoringLocationIdentifier AS site
  FROM wq_results
  QUALIFY rank() OVER (PARTITION BY ResultIdentifier ORDER BY LastUpdated DESC, export_file DESC) = 1
),
readings AS (
  SELECT DISTINCT ResultIdentifier, day, site, measure, value
  FROM harmonised JOIN latest USING (ResultIdentifier, LastUpdated, export_file)
  WHERE value IS NOT NULL AND day IS NOT NULL AND site IS NOT NULL
)"""

UNUSUAL_READINGS_SQL = f"""{READINGS_WITH},
usual AS (SELECT site, measure, quantile_disc(value, 0.5) AS m FROM readings GROUP BY ALL HAVING count(*) >= 10),
spread AS (SELECT site, measure, quantile_disc(abs(value - m), 0.5) AS d FROM readings JOIN usual USING (site, measure) GROUP BY ALL)
SELECT ResultIdentifier, day, site, measure, value, m, CASE WHEN d > 0 THEN (value - m) / (1.4826 * d) END AS score
FROM readings JOIN usual USING (site, measure) JOIN spread USING (site, measure)
WHERE CASE WHEN d > 0 THEN abs((value - m) / (1.4826 * d)) > 3 ELSE value <> m END"""

SITE_TRENDS_SQL = f"""{READINGS_WITH},
monthly AS (
  SELECT site, measure, year(day) AS y, month(day) AS m, quantile_disc(value, 0.5) AS x FROM readings GROUP BY ALL
),
pairs AS (
  SELECT a.site, a.measure, b.x - a.x AS change, b.y - a.y AS years
  FROM monthly a JOIN monthly b ON a.site = b.site AND a.measure = b.measure AND a.m = b.m AND a.y < b.y
),
variance AS (
  SELECT site, measure, sum(n * (n - 1) * (2 * n + 5) / 18) AS v
  FROM (SELECT site, measure, m, count(*) AS n FROM monthly GROUP BY ALL) GROUP BY ALL
),
scores AS (
  SELECT site, measure, count(*) AS pairs, sum(sign(change))::BIGINT AS score, round(median(change / years), 6) AS slope
  FROM pairs GROUP BY ALL
)
SELECT site, measure, pairs, score, slope, CASE WHEN score = 0 THEN 0 ELSE (score - sign(score)) / sqrt(v) END AS z
FROM scores JOIN variance USING (site, measure)"""

NEIGHBOUR_CONTRAST_SQL = f"""{READINGS_WITH},
locations AS ({RESOLVE_SITE_LOCATIONS_SQL}),
sites AS (
  SELECT site, quantile_disc(value, 0.5) AS ph, any_value(lon) AS lon, any_value(lat) AS lat
  FROM readings JOIN locations ON MonitoringLocationIdentifier = site WHERE measure = 'pH' GROUP BY site
),
near AS (
  SELECT a.site, b.ph, 2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) AS km
  FROM sites a JOIN sites b ON a.site <> b.site
  QUALIFY row_number() OVER (PARTITION BY a.site ORDER BY km, b.site) <= 5
)
SELECT site, any_value(s.ph), count(km)::INTEGER, max(km), quantile_disc(n.ph, 0.5), any_value(s.ph) - quantile_disc(n.ph, 0.5)
FROM sites s LEFT JOIN near n USING (site) GROUP BY site"""

ORACLES = {
    "unusual_readings": UNUSUAL_READINGS_SQL,
    "site_trends": SITE_TRENDS_SQL,
    "neighbour_contrast": NEIGHBOUR_CONTRAST_SQL,
    "harmonise_results": HARMONISE_RESULTS_SQL,
    "storm_response": STORM_RESPONSE_SQL,
    "clean_samples": CLEAN_SAMPLES_SQL,
    "unit_counts": UNIT_COUNTS_SQL,
    "junk_value_report": JUNK_VALUE_REPORT_SQL,
    "characteristic_name_variants": CHARACTERISTIC_NAME_VARIANTS_SQL,
    "unit_mismatch_report": UNIT_MISMATCH_REPORT_SQL,
    "site_completeness": SITE_COMPLETENESS_SQL,
    "repeated_readings": REPEATED_READINGS_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "revision_history": REVISION_HISTORY_SQL,
    "consolidate_exports": CONSOLIDATE_EXPORTS_SQL,
    "rename_single_export": RENAME_SINGLE_EXPORT_SQL,
    "csv_round_trip": CONSOLIDATE_EXPORTS_SQL,
    "deduplicate_results": DEDUPLICATE_RESULTS_SQL,
    "latest_result_versions": LATEST_RESULT_VERSIONS_SQL,
    "quarantine_bad_results": QUARANTINE_BAD_RESULTS_SQL,
    "audit_exports": AUDIT_EXPORTS_SQL,
    "resolve_site_locations": RESOLVE_SITE_LOCATIONS_SQL,
    "geocode_states": GEOCODE_STATES_SQL,
    "parse_site_responses": PARSE_SITE_RESPONSES_SQL,
    "parse_geocode_responses": PARSE_GEOCODE_RESPONSES_SQL,
    "lookup_failure_report": LOOKUP_FAILURE_REPORT_SQL,
    "site_location_history": SITE_LOCATION_HISTORY_SQL,
    "site_lookup_keys": SITE_LOOKUP_KEYS_SQL,
    "geocode_lookup_keys": GEOCODE_LOOKUP_KEYS_SQL,
    "unresolved_sites": UNRESOLVED_SITES_SQL,
    "collect_sample_lists": COLLECT_SAMPLE_LISTS_SQL,
    "split_samples": SPLIT_SAMPLES_SQL,
    "range_violations": RANGE_VIOLATIONS_SQL,
    "bound_failures": BOUND_FAILURES_SQL,
    "null_label_count": NULL_LABEL_COUNT_SQL,
    "top_sites_by_samples": TOP_SITES_BY_SAMPLES_SQL,
    "characteristic_summary": CHARACTERISTIC_SUMMARY_SQL,
    "state_sample_coverage": STATE_SAMPLE_COVERAGE_SQL,
    "monthly_state_means": MONTHLY_STATE_MEANS_SQL,
    "storm_effect_by_state": STORM_EFFECT_BY_STATE_SQL,
    "scale_features_per_split": SCALE_FEATURES_PER_SPLIT_SQL,
    "baseline_metrics": BASELINE_METRICS_SQL,
}
