r"""The jobs' results stated as plain SQL (DuckDB dialect), for checking the Spark jobs against.

Each constant is one SELECT over the source tables registered as views under
their own names (``event_log``, ``experiment_registry``, ``registry_changes``,
``job_logs``, ``timing_report``), with the jobs' default parameters inlined.
The Spark jobs are built from DataFrame operations; these statements say the
same thing a second, independent way.

DuckDB's JSON functions are strict where Spark's ``get_json_object`` is
lenient, so payloads first go through ``LENIENT_PAYLOAD``: valid JSON as
is, single-quoted JSON with its quotes swapped, and JSON followed by other
text cut after its closing brace; anything else is NULL.
"""

from __future__ import annotations

# A payload as the lenient reader sees it, or NULL when it holds no JSON value.
LENIENT_PAYLOAD = r"""CASE
  WHEN json_valid(event_properties) THEN event_properties
  WHEN NOT contains(event_properties, '"') AND json_valid(replace(event_properties, '''', '"'))
    THEN replace(event_properties, '''', '"')
  WHEN json_valid(regexp_extract(event_properties, '^\s*(\{.*\})', 1))
    THEN regexp_extract(event_properties, '^\s*(\{.*\})', 1)
END"""

# Exposure pairs with the default parameters (as_of 2025-03-31), carrying extra columns.
_PAIRS = rf"""ev AS (
  SELECT *, {LENIENT_PAYLOAD} AS payload FROM event_log
  WHERE event_type = 'experiment:expose' AND event_time >= TIMESTAMP '2025-01-01'
), live AS (
  SELECT * FROM experiment_registry
  WHERE status = 'running' OR date_created >= DATE '2025-03-31' - 90
), x AS (
  SELECT live.id AS experiment_id, live.name AS experiment_name, live.status AS status,
         ev.session_id, ev.user_id, json_extract_string(ev.payload, '$.variant_id') AS variant_id,
         ev.event_time AS exposure_time, ev.event_id, ev.platform, ev.app_version, ev.ingested_at,
         live.date_created, live.variants
  FROM ev JOIN live ON live.name = json_extract_string(ev.payload, '$.experiment_id')
)"""

_SEVEN = "experiment_id, experiment_name, status, session_id, user_id, variant_id, exposure_time"

EXPERIMENT_EXPOSURES_SQL = f"WITH {_PAIRS}\nSELECT {_SEVEN} FROM x"

EXPOSURES_AS_OF_TODAY_SQL = rf"""WITH ev AS (
  SELECT *, {LENIENT_PAYLOAD} AS payload FROM event_log
  WHERE event_type = 'experiment:expose' AND event_time >= TIMESTAMP '2025-01-01'
), live AS (
  SELECT * FROM experiment_registry WHERE status = 'running' OR date_created >= current_date - 90
)
SELECT live.id AS experiment_id, live.name AS experiment_name, live.status, ev.session_id, ev.user_id,
       json_extract_string(ev.payload, '$.variant_id') AS variant_id, ev.event_time AS exposure_time
FROM ev JOIN live ON live.name = json_extract_string(ev.payload, '$.experiment_id')"""

DEDUPLICATED_EXPOSURES_SQL = rf"""WITH once AS (
  SELECT * FROM event_log QUALIFY row_number() OVER (PARTITION BY event_id) = 1
), ev AS (
  SELECT *, {LENIENT_PAYLOAD} AS payload FROM once
  WHERE event_type = 'experiment:expose' AND event_time >= TIMESTAMP '2025-01-01'
), live AS (
  SELECT * FROM experiment_registry
  WHERE status = 'running' OR date_created >= DATE '2025-03-31' - 90
)
SELECT ev.event_id, live.id AS experiment_id, live.name AS experiment_name, live.status,
       ev.session_id, ev.user_id, json_extract_string(ev.payload, '$.variant_id') AS variant_id,
       ev.event_time AS exposure_time
FROM ev JOIN live ON live.name = json_extract_string(ev.payload, '$.experiment_id')"""

EXPOSURE_EVENTS_ONLY_SQL = "SELECT * FROM event_log WHERE event_type = 'experiment:expose'"

EVENTS_SINCE_SQL = "SELECT * FROM event_log WHERE event_time >= TIMESTAMP '2025-01-01'"

ACTIVE_OR_RECENT_EXPERIMENTS_SQL = """SELECT id, name, status, date_created, DATE '2024-12-31' AS cutoff
FROM experiment_registry WHERE status = 'running' OR date_created >= DATE '2024-12-31'"""

PAYLOAD_FIELDS_SQL = f"""WITH p AS (SELECT event_id, event_type, {LENIENT_PAYLOAD} AS payload FROM event_log)
SELECT event_id, event_type, json_extract_string(payload, '$.experiment_id') AS experiment_key,
       json_extract_string(payload, '$.variant_id') AS variant_id
FROM p"""

EVENTS_JOINED_TO_REGISTRY_SQL = f"""WITH p AS (SELECT *, {LENIENT_PAYLOAD} AS payload FROM event_log)
SELECT p.event_id, p.event_type, p.event_time, r.id, r.name
FROM p JOIN experiment_registry r ON r.name = json_extract_string(p.payload, '$.experiment_id')"""

EXPOSURES_UNFILTERED_SQL = f"""WITH p AS (SELECT *, {LENIENT_PAYLOAD} AS payload FROM event_log)
SELECT r.id AS experiment_id, r.name AS experiment_name, r.status, p.session_id, p.user_id,
       json_extract_string(p.payload, '$.variant_id') AS variant_id, p.event_time AS exposure_time
FROM p JOIN experiment_registry r ON r.name = json_extract_string(p.payload, '$.experiment_id')"""

_FIRSTS = """firsts AS (
  SELECT experiment_id, user_id, exposure_time AS first_exposure_time, variant_id AS first_variant,
         session_id AS first_session_id
  FROM x WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY experiment_id, user_id
                             ORDER BY exposure_time, variant_id NULLS LAST, session_id NULLS LAST) = 1
), per_user AS (
  SELECT experiment_id, user_id, count(*) AS exposures, count(DISTINCT variant_id) AS variants
  FROM x WHERE user_id IS NOT NULL GROUP BY experiment_id, user_id
), first_exposures AS (
  SELECT f.*, u.exposures, u.variants FROM firsts f JOIN per_user u USING (experiment_id, user_id)
)"""

FIRST_EXPOSURE_PER_USER_SQL = f"""WITH {_PAIRS}, {_FIRSTS}
SELECT experiment_id, user_id, first_exposure_time, first_variant, first_session_id, exposures, variants
FROM first_exposures"""

USER_EXPOSURE_HISTORY_SQL = f"""WITH {_PAIRS}, {_FIRSTS}
SELECT user_id, count(*) AS experiments,
       list({{'experiment_id': experiment_id, 'first_variant': first_variant,
              'first_exposure_time': first_exposure_time}} ORDER BY first_exposure_time, experiment_id) AS history
FROM first_exposures GROUP BY user_id"""

VARIANT_PURCHASE_CONVERSION_SQL = f"""WITH {_PAIRS}, {_FIRSTS}, buys AS (
  SELECT user_id, max(event_time) AS last_purchase FROM event_log
  WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id
)
SELECT f.experiment_id, f.first_variant AS variant_id, count(*) AS users,
       count(*) FILTER (WHERE b.last_purchase >= f.first_exposure_time) AS converted,
       CAST(count(*) FILTER (WHERE b.last_purchase >= f.first_exposure_time) AS DOUBLE) / count(*) AS rate
FROM first_exposures f LEFT JOIN buys b USING (user_id)
WHERE f.first_variant IS NOT NULL
GROUP BY f.experiment_id, f.first_variant"""

VARIANT_FUNNEL_SQL = f"""WITH {_PAIRS}, {_FIRSTS}, steps AS (
  SELECT user_id,
         max(event_time) FILTER (WHERE event_type = 'checkout:start') AS last_checkout,
         max(event_time) FILTER (WHERE event_type = 'purchase') AS last_purchase
  FROM event_log WHERE event_type IN ('checkout:start', 'purchase') AND user_id IS NOT NULL GROUP BY user_id
), counted AS (
  SELECT f.experiment_id, f.first_variant AS variant_id, count(*) AS users,
         count(*) FILTER (WHERE s.last_checkout >= f.first_exposure_time) AS step_1,
         count(*) FILTER (WHERE s.last_purchase >= f.first_exposure_time) AS step_2
  FROM first_exposures f LEFT JOIN steps s USING (user_id)
  WHERE f.first_variant IS NOT NULL
  GROUP BY f.experiment_id, f.first_variant
)
SELECT experiment_id, variant_id, users, step_1, step_2,
       CAST(step_1 AS DOUBLE) / users AS step_1_rate, CAST(step_2 AS DOUBLE) / users AS step_2_rate
FROM counted"""

ORDERED_VARIANT_FUNNEL_SQL = f"""WITH {_PAIRS}, {_FIRSTS}, checkout AS (
  SELECT user_id, event_time FROM event_log WHERE event_type = 'checkout:start' AND user_id IS NOT NULL
), purchase AS (
  SELECT user_id, event_time FROM event_log WHERE event_type = 'purchase' AND user_id IS NOT NULL
), counted AS (
  SELECT f.experiment_id, f.first_variant AS variant_id, count(*) AS users,
         count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM checkout c WHERE c.user_id = f.user_id AND c.event_time >= f.first_exposure_time)) AS step_1,
         count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM checkout c JOIN purchase p ON p.user_id = c.user_id AND p.event_time >= c.event_time
           WHERE c.user_id = f.user_id AND c.event_time >= f.first_exposure_time)) AS step_2
  FROM first_exposures f
  WHERE f.first_variant IS NOT NULL
  GROUP BY f.experiment_id, f.first_variant
)
SELECT experiment_id, variant_id, users, step_1, step_2,
       CAST(step_1 AS DOUBLE) / users AS step_1_rate, CAST(step_2 AS DOUBLE) / users AS step_2_rate
FROM counted"""

EXPOSURE_COUNTS_BY_VARIANT_SQL = f"""WITH {_PAIRS}
SELECT experiment_id, variant_id, count(*) AS exposures, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) FILTER (WHERE session_id <> -1) AS sessions
FROM x GROUP BY experiment_id, variant_id"""

DAILY_EXPOSURES_SQL = f"""WITH {_PAIRS}
SELECT experiment_id, CAST(exposure_time AS DATE) AS day, count(*) AS exposures,
       count(DISTINCT user_id) AS users
FROM x GROUP BY experiment_id, CAST(exposure_time AS DATE)"""

STREAMING_DAILY_EXPOSURES_SQL = f"""WITH {_PAIRS}
SELECT experiment_id, CAST(exposure_time AS DATE) AS day, count(*) AS exposures
FROM x GROUP BY experiment_id, CAST(exposure_time AS DATE)"""

MULTI_VARIANT_USERS_SQL = f"""WITH {_PAIRS}
SELECT experiment_id, user_id, list_sort(list_distinct(list(variant_id))) AS variants, count(*) AS exposures
FROM x WHERE user_id IS NOT NULL AND variant_id IS NOT NULL
GROUP BY experiment_id, user_id HAVING count(DISTINCT variant_id) >= 2"""

EXPERIMENT_EXPOSURE_SUMMARY_SQL = f"""WITH {_PAIRS}
SELECT experiment_id, any_value(experiment_name) AS experiment_name, any_value(status) AS status,
       count(*) AS exposures, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) FILTER (WHERE session_id <> -1) AS sessions,
       count(DISTINCT variant_id) AS variants, min(exposure_time) AS first_exposure,
       max(exposure_time) AS last_exposure
FROM x GROUP BY experiment_id"""

TOP_EXPERIMENTS_BY_EXPOSURES_SQL = f"""WITH {_PAIRS}, c AS (
  SELECT experiment_id, any_value(experiment_name) AS experiment_name, count(*) AS exposures
  FROM x GROUP BY experiment_id
)
SELECT CAST(row_number() OVER (ORDER BY exposures DESC, experiment_id) AS INTEGER) AS rank,
       experiment_id, experiment_name, exposures
FROM c ORDER BY exposures DESC, experiment_id LIMIT 20"""

EXPOSURES_BY_PLATFORM_SQL = f"""WITH {_PAIRS}
SELECT experiment_id, variant_id, platform, count(*) AS exposures
FROM x GROUP BY experiment_id, variant_id, platform"""

EXPOSURES_BEFORE_CREATION_SQL = f"""WITH {_PAIRS}
SELECT experiment_id, any_value(date_created) AS date_created, count(*) AS early_exposures,
       min(exposure_time) AS earliest
FROM x WHERE CAST(exposure_time AS DATE) < date_created GROUP BY experiment_id"""

LATE_ARRIVING_EXPOSURES_SQL = f"""WITH {_PAIRS}, lag AS (
  SELECT experiment_id, (epoch_us(ingested_at) - epoch_us(exposure_time)) / 1000000.0 AS lag_seconds FROM x
)
SELECT experiment_id, count(*) AS exposures, count(*) FILTER (WHERE lag_seconds > 86400) AS late,
       count(*) FILTER (WHERE lag_seconds < 0) AS early, CAST(max(lag_seconds) AS DOUBLE) AS max_lag_seconds
FROM lag GROUP BY experiment_id"""

UNDECLARED_VARIANTS_SQL = f"""WITH {_PAIRS}
SELECT experiment_id, variant_id, count(*) AS exposures
FROM x WHERE variant_id IS NULL OR NOT coalesce(list_contains(variants, variant_id), false)
GROUP BY experiment_id, variant_id"""

APPROX_FREQUENT_EXPERIMENT_KEYS_SQL = f"""WITH k AS (
  SELECT json_extract_string({LENIENT_PAYLOAD}, '$.experiment_id') AS experiment_key
  FROM event_log WHERE event_type = 'experiment:expose'
), c AS (
  SELECT experiment_key, count(*) AS events_estimate FROM k WHERE experiment_key IS NOT NULL
  GROUP BY experiment_key
)
SELECT experiment_key, events_estimate FROM c
WHERE events_estimate >= 0.01 * (SELECT sum(events_estimate) FROM c)"""

_FOLD = r"lower(regexp_replace({}, '^\s+|\s+$', '', 'g'))"

EVENT_TYPE_INVENTORY_SQL = f"""SELECT event_type, count(*) AS events, count(DISTINCT user_id) AS users,
       event_type = 'experiment:expose' AS exact_match,
       {_FOLD.format('event_type')} = 'experiment:expose' AS folded_match
FROM event_log GROUP BY event_type"""

_CATEGORIES = f"""e AS (
  SELECT event_id, ingested_at, event_properties, user_id, event_time, {LENIENT_PAYLOAD} AS payload
  FROM event_log WHERE event_type = 'experiment:expose'
), k AS (
  SELECT *, json_extract_string(payload, '$.experiment_id') AS key,
         CASE WHEN event_properties IS NULL THEN 'missing'
              WHEN payload IS NULL THEN 'unparseable'
              WHEN json_extract_string(payload, '$.experiment_id') IS NULL THEN 'no_key' END AS problem
  FROM e
)"""

PAYLOAD_QUALITY_REPORT_SQL = f"""WITH {_CATEGORIES}, c AS (
  SELECT coalesce(problem, CASE WHEN key IN (SELECT name FROM experiment_registry WHERE name IS NOT NULL)
                                THEN 'matched' ELSE 'unknown' END) AS category
  FROM k
)
SELECT category, count(*) AS events, count(*) / sum(count(*)) OVER () AS share
FROM c GROUP BY category"""

QUARANTINE_BAD_PAYLOADS_SQL = f"""WITH {_CATEGORIES}
SELECT event_id, ingested_at, event_properties, problem AS reason FROM k WHERE problem IS NOT NULL"""

UNKNOWN_EXPERIMENT_KEYS_SQL = f"""WITH {_CATEGORIES}, agg AS (
  SELECT key AS experiment_key, count(*) AS events, count(DISTINCT user_id) AS users,
         min(event_time) AS first_seen, max(event_time) AS last_seen
  FROM k WHERE key IS NOT NULL
    AND key NOT IN (SELECT name FROM experiment_registry WHERE name IS NOT NULL)
  GROUP BY key
)
SELECT experiment_key, events, users, first_seen, last_seen,
       experiment_key IN (SELECT id FROM experiment_registry) AS is_registry_id,
       {_FOLD.format('experiment_key')} IN (
         SELECT {_FOLD.format('name')} FROM experiment_registry WHERE name IS NOT NULL) AS folded_match
FROM agg"""

REDELIVERED_EVENTS_SQL = """WITH per_day AS (
  SELECT event_id, CAST(ingested_at AS DATE) AS day, count(*) AS n FROM event_log GROUP BY ALL
), d AS (
  SELECT *, count(*) OVER (PARTITION BY event_id) AS days FROM per_day
)
SELECT day, CAST(sum(n) AS BIGINT) AS rows, count(*) AS events, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       count(*) FILTER (WHERE days > 1) AS cross_day
FROM d GROUP BY day"""

EVENT_LOG_VALIDATION_SQL = """SELECT event_id, ingested_at,
       CASE WHEN event_id IS NULL THEN 'event_id missing'
            WHEN event_type IS NULL THEN 'event_type missing'
            ELSE 'event_time missing' END AS reason
FROM event_log WHERE event_id IS NULL OR event_type IS NULL OR event_time IS NULL"""

SCAN_REGISTRY_BY_NAME_SQL = "SELECT * FROM experiment_registry"

REGISTRY_NAME_CONFLICTS_SQL = """SELECT name, count(*) AS ids, list_sort(list(id)) AS id_list,
       count(*) FILTER (WHERE status = 'running') AS running
FROM experiment_registry WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2"""

REGISTRY_VALIDATION_SQL = rf"""WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY name) AS same_name FROM experiment_registry
), p AS (
  SELECT id, list_filter([
    CASE WHEN name IS NULL THEN 'name_null' END,
    CASE WHEN name <> regexp_replace(name, '^\s+|\s+$', '', 'g') THEN 'name_untrimmed' END,
    CASE WHEN name IS NOT NULL AND same_name > 1 THEN 'name_shared' END,
    CASE WHEN status IS NULL THEN 'status_null' END,
    CASE WHEN status NOT IN ('running', 'stopped', 'draft', 'archived') THEN 'status_unknown' END,
    CASE WHEN date_created IS NULL THEN 'date_null' END,
    CASE WHEN date_created > DATE '2025-03-31' THEN 'date_future' END
  ], lambda v: v IS NOT NULL) AS problems
  FROM r
)
SELECT id, problems FROM p WHERE len(problems) > 0"""


def _merged_registry(change_filter: str = "TRUE") -> str:
    """The registry after the latest change per id, over changes passing ``change_filter``."""
    return f"""latest AS (
  SELECT * FROM registry_changes WHERE {change_filter}
  QUALIFY row_number() OVER (PARTITION BY experiment_key ORDER BY change_id DESC) = 1
), merged AS (
  SELECT coalesce(r.id, c.experiment_key) AS id,
         CASE WHEN c.experiment_key IS NOT NULL THEN c.name ELSE r.name END AS name,
         CASE WHEN c.experiment_key IS NOT NULL THEN c.status ELSE r.status END AS status,
         CASE WHEN c.experiment_key IS NOT NULL THEN c.date_created ELSE r.date_created END AS date_created,
         CASE WHEN c.experiment_key IS NOT NULL THEN c.changed_at ELSE r.updated_at END AS updated_at,
         r.owner, r.variants
  FROM experiment_registry r FULL OUTER JOIN latest c ON r.id = c.experiment_key
  WHERE c.experiment_key IS NULL OR c.op = 'upsert'
)"""


REGISTRY_APPLY_CHANGES_SQL = f"WITH {_merged_registry()}\nSELECT * FROM merged"

_SNAPSHOT_FILTER = "changed_at <= TIMESTAMP '2025-04-05 00:00:00'"

REGISTRY_SNAPSHOT_AS_OF_SQL = f"WITH {_merged_registry(_SNAPSHOT_FILTER)}\nSELECT * FROM merged"

EXPOSURES_ON_MERGED_REGISTRY_SQL = f"""WITH {_merged_registry()}, ev AS (
  SELECT *, {LENIENT_PAYLOAD} AS payload FROM event_log
  WHERE event_type = 'experiment:expose' AND event_time >= TIMESTAMP '2025-01-01'
), live AS (
  SELECT * FROM merged WHERE status = 'running' OR date_created >= DATE '2025-04-10' - 90
)
SELECT live.id AS experiment_id, live.name AS experiment_name, live.status, ev.session_id, ev.user_id,
       json_extract_string(ev.payload, '$.variant_id') AS variant_id, ev.event_time AS exposure_time
FROM ev JOIN live ON live.name = json_extract_string(ev.payload, '$.experiment_id')"""

REGISTRY_HISTORY_SQL = """WITH steps AS (
  SELECT id, CAST(-1 AS BIGINT) AS seq, 'upsert' AS op, name, status, date_created, updated_at AS valid_from
  FROM experiment_registry
  UNION ALL
  SELECT DISTINCT experiment_key, change_id, op, name, status, date_created, changed_at FROM registry_changes
), w AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY seq) AS valid_to FROM steps
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY seq) AS INTEGER) AS version, name, status,
       date_created, valid_from, valid_to, valid_to IS NULL AS is_current
FROM w WHERE op = 'upsert'"""

EXPOSURES_PARTITIONED_BY_DAY_SQL = f"WITH {_PAIRS}\nSELECT {_SEVEN}, CAST(exposure_time AS DATE) AS exposure_date FROM x"

EXPOSURES_WRITTEN_COUNT_SQL = f"WITH {_PAIRS}\nSELECT count(*) AS rows FROM x"

# Result files parsed into runs; ``files`` keeps every file, ``runs`` those with a duration.
_RUNS = r"""files AS (
  SELECT log_path,
         regexp_replace(regexp_extract(log_path, '([^/]*)$', 1), '\.txt$', '') AS name,
         CASE WHEN starts_with(regexp_replace(content, '^\x{FEFF}?\s*', ''), 'OK') THEN 'OK'
              WHEN starts_with(regexp_replace(content, '^\x{FEFF}?\s*', ''), 'CRASH') THEN 'CRASH' END AS status,
         TRY_CAST(nullif(regexp_extract(content, '([0-9.]+)s', 1), '') AS DOUBLE) AS seconds,
         content, modified_at
  FROM job_logs
), runs AS (
  SELECT log_path, name, status, seconds,
         CASE WHEN status = 'CRASH' AND regexp_matches(content, '\r?\n\r?\n')
              THEN regexp_extract(content, '(?s)\r?\n\r?\n(.*)$', 1) END AS error,
         modified_at
  FROM files WHERE seconds IS NOT NULL
), updates AS (
  SELECT name, seconds, log_path FROM runs WHERE status = 'OK'
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY modified_at DESC, log_path DESC) = 1
), refreshed AS (
  SELECT t.name, CASE WHEN u.name IS NOT NULL THEN u.seconds ELSE t.seconds END AS seconds,
         t.compute, t.connector, t.materialization, u.name IS NOT NULL AS changed,
         t.seconds AS old_seconds, u.log_path AS source_path
  FROM timing_report t LEFT JOIN updates u ON t.name = u.name
)"""

PARSE_RUN_LOGS_SQL = f"WITH {_RUNS}\nSELECT log_path, name, status, seconds, error, modified_at FROM runs"

REFRESH_REPORT_TIMES_SQL = f"""WITH {_RUNS}
SELECT name, seconds, compute, connector, materialization, changed FROM refreshed"""

REPORT_UPDATE_FROM_LOGS_SQL = f"""WITH {_RUNS}
SELECT name, seconds, compute, connector, materialization FROM refreshed"""

REPORT_TIME_CHANGES_SQL = f"""WITH {_RUNS}
SELECT name, old_seconds, seconds AS new_seconds,
       CASE WHEN old_seconds IS NOT NULL AND old_seconds <> 0 THEN seconds / old_seconds END AS ratio,
       source_path
FROM refreshed WHERE changed"""

LATEST_RUN_PER_JOB_SQL = f"""WITH {_RUNS}, ranked AS (
  SELECT *, count(*) OVER (PARTITION BY name) AS runs,
         row_number() OVER (PARTITION BY name ORDER BY modified_at DESC, log_path DESC) AS rn
  FROM runs
)
SELECT name, log_path, status, seconds, modified_at, runs FROM ranked WHERE rn = 1"""

JOB_RUN_STATS_SQL = f"""WITH {_RUNS}
SELECT name, count(*) AS runs, count(*) FILTER (WHERE status = 'OK') AS ok,
       count(*) FILTER (WHERE status = 'CRASH') AS crash, count(*) FILTER (WHERE status IS NULL) AS other,
       min(seconds) FILTER (WHERE status = 'OK') AS min_seconds,
       max(seconds) FILTER (WHERE status = 'OK') AS max_seconds,
       avg(seconds) FILTER (WHERE status = 'OK') AS mean_seconds,
       median(seconds) FILTER (WHERE status = 'OK') AS median_seconds
FROM runs GROUP BY name"""

CRASH_REASONS_SQL = rf"""WITH {_RUNS}, r AS (
  SELECT name, modified_at,
         list_filter(list_transform(string_split_regex(error, '\r?\n'),
                                    lambda l: regexp_replace(l, '^\s+|\s+$', '', 'g')), lambda l: l <> '') AS lines
  FROM runs WHERE status = 'CRASH' AND error IS NOT NULL
)
SELECT lines[-1] AS reason, count(*) AS crashes, count(DISTINCT name) AS jobs, max(modified_at) AS last_seen
FROM r WHERE len(lines) > 0 GROUP BY lines[-1]"""

REPORT_COVERAGE_SQL = f"""WITH {_RUNS}, per_name AS (
  SELECT name, count(*) AS files, count(*) FILTER (WHERE seconds IS NOT NULL AND status = 'OK') AS ok_runs
  FROM files GROUP BY name
), reported AS (SELECT DISTINCT name FROM timing_report)
SELECT coalesce(r.name, f.name) AS name, r.name IS NOT NULL AS in_report,
       coalesce(f.files, 0) AS files, coalesce(f.ok_runs, 0) AS ok_runs
FROM reported r FULL OUTER JOIN per_name f ON r.name = f.name"""

TIMING_BY_PATH_SQL = """SELECT compute, connector, materialization, count(*) AS jobs, count(seconds) AS timed,
       min(seconds) AS fastest, max(seconds) AS slowest, median(seconds) AS median_seconds
FROM timing_report GROUP BY compute, connector, materialization"""

RUN_STATUS_BY_DAY_SQL = f"""WITH {_RUNS}
SELECT CAST(modified_at AS DATE) AS day, count(*) AS files,
       count(*) FILTER (WHERE seconds IS NOT NULL AND status = 'OK') AS ok,
       count(*) FILTER (WHERE seconds IS NOT NULL AND status = 'CRASH') AS crash,
       count(*) FILTER (WHERE seconds IS NOT NULL AND status IS NULL) AS other,
       count(*) FILTER (WHERE seconds IS NULL) AS unparsed
FROM files GROUP BY CAST(modified_at AS DATE)"""

RUN_TIME_TREND_SQL = f"""WITH {_RUNS}
SELECT name, CAST(modified_at AS DATE) AS day, count(*) AS ok_runs, median(seconds) AS median_seconds,
       min(seconds) AS fastest, max(seconds) AS slowest
FROM runs WHERE status = 'OK' GROUP BY name, CAST(modified_at AS DATE)"""
