r"""The results of ``result_jobs`` and ``table_jobs`` stated as plain SQL (DuckDB dialect), for checking the Spark jobs against.

Like ``sql_checks``: one SELECT over the source tables for each job, with the default parameters inlined.
"""

from __future__ import annotations

from exposurekit.plans.sql_checks import _FIRSTS, _PAIRS, EXPERIMENT_EXPOSURES_SQL, LENIENT_PAYLOAD

_USERS = f"""{_PAIRS}, {_FIRSTS}, users AS (
  SELECT experiment_id, user_id, first_variant AS variant_id, first_exposure_time AS t
  FROM first_exposures WHERE first_variant IS NOT NULL
), once AS (
  SELECT DISTINCT event_id, event_type, user_id, event_time FROM event_log WHERE user_id IS NOT NULL
), baselines AS (SELECT id AS experiment_id, variants[1] AS baseline FROM experiment_registry)"""

EXPERIMENT_SCORECARD_SQL = f"""WITH {_USERS}, metrics AS (
  SELECT unnest(['checkout:start', 'purchase', 'page:view']) AS metric
), valued AS (
  SELECT u.experiment_id, u.variant_id, m.metric, u.user_id, count(DISTINCT o.event_id) AS value
  FROM users u CROSS JOIN metrics m
  LEFT JOIN once o ON o.user_id = u.user_id AND o.event_type = m.metric AND o.event_time >= u.t
  GROUP BY ALL
), stats AS (
  SELECT experiment_id, variant_id, metric, count(*) AS users, avg(value) AS mean,
         CASE WHEN count(*) > 1 THEN var_samp(value) END AS variance
  FROM valued GROUP BY ALL
), joined AS (
  SELECT s.*, s.mean - b.mean AS lift,
         1.96 * sqrt(s.variance / s.users + b.variance / b.users) AS margin
  FROM stats s LEFT JOIN baselines r USING (experiment_id)
  LEFT JOIN stats b ON b.experiment_id = s.experiment_id AND b.metric = s.metric
                   AND b.variant_id = r.baseline AND b.variant_id <> s.variant_id
)
SELECT experiment_id, variant_id, metric, users, mean, variance, lift, lift - margin AS lift_low, lift + margin AS lift_high
FROM joined"""

PRE_EXPOSURE_ADJUSTED_RESULTS_SQL = f"""WITH {_USERS}, valued AS (
  SELECT u.experiment_id, u.variant_id, u.user_id,
         CAST(count(DISTINCT o.event_id) FILTER (WHERE o.event_time >= u.t) AS DOUBLE) AS y,
         CAST(count(DISTINCT o.event_id) FILTER (WHERE o.event_time < u.t) AS DOUBLE) AS x
  FROM users u LEFT JOIN once o
    ON o.user_id = u.user_id AND o.event_type = 'purchase' AND o.event_time >= u.t - INTERVAL 14 DAY
  GROUP BY ALL
), slopes AS (
  SELECT experiment_id, CASE WHEN var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) ELSE 0 END AS theta, avg(x) AS mean_x
  FROM valued GROUP BY experiment_id
), adjusted AS (
  SELECT p.*, p.y - s.theta * (p.x - s.mean_x) AS z FROM valued p JOIN slopes s USING (experiment_id)
), stats AS (
  SELECT experiment_id, variant_id, count(*) AS users, avg(y) AS mean, avg(z) AS adjusted_mean,
         CASE WHEN count(*) > 1 THEN var_samp(y) END AS variance, CASE WHEN count(*) > 1 THEN var_samp(z) END AS adjusted_variance
  FROM adjusted GROUP BY ALL
)
SELECT experiment_id, variant_id, users, if(abs(mean) < 1e-9, 0, mean) AS mean,
       if(abs(adjusted_mean) < 1e-9, 0, adjusted_mean) AS adjusted_mean, if(abs(variance) < 1e-9, 0, variance) AS variance,
       if(abs(adjusted_variance) < 1e-9, 0, adjusted_variance) AS adjusted_variance
FROM stats"""

RETENTION_AFTER_EXPOSURE_SQL = f"""WITH {_USERS}, days AS (
  SELECT u.*, d.day, u.t + to_days(d.day) AS start FROM users u CROSS JOIN (SELECT unnest([1, 7, 14, 28]) AS day) d
), counted AS (
  SELECT * FROM days WHERE start + INTERVAL 1 DAY <= (SELECT max(event_time) FROM event_log)
), seen AS (
  SELECT c.*, EXISTS (SELECT 1 FROM once o WHERE o.user_id = c.user_id AND o.event_time >= c.start
                      AND o.event_time < c.start + INTERVAL 1 DAY) AS back
  FROM counted c
)
SELECT experiment_id, variant_id, day, count(*) AS users, count(*) FILTER (WHERE back) AS returned,
       count(*) FILTER (WHERE back) / count(*) AS rate
FROM seen GROUP BY experiment_id, variant_id, day"""

DAILY_EXPERIMENT_MONITOR_SQL = f"""WITH {_USERS}, bought AS (
  SELECT u.experiment_id, u.variant_id, u.user_id, CAST(u.t AS DATE) AS joined, CAST(min(o.event_time) AS DATE) AS converted
  FROM users u LEFT JOIN once o ON o.user_id = u.user_id AND o.event_type = 'purchase' AND o.event_time >= u.t
  GROUP BY ALL
), grid AS (
  SELECT experiment_id, variant_id, CAST(unnest(range(min(joined), DATE '2025-04-01', INTERVAL 1 DAY)) AS DATE) AS day
  FROM bought GROUP BY experiment_id, variant_id
), stats AS (
  SELECT g.*, count(*) FILTER (WHERE b.joined <= g.day) AS users, count(*) FILTER (WHERE b.converted <= g.day) AS converted
  FROM grid g JOIN bought b USING (experiment_id, variant_id) GROUP BY ALL
), compared AS (
  SELECT s.*, s.converted / s.users AS rate, s.converted / s.users - b.converted / b.users AS lift,
         (s.converted + b.converted) / (s.users + b.users) AS p, 1 / s.users + 1 / b.users AS parts
  FROM stats s LEFT JOIN baselines r USING (experiment_id)
  LEFT JOIN stats b ON b.experiment_id = s.experiment_id AND b.day = s.day
                   AND b.variant_id = r.baseline AND b.variant_id <> s.variant_id
), spread AS (SELECT *, nullif(p * (1 - p) * parts, 0) AS v FROM compared
), bounds AS (
  SELECT *, lift - sqrt(v * (v + 0.001) / 0.001 * ln((v + 0.001) / (v * 0.05 * 0.05))) AS lift_low,
         lift + sqrt(v * (v + 0.001) / 0.001 * ln((v + 0.001) / (v * 0.05 * 0.05))) AS lift_high
  FROM spread
)
SELECT experiment_id, variant_id, day, users, converted, rate, lift, lift_low, lift_high,
       bool_or(coalesce(lift_low > 0 OR lift_high < 0, false)) OVER (PARTITION BY experiment_id, variant_id ORDER BY day) AS decided
FROM bounds"""

GUARDRAIL_ALERTS_SQL = f"""WITH {_USERS}, reached AS (
  SELECT u.experiment_id, u.variant_id, m.metric, u.user_id, CAST(u.t AS DATE) AS joined, CAST(min(o.event_time) AS DATE) AS converted
  FROM users u CROSS JOIN (SELECT unnest(['checkout:start', 'purchase', 'page:view']) AS metric) m
  LEFT JOIN once o ON o.user_id = u.user_id AND o.event_type = m.metric AND o.event_time >= u.t
  GROUP BY ALL
), grid AS (
  SELECT experiment_id, variant_id, metric, CAST(unnest(range(min(joined), DATE '2025-04-01', INTERVAL 1 DAY)) AS DATE) AS day
  FROM reached GROUP BY experiment_id, variant_id, metric
), stats AS (
  SELECT g.*, count(*) FILTER (WHERE b.joined <= g.day) AS users, count(*) FILTER (WHERE b.converted <= g.day) AS converted
  FROM grid g JOIN reached b USING (experiment_id, variant_id, metric) GROUP BY ALL
), compared AS (
  SELECT s.*, s.converted / s.users AS rate, s.converted / s.users - b.converted / b.users AS lift,
         (s.converted + b.converted) / (s.users + b.users) AS p, 1 / s.users + 1 / b.users AS parts
  FROM stats s JOIN baselines r USING (experiment_id)
  JOIN stats b ON b.experiment_id = s.experiment_id AND b.metric = s.metric AND b.day = s.day
              AND b.variant_id = r.baseline AND b.variant_id <> s.variant_id
), spread AS (SELECT *, nullif(p * (1 - p) * parts, 0) AS v FROM compared
), margins AS (SELECT *, sqrt(v * (v + 0.001) / 0.001 * ln((v + 0.001) / (v * 0.05 * 0.05))) AS margin FROM spread
), variants AS (
  SELECT experiment_id, variant_id, metric, max(day) AS day, min(day) FILTER (WHERE lift + margin < 0) AS worse_since,
         min(day) FILTER (WHERE lift - margin > -0.05) AS safe_since
  FROM margins GROUP BY ALL
)
SELECT experiment_id, variant_id, metric, users, rate, lift, lift - margin AS lift_low, lift + margin AS lift_high,
       CASE WHEN worse_since IS NOT NULL THEN 'worse' WHEN safe_since IS NOT NULL THEN 'safe' ELSE 'open' END AS status,
       worse_since, safe_since
FROM variants JOIN margins USING (experiment_id, variant_id, metric, day)"""

#: All columns but the p-values, for which DuckDB has no function.
SEGMENT_SCORECARD_SQL = f"""WITH {_USERS}, segmented AS (
  SELECT experiment_id, user_id, variant_id, exposure_time AS t, lower(platform) AS platform,
         array_to_string(string_split(app_version, '.')[1:2], '.') AS release
  FROM x WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY experiment_id, user_id ORDER BY exposure_time, variant_id NULLS LAST,
                             session_id NULLS LAST, lower(platform) NULLS FIRST, release NULLS FIRST) = 1
), valued AS (
  SELECT s.experiment_id, s.variant_id, s.platform, s.release, s.user_id, count(DISTINCT o.event_id) AS value
  FROM segmented s LEFT JOIN once o ON o.user_id = s.user_id AND o.event_type = 'purchase' AND o.event_time >= s.t
  WHERE s.variant_id IS NOT NULL GROUP BY ALL
), parts AS (
  SELECT experiment_id, variant_id, 'platform' AS dimension, platform AS segment, value FROM valued
  UNION ALL SELECT experiment_id, variant_id, 'release', release, value FROM valued
), stats AS (
  SELECT experiment_id, dimension, segment, variant_id, count(*) AS users, avg(value) AS mean,
         CASE WHEN count(*) > 1 THEN var_samp(value) / count(*) END AS error
  FROM parts GROUP BY ALL
), compared AS (
  SELECT s.* EXCLUDE (error), s.mean - b.mean AS lift, s.error + b.error AS error
  FROM stats s LEFT JOIN baselines r USING (experiment_id)
  LEFT JOIN stats b ON b.experiment_id = s.experiment_id AND b.dimension = s.dimension AND b.segment IS NOT DISTINCT FROM s.segment
                   AND b.variant_id = r.baseline AND b.variant_id <> s.variant_id
)
SELECT experiment_id, dimension, segment, variant_id, users, mean, lift, lift - 1.96 * sqrt(error) AS lift_low,
       lift + 1.96 * sqrt(error) AS lift_high, CASE WHEN error > 0 THEN lift * lift / error END AS chi_square
FROM compared"""

EXPOSURE_VOLUME_ALERTS_SQL = f"""WITH {_PAIRS}, daily AS (
  SELECT experiment_id, CAST(exposure_time AS DATE) AS day, count(*) AS n FROM x
  WHERE CAST(exposure_time AS DATE) <= DATE '2025-03-31' GROUP BY ALL
), grid AS (
  SELECT experiment_id, CAST(unnest(range(min(day), DATE '2025-04-01', INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily GROUP BY experiment_id
), days AS (
  SELECT g.experiment_id, g.day, coalesce(d.n, 0) AS exposures FROM grid g LEFT JOIN daily d USING (experiment_id, day)
), expected AS (
  SELECT *, CASE WHEN count(*) OVER w = 14 THEN median(exposures) OVER w END AS expected FROM days
  WINDOW w AS (PARTITION BY experiment_id ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT experiment_id, day, exposures, expected,
       CASE WHEN exposures < expected - 3 * sqrt(expected + 1) THEN 'drop'
            WHEN exposures > expected + 3 * sqrt(expected + 1) THEN 'spike' END AS alert
FROM expected"""

EXPERIMENT_INTERACTIONS_SQL = f"""WITH {_USERS}, pairs AS (
  SELECT a.experiment_id AS a, b.experiment_id AS b, a.variant_id AS va, b.variant_id AS vb
  FROM users a JOIN users b ON a.user_id = b.user_id AND a.experiment_id < b.experiment_id
), seen AS (SELECT a, b, va, vb, count(*) AS n FROM pairs GROUP BY ALL
), total AS (SELECT a, b, count(*) AS n FROM pairs GROUP BY ALL
), r AS (SELECT a, b, va, count(*) AS n FROM pairs GROUP BY ALL
), c AS (SELECT a, b, vb, count(*) AS n FROM pairs GROUP BY ALL
), cells AS (
  SELECT a, b, coalesce(seen.n, 0) AS o, r.n * c.n / total.n AS e, total.n AS shared, va, vb
  FROM r JOIN c USING (a, b) JOIN total USING (a, b) LEFT JOIN seen USING (a, b, va, vb)
), sizes AS (SELECT experiment_id, count(*) AS n FROM users GROUP BY experiment_id
), stats AS (
  SELECT a, b, any_value(shared) AS shared, sum((o - e) * (o - e) / e) AS chi,
         (count(DISTINCT va) - 1) * (count(DISTINCT vb) - 1) AS degrees
  FROM cells GROUP BY a, b
)
SELECT a AS experiment_a, b AS experiment_b, shared AS shared_users, shared / least(x.n, y.n) AS overlap,
       if(chi < 1e-9, 0, chi) AS chi_square, degrees
FROM stats JOIN sizes x ON x.experiment_id = a JOIN sizes y ON y.experiment_id = b"""

ASSIGNMENT_EXPOSURE_AUDIT_SQL = f"""WITH ev AS (
  SELECT *, {LENIENT_PAYLOAD} AS payload FROM event_log
  WHERE event_type = 'experiment:expose' AND event_time >= TIMESTAMP '1970-01-01' AND user_id IS NOT NULL
), live AS (
  SELECT * FROM experiment_registry WHERE status = 'running' OR date_created >= DATE '2025-03-31' - 90
), shown AS (
  SELECT live.id AS experiment_id, ev.user_id, json_extract_string(ev.payload, '$.variant_id') AS v, ev.event_time AS t
  FROM ev JOIN live ON live.name = json_extract_string(ev.payload, '$.experiment_id')
), planned AS (
  SELECT experiment_id, user_id, variant_id AS v, assigned_at AS t FROM variant_assignments
  WHERE user_id IS NOT NULL AND experiment_id IN (SELECT id FROM live)
), s AS (SELECT experiment_id, user_id, min(t) AS shown_at FROM shown GROUP BY ALL
), p AS (SELECT experiment_id, user_id, min(t) AS planned_at FROM planned GROUP BY ALL
), other AS (
  SELECT DISTINCT experiment_id, user_id, true AS other FROM shown
  WHERE v IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM planned q WHERE q.experiment_id = shown.experiment_id AND q.user_id = shown.user_id AND q.v = shown.v)
), pairs AS (SELECT * FROM p FULL JOIN s USING (experiment_id, user_id) LEFT JOIN other USING (experiment_id, user_id))
SELECT experiment_id, count(planned_at) AS assigned, count(shown_at) AS exposed,
       count(*) FILTER (WHERE shown_at IS NULL) AS never_exposed, count(*) FILTER (WHERE planned_at IS NULL) AS unassigned,
       count(*) FILTER (WHERE shown_at < planned_at) AS exposed_early,
       count(*) FILTER (WHERE other AND planned_at IS NOT NULL AND shown_at IS NOT NULL) AS other_variant
FROM pairs GROUP BY experiment_id"""

IDENTITY_RESOLVED_EXPOSURES_SQL = f"""WITH {_PAIRS}, devices AS (
  SELECT device_id, min(user_id) AS device_user FROM event_log WHERE device_id IS NOT NULL AND user_id IS NOT NULL
  GROUP BY device_id HAVING count(DISTINCT user_id) = 1
), tagged AS (
  SELECT x.*, ev.device_id FROM x JOIN (SELECT DISTINCT event_id, device_id FROM ev) ev USING (event_id)
)
SELECT experiment_id, experiment_name, status, session_id, coalesce(user_id, device_user) AS user_id, variant_id, exposure_time,
       CASE WHEN user_id IS NOT NULL THEN 'event' WHEN device_user IS NOT NULL THEN 'device' END AS user_source
FROM tagged LEFT JOIN devices USING (device_id)"""

RECOVERED_EXPOSURES_SQL = rf"""WITH ev AS (
  SELECT *, {LENIENT_PAYLOAD} AS payload FROM event_log
  WHERE lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) = 'experiment:expose' AND event_time >= TIMESTAMP '2025-01-01'
), keyed AS (
  SELECT *, json_extract_string(payload, '$.experiment_id') AS key FROM ev
), matched AS (
  SELECT keyed.*, r.id, r.name, r.status, r.date_created,
         CASE WHEN r.name = key THEN 1 WHEN r.id = key THEN 2 ELSE 3 END AS rank
  FROM keyed JOIN experiment_registry r ON r.name = key OR r.id = key
    OR lower(regexp_replace(r.name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(key, '^\s+|\s+$', '', 'g'))
), best AS (SELECT *, min(rank) OVER (PARTITION BY key) AS least FROM matched)
SELECT id AS experiment_id, name AS experiment_name, status, session_id, user_id,
       json_extract_string(payload, '$.variant_id') AS variant_id, event_time AS exposure_time,
       ['name', 'id', 'folded'][rank] AS match, event_type = 'experiment:expose' AS exact_type
FROM best WHERE rank = least AND (status = 'running' OR date_created >= DATE '2025-03-31' - 90)"""


def _registry_at(bound: str) -> str:
    return f"""(
  SELECT coalesce(r.id, c.experiment_key) AS id, if(c.op IS NULL, r.name, c.name) AS name,
         if(c.op IS NULL, r.status, c.status) AS status, if(c.op IS NULL, r.date_created, c.date_created) AS date_created
  FROM experiment_registry r FULL JOIN (
    SELECT * FROM registry_changes WHERE changed_at <= TIMESTAMP '{bound}'
    QUALIFY row_number() OVER (PARTITION BY experiment_key ORDER BY change_id DESC) = 1
  ) c ON c.experiment_key = r.id
  WHERE c.op IS DISTINCT FROM 'delete'
)"""


EXPOSURE_CHANGE_REPORT_SQL = f"""WITH r1 AS {_registry_at('2025-03-01')}, r2 AS {_registry_at('2025-04-05')}, ev AS (
  SELECT row_number() OVER () AS row, ingested_at, json_extract_string({LENIENT_PAYLOAD}, '$.experiment_id') AS key
  FROM event_log WHERE event_type = 'experiment:expose' AND event_time >= TIMESTAMP '2025-01-01'
), one AS (
  SELECT ev.row, r1.id FROM ev JOIN r1 ON r1.name = ev.key WHERE ingested_at <= TIMESTAMP '2025-03-01'
    AND (status = 'running' OR date_created >= DATE '2025-03-01' - 90)
), two AS (
  SELECT ev.row, r2.id, ingested_at > TIMESTAMP '2025-03-01' AS is_new FROM ev JOIN r2 ON r2.name = ev.key
  WHERE ingested_at <= TIMESTAMP '2025-04-05' AND (status = 'running' OR date_created >= DATE '2025-04-05' - 90)
), gained AS (SELECT * FROM two ANTI JOIN one USING (row, id)
), lost AS (SELECT * FROM one ANTI JOIN two USING (row, id)
), rows AS (
  SELECT g.id, 'gained' AS change, CASE WHEN is_new THEN 'new_event' WHEN r1.id IS NULL THEN 'created'
         WHEN r1.name IS DISTINCT FROM r2.name THEN 'renamed' ELSE 'activated' END AS reason
  FROM gained g JOIN r2 ON r2.id = g.id LEFT JOIN r1 ON r1.id = g.id
  UNION ALL
  SELECT l.id, 'lost', CASE WHEN r2.id IS NULL THEN 'deleted' WHEN r1.name IS DISTINCT FROM r2.name THEN 'renamed'
         ELSE 'deactivated' END
  FROM lost l JOIN r1 ON r1.id = l.id LEFT JOIN r2 ON r2.id = l.id
)
SELECT id AS experiment_id, change, reason, count(*) AS exposures FROM rows GROUP BY ALL"""

ERASE_USERS_FROM_EXPOSURES_SQL = f"""{EXPERIMENT_EXPOSURES_SQL}
WHERE user_id IS DISTINCT FROM 7300000000000000001"""
