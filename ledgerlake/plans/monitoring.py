"""Load monitoring jobs over a data folder, and their reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import capacity
from ledgerlake.operators import monitoring as ops
from ledgerlake.plans.params import AS_OF, PERIODS_PER_LOAD, RECENT_EVENT_ROWS, TIMELINE_ROWS
from ledgerlake.sources.tables import Tables


def current_load(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per tenant, the load to watch: the newest one still loading, else the newest header."""
    t = Tables(spark, data_dir)
    return ops.current_load(t.load_events, t.load_headers, as_of)


def attempt_status(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Start, session and elapsed minutes of each load's latest attempt."""
    t = Tables(spark, data_dir)
    return ops.attempt_status(t.load_headers, t.load_events, as_of)


def period_status(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                  n: int = PERIODS_PER_LOAD) -> DataFrame:
    """Per tenant, the newest universe load of each of its newest periods, with running or final duration."""
    return ops.period_status(Tables(spark, data_dir).load_headers, as_of, n)


def event_timeline(spark: SparkSession, data_dir: str, n: int = TIMELINE_ROWS) -> DataFrame:
    """The last log events of each load's latest attempt, with the gap since the previous one."""
    t = Tables(spark, data_dir)
    return ops.event_timeline(t.load_events, ops.attempts(t.load_headers, t.load_events), n)


def stage_timeline(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                   n: int = TIMELINE_ROWS) -> DataFrame:
    """Debug rows attributed to each running attempt, labelled by billing stage, with gaps."""
    t = Tables(spark, data_dir)
    return ops.stage_timeline(t.debug_events, ops.attempts(t.load_headers, t.load_events), as_of, n)


def recent_events(spark: SparkSession, data_dir: str, n: int = RECENT_EVENT_ROWS) -> DataFrame:
    """The last log rows of every load, newest first, as shown when a load fails."""
    return ops.recent_events(Tables(spark, data_dir).load_events, n)


def load_dossier(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Look up any load: its header, its running or final time, and every event of its latest attempt."""
    t = Tables(spark, data_dir)
    return ops.load_dossier(t.load_headers, t.load_events, as_of)


def idle_loads(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Loads still marked loading, with their last event and minutes without activity."""
    t = Tables(spark, data_dir)
    return ops.idle_loads(t.load_headers, t.load_events, as_of)


def log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key=value pairs of the free-text debug log as rows, for metrics over the log."""
    return ops.log_metrics(Tables(spark, data_dir).debug_events)


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load and log stage: events, first and last time, and seconds spent."""
    return ops.stage_durations(Tables(spark, data_dir).load_events)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Universe load headers, newest first, with their duration in seconds."""
    return ops.load_history(Tables(spark, data_dir).load_headers)


def load_sla_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads started, completed, failed and loading per tenant and month, with the median duration."""
    return ops.load_sla_monthly(Tables(spark, data_dir).load_headers)


def load_duration_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each finished load's duration as whole hours, minutes and seconds."""
    return ops.load_duration_parts(Tables(spark, data_dir).load_headers)


def load_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of finished load durations per tenant."""
    return ops.load_duration_quantiles(Tables(spark, data_dir).load_headers)


def monitor_loads(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                  n: int = TIMELINE_ROWS) -> DataFrame:
    """The monitor view: per tenant, the load to watch with its attempt, periods and timelines."""
    t = Tables(spark, data_dir)
    return ops.monitor_loads(t.load_headers, t.load_events, t.debug_events, as_of, n, PERIODS_PER_LOAD)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered under their names).

ATTEMPTS_CTE = """
marker AS (
  SELECT load_id, arg_max(logged_at, log_id) AS marker_at FROM load_events
  WHERE stage = 'ATTEMPT_START' AND load_id IS NOT NULL GROUP BY load_id
),
att AS (
  SELECT h.*, coalesce(m.marker_at, h.started_at) AS attempt_start, m.marker_at IS NOT NULL AS from_marker
  FROM load_headers h LEFT JOIN marker m USING (load_id)
)
"""

CURRENT_LOAD_SQL = """
WITH recent AS (
  SELECT * FROM load_events WHERE load_id IS NOT NULL
    AND logged_at >= TIMESTAMP '2026-12-19 18:00:00' AND logged_at <= TIMESTAMP '2026-12-20 18:00:00'
),
last AS (SELECT load_id, arg_max(state, log_id) AS state, arg_max(tenant_id, log_id) AS tenant_id,
                max(log_id) AS log_id FROM recent GROUP BY load_id),
ev AS (SELECT tenant_id, arg_max(load_id, log_id) AS load_id FROM last WHERE state = 'LOADING' GROUP BY tenant_id),
hd AS (SELECT tenant_id, arg_max(load_id, (started_at, load_id)) AS load_id FROM load_headers GROUP BY tenant_id)
SELECT coalesce(ev.tenant_id, hd.tenant_id) AS tenant_id, coalesce(ev.load_id, hd.load_id) AS load_id,
       CASE WHEN ev.load_id IS NOT NULL THEN 'events' ELSE 'header' END AS source
FROM ev FULL JOIN hd ON ev.tenant_id = hd.tenant_id
"""

ATTEMPT_STATUS_SQL = f"""
WITH {ATTEMPTS_CTE},
sess AS (
  SELECT e.load_id, arg_max(e.session_id, e.log_id) AS session_id
  FROM load_events e JOIN att a ON a.load_id = e.load_id
  WHERE e.session_id IS NOT NULL AND e.logged_at >= a.attempt_start GROUP BY e.load_id
)
SELECT a.load_id, a.tenant_id, a.state, a.attempt_start, a.from_marker, s.session_id,
       date_diff('minute', a.attempt_start, TIMESTAMP '2026-12-20 18:00:00') AS elapsed_minutes
FROM att a LEFT JOIN sess s USING (load_id)
"""

PERIOD_STATUS_SQL = """
WITH u AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, period_id ORDER BY started_at DESC, load_id DESC) AS rp
  FROM load_headers WHERE is_universe
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY started_at DESC, load_id DESC) AS pos
  FROM u WHERE rp = 1
)
SELECT tenant_id, CAST(pos AS INTEGER) AS pos, period_id, load_id, state, started_at, ended_at,
       date_diff('second', started_at,
                 CASE WHEN state = 'LOADING' OR ended_at IS NULL THEN TIMESTAMP '2026-12-20 18:00:00'
                      ELSE ended_at END) AS seconds
FROM k WHERE pos <= 4
"""

EVENT_TIMELINE_SQL = f"""
WITH {ATTEMPTS_CTE},
q AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.load_id ORDER BY e.log_id DESC) AS rd
  FROM load_events e JOIN att a ON a.load_id = e.load_id WHERE e.logged_at >= a.attempt_start
),
k AS (SELECT * FROM q WHERE rd <= 20)
SELECT load_id, CAST(row_number() OVER (PARTITION BY load_id ORDER BY log_id) AS INTEGER) AS seq,
       log_id, logged_at, state, stage, detail,
       date_diff('millisecond', lag(logged_at) OVER (PARTITION BY load_id ORDER BY log_id), logged_at) AS gap_ms
FROM k
"""

STAGE_TIMELINE_SQL = f"""
WITH {ATTEMPTS_CTE},
l AS (SELECT load_id, tenant_id, attempt_start FROM att WHERE state = 'LOADING'),
m AS (
  SELECT DISTINCT l.load_id, d.debug_id, d.logged_at, d.stage
  FROM l JOIN debug_events d
    ON d.logged_at >= l.attempt_start AND d.logged_at <= TIMESTAMP '2026-12-20 18:00:00'
  WHERE starts_with(d.stage, 'billing_')
    AND (regexp_matches(d.detail, '(^|[\\s;])tenant_id=' || CAST(l.tenant_id AS VARCHAR) || '([\\s;]|$)')
         OR d.stage LIKE 'billing\\_v3\\_%set%' ESCAPE '\\'
         OR d.stage IN ('billing_fetch_pre_sync', 'billing_fetch_pre_sync_exec', 'billing_fetch_post_sync',
                        'billing_fetch_pre_members', 'billing_fetch_post_members', 'billing_fetch_periods_scan',
                        'billing_fetch_pre_insert_diag', 'billing_fetch_post_insert', 'billing_fetch_loop_iter',
                        'billing_fetch_loop_end'))
),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY debug_id DESC) AS rd FROM m)
      WHERE rd <= 20)
SELECT load_id, CAST(row_number() OVER (PARTITION BY load_id ORDER BY debug_id) AS INTEGER) AS seq,
       debug_id, logged_at, stage,
       CASE WHEN stage LIKE 'billing\\_fetch\\_start' ESCAPE '\\' THEN 'entry'
            WHEN stage LIKE '%pre\\_sync%' ESCAPE '\\' THEN 'syncing'
            WHEN stage LIKE '%post\\_sync' ESCAPE '\\' THEN 'synced'
            WHEN stage LIKE '%pre\\_members' ESCAPE '\\' THEN 'preparing_members'
            WHEN stage LIKE '%post\\_members' ESCAPE '\\' THEN 'members_ready'
            WHEN stage LIKE '%periods\\_scan' ESCAPE '\\' OR stage LIKE '%insert%' OR stage LIKE '%loop%'
                 THEN 'building_summary'
            WHEN stage LIKE '%pre\\_detail' ESCAPE '\\' THEN 'building_detail'
            WHEN stage LIKE '%setbased%' THEN 'distributing'
            WHEN stage LIKE 'billing\\_fetch\\_end' ESCAPE '\\' THEN 'finishing'
            ELSE 'processing' END AS label,
       date_diff('millisecond', lag(logged_at) OVER (PARTITION BY load_id ORDER BY debug_id), logged_at) AS gap_ms
FROM k
"""

RECENT_EVENTS_SQL = """
SELECT load_id, CAST(pos AS INTEGER) AS pos, log_id, logged_at, state, stage, detail, session_id
FROM (SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY log_id DESC) AS pos
      FROM load_events WHERE load_id IS NOT NULL)
WHERE pos <= 10
"""

IDLE_LOADS_SQL = """
WITH last AS (
  SELECT load_id, arg_max(logged_at, log_id) AS at, arg_max(stage, log_id) AS stage,
         arg_max(session_id, log_id) AS session_id, max(log_id) AS log_id
  FROM load_events WHERE load_id IS NOT NULL GROUP BY load_id
),
lastrow AS (
  SELECT e.load_id, e.logged_at, e.stage, e.session_id FROM load_events e JOIN last l
    ON e.load_id = l.load_id AND e.log_id = l.log_id
)
SELECT h.load_id, h.tenant_id, h.period_id, h.started_at, r.logged_at AS last_event_at, r.stage AS last_stage,
       r.session_id, date_diff('minute', coalesce(r.logged_at, h.started_at), TIMESTAMP '2026-12-20 18:00:00')
         AS idle_minutes
FROM load_headers h LEFT JOIN lastrow r USING (load_id)
WHERE h.state = 'LOADING'
"""

LOG_METRICS_SQL = r"""
WITH pieces AS (
  SELECT debug_id, stage,
         string_split(regexp_replace(detail, '[;\s]+([A-Za-z_]\w*[=:])', chr(31) || '\1', 'g'), chr(31)) AS parts
  FROM debug_events
),
exploded AS (
  SELECT debug_id, stage, unnest(parts) AS piece, generate_subscripts(parts, 1) AS i FROM pieces
),
pairs AS (
  SELECT debug_id, stage, i,
         regexp_extract(piece, '([A-Za-z_]\w*)=(.*?)[;\s]*$', 1) AS key,
         regexp_extract(piece, '([A-Za-z_]\w*)=(.*?)[;\s]*$', 2) AS value
  FROM exploded WHERE regexp_matches(piece, '([A-Za-z_]\w*)=')
)
SELECT debug_id, stage, CAST(row_number() OVER (PARTITION BY debug_id ORDER BY i) AS INTEGER) AS pos, key, value
FROM pairs
"""

STAGE_DURATIONS_SQL = """
SELECT load_id, stage, count(*) AS events, min(logged_at) AS first_at, max(logged_at) AS last_at,
       date_diff('second', min(logged_at), max(logged_at)) AS seconds
FROM load_events WHERE load_id IS NOT NULL GROUP BY load_id, stage
"""

LOAD_HISTORY_SQL = """
SELECT row_number() OVER (ORDER BY started_at DESC, load_id DESC) AS pos,
       load_id, tenant_id, period_id, state, started_at, ended_at,
       date_diff('second', started_at, ended_at) AS seconds, summary_rows, detail_rows, message
FROM load_headers WHERE is_universe
"""

LOAD_SLA_MONTHLY_SQL = """
SELECT tenant_id, CAST(date_trunc('month', started_at) AS DATE) AS month, count(*) AS started,
       count(*) FILTER (WHERE state = 'COMPLETE') AS complete,
       count(*) FILTER (WHERE state = 'FAILED') AS failed,
       count(*) FILTER (WHERE state = 'LOADING') AS loading,
       CAST(quantile_cont(CASE WHEN ended_at IS NOT NULL THEN date_diff('second', started_at, ended_at) END, 0.5)
            AS DOUBLE) AS median_seconds
FROM load_headers GROUP BY tenant_id, CAST(date_trunc('month', started_at) AS DATE)
"""

LOAD_DURATION_PARTS_SQL = """
WITH s AS (SELECT load_id, date_diff('second', started_at, ended_at) AS seconds
           FROM load_headers WHERE ended_at IS NOT NULL),
p AS (SELECT load_id, seconds, CAST(trunc(seconds / 3600) AS BIGINT) AS hours,
             CAST(trunc((seconds % 3600) / 60) AS BIGINT) AS minutes, seconds % 60 AS secs FROM s)
SELECT *, printf('%02d:%02d:%02d', hours, minutes, secs) AS label FROM p
"""


def load_concurrency(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per hour, loads running, loads started and the peak number running at once."""
    return capacity.load_concurrency(Tables(spark, data_dir).load_headers, as_of)


def lock_wait_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant and day, lock waits and the loads started, failed and started under lock pressure."""
    t = Tables(spark, data_dir)
    return capacity.lock_wait_pressure(t.load_headers, t.load_events)


LOCK_WAIT_PRESSURE_SQL = """
WITH waits AS (
  SELECT tenant_id, CAST(logged_at AS DATE) AS day, count(*) AS lock_waits
  FROM load_events WHERE stage = 'LOCK_WAIT' GROUP BY ALL
),
pressed AS (
  SELECT h.load_id, count(*) AS n FROM load_headers h JOIN load_events e
    ON e.stage = 'LOCK_WAIT' AND e.tenant_id = h.tenant_id
   AND e.logged_at BETWEEN h.started_at - INTERVAL 60 MINUTE AND h.started_at + INTERVAL 10 MINUTE
  GROUP BY h.load_id
),
loads AS (
  SELECT h.tenant_id, CAST(h.started_at AS DATE) AS day, count(*) AS loads_started,
         count(*) FILTER (WHERE h.state = 'FAILED') AS loads_failed,
         count(*) FILTER (WHERE p.n > 0) AS loads_under_pressure
  FROM load_headers h LEFT JOIN pressed p USING (load_id) GROUP BY ALL
)
SELECT coalesce(w.tenant_id, l.tenant_id) AS tenant_id, coalesce(w.day, l.day) AS day,
       coalesce(w.lock_waits, 0) AS lock_waits, coalesce(l.loads_started, 0) AS loads_started,
       coalesce(l.loads_failed, 0) AS loads_failed, coalesce(l.loads_under_pressure, 0) AS loads_under_pressure
FROM waits w FULL JOIN loads l ON w.tenant_id = l.tenant_id AND w.day = l.day
"""


def reload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete universe load beside the previous one of its period, with the change in rows."""
    return ops.reload_drift(Tables(spark, data_dir).load_headers)


RELOAD_DRIFT_SQL = """
WITH done AS (
  SELECT *, lag(load_id) OVER w AS prev_load_id, lag(summary_rows) OVER w AS ps,
         lag(detail_rows) OVER w AS pd, lag(profile_key) OVER w AS pk
  FROM load_headers WHERE is_universe AND state = 'COMPLETE'
  WINDOW w AS (PARTITION BY tenant_id, period_id ORDER BY started_at, load_id)
)
SELECT tenant_id, period_id, load_id, prev_load_id, started_at, summary_rows - ps AS summary_change,
       detail_rows - pd AS detail_change, profile_key IS DISTINCT FROM pk AS profiles_changed
FROM done WHERE prev_load_id IS NOT NULL
"""

LOAD_DOSSIER_SQL = f"""
WITH {ATTEMPTS_CTE},
ev AS (
  SELECT e.*, date_diff('millisecond', lag(e.logged_at) OVER (PARTITION BY e.load_id ORDER BY e.log_id), e.logged_at)
         AS gap_ms
  FROM load_events e JOIN att a ON a.load_id = e.load_id WHERE e.logged_at >= a.attempt_start
)
SELECT h.load_id, h.tenant_id, h.period_id, h.state, h.started_at, h.ended_at,
       date_diff('second', h.started_at, CASE WHEN h.state = 'LOADING' OR h.ended_at IS NULL
                                              THEN TIMESTAMP '2026-12-20 18:00:00' ELSE h.ended_at END) AS seconds,
       h.summary_rows, h.detail_rows, h.message, e.log_id, e.logged_at, e.stage, e.state AS event_state, e.detail, e.gap_ms
FROM load_headers h LEFT JOIN ev e USING (load_id)
"""
