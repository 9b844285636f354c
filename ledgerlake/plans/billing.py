"""Billing load jobs over a data folder, and their reference SQL.

Each job reads the tables it needs from ``data_dir`` and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over tables
registered under their names; the test suite compares both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import billing as ops
from ledgerlake.plans.params import AS_OF, BASELINE_SECONDS, PERIODS_PER_LOAD
from ledgerlake.sources.tables import Tables


def selection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selection rows and distinct members per tenant and period of the tenant's own configuration."""
    t = Tables(spark, data_dir)
    return ops.selection_coverage(t.selections, t.tenants, t.coverage_periods)


def enabled_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active tenants whose billing-cache parameter is switched on; only they are loaded."""
    return ops.enabled_tenants(Tables(spark, data_dir).tenants)


def eligible_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active, non-administrator profiles per tenant: the profiles a load covers."""
    return ops.eligible_profiles(Tables(spark, data_dir).tenant_profiles)


def profile_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tenant, the sorted comma-joined eligible profile ids and their SHA-256, as load headers store them."""
    return ops.profile_fingerprint(Tables(spark, data_dir).tenant_profiles)


def load_windows(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                 n: int = PERIODS_PER_LOAD) -> DataFrame:
    """The newest billing periods of each active tenant with the date range a load of each covers."""
    t = Tables(spark, data_dir)
    return ops.load_windows(t.tenants, t.coverage_periods, as_of, n)


def inflight_conflicts(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                       n: int = PERIODS_PER_LOAD) -> DataFrame:
    """Loads still running on a target tenant and period, with minutes elapsed; they block a new load."""
    t = Tables(spark, data_dir)
    windows = ops.load_windows(t.tenants, t.coverage_periods, as_of, n)
    return ops.inflight_conflicts(windows, t.load_headers, as_of)


def check_load_ready(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                     n: int = PERIODS_PER_LOAD) -> DataFrame:
    """Every reason a tenant cannot start a load now, one row per violation, for all tenants at once."""
    t = Tables(spark, data_dir)
    return ops.check_load_ready(t.tenants, t.coverage_periods, t.tenant_profiles, t.load_headers, as_of, n)


def _counted(t: Tables, as_of: dt.datetime, n: int | None) -> DataFrame:
    targets = ops.billing_targets(t.tenants, t.coverage_periods, as_of, n)
    return ops.counted_selections(t.selections, targets)


def billing_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                    n: int = PERIODS_PER_LOAD) -> DataFrame:
    """Selections and total premium per member inside each enabled tenant's load windows."""
    return ops.billing_summary(_counted(Tables(spark, data_dir), as_of, n))


def billing_detail(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                   n: int = PERIODS_PER_LOAD) -> DataFrame:
    """Each member's total split over their selections by persons covered, to the cent."""
    return ops.billing_detail(_counted(Tables(spark, data_dir), as_of, n))


def lookup_load(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                n: int = PERIODS_PER_LOAD) -> DataFrame:
    """For each planned load window, the newest universe load of exactly that window, or NO_LOAD."""
    t = Tables(spark, data_dir)
    return ops.lookup_load(ops.load_windows(t.tenants, t.coverage_periods, as_of, n), t.load_headers)


def check_load_done(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                    n: int = PERIODS_PER_LOAD) -> DataFrame:
    """Post-load verification: each found load is complete and logged its route marker since it began."""
    t = Tables(spark, data_dir)
    lookups = ops.lookup_load(ops.load_windows(t.tenants, t.coverage_periods, as_of, n), t.load_headers)
    return ops.check_load_done(lookups, t.load_headers, t.debug_events)


def current_billing_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing results in force: member rows of each tenant and period's newest complete load."""
    t = Tables(spark, data_dir)
    return ops.results_in_force(t.load_headers, t.selections)


def preview_reload(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Members whose billing would change if the latest windows were loaded again now."""
    t = Tables(spark, data_dir)
    targets = ops.billing_targets(t.tenants, t.coverage_periods, as_of, PERIODS_PER_LOAD)
    new = ops.billing_summary(ops.counted_selections(t.selections, targets))
    return ops.reload_preview(new, ops.results_in_force(t.load_headers, t.selections), targets)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded against actual summary and detail rows of every complete load."""
    t = Tables(spark, data_dir)
    return ops.reconcile_counts(t.load_headers, t.selections)


def run_report(spark: SparkSession, data_dir: str, baseline_seconds: int = BASELINE_SECONDS) -> DataFrame:
    """Per-load timing of each tenant's complete universe loads and the tenant's reduction against a baseline."""
    return ops.run_report(Tables(spark, data_dir).load_headers, baseline_seconds)


def filter_diagnostics(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                       n: int = PERIODS_PER_LOAD) -> DataFrame:
    """Per target tenant and period, how many selection rows pass each load filter on its own."""
    t = Tables(spark, data_dir)
    return ops.filter_diagnostics(t.selections, ops.load_windows(t.tenants, t.coverage_periods, as_of, n))


def top_periods(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The periods holding the most selection rows, largest first."""
    return ops.top_periods(Tables(spark, data_dir).selections, n)


# ---------------------------------------------------------------------------
# Reference SQL. Shared pieces first: the load windows of active tenants, the
# enabled tenants, and the selections counted by a load.

LOAD_WINDOWS_CTE = """
all_windows AS (
  SELECT t.tenant_id, p.period_id,
         CAST(row_number() OVER (PARTITION BY t.tenant_id
                                 ORDER BY p.period_start DESC, p.period_id DESC) AS INTEGER) AS rank,
         date_trunc('minute', CASE WHEN p.enrollment_start IS NOT NULL AND p.enrollment_start < p.period_start
                                   THEN p.enrollment_start ELSE p.period_start END) AS window_from,
         date_trunc('minute', CASE WHEN p.period_end IS NOT NULL AND p.period_end < TIMESTAMP '2026-12-20 18:00:00'
                                   THEN p.period_end ELSE TIMESTAMP '2026-12-20 23:59:00' END) AS window_to
  FROM tenants t JOIN coverage_periods p ON p.config_id = t.config_id
  WHERE t.status = 1 AND p.business_type = 1
),
lw AS (SELECT * FROM all_windows WHERE rank <= 4)
"""

ENABLED_TENANTS_CTE = """
enabled AS (
  SELECT tenant_id, config_id FROM tenants
  WHERE status = 1
    AND len(list_filter(params, lambda x: x.status = 1 AND upper(trim(x.name)) = 'BILLING_CACHE'
                                     AND trim(x.value) = '1')) > 0
)
"""

COUNTED_SELECTIONS_CTE = """
targets AS (SELECT lw.* FROM lw JOIN enabled e USING (tenant_id)),
counted AS (
  SELECT DISTINCT ON (s.selection_id) s.tenant_id, s.period_id, s.member_id, s.selection_id,
         s.amount, s.covered
  FROM selections s JOIN targets w ON s.tenant_id = w.tenant_id AND s.period_id = w.period_id
  WHERE s.status = 1 AND s.selected_at >= w.window_from AND s.selected_at < w.window_to + INTERVAL 1 MINUTE
)
"""

SELECTION_COVERAGE_SQL = """
SELECT s.tenant_id, s.period_id, p.period_start, p.period_end,
       count(*) AS selections, count(DISTINCT s.member_id) AS members
FROM selections s
JOIN tenants t ON t.tenant_id = s.tenant_id
JOIN coverage_periods p ON p.period_id = s.period_id AND p.config_id = t.config_id
GROUP BY s.tenant_id, s.period_id, p.period_start, p.period_end
"""

ENABLED_TENANTS_SQL = f"WITH {ENABLED_TENANTS_CTE} SELECT tenant_id, config_id FROM enabled"

ELIGIBLE_PROFILES_SQL = """
SELECT DISTINCT tenant_id, profile_id FROM tenant_profiles WHERE status = 1 AND is_admin = false
"""

PROFILE_FINGERPRINT_SQL = """
WITH ids AS (SELECT DISTINCT tenant_id, profile_id FROM tenant_profiles WHERE status = 1 AND is_admin = false),
keys AS (
  SELECT tenant_id, string_agg(CAST(profile_id AS VARCHAR), ',' ORDER BY profile_id) AS profile_key,
         CAST(count(*) AS INTEGER) AS profile_count
  FROM ids GROUP BY tenant_id
)
SELECT tenant_id, profile_key, '0x' || upper(sha256(profile_key)) AS profile_hash, profile_count FROM keys
"""

LOAD_WINDOWS_SQL = f"WITH {LOAD_WINDOWS_CTE} SELECT tenant_id, period_id, rank, window_from, window_to FROM lw"

INFLIGHT_CONFLICTS_SQL = f"""
WITH {LOAD_WINDOWS_CTE}
SELECT h.load_id, h.tenant_id, h.period_id, h.is_universe, h.started_at,
       date_diff('minute', h.started_at, TIMESTAMP '2026-12-20 18:00:00') AS minutes_elapsed
FROM load_headers h
WHERE h.state = 'LOADING'
  AND EXISTS (SELECT 1 FROM lw WHERE lw.tenant_id = h.tenant_id AND lw.period_id = h.period_id)
"""

CHECK_LOAD_READY_SQL = f"""
WITH {LOAD_WINDOWS_CTE}, {ENABLED_TENANTS_CTE},
found AS (SELECT tenant_id, count(*) AS n FROM lw GROUP BY tenant_id)
SELECT tenant_id, 'inactive' AS "check", CAST(NULL AS VARCHAR) AS detail FROM tenants WHERE status <> 1
UNION ALL
SELECT tenant_id, 'flag_off', NULL FROM tenants WHERE tenant_id NOT IN (SELECT tenant_id FROM enabled)
UNION ALL
SELECT tenant_id, 'no_profile', NULL FROM tenants t
WHERE NOT EXISTS (SELECT 1 FROM tenant_profiles p
                  WHERE p.tenant_id = t.tenant_id AND p.status = 1 AND p.is_admin = false)
UNION ALL
SELECT t.tenant_id, 'too_few_periods', CAST(coalesce(f.n, 0) AS VARCHAR)
FROM tenants t LEFT JOIN found f USING (tenant_id) WHERE coalesce(f.n, 0) < 4
UNION ALL
SELECT h.tenant_id, 'loading', CAST(h.load_id AS VARCHAR)
FROM load_headers h JOIN lw ON lw.tenant_id = h.tenant_id AND lw.period_id = h.period_id
WHERE h.state = 'LOADING'
"""

BILLING_SUMMARY_SQL = f"""
WITH {LOAD_WINDOWS_CTE}, {ENABLED_TENANTS_CTE}, {COUNTED_SELECTIONS_CTE}
SELECT tenant_id, period_id, member_id, count(*) AS lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total_amount
FROM counted GROUP BY tenant_id, period_id, member_id
"""

BILLING_DETAIL_SQL = f"""
WITH {LOAD_WINDOWS_CTE}, {ENABLED_TENANTS_CTE}, {COUNTED_SELECTIONS_CTE},
lines AS (
  SELECT *, CAST(coalesce(covered, 1) AS INTEGER) AS weight,
         CAST(coalesce(amount, 0) * 100 AS BIGINT) AS cents
  FROM counted
),
sums AS (
  SELECT *, sum(weight) OVER m AS sw, count(*) OVER m AS n
  FROM lines WINDOW m AS (PARTITION BY tenant_id, period_id, member_id)
),
totals AS (
  SELECT *, sum(cents) OVER m AS t, CASE WHEN sw = 0 THEN n ELSE sw END AS w,
         CASE WHEN sw = 0 THEN 1 ELSE weight END AS ew
  FROM sums WINDOW m AS (PARTITION BY tenant_id, period_id, member_id)
),
shares AS (
  SELECT *, CAST((CAST(t AS HUGEINT) * ew) // w
                 - CASE WHEN (CAST(t AS HUGEINT) * ew) % w <> 0 AND (CAST(t AS HUGEINT) * ew < 0) <> (w < 0)
                        THEN 1 ELSE 0 END AS BIGINT) AS base FROM totals
),
ranked AS (
  SELECT *, t * ew - w * base AS rem,
         t - sum(base) OVER (PARTITION BY tenant_id, period_id, member_id) AS leftover,
         row_number() OVER (PARTITION BY tenant_id, period_id, member_id
                            ORDER BY t * ew - w * base DESC, selection_id) AS rk
  FROM shares
)
SELECT tenant_id, period_id, member_id, selection_id, weight,
       CAST(CAST(base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS allocated
FROM ranked
"""

LOOKUP_LOAD_SQL = f"""
WITH {LOAD_WINDOWS_CTE},
best AS (
  SELECT lw.tenant_id, lw.period_id, max(h.load_id) AS load_id
  FROM lw JOIN load_headers h
    ON h.is_universe AND h.tenant_id = lw.tenant_id AND h.period_id = lw.period_id
   AND h.window_from = lw.window_from AND h.window_to = lw.window_to
  GROUP BY lw.tenant_id, lw.period_id
)
SELECT lw.tenant_id, lw.period_id, lw.window_from, lw.window_to, b.load_id,
       coalesce(h.state, 'NO_LOAD') AS state
FROM lw LEFT JOIN best b USING (tenant_id, period_id) LEFT JOIN load_headers h ON h.load_id = b.load_id
"""

CHECK_LOAD_DONE_SQL = f"""
WITH {LOAD_WINDOWS_CTE},
best AS (
  SELECT lw.tenant_id, lw.period_id, max(h.load_id) AS load_id
  FROM lw JOIN load_headers h
    ON h.is_universe AND h.tenant_id = lw.tenant_id AND h.period_id = lw.period_id
   AND h.window_from = lw.window_from AND h.window_to = lw.window_to
  GROUP BY lw.tenant_id, lw.period_id
),
looked AS (
  SELECT lw.tenant_id, lw.period_id, b.load_id, h.state, h.started_at
  FROM lw LEFT JOIN best b USING (tenant_id, period_id) LEFT JOIN load_headers h ON h.load_id = b.load_id
),
marked AS (
  SELECT DISTINCT l.tenant_id, l.period_id FROM looked l JOIN debug_events d
    ON d.logged_at >= l.started_at AND contains(d.detail, 'route=setbased')
   AND regexp_matches(d.detail, '(^|[\\s;])tenant_id=' || CAST(l.tenant_id AS VARCHAR) || '([\\s;]|$)')
   AND regexp_matches(d.detail, '(^|[\\s;])period_id=' || CAST(l.period_id AS VARCHAR) || '([\\s;]|$)')
)
SELECT l.tenant_id, l.period_id, l.load_id,
       CASE WHEN l.load_id IS NULL THEN 'missing'
            WHEN l.state <> 'COMPLETE' THEN 'not_complete'
            ELSE 'no_route_marker' END AS "check"
FROM looked l LEFT JOIN marked m USING (tenant_id, period_id)
WHERE l.load_id IS NULL OR l.state <> 'COMPLETE' OR m.tenant_id IS NULL
"""

RECONCILE_COUNTS_SQL = """
WITH c AS (SELECT * FROM load_headers WHERE state = 'COMPLETE'),
sel AS (
  SELECT DISTINCT c.load_id, s.selection_id, s.member_id
  FROM c JOIN selections s ON s.tenant_id = c.tenant_id AND s.period_id = c.period_id
  WHERE s.status = 1 AND s.selected_at >= c.window_from AND s.selected_at < c.window_to + INTERVAL 1 MINUTE
),
a AS (SELECT load_id, count(DISTINCT member_id) AS s, count(*) AS d FROM sel GROUP BY load_id)
SELECT c.load_id, c.summary_rows, c.detail_rows, coalesce(a.s, 0) AS actual_summary,
       coalesce(a.d, 0) AS actual_detail,
       c.summary_rows = coalesce(a.s, 0) AS summary_match, c.detail_rows = coalesce(a.d, 0) AS detail_match,
       c.summary_rows > 0 AND c.detail_rows = 0 AS no_detail
FROM c LEFT JOIN a USING (load_id)
"""

RUN_REPORT_SQL = """
WITH d AS (SELECT * FROM load_headers WHERE is_universe AND state = 'COMPLETE' AND ended_at IS NOT NULL),
x AS (
  SELECT *, date_diff('second', started_at, ended_at) AS secs,
         date_diff('second', min(started_at) OVER (PARTITION BY tenant_id),
                   max(ended_at) OVER (PARTITION BY tenant_id)) AS total_seconds,
         CAST(row_number() OVER (PARTITION BY tenant_id ORDER BY started_at, load_id) AS INTEGER) AS seq
  FROM d
)
SELECT tenant_id, seq, load_id, period_id, secs AS seconds,
       CAST(round(CAST(secs AS DECIMAL(20,0)) / 60, 2) AS DECIMAL(10,2)) AS minutes,
       summary_rows, detail_rows, total_seconds,
       CAST(round(CAST(100 * (7200 - total_seconds) AS DECIMAL(20,0)) / 7200, 2) AS DECIMAL(10,2)) AS reduction_pct
FROM x
"""

FILTER_DIAGNOSTICS_SQL = f"""
WITH {LOAD_WINDOWS_CTE}
SELECT lw.tenant_id, lw.period_id,
       count(s.tenant_id) AS in_period,
       count(*) FILTER (WHERE s.status = 1) AS status1,
       count(*) FILTER (WHERE s.selected_at >= lw.window_from
                          AND s.selected_at < lw.window_to + INTERVAL 1 MINUTE) AS in_range,
       count(*) FILTER (WHERE s.status = 1 AND s.selected_at >= lw.window_from
                          AND s.selected_at < lw.window_to + INTERVAL 1 MINUTE) AS all_three
FROM lw LEFT JOIN selections s ON s.tenant_id = lw.tenant_id AND s.period_id = lw.period_id
GROUP BY lw.tenant_id, lw.period_id
"""

TOP_PERIODS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, period_id) AS INTEGER) AS rank,
       period_id, count(*) AS rows
FROM selections GROUP BY period_id ORDER BY rank LIMIT 5
"""

CURRENT_BILLING_RESULTS_SQL = """
WITH current_loads AS (
  SELECT * FROM load_headers WHERE is_universe AND state = 'COMPLETE'
  QUALIFY row_number() OVER (PARTITION BY tenant_id, period_id ORDER BY load_id DESC) = 1
),
covered AS (
  SELECT DISTINCT ON (s.selection_id) s.*, h.load_id
  FROM selections s JOIN current_loads h ON h.tenant_id = s.tenant_id AND h.period_id = s.period_id
  WHERE s.status = 1 AND s.selected_at >= h.window_from AND s.selected_at < h.window_to + INTERVAL 1 MINUTE
)
SELECT tenant_id, period_id, member_id, load_id, count(*) AS lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM covered GROUP BY tenant_id, period_id, member_id, load_id
"""

PREVIEW_RELOAD_SQL = f"""
WITH new_rows AS ({BILLING_SUMMARY_SQL}),
old_rows AS (
  SELECT r.* FROM ({CURRENT_BILLING_RESULTS_SQL}) r
  WHERE (tenant_id, period_id) IN (
    WITH {LOAD_WINDOWS_CTE}, {ENABLED_TENANTS_CTE} SELECT (lw.tenant_id, lw.period_id) FROM lw JOIN enabled USING (tenant_id))
)
SELECT tenant_id, period_id, member_id,
       CASE WHEN o.lines IS NULL THEN 'added' WHEN n.lines IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.load_id AS old_load_id, o.lines AS old_lines, n.lines AS new_lines, o.total_amount AS old_amount,
       CAST(n.total_amount AS DECIMAL(28,2)) AS new_amount,
       CAST(coalesce(n.total_amount, 0) - coalesce(o.total_amount, 0) AS DECIMAL(28,2)) AS difference
FROM new_rows n FULL JOIN old_rows o USING (tenant_id, period_id, member_id)
WHERE o.lines IS DISTINCT FROM n.lines OR o.total_amount IS DISTINCT FROM n.total_amount
"""
