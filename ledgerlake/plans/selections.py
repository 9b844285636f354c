"""Selection analytics and quality jobs over a data folder, and their reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import selections as ops
from ledgerlake.plans.params import AS_OF
from ledgerlake.session import cut_lineage, work_dir
from ledgerlake.sources.tables import Tables, read_strict, table_path


def premium_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly premium, selections and members per tenant, period and normalized plan code."""
    return ops.premium_by_plan(Tables(spark, data_dir).selections)


def member_plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose set of active plans changed from the tenant's previous billing period."""
    t = Tables(spark, data_dir)
    return ops.member_plan_changes(t.selections, t.tenants, t.coverage_periods)


def coverage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each member has held each plan without interruption, which insurers count towards waiting periods."""
    t = Tables(spark, data_dir)
    return ops.coverage_runs(t.selections, t.tenants, t.coverage_periods)


def premium_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each tenant's premium moved from period to period: joiners, leavers, plan changes and new prices."""
    t = Tables(spark, data_dir)
    return ops.premium_bridge(t.selections, t.tenants, t.coverage_periods)


def unbilled_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active selections that were never billed, each with the reason."""
    t = Tables(spark, data_dir)
    return ops.unbilled_selections(t.selections, t.tenants, t.coverage_periods, t.load_headers)


def orphan_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selection rows naming an unknown tenant or a period outside the tenant's configuration."""
    t = Tables(spark, data_dir)
    return ops.orphan_selections(t.selections, t.tenants, t.coverage_periods)


def duplicate_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent selection ids with their number of copies."""
    return ops.duplicate_selections(Tables(spark, data_dir).selections)


def period_calendar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps, overlaps, missing ends and odd enrollment dates in each configuration's periods."""
    return ops.period_calendar_check(Tables(spark, data_dir).coverage_periods)


def tenant_billing_overview(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """One row per tenant: flag, profiles, latest period coverage and its newest load."""
    t = Tables(spark, data_dir)
    return ops.tenant_billing_overview(t.tenants, t.coverage_periods, t.tenant_profiles, t.selections,
                                       t.load_headers, as_of)


def stale_profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete loads whose recorded profile key no longer matches the tenant's eligible profiles."""
    t = Tables(spark, data_dir)
    return ops.stale_profile_keys(t.load_headers, t.tenant_profiles)


def approx_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct members per tenant and period, for fast dashboards."""
    return ops.approx_member_counts(Tables(spark, data_dir).selections)


def premium_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selections whose premium is far from the median of their tenant and plan."""
    return ops.premium_outliers(Tables(spark, data_dir).selections)


def member_period_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and period: first and last selection time, latest selection, active plans."""
    return ops.member_period_spans(Tables(spark, data_dir).selections)


def misfiled_member_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage by period of members with a selection under a period foreign to their tenant."""
    t = Tables(spark, data_dir)
    return ops.misfiled_member_coverage(t.selections, t.tenants, t.coverage_periods)


def pivot_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member and period with a selection count and premium per plan code."""
    return ops.pivot_plans(Tables(spark, data_dir).selections)


def write_ingested(spark: SparkSession, source_path: str, tenants: DataFrame, periods: DataFrame,
                   out_dir: str) -> dict[str, str]:
    """Read raw selections under their declared schema, classify them, write clean and quarantined rows.

    A file with another schema stops the job. Both outputs are written with
    ``overwrite`` into folders of this run, so rerunning on the same input
    writes the same rows.
    """
    raw = read_strict(spark, source_path, "selections")
    classified = cut_lineage(ops.classify_selections(raw, tenants, periods))
    paths = {"clean": f"{out_dir}/clean", "quarantine": f"{out_dir}/quarantine"}
    classified.where(F.col("reason").isNull()).write.mode("overwrite").parquet(paths["clean"])
    classified.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def ingest_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selections read under the declared schema, copies dropped, split into clean and quarantined rows."""
    t = Tables(spark, data_dir)
    paths = write_ingested(spark, table_path(data_dir, "selections"), t.tenants, t.coverage_periods,
                           work_dir(spark, "ingest_selections"))
    return spark.read.parquet(paths["clean"]).unionByName(spark.read.parquet(paths["quarantine"]))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

DISTINCT_ROWS = "(SELECT DISTINCT ON (selection_id) * FROM selections)"

PREMIUM_BY_PLAN_SQL = f"""
SELECT tenant_id, period_id, upper(trim(plan_code)) AS plan, count(*) AS selections,
       count(DISTINCT member_id) AS members, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM {DISTINCT_ROWS} WHERE status = 1 GROUP BY ALL
"""

MEMBER_PLAN_CHANGES_SQL = f"""
WITH ord AS (
  SELECT t.tenant_id, p.period_id,
         lag(p.period_id) OVER (PARTITION BY t.tenant_id ORDER BY p.period_start, p.period_id) AS prev_period_id
  FROM tenants t JOIN coverage_periods p ON p.config_id = t.config_id AND p.business_type = 1
),
sets AS (
  SELECT s.tenant_id, s.period_id, s.member_id, list_sort(list(DISTINCT upper(trim(s.plan_code)))) AS plans
  FROM {DISTINCT_ROWS} s JOIN ord o ON o.tenant_id = s.tenant_id AND o.period_id = s.period_id
  WHERE s.status = 1 AND s.plan_code IS NOT NULL GROUP BY ALL
),
keys AS (
  SELECT tenant_id, period_id, member_id FROM sets
  UNION
  SELECT o.tenant_id, o.period_id, s.member_id FROM sets s
  JOIN ord o ON o.tenant_id = s.tenant_id AND o.prev_period_id = s.period_id
),
cmp AS (
  SELECT k.tenant_id, k.period_id, o.prev_period_id, k.member_id,
         coalesce(c.plans, []::VARCHAR[]) AS cur, coalesce(p.plans, []::VARCHAR[]) AS prev
  FROM keys k JOIN ord o USING (tenant_id, period_id)
  LEFT JOIN sets c ON c.tenant_id = k.tenant_id AND c.period_id = k.period_id AND c.member_id = k.member_id
  LEFT JOIN sets p ON p.tenant_id = k.tenant_id AND p.period_id = o.prev_period_id AND p.member_id = k.member_id
)
SELECT tenant_id, period_id, prev_period_id, member_id,
       list_sort(list_filter(cur, lambda x: NOT list_contains(prev, x))) AS added,
       list_sort(list_filter(prev, lambda x: NOT list_contains(cur, x))) AS removed
FROM cmp WHERE cur <> prev
"""

ORPHAN_SELECTIONS_SQL = """
WITH x AS (
  SELECT s.selection_id, s.tenant_id,
         CASE WHEN t.tenant_id IS NULL THEN 'unknown_tenant'
              WHEN p.period_id IS NULL THEN 'unknown_period'
              WHEN p.config_id <> t.config_id THEN 'foreign_period' END AS problem
  FROM selections s LEFT JOIN tenants t ON t.tenant_id = s.tenant_id
  LEFT JOIN coverage_periods p ON p.period_id = s.period_id
)
SELECT tenant_id, problem, count(*) AS rows, count(DISTINCT selection_id) AS distinct_selections
FROM x WHERE problem IS NOT NULL GROUP BY ALL
"""

DUPLICATE_SELECTIONS_SQL = """
SELECT selection_id, min(tenant_id) AS tenant_id, count(*) AS copies,
       count(DISTINCT (selection_id, tenant_id, period_id, member_id, profile_id, plan_code, option_name, covered,
                       amount, selected_at, status)) = 1 AS identical
FROM selections GROUP BY selection_id HAVING count(*) > 1
"""

PERIOD_CALENDAR_CHECK_SQL = """
WITH p AS (
  SELECT *, lead(period_start) OVER (PARTITION BY config_id ORDER BY period_start, period_id) AS nxt,
         count(*) OVER (PARTITION BY config_id, period_start) AS same_start
  FROM coverage_periods WHERE business_type = 1
)
SELECT config_id, period_id, 'no_end' AS issue FROM p WHERE period_end IS NULL
UNION ALL SELECT config_id, period_id, 'late_enrollment' FROM p WHERE enrollment_start > period_start
UNION ALL SELECT config_id, period_id, 'tied_start' FROM p WHERE same_start > 1
UNION ALL SELECT config_id, period_id, 'gap' FROM p WHERE nxt > period_end
UNION ALL SELECT config_id, period_id, 'overlap' FROM p WHERE nxt < period_end
"""

TENANT_BILLING_OVERVIEW_SQL = """
WITH enabled AS (
  SELECT tenant_id FROM tenants WHERE status = 1
    AND len(list_filter(params, lambda x: x.status = 1 AND upper(trim(x.name)) = 'BILLING_CACHE'
                                     AND trim(x.value) = '1')) > 0
),
prof AS (SELECT tenant_id, count(DISTINCT profile_id) AS n FROM tenant_profiles
         WHERE status = 1 AND is_admin = false GROUP BY tenant_id),
latest AS (
  SELECT * FROM (
    SELECT t.tenant_id, p.period_id,
           row_number() OVER (PARTITION BY t.tenant_id ORDER BY p.period_start DESC, p.period_id DESC) AS rk
    FROM tenants t JOIN coverage_periods p ON p.config_id = t.config_id
    WHERE t.status = 1 AND p.business_type = 1) WHERE rk = 1
),
cov AS (
  SELECT s.tenant_id, s.period_id, count(*) AS selections, count(DISTINCT s.member_id) AS members
  FROM selections s JOIN tenants t ON t.tenant_id = s.tenant_id
  JOIN coverage_periods p ON p.period_id = s.period_id AND p.config_id = t.config_id GROUP BY ALL
),
newest AS (SELECT tenant_id, arg_max(load_id, (started_at, load_id)) AS load_id FROM load_headers GROUP BY tenant_id)
SELECT t.tenant_id, e.tenant_id IS NOT NULL AS enabled, coalesce(pr.n, 0) AS eligible_profiles,
       l.period_id AS latest_period_id, coalesce(c.selections, 0) AS selections, coalesce(c.members, 0) AS members,
       h.load_id AS last_load_id, h.state AS last_state,
       date_diff('minute', h.started_at, TIMESTAMP '2026-12-20 18:00:00') AS minutes_since
FROM tenants t LEFT JOIN enabled e USING (tenant_id) LEFT JOIN prof pr USING (tenant_id)
LEFT JOIN latest l USING (tenant_id)
LEFT JOIN cov c ON c.tenant_id = t.tenant_id AND c.period_id = l.period_id
LEFT JOIN newest n ON n.tenant_id = t.tenant_id LEFT JOIN load_headers h ON h.load_id = n.load_id
"""

STALE_PROFILE_KEYS_SQL = """
WITH cur AS (
  SELECT tenant_id, string_agg(CAST(profile_id AS VARCHAR), ',' ORDER BY profile_id) AS current_key
  FROM (SELECT DISTINCT tenant_id, profile_id FROM tenant_profiles WHERE status = 1 AND is_admin = false)
  GROUP BY tenant_id
),
x AS (
  SELECT h.load_id, h.tenant_id, h.profile_key, c.current_key, h.profile_key = c.current_key AS key_match,
         h.profile_hash = '0x' || upper(sha256(h.profile_key)) AS hash_valid
  FROM load_headers h LEFT JOIN cur c USING (tenant_id) WHERE h.state = 'COMPLETE'
)
SELECT * FROM x WHERE NOT coalesce(key_match, false) OR NOT coalesce(hash_valid, false)
"""

PREMIUM_OUTLIERS_SQL = f"""
WITH r AS (
  SELECT selection_id, tenant_id, upper(trim(plan_code)) AS plan, amount FROM {DISTINCT_ROWS}
  WHERE status = 1 AND amount IS NOT NULL AND plan_code IS NOT NULL
),
g AS (SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY tenant_id, plan) AS n FROM r) WHERE n >= 20),
m AS (
  SELECT tenant_id, plan, amount AS med FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, plan ORDER BY amount) AS rk FROM g)
  WHERE rk = (n - 1) // 2 + 1
),
d AS (SELECT g.*, m.med, abs(g.amount - m.med) AS dev FROM g JOIN m USING (tenant_id, plan)),
a AS (
  SELECT tenant_id, plan, dev AS mad FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, plan ORDER BY dev) AS rk FROM d)
  WHERE rk = (n - 1) // 2 + 1
)
SELECT d.selection_id, d.tenant_id, d.plan, CAST(d.amount AS DECIMAL(18,2)) AS amount,
       CAST(d.med AS DECIMAL(18,2)) AS med, CAST(a.mad AS DECIMAL(18,2)) AS mad
FROM d JOIN a USING (tenant_id, plan)
WHERE d.amount < 0 OR (a.mad > 0 AND d.dev > 5 * a.mad)
"""

MEMBER_PERIOD_SPANS_SQL = f"""
SELECT tenant_id, period_id, member_id, min(selected_at) AS first_at, max(selected_at) AS last_at,
       arg_max(selection_id, (selected_at, selection_id)) AS latest_selection_id,
       count(DISTINCT CASE WHEN status = 1 THEN upper(trim(plan_code)) END) AS active_plans
FROM {DISTINCT_ROWS} GROUP BY ALL
"""

PIVOT_PLANS_SQL = "WITH r AS (SELECT *, upper(trim(plan_code)) AS plan FROM " + DISTINCT_ROWS + """
  WHERE status = 1 AND plan_code IS NOT NULL)
SELECT tenant_id, period_id, member_id,
""" + ",\n".join(
    f"  count(*) FILTER (WHERE plan = '{c}') AS n_{c.lower().replace('-', '_')}, "
    f"CAST(sum(amount) FILTER (WHERE plan = '{c}') AS DECIMAL(28,2)) AS amt_{c.lower().replace('-', '_')}"
    for c in ops.REPORT_PLAN_CODES
) + "\nFROM r WHERE plan IN (" + ", ".join(f"'{c}'" for c in ops.REPORT_PLAN_CODES) + ") GROUP BY ALL"

INGEST_SELECTIONS_SQL = f"""
SELECT s.*,
       CASE WHEN t.tenant_id IS NULL THEN 'unknown_tenant'
            WHEN p.period_id IS NULL THEN 'period_not_in_config'
            WHEN s.amount IS NULL THEN 'null_amount'
            WHEN p.period_end IS NOT NULL AND s.selected_at >= p.period_end THEN 'late' END AS reason
FROM {DISTINCT_ROWS} s LEFT JOIN tenants t ON t.tenant_id = s.tenant_id
LEFT JOIN coverage_periods p ON p.period_id = s.period_id AND p.config_id = t.config_id
"""

MISFILED_MEMBER_COVERAGE_SQL = """
WITH filed AS (
  SELECT s.tenant_id, s.member_id, s.period_id, p.period_start, p.period_end,
         coalesce(p.config_id = t.config_id, false) AS own_period
  FROM selections s JOIN tenants t USING (tenant_id) LEFT JOIN coverage_periods p ON p.period_id = s.period_id
)
SELECT tenant_id, member_id, period_id, any_value(period_start) AS period_start, any_value(period_end) AS period_end,
       own_period, count(*) AS selections
FROM filed WHERE (tenant_id, member_id) IN (SELECT (tenant_id, member_id) FROM filed WHERE NOT own_period)
GROUP BY tenant_id, member_id, period_id, own_period
"""

COVERAGE_RUNS_SQL = """
WITH ord AS (
  SELECT t.tenant_id, p.period_id, p.period_start, p.period_end,
         row_number() OVER (PARTITION BY t.tenant_id ORDER BY p.period_start, p.period_id) AS n
  FROM tenants t JOIN coverage_periods p ON p.config_id = t.config_id AND p.business_type = 1
),
held AS (
  SELECT DISTINCT s.tenant_id, s.member_id, upper(trim(s.plan_code)) AS plan, o.n
  FROM selections s JOIN ord o ON o.tenant_id = s.tenant_id AND o.period_id = s.period_id
  WHERE s.status = 1 AND s.plan_code IS NOT NULL
),
marked AS (
  SELECT *, n IS DISTINCT FROM lag(n) OVER (PARTITION BY tenant_id, member_id, plan ORDER BY n) + 1 AS starts FROM held
),
runs AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY tenant_id, member_id, plan ORDER BY n) AS run FROM marked
),
ends AS (SELECT tenant_id, member_id, plan, run, min(n) AS lo, max(n) AS hi, count(*) AS periods FROM runs GROUP BY ALL)
SELECT e.tenant_id, e.member_id, e.plan, a.period_id AS first_period_id, b.period_id AS last_period_id, e.periods,
       a.period_start AS covered_from, b.period_end AS covered_to
FROM ends e JOIN ord a ON a.tenant_id = e.tenant_id AND a.n = e.lo JOIN ord b ON b.tenant_id = e.tenant_id AND b.n = e.hi
"""

PREMIUM_BRIDGE_SQL = f"""
WITH ord AS (
  SELECT t.tenant_id, p.period_id,
         lag(p.period_id) OVER (PARTITION BY t.tenant_id ORDER BY p.period_start, p.period_id) AS prev_period_id
  FROM tenants t JOIN coverage_periods p ON p.config_id = t.config_id AND p.business_type = 1
),
plans AS (
  SELECT tenant_id, period_id, member_id, coalesce(upper(trim(plan_code)), '(none)') AS plan, coalesce(sum(amount), 0) AS amount
  FROM {DISTINCT_ROWS} WHERE status = 1 GROUP BY ALL
),
cur AS (SELECT o.*, p.member_id, p.plan, p.amount FROM ord o JOIN plans p USING (tenant_id, period_id) WHERE prev_period_id IS NOT NULL),
old AS (SELECT o.*, p.member_id, p.plan, p.amount FROM ord o JOIN plans p ON p.tenant_id = o.tenant_id AND p.period_id = o.prev_period_id),
both_sides AS (
  SELECT tenant_id, period_id, prev_period_id, member_id, plan, c.amount AS new, o.amount AS old,
         EXISTS (SELECT 1 FROM cur x WHERE x.tenant_id = tenant_id_ AND x.period_id = period_id_ AND x.member_id = member_id_)
           AND EXISTS (SELECT 1 FROM old x WHERE x.tenant_id = tenant_id_ AND x.period_id = period_id_ AND x.member_id = member_id_)
           AS stays
  FROM (SELECT *, tenant_id AS tenant_id_, period_id AS period_id_, member_id AS member_id_
        FROM (SELECT tenant_id, period_id, prev_period_id, member_id, plan FROM cur
              UNION SELECT tenant_id, period_id, prev_period_id, member_id, plan FROM old)) k
  LEFT JOIN cur c USING (tenant_id, period_id, prev_period_id, member_id, plan)
  LEFT JOIN old o USING (tenant_id, period_id, prev_period_id, member_id, plan)
)
SELECT tenant_id, period_id, prev_period_id, coalesce(sum(old), 0) AS prev_total,
       coalesce(sum(new) FILTER (WHERE NOT stays), 0) AS joined, coalesce(sum(old) FILTER (WHERE NOT stays), 0) AS departed,
       coalesce(sum(new) FILTER (WHERE stays AND old IS NULL), 0) AS added,
       coalesce(sum(old) FILTER (WHERE stays AND new IS NULL), 0) AS dropped,
       coalesce(sum(new - old) FILTER (WHERE stays), 0) AS repriced, coalesce(sum(new), 0) AS total
FROM both_sides GROUP BY tenant_id, period_id, prev_period_id
"""

UNBILLED_SELECTIONS_SQL = f"""
WITH cur AS (
  SELECT * FROM load_headers WHERE is_universe AND state = 'COMPLETE'
  QUALIFY row_number() OVER (PARTITION BY tenant_id, period_id ORDER BY load_id DESC) = 1
)
SELECT s.selection_id, s.tenant_id, s.period_id, s.member_id, s.selected_at, s.amount, h.load_id,
       CASE WHEN s.tenant_id NOT IN (SELECT tenant_id FROM tenants) THEN 'unknown_tenant'
            WHEN NOT EXISTS (SELECT 1 FROM tenants t JOIN coverage_periods p ON p.config_id = t.config_id
                             WHERE t.tenant_id = s.tenant_id AND p.period_id = s.period_id) THEN 'foreign_period'
            WHEN h.load_id IS NULL THEN 'no_load'
            WHEN h.window_from IS NULL OR h.window_to IS NULL THEN 'no_window'
            WHEN s.selected_at < h.window_from THEN 'before_window' ELSE 'after_window' END AS reason
FROM {DISTINCT_ROWS} s LEFT JOIN cur h ON h.tenant_id = s.tenant_id AND h.period_id = s.period_id
WHERE s.status = 1
  AND NOT coalesce(s.selected_at >= h.window_from AND s.selected_at < h.window_to + INTERVAL 1 MINUTE, false)
"""
