"""Grant and menu-hierarchy jobs over a data folder, and their reference SQL.

``apply_grant_requests`` is the whole grant job: it drops requests that fail
their checks, writes the preview, computes the next grants table, writes it
once to a new folder (the input is never touched), verifies coverage on the
written table and returns it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import grants as ops
from ledgerlake.plans.params import ACTING_USER, AS_OF
from ledgerlake.session import cut_lineage, work_dir
from ledgerlake.sources.tables import Tables


def _seeds(t: Tables) -> DataFrame:
    return ops.resolve_menu(t.change_requests, t.menu_nodes).select(F.col("menu_id").alias("seed_id"))


def active_admin_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active administrator roles of active tenants, the roles a grant request may name."""
    t = Tables(spark, data_dir)
    return ops.active_admin_roles(t.tenant_roles, t.tenants)


def tenant_administrators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Administrators of each tenant with their active roles: whom a grant run can act for."""
    t = Tables(spark, data_dir)
    return ops.tenant_administrators(t.admin_assignments, t.administrators, t.tenant_roles)


def resolve_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active menu node each grant request names, by path fragment or by name."""
    t = Tables(spark, data_dir)
    return ops.resolve_menu(t.change_requests, t.menu_nodes)


def ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resolved request menu with its active ancestors and their distance: what a role must hold."""
    t = Tables(spark, data_dir)
    return ops.ancestor_closure(_seeds(t), t.menu_nodes)


def plan_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview of every required (role, node): already assigned, to reactivate or to insert, with donor values."""
    t = Tables(spark, data_dir)
    return ops.plan_grants(t.change_requests, t.tenant_roles, t.menu_nodes, t.menu_grants)


def reactivate_grants(spark: SparkSession, data_dir: str, user: int = ACTING_USER,
                      as_of: dt.datetime = AS_OF) -> DataFrame:
    """The grants table with the newest row of every required pair active, blanks filled, audit stamped."""
    t = Tables(spark, data_dir)
    plan = ops.plan_grants(t.change_requests, t.tenant_roles, t.menu_nodes, t.menu_grants)
    return ops.reactivate_grants(t.menu_grants, plan, t.tenant_roles, user, as_of)


def insert_missing_grants(spark: SparkSession, data_dir: str, user: int = ACTING_USER,
                          as_of: dt.datetime = AS_OF) -> DataFrame:
    """New active grant rows for required pairs that have no row in any status."""
    t = Tables(spark, data_dir)
    plan = ops.plan_grants(t.change_requests, t.tenant_roles, t.menu_nodes, t.menu_grants)
    return ops.insert_missing_grants(t.menu_grants, plan, t.tenant_roles, user, as_of)


def check_grant_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasons a grant request cannot be applied, one row per failing request."""
    t = Tables(spark, data_dir)
    return ops.check_grant_requests(t.change_requests, t.tenant_roles, t.menu_nodes)


def next_grants(requests: DataFrame, roles: DataFrame, menus: DataFrame, grants: DataFrame, user: int,
                as_of: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame, tuple[DataFrame, DataFrame]]:
    """Valid requests, their preview, the next grants table and the shared menu walk.

    The menu resolution and ancestor walk are checkpointed once (to the shared
    checkpoint folder) and reused by the checks, the plan and the coverage.
    """
    resolved, closure = ops.resolve_and_walk(requests, menus)
    walked = (cut_lineage(resolved), cut_lineage(closure))
    valid = ops.passing_requests(requests, roles, menus, walked)
    plan = ops.plan_grants(valid, roles, menus, grants, walked)
    updated = ops.reactivate_grants(grants, plan, roles, user, as_of)
    inserted = ops.insert_missing_grants(grants, plan, roles, user, as_of)
    return valid, plan, updated.unionByName(inserted), walked


def write_applied_grants(requests: DataFrame, roles: DataFrame, menus: DataFrame, grants: DataFrame, user: int,
                         as_of: dt.datetime, out_dir: str) -> dict[str, str]:
    """Preview, write the next grants table once, then verify coverage on what was written."""
    spark = grants.sparkSession
    valid, plan, nxt, walked = next_grants(requests, roles, menus, grants, user, as_of)
    paths = {
        "rejected": f"{out_dir}/rejected",
        "preview": f"{out_dir}/preview",
        "grants": f"{out_dir}/grants",
        "uncovered": f"{out_dir}/uncovered",
    }
    ops.check_grant_requests(requests, roles, menus, walked).write.mode("errorifexists").parquet(paths["rejected"])
    plan.write.mode("errorifexists").parquet(paths["preview"])
    nxt.write.mode("errorifexists").parquet(paths["grants"])
    written = spark.read.parquet(paths["grants"])
    uncovered = ops.check_grant_coverage(ops.required_pairs(valid, menus, walked), written)
    uncovered.write.mode("errorifexists").parquet(paths["uncovered"])
    if spark.read.parquet(paths["uncovered"]).limit(1).count() > 0:
        raise RuntimeError(f"grant coverage check failed; see {paths['uncovered']}")
    return paths


def apply_grant_requests(spark: SparkSession, data_dir: str, user: int = ACTING_USER,
                         as_of: dt.datetime = AS_OF) -> DataFrame:
    """The whole grant job: check, preview, write the next grants table once and verify its coverage."""
    t = Tables(spark, data_dir)
    paths = write_applied_grants(t.change_requests, t.tenant_roles, t.menu_nodes, t.menu_grants, user, as_of,
                                 work_dir(spark, "apply_grant_requests"))
    return spark.read.parquet(paths["grants"])


def check_grant_coverage(spark: SparkSession, data_dir: str, user: int = ACTING_USER,
                         as_of: dt.datetime = AS_OF) -> DataFrame:
    """Required pairs of valid requests still lacking an active grant once the requests are applied."""
    t = Tables(spark, data_dir)
    valid, _, nxt, walked = next_grants(t.change_requests, t.tenant_roles, t.menu_nodes, t.menu_grants, user, as_of)
    return ops.check_grant_coverage(ops.required_pairs(valid, t.menu_nodes, walked), nxt)


def effective_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active grants of each requesting role on its required nodes, root first."""
    t = Tables(spark, data_dir)
    plan = ops.plan_grants(t.change_requests, t.tenant_roles, t.menu_nodes, t.menu_grants)
    return ops.effective_grants(plan, t.menu_grants, t.menu_nodes)


def menu_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every menu node's depth and root through active links, or why it has none."""
    return ops.menu_tree_paths(Tables(spark, data_dir).menu_nodes)


def role_menu_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which menus granted to a role it can really reach, and what blocks the others."""
    t = Tables(spark, data_dir)
    return ops.role_menu_access(t.tenant_roles, t.menu_grants, t.menu_nodes)


def administrator_menu_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access audit: the menus that each administrator can really open in each tenant, and through which roles."""
    return ops.administrator_menu_access(tenant_administrators(spark, data_dir), role_menu_access(spark, data_dir),
                                         Tables(spark, data_dir).tenant_roles, Tables(spark, data_dir).menu_nodes)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

RESOLVE_CTE = """
req AS (SELECT seq, tenant_id, role_id, menu_search FROM change_requests WHERE kind = 'grant'),
cand AS (
  SELECT r.seq, m.menu_id,
         CASE WHEN contains(lower(replace(coalesce(m.path, ''), '\\', '/')), lower(r.menu_search))
              THEN 'path' ELSE 'name' END AS matched_by
  FROM req r JOIN menu_nodes m ON m.status = 1
   AND (contains(lower(replace(coalesce(m.path, ''), '\\', '/')), lower(r.menu_search))
        OR lower(trim(m.menu_name)) = lower(trim(r.menu_search)))
),
best AS (SELECT seq, arg_min(menu_id, (CASE WHEN matched_by = 'path' THEN 0 ELSE 1 END, menu_id)) AS menu_id,
                arg_min(matched_by, (CASE WHEN matched_by = 'path' THEN 0 ELSE 1 END, menu_id)) AS matched_by
         FROM cand GROUP BY seq),
resolved AS (SELECT r.seq, r.tenant_id, r.role_id, b.menu_id, b.matched_by FROM req r LEFT JOIN best b USING (seq))
"""

CLOSURE_CTE = """
walk AS (
  SELECT DISTINCT s.menu_id AS seed_id, n.menu_id, 0 AS level
  FROM resolved s JOIN menu_nodes n ON n.menu_id = s.menu_id WHERE n.status = 1
  UNION ALL
  SELECT w.seed_id, p.menu_id, w.level + 1
  FROM walk w JOIN menu_nodes c ON c.menu_id = w.menu_id JOIN menu_nodes p ON p.menu_id = c.parent_id
  WHERE p.status = 1 AND w.level < 20
),
closure AS (SELECT seed_id, menu_id, CAST(min(level) AS INTEGER) AS level FROM walk GROUP BY seed_id, menu_id)
"""

PLAN_CTE = """
pairs AS (
  SELECT r.role_id, c.menu_id, r.tenant_id, min(c.level) AS level
  FROM resolved r JOIN closure c ON c.seed_id = r.menu_id GROUP BY r.role_id, c.menu_id, r.tenant_id
),
cnt AS (SELECT role_id, menu_id, count(*) AS rows, count(*) FILTER (WHERE status = 1) AS active_rows
        FROM menu_grants GROUP BY role_id, menu_id),
held AS (
  SELECT g.*, ro.tenant_id AS donor_tenant, coalesce(ro.is_admin, false) AS admin
  FROM menu_grants g JOIN tenant_roles ro ON ro.role_id = g.role_id AND ro.status = 1 WHERE g.status = 1
),
donor AS (
  SELECT p.role_id, p.menu_id, p.tenant_id,
         (SELECT h.grant_id FROM held h WHERE h.menu_id = p.menu_id
          ORDER BY h.donor_tenant = p.tenant_id DESC, h.admin DESC, h.grant_id DESC LIMIT 1) AS donor_grant_id
  FROM pairs p
),
plan AS (
  SELECT p.role_id, p.menu_id, p.tenant_id, p.level,
         CASE WHEN coalesce(c.active_rows, 0) > 0 THEN 'ASSIGNED'
              WHEN coalesce(c.rows, 0) > 0 THEN 'REACTIVATE' ELSE 'INSERT' END AS action,
         coalesce(c.rows, 0) AS rows, coalesce(c.active_rows, 0) AS active_rows,
         d.donor_grant_id, g.banner AS donor_banner, g.image AS donor_image
  FROM pairs p LEFT JOIN cnt c USING (role_id, menu_id)
  LEFT JOIN donor d USING (role_id, menu_id, tenant_id)
  LEFT JOIN menu_grants g ON g.grant_id = d.donor_grant_id
)
"""

ACTIVE_ADMIN_ROLES_SQL = """
SELECT r.tenant_id, trim(t.tenant_name) AS tenant_name, r.role_id, trim(r.short_name) AS short_name,
       trim(r.long_name) AS long_name
FROM tenant_roles r JOIN tenants t ON t.tenant_id = r.tenant_id
WHERE r.status = 1 AND r.is_admin AND t.status = 1
"""

RESOLVE_MENU_SQL = f"WITH {RESOLVE_CTE} SELECT seq, role_id, menu_id, matched_by FROM resolved"

ANCESTOR_CLOSURE_SQL = f"WITH RECURSIVE {RESOLVE_CTE}, {CLOSURE_CTE} SELECT * FROM closure"

PLAN_GRANTS_SQL = f"WITH RECURSIVE {RESOLVE_CTE}, {CLOSURE_CTE}, {PLAN_CTE} SELECT * FROM plan"

CHECK_GRANT_REQUESTS_SQL = f"""
WITH RECURSIVE {RESOLVE_CTE}, {CLOSURE_CTE},
chk AS (
  SELECT r.seq, r.role_id,
         CASE WHEN ro.role_id IS NULL OR ro.status <> 1 THEN 'role_inactive'
              WHEN ro.tenant_id IS DISTINCT FROM r.tenant_id THEN 'role_other_tenant'
              WHEN r.menu_id IS NULL THEN 'menu_not_found'
              WHEN NOT EXISTS (SELECT 1 FROM closure c WHERE c.seed_id = r.menu_id) THEN 'empty_closure' END AS "check"
  FROM resolved r LEFT JOIN tenant_roles ro ON ro.role_id = r.role_id
)
SELECT * FROM chk WHERE "check" IS NOT NULL
"""

REACTIVATE_GRANTS_SQL = f"""
WITH RECURSIVE {RESOLVE_CTE}, {CLOSURE_CTE}, {PLAN_CTE},
pick AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.role_id, p.menu_id
                                   ORDER BY CASE WHEN p.tenant_id IS NOT DISTINCT FROM ro.tenant_id THEN 0 ELSE 1 END,
                                            p.tenant_id) AS rn
    FROM plan p LEFT JOIN tenant_roles ro ON ro.role_id = p.role_id) WHERE rn = 1
),
newest AS (SELECT role_id, menu_id, max(grant_id) AS grant_id FROM menu_grants GROUP BY role_id, menu_id),
hit AS (SELECT n.grant_id, k.donor_banner, k.donor_image FROM newest n JOIN pick k USING (role_id, menu_id))
SELECT g.grant_id, g.role_id, g.menu_id,
       CAST(CASE WHEN h.grant_id IS NOT NULL THEN 1 ELSE g.status END AS INTEGER) AS status,
       CASE WHEN h.grant_id IS NOT NULL AND coalesce(trim(g.banner), '') = '' THEN h.donor_banner ELSE g.banner END
         AS banner,
       CASE WHEN h.grant_id IS NOT NULL AND coalesce(trim(g.image), '') = '' THEN h.donor_image ELSE g.image END
         AS image,
       g.created_by, g.created_at,
       CASE WHEN h.grant_id IS NOT NULL THEN 900 ELSE g.updated_by END AS updated_by,
       CASE WHEN h.grant_id IS NOT NULL THEN TIMESTAMP '2026-12-20 18:00:00' ELSE g.updated_at END AS updated_at
FROM menu_grants g LEFT JOIN hit h USING (grant_id)
"""

EFFECTIVE_GRANTS_SQL = f"""
WITH RECURSIVE {RESOLVE_CTE}, {CLOSURE_CTE}, {PLAN_CTE}
SELECT w.role_id, w.menu_id, w.level, g.grant_id, m.menu_name, g.banner, g.image
FROM (SELECT DISTINCT role_id, menu_id, level FROM plan) w
JOIN menu_grants g ON g.role_id = w.role_id AND g.menu_id = w.menu_id AND g.status = 1
LEFT JOIN menu_nodes m ON m.menu_id = w.menu_id
"""

MENU_TREE_PATHS_SQL = """
WITH RECURSIVE w AS (
  SELECT menu_id AS start, menu_id AS cur, 0 AS depth, [menu_id] AS path,
         CASE WHEN status <> 1 THEN 1 ELSE 0 END AS inact
  FROM menu_nodes
  UNION ALL
  SELECT w.start, p.menu_id, w.depth + 1, list_append(w.path, p.menu_id),
         w.inact + CASE WHEN p.status <> 1 THEN 1 ELSE 0 END
  FROM w JOIN menu_nodes c ON c.menu_id = w.cur JOIN menu_nodes p ON p.menu_id = c.parent_id
  WHERE NOT list_contains(w.path, p.menu_id)
),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth, arg_max(inact, depth) AS inact
         FROM w GROUP BY start),
cls AS (
  SELECT l.*, c.parent_id,
         CASE WHEN c.parent_id IS NULL THEN 'root'
              WHEN NOT EXISTS (SELECT 1 FROM menu_nodes x WHERE x.menu_id = c.parent_id) THEN 'missing_parent'
              ELSE 'cycle' END AS outcome
  FROM last l JOIN menu_nodes c ON c.menu_id = l.cur
)
SELECT start AS menu_id, outcome,
       CASE WHEN outcome = 'root' THEN cur END AS root_id,
       CAST(CASE WHEN outcome = 'root' THEN depth END AS INTEGER) AS depth,
       CAST(CASE WHEN outcome = 'root' THEN inact END AS INTEGER) AS inactive_on_path
FROM cls
"""

ROLE_MENU_ACCESS_SQL = """
WITH RECURSIVE held AS (
  SELECT DISTINCT g.role_id, g.menu_id FROM menu_grants g JOIN tenant_roles r ON r.role_id = g.role_id
  WHERE g.status = 1 AND r.status = 1
),
walk AS (
  SELECT role_id, menu_id, menu_id AS node, 0 AS level, CAST([] AS BIGINT[]) AS met FROM held
  UNION ALL
  SELECT w.role_id, w.menu_id, n.parent_id, w.level + 1, list_append(w.met, w.node)
  FROM walk w JOIN menu_nodes n ON n.menu_id = w.node
  WHERE n.parent_id IS NOT NULL AND NOT list_contains(w.met, w.node)
),
judged AS (
  SELECT w.*, CASE WHEN list_contains(w.met, w.node) THEN 'cycle' WHEN n.menu_id IS NULL THEN 'missing'
                   WHEN n.status <> 1 THEN 'inactive' WHEN h.role_id IS NULL THEN 'not_granted' END AS problem
  FROM walk w LEFT JOIN menu_nodes n ON n.menu_id = w.node
  LEFT JOIN held h ON h.role_id = w.role_id AND h.menu_id = w.node
)
SELECT role_id, menu_id, count(problem) = 0 AS reachable,
       CAST(CASE WHEN count(problem) = 0 THEN max(level) END AS INTEGER) AS depth,
       arg_min(problem, level) FILTER (WHERE problem IS NOT NULL) AS problem,
       arg_min(node, level) FILTER (WHERE problem IS NOT NULL) AS blocked_at
FROM judged GROUP BY role_id, menu_id
"""

TENANT_ADMINISTRATORS_SQL = """
SELECT DISTINCT a.tenant_id, a.administrator_id, nullif(trim(p.first_names), '') AS first_names,
       nullif(trim(p.surname), '') AS surname, nullif(trim(p.second_surname), '') AS second_surname,
       nullif(trim(p.email), '') AS email, a.role_id, nullif(trim(r.short_name), '') AS short_name,
       nullif(trim(r.long_name), '') AS long_name, r.is_admin
FROM admin_assignments a JOIN administrators p ON p.administrator_id = a.administrator_id
JOIN tenant_roles r ON r.role_id = a.role_id
WHERE a.status = 1 AND p.status = 1 AND r.status = 1
"""

ADMINISTRATOR_MENU_ACCESS_SQL = f"""
SELECT p.tenant_id, p.administrator_id, m.menu_id, m.menu_name, m.path, list_sort(list(DISTINCT r.role_id)) AS role_ids,
       bool_or(r.tenant_id = p.tenant_id) AS own_role
FROM ({TENANT_ADMINISTRATORS_SQL}) p JOIN ({ROLE_MENU_ACCESS_SQL}) a ON a.role_id = p.role_id AND a.reachable
JOIN tenant_roles r ON r.role_id = p.role_id JOIN menu_nodes m ON m.menu_id = a.menu_id
GROUP BY p.tenant_id, p.administrator_id, m.menu_id, m.menu_name, m.path
"""
