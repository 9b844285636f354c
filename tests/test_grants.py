"""Grant and hierarchy jobs against their reference SQL, plus coverage and hand-built hierarchy cases."""

import datetime as dt

import pytest

from ledgerlake.operators import grants as ops
from ledgerlake.plans import grants as jobs
from tests.conftest import assert_same_as_sql, rows_of_sql, rows_of_spark

CASES = [
    ("active_admin_roles", jobs.ACTIVE_ADMIN_ROLES_SQL),
    ("tenant_administrators", jobs.TENANT_ADMINISTRATORS_SQL),
    ("resolve_menu", jobs.RESOLVE_MENU_SQL),
    ("ancestor_closure", jobs.ANCESTOR_CLOSURE_SQL),
    ("plan_grants", jobs.PLAN_GRANTS_SQL),
    ("check_grant_requests", jobs.CHECK_GRANT_REQUESTS_SQL),
    ("reactivate_grants", jobs.REACTIVATE_GRANTS_SQL),
    ("effective_grants", jobs.EFFECTIVE_GRANTS_SQL),
    ("menu_tree_paths", jobs.MENU_TREE_PATHS_SQL),
    ("role_menu_access", jobs.ROLE_MENU_ACCESS_SQL),
    ("administrator_menu_access", jobs.ADMINISTRATOR_MENU_ACCESS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_as_sql(getattr(jobs, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_inserts_cover_planned_pairs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    inserted = jobs.insert_missing_grants(spark, data_dir)
    rows = inserted.collect()
    _, planned = rows_of_sql(data_dir, f"WITH RECURSIVE {jobs.RESOLVE_CTE}, {jobs.CLOSURE_CTE}, {jobs.PLAN_CTE} "
                                       "SELECT DISTINCT role_id, menu_id FROM plan WHERE action = 'INSERT'")
    assert sorted((r.role_id, r.menu_id) for r in rows) == sorted(planned)
    _, top = rows_of_sql(data_dir, "SELECT max(grant_id) FROM menu_grants")
    ids = [r.grant_id for r in rows]
    assert len(set(ids)) == len(ids) and all(i > top[0][0] for i in ids)
    assert all(r.status == 1 and r.created_by == 900 and r.updated_at is None for r in rows)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_applied_grants_pass_coverage(spark, request, which):
    data_dir = request.getfixturevalue(which)
    applied = jobs.apply_grant_requests(spark, data_dir)
    assert jobs.check_grant_coverage(spark, data_dir).count() == 0
    keys = [r.grant_id for r in applied.select("grant_id").collect()]
    assert len(keys) == len(set(keys))


MENU_SCHEMA = "menu_id long, parent_id long, menu_name string, path string, status int"


def test_tree_paths_roots_cycles_and_missing_parents(spark):
    nodes = [(1, None, "r", None, 1), (2, 1, "a", None, 0), (3, 2, "b", None, 1),
             (4, 5, "c", None, 1), (5, 4, "d", None, 1), (6, 99, "e", None, 1), (7, 6, "f", None, 1),
             (8, 4, "g", None, 1)]
    # a chain of 30 under node 1
    nodes += [(100 + i, 100 + i - 1 if i else 1, None, None, 1) for i in range(30)]
    got = {r.menu_id: (r.outcome, r.root_id, r.depth, r.inactive_on_path)
           for r in ops.menu_tree_paths(spark.createDataFrame(nodes, MENU_SCHEMA)).collect()}
    assert got[1] == ("root", 1, 0, 0)
    assert got[3] == ("root", 1, 2, 1)
    assert got[4] == ("cycle", None, None, None) and got[8] == ("cycle", None, None, None)
    assert got[6] == ("missing_parent", None, None, None) and got[7] == ("missing_parent", None, None, None)
    assert got[129] == ("root", 1, 30, 0)


def test_closure_stops_at_inactive_parent_and_caps_cycles(spark):
    nodes = spark.createDataFrame([
        (1, None, "root", None, 1), (2, 1, "off", None, 0), (3, 2, "leaf", None, 1),
        (4, 5, "x", None, 1), (5, 4, "y", None, 1), (6, None, "inactive seed", None, 0),
    ], MENU_SCHEMA)
    seeds = spark.createDataFrame([(3,), (4,), (6,)], "seed_id long")
    got = sorted(tuple(r) for r in ops.ancestor_closure(seeds, nodes).collect())
    assert got == [(3, 3, 0), (4, 4, 0), (4, 5, 1)]


def test_reactivate_fills_blank_from_donor_and_keeps_older_rows(spark):
    t0 = dt.datetime(2026, 1, 1)
    grants = spark.createDataFrame([
        (10, 1, 7, 1, "keep.png", None, 1, t0, None, None),   # older active row stays as is
        (11, 1, 7, 0, "   ", "", 1, t0, None, None),          # newest row of the pair
        (20, 2, 7, 1, "donor.png", "donor.ico", 1, t0, None, None),
    ], "grant_id long, role_id long, menu_id long, status int, banner string, image string, created_by long, "
       "created_at timestamp_ntz, updated_by long, updated_at timestamp_ntz")
    plan = spark.createDataFrame([(1, 7, 5, 0, "ASSIGNED", 2, 1, 20, "donor.png", "donor.ico")],
                                 "role_id long, menu_id long, tenant_id long, level int, action string, rows long, "
                                 "active_rows long, donor_grant_id long, donor_banner string, donor_image string")
    roles = spark.createDataFrame([(1, 5, "r", "r", False, 1)],
                                  "role_id long, tenant_id long, short_name string, long_name string, "
                                  "is_admin boolean, status int")
    as_of = dt.datetime(2026, 12, 20, 18)
    got = {r.grant_id: r for r in ops.reactivate_grants(grants, plan, roles, 900, as_of).collect()}
    assert (got[11].status, got[11].banner, got[11].image, got[11].updated_by) == (1, "donor.png", "donor.ico", 900)
    assert got[10].updated_by is None and got[10].banner == "keep.png"
    assert got[20].updated_at is None
    assert rows_of_spark(ops.check_grant_coverage(plan, grants)) == []


def test_role_reaches_a_menu_only_through_granted_active_parents(spark):
    nodes = spark.createDataFrame([
        (1, None, "root", None, 1), (2, 1, "a", None, 1), (3, 2, "b", None, 1), (4, 1, "off", None, 0), (5, 4, "c", None, 1),
        (6, 99, "d", None, 1), (7, 8, "x", None, 1), (8, 7, "y", None, 1), (9, 8, "z", None, 1), (10, 10, "self", None, 1),
    ], MENU_SCHEMA)
    roles = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "role_id long, status int")
    grants = spark.createDataFrame(
        [(1, m, 1) for m in (1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10, 77)] + [(2, 3, 1), (2, 1, 1), (2, 2, 0), (3, 1, 1), (4, 1, 1)],
        "role_id long, menu_id long, status int")
    got = {(r.role_id, r.menu_id): tuple(r)[2:] for r in ops.role_menu_access(roles, grants, nodes).collect()}
    assert got == {
        (1, 1): (True, 0, None, None), (1, 2): (True, 1, None, None), (1, 3): (True, 2, None, None),
        (1, 4): (False, None, "inactive", 4), (1, 5): (False, None, "inactive", 4), (1, 6): (False, None, "missing", 99),
        (1, 7): (False, None, "cycle", 7), (1, 8): (False, None, "cycle", 8), (1, 9): (False, None, "cycle", 8),
        (1, 10): (False, None, "cycle", 10), (1, 77): (False, None, "missing", 77),
        (2, 1): (True, 0, None, None), (2, 3): (False, None, "not_granted", 2)}


def test_menu_search_by_fragment_name_and_short_text(spark):
    nodes = spark.createDataFrame([
        (5, None, " Reports ", "\\Main\\Billing", 1), (4, None, "billing", None, 1), (3, None, "Billing", "x/billing", 0),
        (9, None, "b", "main/zz", 1), (7, None, None, "", 1)], MENU_SCHEMA)
    searches = ["MAIN/B", " billing", "reports", "zz", "g", "", None, "nothing", "illing "]
    requests = spark.createDataFrame(
        [(k, "grant", 1, 1, s) for k, s in enumerate(searches)] + [(99, "patch", 1, 1, "zz")],
        "seq long, kind string, tenant_id long, role_id long, menu_search string")
    got = {r.seq: (r.menu_id, r.matched_by) for r in ops.resolve_menu(requests, nodes).collect()}
    assert got == {0: (5, "path"), 1: (4, "name"), 2: (5, "name"), 3: (9, "path"), 4: (5, "path"), 5: (4, "path"),
                   6: (None, None), 7: (None, None), 8: (None, None)}


def test_administrators_need_three_active_rows(spark):
    people = spark.createDataFrame([(1, " Ana ", "Paz", "", None, 1), (2, "Bo", "Li", None, " b@x.example ", 0)],
                                   "administrator_id long, first_names string, surname string, second_surname string, "
                                   "email string, status int")
    roles = spark.createDataFrame([(1, "ad", "admin", True, 1), (2, "op", "", False, 0)],
                                  "role_id long, short_name string, long_name string, is_admin boolean, status int")
    held = spark.createDataFrame([(1, 1, 7, 1, 1), (2, 1, 7, 1, 1), (3, 1, 7, 2, 1), (4, 2, 7, 1, 1), (5, 1, 8, 1, 0), (6, 9, 7, 1, 1)],
                                 "assignment_id long, administrator_id long, tenant_id long, role_id long, status int")
    assert [tuple(r) for r in ops.tenant_administrators(held, people, roles).collect()] == [
        (7, 1, "Ana", "Paz", None, None, 1, "ad", "admin", True)]


def test_menu_search_meets_only_paths_with_its_rarest_part(spark):
    nodes = spark.createDataFrame([(k, f"/app/menu/page{k:03}") for k in range(200)] + [(900, None)], "menu_id long, path string")
    index = ops.path_pieces(nodes)
    searches = spark.createDataFrame([("/app/menu/page123",), ("/app/menu/none",), ("/",), ("",)], "text string")
    met = index.join(ops.rarest_pieces(searches, index), "piece").groupBy("text").count().collect()
    assert {r.text: r["count"] for r in met} == {"/app/menu/page123": 1, "/": 200, "": 200}
