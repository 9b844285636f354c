"""Expected results written by hand for load checks, reload previews, grants, layouts and selection reports."""

from decimal import Decimal

from ledgerlake.operators import billing, grants, monitoring, selections
from tests.test_rules import NOON, at, found, table


def test_reasons_against_a_load(spark):
    flag = [("billing_cache", "1", 1)]
    tenants = table(spark, "tenants", dict(tenant_id=1, config_id=10, status=1, params=flag), dict(tenant_id=2, config_id=10, status=0, params=flag),
                    dict(tenant_id=3, config_id=30, status=1, params=None), dict(tenant_id=4, config_id=10, status=1, params=flag))
    periods = table(spark, "coverage_periods", *[dict(period_id=p, config_id=c, business_type=b, period_start=at(p))
                                                 for p, c, b in [(5, 10, 1), (6, 10, 1), (7, 10, 2), (8, 30, 1)]])
    profiles = table(spark, "tenant_profiles", *[dict(profile_id=k, tenant_id=t, status=1, is_admin=a)
                                                 for k, t, a in [(1, 1, False), (2, 2, False), (3, 3, True), (4, 4, False)]])
    headers = table(spark, "load_headers", dict(load_id=70, tenant_id=4, period_id=6, state="LOADING", started_at=at(0)),
                    dict(load_id=71, tenant_id=1, period_id=7, state="LOADING", started_at=at(0)))
    got = billing.check_load_ready(tenants, periods, profiles, headers, NOON, n=2)
    assert found(got, "tenant_id", "check", "detail") == sorted([
        (2, "inactive", None), (2, "flag_off", None), (2, "too_few_periods", "0"), (3, "flag_off", None), (3, "no_profile", None),
        (3, "too_few_periods", "1"), (4, "loading", "70")], key=repr)


def test_finished_loads_are_complete_and_marked(spark):
    lookups = spark.createDataFrame([(1, 5, 10, "COMPLETE"), (1, 6, 11, "FAILED"), (1, 7, None, "NO_LOAD"), (1, 8, 12, "COMPLETE"), (2, 5, 13, "COMPLETE")],
                                    "tenant_id long, period_id long, load_id long, state string")
    headers = table(spark, "load_headers", *[dict(load_id=k, started_at=at(0)) for k in (10, 11, 12, 13)])
    debug = table(spark, "debug_events", *[dict(debug_id=k, logged_at=at(m), stage="billing_route", detail=d) for k, m, d in [
        (1, 1, "route=setbased tenant_id=1 period_id=5"), (2, -1, "route=setbased tenant_id=1 period_id=8"),
        (3, 1, "route=rows tenant_id=2 period_id=5"), (4, 1, "route=setbased tenant_id=22 period_id=5")]])
    assert found(billing.check_load_done(lookups, headers, debug), "tenant_id", "period_id", "load_id", "check") == sorted([
        (1, 6, 11, "not_complete"), (1, 7, None, "missing"), (1, 8, 12, "no_route_marker"), (2, 5, 13, "no_route_marker")], key=repr)


def test_results_in_force_and_what_a_reload_changes(spark):
    def header(k, period, state="COMPLETE", universe=True, end=60):
        return dict(load_id=k, tenant_id=1, period_id=period, state=state, is_universe=universe, window_from=at(0), window_to=at(end))

    headers = table(spark, "load_headers", header(1, 5), header(2, 5, end=10), header(3, 5, "FAILED"), header(4, 5, universe=False), header(5, 6))
    chosen = table(spark, "selections", *[
        dict(selection_id=k, tenant_id=1, period_id=p, member_id=m, status=s, selected_at=at(t), amount=None if a is None else Decimal(a))
        for k, p, m, s, t, a in [(1, 5, 7, 1, 5, "10.00"), (2, 5, 7, 1, 9, None), (3, 5, 8, 1, 30, "4.00"), (4, 5, 9, 0, 5, "1.00"), (5, 6, 7, 1, 30, "2.50"),
                                 (5, 6, 7, 1, 30, "2.50")]])
    old = billing.results_in_force(headers, chosen)
    assert found(old, "period_id", "member_id", "load_id", "lines", "total_amount") == [
        (5, 7, 2, 2, Decimal("10.00")), (6, 7, 5, 1, Decimal("2.50"))]
    new = spark.createDataFrame([(1, 5, 7, 2, Decimal("12.00")), (1, 5, 8, 1, Decimal("4.00"))],
                                "tenant_id long, period_id long, member_id long, lines long, total_amount decimal(18,2)")
    targets = spark.createDataFrame([(1, 5)], "tenant_id long, period_id long")
    got = billing.reload_preview(new, old, targets)
    assert found(got, "period_id", "member_id", "change", "old_load_id", "difference") == [
        (5, 7, "changed", 2, Decimal("2.00")), (5, 8, "added", None, Decimal("4.00"))]


def test_largest_periods_kept_periods_and_load_history(spark):
    chosen = table(spark, "selections", *[dict(selection_id=k, period_id=p) for k, p in enumerate([4, 3, 3, 4, 9, None])])
    assert found(billing.top_periods(chosen, 2), "rank", "period_id", "rows") == [(1, 3, 2), (2, 4, 2)]
    summary = spark.createDataFrame([(1, 5, 7), (1, 5, 8), (1, 6, 7), (1, 9, 7)], "tenant_id long, period_id long, member_id long")
    targets = spark.createDataFrame([(1, 5, 1), (1, 6, 2)], "tenant_id long, period_id long, rank int")
    kept, report = billing.retain_recent_periods(summary, targets, 1)
    assert found(kept, "period_id", "member_id") == [(5, 7), (5, 8)]
    assert found(report, "period_id", "rows", "keep") == [(5, 2, True), (6, 1, False), (9, 1, False)]
    headers = table(spark, "load_headers", *[dict(load_id=k, tenant_id=1, is_universe=u, state="COMPLETE", started_at=at(s), ended_at=e)
                                             for k, u, s, e in [(1, True, 0, at(2)), (2, True, 5, None), (3, False, 9, at(9)), (4, True, 0, at(1))]])
    assert found(monitoring.load_history(headers), "pos", "load_id", "seconds") == [(1, 2, None), (2, 4, 60), (3, 1, 120)]


def test_grant_plan_and_refused_requests(spark):
    menus = table(spark, "menu_nodes", dict(menu_id=1, menu_name="Root", path="/a", status=1), dict(menu_id=2, parent_id=1, menu_name="Leaf", path="/a\\B", status=1),
                  dict(menu_id=3, parent_id=1, menu_name="Off", path="/off", status=0))
    roles = table(spark, "tenant_roles", *[dict(role_id=k, tenant_id=t, is_admin=a, status=s)
                                           for k, t, a, s in [(10, 7, False, 1), (11, 7, False, 1), (12, 8, True, 1), (13, 7, True, 0)]])
    held = table(spark, "menu_grants", *[dict(grant_id=g, role_id=r, menu_id=m, status=s, banner=b) for g, r, m, s, b in [
        (1, 10, 1, 0, None), (2, 10, 1, 2, None), (3, 11, 1, 1, "own"), (4, 12, 1, 1, "admin"), (5, 12, 2, 1, "other"), (6, 13, 2, 1, "inactive")]])
    requests = table(spark, "change_requests", *[dict(seq=k, kind="grant", tenant_id=t, role_id=r, menu_search=m) for k, t, r, m in [
        (1, 7, 10, "a/b"), (2, 7, 12, "a/b"), (3, 7, 13, "a/b"), (4, 7, 10, "off"), (5, 7, 99, "a/b")]], dict(seq=6, kind="hide"))
    assert found(grants.check_grant_requests(requests, roles, menus), "seq", "check") == [
        (2, "role_other_tenant"), (3, "role_inactive"), (4, "menu_not_found"), (5, "role_inactive")]
    plan = grants.plan_grants(requests.where("seq = 1"), roles, menus, held)
    assert found(plan, "menu_id", "level", "action", "rows", "active_rows", "donor_grant_id", "donor_banner") == [
        (1, 1, "REACTIVATE", 2, 0, 3, "own"), (2, 0, "INSERT", 0, 0, 5, "other")]
    now = held.unionByName(table(spark, "menu_grants", *[dict(grant_id=g, role_id=10, menu_id=m, status=1) for g, m in [(20, 2), (21, 1), (22, 1)]]))
    assert [(r.level, r.grant_id, r.menu_name) for r in grants.effective_grants(plan, now, menus).collect()] == [
        (1, 21, "Root"), (1, 22, "Root"), (0, 20, "Leaf")]


def test_selection_reports(spark):
    chosen = table(spark, "selections", *[
        dict(selection_id=k, tenant_id=1, period_id=5, member_id=m, plan_code=p, status=s, selected_at=at(t), amount=None if a is None else Decimal(a))
        for k, m, p, s, t, a in [(1, 7, "med-a ", 1, 0, "5.00"), (1, 7, "med-a ", 1, 0, "5.00"), (2, 8, "MED-A", 1, 3, "-1.00"), (3, 7, None, 1, 9, None), (4, 7, "DEN", 0, 9, "9.00")]])
    assert found(selections.premium_by_plan(chosen), "plan", "selections", "members", "total_amount") == sorted([
        ("MED-A", 2, 2, Decimal("4.00")), (None, 1, 1, None)], key=repr)
    assert found(selections.member_period_spans(chosen), "member_id", "first_at", "last_at", "latest_selection_id", "active_plans") == [
        (7, at(0), at(9), 4, 1), (8, at(3), at(3), 2, 1)]
    assert found(selections.pivot_plans(chosen, ["MED-A", "DEN"]), "member_id", "n_med_a", "amt_med_a", "n_den", "amt_den") == [
        (7, 1, Decimal("5.00"), 0, None), (8, 1, Decimal("-1.00"), 0, None)]


def test_members_whose_plans_change(spark):
    tenants = table(spark, "tenants", dict(tenant_id=1, config_id=10))
    periods = table(spark, "coverage_periods", *[dict(period_id=p, config_id=10, business_type=1, period_start=at(m)) for p, m in [(5, 0), (4, 9)]])
    chosen = table(spark, "selections", *[dict(selection_id=k, tenant_id=1, period_id=p, member_id=m, plan_code=c, status=1) for k, (p, m, c) in enumerate(
        [(5, 7, "A"), (4, 7, "a "), (5, 8, "A"), (4, 8, "B"), (5, 9, "A"), (4, 6, "A")])])
    got = selections.member_plan_changes(chosen, tenants, periods)
    # Period 5 starts first: before it, nobody has a plan.
    assert found(got, "period_id", "prev_period_id", "member_id", "added", "removed") == sorted([
        (5, None, 7, ["A"], []), (5, None, 8, ["A"], []), (5, None, 9, ["A"], []),
        (4, 5, 6, ["A"], []), (4, 5, 8, ["B"], ["A"]), (4, 5, 9, [], ["A"])], key=repr)
