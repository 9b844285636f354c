"""Retried and released loads, diagnosis from exports, and results by hand for unbilled premium, coverage and access."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerlake.operators import billing, grants, monitoring, selections
from ledgerlake.sources.tables import Tables
from tests.test_rules import at, found, table

FLAG = [("billing_cache", "1", 1)]


def made_up_tables(spark):
    """A failed load, one whose period is loading, one that a later load replaced, and one that covers nothing."""
    def header(k, period, state, universe=True, **more):
        return {**dict(load_id=k, tenant_id=1, period_id=period, request_type=2, state=state, is_universe=universe, started_at=at(0),
                       window_from=at(0), window_to=at(60), profile_key="7", profile_hash="0x7"), **more}

    made = {
        "tenants": [dict(tenant_id=1, config_id=10, status=1, params=FLAG), dict(tenant_id=2, config_id=10, status=1, params=None)],
        "load_headers": [header(1, 5, "COMPLETE"), header(2, 5, "FAILED"), header(3, 6, "FAILED"), header(4, 6, "LOADING", False),
                         header(5, 7, "FAILED"), header(6, 7, "COMPLETE"), header(7, 8, "FAILED", window_to=None),
                         header(8, 5, "FAILED", tenant_id=2), header(9, 5, "COMPLETE", False)],
        "selections": [dict(selection_id=k, tenant_id=t, period_id=p, member_id=m, status=s, selected_at=at(w), covered=1,
                            amount=None if a is None else Decimal(a))
                       for k, t, p, m, s, w, a in [
                           (1, 1, 5, 70, 1, 1, "10.00"), (1, 1, 5, 70, 1, 1, "10.00"), (2, 1, 5, 70, 1, 60, None), (3, 1, 5, 71, 1, 61, "9.00"),
                           (4, 1, 5, 72, 0, 5, "9.00"), (5, 1, 6, 70, 1, 5, "9.00"), (6, 1, 8, 70, 1, 5, "9.00"), (7, 2, 5, 70, 1, 5, "9.00")]],
    }
    frames = {name: table(spark, name, *rows) for name, rows in made.items()}

    class MadeUp(Tables):
        def __getattr__(self, name):
            return frames[name] if name in frames else super().__getattr__(name)

    return MadeUp(spark, "unused")


def test_failed_loads_that_still_count_are_retried(spark):
    t = made_up_tables(spark)
    got = billing.loads_to_retry(t.tenants, t.load_headers)
    assert found(got, "tenant_id", "period_id", "load_id", "request_type") == [(1, 5, 2, 2), (1, 8, 7, 2)]


def test_released_loads_fail_at_their_last_event_and_only_once(spark):
    headers = table(spark, "load_headers", *[dict(load_id=k, tenant_id=1, period_id=5, state=s, started_at=at(-m), message="busy") for k, s, m in [
        (1, "LOADING", 2000), (2, "LOADING", 2000), (3, "LOADING", 1440), (4, "LOADING", 1439), (5, "COMPLETE", 2000)]])
    events = table(spark, "load_events", *[dict(log_id=k, load_id=i, logged_at=at(-m)) for k, i, m in [(1, 1, 3), (2, 1, 1500), (3, 2, 5)]])

    def release(current):
        idle = monitoring.idle_loads(current, events, at(0))
        return monitoring.release_stalled(current, idle.where("idle_minutes >= 1440"))

    once = release(headers)
    assert found(once, "load_id", "state", "ended_at", "message") == sorted([
        (1, "FAILED", at(-1500), "busy"), (2, "LOADING", None, "busy"), (3, "FAILED", at(-1440), "busy"), (4, "LOADING", None, "busy"),
        (5, "COMPLETE", None, "busy")], key=repr)
    assert once.columns == headers.columns and release(once).exceptAll(once).isEmpty()


def calendar(spark):
    tenants = table(spark, "tenants", dict(tenant_id=1, config_id=10, status=0))
    periods = table(spark, "coverage_periods", *[dict(period_id=p, config_id=10, business_type=b, period_start=at(s), period_end=e)
                                                 for p, b, s, e in [(9, 1, 0, at(1)), (5, 1, 10, at(15)), (6, 1, 10, None), (7, 2, 20, None), (8, 1, 30, at(40))]])
    return tenants, periods


def chosen(spark, *rows):
    return table(spark, "selections", *[dict(selection_id=k, tenant_id=1, period_id=p, member_id=m, plan_code=c, status=1, selected_at=at(5),
                                             amount=None if a is None else Decimal(a)) for k, p, m, c, a in rows])


def test_coverage_runs_end_at_a_period_without_the_plan(spark):
    rows = chosen(spark, (1, 9, 70, " vision", None), (2, 5, 70, "VISION ", None), (2, 5, 70, "VISION ", None), (3, 8, 70, "VISION", None),
                  (4, 6, 70, "DENTAL", None), (5, 8, 70, "DENTAL", None), (6, 7, 70, "DENTAL", None), (7, 6, 71, None, None))
    got = selections.coverage_runs(rows, *calendar(spark))
    assert found(got, "member_id", "plan", "first_period_id", "last_period_id", "periods", "covered_from", "covered_to") == sorted([
        (70, "VISION", 9, 5, 2, at(0), at(15)), (70, "VISION", 8, 8, 1, at(30), at(40)), (70, "DENTAL", 6, 8, 2, at(10), at(40))], key=repr)


def test_premium_bridge_parts_explain_the_change(spark):
    rows = chosen(spark, (1, 9, 70, "A", "10"), (2, 9, 70, "B", "3"), (3, 9, 71, "A", "4"), (4, 5, 70, "a ", "12"), (5, 5, 70, None, "1"),
                  (5, 5, 70, None, "1"), (6, 5, 72, "A", "20"), (7, 5, 72, "B", None), (8, 7, 70, "A", "99"))
    got = selections.premium_bridge(rows, *calendar(spark))
    parts = ("prev_total", "joined", "departed", "added", "dropped", "repriced", "total")
    assert found(got, "period_id", "prev_period_id", *parts) == sorted([
        (5, 9, *map(Decimal, ("17.00", "20.00", "4.00", "1.00", "3.00", "2.00", "33.00"))),
        (6, 5, *map(Decimal, ("33.00", "0.00", "33.00", "0.00", "0.00", "0.00", "0.00")))], key=repr)


def test_first_reason_of_each_unbilled_selection(spark):
    tenants, periods = calendar(spark)
    headers = table(spark, "load_headers", *[dict(load_id=k, tenant_id=t, period_id=p, state=s, is_universe=True, window_from=a, window_to=b)
                                             for k, t, p, s, a, b in [
        (1, 1, 9, "COMPLETE", at(0), at(60)), (2, 1, 5, "COMPLETE", at(6), at(60)), (3, 1, 6, "COMPLETE", at(0), at(4)), (4, 1, 7, "COMPLETE", None, at(9)),
        (5, 1, 8, "FAILED", at(0), at(60)), (6, 2, 5, "COMPLETE", at(0), at(60)), (7, 2, 6, "COMPLETE", at(6), at(60))]])
    rows = chosen(spark, (1, 9, 70, "A", "1"), (2, 5, 70, "A", "1"), (2, 5, 70, "A", "1"), (3, 6, 70, "A", None), (4, 7, 70, "A", "1"),
                  (5, 8, 70, "A", "1"), (6, 4, 70, "A", "1"))
    other = rows.where("selection_id IN (2, 3)").selectExpr("selection_id + 10 AS selection_id", "2L AS tenant_id", *rows.columns[2:])
    got = selections.unbilled_selections(rows.unionByName(other), tenants, periods, headers)
    assert found(got, "selection_id", "load_id", "reason") == sorted([
        (2, 2, "before_window"), (3, 3, "after_window"), (4, 4, "no_window"), (5, None, "no_load"), (6, None, "foreign_period"),
        (13, 7, "unknown_tenant")], key=repr)


def test_each_role_opens_menus_by_itself(spark):
    people = spark.createDataFrame([(1, 50, 7), (1, 50, 8), (2, 50, 7)], "tenant_id long, administrator_id long, role_id long")
    access = spark.createDataFrame([(7, 100, True), (8, 100, True), (8, 101, False), (7, 102, True)], "role_id long, menu_id long, reachable boolean")
    roles = table(spark, "tenant_roles", dict(role_id=7, tenant_id=1), dict(role_id=8, tenant_id=3))
    menus = table(spark, "menu_nodes", *[dict(menu_id=m, menu_name=n) for m, n in [(100, "Home"), (101, "Pay"), (102, None)]])
    got = grants.administrator_menu_access(people, access, roles, menus)
    assert found(got, "tenant_id", "menu_id", "menu_name", "role_ids", "own_role") == sorted([
        (1, 100, "Home", [7, 8], True), (1, 102, None, [7], True), (2, 100, "Home", [7], False), (2, 102, None, [7], False)], key=repr)
