"""One expected result written by hand for each rule of the billing and monitoring jobs."""

import datetime as dt

from ledgerlake.operators import billing, monitoring, selections
from ledgerlake.sources.tables import SCHEMAS

NOON = dt.datetime(2026, 5, 10, 12, 0)


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def table(spark, name, *rows):
    """A table from dicts; columns that a row leaves out are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def tenants_and_periods(spark):
    tenants = table(spark, "tenants", dict(tenant_id=1, config_id=10, status=0), dict(tenant_id=2, config_id=20, status=1))
    periods = table(spark, "coverage_periods", dict(period_id=5, config_id=10, period_start=NOON), dict(period_id=6, config_id=20))
    return tenants, periods


def test_coverage_counts_repeats_and_drops_foreign_periods(spark):
    tenants, periods = tenants_and_periods(spark)
    chosen = table(spark, "selections", *[
        dict(selection_id=s, tenant_id=t, period_id=p, member_id=m, status=0)
        for s, t, p, m in [(1, 1, 5, 7), (1, 1, 5, 7), (2, 1, 5, 8), (3, 1, 6, 9), (4, 3, 5, 9), (5, 2, 6, None)]])
    got = billing.selection_coverage(chosen, tenants, periods)
    assert found(got, "tenant_id", "period_id", "period_start", "selections", "members") == [
        (1, 5, NOON, 3, 2), (2, 6, None, 1, 0)]
    assert found(selections.orphan_selections(chosen, tenants, periods), "tenant_id", "problem", "rows", "distinct_selections") == [
        (1, "foreign_period", 1, 1), (3, "unknown_tenant", 1, 1)]


def test_enabled_tenants_need_an_active_flag_of_one(spark):
    flags = [[("other", "1", 1)], [(" billing_Cache ", " 1 ", 1)], [("BILLING_CACHE", "si", 1)], [("BILLING_CACHE", "1", 0)],
             [("BILLING_CACHE", "1", 0), ("BILLING_CACHE", "1", 1)], [("BILLING_CACHE", None, 1), (None, "1", 1)], None]
    rows = [dict(tenant_id=k, config_id=k, status=1, params=f) for k, f in enumerate(flags)]
    rows.append(dict(tenant_id=99, config_id=1, status=2, params=flags[1]))
    assert found(billing.enabled_tenants(table(spark, "tenants", *rows)), "tenant_id") == [(1,), (4,)]


def test_eligible_profiles_are_active_and_known_not_to_administer(spark):
    rows = [dict(profile_id=k, tenant_id=1, status=s, is_admin=a)
            for k, s, a in [(1, 1, False), (1, 1, False), (2, 1, True), (3, 1, None), (4, 0, False)]]
    assert found(billing.eligible_profiles(table(spark, "tenant_profiles", *rows)), "tenant_id", "profile_id") == [(1, 1)]


def windows(spark):
    return spark.createDataFrame([(1, 5, at(0), at(60)), (1, 6, at(0), at(60))],
                                 "tenant_id long, period_id long, window_from timestamp_ntz, window_to timestamp_ntz")


def test_conflicts_and_lookups_of_a_window(spark):
    def load(k, state, period=5, universe=True, end=60):
        return dict(load_id=k, tenant_id=1, period_id=period, state=state, is_universe=universe, window_from=at(0),
                    window_to=at(end), started_at=at(0.9))

    headers = table(spark, "load_headers", load(1, "COMPLETE"), load(2, "LOADING", universe=False), load(3, "loading"),
                    load(4, "FAILED", end=61), load(5, "LOADING", period=7))
    assert found(billing.inflight_conflicts(windows(spark), headers, at(3)), "load_id", "minutes_elapsed") == [(2, 3)]
    assert found(billing.lookup_load(windows(spark), headers), "period_id", "load_id", "state") == [
        (5, 3, "loading"), (6, None, "NO_LOAD")]


def test_load_filters_are_counted_separately(spark):
    rows = [dict(selection_id=1, tenant_id=1, period_id=5, status=s, selected_at=at(m))
            for s, m in [(1, 0), (1, 60.99), (1, 61), (0, 30), (1, -0.01), (1, 0)]]
    got = billing.filter_diagnostics(table(spark, "selections", *rows), windows(spark))
    assert found(got, "period_id", "in_period", "status1", "in_range", "all_three") == [(5, 6, 5, 4, 3), (6, 0, 0, 0, 0)]


def event(log_id, load, minutes, state="LOADING", stage="s", tenant=1, session=None):
    return dict(log_id=log_id, load_id=load, tenant_id=tenant, logged_at=at(minutes), state=state, stage=stage, session_id=session)


def test_load_to_watch(spark):
    events = table(spark, "load_events", event(1, 11, -5), event(2, 12, -9), event(3, 11, -4, "COMPLETE"),
                   event(4, 13, -1441), event(5, 14, 1), event(6, None, 0), event(7, 21, -3, "FAILED", tenant=2))
    headers = table(spark, "load_headers", *[
        dict(load_id=k, tenant_id=t, started_at=at(m)) for k, t, m in [(14, 1, 0), (22, 2, -8), (23, 2, -8), (24, 2, -9)]])
    assert found(monitoring.current_load(events, headers, NOON), "tenant_id", "load_id", "source") == [
        (1, 12, "events"), (2, 23, "header")]


def test_latest_attempt_its_session_and_its_dossier(spark):
    headers = table(spark, "load_headers", dict(load_id=1, tenant_id=1, state="LOADING", started_at=at(0), ended_at=at(1)),
                    dict(load_id=2, tenant_id=1, state="FAILED", started_at=at(0), ended_at=at(0.5)))
    events = table(spark, "load_events", event(1, 1, 1, stage="ATTEMPT_START", session=50), event(3, 1, 5, stage="ATTEMPT_START"),
                   event(4, 1, 6, session=51), event(5, 1, 4, session=52), event(6, 1, 5.5), event(7, 2, -1))
    got = monitoring.attempt_status(headers, events, at(9.9))
    assert found(got, "load_id", "attempt_start", "from_marker", "session_id", "elapsed_minutes") == [
        (1, at(5), True, 51, 4), (2, at(0), False, None, 9)]
    got = monitoring.load_dossier(headers, events, at(9))
    assert found(got, "load_id", "seconds", "log_id", "gap_ms") == [
        (1, 540, 3, None), (1, 540, 4, 60_000), (1, 540, 6, -30_000), (2, 30, None, None)]


def test_newest_load_of_each_period(spark):
    rows = [(1, 5, 0, True, 2), (2, 5, 0, True, None), (3, 6, 9, False, 10), (4, 6, 1, True, 3), (5, 7, -1, True, 0)]
    headers = table(spark, "load_headers", *[
        dict(load_id=k, tenant_id=1, period_id=p, state="COMPLETE", started_at=at(m), is_universe=u,
             ended_at=None if e is None else at(e)) for k, p, m, u, e in rows])
    assert found(monitoring.period_status(headers, at(30), n=2), "pos", "period_id", "load_id", "seconds") == [
        (1, 6, 4, 120), (2, 5, 2, 1800)]


def test_recent_events_and_time_spent_by_stage(spark):
    events = table(spark, "load_events", event(3, 1, 0, stage="a"), event(1, 1, 2.01, stage="a"), event(2, 1, 1, stage="A"),
                   event(9, None, 0))
    assert found(monitoring.recent_events(events, n=2), "load_id", "pos", "log_id") == [(1, 1, 3), (1, 2, 2)]
    assert found(monitoring.stage_durations(events), "stage", "events", "seconds") == [("A", 1, 0), ("a", 2, 120)]


def test_duration_parts(spark):
    headers = table(spark, "load_headers", dict(load_id=1, started_at=at(0), ended_at=at(6001.5)), dict(load_id=2, started_at=at(0)))
    assert found(monitoring.load_duration_parts(headers), "load_id", "hours", "minutes", "secs", "label") == [
        (1, 100, 1, 30, "100:01:30")]
