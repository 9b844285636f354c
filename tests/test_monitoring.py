"""Monitoring jobs against their reference SQL, plus quantile tolerance and hand-built log cases."""

import datetime as dt
import math

import pytest

from ledgerlake.operators import monitoring as ops
from ledgerlake.plans import monitoring as jobs
from tests.conftest import assert_same_as_sql, duck

CASES = [
    ("reload_drift", jobs.RELOAD_DRIFT_SQL),
    ("lock_wait_pressure", jobs.LOCK_WAIT_PRESSURE_SQL),
    ("current_load", jobs.CURRENT_LOAD_SQL),
    ("attempt_status", jobs.ATTEMPT_STATUS_SQL),
    ("period_status", jobs.PERIOD_STATUS_SQL),
    ("event_timeline", jobs.EVENT_TIMELINE_SQL),
    ("stage_timeline", jobs.STAGE_TIMELINE_SQL),
    ("recent_events", jobs.RECENT_EVENTS_SQL),
    ("load_dossier", jobs.LOAD_DOSSIER_SQL),
    ("idle_loads", jobs.IDLE_LOADS_SQL),
    ("log_metrics", jobs.LOG_METRICS_SQL),
    ("stage_durations", jobs.STAGE_DURATIONS_SQL),
    ("load_history", jobs.LOAD_HISTORY_SQL),
    ("load_sla_monthly", jobs.LOAD_SLA_MONTHLY_SQL),
    ("load_duration_parts", jobs.LOAD_DURATION_PARTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_as_sql(getattr(jobs, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_duration_quantiles_within_rank_tolerance(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {r.tenant_id: r for r in jobs.load_duration_quantiles(spark, data_dir).collect()}
    con = duck(data_dir)
    durations = {}
    for tenant, secs in con.execute(
            "SELECT tenant_id, date_diff('second', started_at, ended_at) FROM load_headers "
            "WHERE ended_at IS NOT NULL").fetchall():
        durations.setdefault(tenant, []).append(secs)
    assert set(got) == set(durations)
    for tenant, values in durations.items():
        values.sort()
        n = len(values)
        assert got[tenant].loads == n
        slack = max(1, math.ceil(0.01 * n))
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            exact = max(1, math.ceil(q * n))
            value = getattr(got[tenant], name)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack


def test_log_pairs_shapes(spark):
    rows = spark.createDataFrame([
        (1, "s", "from=2026-05-22 00:00 to=2026-08-21 23:59 expired=1"),
        (2, "s", "current_period=1214 busiest: p807=5668 p660=3531 "),
        (3, "s", "sync completed"),
        (4, "s", "a=1; a=2;"),
        (5, "s", None),
    ], "debug_id long, stage string, detail string")
    got = [(r.debug_id, r.pos, r.key, r.value) for r in ops.log_metrics(rows).orderBy("debug_id", "pos").collect()]
    assert got == [
        (1, 1, "from", "2026-05-22 00:00"), (1, 2, "to", "2026-08-21 23:59"), (1, 3, "expired", "1"),
        (2, 1, "current_period", "1214"), (2, 2, "p807", "5668"), (2, 3, "p660", "3531"),
        (4, 1, "a", "1"), (4, 2, "a", "2"),
    ]


def test_stage_timeline_shares_time_rows_and_matches_exact_tenant(spark):
    as_of = dt.datetime(2026, 3, 3, 12, 0)
    tries = spark.createDataFrame([
        (1, 18, 1, "LOADING", dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 1, 8), True),
        (2, 186, 1, "LOADING", dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2, 9), True),
    ], "load_id long, tenant_id long, period_id long, state string, started_at timestamp_ntz, "
       "attempt_start timestamp_ntz, from_marker boolean")
    debug = spark.createDataFrame([
        (1, dt.datetime(2026, 3, 1, 9), "billing_fetch_start", "tenant_id=18 period_id=1"),
        (2, dt.datetime(2026, 3, 2, 10), "billing_fetch_start", "tenant_id=186"),
        (3, dt.datetime(2026, 3, 2, 11), "billing_fetch_pre_sync", "group_mode=0"),
        (4, dt.datetime(2026, 3, 2, 8), "billing_fetch_post_sync", "late row"),
        (5, dt.datetime(2026, 3, 3, 13), "billing_fetch_end", "tenant_id=18 after as_of"),
        (6, dt.datetime(2026, 3, 2, 12), "report_render", "tenant_id=18"),
    ], "debug_id long, logged_at timestamp_ntz, stage string, detail string")
    got = sorted((r.load_id, r.debug_id, r.label) for r in ops.stage_timeline(debug, tries, as_of).collect())
    assert got == [(1, 1, "entry"), (1, 3, "syncing"), (1, 4, "synced"),
                   (2, 2, "entry"), (2, 3, "syncing")]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_monitor_view_equals_its_parts(spark, request, which):
    from ledgerlake.plans.params import AS_OF, PERIODS_PER_LOAD, TIMELINE_ROWS
    from ledgerlake.sources.tables import Tables

    data_dir = request.getfixturevalue(which)
    t = Tables(spark, data_dir)
    view = jobs.monitor_loads(spark, data_dir).collect()
    watch = ops.current_load(t.load_events, t.load_headers, AS_OF).collect()
    assert sorted((r.tenant_id, r.load_id) for r in view) == sorted((r.tenant_id, r.load_id) for r in watch)
    tries = ops.attempts(t.load_headers, t.load_events)
    periods = {}
    for r in ops.period_status(t.load_headers, AS_OF, PERIODS_PER_LOAD).collect():
        periods.setdefault(r.tenant_id, []).append((r.pos, r.period_id, r.load_id, r.state, r.seconds))
    events = {}
    for r in ops.event_timeline(t.load_events, tries, TIMELINE_ROWS).collect():
        events.setdefault(r.load_id, []).append(
            (r.seq, r.log_id, r.logged_at, r.state, r.stage, r.detail, r.gap_ms))
    stages = {}
    for r in ops.stage_timeline(t.debug_events, tries, AS_OF, TIMELINE_ROWS).collect():
        stages.setdefault(r.load_id, []).append((r.seq, r.debug_id, r.stage, r.label, r.gap_ms))
    headers = {r.load_id: r for r in t.load_headers.collect()}
    for row in view:
        assert (row.summary_rows, row.ended_at, row.message) == tuple(
            getattr(headers.get(row.load_id), name, None) for name in ("summary_rows", "ended_at", "message"))
        assert [tuple(p) for p in (row.periods or [])] == sorted(periods.get(row.tenant_id, []))
        assert [tuple(e) for e in (row.event_timeline or [])] == sorted(events.get(row.load_id, []))
        assert [tuple(s) for s in (row.stage_timeline or [])] == sorted(stages.get(row.load_id, []))


def test_idle_minutes_of_two_silent_loads(spark):
    from ledgerlake.sources.tables import SCHEMAS

    # Two loads still marked loading with no events, as recorded, seen at 11:23.
    starts = [dt.datetime(2026, 8, 20, 23, 49, 21, 869000), dt.datetime(2026, 8, 21, 9, 15, 58, 231000)]
    headers = spark.createDataFrame(
        [(i, 186, 4235, 0, None, None, None, None, True, "LOADING", s, None, 0, 0, None)
         for i, s in enumerate(starts, 1)], SCHEMAS["load_headers"])
    events = spark.createDataFrame([], SCHEMAS["load_events"])
    got = {r.load_id: r.idle_minutes for r in ops.idle_loads(headers, events, dt.datetime(2026, 8, 21, 11, 23))
           .collect()}
    assert got == {1: 694, 2: 128}


def test_stage_timeline_equals_a_plain_scan_over_long_and_short_attempts(spark):
    # Made-up log: shared and tenant rows seconds to years before the clock, ids out of time order.
    as_of = dt.datetime(2026, 3, 3, 12, 0)
    ages = [0, 30, 59, 60, 61, 7_679, 7_680, 8_000, 90_000, 983_039, 983_041, 3_000_000, 15_800_000, 90_000_000]
    debug = [((k * 37) % 101, as_of - dt.timedelta(seconds=age + late), stage, f"tenant_id={k % 3}")
             for k, (age, late, stage) in enumerate(
                 (a, b, s) for a in ages for b, s in ((0, "billing_fetch_start"), (7, "billing_fetch_pre_sync"), (20, "billing_x")))]
    tries = [(k, k % 3, "LOADING", as_of - dt.timedelta(seconds=age + k % 5)) for k, age in enumerate(ages)]
    got = {}
    for r in ops.stage_timeline(
            spark.createDataFrame(debug, "debug_id long, logged_at timestamp_ntz, stage string, detail string"),
            spark.createDataFrame(tries, "load_id long, tenant_id long, state string, attempt_start timestamp_ntz"),
            as_of, n=4).collect():
        got.setdefault(r.load_id, []).append((r.seq, r.debug_id))
    want = {}
    for load, tenant, _, start in tries:
        mine = sorted(i for i, at, stage, detail in debug
                      if at >= start and (stage.endswith("pre_sync") or detail == f"tenant_id={tenant}"))[-4:]
        if mine:
            want[load] = list(enumerate(mine, 1))
    assert {k: sorted(v) for k, v in got.items()} == want
