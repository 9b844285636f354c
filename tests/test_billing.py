"""Billing planning and result jobs against their reference SQL, plus hand-built cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from ledgerlake.functions.timecols import boundary_diff, ntz
from ledgerlake.operators import billing as ops
from ledgerlake.plans import billing as jobs
from tests.conftest import assert_same_as_sql

CASES = [
    ("selection_coverage", jobs.SELECTION_COVERAGE_SQL),
    ("enabled_tenants", jobs.ENABLED_TENANTS_SQL),
    ("eligible_profiles", jobs.ELIGIBLE_PROFILES_SQL),
    ("profile_fingerprint", jobs.PROFILE_FINGERPRINT_SQL),
    ("load_windows", jobs.LOAD_WINDOWS_SQL),
    ("inflight_conflicts", jobs.INFLIGHT_CONFLICTS_SQL),
    ("check_load_ready", jobs.CHECK_LOAD_READY_SQL),
    ("billing_summary", jobs.BILLING_SUMMARY_SQL),
    ("billing_detail", jobs.BILLING_DETAIL_SQL),
    ("lookup_load", jobs.LOOKUP_LOAD_SQL),
    ("check_load_done", jobs.CHECK_LOAD_DONE_SQL),
    ("reconcile_counts", jobs.RECONCILE_COUNTS_SQL),
    ("current_billing_results", jobs.CURRENT_BILLING_RESULTS_SQL),
    ("preview_reload", jobs.PREVIEW_RELOAD_SQL),
    ("run_report", jobs.RUN_REPORT_SQL),
    ("filter_diagnostics", jobs.FILTER_DIAGNOSTICS_SQL),
    ("top_periods", jobs.TOP_PERIODS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_as_sql(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def test_boundary_counts_match_logged_durations(spark):
    # Start and end times of four logged loads with their recorded seconds.
    spans = [
        ("2026-08-21 14:13:33.979", "2026-08-21 14:31:45.575", 1092),
        ("2026-08-21 14:06:04.227", "2026-08-21 14:13:33.963", 449),
        ("2026-08-21 13:57:10.897", "2026-08-21 14:06:04.196", 534),
        ("2026-08-21 12:28:53.041", "2026-08-21 13:57:10.897", 5297),
    ]
    for start, end, expected in spans:
        got = spark.range(1).select(boundary_diff("second", ntz(start), ntz(end)).alias("s")).first().s
        assert got == expected


def test_fingerprint_of_known_profile_list(spark):
    rows = [Row(profile_id=p, tenant_id=1, profile_name="x", status=1, is_admin=False)
            for p in [3085, 678, 680, 683, 684, 685, 711, 712, 713, 714, 6218, 678]]
    out = ops.profile_fingerprint(spark.createDataFrame(rows)).first()
    assert out.profile_key == "678,680,683,684,685,711,712,713,714,3085,6218"
    assert out.profile_hash.startswith("0xEA539254") and out.profile_hash.endswith("BDFA8F52")
    assert out.profile_count == 11


def test_window_rules(spark):
    as_of = dt.datetime(2026, 8, 21, 11, 23)
    periods = spark.createDataFrame([
        # enrollment earlier than start, period still open on as_of
        (1, dt.datetime(2026, 5, 22), dt.datetime(2026, 5, 31), dt.datetime(2027, 5, 31)),
        # enrollment NULL, period ended before as_of (seconds are cut)
        (2, None, dt.datetime(2025, 5, 31), dt.datetime(2026, 5, 30, 23, 59, 59)),
        # enrollment after start, period ends later on the day of as_of
        (3, dt.datetime(2024, 6, 5), dt.datetime(2024, 5, 31), dt.datetime(2026, 8, 21, 20, 0)),
    ], "period_id long, enrollment_start timestamp_ntz, period_start timestamp_ntz, period_end timestamp_ntz")
    got = {r.period_id: (r.window_from, r.window_to) for r in ops.window_bounds(periods, as_of).collect()}
    assert got[1] == (dt.datetime(2026, 5, 22), dt.datetime(2026, 8, 21, 23, 59))
    assert got[2] == (dt.datetime(2025, 5, 31), dt.datetime(2026, 5, 30, 23, 59))
    assert got[3] == (dt.datetime(2024, 5, 31), dt.datetime(2026, 8, 21, 23, 59))


def test_detail_cents_add_up(spark):
    counted = spark.createDataFrame([
        (1, 1, 7, 10, Decimal("100.00"), 1),
        (1, 1, 7, 11, Decimal("0.01"), 1),
        (1, 1, 7, 12, None, 1),
        (1, 1, 8, 20, Decimal("-10.00"), 3),
        (1, 1, 8, 21, None, None),
        (1, 1, 9, 30, None, 2),
    ], "tenant_id long, period_id long, member_id long, selection_id long, amount decimal(18,2), covered int")
    detail = ops.billing_detail(counted)
    summary = {r.member_id: r.total_amount for r in ops.billing_summary(counted).collect()}
    sums = {}
    for r in detail.collect():
        sums[r.member_id] = sums.get(r.member_id, Decimal("0")) + r.allocated
    assert sums == summary
    by_id = {r.selection_id: r.allocated for r in detail.collect()}
    # 10001 cents over three equal weights: 3333 each, two leftover cents to the lowest ids
    assert by_id[10] == Decimal("33.34") and by_id[11] == Decimal("33.34") and by_id[12] == Decimal("33.33")
    # -1000 cents over weights 3 and 1: floor toward minus infinity
    assert by_id[20] == Decimal("-7.50") and by_id[21] == Decimal("-2.50")
    assert by_id[30] == Decimal("0.00")


def test_run_report_of_four_recorded_loads(spark):
    from ledgerlake.sources.tables import SCHEMAS

    day = dt.date(2026, 8, 21)

    def at(h, m, s, ms):
        return dt.datetime(day.year, day.month, day.day, h, m, s, ms * 1000)

    # Start, end and row counts of four recorded loads of one tenant.
    loads = [
        (2388, at(14, 13, 33, 979), at(14, 31, 45, 575), 2410, 0),
        (3601, at(14, 6, 4, 227), at(14, 13, 33, 963), 2944, 0),
        (3924, at(13, 57, 10, 897), at(14, 6, 4, 196), 3711, 0),
        (4235, at(12, 28, 53, 41), at(13, 57, 10, 897), 3880, 23889),
    ]
    rows = [(i, 186, period, 0, None, None, None, None, True, "COMPLETE", start, end, s, d, None)
            for i, (period, start, end, s, d) in enumerate(loads, 1)]
    report = ops.run_report(spark.createDataFrame(rows, SCHEMAS["load_headers"]), 7200).collect()
    by_period = {r.period_id: r for r in report}
    assert {p: by_period[p].seconds for p in by_period} == {2388: 1092, 3601: 449, 3924: 534, 4235: 5297}
    assert {r.total_seconds for r in report} == {7372}
    assert {r.reduction_pct for r in report} == {Decimal("-2.39")}
    assert [by_period[p].seq for p in (4235, 3924, 3601, 2388)] == [1, 2, 3, 4]


def test_run_report_with_zero_baseline_has_no_reduction(spark, small_dir):
    from ledgerlake.sources.tables import read_table

    report = ops.run_report(read_table(spark, small_dir, "load_headers"), 0).collect()
    assert report and all(r.reduction_pct is None for r in report)


def test_detail_with_weights_summing_to_zero(spark):
    # Made-up lines: member 7 covers no one on any line, member 8 has mixed-sign weights.
    counted = spark.createDataFrame([
        (1, 1, 7, 10, Decimal("10.00"), 0),
        (1, 1, 7, 11, Decimal("0.01"), 0),
        (1, 1, 7, 12, Decimal("0.00"), 0),
        (1, 1, 8, 20, Decimal("9.99"), 3),
        (1, 1, 8, 21, Decimal("0.00"), -1),
    ], "tenant_id long, period_id long, member_id long, selection_id long, amount decimal(18,2), covered int")
    detail = {r.selection_id: (r.weight, r.allocated) for r in ops.billing_detail(counted).collect()}
    # 1001 cents split equally: 334, 334, 333
    assert detail[10] == (0, Decimal("3.34")) and detail[11] == (0, Decimal("3.34"))
    assert detail[12] == (0, Decimal("3.33"))
    # 999 cents over weights 3 and -1 (sum 2): 1498.5 -> 1498 and -499.5 -> -500, one leftover cent
    assert detail[20][1] + detail[21][1] == Decimal("9.99")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_run_clock_literal_ignores_the_session_time_zone(spark, zone):
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = spark.range(1).select(ntz(dt.datetime(2026, 12, 20, 18, 0, 0, 123456)).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert got == dt.datetime(2026, 12, 20, 18, 0, 0, 123456)


def test_reconcile_counts_over_many_overlapping_windows(spark):
    day = dt.datetime(2026, 1, 1)
    selections = [(k, 1, 1, k % 17, 1, day + dt.timedelta(hours=7 * k)) for k in range(300)]
    windows = [(day + dt.timedelta(days=n % 3), day + dt.timedelta(days=n)) for n in range(60)]
    headers = [(n, 1, 1, a, b, "COMPLETE", 0, 0) for n, (a, b) in enumerate(windows)] + [
        (60, 1, 1, None, day, "COMPLETE", 0, 0)]
    got = ops.reconcile_counts(
        spark.createDataFrame(headers, "load_id long, tenant_id long, period_id long, window_from timestamp_ntz, "
                                       "window_to timestamp_ntz, state string, summary_rows long, detail_rows long"),
        spark.createDataFrame(selections + selections[:20], "selection_id long, tenant_id long, period_id long, "
                                                            "member_id long, status int, selected_at timestamp_ntz"))
    found = {r.load_id: (r.actual_summary, r.actual_detail) for r in got.collect()}
    for n, (a, b) in enumerate(windows):
        inside = [s for s in selections if a <= s[5] < b + dt.timedelta(minutes=1)]
        assert found[n] == (len({s[3] for s in inside}), len(inside))
    assert found[60] == (0, 0)


def test_run_report_numbers_loads_across_months(spark):
    schema = ("load_id long, tenant_id long, period_id long, is_universe boolean, state string, started_at timestamp_ntz, "
              "ended_at timestamp_ntz, summary_rows long, detail_rows long")
    day = dt.datetime(2026, 1, 31, 23, 59)
    rows = [(k, 1 + k % 2, 1, True, "COMPLETE", day + dt.timedelta(days=20 * (9 - k)),
             day + dt.timedelta(days=20 * (9 - k), seconds=90), 1, 1) for k in range(10)]
    rows += [(50, 1, 1, True, "FAILED", day, day, 1, 1), (51, 1, 1, False, "COMPLETE", day, day, 1, 1),
             (52, 1, 1, True, "COMPLETE", day, None, 1, 1)]
    got = {r.load_id: r for r in ops.run_report(spark.createDataFrame(rows, schema), 7200).collect()}
    assert [got[k].seq for k in (9, 7, 5, 3, 1)] == [1, 2, 3, 4, 5] == [got[k].seq for k in (8, 6, 4, 2, 0)]
    assert set(got) == set(range(10)) and got[9].seconds == 90 and got[9].minutes == Decimal("1.50")
    total = 160 * 86400 + 90
    assert got[9].total_seconds == total and got[9].reduction_pct == round(Decimal(100 * (7200 - total)) / 7200, 2)
