"""Load concurrency against an instant-by-instant count, on the tables and on made-up edge rows."""

import datetime as dt

import pytest

from ledgerlake.operators import capacity
from ledgerlake.plans.params import AS_OF
from ledgerlake.sources.tables import SCHEMAS, read_table

HOUR = dt.timedelta(hours=1)


def brute_force(headers, as_of):
    intervals = []
    for h in headers:
        if h.started_at > as_of:
            continue
        end = as_of if (h.state == "LOADING" or h.ended_at is None) else min(h.ended_at, as_of)
        intervals.append((h.started_at, max(end, h.started_at)))
    out = {}
    for s, e in intervals:
        hour = s.replace(minute=0, second=0, microsecond=0)
        last = (e - dt.timedelta(microseconds=1)).replace(minute=0, second=0, microsecond=0) if e > s else hour
        while hour <= last:
            row = out.setdefault(hour, [0, 0, 0])
            row[0] += 1
            row[1] += int(s.replace(minute=0, second=0, microsecond=0) == hour)
            hour += HOUR
    for hour, row in out.items():
        # Running loads only change at starts, so the peak is reached at the hour start or at a start.
        instants = {hour} | {s for s, e in intervals if hour <= s < hour + HOUR}
        row[2] = max(sum(1 for s, e in intervals if e > s and s <= t < e) for t in instants)
    return sorted((hour, r[0], r[1], r[2]) for hour, r in out.items())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_concurrency_equals_instant_count(spark, request, which):
    headers = read_table(spark, request.getfixturevalue(which), "load_headers")
    got = sorted(tuple(r) for r in capacity.load_concurrency(headers, AS_OF).collect())
    assert got == brute_force(headers.collect(), AS_OF)


def test_concurrency_edges(spark):
    # Made-up loads for the test: back-to-back, ending on the hour, zero length, still loading, spanning hours.
    t0 = dt.datetime(2026, 5, 1, 10, 0)
    rows = [
        (1, t0, t0 + dt.timedelta(minutes=30), "COMPLETE"),
        (2, t0 + dt.timedelta(minutes=30), t0 + HOUR, "COMPLETE"),
        (3, t0 + dt.timedelta(minutes=45), t0 + dt.timedelta(minutes=45), "FAILED"),
        (4, t0 + dt.timedelta(minutes=50), None, "LOADING"),
        (5, t0 - dt.timedelta(minutes=20), t0 + dt.timedelta(hours=2, minutes=5), "COMPLETE"),
        (6, t0 + HOUR, t0 + HOUR + dt.timedelta(minutes=1), "COMPLETE"),
        (7, t0 + dt.timedelta(minutes=10), t0 + dt.timedelta(minutes=5), "COMPLETE"),
        (8, t0 + dt.timedelta(hours=3), t0 + dt.timedelta(days=400), "COMPLETE"),
    ]
    full = [(i, 1, 1, 0, s, s, "1", "0x00", True, st, s, e, 1, 0, None) for i, s, e, st in rows]
    headers = spark.createDataFrame(full, SCHEMAS["load_headers"])
    as_of = t0 + dt.timedelta(hours=3, minutes=30)
    got = sorted(tuple(r) for r in capacity.load_concurrency(headers, as_of).collect())
    assert got == brute_force(headers.collect(), as_of)
    assert got[1] == (t0, 6, 5, 3)
