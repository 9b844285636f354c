"""Load models: held-out accuracy on made-up loads with a planted structure, sanity on
the real tables, and the bucketed lock-wait join against a brute-force pairing."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from ledgerlake.operators import load_models as ops
from ledgerlake.plans.params import AS_OF
from ledgerlake.sources.tables import SCHEMAS, read_table

START = dt.datetime(2026, 3, 1)


def made_up_headers(spark, n=1500, seed=7):
    """Made-up load headers for the test: duration grows with size and differs by tenant."""
    rng = random.Random(seed)
    tenant_effect = {t: rng.uniform(-1.0, 1.0) for t in range(30)}
    rows = []
    for i in range(1, n + 1):
        tenant = rng.randrange(30)
        size = rng.randint(100, 100000)
        log_seconds = 3.0 + tenant_effect[tenant] + 0.35 * math.log(size) + rng.gauss(0, 0.2)
        started = START + dt.timedelta(minutes=37 * i)
        state = "LOADING" if i % 50 == 0 else "COMPLETE"
        ended = None if state == "LOADING" else started + dt.timedelta(seconds=int(math.exp(log_seconds)))
        rows.append((i, tenant, 100 + tenant, 0, started, started, "1,2", "0x00", True, state, started, ended,
                     size if state != "LOADING" else 0, 0, None))
    return spark.createDataFrame(rows, SCHEMAS["load_headers"])


def test_duration_model_learns_planted_structure(spark):
    headers = made_up_headers(spark)
    pred = ops.load_duration_model(headers)
    acc = ops.duration_accuracy(pred).first()
    assert acc.rows > 200
    assert acc.r2 > 0.5, acc
    assert pred.count() == headers.count()
    assert pred.where(F.col("split") == "score").count() == headers.where(F.col("state") == "LOADING").count()


def test_duration_model_on_tables_scores_every_load(spark, mid_dir):
    headers = read_table(spark, mid_dir, "load_headers")
    pred = ops.load_duration_model(headers)
    assert pred.count() == headers.count()
    assert pred.where(F.col("predicted_seconds").isNull() | (F.col("predicted_seconds") <= 0)).count() == 0
    acc = ops.duration_accuracy(pred).first()
    # Durations in these tables do not depend on the inputs; the model must not be worse than the mean.
    assert acc.rmse_model <= acc.rmse_mean * 1.05, acc


def made_up_log(spark, n=800, seed=11):
    """Made-up loads and log rows for the test: lock waits before a load make it fail."""
    rng = random.Random(seed)
    headers, events = [], []
    log_id = 0
    for i in range(1, n + 1):
        tenant = rng.randrange(20)
        started = START + dt.timedelta(hours=3 * i)
        locked = rng.random() < 0.25
        if locked:
            for k in range(rng.randint(2, 5)):
                log_id += 1
                events.append((log_id, started - dt.timedelta(minutes=5 + 7 * k), None, tenant, None, "LOADING",
                               "LOCK_WAIT", "lock_wait", None))
        fails = (locked and rng.random() < 0.8) or (not locked and rng.random() < 0.05)
        state = "LOADING" if i % 40 == 0 else ("FAILED" if fails else "COMPLETE")
        for k in range(6):
            log_id += 1
            events.append((log_id, started + dt.timedelta(seconds=30 * k), i, tenant, 1, "LOADING", "PROGRESS",
                           f"step={k} of 6", 1))
        ended = None if state == "LOADING" else started + dt.timedelta(minutes=20)
        headers.append((i, tenant, 1, 0, started, started, "1", "0x00", True, state, started, ended, 10, 0, None))
    return (spark.createDataFrame(headers, SCHEMAS["load_headers"]),
            spark.createDataFrame(events, SCHEMAS["load_events"]))


def test_stall_model_ranks_planted_risk(spark):
    headers, events = made_up_log(spark)
    history = ops.stall_risk_model(headers, events, dt.datetime(2027, 1, 1), include_history=True)
    acc = ops.stall_accuracy(history).first()
    assert acc.rows > 100 and acc.auc > 0.8, acc
    loading = ops.stall_risk_model(headers, events, dt.datetime(2027, 1, 1))
    assert loading.count() == headers.where(F.col("state") == "LOADING").count()


def test_stall_model_on_tables(spark, mid_dir):
    headers = read_table(spark, mid_dir, "load_headers")
    events = read_table(spark, mid_dir, "load_events")
    history = ops.stall_risk_model(headers, events, AS_OF, include_history=True)
    assert history.count() == headers.count()
    acc = ops.stall_accuracy(history).first()
    assert acc.auc > 0.6, acc
    scored = ops.stall_risk_model(headers, events, AS_OF)
    assert scored.count() == headers.where(F.col("state") == "LOADING").count()
    assert scored.where((F.col("risk") < 0) | (F.col("risk") > 1) | F.col("risk").isNull()).count() == 0


def test_lock_pressure_equals_brute_force(spark, mid_dir, odd_dir):
    for data_dir in (mid_dir, odd_dir):
        headers = read_table(spark, data_dir, "load_headers")
        events = read_table(spark, data_dir, "load_events")
        got = {r.load_id: r.lock_waits for r in ops.lock_pressure(headers, events).collect()}
        locks = [(r.tenant_id, r.logged_at) for r in events.where(F.col("stage") == "LOCK_WAIT").collect()]
        want = {}
        for h in headers.collect():
            lo = h.started_at - dt.timedelta(minutes=ops.LOCK_LOOKBACK_MINUTES)
            hi = h.started_at + dt.timedelta(minutes=ops.EARLY_MINUTES)
            n = sum(1 for t, at in locks if t == h.tenant_id and lo <= at <= hi)
            if n:
                want[h.load_id] = float(n)
        assert got == want


def test_models_score_every_load_with_missing_inputs(spark, odd_dir):
    headers = read_table(spark, odd_dir, "load_headers")
    events = read_table(spark, odd_dir, "load_events")
    assert ops.load_duration_model(headers).count() == headers.count()
    history = ops.stall_risk_model(headers, events, AS_OF, include_history=True)
    assert history.count() == headers.count()
    assert history.where(F.col("risk").isNull()).count() == 0
