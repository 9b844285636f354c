"""Streaming jobs: final sink contents equal the batch answer over the whole table,
also when the input arrives as several files in scrambled order, one file per
micro-batch, with a stop and restart from the checkpoint in between."""

import datetime as dt
import glob
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.timecols import ntz
from ledgerlake.plans import streams
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming import jobs, runner
from tests.conftest import assert_same_as_sql

CASES = [
    ("stream_load_status", streams.STREAM_LOAD_STATUS_SQL),
    ("stream_debug_stage_counts", streams.STREAM_DEBUG_STAGE_COUNTS_SQL),
    ("stream_ingest_selections", streams.STREAM_INGEST_SELECTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_as_sql(getattr(streams, name)(spark, data_dir), data_dir, sql)


def split_into_files(spark, data_dir, table, key, parts, staging):
    """Write the table as ``parts`` files, rows assigned by a hash of ``key`` so ids arrive out of order."""
    df = read_table(spark, data_dir, table)
    files = []
    for p in range(parts):
        out = f"{staging}/{p}"
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == p).coalesce(1).write.parquet(out)
        files.append(glob.glob(f"{out}/*.parquet")[0])
    return files


def land(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(folder, f"{os.path.basename(os.path.dirname(f))}.parquet"))


def test_load_status_survives_scrambled_arrival_and_restart(spark, small_dir, tmp_path):
    files = split_into_files(spark, small_dir, "load_events", "log_id", 5, tmp_path / "staging")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(files[:2], landing)
    runner.run_until_done(jobs.run_load_status(runner.read_stream(spark, landing, "load_events", max_files=1), out))
    land(files[2:], landing)
    runner.run_until_done(jobs.run_load_status(runner.read_stream(spark, landing, "load_events", max_files=1), out))
    assert spark.read.parquet(f"{out}/status/era=0").select("batch_id").distinct().count() >= 5
    assert_same_as_sql(jobs.read_load_status(spark, out), small_dir, streams.STREAM_LOAD_STATUS_SQL)


def test_stage_counts_keep_late_rows_across_batches(spark, small_dir, tmp_path):
    files = split_into_files(spark, small_dir, "debug_events", "debug_id", 4, tmp_path / "staging")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(files[:1], landing)
    runner.run_until_done(jobs.run_stage_counts(runner.read_stream(spark, landing, "debug_events", max_files=1), out))
    land(files[1:], landing)
    runner.run_until_done(jobs.run_stage_counts(runner.read_stream(spark, landing, "debug_events", max_files=1), out))
    assert_same_as_sql(jobs.read_stage_counts(spark, out), small_dir, streams.STREAM_DEBUG_STAGE_COUNTS_SQL)


def test_ingest_drops_copies_across_batches_and_restart(spark, small_dir, tmp_path):
    # Hashing on a non-key column spreads the copies of one selection id over different files.
    files = split_into_files(spark, small_dir, "selections", F.monotonically_increasing_id(), 4,
                             tmp_path / "staging")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    tenants = read_table(spark, small_dir, "tenants")
    periods = read_table(spark, small_dir, "coverage_periods")

    def run():
        source = runner.read_stream(spark, landing, "selections", max_files=1, with_source_file=True)
        runner.run_until_done(jobs.run_ingest(source, tenants, periods, out))

    land(files[:2], landing)
    run()
    land(files[2:], landing)
    run()
    run()
    assert_same_as_sql(jobs.read_ingested(spark, out), small_dir, streams.STREAM_INGEST_SELECTIONS_SQL)
    quarantined = spark.read.parquet(f"{out}/quarantine").where(F.col("reason").isNull()).count()
    assert quarantined == 0


def test_ingest_rejects_a_file_with_another_schema(spark, small_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    bad = read_table(spark, small_dir, "selections").withColumn("amount", F.col("amount").cast("double"))
    bad.coalesce(1).write.parquet(landing)
    source = runner.read_stream(spark, landing, "selections", with_source_file=True)
    query = jobs.run_ingest(source, read_table(spark, small_dir, "tenants"),
                            read_table(spark, small_dir, "coverage_periods"), out)
    with pytest.raises(Exception):
        runner.run_until_done(query)


def test_file_pattern_matches_only_the_path():
    assert runner.file_pattern("/data/t/selections.parquet") == "/data/t/selections.parque[t]"
    assert runner.file_pattern("/data/landing/") == "/data/landin[g]"
    assert runner.file_pattern("/data/*.parquet") == "/data/*.parquet"


def test_clock_heartbeats_union_with_the_load_log(spark, small_dir):
    from ledgerlake.sources.tables import SCHEMAS

    beats = jobs.clock_heartbeats(spark)
    assert beats.isStreaming
    assert [(f.name, f.dataType) for f in beats.schema.fields] == \
        [(f.name, f.dataType) for f in SCHEMAS["load_events"].fields]
    merged = runner.read_stream(spark, f"{small_dir}/load_events.parquet", "load_events").unionByName(beats)
    assert merged.isStreaming and jobs.quiet_loads(merged).isStreaming


def test_quiet_sessions_do_not_depend_on_the_session_time_zone(spark, small_dir):
    events = read_table(spark, small_dir, "load_events")
    cols = ["load_id", "active_from", "last_event_at", "quiet_since", "last_log_id", "events"]
    utc = sorted(jobs.quiet_loads(events).select(cols).collect())
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = sorted(jobs.quiet_loads(events).select(cols).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert utc and local == utc


def test_ingest_rejects_one_bad_file_among_good_ones(spark, small_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    good = read_table(spark, small_dir, "selections")
    good.repartition(4).write.parquet(landing)
    good.limit(3).withColumn("covered", F.col("covered").cast("long")).coalesce(1).write.mode("append").parquet(landing)
    source = runner.read_stream(spark, landing, "selections", with_source_file=True)
    query = jobs.run_ingest(source, read_table(spark, small_dir, "tenants"),
                            read_table(spark, small_dir, "coverage_periods"), out)
    with pytest.raises(Exception):
        runner.run_until_done(query)


def test_silent_loads_count_events_that_arrive_late(spark):
    status = spark.createDataFrame(
        [(1, 1, "LOADING", "SYNC", "2026-01-01 10:00:00", 5, 2), (2, 1, "LOADING", "SYNC", "2026-01-01 11:45:00", 6, 1),
         (3, 1, "COMPLETE", "LOAD_END", "2026-01-01 09:00:00", 7, 1)],
        "load_id long, tenant_id long, state string, stage string, logged_at string, last_log_id long, events long",
    ).withColumn("logged_at", F.col("logged_at").cast("timestamp_ntz"))
    now = F.lit("2026-01-01 12:00:00").cast("timestamp_ntz")
    assert [r.load_id for r in jobs.silent_loads(status, now).collect()] == [1]


def test_status_is_read_from_snapshots_and_recent_batches(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_SNAPSHOT", 2)
    files = split_into_files(spark, small_dir, "load_events", "log_id", 5, tmp_path / "staging")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(files, landing)
    runner.run_until_done(jobs.run_load_status(runner.read_stream(spark, landing, "load_events", max_files=1), out))
    assert_same_as_sql(jobs.read_load_status(spark, out), small_dir, streams.STREAM_LOAD_STATUS_SQL)
    era, snapshot = runner.newest_snapshot(spark, f"{out}/status")
    assert era == 2
    read = jobs.read_load_status(spark, out).inputFiles()
    assert read and all(snapshot in f or "era=2" in f for f in read)
    # A batch that is replayed, or a snapshot whose commit record was never written, changes nothing.
    shutil.copytree(snapshot, f"{out}/status/snapshots/stopped")
    last = spark.read.parquet(f"{out}/status/era=2/batch_id=4")
    runner.write_update(spark.createDataFrame(last.collect(), last.schema), f"{out}/status", 4, jobs.LOAD_STATUS_SCHEMA, ["load_id"])
    assert_same_as_sql(jobs.read_load_status(spark, out), small_dir, streams.STREAM_LOAD_STATUS_SQL)


def log_rows(spark, rows):
    from ledgerlake.sources.tables import SCHEMAS

    return spark.createDataFrame([(log_id, at, load_id, 1, 1, state, stage, None, None) for log_id, load_id, state, stage, at in rows],
                                 SCHEMAS["load_events"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_stalls_of_a_past_log_equal_the_status_table(spark, request, which):
    data_dir = request.getfixturevalue(which)
    columns = ["load_id", "tenant_id", "last_event_at", "quiet_since", "last_stage", "last_log_id", "events"]
    expected = jobs.silent_loads(jobs.load_status(read_table(spark, data_dir, "load_events")), ntz(streams.AS_OF))
    got = streams.stream_stalled_loads(spark, data_dir)
    assert sorted(got.select(columns).collect()) == sorted(expected.select(columns).collect()) != []


def test_running_stream_raises_withdraws_and_does_not_repeat_alerts(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    log = log_rows(spark, [])
    log.write.parquet(landing)

    def utc(seconds=0):
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=seconds)

    def arrive(*rows):
        log_rows(spark, rows).coalesce(1).write.mode("append").parquet(landing)

    def alerts():
        return [(r.load_id, r.alert, r.last_log_id) for r in jobs.read_stall_alerts(spark, out).orderBy("batch_id", "load_id", "alert").collect()]

    def wait_for(count):
        until = time.time() + 90
        while len(alerts()) < count and time.time() < until:
            assert query.isActive, query.exception()
            time.sleep(1)
        return alerts()

    def start():
        source = runner.read_stream(spark, landing, "load_events")
        return jobs.run_stall_alerts(source, out, idle_minutes=0.25, interval="1 second")

    query = start()
    try:
        arrive((1, 7, "LOADING", "SYNC", utc()), (2, 8, "LOADING", "SYNC", utc(-60)), (3, 9, "COMPLETE", "LOAD_END", utc(-60)))
        first = wait_for(1)
        assert first[0] == (8, "stalled", 2)
        assert wait_for(2) == [(8, "stalled", 2), (7, "stalled", 1)]  # nothing arrived in between: the timer raised it
        query.stop()
        query = start()
        arrive((5, 7, "COMPLETE", "LOAD_END", utc(-70)), (4, 7, "LOADING", "DETAIL", utc(-80)))
        assert wait_for(3)[2:] == [(7, "resumed", 5)]
        time.sleep(3)
        assert len(alerts()) == 3
        assert [r.load_id for r in jobs.open_stalls(jobs.read_stall_alerts(spark, out)).collect()] == [8]
    finally:
        query.stop()
