"""The streaming jobs: latest load state, quiet loads, selection ingest and hourly debug counts.

Each job is a transformation of a streaming DataFrame plus the sink that
persists it. The transformations are plain DataFrame code and also run on a
static table, which is how their batch form is computed for comparison.

State kept per job, which bounds its memory:

- load status: one row per load (max-by over log id, so arrival order and
  late rows do not matter);
- hourly debug counts: one row per (hour, stage); no watermark, so no late
  row is ever dropped, and the state grows with time, not with data volume;
- selection ingest: one key per selection id, the exact way to drop copies
  re-sent at any later time;
- stall alerts: the newest event of each load and whether an alert is out;
- quiet loads: open session windows only; closed sessions are evicted once
  the watermark passes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.timecols import epoch_micros, ntz
from ledgerlake.operators.relational import latest_per_key
from ledgerlake.operators.selections import classify_distinct
from ledgerlake.sources.tables import SCHEMAS, check_file_schemas
from ledgerlake.streaming import runner
from ledgerlake.streaming.stall_watch import ALERT_SCHEMA, STALL_MINUTES, StallWatch

# Rows the monitor feeds in to move event time forward when no load logs
# anything: a reserved load id and state, dropped after the aggregation.
HEARTBEAT_LOAD_ID = -1
HEARTBEAT_STATE = "HEARTBEAT"

EPOCH = dt.datetime(1970, 1, 1)

LOAD_STATUS_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("tenant_id", T.LongType()),
    T.StructField("state", T.StringType()), T.StructField("stage", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()), T.StructField("last_log_id", T.LongType()),
    T.StructField("events", T.LongType()),
])

STAGE_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("stage", T.StringType()),
    T.StructField("rows", T.LongType()),
])

STALL_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("tenant_id", T.LongType()),
    T.StructField("period_id", T.LongType()), T.StructField("active_from", T.TimestampNTZType()),
    T.StructField("last_event_at", T.TimestampNTZType()), T.StructField("quiet_since", T.TimestampNTZType()),
    T.StructField("last_stage", T.StringType()), T.StructField("last_log_id", T.LongType()),
    T.StructField("events", T.LongType()),
])

INGEST_COLUMNS = ("selection_id", "tenant_id", "period_id", "member_id", "amount", "selected_at", "status", "reason")
INGEST_SCHEMA = T.StructType(
    [f for f in SCHEMAS["selections"].fields if f.name in INGEST_COLUMNS] + [T.StructField("reason", T.StringType())])


def load_status(events: DataFrame) -> DataFrame:
    """Per load: the state, stage and time of its event with the highest log id, and its event count."""
    latest = events.where(F.col("load_id").isNotNull()).groupBy("load_id").agg(
        F.max_by(F.struct("tenant_id", "state", "stage", "logged_at", "log_id"), "log_id").alias("last"),
        F.count(F.lit(1)).alias("events"),
    )
    return latest.select(
        "load_id", "last.tenant_id", "last.state", "last.stage", "last.logged_at",
        F.col("last.log_id").alias("last_log_id"), "events",
    )


def silent_loads(status: DataFrame, now: Column, idle_minutes: int = 30) -> DataFrame:
    """Loads whose latest event says they are loading and is at least ``idle_minutes`` old at ``now``.

    Reads the status table, which takes in every event however late it arrives, so
    the answer does not depend on how the log was cut into batches.
    """
    quiet_since = F.timestamp_add("MINUTE", F.lit(idle_minutes), F.col("logged_at"))
    return status.where((F.col("state") == "LOADING") & (quiet_since <= now)).select(
        "load_id", "tenant_id", F.col("logged_at").alias("last_event_at"), quiet_since.alias("quiet_since"),
        F.col("stage").alias("last_stage"), "last_log_id", "events")


def stage_hour_counts(debug: DataFrame) -> DataFrame:
    """Debug rows per stage and tumbling hour, aligned to the hour."""
    hour = F.window("logged_at", "1 hour")
    counts = debug.groupBy(hour.alias("w"), "stage").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(F.col("w.start").alias("window_start"), "stage", "rows")


def quiet_loads(events: DataFrame, idle: str = "30 minutes", lateness: str = "10 minutes") -> DataFrame:
    """Activity sessions of each load that ended while the load was still loading.

    A session is a run of a load's events with gaps shorter than ``idle``;
    it closes once event time passes its last event plus ``idle``. A closed
    session whose newest event (by log id) says ``LOADING`` is a stall: the
    log went quiet for ``idle`` with the load unfinished. Heartbeat rows
    move event time forward and are dropped after the aggregation. Rows
    arriving more than ``lateness`` behind the newest event time may be
    ignored by the stream.
    """
    # Zone-less log times become instants through epoch microseconds, so neither the session
    # time zone nor a daylight-saving change moves them.
    timed = events.where(F.col("load_id").isNotNull()).withColumn(
        "event_time", F.timestamp_micros(epoch_micros("logged_at")))
    sessions = timed.withWatermark("event_time", lateness).groupBy(
        "load_id", F.session_window("event_time", idle).alias("s")
    ).agg(
        F.max_by(F.struct("tenant_id", "period_id", "state", "stage", "log_id"), "log_id").alias("last"),
        F.min("logged_at").alias("active_from"),
        F.max("logged_at").alias("last_event_at"),
        F.count(F.lit(1)).alias("events"),
    )
    stalled = sessions.where((F.col("last.state") == "LOADING") & (F.col("load_id") != HEARTBEAT_LOAD_ID))
    return stalled.select(
        "load_id", "last.tenant_id", "last.period_id", "active_from", "last_event_at",
        F.timestamp_add("MICROSECOND", F.unix_micros(F.col("s.end")), ntz(EPOCH)).alias("quiet_since"),
        F.col("last.stage").alias("last_stage"), F.col("last.log_id").alias("last_log_id"), "events",
    )


def heartbeats(times: DataFrame, tenant_id: int = 0) -> DataFrame:
    """Heartbeat log rows, one per ``logged_at`` in ``times``, in the load log's schema."""
    return times.select(
        F.lit(None).cast("long").alias("log_id"), F.col("logged_at").cast("timestamp_ntz").alias("logged_at"),
        F.lit(HEARTBEAT_LOAD_ID).cast("long").alias("load_id"), F.lit(tenant_id).cast("long").alias("tenant_id"),
        F.lit(None).cast("long").alias("period_id"), F.lit(HEARTBEAT_STATE).alias("state"),
        F.lit(HEARTBEAT_STATE).alias("stage"), F.lit(None).cast("string").alias("detail"),
        F.lit(None).cast("int").alias("session_id"),
    )


def clock_heartbeats(spark: SparkSession, every_seconds: int = 60) -> DataFrame:
    """A live heartbeat stream stamped with the wall clock (UTC), for continuous runs."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    ticks = ticks.where(F.col("value") % every_seconds == 0)
    utc_wall_time = F.timestamp_add("MICROSECOND", F.unix_micros(F.col("timestamp")), ntz(EPOCH))
    return heartbeats(ticks.select(utc_wall_time.alias("logged_at")))


def unique_selections(raw: DataFrame) -> DataFrame:
    """One row per selection id, keeping the first copy seen; works on a stream across batches."""
    return raw.dropDuplicates(["selection_id"])


def ingest_rows(raw: DataFrame, tenants: DataFrame, periods: DataFrame) -> DataFrame:
    """Unique selections with their quarantine reason, in the ingest output's columns."""
    classified = classify_distinct(unique_selections(raw), tenants, periods)
    extra = ["_source_file"] if "_source_file" in raw.columns else []
    return classified.select(*INGEST_COLUMNS, *extra)


def check_source_schemas(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Fail the batch if any file it read has a schema other than the declared one.

    The batch's files are bounded by the files-per-batch limit.
    """
    files = [row._source_file for row in batch.select("_source_file").distinct().collect()]
    check_file_schemas(spark, files, table)


def run_load_status(source: DataFrame, out_dir: str, available_now: bool = True):
    """Keep the status table at ``out_dir/status`` up to date from a load-log stream."""
    table = f"{out_dir}/status"
    return runner.start(load_status(source), "load_status", f"{out_dir}/checkpoint",
                        lambda df, bid: runner.write_update(df, table, bid, LOAD_STATUS_SCHEMA, ["load_id"]),
                        "update", available_now)


def read_load_status(spark: SparkSession, out_dir: str) -> DataFrame:
    return runner.read_latest(spark, f"{out_dir}/status", LOAD_STATUS_SCHEMA, ["load_id"])


def run_stage_counts(source: DataFrame, out_dir: str, available_now: bool = True):
    """Keep hourly per-stage debug counts at ``out_dir/counts`` up to date."""
    table = f"{out_dir}/counts"
    return runner.start(stage_hour_counts(source), "debug_stage_counts", f"{out_dir}/checkpoint",
                        lambda df, bid: runner.write_update(df, table, bid, STAGE_COUNT_SCHEMA, ["window_start", "stage"]),
                        "update", available_now)


def read_stage_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return runner.read_latest(spark, f"{out_dir}/counts", STAGE_COUNT_SCHEMA, ["window_start", "stage"])


def run_stalled_loads(source: DataFrame, out_dir: str, idle: str = "30 minutes", lateness: str = "10 minutes",
                      available_now: bool = True):
    """Append each detected stall to ``out_dir/stalls`` as soon as its session closes."""
    spark = source.sparkSession
    table = f"{out_dir}/stalls"
    runner.init_sink(spark, table, STALL_SCHEMA)
    return runner.start(quiet_loads(source, idle, lateness), "stalled_loads", f"{out_dir}/checkpoint",
                        lambda df, bid: runner.write_batch(df, table, bid), "append", available_now)


def read_stalled_loads(spark: SparkSession, out_dir: str) -> DataFrame:
    return runner.read_batches(spark, f"{out_dir}/stalls", STALL_SCHEMA).drop("batch_id")


def stall_alerts(events: DataFrame, idle_minutes: float = STALL_MINUTES, as_of: dt.datetime | None = None) -> DataFrame:
    """Alerts and their withdrawals, as the load log arrives (see ``StallWatch``); a fixed clock needs no timers."""
    rows = events.where(F.col("load_id").isNotNull()).select(
        "load_id", "tenant_id", "log_id", "state", "stage", epoch_micros("logged_at").alias("at"))
    found = rows.groupBy("load_id").transformWithState(
        StallWatch(idle_minutes, as_of), ALERT_SCHEMA, "Append", "None" if as_of else "ProcessingTime")

    def time(name: str) -> Column:
        return F.timestamp_add("MICROSECOND", F.col(name), ntz(EPOCH)).alias(name)

    return found.select("load_id", "tenant_id", "alert", time("last_event_at"), time("quiet_since"), "last_stage",
                        "last_log_id", "events")


def run_stall_alerts(source: DataFrame, out_dir: str, idle_minutes: float = STALL_MINUTES, as_of: dt.datetime | None = None,
                     interval: str = "1 minute"):
    """Write an alert to ``out_dir/alerts`` once a load has been quiet for ``idle_minutes``, while the stream runs.

    It runs until stopped. With the fixed clock ``as_of`` it reads the log that is present and ends.
    """
    alerts = stall_alerts(source, idle_minutes, as_of)
    table = f"{out_dir}/alerts"
    runner.init_sink(source.sparkSession, table, alerts.schema)
    return runner.start(alerts, "stall_alerts", f"{out_dir}/checkpoint",
                        lambda df, bid: runner.write_batch(df, table, bid), "append", as_of is not None, interval)


def read_stall_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alerts and withdrawals written so far, with the batch that wrote them."""
    table = f"{out_dir}/alerts"
    return runner.read_batches(spark, table, spark.read.parquet(runner.batch_folder(table, -1)).schema)


def open_stalls(alerts: DataFrame) -> DataFrame:
    """The alerts that still hold: the newest of each load, unless it was withdrawn."""
    newest = latest_per_key(alerts, ["load_id"], [F.col("batch_id").desc(), F.col("last_log_id").desc()])
    return newest.where(F.col("alert") == "stalled").drop("alert", "batch_id")


def run_ingest(source: DataFrame, tenants: DataFrame, periods: DataFrame, out_dir: str,
               available_now: bool = True):
    """Ingest selection files into ``out_dir/clean`` and ``out_dir/quarantine``.

    ``source`` must carry ``_source_file`` (see ``runner.read_stream``). Next
    to the deduplicated rows, the query emits one marker row per source file
    the first time the file is read, so every batch knows all the files it
    read, even a file whose rows were all copies. Each batch checks the
    schema of those files and fails on any mismatch before writing; then
    valid and quarantined rows go to their own sinks.
    """
    spark = source.sparkSession
    rows = ingest_rows(source, tenants, periods).withColumn("_marker", F.lit(False))
    files = source.select("_source_file").dropDuplicates(["_source_file"])
    markers = files.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in INGEST_SCHEMA.fields],
        "_source_file", F.lit(True).alias("_marker"))
    clean, quarantine = f"{out_dir}/clean", f"{out_dir}/quarantine"
    runner.init_sink(spark, clean, INGEST_SCHEMA)
    runner.init_sink(spark, quarantine, INGEST_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            check_source_schemas(batch.sparkSession, batch.where("_marker"), "selections")
            out = batch.where(~F.col("_marker")).drop("_source_file", "_marker")
            runner.write_batch(out.where(F.col("reason").isNull()), clean, batch_id)
            runner.write_batch(out.where(F.col("reason").isNotNull()), quarantine, batch_id)
        finally:
            batch.unpersist()

    return runner.start(rows.unionByName(markers), "ingest_selections", f"{out_dir}/checkpoint", on_batch,
                        "append", available_now)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """Clean and quarantined rows written so far, one per selection id."""
    return runner.read_batches(spark, f"{out_dir}/clean", INGEST_SCHEMA).unionByName(
        runner.read_batches(spark, f"{out_dir}/quarantine", INGEST_SCHEMA)).drop("batch_id")
