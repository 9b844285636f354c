"""Streaming jobs over a data folder: each runs as a catch-up stream and returns its sink.

The table files are the stream's source; a run processes every file present
(``availableNow``), keeps offsets and state in a checkpoint under the shared
checkpoint folder, and returns the sink's current contents. Pointing the same
job at a landing folder with a fixed checkpoint and ``available_now=False``
runs it continuously.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans.params import AS_OF
from ledgerlake.session import work_dir
from ledgerlake.sources.tables import Tables, table_path
from ledgerlake.streaming import jobs, runner


def stream_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch-up run of the load status stream; returns each load's latest state."""
    out = work_dir(spark, "stream_load_status")
    source = runner.read_stream(spark, table_path(data_dir, "load_events"), "load_events")
    runner.run_until_done(jobs.run_load_status(source, out))
    return jobs.read_load_status(spark, out)


def stream_stalled_loads(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Catch-up run of the stall alerts over the load log, by the clock ``as_of``; returns those that still hold."""
    out = work_dir(spark, "stream_stalled_loads")
    events = runner.read_stream(spark, table_path(data_dir, "load_events"), "load_events")
    runner.run_until_done(jobs.run_stall_alerts(events, out, as_of=as_of))
    return jobs.open_stalls(jobs.read_stall_alerts(spark, out))


def stream_debug_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch-up run of the hourly debug-row counts per stage."""
    out = work_dir(spark, "stream_debug_stage_counts")
    source = runner.read_stream(spark, table_path(data_dir, "debug_events"), "debug_events")
    runner.run_until_done(jobs.run_stage_counts(source, out))
    return jobs.read_stage_counts(spark, out)


def stream_ingest_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch-up run of the streaming selection ingest; returns clean and quarantined rows."""
    t = Tables(spark, data_dir)
    out = work_dir(spark, "stream_ingest_selections")
    source = runner.read_stream(spark, table_path(data_dir, "selections"), "selections", with_source_file=True)
    runner.run_until_done(jobs.run_ingest(source, t.tenants, t.coverage_periods, out))
    return jobs.read_ingested(spark, out)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the final state each stream converges to.

STREAM_LOAD_STATUS_SQL = """
SELECT load_id, tenant_id, state, stage, logged_at, log_id AS last_log_id, events
FROM (SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY log_id DESC) AS rn,
             count(*) OVER (PARTITION BY load_id) AS events
      FROM load_events WHERE load_id IS NOT NULL)
WHERE rn = 1
"""

STREAM_DEBUG_STAGE_COUNTS_SQL = """
SELECT date_trunc('hour', logged_at) AS window_start, stage, count(*) AS rows
FROM debug_events GROUP BY ALL
"""

STREAM_INGEST_SELECTIONS_SQL = """
SELECT s.selection_id, s.tenant_id, s.period_id, s.member_id, s.amount, s.selected_at, s.status,
       CASE WHEN t.tenant_id IS NULL THEN 'unknown_tenant'
            WHEN p.period_id IS NULL THEN 'period_not_in_config'
            WHEN s.amount IS NULL THEN 'null_amount'
            WHEN p.period_end IS NOT NULL AND s.selected_at >= p.period_end THEN 'late' END AS reason
FROM (SELECT DISTINCT ON (selection_id) * FROM selections) s LEFT JOIN tenants t ON t.tenant_id = s.tenant_id
LEFT JOIN coverage_periods p ON p.period_id = s.period_id AND p.config_id = t.config_id
"""
