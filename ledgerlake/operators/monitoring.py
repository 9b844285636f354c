"""Load monitoring over the load headers, the load log and the debug log.

The operators answer, for every tenant and load at once, what a person used
to ask one load at a time: which load to watch, when its latest attempt
began, what it logged recently, how long each stage took and whether it went
quiet. Log order is the arrival id (``log_id``/``debug_id``), never the
clock, because log times tie and late rows arrive with earlier times.

Scale notes: every "latest row per key" is a ``max_by`` aggregate (partial
aggregation before the shuffle, so a load with a huge log costs one row per
task); every "last n rows per key" is a ranked window with a literal limit,
which Spark runs as a per-task group limit before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import pair_values
from ledgerlake.functions.timecols import UNIT_MICROS, boundary_diff, epoch_micros, floor_div, ntz
from ledgerlake.operators.relational import number_rows, top_n_per_key

ATTEMPT_MARKER = "ATTEMPT_START"

# Debug stages that concern every load running at the time (no tenant in the text).
SHARED_BILLING_STAGES = (
    "billing_fetch_pre_sync", "billing_fetch_pre_sync_exec", "billing_fetch_post_sync",
    "billing_fetch_pre_members", "billing_fetch_post_members", "billing_fetch_periods_scan",
    "billing_fetch_pre_insert_diag", "billing_fetch_post_insert", "billing_fetch_loop_iter",
    "billing_fetch_loop_end",
)
BILLING_STAGE_PREFIX = "billing_"
SET_BASED_STAGE_PATTERN = "billing_v3_%set%"

# Topic of the debug rows that concern every running load.
SHARED = "*"

# Debug rows are looked up by spans of time: minutes, and two larger sizes of 128 spans each.
SPAN, SPAN_LEVELS = 128, 3

# Stage labels: first matching LIKE pattern wins, else the default label.
STAGE_LABEL_RULES = (
    ("entry", ("billing_fetch_start",)),
    ("syncing", ("%pre_sync%",)),
    ("synced", ("%post_sync",)),
    ("preparing_members", ("%pre_members",)),
    ("members_ready", ("%post_members",)),
    ("building_summary", ("%periods_scan", "%insert%", "%loop%")),
    ("building_detail", ("%pre_detail",)),
    ("distributing", ("%setbased%",)),
    ("finishing", ("billing_fetch_end",)),
)
DEFAULT_STAGE_LABEL = "processing"

# Key=value pairs in free-text log details: a key, '=', then the value up to the
# next "[spaces or ;] key=" or "key:" or the trailing spaces and ';' at the end.
LOG_PAIR_PATTERN = r"([A-Za-z_]\w*)=(.*?)(?=[;\s]+[A-Za-z_]\w*[=:]|[;\s]*$)"


def current_load(events: DataFrame, headers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """For each tenant, the load to watch.

    First choice: among loads with events in the day before ``as_of``, those
    whose last event (by log id) is still loading; the one with the highest log
    id wins (source ``events``). Otherwise the tenant's newest header by start
    time, then load id (source ``header``).
    """
    recent = events.where(
        F.col("load_id").isNotNull()
        & (F.col("logged_at") >= ntz(as_of - dt.timedelta(days=1)))
        & (F.col("logged_at") <= ntz(as_of))
    )
    last = recent.groupBy("load_id").agg(
        F.max_by(F.struct("log_id", "tenant_id", "state"), "log_id").alias("last")
    )
    from_events = (
        last.where(F.col("last.state") == "LOADING")
        .groupBy(F.col("last.tenant_id").alias("tenant_id"))
        .agg(F.max_by("load_id", "last.log_id").alias("event_load_id"))
    )
    from_headers = headers.groupBy("tenant_id").agg(
        F.max_by("load_id", F.struct("started_at", "load_id")).alias("header_load_id")
    )
    both = from_events.join(from_headers, "tenant_id", "full")
    return both.select(
        "tenant_id",
        F.coalesce("event_load_id", "header_load_id").alias("load_id"),
        F.when(F.col("event_load_id").isNotNull(), "events").otherwise("header").alias("source"),
    )


def attempts(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Each load's latest attempt start: its last start marker by log id, else the header start."""
    markers = (
        events.where((F.col("stage") == ATTEMPT_MARKER) & F.col("load_id").isNotNull())
        .groupBy("load_id")
        .agg(F.max_by("logged_at", "log_id").alias("marker_at"))
    )
    return headers.join(markers, "load_id", "left").select(
        "load_id", "tenant_id", "period_id", "state", "started_at",
        F.coalesce("marker_at", "started_at").alias("attempt_start"),
        F.col("marker_at").isNotNull().alias("from_marker"),
    )


def attempt_status(headers: DataFrame, events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Start, session and elapsed minutes of each load's latest attempt."""
    tries = attempts(headers, events)
    sessions = (
        events.where(F.col("session_id").isNotNull() & F.col("load_id").isNotNull())
        .select("load_id", "log_id", "logged_at", "session_id")
        .join(tries.select("load_id", "attempt_start"), "load_id")
        .where(F.col("logged_at") >= F.col("attempt_start"))
        .groupBy("load_id")
        .agg(F.max_by("session_id", "log_id").alias("session_id"))
    )
    return tries.join(sessions, "load_id", "left").select(
        "load_id", "tenant_id", "state", "attempt_start", "from_marker", "session_id",
        boundary_diff("minute", "attempt_start", ntz(as_of)).alias("elapsed_minutes"),
    )


def period_status(headers: DataFrame, as_of: dt.datetime, n: int = 4) -> DataFrame:
    """Per tenant, the newest universe load of each period, for the ``n`` newest periods."""
    newest = [F.col("started_at").desc(), F.col("load_id").desc()]
    per_period = top_n_per_key(
        headers.where(F.col("is_universe") == F.lit(True)), ["tenant_id", "period_id"], newest, 1, "_rn"
    ).drop("_rn")
    kept = top_n_per_key(per_period, ["tenant_id"], newest, n, "pos")
    running = (F.col("state") == "LOADING") | F.col("ended_at").isNull()
    until = F.when(running, ntz(as_of)).otherwise(F.col("ended_at"))
    return kept.select(
        "tenant_id", F.col("pos").cast("int").alias("pos"), "period_id", "load_id", "state", "started_at",
        "ended_at", boundary_diff("second", "started_at", until).alias("seconds"),
    )


def gap_and_sequence(df: DataFrame, key: str, order_id: str, ts: str) -> DataFrame:
    """Number the kept rows 1..k by id and add milliseconds since the previous kept row."""
    w = Window.partitionBy(key).orderBy(order_id)
    return df.withColumn("seq", F.row_number().over(w).cast("int")).withColumn(
        "gap_ms", boundary_diff("millisecond", F.lag(ts).over(w), F.col(ts))
    )


def event_timeline(events: DataFrame, tries: DataFrame, n: int = 20) -> DataFrame:
    """The last ``n`` events of each load's latest attempt in id order, with gaps.

    The cut to ``n`` rows happens before the gaps, so the first kept row has no gap.
    """
    since = (
        events.where(F.col("load_id").isNotNull())
        .join(tries.select("load_id", "attempt_start"), "load_id")
        .where(F.col("logged_at") >= F.col("attempt_start"))
    )
    last = top_n_per_key(since, ["load_id"], [F.col("log_id").desc()], n, "_rn").drop("_rn")
    return gap_and_sequence(last, "load_id", "log_id", "logged_at").select(
        "load_id", "seq", "log_id", "logged_at", "state", "stage", "detail", "gap_ms"
    )


def stage_label(stage: Column) -> Column:
    """Billing stage label from the ordered pattern rules."""
    expr = None
    for label, patterns in STAGE_LABEL_RULES:
        cond = None
        for p in patterns:
            c = stage.like(p)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(DEFAULT_STAGE_LABEL)


def _last_rows_since(rows: DataFrame, starts: DataFrame, n: int, until: dt.datetime) -> DataFrame:
    """The rows that can be among the last ``n`` (by debug id) of their ``topic`` since each start.

    Time is cut into minutes, ``SPAN`` minutes make the next larger span, and so on. Of every span only its last
    ``n`` rows matter to a start before it. A start reads the rows of its own minute, then
    the few whole spans of each size that lie between it and ``until``: a bounded number, however many rows there are.
    """
    minute = floor_div(epoch_micros("logged_at"), 60_000_000)
    first = floor_div(epoch_micros("attempt_start"), 60_000_000)
    last = int((until - dt.datetime(1970, 1, 1)).total_seconds() // 60)
    found = ["load_id", "debug_id", "logged_at", "stage"]
    out = starts.withColumn("span", first).join(rows.withColumn("span", minute), ["topic", "span"]).where(
        F.col("logged_at") >= F.col("attempt_start")).select(*found)
    newest, width = rows, 1
    for level in range(SPAN_LEVELS):
        newest = top_n_per_key(newest.withColumn("span", floor_div(minute, width)), ["topic", "span"],
                               [F.col("debug_id").desc()], n, "_rn").drop("_rn")
        own, top = floor_div(first, width), F.lit(last // width)
        if level < SPAN_LEVELS - 1:
            top = F.least(top, floor_div(own, SPAN) * SPAN + SPAN - 1)
        whole = starts.where(own < top).select("load_id", "topic", F.explode(F.sequence(own + 1, top)).alias("span"))
        out = out.unionByName(whole.join(newest, ["topic", "span"]).select(*found))
        width *= SPAN
    return out


def stage_timeline(debug: DataFrame, tries: DataFrame, as_of: dt.datetime, n: int = 20) -> DataFrame:
    """Attribute debug rows to each loading attempt, label the stage and time the gaps.

    A row belongs to an attempt when it falls between the attempt start and
    ``as_of``, its stage is a billing stage, and it names the load's tenant
    exactly or is a shared stage that concerns every running load. The tenant named, or ``SHARED``,
    is the row's topic; an attempt follows both.
    """
    tenant = F.col("tenant_id").cast("string")
    loading = tries.where((F.col("state") == "LOADING") & (F.col("attempt_start") <= ntz(as_of))).select(
        "load_id", "attempt_start", F.explode(F.array(tenant, F.lit(SHARED))).alias("topic"))
    billing = debug.where(
        F.col("stage").startswith(BILLING_STAGE_PREFIX) & (F.col("logged_at") <= ntz(as_of)))
    concerns_all = F.col("stage").like(SET_BASED_STAGE_PATTERN) | F.col("stage").isin(*SHARED_BILLING_STAGES)
    named = F.coalesce(pair_values("detail", "tenant_id"), F.array().cast("array<string>"))
    topics = F.array_distinct(F.when(concerns_all, F.array(F.lit(SHARED))).otherwise(named))
    rows = billing.select("debug_id", "logged_at", "stage", F.explode(topics).alias("topic"))
    last = top_n_per_key(_last_rows_since(rows, loading, n, as_of).distinct(), ["load_id"], [F.col("debug_id").desc()],
                         n, "_rn").drop("_rn")
    return gap_and_sequence(last, "load_id", "debug_id", "logged_at").select(
        "load_id", "seq", "debug_id", "logged_at", "stage", stage_label(F.col("stage")).alias("label"), "gap_ms"
    )


def recent_events(events: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` log rows of every load, newest first (pos 1 is the highest log id)."""
    last = top_n_per_key(events.where(F.col("load_id").isNotNull()), ["load_id"], [F.col("log_id").desc()], n)
    return last.select(
        "load_id", F.col("pos").cast("int").alias("pos"), "log_id", "logged_at", "state", "stage", "detail",
        "session_id",
    )


def load_dossier(headers: DataFrame, events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every load header with all events of its latest attempt; a load without such events gives one row.

    ``seconds`` runs to ``as_of`` while the load is running; ``gap_ms`` is the time since the load's previous
    event by log id.
    """
    running = (F.col("state") == "LOADING") | F.col("ended_at").isNull()
    until = F.when(running, ntz(as_of)).otherwise(F.col("ended_at"))
    loads = headers.select("load_id", "tenant_id", "period_id", "state", "started_at", "ended_at",
                           boundary_diff("second", "started_at", until).alias("seconds"),
                           "summary_rows", "detail_rows", "message")
    since = (
        events.where(F.col("load_id").isNotNull())
        .join(attempts(headers, events).select("load_id", "attempt_start"), "load_id")
        .where(F.col("logged_at") >= F.col("attempt_start"))
    )
    listed = gap_and_sequence(since, "load_id", "log_id", "logged_at").select(
        "load_id", "log_id", "logged_at", "stage", F.col("state").alias("event_state"), "detail", "gap_ms")
    return loads.join(listed, "load_id", "left")


def idle_loads(headers: DataFrame, events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Loads still loading, with their last event and minutes without activity."""
    last = (
        events.where(F.col("load_id").isNotNull())
        .groupBy("load_id")
        .agg(F.max_by(F.struct("logged_at", "stage", "session_id"), "log_id").alias("last"))
    )
    loading = headers.where(F.col("state") == "LOADING").join(last, "load_id", "left")
    return loading.select(
        "load_id", "tenant_id", "period_id", "started_at",
        F.col("last.logged_at").alias("last_event_at"),
        F.col("last.stage").alias("last_stage"),
        F.col("last.session_id").alias("session_id"),
        boundary_diff("minute", F.coalesce(F.col("last.logged_at"), F.col("started_at")), ntz(as_of)).alias(
            "idle_minutes"),
    )


def release_stalled(headers: DataFrame, stalled: DataFrame) -> DataFrame:
    """The load headers with the ``stalled`` ones, as ``idle_loads`` lists them, failed at their last sign of life."""
    ends = stalled.select("load_id", F.coalesce("last_event_at", "started_at").alias("last_seen"))
    dead = F.col("last_seen").isNotNull()
    return headers.join(ends, "load_id", "left").withColumn("state", F.when(dead, "FAILED").otherwise(F.col("state"))).withColumn(
        "ended_at", F.when(dead, F.col("last_seen")).otherwise(F.col("ended_at"))).select(*headers.columns)


def whole_spans(first: Column, last: Column) -> Column:
    """The spans that fill the minutes between ``first`` and ``last``, both excluded, as an array of (level, span).

    ``SPAN`` spans of one level make one of the next. Each level fills only what the next one leaves at either
    end, so their number stays small however long the time is.
    """
    def between(low: Column, high: Column, level: int) -> Column:
        spans = F.when(low <= high, F.sequence(low, high)).otherwise(F.array().cast("array<long>"))
        return F.transform(spans, lambda span: F.struct(F.lit(level).alias("level"), span.alias("span")))

    parts = []
    for level in range(SPAN_LEVELS):
        low, high = floor_div(first, SPAN ** level) + 1, floor_div(last, SPAN ** level) - 1
        if level == SPAN_LEVELS - 1:
            parts.append(between(low, high, level))
        else:
            # Up to the end of the larger span that holds the first minute, and from the start of the one with the last.
            turn, back = (floor_div(first, SPAN ** (level + 1)) + 1) * SPAN, floor_div(last, SPAN ** (level + 1)) * SPAN
            parts += [between(low, F.least(high, turn - 1), level), between(F.greatest(low, back, turn), high, level)]
    return F.concat(*parts)


def load_traces(headers: DataFrame, debug: DataFrame) -> DataFrame:
    """Every load with the number of billing debug rows of its tenant while it ran, and the first by ``position``.

    A row may belong to several loads, and a load without an end takes all rows since its start. Rows are therefore
    counted once per tenant and span of time. A load reads the rows of its first and last minute and the counts of the
    few spans between them, never all of its rows.
    """
    def minute(at: str) -> Column:
        return floor_div(epoch_micros(at), UNIT_MICROS["minute"])

    rows = debug.where(F.col("stage").startswith(BILLING_STAGE_PREFIX)).select(
        F.explode(F.array_distinct(pair_values("detail", "tenant_id"))).alias("topic"), "logged_at",
        F.struct("position", "stage", "detail", "logged_at").alias("row"))
    newest = debug.agg(F.max("logged_at")).first()[0]
    runs = headers.select("load_id", F.col("tenant_id").cast("string").alias("topic"), "started_at", F.coalesce(
        "ended_at", F.lit(None).cast("timestamp_ntz") if newest is None else ntz(newest)).alias("until")).where("started_at <= until")

    first, last = minute("started_at"), minute("until")
    edges = runs.withColumn("minute", F.explode(F.array_distinct(F.array(first, last)))).join(
        rows.withColumn("minute", minute("logged_at")), ["topic", "minute"]).where(
        F.col("logged_at").between(F.col("started_at"), F.col("until"))).select("load_id", F.lit(1).cast("long").alias("n"), "row")
    levels = F.array(*[F.struct(F.lit(k).alias("level"), floor_div(minute("logged_at"), SPAN ** k).alias("span"))
                       for k in range(SPAN_LEVELS)])
    counts = rows.select("topic", "row", F.inline(levels)).groupBy("topic", "level", "span").agg(
        F.count(F.lit(1)).alias("n"), F.min("row").alias("row"))
    inner = runs.select("load_id", "topic", F.inline(whole_spans(first, last))).join(
        counts, ["topic", "level", "span"]).select("load_id", "n", "row")
    found = edges.unionByName(inner).groupBy("load_id").agg(F.sum("n").alias("n"), F.min("row").alias("row"))
    return headers.join(found, "load_id", "left").select(
        "load_id", "tenant_id", "period_id", "window_from", "window_to", "state", "started_at", "ended_at", "message",
        F.coalesce("n", F.lit(0)).alias("debug_rows"), F.col("row.stage").alias("last_stage"),
        F.col("row.detail").alias("last_detail"), F.col("row.logged_at").alias("last_at"))


def log_metrics(debug: DataFrame) -> DataFrame:
    """One row per key=value pair in the debug details, numbered in text order."""
    pairs = debug.select(
        "debug_id", "stage",
        F.arrays_zip(
            F.regexp_extract_all("detail", F.lit(LOG_PAIR_PATTERN), F.lit(1)).alias("key"),
            F.regexp_extract_all("detail", F.lit(LOG_PAIR_PATTERN), F.lit(2)).alias("value"),
        ).alias("pairs"),
    )
    return pairs.select("debug_id", "stage", F.posexplode("pairs").alias("pos", "pair")).select(
        "debug_id", "stage", (F.col("pos") + 1).cast("int").alias("pos"),
        F.col("pair.key").alias("key"), F.col("pair.value").alias("value"),
    )


def stage_durations(events: DataFrame) -> DataFrame:
    """Per load and log stage: events, first and last time, and seconds spent."""
    grouped = events.where(F.col("load_id").isNotNull()).groupBy("load_id", "stage").agg(
        F.count(F.lit(1)).alias("events"), F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at")
    )
    return grouped.withColumn("seconds", boundary_diff("second", "first_at", "last_at"))


def load_seconds(headers: DataFrame) -> Column:
    """Second boundaries from start to end of a load (NULL without an end)."""
    return boundary_diff("second", "started_at", "ended_at")


def load_history(headers: DataFrame) -> DataFrame:
    """Universe load headers, newest first, with their duration in seconds.

    The position is one ordering over all universe headers, numbered by
    range partitions with per-partition offsets, so no single task sorts
    the whole history.
    """
    newest = [F.col("started_at").desc(), F.col("load_id").desc()]
    rows = headers.where(F.col("is_universe") == F.lit(True)).select(
        "load_id", "tenant_id", "period_id", "state", "started_at", "ended_at",
        load_seconds(headers).alias("seconds"), "summary_rows", "detail_rows", "message",
    )
    return number_rows(rows, newest, "pos").select(
        "pos", "load_id", "tenant_id", "period_id", "state", "started_at", "ended_at", "seconds",
        "summary_rows", "detail_rows", "message")


def load_sla_monthly(headers: DataFrame) -> DataFrame:
    """Loads started, completed, failed and loading per tenant and month, with the exact median duration."""
    month = F.trunc(F.to_date("started_at"), "month")
    finished = F.when(F.col("ended_at").isNotNull(), load_seconds(headers))
    return headers.groupBy("tenant_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("started"),
        F.count_if(F.col("state") == "COMPLETE").alias("complete"),
        F.count_if(F.col("state") == "FAILED").alias("failed"),
        F.count_if(F.col("state") == "LOADING").alias("loading"),
        F.median(finished).cast("double").alias("median_seconds"),
    )


def load_duration_parts(headers: DataFrame) -> DataFrame:
    """Finished loads' durations as whole hours, minutes and seconds (truncating division)."""
    secs = headers.where(F.col("ended_at").isNotNull()).select("load_id", load_seconds(headers).alias("seconds"))
    parts = secs.select(
        "load_id", "seconds",
        F.expr("seconds div 3600").alias("hours"),
        F.expr("(seconds % 3600) div 60").alias("minutes"),
        F.expr("seconds % 60").alias("secs"),
    )
    return parts.withColumn("label", F.format_string("%02d:%02d:%02d", "hours", "minutes", "secs"))


def load_duration_quantiles(headers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of finished load durations per tenant.

    ``percentile_approx`` keeps a bounded sketch per tenant and merges sketches
    across tasks, so a tenant with most of the loads costs no more memory.
    """
    secs = headers.where(F.col("ended_at").isNotNull()).select("tenant_id", load_seconds(headers).alias("s"))
    q = F.percentile_approx("s", [0.25, 0.5, 0.75, 0.95], accuracy)
    out = secs.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("loads"), q.alias("q"))
    return out.select("tenant_id", "loads", *[F.col("q")[i].cast("long").alias(name)
                                              for i, name in enumerate(["p25", "p50", "p75", "p95"])])


def monitor_loads(headers: DataFrame, events: DataFrame, debug: DataFrame, as_of: dt.datetime,
                  n: int = 20, periods: int = 4) -> DataFrame:
    """The monitor view: per tenant, the load to watch with its attempt, periods and timelines.

    Timelines and periods are nested as bounded arrays (at most ``n`` and
    ``periods`` entries), so each tenant stays one row.
    """
    watch = current_load(events, headers, as_of)
    watched = watch.select("load_id").where(F.col("load_id").isNotNull()).distinct()
    # Only the watched loads' headers and events enter the attempts and timelines.
    own_headers = headers.join(watched, "load_id", "left_semi")
    own_events = events.join(watched, "load_id", "left_semi")
    tries = attempts(own_headers, own_events)
    status = attempt_status(own_headers, own_events, as_of).drop("tenant_id")
    figures = own_headers.select("load_id", "summary_rows", "detail_rows", "ended_at", "message")
    per_period = period_status(headers, as_of, periods).groupBy("tenant_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "period_id", "load_id", "state", "seconds"))).alias("periods")
    )
    events_tl = event_timeline(own_events, tries, n).groupBy("load_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "log_id", "logged_at", "state", "stage", "detail", "gap_ms"))).alias(
            "event_timeline")
    )
    stages_tl = stage_timeline(debug, tries, as_of, n).groupBy("load_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "debug_id", "stage", "label", "gap_ms"))).alias(
            "stage_timeline")
    )
    return (
        watch.join(status, "load_id", "left")
        .join(figures, "load_id", "left")
        .join(per_period, "tenant_id", "left")
        .join(events_tl, "load_id", "left")
        .join(stages_tl, "load_id", "left")
        .select("tenant_id", "load_id", "source", "state", "attempt_start", "from_marker", "session_id",
                "elapsed_minutes", "summary_rows", "detail_rows", "ended_at", "message", "periods", "event_timeline",
                "stage_timeline")
    )


def reload_drift(headers: DataFrame) -> DataFrame:
    """Each complete universe load next to the previous one of its tenant and period.

    Loads of one (tenant, period) are ordered by start time, then id. Row
    count changes and a changed profile key show that the source data or
    the profiles moved between the two loads. The first load of a pair has
    no previous load and is not reported.
    """
    done = headers.where((F.col("is_universe") == F.lit(True)) & (F.col("state") == "COMPLETE"))
    w = Window.partitionBy("tenant_id", "period_id").orderBy("started_at", "load_id")
    paired = done.select(
        "tenant_id", "period_id", "load_id", "started_at", "summary_rows", "detail_rows", "profile_key",
        F.lag("load_id").over(w).alias("prev_load_id"),
        F.lag("summary_rows").over(w).alias("_prev_summary"),
        F.lag("detail_rows").over(w).alias("_prev_detail"),
        F.lag("profile_key").over(w).alias("_prev_key"),
    )
    return paired.where(F.col("prev_load_id").isNotNull()).select(
        "tenant_id", "period_id", "load_id", "prev_load_id", "started_at",
        (F.col("summary_rows") - F.col("_prev_summary")).alias("summary_change"),
        (F.col("detail_rows") - F.col("_prev_detail")).alias("detail_change"),
        (~F.col("profile_key").eqNullSafe(F.col("_prev_key"))).alias("profiles_changed"),
    )
