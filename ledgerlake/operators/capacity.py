"""Capacity and contention reports over the load history.

Loads are intervals ``[started_at, end)``, where ``end`` is the recorded end,
or the run clock for a load still loading or without an end; nothing runs
past the run clock. Interval work
is keyed by hour: each load is copied into the hours it overlaps, and the
peak inside an hour is a running sum over that hour's starts and ends only,
so no step orders the whole history in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.timecols import epoch_micros, floor_div, ntz
from ledgerlake.operators.load_models import lock_pressure

HOUR_MICROS = 3_600_000_000


def hour_of(ts: Column | str) -> Column:
    """Start of the hour holding ``ts``, as an hour number since 1970."""
    return floor_div(epoch_micros(ts), HOUR_MICROS)


def hour_start(hour: Column) -> Column:
    return F.timestamp_add("HOUR", hour, ntz(dt.datetime(1970, 1, 1)))


def load_intervals(headers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``load_id``, ``start`` and ``end`` of every load started by ``as_of``.

    The picture is as of the run clock: an end after ``as_of`` is cut to it,
    and an end before the start is taken as the start.
    """
    open_end = (F.col("state") == "LOADING") | F.col("ended_at").isNull()
    end = F.when(open_end, ntz(as_of)).otherwise(F.least(F.col("ended_at"), ntz(as_of)))
    return headers.where(F.col("started_at") <= ntz(as_of)).select(
        "load_id", F.col("started_at").alias("start"), F.greatest(end, F.col("started_at")).alias("end"))


def load_concurrency(headers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per hour with any load running: loads running during it, loads started in it, and the peak.

    ``running`` counts loads whose interval overlaps the hour (a load of
    zero length counts in the hour it starts). ``peak`` is the largest number
    of loads of positive length running at the same instant within the hour;
    a load ending at the instant another starts is not counted twice.
    """
    iv = load_intervals(headers, as_of)
    last = F.when(F.col("end") > F.col("start"),
                  hour_of(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end")))).otherwise(hour_of("start"))
    hours = iv.select("load_id", "start", "end", F.explode(F.sequence(hour_of("start"), last)).alias("hour"))
    per_hour = hours.groupBy("hour").agg(
        F.count(F.lit(1)).alias("running"),
        F.count_if(hour_of("start") == F.col("hour")).alias("started"),
        F.count_if((F.col("start") < hour_start(F.col("hour"))) & (F.col("end") > F.col("start"))).alias("_base"),
    )
    # Starts and ends inside each hour; an end exactly on the hour belongs to no instant of that hour.
    positive = iv.where(F.col("end") > F.col("start"))
    starts = positive.select(hour_of("start").alias("hour"), F.col("start").alias("at"), F.lit(1).alias("delta"))
    ends = positive.where(F.col("end") > hour_start(hour_of("end"))).select(
        hour_of("end").alias("hour"), F.col("end").alias("at"), F.lit(-1).alias("delta"))
    changes = starts.unionByName(ends)
    sweep = Window.partitionBy("hour").orderBy("at", "delta").rowsBetween(Window.unboundedPreceding,
                                                                          Window.currentRow)
    rises = changes.withColumn("_level", F.sum("delta").over(sweep)).groupBy("hour").agg(
        F.max("_level").alias("_rise"))
    out = per_hour.join(rises, "hour", "left")
    peak = F.col("_base") + F.greatest(F.coalesce(F.col("_rise"), F.lit(0)), F.lit(0))
    return out.select(
        hour_start(F.col("hour")).alias("hour_start"), "running", "started", peak.cast("long").alias("peak"))


def lock_wait_pressure(headers: DataFrame, events: DataFrame) -> DataFrame:
    """Per tenant and day: lock waits logged, loads started and failed, and loads started under lock pressure.

    A load is under pressure when its tenant logged a lock wait from an hour
    before its start to ten minutes after it (the same pairing as the stall
    model's feature, joined on tenant and hour bucket).
    """
    day = F.to_date
    waits = events.where(F.col("stage") == "LOCK_WAIT").groupBy("tenant_id", day("logged_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lock_waits"))
    pressed = lock_pressure(headers, events)
    loads = headers.join(pressed, "load_id", "left").groupBy("tenant_id", day("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("loads_started"),
        F.count_if(F.col("state") == "FAILED").alias("loads_failed"),
        F.count_if(F.col("lock_waits") > 0).alias("loads_under_pressure"),
    )
    out = waits.join(loads, ["tenant_id", "day"], "full")
    return out.select(
        "tenant_id", "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("lock_waits", "loads_started", "loads_failed", "loads_under_pressure")],
    )
