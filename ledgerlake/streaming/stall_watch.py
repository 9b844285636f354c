"""Alerts on loads that go quiet, from the state that a running stream keeps of each load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

STALL_MINUTES = 30

_L, _S = T.LongType(), T.StringType()

# Times are microseconds since 1970.
ALERT_SCHEMA = T.StructType([
    T.StructField("load_id", _L), T.StructField("tenant_id", _L), T.StructField("alert", _S),
    T.StructField("last_event_at", _L), T.StructField("quiet_since", _L), T.StructField("last_stage", _S),
    T.StructField("last_log_id", _L), T.StructField("events", _L)])

# The event with the highest log id, the number of events, and the log id that an open alert was raised on.
LOAD_STATE = T.StructType([
    T.StructField("log_id", _L), T.StructField("tenant_id", _L), T.StructField("state", _S), T.StructField("stage", _S),
    T.StructField("at", _L), T.StructField("events", _L), T.StructField("alerted", _L)])


class StallWatch(StatefulProcessor):
    """Raises ``stalled`` for a load whose newest event says that it is loading, once that event is old enough.

    The newest event is the one with the highest log id, however late it arrives. When a newer one turns up after an
    alert, the alert is withdrawn (``resumed``), and raised again if the load is quiet for as long once more. A timer
    per load waits for that moment, so nothing has to arrive for an alert. ``as_of`` sets a fixed clock for reading a
    past log; otherwise time is the stream's own.
    """

    def __init__(self, idle_minutes: float = STALL_MINUTES, as_of: dt.datetime | None = None):
        self.idle = int(idle_minutes * 60_000_000)
        self.as_of = None if as_of is None else (as_of - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.load = handle.getValueState("load", LOAD_STATE)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        held = self.load.get() if self.load.exists() else None
        newest, events, alerted = (tuple(held[:5]), held[5], held[6]) if held else (None, 0, None)
        for row in rows:
            events += 1
            if newest is None or (row.log_id or 0) > (newest[0] or 0):
                newest = (row.log_id, row.tenant_id, row.state, row.stage, row.at)
        if alerted is not None and alerted != newest[0]:
            yield self._alert(key, newest, events, "resumed")
            alerted = None
        self.load.update((*newest, events, alerted))
        if self.as_of is None:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
        yield from self._due(key, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._due(key, timerValues)

    def _due(self, key, timer_values) -> Iterator[Row]:
        """The alert that is due by now; if it is not yet, a timer for it."""
        *newest, events, alerted = self.load.get()
        if newest[2] != "LOADING" or newest[4] is None or alerted is not None:
            return
        due = newest[4] + self.idle
        now = 1000 * timer_values.getCurrentProcessingTimeInMs() if self.as_of is None else self.as_of
        if due <= now:
            self.load.update((*newest, events, newest[0]))
            yield self._alert(key, newest, events, "stalled")
        elif self.as_of is None:
            self.handle.registerTimer(due // 1000 + 1)

    def _alert(self, key, newest, events: int, alert: str) -> Row:
        log_id, tenant_id, _, stage, at = newest
        return Row(load_id=key[0], tenant_id=tenant_id, alert=alert, last_event_at=at,
                   quiet_since=None if at is None else at + self.idle, last_stage=stage, last_log_id=log_id, events=events)

    def close(self) -> None:
        pass
