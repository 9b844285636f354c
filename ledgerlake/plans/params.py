"""Default run parameters of the scheduled jobs.

``AS_OF`` is the clock a run reads once and passes to every step, so all
steps of one run agree on "now". Callers pass their own value per run.
"""

import datetime as dt

# Run clock, number of periods per load, timeline length, acting user and the
# baseline time that a full four-period load used to take.
AS_OF = dt.datetime(2026, 12, 20, 18, 0, 0)
PERIODS_PER_LOAD = 4
TIMELINE_ROWS = 20
RECENT_EVENT_ROWS = 10
ACTING_USER = 900
BASELINE_SECONDS = 7200

# Minutes without a sign of life after which a load counts as dead.
STALLED_MINUTES = 1440

AS_OF_SQL = "TIMESTAMP '2026-12-20 18:00:00'"
