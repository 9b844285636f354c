"""ledgerlake: Spark DataFrame jobs for multi-tenant benefits billing data.

The package harmonizes per-tenant report layouts, plans and materializes billing
loads per coverage period, analyzes load logs in batch and as streams, grants
menu nodes with their ancestors to roles, runs data-quality checks and learns
load duration and stall risk from the load history. Every operator works on
all tenants, periods and roles at once: tenant, period and role are key
columns, never per-run parameters.

Layout:

- ``sources``: table readers with declared schemas, CSV exports, output locations.
- ``functions``: column expressions (time boundaries, text keys, log parsing).
- ``operators``: DataFrame-in, DataFrame-out building blocks per domain.
- ``plans``: runnable jobs of ``(spark, data_dir)`` that read the tables and
  chain operators, plus reference SQL used by the tests; ``plans.models``
  holds the Spark ML jobs.
- ``streaming``: Structured Streaming versions of the log and ingest jobs.
"""

from ledgerlake.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
