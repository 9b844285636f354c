"""Results do not depend on how the input is split or how many shuffle partitions are used."""

import pytest

from ledgerlake.plans import billing, grants, layout, monitoring, selections
from tests.conftest import rows_of_spark

JOBS = [
    billing.selection_coverage, billing.billing_summary, billing.billing_detail, billing.check_load_ready,
    selections.premium_outliers, selections.member_plan_changes, selections.duplicate_selections,
    monitoring.load_history, monitoring.stage_timeline, monitoring.event_timeline, monitoring.load_concurrency,
    layout.harmonize_layout, layout.render_report, grants.plan_grants, grants.insert_missing_grants,
]

OTHER_LAYOUT = {
    "spark.sql.files.maxPartitionBytes": "16384",
    "spark.sql.files.openCostInBytes": "1024",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_under_another_partitioning(spark, mid_dir, job):
    usual = rows_of_spark(job(spark, mid_dir))
    saved = {k: spark.conf.get(k) for k in OTHER_LAYOUT}
    try:
        for k, v in OTHER_LAYOUT.items():
            spark.conf.set(k, v)
        other = rows_of_spark(job(spark, mid_dir))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert other == usual
