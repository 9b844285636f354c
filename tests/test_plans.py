"""Physical plan checks: no Python UDF, no Cartesian product, no nested-loop join, and
no single-partition exchange except where the input is bounded (a global count, or one row per
partition)."""

import contextlib
import io

import pytest

from ledgerlake.plans import billing, grants, layout, models, monitoring, selections

JOBS = [
    billing.selection_coverage, billing.enabled_tenants, billing.eligible_profiles, billing.profile_fingerprint,
    billing.load_windows, billing.inflight_conflicts, billing.check_load_ready, billing.billing_summary,
    billing.billing_detail, billing.lookup_load, billing.check_load_done, billing.reconcile_counts,
    billing.run_report, billing.filter_diagnostics, billing.top_periods,
    monitoring.current_load, monitoring.attempt_status, monitoring.period_status, monitoring.event_timeline,
    monitoring.stage_timeline, monitoring.recent_events, monitoring.idle_loads, monitoring.log_metrics,
    monitoring.stage_durations, monitoring.load_history, monitoring.load_sla_monthly,
    monitoring.load_duration_parts, monitoring.load_duration_quantiles, monitoring.monitor_loads,
    monitoring.load_concurrency, monitoring.lock_wait_pressure, monitoring.reload_drift,
    layout.patch_headers, layout.rename_fields, layout.append_fields, layout.hide_fields, layout.reorder_fields,
    layout.check_lost_accents, layout.check_patch_conflicts, layout.check_required_fields,
    layout.preview_layout_changes, layout.resolve_report_layout, layout.layout_counts, layout.text_lengths, layout.render_report,
    grants.active_admin_roles, grants.resolve_menu, grants.ancestor_closure, grants.plan_grants,
    grants.check_grant_requests, grants.reactivate_grants, grants.effective_grants, grants.insert_missing_grants,
    grants.check_grant_coverage, grants.menu_tree_paths, grants.administrator_menu_access,
    selections.premium_by_plan, selections.member_plan_changes, selections.orphan_selections,
    selections.duplicate_selections, selections.period_calendar_check, selections.tenant_billing_overview,
    selections.stale_profile_keys, selections.premium_outliers, selections.member_period_spans,
    selections.coverage_runs, selections.premium_bridge, selections.unbilled_selections,
    selections.pivot_plans, selections.approx_member_counts,
    models.load_duration_model, models.stall_risk_model,
]

NEVER = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")

# Jobs whose single-partition step works on bounded input: the final merge of a global
# count, or the table of per-partition offsets used to number rows.
SINGLE_PARTITION_OK = {"layout_counts", "insert_missing_grants", "load_history"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    for op in NEVER:
        assert op not in plan, f"{job.__name__} plans {op}"
    if job.__name__ not in SINGLE_PARTITION_OK:
        # Spark may filter a join with a Bloom filter of fixed size, merged in one task.
        assert plan.count("SinglePartition") == plan.count("[partial_bloom_filter_agg"), f"{job.__name__} moves all rows to one partition"
    assert "NestedLoopJoin" not in plan, f"{job.__name__} plans a nested-loop join"
