"""Layout jobs over a data folder.

``harmonize_layout`` is the migration: it applies the queued edits, runs the
accent and patch-conflict checks on the result, writes the check reports and
the next layout once to a new folder (the input is never touched) and
returns the written layout. The other jobs return DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import upper_trim
from ledgerlake.operators import billing as billing_ops
from ledgerlake.operators import layout as ops
from ledgerlake.operators.selections import REPORT_PLAN_CODES
from ledgerlake.plans.layout_sql import (  # reference SQL of these jobs, used by the tests
    APPEND_FIELDS_SQL,
    CHECK_LOST_ACCENTS_SQL,
    CHECK_PATCH_CONFLICTS_SQL,
    CHECK_REQUIRED_FIELDS_SQL,
    HARMONIZE_LAYOUT_SQL,
    HIDE_FIELDS_SQL,
    LAYOUT_COUNTS_SQL,
    PATCH_HEADERS_SQL,
    PREVIEW_LAYOUT_CHANGES_SQL,
    RENAME_FIELDS_SQL,
    REORDER_FIELDS_SQL,
    RESOLVE_REPORT_LAYOUT_SQL,
    TEXT_LENGTHS_SQL,
)
from ledgerlake.plans.params import AS_OF, PERIODS_PER_LOAD
from ledgerlake.session import cut_lineage, work_dir
from ledgerlake.sources.tables import Tables

__all__ = [
    "APPEND_FIELDS_SQL", "CHECK_LOST_ACCENTS_SQL", "CHECK_PATCH_CONFLICTS_SQL", "CHECK_REQUIRED_FIELDS_SQL",
    "HARMONIZE_LAYOUT_SQL", "HIDE_FIELDS_SQL", "LAYOUT_COUNTS_SQL", "PATCH_HEADERS_SQL", "PREVIEW_LAYOUT_CHANGES_SQL", "RENAME_FIELDS_SQL",
    "REORDER_FIELDS_SQL", "RESOLVE_REPORT_LAYOUT_SQL", "TEXT_LENGTHS_SQL",
]

BILLING_REPORT_ID = 3


# The job that must render each report.
RENDERERS = {1: "wide_medical_v2", 2: "wide_life_v2", 3: "wide_report_v2", 4: "wide_optional_v2"}


def patch_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout with headers replaced where a patch request names the row; never inserts."""
    t = Tables(spark, data_dir)
    return ops.patch_headers(t.report_columns, t.change_requests)


def rename_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout with wrong field names repaired, or the right field appended when neither exists."""
    t = Tables(spark, data_dir)
    return ops.rename_fields(t.report_columns, t.change_requests)


def append_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout with requested fields added, visible, at the end of their group."""
    t = Tables(spark, data_dir)
    return ops.append_fields(t.report_columns, t.change_requests)


def hide_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout with requested fields hidden and absent ones added as hidden rows."""
    t = Tables(spark, data_dir)
    return ops.hide_fields(t.report_columns, t.change_requests)


def reorder_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout with each requested group in its target order and unlisted fields after it."""
    t = Tables(spark, data_dir)
    return ops.reorder_fields(t.report_columns, t.change_requests)


def write_harmonized_layout(layout: DataFrame, requests: DataFrame, out_dir: str) -> dict[str, str]:
    """Compute the next layout, write its check reports, then write it once; returns the paths.

    The checks run on the computed layout before it is written; their
    violations are written next to it for review (an action, so they cannot be
    optimized away), and the layout is written in one write.
    """
    # Checkpointed phase by phase, so both checks and the write read the computed layout.
    nxt = ops.harmonize_layout(layout, requests)
    paths = {
        "lost_accents": f"{out_dir}/checks/lost_accents",
        "patch_conflicts": f"{out_dir}/checks/patch_conflicts",
        "layout": f"{out_dir}/layout",
    }
    ops.check_lost_accents(nxt).write.mode("errorifexists").parquet(paths["lost_accents"])
    ops.check_patch_conflicts(nxt, requests).write.mode("errorifexists").parquet(paths["patch_conflicts"])
    nxt.write.mode("errorifexists").parquet(paths["layout"])
    return paths


def harmonize_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole layout migration: apply every queued edit, check, and write the next layout once."""
    t = Tables(spark, data_dir)
    paths = write_harmonized_layout(t.report_columns, t.change_requests, work_dir(spark, "harmonize_layout"))
    return spark.read.parquet(paths["layout"])


def preview_layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every layout row that the migration would add, drop or alter, for review; the layout itself stays."""
    t = Tables(spark, data_dir)
    return ops.layout_differences(t.report_columns, ops.harmonize_layout(t.report_columns, t.change_requests))


def check_lost_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout headers where an accented letter of a known word became a question mark."""
    return ops.check_lost_accents(Tables(spark, data_dir).report_columns)


def check_patch_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the harmonized layout whose header differs from the newest patch for their key."""
    t = Tables(spark, data_dir)
    return ops.check_patch_conflicts(ops.harmonize_layout(t.report_columns, t.change_requests), t.change_requests)


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-layout fields missing from a tenant's own layout of the same group."""
    return ops.check_required_fields(Tables(spark, data_dir).report_columns)


def resolve_report_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible columns, in order, each tenant's reports show, falling back to the defaults."""
    t = Tables(spark, data_dir)
    return ops.resolve_report_layout(t.report_columns, t.tenants)


def render_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                  report_id: int = BILLING_REPORT_ID) -> DataFrame:
    """The billing report of each enabled tenant's latest load windows, in its own columns."""
    t = Tables(spark, data_dir)
    resolved = ops.resolve_report_layout(t.report_columns, t.tenants)
    return ops.render_report(report_lines(t, as_of), resolved, report_id)


def wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide report of every tenant, written by tenant, next to a list of the fields that no table fills."""
    t = Tables(spark, data_dir)
    resolved = cut_lineage(ops.resolve_report_layout(t.report_columns, t.tenants))
    lines = t.selections.where(F.col("status") == 1).withColumn("plan", upper_trim("plan_code"))
    out_dir = work_dir(spark, "wide_report")
    report = ops.wide_report(lines, resolved, REPORT_PLAN_CODES)
    report.write.partitionBy("tenant_id").parquet(f"{out_dir}/report")
    ops.unfilled_fields(resolved, REPORT_PLAN_CODES).write.parquet(f"{out_dir}/unfilled_fields")
    return spark.read.schema(report.schema).parquet(f"{out_dir}/report").select(*report.columns)


def validate_report_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations after a layout deployment; ``layout_counts`` gives the figures that go with it."""
    t = Tables(spark, data_dir)
    return ops.validate_report_setup(t.report_registry, t.report_columns, RENDERERS)


def report_lines(t: Tables, as_of: dt.datetime) -> DataFrame:
    """The counted selections of the latest load windows with their option names."""
    targets = billing_ops.billing_targets(t.tenants, t.coverage_periods, as_of, PERIODS_PER_LOAD)
    counted = billing_ops.counted_selections(t.selections, targets).select("tenant_id", "period_id", "member_id",
                                                                           "selection_id", "amount")
    options = t.selections.select("selection_id", "option_name").dropDuplicates(["selection_id"])
    return counted.join(options, "selection_id")


def layout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployment figures: layout rows and distinct tenants per report, and an overall row."""
    return ops.layout_counts(Tables(spark, data_dir).report_columns)


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character count and two-byte storage size of option names and headers, for fixed-width exports."""
    t = Tables(spark, data_dir)
    texts = (
        t.selections.select(F.col("option_name").alias("text"))
        .unionByName(t.report_columns.select(F.col("header").alias("text")))
        .where(F.col("text").isNotNull())
        .distinct()
    )
    from ledgerlake.functions.text import code_points, utf16_bytes

    return texts.select(
        "text",
        code_points("text").cast("int").alias("chars"),
        utf16_bytes("text").cast("int").alias("utf16_bytes"),
        F.substring("text", 1, 40).alias("prefix40"),
        F.col("text").endswith(" ").alias("trailing_spaces"),
    )
