"""Selection analytics against their reference SQL, plus sketch accuracy and hand-built cases."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import relational
from ledgerlake.operators import selections as ops
from ledgerlake.plans import selections as jobs
from tests.conftest import assert_same_as_sql, duck

CASES = [
    ("misfiled_member_coverage", jobs.MISFILED_MEMBER_COVERAGE_SQL),
    ("premium_by_plan", jobs.PREMIUM_BY_PLAN_SQL),
    ("member_plan_changes", jobs.MEMBER_PLAN_CHANGES_SQL),
    ("orphan_selections", jobs.ORPHAN_SELECTIONS_SQL),
    ("duplicate_selections", jobs.DUPLICATE_SELECTIONS_SQL),
    ("period_calendar_check", jobs.PERIOD_CALENDAR_CHECK_SQL),
    ("tenant_billing_overview", jobs.TENANT_BILLING_OVERVIEW_SQL),
    ("stale_profile_keys", jobs.STALE_PROFILE_KEYS_SQL),
    ("premium_outliers", jobs.PREMIUM_OUTLIERS_SQL),
    ("member_period_spans", jobs.MEMBER_PERIOD_SPANS_SQL),
    ("pivot_plans", jobs.PIVOT_PLANS_SQL),
    ("coverage_runs", jobs.COVERAGE_RUNS_SQL),
    ("premium_bridge", jobs.PREMIUM_BRIDGE_SQL),
    ("unbilled_selections", jobs.UNBILLED_SELECTIONS_SQL),
    ("ingest_selections", jobs.INGEST_SELECTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_as_sql(getattr(jobs, name)(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_member_sketch_accuracy(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.tenant_id, r.period_id): (r.rows, r.members_approx)
           for r in jobs.approx_member_counts(spark, data_dir).collect()}
    exact = {(t, p): (n, m) for t, p, n, m in duck(data_dir).execute(
        "SELECT tenant_id, period_id, count(*), count(DISTINCT member_id) FROM selections GROUP BY ALL").fetchall()}
    assert set(got) == set(exact)
    errors = [abs(got[k][1] - exact[k][1]) / exact[k][1] for k in exact]
    assert all(got[k][0] == exact[k][0] for k in exact)
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_lower_median_matches_sorting(spark):
    rows = [(g, Decimal(v)) for g, vals in [(1, range(1, 41)), (2, [5] * 30 + [1] * 11), (3, [7, 3, 9, 1])]
            for v in vals]
    df = spark.createDataFrame(rows, "g long, v decimal(18,2)")
    got = {r.g: r.median for r in ops.lower_median(df.groupBy("g", "v").agg(F.count("v").alias("n")), ["g"], "v").collect()}
    for g in (1, 2, 3):
        vals = sorted(v for k, v in rows if k == g)
        assert got[g] == vals[(len(vals) - 1) // 2]


def test_duplicates_detect_differing_copies(spark):
    cols = ("selection_id long, tenant_id long, period_id long, member_id long, profile_id long, plan_code string, "
            "option_name string, covered int, amount decimal(18,2), selected_at timestamp_ntz, status int")
    df = spark.createDataFrame([
        (1, 5, 1, 1, None, "A", None, None, None, None, 1),
        (1, 5, 1, 1, None, "A", None, None, None, None, 1),   # identical copy, NULLs included
        (2, 7, 1, 1, None, "A", "x", 1, None, None, 1),
        (2, 6, 1, 1, None, "A", "y", 1, None, None, 1),       # differs: smallest tenant reported
        (3, 5, 1, 1, None, "B", None, None, None, None, 1),
    ], cols)
    got = sorted(tuple(r) for r in ops.duplicate_selections(df).collect())
    assert got == [(1, 5, 2, True), (2, 6, 2, False)]


@pytest.mark.parametrize("change", ["other_type", "extra_column"])
def test_strict_read_rejects_one_bad_file_among_good_ones(spark, small_dir, tmp_path, change):
    from pyspark.sql import functions as F

    from ledgerlake.sources.tables import read_strict, read_table

    good = read_table(spark, small_dir, "selections")
    folder = str(tmp_path / "landing")
    good.coalesce(1).write.parquet(folder)
    bad = good.limit(5)
    bad = bad.withColumn("amount", F.col("amount").cast("double")) if change == "other_type" \
        else bad.withColumn("note", F.lit("x"))
    bad.coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(Exception):
        read_strict(spark, folder, "selections").count()


def test_strict_read_accepts_the_declared_layout(spark, small_dir, tmp_path):
    from ledgerlake.sources.tables import read_strict, read_table

    folder = str(tmp_path / "landing")
    read_table(spark, small_dir, "selections").repartition(3).write.parquet(folder)
    assert read_strict(spark, folder, "selections").count() == read_table(spark, small_dir, "selections").count()


def test_strict_read_rejects_a_file_missing_a_column(spark, small_dir, tmp_path):
    from ledgerlake.sources.tables import read_strict, read_table

    good = read_table(spark, small_dir, "selections")
    folder = str(tmp_path / "landing")
    good.coalesce(1).write.parquet(folder)
    good.limit(5).drop("option_name").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(ValueError):
        read_strict(spark, folder, "selections")


def test_footers_of_many_files_are_read_by_the_executors(spark, small_dir, tmp_path, monkeypatch):
    from ledgerlake.sources import tables

    rows = tables.read_table(spark, small_dir, "tenants")
    folder = str(tmp_path / "a folder")
    rows.repartition(30).write.parquet(folder)
    looked_up = []
    describe = tables.describe
    monkeypatch.setattr(tables, "describe", lambda schema: looked_up.append(1) or describe(schema))
    assert tables.read_strict(spark, folder, "tenants").count() == rows.count()
    assert len(looked_up) == 1  # the declared schema alone: no file was looked up from the driver
    rows.drop("status").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(ValueError, match="does not match the declared tenants schema"):
        tables.read_strict(spark, folder, "tenants")
    assert len(looked_up) == 3
    assert tables.footer_schema("viewfs://store/file.parquet") is None


def parts_of_a_large_table(df):
    """The numbers of parts into which the plan of ``df`` deals rows by member."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r"hashpartitioning\(tenant_id#\d+L, member_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan)]


@pytest.mark.parametrize("job", [jobs.premium_bridge, jobs.pivot_plans, jobs.premium_by_plan], ids=lambda j: j.__name__)
def test_larger_tables_are_dealt_in_more_parts(spark, mid_dir, monkeypatch, job):
    usual = job(spark, mid_dir).collect()
    monkeypatch.setattr(relational, "PART_BYTES", 20_000)
    dealt = job(spark, mid_dir)
    assert [n > spark.sparkContext.defaultParallelism for n in parts_of_a_large_table(dealt)] == [True]
    assert sorted(dealt.collect(), key=repr) == sorted(usual, key=repr)
