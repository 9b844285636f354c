"""Shared relational helpers against their single-window definitions."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators.relational import number_rows


def test_number_rows_equals_one_global_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        F.col("id"), (F.col("id") * 7919 % 101).alias("k"), F.when(F.col("id") % 13 == 0, None)
        .otherwise(F.col("id") % 5).alias("maybe"))
    order = [F.col("k").desc(), F.col("maybe").asc_nulls_first(), F.col("id")]
    got = {r.id: r.pos for r in number_rows(df, order, "pos", 10).collect()}
    want = {r.id: r.pos for r in df.select("id", (F.row_number().over(Window.orderBy(*order)) + 9).alias("pos"))
            .collect()}
    assert got == want


def test_number_rows_on_empty_input(spark):
    df = spark.range(0).select(F.col("id"))
    assert number_rows(df, [F.col("id")]).count() == 0


def test_few_but_wide_rows_are_no_dimension(spark, monkeypatch):
    from ledgerlake.operators import relational

    monkeypatch.setattr(relational, "DIMENSION_BYTES", 0)
    monkeypatch.setattr(relational, "DIMENSION_BYTE_LIMIT", 10_000)
    assert relational.is_dimension(spark.range(100))
    assert not relational.is_dimension(spark.range(20).selectExpr("id", "sequence(0, 1000) AS cells"))


def test_checkpoints_go_with_the_results_that_need_them(spark):
    import gc
    import glob
    import time
    from urllib.parse import urlparse

    from ledgerlake.session import cut_lineage

    root = urlparse(spark.sparkContext.getCheckpointDir()).path
    kept, dropped = cut_lineage(spark.range(10)), None
    before = set(glob.glob(f"{root}/*/rdd-*") + glob.glob(f"{root}/rdd-*"))
    dropped = cut_lineage(spark.range(20))
    new = set(glob.glob(f"{root}/*/rdd-*") + glob.glob(f"{root}/rdd-*")) - before
    assert len(new) == 1
    del dropped
    until = time.time() + 30
    while os.path.exists(next(iter(new))) and time.time() < until:
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
    assert not os.path.exists(next(iter(new))) and kept.count() == 10
