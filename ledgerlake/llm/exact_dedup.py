"""Exact duplicates by sorting whole texts until equal ones are neighbours."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import with_doc

# Characters of a text that the sampled range splitters see, which bounds what the driver holds.
HEAD_CHARS = 32


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: Sequence[str] | None = None, normalise: Callable[[Column], Column] = lambda c: c,
                     keep_largest: bool = False) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Rows are dealt by sampled splitters over the start of the text, sorted by
    the whole normalised text within their partition, and compared with their
    neighbours in full. A text with more copies than a quarter of a partition
    is sorted in several runs; there are at most four such texts per
    partition, so their totals, found by a grouped count that merges copies
    before its shuffle, are broadcast.

    Returns ``doc`` (the columns in ``carry``, all by default), ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. A null text equals
    an empty one. The row with the smallest id stays, or the largest with
    ``keep_largest``; of repeated rows with that id one stays. Null ids stay
    only when the group has no other. An empty table gives no rows.
    """
    spark = docs.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    best = F.max if keep_largest else F.min
    body = normalise(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    rows = with_doc(docs, carry or docs.columns, id=F.col(f"`{id_col}`"), body=body, code=F.xxhash64(body))

    sizes = rows.groupBy("code").agg(F.count(F.lit(1)).alias("copies"))
    total = docs.count()
    run_rows = max(100, total // (4 * parts))
    hot = sizes.where(F.col("copies") > run_rows).select(
        "code", F.ceil(F.col("copies") / run_rows).cast("int").alias("runs")).collect()
    hot_runs = spark.createDataFrame([tuple(r) for r in hot], "code long, runs int")

    rows = rows.join(F.broadcast(hot_runs), "code", "left").select(
        "doc", "id", "body", "code", F.substring("body", 1, HEAD_CHARS).alias("head"),
        F.coalesce(F.pmod(F.xxhash64("id", F.lit(1)), F.col("runs")), F.lit(0)).alias("run"))
    dealt = rows.repartitionByRange(parts, "head", "code", "run")
    equal = Window.partitionBy("head", "code", "run", "body")
    first = F.col("id").desc_nulls_last() if keep_largest else F.col("id").asc_nulls_last()
    compared = dealt.select(
        "doc", "id", "code", F.sha2("body", 256).alias("text_sha256"),
        F.row_number().over(equal.orderBy(first)).alias("place"),
        best("id").over(equal).alias("run_keep"), F.count(F.lit(1)).over(equal).alias("run_size"))

    totals = rows.join(F.broadcast(hot_runs), "code", "left_semi").groupBy("body").agg(
        best("id").alias("all_keep"), F.count(F.lit(1)).alias("all_size")).select(
        F.sha2("body", 256).alias("text_sha256"), "all_keep", "all_size")
    keep = F.coalesce("all_keep", "run_keep")
    return compared.join(F.broadcast(totals), "text_sha256", "left").select(
        "doc", keep.alias("keep_id"), F.coalesce("all_size", "run_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("id").eqNullSafe(keep)).alias("kept"), "text_sha256")
