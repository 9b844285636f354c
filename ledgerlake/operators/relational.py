"""Relational building blocks shared by the domain operators.

Most relational work is a single built-in call (``join``, ``groupBy``,
``where``); these helpers cover the recurring shapes: newest row per key,
first n rows per key, and a preferred row by ranked conditions.

Broadcast policy: ``broadcast_dimension`` is used on tables whose size is
bounded by the number of tenants, periods, profiles, roles or menu nodes
(slowly growing dimensions, thousands of rows), and it checks the size
before hinting (see ``is_dimension``). Beyond the limit the join is left
to Spark, which picks a sort-merge join, or a broadcast when adaptive
execution measures a small side at run time. Tables that grow with the data
(selections, loads, log rows, grants) and aggregates computed from them are
never hinted; adaptive execution sees their real size after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage


# Largest dimension that is hinted for broadcast, in rows and in bytes of their text form, so that wide rows are not
# sent to every executor because they are few.
DIMENSION_ROW_LIMIT, DIMENSION_BYTE_LIMIT = 1_000_000, 128 << 20

# A plan whose estimated size in bytes is within this needs no count.
DIMENSION_BYTES = 32 << 20

# Bytes of a table's files that go to one part when its rows are dealt by key.
PART_BYTES = 8 << 20

# Spark gives tables of unknown size a larger estimate than this.
UNKNOWN_BYTES = 1 << 50


def is_dimension(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> bool:
    """Whether ``df`` is small enough to send to every executor.

    Spark's own estimate, from the sizes of the files behind ``df``, settles most cases without a job. It
    overrates joins, so a larger estimate is checked by measuring at most ``max_rows + 1`` rows.
    """
    estimate = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if estimate <= DIMENSION_BYTES:
        return True
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(F.length(F.to_json(F.struct("*"))))).first()
    return rows <= max_rows and (size or 0) <= DIMENSION_BYTE_LIMIT


def broadcast_dimension(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast of ``df`` if its size is within the dimension bound (see the module policy)."""
    return F.broadcast(df) if is_dimension(df, max_rows) else df


def table_bytes(df: DataFrame) -> int:
    """The size of the tables that ``df`` reads, as Spark estimates it from their files."""
    tables = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(tables.apply(i).stats().sizeInBytes())) for i in range(tables.size()))


def deal_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt to tasks by ``keys``, in more parts the larger its tables are.

    Adaptive execution merges shuffled parts up to a size that suits one sort or hash table. Where several follow in the
    same task they need many times that memory, so large tables get a fixed number of smaller parts.
    """
    size = table_bytes(df)
    parts = size // PART_BYTES
    if size > UNKNOWN_BYTES or parts <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(parts, *keys)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key under ``order`` (newest first when ordered descending)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  rank_col: str = "pos") -> DataFrame:
    """The first ``n`` rows of each key under ``order``, numbered 1..n in ``rank_col``.

    A literal ``n`` lets Spark apply a per-partition group limit before the
    shuffle, so each key ships at most ``n`` rows from every task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def preference(*conditions: Column) -> list[Column]:
    """Sort keys that put rows meeting earlier conditions first."""
    return [F.when(c, 0).otherwise(1) for c in conditions]


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "pos", start: int = 1) -> DataFrame:
    """Number all rows ``start, start+1, ...`` in ``order`` without a single-task window.

    Rows are range-partitioned on ``order`` and numbered within their
    partition; each partition's offset is the row count of the partitions
    before it, taken from a table with one row per partition. The ranged
    rows are checkpointed first so that the partition each row lands in is
    fixed for both uses. ``order`` must be a total order (end it with a
    unique key) for the numbering to be deterministic.
    """
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_c"))
    # One row per partition, so this ordering is tiny.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_c").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
    )
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_off") + F.col("_local") + F.lit(start - 1)).cast("long")).drop(
        "_part", "_local", "_off")
