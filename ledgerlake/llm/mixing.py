"""Mix sources to target weights: budgets down a tree, then a prefix of seeded epochs per leaf."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.batches import with_doc
from ledgerlake.session import cut_lineage

# An epoch's shuffled order is cut into 2 ** (64 - SLICE_SHIFT) slices; only the slice in which a budget ends is sorted.
SLICE_SHIFT = 52

# Most leaves, in rows, whose drawing plan is broadcast; a larger plan is joined by Spark's choice.
BROADCAST_LEAVES = 200_000


def leaf_budgets(supply: DataFrame, levels: Sequence[str], total: float | Column, max_epochs: int) -> DataFrame:
    """Token budget of every leaf of the tree spelled by ``levels``.

    ``supply`` has one row per leaf: the level columns, ``tokens`` available
    and one weight column ``<level>_weight`` per level. A node can take at most
    ``max_epochs`` passes over its tokens. At each node the budget goes to the
    children by weight; what a full child cannot take goes to its siblings,
    and only what all siblings together cannot take reaches the next level
    up. Children of weight 0 get nothing.
    """
    usable = F.when(F.greatest(*[F.when(F.col(f"{lv}_weight") > 0, 0).otherwise(1) for lv in levels], F.lit(0)) == 0,
                    F.col("tokens") * F.lit(max_epochs)).otherwise(F.lit(0)).cast("double")
    nodes = supply.withColumn("room", usable)
    nodes = nodes.crossJoin(F.broadcast(nodes.agg(F.sum("room").alias("all_room")))).withColumn("budget", F.least(
        F.lit(total).cast("double") if not isinstance(total, Column) else total.cast("double"), "all_room")).drop("all_room")
    for depth, level in enumerate(levels):
        above = list(levels[:depth])
        children = nodes.groupBy(*above, level).agg(
            F.sum("room").alias("child_room"), F.max(f"{level}_weight").cast("double").alias("w"),
            F.max("budget").alias("parent_budget"))
        siblings = Window.partitionBy(*(above or [F.lit(0)]))
        open_child = (F.col("w") > 0) & (F.col("child_room") > 0)
        children = children.withColumn("w", F.when(open_child, F.col("w")).otherwise(F.lit(0.0))).withColumn(
            "full_at", F.when(open_child, F.col("child_room") / F.col("w")).otherwise(F.lit(0.0)))
        by_fill = siblings.orderBy("full_at", level).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        # The pour that fills this child exactly: full children hold their room, the others their weight's share.
        children = children.withColumn("held", F.sum("child_room").over(by_fill)).withColumn(
            "rest", F.sum("w").over(siblings) - F.sum("w").over(by_fill))
        children = children.withColumn("is_full", F.col("held") + F.col("full_at") * F.greatest("rest", F.lit(0.0))
                                       <= F.col("parent_budget"))
        spare = F.col("parent_budget") - F.sum(F.when(F.col("is_full"), F.col("child_room")).otherwise(0.0)).over(siblings)
        share = F.sum(F.when(~F.col("is_full"), F.col("w")).otherwise(0.0)).over(siblings)
        children = children.withColumn("child_budget", F.when(F.col("is_full"), F.col("child_room")).when(
            share > 0, F.least("child_room", spare * F.col("w") / share)).otherwise(0.0))
        keys = [*above, level]
        nodes = nodes.drop("budget").join(children.select(*keys, F.col("child_budget").alias("budget")), keys)
    return nodes.withColumn("budget", F.floor(F.col("budget") + F.lit(1e-6)))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
                total_share: float, max_epochs: int, seed: int, id_col: str = "doc_id", text_col: str = "text",
                carry: Sequence[str] | None = None) -> DataFrame:
    """Documents drawn so that each leaf of the source tree meets its token budget.

    ``levels`` names the tree's levels from the top with the column that
    gives a document's branch; ``weights`` holds weights by branch for each
    level (1.0 where a branch is not listed). Words count as tokens, and the
    mix holds ``total_share`` times the words of the corpus. A leaf is read in
    epochs, each in its own seeded order: whole epochs first, then the
    shortest prefix of the next epoch that reaches the budget. Running totals
    over slices of that order find the slice in which the budget ends, only
    that slice is sorted, and a document is then drawn or not by comparing
    its place with the leaf's last one, without moving any text.

    Returns one row per draw: ``doc`` (columns in ``carry``), the levels,
    ``epoch`` from 0, ``tokens``, and ``budget`` of the leaf. Null branches form
    a branch named ``(none)``. Documents without words come with each whole
    epoch and where they fall inside the prefix; a leaf without any words is
    left out. Rows that repeat an id share their place and are drawn together.
    An empty table gives no rows.
    """
    names = list(levels)
    key, tokens = F.col(f"`{id_col}`"), word_count(F.col(f"`{text_col}`"))
    branches = {k: F.coalesce(c.cast("string"), F.lit("(none)")) for k, c in levels.items()}
    rows = with_doc(docs, carry or docs.columns, id=key, tokens=tokens, **branches)
    slim = cut_lineage(docs.select(key.alias("id"), tokens.alias("tokens"), *[c.alias(k) for k, c in branches.items()]))

    def weight(level: str) -> Column:
        out = F.lit(1.0)
        for branch, w in weights.get(level, {}).items():
            out = F.when(F.col(level) == branch, F.lit(float(w))).otherwise(out)
        return out.alias(f"{level}_weight")

    supply = slim.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = slim.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0] * total_share
    leaves = cut_lineage(leaf_budgets(supply.select(*names, "tokens", *[weight(lv) for lv in names]),
                                      names, total, max_epochs).where("tokens > 0").select(
        *names, "budget", F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("whole"),
        (F.col("budget") % F.col("tokens")).cast("long").alias("rest")))
    small = leaves.count() <= BROADCAST_LEAVES

    def planned(df: DataFrame, plan: DataFrame) -> DataFrame:
        joined = df.join(F.broadcast(plan) if small else plan, names)
        return joined.withColumn("place", F.xxhash64("id", "whole", F.lit(seed)))

    part = planned(slim, leaves.where("rest > 0")).withColumn("slice", F.shiftright("place", SLICE_SHIFT))
    per_slice = part.groupBy(*names, "slice", "rest").agg(F.sum("tokens").alias("held"))
    before = F.sum("held").over(Window.partitionBy(*names).orderBy("slice")) - F.col("held")
    ending = per_slice.withColumn("before", before).where("before < rest and before + held >= rest").select(
        *names, "slice", "before")
    in_order = Window.partitionBy(*names).orderBy("place", "id")
    reached = F.col("before") + F.sum("tokens").over(in_order) - F.col("tokens")
    last = part.join(F.broadcast(ending) if small else ending, [*names, "slice"]).withColumn(
        "reached", reached).where("reached < rest").groupBy(*names).agg(
        F.max(F.struct("place", "id")).alias("last_place"))
    plan = cut_lineage(leaves.join(last, names, "left"))

    in_prefix = F.coalesce(F.struct("place", "id") <= F.col("last_place"), F.lit(False))
    epochs = F.filter(F.sequence(F.lit(0), F.col("whole")), lambda e: (e < F.col("whole")) | in_prefix)
    return planned(rows, plan).select("doc", *names, F.explode(epochs).alias("epoch"), "tokens", "budget")
