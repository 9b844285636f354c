"""How text filters interact: what each removes, alone and after others, in every order of applying them."""

from __future__ import annotations

from itertools import permutations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import map_batches
from ledgerlake.llm.sketch import cell_count, cell_of, in_sketch, pack_cells
from ledgerlake.session import cut_lineage

# Filters by letter: too short, too few distinct words, too many capitals, symbols, copy of an earlier text.
FILTERS = "ABCDE"
SYMBOLS = "#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


def failures(text: str) -> int:
    """The filters A to D that ``text`` fails, as bits."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1 | (100 * capitals > 2 * len(text)) << 2
            | any(s in text for s in SYMBOLS) << 3)


def repeat_sketch(texts: DataFrame) -> np.ndarray:
    """The cells that two texts or more fall into; each text has two cells, and equal texts have the same.

    Every task counts the cells of its own texts, and the counts are added up. A text with a cell of its own is unique.
    In a corpus too large for the sketch it clears fewer texts; the others are compared in full anyway.
    """
    cells = cell_count(texts.count())
    own = F.array_distinct(F.array(cell_of(F.col("code"), cells), cell_of(F.shiftright("code", 32), cells)))
    crowded = texts.select(F.explode(own).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return pack_cells(crowded, cells)


def filter_masks(texts: DataFrame) -> DataFrame:
    """``id``, ``part`` and the ``mask`` of failed filters of every row of ``texts`` (``id``, ``part``, ``text``, ``code``)."""
    shared = texts.sparkSession.sparkContext.broadcast(repeat_sketch(texts))

    def start():
        sketch = shared.value

        def step(batch: dict) -> dict:
            code = np.array(batch["code"], dtype=np.int64)
            crowded = in_sketch(sketch, code) & in_sketch(sketch, code >> 32)
            return {"failed": [failures(t) for t in batch["text"]],
                    "again": [t if c else None for t, c in zip(batch["text"], crowded)]}
        return step

    rows = texts.select("id", "part", F.col("code").alias("own"), "text", "code")
    judged = cut_lineage(map_batches(rows, start, T.StructType([
        T.StructField("failed", T.IntegerType()), T.StructField("again", T.StringType())]), keep=("id", "part", "own")))
    firsts = judged.where("again IS NOT NULL AND id IS NOT NULL").groupBy("again").agg(F.min("id").alias("id")).select(
        "id", F.xxhash64("again").alias("own"), F.lit(True).alias("first")).distinct()
    copy = F.col("again").isNotNull() & F.col("id").isNotNull() & F.col("first").isNull()
    return judged.join(firsts, ["id", "own"], "left").select(
        "id", "part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("mask"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """What five text filters remove in every order, per part of the corpus.

    A document fails A with under 200 words, B when fewer than half its words are distinct, C when more than 2
    percent of its characters are A-Z, D when it holds one of ``SYMBOLS``, and E when a document with a smaller id
    has the same text. A sketch of all texts clears those that are surely unique; only the rest is shuffled to compare
    texts in full. Documents are then counted by the set of filters they fail, and all figures are sums of those counts.

    Returns a row per part, order of the filters (``filter_order``) and ``step``: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing the step's filter, removed before), ``unique_fails`` (failing it alone),
    ``good_lost`` and ``toxic_lost`` (removed here, labelled so), and ``shapley``: what the filter removes, summed
    over all orders.

    Null texts are empty ones, and null parts form the part "". A null id has no smaller or larger ones. Repeated rows
    count each and are not copies of each other; a label holds when any of a document's label rows says so. An empty
    table gives no rows.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                        F.coalesce(F.col(f"`{part_col}`"), F.lit("")).alias("part"), text.alias("text"),
                        F.xxhash64(text).alias("code"))
    known = labels.groupBy(F.col(f"`{id_col}`").cast("long").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = filter_masks(texts).join(known, "id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    # At most 32 sets of failed filters per part.
    held = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("held"))
    orders = F.lit(["".join(p) for p in permutations(FILTERS)])
    steps = held.select("part", "held", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    def bits(letters: Column) -> Column:
        return sum((F.when(F.contains(letters, F.lit(f)), 1 << k).otherwise(0) for k, f in enumerate(FILTERS)), F.lit(0))

    steps = steps.select("*", bits(F.expr("left(filter_order, step - 1)")).alias("before"),
                         bits(F.expr("substring(filter_order, step, 1)")).alias("own"))

    def total(value, condition) -> Column:
        return F.aggregate(F.filter("held", condition), F.lit(0).cast("long"), lambda found, x: found + value(x))

    def fails(x: Column, filters: str) -> Column:
        return x["mask"].bitwiseAND(F.col(filters)) != 0

    def removed(x: Column) -> Column:
        return fails(x, "own") & ~fails(x, "before")

    def number(x: Column) -> Column:
        return x["docs"]

    every_order = len(list(permutations(FILTERS)))
    return steps.select(
        "part", "filter_order", "step",
        total(number, lambda x: ~fails(x, "own") & ~fails(x, "before")).alias("kept"),
        total(number, removed).alias("removed"),
        total(number, lambda x: fails(x, "own") & fails(x, "before")).alias("redundant"),
        total(number, lambda x: x["mask"] == F.col("own")).alias("unique_fails"),
        total(lambda x: x["good"], removed).alias("good_lost"),
        total(lambda x: x["toxic"], removed).alias("toxic_lost"),
        # Each filter that a document fails comes first in an equal share of the orders.
        total(lambda x: x["docs"] * (F.lit(every_order) / F.bit_count(x["mask"])).cast("long"),
              lambda x: fails(x, "own")).alias("shapley"))
