"""Near duplicates: an exact Jaccard join of word-shingle sets, solved in prefix trees."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlake.llm.batches import map_batches
from ledgerlake.llm.components import connected_components
from ledgerlake.llm.prefix_tree import linked
from ledgerlake.llm.shingles import shingle_set
from ledgerlake.llm.sketch import cell_count, cell_of, in_sketch, pack_cells
from ledgerlake.session import cut_lineage

# Most shingles, over all its sets, of a cluster that one prefix tree takes (about 50 bytes each).
TREE_ITEMS = 3_000_000

# Sets per tree in larger clusters, which are split.
TREE_SETS = 1000

# Candidate lists of at most so many ids are broadcast, to read their texts where they lie; longer ones are joined.
BROADCAST_IDS = 2_000_000


def shared_start(n: int, percent: int) -> int:
    """How many of their smallest common shingles two linked sets have among the first ones of each, by set size."""
    return min((100 - percent) * n // 100 + 1, -(-percent * n // 100))


def set_starts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (``id``, ``text``) the set size ``n``, a 128-bit signature, and the start of the ordered set.

    Linked sets have at least ``need`` shingles of their starts in common.
    """
    def start():
        def step(batch: dict) -> dict:
            out: dict[str, list] = {"n": [], "s1": [], "s2": [], "need": [], "head": []}
            for text in batch["text"]:
                found = shingle_set(text or "", width)
                n = len(found)
                mark = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                least_overlap = -(-percent * n // 100)
                length = n - least_overlap + shared_start(n, percent)
                for column, value in zip(out.values(), (
                        n, int.from_bytes(mark[:8], "little", signed=True), int.from_bytes(mark[8:], "little", signed=True),
                        shared_start(least_overlap, percent), found[:length].view("int64"))):
                    column.append(value)
            return out
        return step

    long = T.LongType()
    return map_batches(docs, start, T.StructType([
        T.StructField("n", long), T.StructField("s1", long), T.StructField("s2", long), T.StructField("need", long),
        T.StructField("head", T.ArrayType(long))]), keep=("id",))


def whole_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per row of ``docs`` (``id``, ``n``, ``text``) all its hashed shingles."""
    return map_batches(docs, lambda: lambda b: {"items": [shingle_set(t or "", width).view("int64") for t in b["text"]]},
                       T.StructType([T.StructField("items", T.ArrayType(T.LongType()))]), keep=("id", "n"))


def marked_only(sets: DataFrame, sketch: np.ndarray) -> DataFrame:
    """``sets`` (``id``, ``need``, ``head``) with only those shingles in ``head`` that may be in the sketch."""
    shared = sets.sparkSession.sparkContext.broadcast(sketch)
    schema = to_arrow_schema(sets.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = batch.column("head")
            items = heads.flatten()
            marked = in_sketch(shared.value, items.to_numpy(zero_copy_only=False))
            before = np.concatenate([[0], np.cumsum(marked)])
            ends = np.concatenate([[0], np.cumsum(heads.value_lengths().to_numpy(zero_copy_only=False))])
            left = pa.ListArray.from_arrays(pa.array(before[ends], pa.int32()), items.filter(pa.array(marked)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("need"), left.cast(schema.field("head").type)], schema=schema)

    return sets.mapInArrow(run, sets.schema)


def _likely(sets: DataFrame, same: DataFrame) -> DataFrame:
    """``id`` and ``n`` of the candidates whose set starts hold enough shingles that starts of other sets hold too.

    Copies of one set do not count as others. A sketch of the shared shingles clears most sets before theirs are
    shuffled.
    """
    starts = sets.where("n > 0")
    repeated = cut_lineage(starts.select(F.explode("head").alias("item"), "s1").groupBy("item").agg(
        F.min("s1").alias("low"), F.max("s1").alias("high")).where("low <> high").select("item"))
    cells = cell_count(repeated.count())
    sketch = pack_cells(repeated.select(cell_of(F.col("item"), cells).alias("cell")), cells)
    open_sets = marked_only(starts.select("id", "need", "head"), sketch).where(F.size("head") >= F.col("need"))
    met = open_sets.select("id", "need", F.explode("head").alias("item")).join(repeated, "item").groupBy("id", "need").agg(
        F.count(F.lit(1)).alias("met"))
    likely = met.where("met >= need").select(F.col("id").alias("rep")).distinct()
    return cut_lineage(same.join(likely, "rep").select(F.col("rep").alias("id"), "n"))


def _near(texts: DataFrame, chosen: DataFrame, width: int, percent: int) -> DataFrame:
    """The chosen candidates of which at least ``percent`` of the shingles occur in another one.

    ``items`` are those shingles and ``df`` the number of candidates that hold each, both ordered by ``df``.
    """
    few = chosen.count() <= BROADCAST_IDS
    read = texts.join(F.broadcast(chosen) if few else chosen, "id")
    items = whole_sets(read, width).select(F.col("id").alias("rep"), "n", F.explode("items").alias("item"))
    common = items.groupBy("item").agg(F.count(F.lit(1)).cast("int").alias("df")).where("df > 1")
    shared = items.join(common, "item").groupBy("rep", "n").agg(
        F.array_sort(F.collect_set(F.struct("df", "item"))).alias("shared"))
    return cut_lineage(shared.where(100 * F.size("shared") >= percent * F.col("n")).select(
        "rep", "n", F.col("shared.df").alias("df"), F.col("shared.item").alias("items")))


def _tree_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links found by one prefix tree per group of ``members`` (``rep`` and the columns ``token``, ``x``, ``y``)."""
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("rep").sort_values(["n", "rep"])
        found = list(linked(((r, [(int(d) << 63) | int(i) for d, i in zip(df, items)], n) for r, n, df, items in
                             zip(rows["rep"], rows["n"], rows["df"], rows["items"])), percent))
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return members.join(sets, "rep").groupBy("token", "x", "y").applyInPandas(join, "a long, b long")


def _split_links(held: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within clusters too large for one tree; ``held`` says which candidates share which ``token``.

    First every candidate meets those that share its rarest token, dealt into trees by
    chance, each with the token's ``hub``. Tokens whose holders are then still in several
    components are cut into blocks, and a tree for every two blocks compares the rest.
    """
    split = F.ceil(F.col("held") / TREE_SETS).cast("int")
    rarest = held.groupBy("rep").agg(F.min_by(F.struct("token", "held", "hub"), F.struct("held", "token")).alias("g")).select(
        "rep", "g.*")
    first = rarest.select("token", "rep", F.pmod(F.xxhash64("rep"), split).cast("int").alias("x"), F.lit(0).alias("y"))
    hubs = rarest.select("token", "held", F.col("hub").alias("rep")).distinct().select(
        "token", "rep", F.explode(F.sequence(F.lit(0), split - 1)).alias("x"), F.lit(0).alias("y"))
    links = cut_lineage(_tree_links(first.unionByName(hubs), sets, percent))
    groups = connected_components(links).withColumnRenamed("node", "rep")
    labelled = held.join(groups, "rep", "left").select("token", "held", "rep", F.coalesce("component", "rep").alias("g"))
    mixed = labelled.groupBy("token").agg(F.min("g").alias("g1"), F.max("g").alias("g2")).where("g1 <> g2").select("token")
    block = F.pmod(F.xxhash64("rep"), split).cast("int")
    rest = labelled.join(mixed, "token").select("token", "rep", block.alias("own"), F.explode(
        F.sequence(F.lit(0), split - 1)).alias("other")).select(
        "token", "rep", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    return cut_lineage(links.unionByName(_tree_links(rest, sets, percent)))


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents link when 100 times the intersection of their ``width``-word shingle
    sets is at least ``percent`` times the union; groups are what links connect.

    Documents with equal sets are one candidate. Linked sets have many of their
    smallest hashed shingles in common, so a first count over the start of each set leaves the few documents
    that can have a partner. Their whole sets are ordered by how many candidates hold a shingle, rare ones first.
    Linked ones share a shingle among the rarest of each; documents that such shingles connect form a
    cluster, and one prefix tree finds its links. Clusters above ``TREE_ITEMS`` are solved in several trees.

    Returns ``id_col``, ``n_shingles`` and ``component_id`` (smallest id of the group). Null texts and texts
    without words have no shingles and link with nothing. Repeated rows stay repeated. An empty table gives no rows.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    sets = cut_lineage(set_starts(texts, width, percent))
    same = cut_lineage(sets.where("n > 0").groupBy("s1", "s2").agg(F.min("id").alias("rep"), F.first("n").alias("n")))
    chosen = _likely(sets, same)
    near = _near(texts, chosen, width, percent)

    # The rarest shingles of a set, of which linked sets share one, less those that no other set holds.
    reach = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("items"))
    tokens = near.select("rep", F.explode(F.slice("items", 1, F.greatest(reach, F.lit(0)).cast("int"))).alias("token"))
    holders = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("held"), F.min("rep").alias("hub")).where("held > 1")
    held = cut_lineage(tokens.join(holders, "token"))

    # Candidates that a chain of such shingles connects; all partners of a set are in its cluster.
    clusters = connected_components(held.select(F.col("rep").alias("a"), F.col("hub").alias("b"))).select(
        F.col("node").alias("rep"), F.col("component").alias("cluster"))
    weights = clusters.join(near.select("rep", F.size("items").alias("held")), "rep")
    large = cut_lineage(weights.groupBy("cluster").agg(F.sum("held").alias("held")).where(F.col("held") > TREE_ITEMS))
    whole = clusters.join(large, "cluster", "left_anti").select(
        F.col("cluster").alias("token"), "rep", F.lit(0).alias("x"), F.lit(0).alias("y"))
    links = cut_lineage(_tree_links(whole, near, percent))
    if not large.isEmpty():
        in_large = cut_lineage(held.join(clusters.join(large.select("cluster"), "cluster"), "rep").drop("cluster"))
        links = links.unionByName(_split_links(in_large, near, percent))
    groups = connected_components(links)
    label = F.coalesce("component", "rep")

    classes = same.join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "s1", "s2", label.alias("component_id"))
    return sets.select("id", "n", "s1", "s2").join(classes, ["s1", "s2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id."""
    dropped = jaccard_groups(docs, id_col=id_col, **options).where(f"`{id_col}` <> component_id").select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
