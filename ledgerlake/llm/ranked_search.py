"""Ranked lexical search for many queries at once: sums over terms that queries share are computed once per document."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import summarise_partitions

# Queries answered in one pass over the corpus; more are answered in several passes.
QUERIES_AT_ONCE = 2000

# Partial sums that a task holds at once, over all queries and the documents in hand.
CELLS = 4_000_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are folded.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

# Stands for a null id, which comes last among equal scores.
_NO_ID = (1 << 63) - 1

_TOTALS = T.StructType([T.StructField("term", T.LongType()), T.StructField("n", T.LongType())])


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def shared_sums(queries: list[list[int]], terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Replace terms that several queries hold together by common sums.

    ``queries`` are lists of distinct term numbers below ``terms``. Returns the sums, each of two earlier terms or
    sums and numbered on from ``terms``, and what remains to be added for every query. Terms are ordered by how many
    queries hold them, so that shared ones are neighbours; neighbours that two queries share are merged until none are
    left.
    """
    held = Counter(t for q in queries for t in q)
    rest = [sorted(q, key=lambda t: (-held[t], t)) for q in queries]
    sums: dict[tuple[int, int], int] = {}
    while True:
        together = Counter(pair for q in rest for pair in zip(q, q[1:]))
        if not any(times > 1 for times in together.values()):
            return list(sums), rest
        for k, q in enumerate(rest):
            merged: list[int] = []
            at = 0
            while at < len(q):
                pair = tuple(q[at:at + 2])
                if together[pair] > 1:
                    merged.append(sums.setdefault(pair, terms + len(sums)))
                    at += 2
                else:
                    merged.append(q[at])
                    at += 1
            rest[k] = merged


class TopScores:
    """The ``k`` best documents of every query so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.least = np.ones(queries, dtype=np.int64)
        self.query, self.score, self.doc = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores`` has a row for each query and a column for each of ``docs``."""
        query, column = np.nonzero(scores >= self.least[:, None])
        if not len(query):
            return
        query = np.concatenate([self.query, query])
        score = np.concatenate([self.score, scores[query[len(self.query):], column]])
        doc = np.concatenate([self.doc, docs[column]])
        order = np.lexsort((doc, -score, query))
        query = query[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[place < self.k]
        self.least[query[place == self.k - 1]] = score[order[place == self.k - 1]]
        self.query, self.score, self.doc = query[place < self.k], score[kept], doc[kept]


def corpus_totals(texts: DataFrame, vocabulary: dict[bytes, int]) -> dict[int, int]:
    """Documents that hold each term of the vocabulary; at -1 those with any term, at -2 all their terms."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[dict]) -> Iterator[dict]:
        known, found = shared.value, Counter()
        for batch in batches:
            for text in batch["text"]:
                terms = terms_of(text)
                found[-1] += bool(terms)
                found[-2] += len(terms)
                found.update(known[t] for t in known.keys() & set(terms))
        yield {"term": list(found.keys()), "n": list(found.values())}

    return dict(summarise_partitions(texts.select("text"), count, _TOTALS).groupBy("term").agg(F.sum("n")).collect())


def match_schema(id_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("item", id_type), T.StructField("doc", T.LongType()),
                         T.StructField("score", T.LongType())])


def _rank(texts: DataFrame, queries: dict, k: int, id_type: T.DataType) -> DataFrame:
    """The best documents of each task for ``queries``, a mapping of ids to sets of terms."""
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*queries.values())))}
    totals = corpus_totals(texts, vocabulary)
    docs, terms = totals.get(-1, 0), totals.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * totals.get(i, 0) + 1))) for i in range(len(vocabulary))],
                       dtype=np.int64)
    sums, rest = shared_sums([[vocabulary[t] for t in held] for held in queries.values()], len(vocabulary))
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, weights, sums, rest, list(queries)))
    schema = match_schema(id_type)

    def search(batches: Iterator[dict]) -> Iterator[dict]:
        known, weight, pairs, left, names = shared.value
        nodes = len(known) + len(pairs)
        added = np.array([n for q in left for n in q])
        starts = np.cumsum([0] + [len(q) for q in left[:-1]])
        at_once = max(1, CELLS // (nodes + len(added)))
        best = TopScores(len(names), k)
        for batch in batches:
            for at in range(0, len(batch["text"]), at_once):
                part = batch["text"][at:at + at_once]
                partial = np.zeros((nodes, len(part)), dtype=np.int64)
                for column, text in enumerate(part):
                    words = terms_of(text)
                    times = Counter(words)
                    found = [(known[t], times[t]) for t in known.keys() & times.keys()]
                    if found:
                        term, tf = np.array(found, dtype=np.int64).T
                        damped = 10 + 90 * len(words) * docs // terms
                        partial[term, column] = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * damped))
                for node, (a, b) in enumerate(pairs, len(known)):
                    np.add(partial[a], partial[b], out=partial[node])
                best.add(np.add.reduceat(partial[added], starts, axis=0),
                         np.array(batch["id"][at:at + at_once], dtype=np.int64))
        yield {"item": [names[q] for q in best.query], "doc": best.doc, "score": best.score}

    return summarise_partitions(texts, search, schema)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best, over all documents.

    A term of the item adds its weight, which falls with the share of documents that hold it, times a
    saturating function of its occurrences, damped in documents longer than the mean. All but the weights' logarithm
    is integer arithmetic, so ranks do not depend on how the corpus is partitioned.

    Items are read in blocks of about ``QUERIES_AT_ONCE``. Term sets that items of a block share become common partial
    sums; a task computes each sum once per document, adds up the items along them, and hands on only its ``k`` best
    documents per item.

    Returns ``item_id``, ``rank`` (from 1; equal scores by ascending id, null ids last), ``doc_id`` and ``score``,
    above 0. Rows that repeat an item's id add their terms to it; items without terms, or whose terms no document
    holds, have no rows. Repeated documents are ranked each. An empty table on either side gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(_NO_ID)).alias("id"),
                        F.col(f"`{text_col}`").alias("text"))
    asked = items.select(F.col(f"`{item_col}`").alias("item"), F.col(f"`{item_text_col}`").alias("text"))
    id_type = asked.schema["item"].dataType
    blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    found = []
    for block in range(blocks):
        queries: dict = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect():
            queries.setdefault(item, set()).update(terms_of(text))
        queries = {item: terms for item, terms in queries.items() if terms}
        if queries:
            found.append(_rank(texts, queries, k, id_type))
    if not found:
        found.append(docs.sparkSession.createDataFrame([], match_schema(id_type)))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias("item_id"), "rank", F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), "score")
