"""Repeated passages: word windows that also stand earlier in the corpus, found in compressed phrase indexes.

Equal windows have the same anchor, the smallest hashed word run inside them. Anchors deal the
text into shards: a shard holds every passage around its anchors, so all copies of a window meet in one shard.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import map_batches, summarise_partitions, with_doc
from ledgerlake.llm.fm_index import PhraseIndex
from ledgerlake.llm.shingles import hashed_words, run_hashes
from ledgerlake.session import cut_lineage

# Words of an anchor.
ANCHOR_WORDS = 5

# An anchor with more occurrences has its windows dealt one by one, so that no shard holds all text around it.
HOT_ANCHOR = 5000

# Bytes of text after which a shard closes its index and starts another one; an anchor's passages stay together.
INDEX_BYTES = 2_000_000

# Passages that a task holds back to merge copies before they are shuffled.
MERGED_PASSAGES = 50_000

# Stands for a null id, which comes before all others.
_NO_ID = -(1 << 63)

_LONG = T.LongType()
PASSAGE = T.StructType([T.StructField("shard", _LONG), T.StructField("body", T.BinaryType()), T.StructField("id", _LONG),
                        T.StructField("row", _LONG), T.StructField("start", _LONG)])
FIRST = T.StructType([T.StructField("row", _LONG), T.StructField("start", _LONG), T.StructField("windows", _LONG)])
KEPT = T.StructType([T.StructField("n_words", _LONG), T.StructField("n_removed", _LONG),
                     T.StructField("kept_text", T.StringType())])


def anchor_runs(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of every run of neighbouring windows that share one, the run's first window and its length."""
    windows = len(words) - width + 1
    if windows < 1:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    size = min(ANCHOR_WORDS, width)
    grams = run_hashes(words, size)
    place = np.arange(windows) + np.lib.stride_tricks.sliding_window_view(grams, width - size + 1).argmin(axis=1)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
    return grams[place[starts]].view(np.int64), starts, np.diff(np.append(starts, windows))


def text_anchors(texts: DataFrame, width: int) -> DataFrame:
    """The anchors of every row, repeats included."""
    def start():
        return lambda batch: {"anchors": [anchor_runs(hashed_words((t or "").encode("utf-8", "surrogatepass"))[2], width)[0]
                                          for t in batch["text"]]}
    added = T.StructType([T.StructField("anchors", T.ArrayType(_LONG))])
    return map_batches(texts.select("row", "text"), start, added, keep=("row",))


class FirstPlaces:
    """Passages with the first place that each was seen at."""

    def __init__(self):
        self.best: dict[tuple[int, bytes], tuple[int, int, int]] = {}
        self.ties: list[tuple[int, bytes, int, int, int]] = []

    def __len__(self) -> int:
        return len(self.best) + len(self.ties)

    def add(self, shard: int, body: bytes, doc_id: int, row: int, start: int) -> bool:
        """Whether the passage is new."""
        place = (doc_id, start, row)
        held = self.best.setdefault((shard, body), place)
        if held is place:
            return True
        if place[:2] < held[:2]:
            self.best[shard, body] = place
        elif place[:2] == held[:2] and row != held[2]:
            self.ties.append((shard, body, doc_id, row, start))  # another text under the same id
        return False

    def take(self) -> dict[str, tuple]:
        """All passages as columns; none are left."""
        rows = [(shard, body, doc_id, row, start) for (shard, body), (doc_id, start, row) in self.best.items()] + self.ties
        self.best, self.ties = {}, []
        return dict(zip(PASSAGE.names, zip(*rows))) if rows else {c: () for c in PASSAGE.names}


def shared_passages(candidates: DataFrame, width: int) -> DataFrame:
    """The text around every repeated anchor, with its shard and place; of equal ones in a task, the first."""
    def passages(batch: dict) -> Iterator[tuple[int, bytes, int, int, int]]:
        for text, doc_id, row, shared, hot in zip(*(batch[c] for c in ("text", "id", "row", "shared", "hot"))):
            data = (text or "").encode("utf-8", "surrogatepass")
            starts, ends, words = hashed_words(data)
            anchors, first, count = anchor_runs(words, width)
            in_hot = np.isin(anchors, np.array(hot, dtype=np.int64))
            for k in np.flatnonzero(np.isin(anchors, np.array(shared, dtype=np.int64)) & ~in_hot):
                at, last = int(first[k]), int(first[k] + count[k]) + width - 2
                yield int(anchors[k]), data[starts[at]:ends[last]], doc_id, row, at
            if in_hot.any():
                windows = run_hashes(words, width).view(np.int64)
                for at in np.flatnonzero(np.repeat(in_hot, count)).tolist():
                    yield int(windows[at]), data[starts[at]:ends[at + width - 1]], doc_id, row, at

    def run(batches: Iterator[dict]) -> Iterator[dict]:
        held = FirstPlaces()
        for batch in batches:
            for passage in passages(batch):
                held.add(*passage)
                if len(held) >= MERGED_PASSAGES:
                    yield held.take()
        yield held.take()

    return summarise_partitions(candidates, run, PASSAGE)


def first_windows(bodies: Sequence[bytes], ids: np.ndarray, rows: np.ndarray, starts: np.ndarray, width: int) -> dict:
    """Runs of windows that stand nowhere earlier, among passages that hold all copies of their windows."""
    at, _, words = hashed_words(b" ".join(bodies))
    sizes = np.diff(np.searchsorted(at, np.cumsum([0] + [len(b) + 1 for b in bodies])))
    kinds, codes = np.unique(words, return_inverse=True)
    ends = np.cumsum(sizes + 1)
    text = np.zeros(ends[-1], dtype=np.int64)  # 0 stands behind every passage
    owner = np.repeat(np.arange(len(bodies)), sizes + 1)
    offset = np.arange(len(text)) - (ends - sizes - 1)[owner]
    text[offset < sizes[owner]] = codes + 1
    index = PhraseIndex(text, len(kinds) + 1, width)

    last = np.flatnonzero((offset >= width - 1) & (offset < sizes[owner]))
    length, low, high = index.matching_statistics(last)
    # Places in corpus order: the id, then the word where a window starts.
    place = np.unique(ids, return_inverse=True)[1][owner] << 40 | (starts[owner] + offset)
    repeated = length == width
    low, group = np.unique(low[repeated], return_index=True)
    high = high[repeated][group]
    in_order = np.append(place[index.order], 0)
    earliest = np.minimum.reduceat(in_order, np.stack([low, high], axis=1).ravel())[::2] if len(low) else low
    counts = high - low
    members = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    firsts = index.order[members[in_order[members] == np.repeat(earliest, counts)]]

    at = np.concatenate([last[~repeated] - width + 1, firsts])
    row, start = rows[owner[at]], starts[owner[at]] + offset[at]
    order = np.lexsort((start, row))
    row, start = row[order], start[order]
    breaks = np.flatnonzero((np.diff(row) != 0) | (np.diff(start) > 1))
    begins, finishes = (np.concatenate(x).astype(np.int64) for x in (([0], breaks + 1), (breaks, [len(at) - 1])))
    return {"row": row[begins], "start": start[begins], "windows": start[finishes] - start[begins] + 1}


def index_shards(passages: DataFrame, width: int) -> DataFrame:
    """Where windows stand for the first time, by one phrase index after another over the passages of each shard."""
    def run(batches: Iterator[dict]) -> Iterator[dict]:
        held, size, shard = FirstPlaces(), 0, None

        def solve() -> dict:
            found = held.take()
            return first_windows(found["body"], *(np.array(found[c]) for c in ("id", "row", "start")), width)

        for batch in batches:
            for passage in zip(*(batch[c] for c in PASSAGE.names)):
                if passage[0] != shard and size >= INDEX_BYTES:
                    yield solve()
                    size = 0
                shard = passage[0]
                size += len(passage[1]) * held.add(*passage)
        if len(held):
            yield solve()

    return summarise_partitions(passages.repartition("shard").sortWithinPartitions("shard"), run, FIRST)


def cut_repeats(texts: DataFrame, width: int) -> DataFrame:
    """Texts without the words of candidate windows (``shared``) that are not among the ``firsts``."""
    def kept(text: str | None, shared: list[int] | None, firsts: list[dict] | None) -> tuple[int, int, str]:
        data = (text or "").encode("utf-8", "surrogatepass")
        words = data.split()
        if not shared:
            return len(words), 0, b" ".join(words).decode("utf-8", "surrogatepass")
        anchors, _, count = anchor_runs(hashed_words(data)[2], width)
        again = np.repeat(np.isin(anchors, np.array(shared, dtype=np.int64)), count)
        for first in firsts or ():
            again[first["start"]:first["start"] + first["windows"]] = False
        change = np.zeros(len(words) + 1, dtype=np.int64)
        change[:len(again)] += again
        change[width:width + len(again)] -= again
        stays = np.cumsum(change[:-1]) == 0
        return (len(words), int(len(words) - stays.sum()),
                b" ".join(words[k] for k in np.flatnonzero(stays)).decode("utf-8", "surrogatepass"))

    def step(batch: dict) -> dict:
        return dict(zip(KEPT.names, zip(*map(kept, batch["text"], batch["shared"], batch["firsts"]))))

    return map_batches(texts, lambda: step, KEPT)


def drop_repeated_passages(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text",
                           carry: Sequence[str] | None = None) -> DataFrame:
    """Every document without the passages that also stand earlier in the corpus.

    A window is ``width`` neighbouring words of one document. A word goes when a window over it also starts in
    a document with a smaller id, or earlier in the same one; windows are judged on the texts as given.

    Anchors that occur once are left out first, which clears most text. Passages around the others go to
    the shard of their anchor, where backward search over a compressed index gives, for each word, the length of the
    longest phrase up to it that stands elsewhere; phrases of ``width`` words are repeats, and their first place stays.

    Returns ``doc`` (the columns in ``carry``; the id by default), ``n_words``, ``n_removed`` and ``kept_text``: the
    words that stay, joined by single spaces. Null texts, empty ones and texts shorter than a window lose nothing.
    Rows that repeat an id are one document: an equal window at the same word is no repeat. A null id comes first. An
    empty table gives no rows.
    """
    text = F.col(f"`{text_col}`")
    number = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(_NO_ID))
    texts = with_doc(docs, carry or [id_col], id=number, text=text, row=F.xxhash64(number, text))

    anchors = cut_lineage(text_anchors(texts, width)).select("row", F.explode("anchors").alias("anchor"))
    repeated = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    shared = anchors.join(repeated, "anchor").groupBy("row").agg(
        F.collect_set("anchor").alias("shared"), F.collect_set(F.when(F.col("times") > HOT_ANCHOR, F.col("anchor"))).alias("hot"))
    passages = shared_passages(texts.join(shared, "row"), width)
    firsts = index_shards(passages, width).groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("firsts"))
    # Both joins read all columns of both sides, so that Spark shuffles texts and anchors once for the two.
    return cut_repeats(texts.join(shared, "row", "left").join(firsts, "row", "left"), width)
