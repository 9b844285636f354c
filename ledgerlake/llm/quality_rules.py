"""Quality rules: plain text counts, then a likelihood ratio between trusted and raw text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import map_batches, summarise_partitions, with_doc
from ledgerlake.llm.ngrams import hashed_ngrams

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"

NGRAM, HASH_BITS = 4, 16

# Least mean log-likelihood ratio per n-gram of a document that is kept.
LEAST_RATIO = -0.25

# Trusted ids sent to every task at once; more are sent in several passes over the texts.
BROADCAST_IDS = 2_000_000

VERDICT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("base_failed", T.BooleanType()),
    T.StructField("ratio", T.DoubleType()), T.StructField("kept", T.BooleanType())])

_COUNTS = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("raw", T.LongType()),
                        T.StructField("trusted", T.LongType())])


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in the text, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    found = np.fromiter((times[w] > 1 for w in windows), dtype=bool, count=len(windows))
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= found
    return int(covered.sum())


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines equal to an earlier one, words in repeated windows."""
    words = text.encode("utf-8", "surrogatepass").split()  # splits at the six ASCII white space characters
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def text_buckets(text: str) -> np.ndarray:
    return hashed_ngrams(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), NGRAM, HASH_BITS)


def ratio_table(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Log-likelihood ratio of each n-gram bucket: trusted multinomial over that of all documents.

    Every text counts towards the raw multinomial, and every text with a trusted id
    towards the trusted one. Both are smoothed by half an n-gram per bucket. Texts are counted where they are read.
    """
    known = trusted.select(F.col(f"`{id_col}`").cast("long").alias("id")).where("id IS NOT NULL").distinct()

    def count(batches: Iterator[dict]) -> Iterator[dict]:
        raw, good = np.zeros(1 << HASH_BITS, dtype=np.int64), np.zeros(1 << HASH_BITS, dtype=np.int64)
        for batch in batches:
            for text, is_known, first_pass in zip(batch["text"], batch["known"], batch["first_pass"]):
                found = np.bincount(text_buckets(text or ""), minlength=1 << HASH_BITS)
                if first_pass:
                    raw += found
                if is_known:
                    good += found
        seen = np.flatnonzero(raw + good)
        yield {"bucket": seen.astype(np.int32), "raw": raw[seen], "trusted": good[seen]}

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    passes = max(1, -(-known.count() // BROADCAST_IDS))
    counts = []
    for k in range(passes):
        part = known.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).withColumn("known", F.lit(True))
        flagged = rows.join(F.broadcast(part), "id", "inner" if k else "left").select(
            "text", "known", F.lit(k == 0).alias("first_pass"))
        counts.append(summarise_partitions(flagged, count, _COUNTS))
    sums = reduce(DataFrame.unionByName, counts).groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).collect()
    raw, good = np.full(1 << HASH_BITS, 0.5), np.full(1 << HASH_BITS, 0.5)
    for bucket, in_all, in_trusted in sums:
        raw[bucket] += in_all
        good[bucket] += in_trusted
    if not any(in_trusted for _, _, in_trusted in sums):
        return np.zeros(1 << HASH_BITS)
    return np.log(good / good.sum()) - np.log(raw / raw.sum())


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  carry: Sequence[str] | None = None) -> DataFrame:
    """Counts and a verdict for every document.

    A document fails the base rules with fewer than 50 words or with more than half its words
    in repeated 3-word windows. Of the others, those stay whose mean
    log-likelihood ratio per n-gram, between trusted texts (ids in ``trusted``) and all texts, is at
    least ``LEAST_RATIO``. Without trusted rows every ratio is 0, and the base rules decide.

    Returns ``doc`` (columns in ``carry``), the counts, ``base_failed``, ``ratio`` and
    ``kept``. Null texts count as empty and fail. Repeated rows get equal verdicts. An empty table gives no rows.
    """
    table = ratio_table(docs, trusted, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def start():
        ratios = shared.value

        def step(batch: dict) -> dict:
            out: dict[str, list] = {f.name: [] for f in VERDICT}
            for text in batch["text"]:
                text = text or ""
                counts = text_counts(text)
                failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
                buckets = text_buckets(text)
                ratio = float(ratios[buckets].mean()) if len(buckets) else 0.0
                for column, value in zip(out.values(), (*counts, failed, ratio, not failed and ratio >= LEAST_RATIO)):
                    column.append(value)
            return out

        return step

    rows = with_doc(docs, carry or docs.columns, text=F.col(f"`{text_col}`"))
    return map_batches(rows, start, VERDICT)
