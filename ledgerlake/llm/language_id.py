"""Language identification: sparse logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import map_batches, summarise_partitions, with_doc
from ledgerlake.llm.ngrams import hashed_ngrams
from ledgerlake.session import cut_lineage

# Character n-gram lengths and the hashed feature space they share.
LENGTHS, HASH_BITS = (1, 2, 3), 15
FEATURES = 1 << HASH_BITS

# Learner: step size, its offset, L1 and L2 penalties, passes over a group's rows.
ALPHA, BETA, L1, L2, PASSES = 0.5, 1.0, 0.2, 0.05, 3

# Most labelled rows, lowest hashes first, that fit the model, and the groups they are learned in side by side.
FIT_ROWS, GROUPS = 24_000, 16

# Rows of a language that each group should see; a rare language's rows are learned by several groups.
GROUP_ROWS = 24

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
RUNS = regex.compile(r"[^\p{L}]+")


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's letter n-grams and their damped counts."""
    letters = np.frombuffer(f" {RUNS.sub(' ', text.lower())} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    seen = np.bincount(np.concatenate([hashed_ngrams(letters, n, HASH_BITS) for n in LENGTHS]), minlength=FEATURES)
    at = np.flatnonzero(seen)
    return at, np.log1p(seen[at])


def weighted(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = counts * idf[at]
    return x / max(1e-12, np.sqrt(x @ x))


class Follower:
    """Follow-the-regularised-leader with elastic-net penalties, one weight vector per class."""

    def __init__(self, classes: int):
        self.z = np.zeros((FEATURES, classes))
        self.n = np.zeros((FEATURES, classes))

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = softmax(x @ w)
        error[label] -= 1
        gradient = np.outer(x, error)
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / ALPHA * w
        self.n[at] = n + gradient ** 2


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def best_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The scale of the scores that makes held-back labels likeliest."""
    grid = np.exp(np.linspace(np.log(0.02), np.log(5), 60))
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def language_quota(counts: Iterable[int], total: int) -> int:
    """Rows per language that make up ``total`` at most, when languages with fewer rows give all they have."""
    left, quota = total, total
    ordered = sorted(counts)
    for k, n in enumerate(ordered):
        quota = left // (len(ordered) - k)
        if n > quota:
            return max(1, quota)
        left -= n
    return total


def identify_language(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang") -> DataFrame:
    """The likeliest language of every whole text.

    Document frequencies of hashed letter n-grams are counted over all rows
    for which ``learn`` (an expression over ``id_col``) holds. At most ``FIT_ROWS`` of them that
    name a language fit the model, as many of each language as of the others or all that a rarer one has:
    groups of rows are learned side by side, their weights averaged, and one row in eight is kept back
    to find the temperature of the probabilities.
    ``id_col`` and ``lang_col`` never enter a prediction.

    Returns ``id_col``, ``learned_from``, ``lang_pred`` and ``score`` (its probability). Texts that
    are null or hold no letter get ``und`` with score 0, as do all texts when no row names a language.
    Repeated rows get equal predictions. An empty table gives no rows.
    """
    key, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    learnable = docs.where(learn)

    def frequencies(batches: Iterator[dict]) -> Iterator[dict]:
        total, rows = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in batches:
            for value in batch["text"]:
                total[text_features(value or "")[0]] += 1
                rows += 1
        yield {"bucket": np.arange(-1, FEATURES, dtype=np.int32), "seen": np.concatenate([[rows], total])}

    counted = summarise_partitions(learnable.select(text.alias("text")), frequencies, T.StructType([
        T.StructField("bucket", T.IntegerType()), T.StructField("seen", T.LongType())]))
    seen = np.zeros(FEATURES + 1)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("seen")).collect():
        seen[bucket] = n  # bucket -1, the number of rows, lands at the end
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    lang = F.col(f"`{lang_col}`").cast("string")
    named = learnable.where(lang.isNotNull())
    rows_of = dict(sorted(named.groupBy(lang.alias("lang")).count().collect()))
    langs = list(rows_of)
    quota = language_quota(rows_of.values(), FIT_ROWS)
    place = F.pmod(F.xxhash64(key, F.lit(3)), F.lit(1 << 30)).cast("double") / float(1 << 30)
    # Rows below their language's place are chosen; a tenth less than its quota, so that chance keeps the bound.
    below = {name: 0.9 * quota / n if n > quota else 1.0 for name, n in rows_of.items()}
    chosen = named.where(place < F.create_map(*[F.lit(v) for pair in below.items() for v in pair])[lang]) if langs else named
    index = {name: k for k, name in enumerate(langs)}
    # Languages too rare to spare a row for the temperature, and how many groups learn each row.
    rare = [k for k, n in enumerate(rows_of.values()) if n < GROUP_ROWS]
    copies = [min(GROUPS, -(-GROUP_ROWS * GROUPS // min(n, quota))) for n in rows_of.values()]

    def featurise():
        def step(batch: dict) -> dict:
            found = [text_features(t or "") for t in batch["text"]]
            return {"at": [f[0] for f in found], "x": [weighted(*f, idf) for f in found],
                    "label": [index[name] for name in batch["lang"]]}
        return step

    fit = cut_lineage(map_batches(
        chosen.select(F.pmod(F.xxhash64(key, F.lit(5)), F.lit(8 * GROUPS)).cast("int").alias("deal"), text.alias("text"),
                      lang.alias("lang")), featurise, T.StructType([
            T.StructField("at", T.ArrayType(T.IntegerType())), T.StructField("x", T.ArrayType(T.DoubleType())),
            T.StructField("label", T.IntegerType())]), keep=("deal",)))

    def learn_group(rows: pd.DataFrame) -> pd.DataFrame:
        follower = Follower(len(langs))
        order = np.random.default_rng(len(rows))
        rows = rows.sort_values(["deal", "label"], kind="stable", ignore_index=True)
        for _ in range(PASSES):
            for k in order.permutation(len(rows)):
                follower.learn(rows["at"][k], rows["x"][k], rows["label"][k])
        w = follower.weights(slice(None))
        bucket, lang = np.nonzero(w)
        return pd.DataFrame({"bucket": bucket.astype(np.int32), "lang": lang.astype(np.int32), "w": w[bucket, lang]})

    weights = np.zeros((FEATURES, max(1, len(langs))))
    held_back = (F.col("deal") < GROUPS) & ~F.col("label").isin(rare)
    shifts = F.sequence(F.lit(0), F.array(*[F.lit(c) for c in copies or [1]])[F.col("label")] - 1)
    teaching = fit.where(~held_back).withColumn("shift", F.explode(shifts)).withColumn(
        "group", (F.col("deal") + F.col("shift")) % GROUPS).drop("shift")
    groups = max(1, teaching.select("group").distinct().count())
    for bucket, label, w in teaching.groupBy("group").applyInPandas(
            learn_group, "bucket int, lang int, w double").groupBy("bucket", "lang").agg(F.sum("w")).collect():
        weights[bucket, label] = w / groups

    def score(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            yield {"label": batch["label"], "scores": [np.asarray(x) @ weights[at] for at, x in zip(batch["at"], batch["x"])]}

    held = summarise_partitions(fit.where(held_back).select("at", "x", "label"), score, T.StructType([
        T.StructField("label", T.IntegerType()), T.StructField("scores", T.ArrayType(T.DoubleType()))])).collect()
    heat = best_temperature(np.array([r[1] for r in held]), np.array([r[0] for r in held])) if held else 1.0
    shared = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), idf))

    def start():
        w, rarity = shared.value

        def guess(value: str | None) -> tuple[str, float]:
            if not value or not langs or not LETTER.search(value):
                return UNKNOWN, 0.0
            at, counts = text_features(value)
            chances = softmax(weighted(at, counts, rarity) @ w[at] / heat)
            best = int(np.argmax(chances))
            return langs[best], float(chances[best])

        def step(batch: dict) -> dict:
            found = [guess(t) for t in batch["text"]]
            return {"lang_pred": [f[0] for f in found], "score": [f[1] for f in found]}

        return step

    predicted = map_batches(with_doc(docs, [id_col], text=text), start, T.StructType([
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    result = predicted.select(F.col("doc")[id_col].alias(id_col), "lang_pred", "score")
    return result.select(key, learn.alias("learned_from"), "lang_pred", "score")
