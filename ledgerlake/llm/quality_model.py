"""Quality scores: a kernel ridge model over text statistics, calibrated to probabilities."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.batches import map_batches, summarise_partitions, with_doc
from ledgerlake.session import cut_lineage

# Random cosine features that approximate the Gaussian kernel, its width in standard deviations, and the ridge.
COSINES, WIDTH, RIDGE, SEED = 192, 4.0, 1e-3, 17

# Scores are calibrated over this many equal steps.
STEPS = 400

STATISTICS = 20

_CELL = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()),
                      T.StructField("v", T.DoubleType())])


def text_statistics(text: str) -> np.ndarray:
    """Shape of a text in numbers that do not depend on its language: characters, words, lines, repetition."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    size = max(1, len(data))
    seen = np.bincount(data, minlength=256) / size
    words = text.split()
    n = max(1, len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) if words else np.zeros(1)
    lines = [x for x in text.split("\n") if x.strip()]
    same_as_last = sum(a == b for a, b in zip(words, words[1:]))
    triples = len(set(zip(words, words[1:], words[2:]))) / max(1, len(words) - 2)
    return np.array([
        np.log1p(len(words)), seen[65:91].sum(), seen[97:123].sum(), seen[48:58].sum(), seen[128:].sum(),
        seen[32], seen[[46, 44]].sum(), seen[[33, 63]].sum(), seen[[35, 42, 36, 37, 38]].sum(),
        seen[[124, 60, 62, 61, 123, 125, 92, 47]].sum(), seen[[45, 95, 58, 59, 40, 41, 34, 39, 64]].sum(),
        lengths.mean(), lengths.std(), (lengths == 1).mean(), len(set(words)) / n, same_as_last / n,
        triples, len(set(lines)) / max(1, len(lines)), np.log1p(len(lines)), np.log1p(n / max(1, len(lines)))])


class Cosines:
    """Random Fourier features of standardised statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        draw = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.weights = draw.normal(size=(STATISTICS, COSINES)) / WIDTH
        self.phases = draw.uniform(0, 2 * np.pi, COSINES)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.sqrt(2 / COSINES) * np.cos(scaled @ self.weights + self.phases)
        return np.hstack([waves, np.ones((len(waves), 1))])


def rising_steps(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``value`` in weighted squares: neighbours out of order are pooled."""
    pools: list[list[float]] = []
    for v, w in zip(value, weight):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools.pop()
            pools.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.concatenate([np.full(int(n), v) for v, _, n in pools]) if pools else np.zeros(0)


def _normal_equations(rows: DataFrame, cosines: Cosines) -> tuple[np.ndarray, np.ndarray]:
    """Sums of x x' and x y over all rows, added up per partition and then by cell."""
    def add(batches: Iterator[dict]) -> Iterator[dict]:
        total = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            x = cosines(np.array(batch["statistics"]))
            total += x.T @ np.column_stack([x, np.array(batch["label"], dtype=float)])
        i, j = np.indices(total.shape)
        yield {"i": i.ravel(), "j": j.ravel(), "v": total.ravel()}

    total = np.zeros((COSINES + 1, COSINES + 2))
    for i, j, v in summarise_partitions(rows, add, _CELL).groupBy("i", "j").agg(F.sum("v")).collect():
        total[i, j] = v
    return total[:, :-1], total[:, -1]


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", threshold: float = 0.3) -> DataFrame:
    """The chance that each whole text is of good quality, learned from labelled rows.

    Statistics of every text are computed once and stored. Labelled rows for
    which ``learn`` (an expression over ``id_col``) holds give the normal
    equations of a ridge regression on random Fourier features, summed per
    partition; one in four of them is left out there and calibrates the scores with a
    rising step function. Only the text enters a score.

    Returns ``id_col``, ``learned_from`` (the value of ``learn``), ``score`` from 0 to 1 and ``predicted`` (1 from
    ``threshold`` on). Null texts score as empty ones; null labels teach nothing; ids labelled more than once count
    each label. Without any labelled row every score is 0.5. An empty table gives no rows.
    """
    key = F.col(f"`{id_col}`")

    def start():
        return lambda batch: {"statistics": [text_statistics(t or "") for t in batch["text"]]}

    read = with_doc(docs, [id_col], text=F.col(f"`{text_col}`"))
    numbers = cut_lineage(map_batches(read, start, T.StructType([
        T.StructField("statistics", T.ArrayType(T.DoubleType()))])).select(
        F.col("doc")[id_col].alias(id_col), "statistics"))
    known = labels.select(key, F.col(f"`{label_col}`").cast("double").alias("label")).where("label IS NOT NULL")
    taught = cut_lineage(numbers.where(learn).join(known, id_col).select(
        "statistics", "label", (F.pmod(F.xxhash64(key), F.lit(4)) == 0).alias("calibrates")))

    moments = taught.select(*[F.avg(F.col("statistics")[k]) for k in range(STATISTICS)],
                            *[F.stddev_pop(F.col("statistics")[k]) for k in range(STATISTICS)]).first()
    if moments[0] is None:
        score = F.lit(0.5)
        return numbers.select(key, learn.alias("learned_from"), score.alias("score"),
                              (score >= threshold).cast("int").alias("predicted"))
    cosines = Cosines(np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:]))
    xx, xy = _normal_equations(taught.where("NOT calibrates"), cosines)
    model = np.linalg.solve(xx + RIDGE * max(1.0, xx[-1, -1]) * np.eye(len(xx)), xy)

    def step_of(statistics: list) -> np.ndarray:
        raw = cosines(np.array(statistics).reshape(-1, STATISTICS)) @ model
        return np.clip(np.round((raw + 0.5) / 2 * STEPS), 0, STEPS).astype(np.int32)

    step_type = T.StructType([T.StructField("step", T.IntegerType())])
    checked = map_batches(taught.where("calibrates"), lambda: lambda b: {"step": step_of(b["statistics"])}, step_type,
                          keep=("label",)).groupBy("step").agg(F.sum("label"), F.count("label")).collect()
    good, seen = np.zeros(STEPS + 1), np.zeros(STEPS + 1)
    for step, g, n in checked:
        good[step], seen[step] = g, n
    at = np.flatnonzero(seen)
    if len(at):
        curve = np.interp(np.arange(STEPS + 1), at, rising_steps(good[at] / seen[at], seen[at]))
    else:
        curve = np.clip(np.arange(STEPS + 1) / STEPS * 2 - 0.5, 0, 1)

    scored = map_batches(numbers, lambda: lambda b: {"score": curve[step_of(b["statistics"])]},
                         T.StructType([T.StructField("score", T.DoubleType())]), keep=(id_col,))
    return scored.select(key, learn.alias("learned_from"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
