"""Toxicity scores from averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.texts import WORDS, map_texts

#: Rows of the embedding table; n-grams share them by hash.
BUCKETS = 1 << 17
WIDTH = 8
#: Character n-grams, taken inside a word and the blanks around it.
GRAMS = (3, 4, 5)
#: Characters over which n-grams are averaged; a document scores as its most toxic window.
WINDOW = 200
EDGES = ".,;:!?\"'()[]{}<>|*#$%&-_"
#: Labelled documents used for training, at most, of each class.
TRAINING_ROWS = 4_000
#: Documents per training step.
BATCH = 64


class ToxicityModel(NamedTuple):
    """The n-gram scores that embeddings and softmax amount to, and the bias."""

    subwords: np.ndarray
    bias: float


def letters(text: str) -> np.ndarray:
    """The code points of a text in lower case, with one blank around each word.

    Punctuation at the edges of a word goes, and a word repeated at once counts once.
    """
    words = [w.strip(EDGES) for w in WORDS.findall(text.lower())]
    words = [w for w, before in zip(words, [None, *words]) if w != before]
    return np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), dtype=np.uint32)


def grams(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in ``GRAMS``: the bucket of the n-gram at each place, and whether it is inside one word."""
    blank = codes == ord(" ")
    h, inside = codes, np.ones(len(codes), dtype=bool)
    for n in range(2, max(GRAMS) + 1):
        size = max(0, len(codes) - n + 1)
        h = h[:size] * np.uint32(0x01000193) + codes[n - 1 :]
        if n > 2:
            inside = inside[:size] & ~blank[n - 2 : n - 2 + size]
        if n in GRAMS:
            mixed = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            yield (mixed >> np.uint32(15)).astype(np.int32), inside[:size]


def best_window(codes: np.ndarray, table: np.ndarray) -> tuple[int, float]:
    """Start and mean n-gram score of the window with the highest mean; a shorter text is one window."""
    sums, counts = np.zeros(len(codes) + 1), np.zeros(len(codes) + 1, dtype=np.int64)
    for bucket, inside in grams(codes):
        sums[1 : len(bucket) + 1] += np.where(inside, table[bucket], 0)
        counts[1 : len(bucket) + 1] += inside
    sums, counts = np.cumsum(sums), np.cumsum(counts)
    width = min(WINDOW, len(codes))
    means = (sums[width:] - sums[: len(sums) - width]) / np.maximum(counts[width:] - counts[: len(counts) - width], 1)
    k = int(means.argmax())
    return k, float(means[k])


def buckets_of(codes: np.ndarray, start: int) -> np.ndarray:
    """The buckets of all n-grams that begin in the window at ``start``."""
    return np.concatenate([bucket[:WINDOW][inside[:WINDOW]] for bucket, inside in grams(codes[start : start + WINDOW + max(GRAMS) - 1])])


def train(texts: list[str], toxic: list[int], weights: list[float], steps: int = 1200, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax together, by Adam on small batches of windows.

    Each round takes one window of every document: at first random ones, later
    the window that the model finds most toxic, so that clean documents teach
    with their most doubtful passage and toxic ones with the passage that matters.
    There are as many rounds as ``steps`` batches take.
    """
    rng = np.random.default_rng(seed)
    docs = [letters(t) for t in texts]
    full = [k for k, d in enumerate(docs) if len(buckets_of(d, 0))]
    if not full:
        return ToxicityModel(np.zeros(BUCKETS), 0.0)
    y, weight = np.array(toxic, dtype=float), np.array(weights, dtype=float)
    embed = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    out = rng.normal(0, 0.1, (WIDTH, 2))
    bias = np.zeros(2)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (embed, out, bias)]
    step, rounds = 0, max(6, -(-steps * BATCH // len(full)))

    def adam(k: int, x: np.ndarray, at, g: np.ndarray, rate: float) -> None:
        m, v = moments[k]
        m[at] = 0.9 * m[at] + 0.1 * g
        v[at] = 0.99 * v[at] + 0.01 * g * g
        x[at] -= rate * (m[at] / (1 - 0.9**step)) / (np.sqrt(v[at] / (1 - 0.99**step)) + 1e-8)

    for turn in range(rounds):
        if turn < 0.3 * rounds:
            start = {k: int(rng.integers(0, max(1, len(docs[k]) - WINDOW + 1))) for k in full}
        else:
            table = embed @ (out[:, 1] - out[:, 0])
            start = {k: best_window(docs[k], table)[0] for k in full}
        order = rng.permutation(full)
        for batch in np.array_split(order, max(1, len(order) // BATCH)):
            step += 1
            windows = [buckets_of(docs[k], start[k]) for k in batch]
            sizes = np.array([len(w) for w in windows])
            at = np.concatenate(windows)
            bags = np.add.reduceat(embed[at], np.cumsum(sizes) - sizes) / sizes[:, None]
            logits = bags @ out + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            error = (p - np.stack([1 - y[batch], y[batch]], 1)) * weight[batch][:, None] / weight[batch].sum()
            back = np.repeat(error @ out.T / sizes[:, None], sizes, axis=0)
            touched, slot = np.unique(at, return_inverse=True)
            slope = np.stack([np.bincount(slot, back[:, d], len(touched)) for d in range(WIDTH)], 1)
            rate = 0.02 * (1 - turn / rounds)
            adam(1, out, slice(None), bags.T @ error, rate)
            adam(2, bias, slice(None), error.sum(0), rate)
            adam(0, embed, touched, slope, rate)
    return ToxicityModel(embed @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0]))


def training_rows(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """Up to ``most`` labelled documents of each class, the same ones in every run.

    ``labels`` has ``doc_id`` and ``toxic``. Rows with a null in either are left
    out, and a repeated ``doc_id`` counts once. The result has ``text``,
    ``toxic`` and ``weight``, which makes up for classes sampled at different rates.
    """
    clean = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in clean.groupBy("toxic").count().collect()}
    some = [
        clean.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("weight", F.lit(max(1.0, n / most)))
        for t, n in sorted(counts.items())
    ]
    if not some:
        return docs.select("text", F.lit(0).alias("toxic"), F.lit(1.0).alias("weight")).limit(0)
    picked = some[0].union(some[1]) if len(some) > 1 else some[0]
    texts = docs.join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.min_by(F.struct("text", "toxic", "weight"), F.xxhash64("text")).alias("one"))
    return texts.select("one.*").where("text is not null")


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on up to ``most`` labelled documents of each class; see :func:`training_rows`."""
    rows = sorted(map(tuple, training_rows(docs, labels, most).collect()))
    return train([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, columns: dict[str, Column | str]) -> DataFrame:
    """Score every whole text from 0 to 1; higher means more likely toxic.

    Every window of the text is scored and the highest counts. Null and empty
    texts get the score of a text without evidence. The result has ``columns``
    of ``docs`` (name to expression) and ``score``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        table, bias = shared.value

        def run(texts: list[str]) -> list[list]:
            best = [best_window(letters(t), table)[1] for t in texts]
            return [(1 / (1 + np.exp(-np.clip(np.array(best) + bias, -50, 50)))).tolist()]

        return run

    return map_texts(docs, columns, "score double", make)
