"""Quality rules: word and line measures of each text, and lines that many documents of a host share."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.hashing import FOLDED, IS_SPACE, HashedText, Powers, mix, runs
from fleetpulse.llm.texts import ROW_KEY, drop_lines, join_measured, map_texts, staged, with_row_key

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Odd multipliers, one for each order in which the lines of a document are ranked.
ORDERS = np.random.default_rng(3).integers(0, 1 << 63, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MEASURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " lowest array<bigint>, second array<bigint>, hashes array<bigint>, sizes array<int>"
)


class LineLimits(NamedTuple):
    """When a line counts as boilerplate, and when a document is depleted.

    A line goes when more than ``max_share`` of the different documents of its
    host have it, and more than ``min_documents``. A document is rejected when
    fewer than ``min_words`` words or less than ``min_left`` of its words remain.
    """

    min_documents: int = 20
    max_share: float = 0.002
    min_words: int = 10
    min_left: float = 0.2


def repeated_words(words: np.ndarray, width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found twice or more in the text."""
    windows = runs(words, width)
    if not len(windows):
        return 0
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    edges = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + width, minlength=len(words) + 1)
    return int((np.cumsum(edges) > 0).sum())


def lowest_lines(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the second of a document's different lines in each of ``ORDERS``; 0 where there is none.

    Copies of a document have the same ones, and near copies mostly.
    """
    ranked = np.zeros((2, len(ORDERS)), dtype=np.uint64)
    if len(hashes):
        values = mix(hashes[None, :] * ORDERS[:, None])
        first = values.argmin(1)
        ranked[0] = hashes[first]
        if len(hashes) > 1:
            values[np.arange(len(ORDERS)), first] = np.iinfo(np.uint64).max
            ranked[1] = hashes[values.argmin(1)]
    return ranked[0].view(np.int64), ranked[1].view(np.int64)


def measure(text: str) -> tuple:
    """The values of ``MEASURES`` for one text.

    ``hashes`` and ``sizes`` hold, line by line, the hash of the normalised line
    (case and amount of white space do not matter, and all digits are alike; 0
    for a line without a word) and its number of words. ``lowest`` and ``second``
    are described at :func:`lowest_lines`.
    """
    hashed = HashedText(text)
    data, words = hashed.data, hashed.words()
    ends = np.append(np.flatnonzero(data == 10), len(data))
    starts = np.append(0, ends[:-1] + 1)
    first = np.searchsorted(hashed.starts, np.append(starts, len(data)))
    sizes = np.diff(first)
    full = sizes > 0
    again = int(full.sum()) - len(np.unique(hashed.parts(starts[full], ends[full])))
    hashes = np.zeros(len(starts), dtype=np.uint64)
    if len(words):
        place = np.arange(len(words)) - np.repeat(first[:-1], sizes)
        hashes[full] = np.add.reduceat(hashed.words(FOLDED) * Powers.reach(len(words))[0][place], first[:-1][full]) | np.uint64(1)
    lines = hashes.view(np.int64)
    solid = data[~IS_SPACE[data]]
    characters = int(((solid & 0xC0) != 0x80).sum())
    lowest, second = lowest_lines(np.unique(hashes[full]))
    return len(words), characters, int(IS_SYMBOL[data].sum()), again, repeated_words(words), lowest, second, lines, sizes.astype(np.int32)


def measured(docs: DataFrame) -> DataFrame:
    """One stored row per document: its key, ``doc_id``, ``host`` and measures, without the text."""
    columns = {**{c: c for c in ROW_KEY}, "doc_id": "doc_id", "host": F.coalesce("source", F.lit(""))}
    return staged(map_texts(with_row_key(docs), columns, MEASURES, lambda: lambda texts: [list(v) for v in zip(*map(measure, texts))] or [[]] * 9), "line-measures")


def boilerplate(measures: DataFrame, limits: LineLimits) -> DataFrame:
    """The ``host`` and ``hash`` of every line above the limits.

    Copies of one document count once, so that they do not make all of its lines
    look like boilerplate. What tells the documents with a line apart is the
    first of their *other* lines in a random order, so the line itself never
    does. Another shared line can be first in many of them, but hardly in all
    ``ORDERS``; the order that tells most documents apart counts.
    """
    lines = measures.select("host", "lowest", "second", F.explode(F.array_distinct("hashes")).alias("hash")).where("hash != 0")
    common = staged(lines.groupBy("host", "hash").count().where(F.col("count") > limits.min_documents).select("host", "hash"), "common-lines")
    others = F.zip_with("lowest", "second", lambda one, two: F.when(one == F.col("hash"), two).otherwise(one))
    told = join_measured(lines, common, ["host", "hash"], "inner").select("host", "hash", F.posexplode(others).alias("order", "other")).distinct()
    spread = told.groupBy("host", "hash", "order").count().groupBy("host", "hash").agg(F.max("count").alias("documents"))
    firsts = measures.select("host", F.posexplode("lowest").alias("order", "line")).distinct()
    hosts = firsts.groupBy("host", "order").count().groupBy("host").agg(F.max("count").alias("all_documents"))
    above = (F.col("documents") > limits.min_documents) & (F.col("documents") > limits.max_share * F.col("all_documents"))
    return spread.join(hosts, "host").where(above).select("host", "hash")


def judged(measures: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """Add ``base_failed``, ``lines`` (numbers of the boilerplate lines), ``n_removed_words`` and ``kept``.

    A document fails the base rules with fewer than 10 words, or with over a
    fifth of its words in repeated windows. It is kept if it passes them and
    the removal of boilerplate lines does not deplete it.
    """
    lines = measures.select(*ROW_KEY, "host", F.posexplode(F.arrays_zip("hashes", "sizes")).alias("line", "of"))
    lines = lines.select(*ROW_KEY, "host", "line", F.col("of.hashes").alias("hash"), F.col("of.sizes").alias("size")).where("hash != 0")
    hit = lines.join(boilerplate(measures, limits), ["host", "hash"])
    removed = hit.groupBy(*ROW_KEY).agg(F.sort_array(F.collect_list("line")).alias("lines"), F.sum("size").alias("n_removed_words"))
    left = F.col("n_words") - F.col("n_removed_words")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    depleted = (F.col("n_removed_words") > 0) & ((left < limits.min_words) | (left < limits.min_left * F.col("n_words")))
    return (
        measures.drop("hashes", "sizes", "lowest", "second", "host")
        .join(removed, list(ROW_KEY), "left")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & ~depleted)
    )


def document_quality(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """The quality measures and verdict of every document, one row each.

    Needs ``doc_id``, ``text`` and ``source`` (the host; null is a host of its
    own kind, equal to an empty name). Null and empty texts have no words and
    fail. Repeated rows are judged each by itself.
    """
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_words"]
    return judged(measured(docs), limits).select(columns)


def apply_quality_rules(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """The documents that are kept, without their boilerplate lines; columns as in ``docs``."""
    keyed = with_row_key(docs)
    verdicts = judged(measured(keyed), limits).where("kept").select(*ROW_KEY, "lines")
    return drop_lines(keyed, verdicts, how="inner")
