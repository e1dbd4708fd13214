"""Language-model scores from word classes, found by exchange over the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.llm.hashing import EXACT, IS_SPACE, part_hashes, prefix_sums
from fleetpulse.llm.texts import ROW_KEY, column, staged, with_row_key

#: Classes, the first of which holds the end of a text alone.
CLASSES = 96
#: A word is common if it makes up one token in so many, and central if one in so many.
#: So there are never more common or central words than this, however large the corpus.
COMMON, CENTRAL = 1 << 20, 1 << 14
#: Groups of all other words, by their endings. A group changes its class as one.
ENDINGS = 1 << 10
#: Sweeps of the exchange, and the turns in which one sweep moves all words.
SWEEPS, TURNS = 3, 3
#: Bytes of text taken apart at once.
SLICE = 1 << 20
#: Weight of the classes' own frequencies where a pair of classes was seldom seen.
BACKING = 10.0

#: Byte values for hashing, upper-case ASCII letters as their lower-case ones.
LOWER = EXACT.copy()
LOWER[ord("A") : ord("Z") + 1] = EXACT[ord("a") : ord("z") + 1]


class Words(NamedTuple):
    """The words of some texts: hash, ending and number of the text; ``texts`` is how many there are."""

    hashes: np.ndarray
    endings: np.ndarray
    owner: np.ndarray
    texts: int


def sliced_words(texts: pa.Array) -> Iterator[Words]:
    """The words of a column of texts, about ``SLICE`` bytes at a time, each text whole."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, side="right")) - 1)
        yield words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    solid = ~IS_SPACE[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    # A text ends the word before it, whatever follows.
    begins[edges] = solid[edges]
    ends[edges[edges > 0] - 1] = solid[edges[edges > 0] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = prefix_sums(data, LOWER)
    endings = part_hashes(sums, np.maximum(starts, stops - 3), stops) % np.uint64(ENDINGS)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    return Words(part_hashes(sums, starts, stops).view(np.int64), endings.astype(np.int32), owner, len(offsets) - 1)


class Vocabulary(NamedTuple):
    """Common words in order of their hash, with count and symbol.

    Symbols are what changes classes: 0 the end of a text, then the central
    words, then the groups of endings.
    """

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    central: int

    def find(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word among the common ones (-1: not there) and its symbol."""
        group = 1 + self.central + found.endings
        if not len(self.hashes):
            return np.full(len(group), -1), group
        place = np.searchsorted(self.hashes, found.hashes)
        place[place == len(self.hashes)] = 0
        known = self.hashes[place] == found.hashes
        return np.where(known, place, -1), np.where(known, self.symbols[place], group)

    @property
    def size(self) -> int:
        return 1 + self.central + ENDINGS


def with_ends(values: np.ndarray, found: Words) -> np.ndarray:
    """The values of all words in a row, with a 0 before the first text and after every one."""
    line = np.zeros(len(values) + found.texts + 1, dtype=np.int64)
    line[1 + np.arange(len(values)) + found.owner] = values
    return line


class ClassModel(NamedTuple):
    """Everything that scoring needs, but for the counts of rare words, which stay a stored table.

    ``steps`` holds log10 probabilities of one class after another, ``rows`` the
    size of each class, and ``unseen`` the log10 probability of a word that its
    class has not seen.
    """

    vocabulary: Vocabulary
    counts: DataFrame
    classes: np.ndarray
    steps: np.ndarray
    rows: np.ndarray
    unseen: np.ndarray
    discount: float
    tokens: int
    types: int
    texts: int


def entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def move(pairs: np.ndarray, number: int, after: np.ndarray, before: np.ndarray, itself: int) -> None:
    """Add a symbol's pairs with its neighbours to those of a class; negative counts take them out."""
    pairs[number] += after
    pairs[:, number] += before
    pairs[number, number] += itself


def gains(pairs: np.ndarray, after: np.ndarray, before: np.ndarray, itself: int) -> np.ndarray:
    """How much more likely the corpus gets when a symbol joins each class.

    ``pairs`` counts the pairs of classes without the symbol, ``after`` and
    ``before`` the classes of its neighbours, and ``itself`` how often it follows itself.
    """
    a, b = np.flatnonzero(after), np.flatnonzero(before)
    gain = (entropy(pairs[:, a] + after[a]) - entropy(pairs[:, a])).sum(1) + (entropy(pairs[b] + before[b][:, None]) - entropy(pairs[b])).sum(0)
    same, lefts, rights = np.diagonal(pairs), pairs.sum(1), pairs.sum(0)
    gain += entropy(same + after + before + itself) + entropy(same) - entropy(same + after) - entropy(same + before)
    return gain - entropy(lefts + after.sum() + itself) + entropy(lefts) - entropy(rights + before.sum() + itself) + entropy(rights)


def neighbours(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """For every symbol its neighbours in the corpus, with counts; those before it are numbered from ``size`` on."""
    shared, size = docs.sparkSession.sparkContext.broadcast(vocabulary), vocabulary.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = []
            for found in sliced_words(batch.column(0)):
                line = with_ends(shared.value.find(found)[1], found)
                codes.append(line[:-1] * size + line[1:])
            if codes:
                code, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], ["code", "n"])

    pairs = docs.select(F.coalesce("text", F.lit(""))).mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    left, right = F.floor(F.col("code") / size).cast("int"), (F.col("code") % size).cast("int")
    sides = F.array(F.struct(left.alias("symbol"), right.alias("other")), F.struct(right.alias("symbol"), (left + size).alias("other")))
    # At most twice the number of symbols for one symbol, however large the corpus.
    each = pairs.select("n", F.explode(sides).alias("side")).groupBy("side.symbol").agg(F.collect_list(F.struct("side.other", "n")).alias("all"))
    return staged(each.select("symbol", "all.other", "all.n"), "neighbours")


def profiles(table: DataFrame, size: int, classes: np.ndarray) -> np.ndarray:
    """For every symbol the classes of the symbols after it, of those before it, and how often it follows itself."""
    shared = table.sparkSession.sparkContext.broadcast(classes)

    def profile(symbol: int, other: np.ndarray, n: np.ndarray) -> np.ndarray:
        apart, after, number = other % size != symbol, other < size, shared.value[other % size]
        sides = [np.bincount(number[k], n[k], CLASSES) for k in (apart & after, apart & ~after)]
        return np.concatenate([*sides, [n[other == symbol].sum()]]).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [profile(s.as_py(), o.values.to_numpy(), n.values.to_numpy()) for s, o, n in zip(*batch.columns)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int64()))], ["symbol", "counts"])

    found = table.mapInArrow(run, "symbol int, counts array<bigint>").toArrow()
    out = np.zeros((size, 2 * CLASSES + 1), dtype=np.int64)
    if found.num_rows:
        out[found["symbol"].to_numpy()] = found["counts"].combine_chunks().flatten().to_numpy().reshape(-1, out.shape[1])
    return out


def exchange(table: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Exchange symbols between classes until the sweeps are done; returns the classes and the counts of their pairs.

    In each turn Spark sums up the neighbours of every symbol by class. Then a
    part of the symbols, one by one, moves to the class in which it makes the
    corpus most likely. There is a bounded number of symbols and classes.
    """
    classes = 1 + np.arange(size) % (CLASSES - 1)
    classes[0] = 0
    for turn in range(SWEEPS * TURNS + 1):
        counts = profiles(table, size, classes)
        pairs = np.zeros((CLASSES, CLASSES), dtype=np.int64)
        np.add.at(pairs, classes, counts[:, :CLASSES])
        np.add.at(pairs, (classes, classes), counts[:, -1])
        if turn == SWEEPS * TURNS:
            return classes, pairs
        for symbol in range(1 + turn % TURNS, size, TURNS):
            own, mine = classes[symbol], (counts[symbol, :CLASSES], counts[symbol, CLASSES:-1], counts[symbol, -1])
            if mine[0].any() or mine[1].any():
                move(pairs, own, *[-n for n in mine])
                gain = gains(pairs, *mine)
                best = 1 + int(gain[1:].argmax())
                classes[symbol] = best if gain[best] > gain[own] + 1e-6 else own
                move(pairs, classes[symbol], *mine)


def word_counts(docs: DataFrame) -> DataFrame:
    """The hash, count ``n`` and ending of every different word, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(sliced_words(batch.column(0)))
            if parts:
                found, first, n = np.unique(np.concatenate([p.hashes for p in parts]), return_index=True, return_counts=True)
                ending = np.concatenate([p.endings for p in parts])[first]
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n), pa.array(ending)], ["word", "n", "ending"])

    found = docs.select(F.coalesce("text", F.lit(""))).mapInArrow(run, "word bigint, n bigint, ending int")
    return staged(found.groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")), "word-counts")


def fit_class_model(docs: DataFrame) -> ClassModel:
    """Learn word classes and their probabilities from all texts of ``docs``.

    The probability of a word is that of its class after the class before it,
    times that of the word in its class. Both are counted over the whole
    corpus. Central words have a class of their own choice; others share one
    with the words that end alike. A null text is an empty one.
    """
    counts, texts = word_counts(docs), docs.count()
    types, words_, once, twice = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    tokens = words_ + texts
    common = counts.where(F.col("n") * COMMON >= tokens).orderBy("word").toArrow()
    hashes, n, ending = (common.column(c).to_numpy() for c in ("word", "n", "ending"))
    central = n * CENTRAL >= tokens
    symbols = np.where(central, np.cumsum(central), 1 + central.sum() + ending)
    vocabulary = Vocabulary(hashes, n, symbols, int(central.sum()))
    classes, pairs = exchange(neighbours(docs, vocabulary), vocabulary.size)
    # Different words in each class: the central ones, and those of each group of endings.
    kinds = np.bincount(classes[symbols[central]], minlength=CLASSES)
    for group, size in counts.groupBy("ending").count().collect():
        kinds[classes[1 + vocabulary.central + group]] += size
    for group in ending[central]:
        kinds[classes[1 + vocabulary.central + group]] -= 1
    rows, shares = pairs.sum(0), (pairs.sum(0) + 1) / (pairs.sum() + CLASSES)
    discount = (once + 1) / (once + 2 * twice + 2)
    return ClassModel(
        vocabulary, counts, classes, np.log10((pairs + BACKING * shares) / (pairs.sum(1)[:, None] + BACKING)),
        rows, np.log10((discount * kinds + 1) / (rows + 1)), discount, tokens, types + (texts > 0), texts,
    )


def score_texts(docs: DataFrame, model: ClassModel, columns: dict[str, Column | str]) -> DataFrame:
    """The log10 probability of every whole text, its end included, under the model.

    The result has ``columns`` of ``docs`` (name to expression) and

    * ``n_tokens``, words and one end, and ``n_known``, those the model has seen;
    * ``train_tokens``, the number of tokens the model learned from;
    * ``base_score``, the log10 probability by word frequencies alone, each count raised by one;
    * ``score``, that by word classes.

    A null or empty text is its end alone. Repeated rows are scored each by
    itself. Without any training texts all words are unseen.

    Common words are looked up in the tasks. A rare word leaves its text once,
    to meet its count.
    """
    keyed = with_row_key(docs)
    kept = keyed.select(*ROW_KEY, *[(column(c) if isinstance(c, str) else c).alias(f"_place_{k}") for k, c in enumerate(columns.values())], F.coalesce("text", F.lit("")).alias("_place_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model._replace(counts=None))
    added = "_place_tokens bigint, _place_known bigint, _place_base double, _place_score double, _place_words array<bigint>, _place_times array<int>, _place_classes array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            parts = [scored(m, found) for found in sliced_words(batch.column(batch.num_columns - 1))]
            arrays = [pa.concat_arrays(column) for column in zip(*parts)]
            if arrays:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=out.names)

    out = StructType([*kept.schema.fields[:-1], *StructType.fromDDL(added).fields])
    found = staged(kept.mapInArrow(run, out), "text-scores")
    rare = found.select(*ROW_KEY, F.explode(F.arrays_zip("_place_words", "_place_times", "_place_classes")).alias("of"))
    rare = rare.select(*ROW_KEY, F.col("of._place_words").alias("word"), F.col("of._place_times").alias("times"), F.col("of._place_classes").alias("class"))
    unseen = F.element_at(F.array(*[F.lit(float(u)) for u in model.unseen + np.log10(model.rows + 1)]), F.col("class") + 1)
    met = rare.join(model.counts.select("word", "n"), "word", "left")
    sums = met.groupBy(*ROW_KEY).agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("base"),
        F.sum(F.col("times") * F.coalesce(F.log10(F.col("n") - model.discount), unseen)).alias("score"),
    )
    total = lambda own, other: F.col(own) + F.coalesce(other, F.lit(0))
    return found.join(sums, list(ROW_KEY), "left").select(
        *[F.col(f"_place_{k}").alias(name) for k, name in enumerate(columns)],
        F.col("_place_tokens").alias("n_tokens"),
        total("_place_known", "known").alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        total("_place_base", "base").alias("base_score"),
        total("_place_score", "score").alias("score"),
    )


def scored(model: ClassModel, found: Words) -> list[pa.Array]:
    """The part of the scores that a task knows, and the rare words of each text with their classes."""
    place, symbol = model.vocabulary.find(found)
    common, texts = place >= 0, found.texts
    n, classes = model.vocabulary.counts[place[common]], model.classes[symbol]
    line = with_ends(classes, found)
    steps = model.steps[line[:-1], line[1:]]
    # Each text's steps begin after the end of the text before it.
    sizes = np.bincount(found.owner, minlength=texts) + 1
    score = np.add.reduceat(steps, np.cumsum(sizes) - sizes) - np.bincount(found.owner, np.log10(model.rows[classes] + 1), texts)
    score += np.bincount(found.owner[common], np.log10(n - model.discount), texts)
    base = np.bincount(found.owner[common], np.log10(n + 1), texts) + np.log10(model.texts + 1) - sizes * np.log10(model.tokens + model.types + 1)
    known = np.bincount(found.owner[common], minlength=texts) + (model.texts > 0)
    owner, rare, kind = found.owner[~common], found.hashes[~common], classes[~common]
    order = np.lexsort((rare, owner))
    owner, rare, kind = owner[order], rare[order], kind[order]
    first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (rare[1:] != rare[:-1]))[: len(rare)])
    times = np.diff(np.append(first, len(rare)))
    ends = np.searchsorted(owner[first], np.arange(texts + 1)).astype(np.int32)
    lists = [pa.ListArray.from_arrays(ends, pa.array(v, t)) for v, t in ((rare[first], pa.int64()), (times, pa.int32()), (kind[first], pa.int32()))]
    return [pa.array(sizes, pa.int64()), pa.array(known, pa.int64()), pa.array(base), pa.array(score), *lists]
