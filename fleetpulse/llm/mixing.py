"""Mixing sources to target weights by dependent rounding of copy counts."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.texts import ROW_KEY, WORD_PATTERN, columns_of, staged, with_copies, with_row_key

#: Documents that one task rounds together.
BLOCK = 4096
#: No document is repeated more often.
MOST_COPIES = 3
SEED = 20_260_302
NEARLY = 1e-9
#: What a step of the reduction tree keeps of a document.
STATE = "_place_file bigint, _place_row bigint, source string, size bigint, tie bigint, block bigint, copies int, part double"


def numbered_sources(sizes: DataFrame) -> DataFrame:
    """Add ``weight``: 1, 2, 3, repeating, for the sources by code point, null last.

    Each range of sources is numbered by itself, after the number of those before it.
    """
    order = [F.col("source").isNull(), F.col("source").cast("binary")]
    ranged = staged(sizes.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "source-ranges")
    counts = ranged.groupBy("range").agg(F.count("*").alias("n"))
    starts = counts.select("range", F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1 + F.col("start")
    return ranged.join(F.broadcast(starts), "range").withColumn("weight", (place % 3 + 1).cast("double")).drop("range", "start")


def with_targets(sources: DataFrame) -> DataFrame:
    """Add each source's ``target``: a share of all sizes by weight, up to ``MOST_COPIES`` times its own ``size``.

    What a source cannot take is shared again by weight among the others. A
    source that is full stays full, so one number settles all targets: the words
    for each unit of weight. Every round sums up once and raises it.
    """
    unit, full = 0.0, F.col("size") * MOST_COPIES
    while True:
        taken = full <= unit * F.col("weight")
        total, spent, weight = sources.agg(F.sum("size"), F.sum(F.when(taken, full)), F.sum(F.when(~taken, F.col("weight")))).first()
        higher = ((total or 0) - (spent or 0)) / weight if weight else unit
        if higher <= unit:
            return sources.withColumn("target", F.least(full.cast("double"), unit * F.col("weight")))
        unit = higher


def pivotal(rows: Iterable[tuple[int, float]], rng: random.Random) -> list[float]:
    """Round the fractional parts of documents given as (size, part), largest first.

    One document at a time meets the last that is still fractional. Words move
    from one to the other, in a random direction whose odds keep every
    document's expected share, until one part is 0 or 1. The sum of the words
    taken stays the same throughout. At most one part stays fractional.
    """
    rows = list(rows)
    parts = [p for _, p in rows]
    held = None
    for k, (size, part) in enumerate(rows):
        if part <= NEARLY or part >= 1 - NEARLY:
            parts[k] = round(part)
        elif not size:
            parts[k] = int(rng.random() < part)
        elif held is None:
            held = k
        else:
            mine, other = rows[held][0], parts[held]
            gain = min((1 - other) * mine, part * size)
            loss = min(other * mine, (1 - part) * size)
            move = gain if rng.random() * (gain + loss) < loss else -loss
            parts[held], parts[k] = other + move / mine, part - move / size
            for j in (held, k):
                if parts[j] <= NEARLY or parts[j] >= 1 - NEARLY:
                    parts[j] = round(parts[j])
            still = [j for j in (held, k) if 0 < parts[j] < 1]
            held = still[0] if still else None
    return parts


def settle(sizes: list[int], start: list[float], parts: list[float]) -> list[int]:
    """Decide the last fractional document of a source.

    It is rounded to the nearer side. What that leaves over or short, smaller
    documents make up as far as they fit, the largest first.
    """
    out = [round(p) for p in parts]
    short = sum(s * (p - w) for s, p, w in zip(sizes, parts, out, strict=True))
    for k, (size, part) in enumerate(zip(sizes, start, strict=True)):
        if NEARLY < part < 1 - NEARLY and 0 < size <= abs(short) and out[k] == (short < 0):
            out[k] = int(short > 0)
            short += size if short < 0 else -size
    return out


def round_block(last: bool):
    """The step of one block; ``last`` also decides the document that stays fractional."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "tie", "_place_file", "_place_row"], ascending=[False, True, True, True])
        rng = random.Random(f"{SEED} {rows['source'].iloc[0]} {rows['block'].iloc[0]} {len(rows)}")
        sizes, start = rows["size"].tolist(), rows["part"].tolist()
        parts = pivotal(zip(sizes, start, strict=True), rng)
        if last:
            parts = settle(sizes, start, parts)
        whole = [int(p) if p in (0, 1) else 0 for p in parts]
        return rows.assign(copies=(rows["copies"] + whole).astype("int32"), part=[float(p - w) for p, w in zip(parts, whole, strict=True)], block=rows["block"] // BLOCK)

    return run


def copy_counts(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """How often the mix takes each document.

    A document's size is its number of words (none for a null text).
    ``weights`` gives each source its weight; without it the sources, by code
    point and null last, weigh 1, 2, 3, 1, 2, 3 and so on; with it, sources that
    it does not name weigh nothing. The result has
    ``ROW_KEY``, ``doc_id``, ``size``, ``source_size``, ``target`` (both of the
    document's source) and ``copies``, from 0 to 3.

    Every document of a source starts with the same expected number of copies.
    Blocks of documents round their fractional parts, each leaving one document
    at most; these form the blocks of the next level, until one is left per
    source. A source's sum then lies within one document of its target. The
    choice depends on the documents alone, so reruns agree.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    # The row's number keeps repeated rows apart.
    tie = F.xxhash64("doc_id", "source", size, ROW_KEY[1])
    sized = staged(with_row_key(docs).select(*ROW_KEY, "doc_id", "source", size.alias("size"), tie.alias("tie")), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    if weights is None:
        sources = numbered_sources(sources)
    else:
        given = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "of string, weight double")
        sources = sources.join(given, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").fillna(0.0, "weight")
    share = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    plan = staged(
        with_targets(staged(sources, "source-sizes")).select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target", F.ceil(F.col("n") / BLOCK).alias("blocks"), share.alias("share")),
        "source-targets",
    )
    planned = sized.join(F.broadcast(plan) if plan.count() <= 200_000 else plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    whole = F.floor(F.col("share") + NEARLY).cast("int")
    state = planned.select(
        *ROW_KEY, "source", "size", "tie", F.pmod("tie", "blocks").alias("block"), whole.alias("copies"), F.greatest(F.col("share") - whole, F.lit(0.0)).alias("part")
    )
    decided, blocks = [], plan.agg(F.max("blocks")).first()[0] or 0
    while True:
        state = staged(state.groupBy("source", "block").applyInPandas(round_block(last=blocks <= 1), STATE), "rounded-copies")
        decided.append(state.where("part = 0"))
        if blocks <= 1:
            break
        state, blocks = state.where("part > 0"), -(-blocks // BLOCK)
    copies = reduce(DataFrame.union, decided).select(*ROW_KEY, "copies")
    return planned.join(copies, list(ROW_KEY)).select(*ROW_KEY, "doc_id", "size", "source_size", "target", "copies")


def mixed_documents(docs: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """The documents of the mix, each as often as it is taken; columns as in ``docs``."""
    keyed = with_row_key(docs)
    return with_copies(keyed, copy_counts(keyed, weights), MOST_COPIES).select(columns_of(docs))
