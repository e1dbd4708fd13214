"""Near-duplicate documents: tries of MinHash labels propose pairs, shared word runs decide."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import components
from fleetpulse.llm.hashing import HashedText
from fleetpulse.llm.sketches import DEPTH, TREES, labels, shingles
from fleetpulse.llm.texts import ROW_KEY, columns_of, join_measured, map_texts, staged, with_row_key

#: Texts that one task compares with one another.
BLOCK = 256
#: Shingles per matrix product.
COLUMNS = 4096
COMPARED = "key binary, near binary, links bigint, weight double, best double"


def found_share(similarity, depth: int):
    """The chance that two sets of this similarity share a label prefix of ``depth`` hashes in one trie at least."""
    return 1 - (1 - similarity**depth) ** TREES


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """One stored row per document: key, ``doc_id``, text identity, trie labels and shingles.

    ``key`` is equal for texts with the same words and null for texts without
    any. Shingles are kept as 32-bit hashes: two texts of a thousand shingles
    have one in common by chance once in four thousand comparisons.
    """

    def sketch(text: str) -> tuple:
        found = shingles(text, width)
        if not len(found):
            return None, [], b""
        return xxhash.xxh3_128_digest(HashedText(text.lower()).words().tobytes()), labels(found), np.unique(found.astype(np.uint32)).tobytes()

    columns = {**{c: c for c in ROW_KEY}, "doc_id": "doc_id"}
    schema = "key binary, labels array<bigint>, shingles binary"
    return staged(map_texts(docs, columns, schema, lambda: lambda texts: [list(v) for v in zip(*map(sketch, texts))] or [[]] * 3), "sketches")


def prefix_groups(texts: DataFrame, depth: int) -> DataFrame:
    """The texts below each trie node of ``depth`` that has several: ``node``, ``trie``, ``key`` and ``size`` of the group.

    Tries often hold the same texts together. Only the first of them counts.
    """
    entries = texts.select("key", F.posexplode("labels").alias("trie", "label"))
    entries = entries.select("key", "trie", F.xxhash64("trie", F.shiftrightunsigned("label", 8 * (DEPTH - depth))).alias("node"))
    mark = F.xxhash64("key").cast("decimal(20,0)")
    groups = entries.groupBy("trie", "node").agg(F.count("*").alias("size"), F.sum(mark).alias("sum"), F.min("key").alias("low")).where("size > 1")
    first = groups.groupBy("size", "sum", "low").agg(F.min(F.struct("trie", "node")).alias("at")).select("at.*", "size")
    return staged(entries.join(first, ["trie", "node"]), "prefix-groups")


def similarities(found: list[bytes]) -> np.ndarray:
    """The Jaccard similarity of each two texts, given by their shingles."""
    sets = [np.frombuffer(s, dtype=np.uint32) for s in found]
    sizes = np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = counts[column] > 1
    column, row = np.unique(column[common], return_inverse=True)[1], row[common]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        part = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        has = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        has[row[part], column[part] - low] = 1
        both += has @ has.T
    return both / (sizes[:, None] + sizes[None, :] - both)


def compare_block(threshold: float, depth: int):
    """Link the texts of one block, or of two blocks with each other.

    A pair counts in the first trie that holds both. Every text gets its number
    of links, one neighbour that stands for the part of the block it is
    connected to, the number of links to expect for those found, and its best
    similarity; the links themselves stay in the task.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", ignore_index=True)
        block, trie = rows["block"].to_numpy(), int(rows["trie"].iloc[0])
        alike = similarities(rows["shingles"].tolist())
        linked = alike >= threshold - 1e-9
        np.fill_diagonal(linked, False)
        if block.min() != block.max():
            linked &= block[:, None] != block[None, :]
        prefixes = np.stack(rows["labels"].to_numpy())[:, :trie].view(np.uint64) >> np.uint64(8 * (DEPTH - depth))
        for k in range(trie):
            linked &= prefixes[:, k][:, None] != prefixes[:, k][None, :]
        near = np.arange(len(rows))
        while True:
            lower = np.minimum(near, np.where(linked, near[None, :], len(rows)).min(1))
            if (lower == near).all():
                break
            near = lower
        weight = np.where(linked, 1 / found_share(np.maximum(alike, threshold), depth), 0).sum(1)
        return pd.DataFrame({"key": rows["key"], "near": rows["key"].to_numpy()[near], "links": linked.sum(1), "weight": weight, "best": np.where(linked, alike, 0).max(1)})

    return run


def linked_texts(sketches: DataFrame, texts: DataFrame, threshold: float, depth: int) -> DataFrame:
    """Compare the texts that share a label prefix of ``depth`` hashes: ``COMPARED`` for every block a text is in."""
    groups = prefix_groups(texts, depth)
    # One row of each text, so that the copies of a text do not meet in one task.
    wanted = staged(groups.select("key").distinct().join(texts.select("key", "row.*"), "key").drop("key"), "compared-rows")
    content = join_measured(sketches.select(*ROW_KEY, "key", "labels", "shingles"), wanted, list(ROW_KEY), "inner").drop(*ROW_KEY)
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    dealt = groups.withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("key"), blocks).cast("int")})
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = dealt.select("trie", "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "key").join(content, "key")
    return staged(pairs.groupBy("trie", "node", "low", "high").applyInPandas(compare_block(threshold, depth), COMPARED).where("links > 0"), "compared")


def forest_links(sketches: DataFrame, threshold: float, recall: float) -> DataFrame:
    """The links of different texts, from label prefixes that get shorter until the wanted share is found.

    The similarity of two linked texts gives the chance that their labels agree
    so far, and from that follows how many links and linked texts are still to be
    found. Prefixes get shorter until links right at the threshold are found with
    the chance ``recall``. They stay longer if, by then, only a tenth of what this
    allows to be missing is left.
    """
    enough = 1 - (1 - recall) / 10
    texts = sketches.where("key is not null").groupBy("key").agg(F.min(F.struct(*ROW_KEY)).alias("row"), F.first("labels").alias("labels"))
    texts = staged(texts, "different-texts")
    for depth in range(DEPTH, 0, -1):
        found = linked_texts(sketches, texts, threshold, depth)
        each = found.groupBy("key").agg(F.sum("links").alias("links"), F.sum("weight").alias("weight"), F.max("best").alias("best"))
        share = 1 - F.pow(1 - F.pow("best", F.lit(depth)), F.lit(TREES))
        links, expected, linked, all_linked = each.agg(F.sum("links"), F.sum("weight"), F.count("*"), F.sum(1 / share)).first()
        if found_share(threshold, depth) >= recall or (links and min(links / expected, linked / all_linked) >= enough):
            return found
    return found


def near_duplicate_rows(docs: DataFrame, threshold: float, width: int, recall: float) -> DataFrame:
    """``ROW_KEY``, ``doc_id``, ``class_key`` (null without words) and ``n_links`` of every document."""
    sketches = sketched(with_row_key(docs), width)
    compared = forest_links(sketches, threshold, recall)
    links = compared.groupBy("key").agg(F.sum("links").alias("n_links"))
    classes = components(compared.select(F.col("key").alias("a"), F.col("near").alias("b")))
    known = staged(links.join(classes.withColumnRenamed("node", "key"), "key", "left"), "linked-texts")
    rows = join_measured(sketches.select(*ROW_KEY, "doc_id", "key"), known, ["key"], "left")
    return rows.select(*ROW_KEY, "doc_id", F.coalesce("root", "key").alias("class_key"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.99) -> DataFrame:
    """Assign every document to its class of near duplicates.

    Two texts are linked if their sets of ``width``-word runs, in lower case,
    have a Jaccard similarity of at least ``threshold``; a class is what links
    and copies connect. Returns one row per document:

    * ``doc_id``;
    * ``class_id``, the smallest ``doc_id`` of its class;
    * ``n_links``, the number of different texts linked to this one. Copies of
      the same words are one text.

    A text without words (null, empty, white space) is alone in its class. Two
    texts below ``width`` words are linked only if their words are equal.

    Candidates are texts that share a label prefix in one of the tries; see
    :func:`forest_links` for its length. ``recall`` is the share of links to be
    found. Texts below one node of a trie are compared in full, block by block,
    so the time for one group of very many *different* near copies grows with
    its square, spread over tasks; that for equal copies does not.
    """
    rows = staged(near_duplicate_rows(docs, threshold, width, recall), "near-duplicates")
    first = rows.where("class_key is not null").groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return join_measured(rows, staged(first, "class-ids"), ["class_key"], "left").select("doc_id", F.when(F.col("class_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), "n_links")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, width: int = 5, recall: float = 0.99) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each class; columns as in ``docs``.

    Of rows with one ``doc_id``, the first in the table stays.
    """
    keyed = with_row_key(docs)
    rows = staged(near_duplicate_rows(keyed, threshold, width, recall), "near-duplicates").where("class_key is not null")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEY)
    first = rows.groupBy("class_key").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    spare = join_measured(rows, staged(first, "class-heads"), ["class_key"], "inner").where(order != F.col("first")).select(*ROW_KEY)
    return join_measured(keyed, staged(spare, "spare-copies"), list(ROW_KEY), "left_anti").select(columns_of(docs))
