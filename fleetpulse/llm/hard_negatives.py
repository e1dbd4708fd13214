"""Hard negatives: for pairs of like vectors the most similar vectors of other labels within a band of scores."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.texts import staged
from fleetpulse.llm.vectors import matrix, usable, whole_components

#: Anchors searched in one pass over the vectors; their memory in a task is bounded by it.
GROUP = 8192
#: Anchors of a cluster, about, that share one list of candidates.
CLUSTER = 64
#: Candidates of a list compared at once.
STRIDE = 256
HITS = "anchor int, slot int, score bigint, id bigint"


class Cluster(NamedTuple):
    """Anchors of one label (by number), the direction of their centre, and the widest angle to it."""

    label: int
    members: np.ndarray
    centre: np.ndarray
    angle: float


class Anchors(NamedTuple):
    """A group of anchors in clusters, and the scores that count for each of its slots."""

    ids: np.ndarray
    vectors: np.ndarray
    clusters: list[Cluster]
    same_label: bool
    most: int
    low: np.ndarray
    high: np.ndarray


def directions(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows at length 1, and their lengths; a row of zeros stays."""
    size = np.sqrt((x * x).sum(1))
    return x / np.where(size > 0, size, 1)[:, None], size


def clustered(vectors: np.ndarray, labels: np.ndarray) -> list[Cluster]:
    """Cluster the anchors of each label by direction."""
    found = []
    for label in np.unique(labels):
        rows = np.flatnonzero(labels == label)
        unit, _ = directions(vectors[rows])
        centres = unit[:: CLUSTER]
        for _ in range(4):
            near = (unit @ centres.T).argmax(1)
            centres = directions(np.stack([unit[near == k].sum(0) for k in range(len(centres))]))[0]
        near = (unit @ centres.T).argmax(1)
        for k in np.unique(near):
            cosine = np.clip(unit[near == k] @ centres[k], -1, 1)
            found.append(Cluster(int(label), rows[near == k], centres[k], float(np.arccos(cosine).max())))
    return found


class Search:
    """The best candidates of a group's slots among the vectors seen so far.

    ``low`` and ``high`` bound the scores that count. ``low`` rises once a slot
    has ``most`` candidates.
    """

    def __init__(self, anchors: Anchors):
        self.anchors, self.low = anchors, anchors.low.copy()
        self.best = np.zeros((0, 4), dtype=np.int64)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Look through more vectors.

        Each cluster sorts them once by the highest score that any member of
        length 1 can have with them: an angle to a member is at least the angle
        to the centre less the cluster's. Every member follows this list until
        what is left can't reach its lowest score that counts.
        """
        group, found = self.anchors, [self.best]
        unit, size = directions(vectors)
        lengths = np.sqrt((group.vectors * group.vectors).sum(1))
        for cluster in group.clusters:
            rows = np.flatnonzero((labels == cluster.label) == group.same_label)
            apart = np.arccos(np.clip(unit[rows] @ cluster.centre, -1, 1)) - cluster.angle
            reach = size[rows] * np.cos(np.maximum(apart, 0))
            order = np.argsort(-reach)
            rows, reach = rows[order], reach[order]
            for k in range(0, len(rows), STRIDE):
                # A little more than the bound, for rounding.
                ahead = lengths[cluster.members] * reach[k]
                members = cluster.members[ahead + 1e-6 * (1 + np.abs(ahead)) >= self.low[cluster.members].min(1)]
                if not len(members):
                    break
                some = rows[k : k + STRIDE]
                scores = group.vectors[members] @ vectors[some].T
                other = group.ids[members][:, None] != ids[some][None, :]
                for slot in range(self.low.shape[1]):
                    hit = other & (scores >= self.low[members, slot][:, None]) & (scores <= group.high[members, slot][:, None])
                    a, b = np.nonzero(hit)
                    found.append(np.stack([members[a], np.full(len(a), slot), scores[a, b].astype(np.int64), ids[some[b]]], 1))
        self.keep(np.concatenate(found))

    def keep(self, found: np.ndarray) -> None:
        """Keep the best of each slot: higher scores first, then smaller ids."""
        found = found[np.lexsort((found[:, 3], -found[:, 2], found[:, 1], found[:, 0]))]
        slot = found[:, 0] * self.low.shape[1] + found[:, 1]
        first = np.searchsorted(slot, slot)
        place = np.arange(len(slot)) - first
        last = found[place == self.anchors.most - 1]
        self.low[last[:, 0], last[:, 1]] = np.maximum(self.low[last[:, 0], last[:, 1]], last[:, 2])
        self.best = found[place < self.anchors.most]


def search(vectors: DataFrame, width: int, anchors: Anchors, own: np.ndarray) -> DataFrame:
    """The best candidates of every slot among all ``vectors``: ``HITS`` and ``rank``.

    The anchors' own group, with the labels ``own``, is searched first. What it
    finds is a lower limit for all tasks, so that each sends on few candidates.
    """
    start = Search(anchors)
    start.add(anchors.ids, own, anchors.vectors)
    shared = vectors.sparkSession.sparkContext.broadcast(anchors._replace(low=start.low))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = Search(shared.value)
        for batch in batches:
            task.add(batch.column("id").to_numpy(), batch.column("label").to_numpy(), matrix(batch.column("whole"), width).astype(float))
        yield pa.RecordBatch.from_arrays([pa.array(task.best[:, k], t) for k, t in enumerate((pa.int32(), pa.int32(), pa.int64(), pa.int64()))], ["anchor", "slot", "score", "id"])

    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return vectors.mapInArrow(run, HITS).withColumn("rank", rank).where(F.col("rank") <= anchors.most)


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column | str = "vec_id % 50 = 0",
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Mine negatives that are nearly as close to an anchor as one of its positives.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``. A score is the
    inner product with the anchor, over components times 256, rounded down.
    Higher scores come first, of equal ones the smaller id.

    An anchor's positives are the first ``positives`` other rows of its label.
    For each of them the first ``negatives`` rows of other labels count whose
    score is from ``band[0]`` to ``band[1]`` percent of the positive's.
    ``is_anchor`` chooses the anchors; by default these are the rows whose id is
    divisible by 50.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; pairs without such a row are left
    out. Rows with a null id or label, and vectors that are null or have a
    component that is null, not finite or beyond 32,768, take no part. A shorter
    vector counts as if zeros followed. Rows are told apart by id: a repeated
    anchor is searched for once, other repeated rows count each by itself. An
    empty table gives no rows.

    Anchors are searched in groups of about ``GROUP``, each in two passes over
    the stored vectors: one for positives, one for negatives.
    """
    is_anchor = F.expr(is_anchor) if isinstance(is_anchor, str) else is_anchor
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding"))
    rows = rows.select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("int"), whole_components("embedding").alias("whole"), is_anchor.alias("is_anchor"))
    stored = staged(rows, "whole-vectors")
    width, count = stored.agg(F.coalesce(F.max(F.size("whole")), F.lit(0)), F.count_if("is_anchor")).first()
    padded = F.concat("whole", F.array_repeat(F.lit(0), F.lit(width) - F.size("whole")))
    vectors = stored.select("id", "label", padded.alias("whole"), "is_anchor")
    groups, parts = -(-count // GROUP), []
    for k in range(groups):
        group = vectors.where(F.col("is_anchor") & (F.pmod(F.xxhash64("id"), F.lit(groups)) == k))
        chosen = group.groupBy("id").agg(F.min(F.struct("label", "whole")).alias("one")).select("id", "one.*").orderBy("id").toArrow().combine_chunks().to_batches()
        if chosen:
            parts.append(staged(group_negatives(vectors.drop("is_anchor"), width, chosen[0], positives, negatives, band), "hard-negatives"))
    found = None
    for part in parts:
        found = part if found is None else found.union(part)
    if found is None:
        return stored.selectExpr("id anchor_id", "id positive_id", "0 rank", "id negative_id", "0L positive_score", "0L negative_score").limit(0)
    return found


def group_negatives(vectors: DataFrame, width: int, chosen: pa.RecordBatch, positives: int, negatives: int, band: tuple[int, int]) -> DataFrame:
    """The hard negatives of one group of anchors."""
    ids, labels = chosen.column("id").to_numpy(), chosen.column("label").to_numpy()
    x = matrix(chosen.column("whole"), width).astype(float)
    open_ = np.full((len(ids), 1), np.inf)
    anchors = Anchors(ids, x, clustered(x, labels), True, positives, -open_, open_)
    like = search(vectors, width, anchors, labels).select("anchor", F.col("rank") - 1, "id", "score").collect()
    # No score lies between the limits of a slot without a positive.
    low, high = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
    for anchor, slot, _, score in like:
        low[anchor, slot], high[anchor, slot] = -(-band[0] * score // 100), band[1] * score // 100
    unlike = search(vectors, width, anchors._replace(same_label=False, most=negatives, low=low, high=high), labels)
    pairs = [(a, s, int(ids[a]), i, score) for a, s, i, score in like]
    named = vectors.sparkSession.createDataFrame(pairs, "anchor int, slot int, anchor_id bigint, positive_id bigint, positive_score bigint")
    return unlike.join(F.broadcast(named), ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
