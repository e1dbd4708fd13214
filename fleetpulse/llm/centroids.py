"""k-means over embeddings, exact to the last unit, with a search that drops centroids from coarse to fine."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.texts import staged
from fleetpulse.llm.vectors import matrix, usable, whole_components

#: Components of a vector, a power of two.
WIDTH = 64
#: Coefficients that are added before worse centroids are dropped again.
STEPS = [0, 4, 8, 16, 32, WIDTH]
#: Vectors searched at once.
ROWS = 2048


def hadamard(x: np.ndarray) -> np.ndarray:
    """Sums and differences of the components of each row, in all ``WIDTH`` sign patterns."""
    half = 1
    while half < WIDTH:
        x = x.reshape(-1, WIDTH // (2 * half), 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        half *= 2
    return x.reshape(-1, WIDTH)


#: The patterns by their number of sign changes: slow ones first, which hold most of a smooth vector.
COARSE_FIRST = np.argsort((np.diff(hadamard(np.eye(WIDTH, dtype=np.int64))) != 0).sum(1), kind="stable")


def coefficients(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, coarse coefficients first.

    Squared distances between coefficients are ``WIDTH`` times those between vectors.
    """
    return hadamard(x.astype(np.int64))[:, COARSE_FIRST]


def components(found: np.ndarray) -> np.ndarray:
    """The vectors that coefficients stand for."""
    return hadamard(found[:, np.argsort(COARSE_FIRST)]) // WIDTH


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the smaller number of equal ones, and the squared distance.

    Both arguments are coefficients. After the first step the leading centroid
    is compared in full. A centroid goes as soon as the part of its distance
    added so far is above that; the others are compared in all coefficients.
    """
    first = slice(*STEPS[:2])
    part = ((x[:, None, first] - centroids[None, :, first]) ** 2).sum(2)
    most = ((x - centroids[part.argmin(1)]) ** 2).sum(1)
    row, number = np.nonzero(part <= most[:, None])
    part = part[row, number]
    for low, high in zip(STEPS[1:], STEPS[2:]):
        part = part + ((x[row, low:high] - centroids[number, low:high]) ** 2).sum(1)
        left = part <= most[row]
        row, number, part = row[left], number[left], part[left]
    order = np.lexsort((number, part, row))
    best = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return number[best], part[best] // WIDTH


def assigned(vectors: DataFrame, centroids: np.ndarray, schema: str, finish: Callable) -> DataFrame:
    """Search the centroid of every stored vector; ``finish`` makes rows of ids, coefficients, clusters and distances."""
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                part = batch.slice(k, ROWS)
                x = matrix(part.column("coefficients"), WIDTH)
                yield finish(part.column("vec_id"), x, *nearest(x, shared.value))

    return vectors.mapInArrow(run, schema)


def cluster_sums(ids: pa.Array, x: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    """Number of vectors and sum of coefficients of each cluster that occurs."""
    found, place, counts = np.unique(cluster, return_inverse=True, return_counts=True)
    sums = np.zeros((len(found), WIDTH), dtype=np.int64)
    np.add.at(sums, place, x)
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts, pa.int64()), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "n", "sums"])


def distances(ids: pa.Array, x: np.ndarray, cluster: np.ndarray, distance: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids by k-means over whole numbers.

    ``embeddings`` has ``vec_id`` and ``embedding``. Vectors of another width
    than ``WIDTH``, and those with a component that is null, not finite or
    beyond 32,768, are left out. Components count as the floor of 256 times
    their value.

    The first centroids are the vectors whose SHA-256 of ``<seed>:<vec_id>`` is
    smallest, numbered in that order; with fewer vectors there are fewer
    centroids. In each round every vector goes to its nearest centroid, and a
    centroid with vectors moves to the floor of their mean. Rounds send sums of
    clusters, never vectors, to the driver.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (its sums over the cluster and over all vectors) and
    ``centroid_sha256``, a digest of the centroid's components. Repeated rows
    count each by itself. An empty table gives no rows.
    """

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = coefficients(matrix(batch.column("whole"), WIDTH))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.ListArray.from_arrays(np.arange(0, x.size + 1, WIDTH, dtype=np.int32), pa.array(x.ravel()))], ["vec_id", "coefficients"])

    kept = embeddings.where((F.size("embedding") == WIDTH) & usable("embedding")).select(F.col("vec_id").cast("bigint"), whole_components("embedding").alias("whole"))
    vectors = staged(kept.mapInArrow(transformed, "vec_id bigint, coefficients array<bigint>"), "coefficients")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "coefficients").limit(clusters).select("coefficients").collect()
    if not first:
        return vectors.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    centroids = np.array([r[0] for r in first], dtype=np.int64)
    for _ in range(rounds):
        sums = assigned(vectors, centroids, "cluster int, n bigint, sums array<bigint>", cluster_sums)
        totals = sums.groupBy("cluster").agg(F.sum("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(WIDTH)]))
        for cluster, n, total in totals.collect():
            centroids[cluster] = coefficients(components(np.array([total])) // n)[0]
    found = staged(assigned(vectors, centroids, "vec_id bigint, cluster int, distance bigint", distances), "clusters")
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in components(centroids).tolist()]
    facts = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    table = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
