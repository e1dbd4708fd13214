"""Hard negatives and centroid clustering against brute force over whole numbers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from fleetpulse.llm import centroids, hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, whole int"


def made_vectors(rng: np.random.Generator, n: int, width: int = 64) -> list[tuple]:
    """Vectors around a few directions, in steps of 1/64 so that scores tie, with odd rows."""
    middles = rng.normal(0, 0.15, (6, width))
    rows = []
    for k in range(n):
        v = np.round((middles[rng.integers(6)] + rng.normal(0, 0.08, width)) * 64) / 64
        rows.append([k, v.astype(np.float32).tolist(), int(rng.integers(4)), "x", 1])
    rows[3][1], rows[5][2], rows[7][1] = None, None, [None] + rows[7][1][1:]
    rows[9][1], rows[11][1] = [math.nan] + rows[9][1][1:], [math.inf] + rows[11][1][1:]
    rows[13][1], rows[50][1] = rows[14][1], [0.0] * width
    return [tuple(r) for r in rows]


def whole(row: tuple) -> list[int] | None:
    v = row[1]
    if v is None or any(x is None or not math.isfinite(x) for x in v):
        return None
    return [math.floor(256 * float(np.float32(x))) for x in v]


def expected_negatives(rows: list[tuple], step: int) -> set[tuple]:
    kept = [(r[0], r[2], w) for r in rows if (w := whole(r)) is not None and r[2] is not None]
    out = set()
    for a, label, x in kept:
        if a % step:
            continue
        ranked = sorted((-sum(p * q for p, q in zip(x, y)), b, other) for b, other, y in kept if b != a)
        for p, b, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p][:3]
            out |= {(a, b, k, c, -p, -n) for k, (n, c, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("group", [8192, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, group):
    """Also with several groups of anchors, small clusters and short strides."""
    monkeypatch.setattr(hard_negatives, "GROUP", group)
    monkeypatch.setattr(hard_negatives, "CLUSTER", 3)
    monkeypatch.setattr(hard_negatives, "STRIDE", 16)
    rows = made_vectors(np.random.default_rng(1), 400)
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), is_anchor=f"vec_id % {50 if group > 7 else 10} = 0").collect()
    assert len(got) == len(set(got)) > 50
    assert set(map(tuple, got)) == expected_negatives(rows, 50 if group > 7 else 10)


def test_hard_negatives_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty).count() == 0
    # Short vectors, a repeated anchor, null ids, and a label with a single row.
    rows = [(0, [1.0, 0.5], 1, "x", 1)] * 2 + [(1, [1.0], 1, "x", 1), (2, [0.75, 0.0], 2, "x", 1), (2, [0.75, 0.0], 2, "x", 1), (None, [1.0], 2, "x", 1), (50, [1.0], 3, "x", 1), (3, [], 2, "x", 1)]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 2, 65536, 49152)]


def expected_clusters(rows: list[tuple], k: int, rounds: int) -> dict[int, tuple]:
    kept = {r[0]: w for r in rows if (w := whole(r)) is not None and len(w) == 64}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    middles = [kept[i] for i in order[:k]]
    for turn in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middles)) for i, v in kept.items()}
        if turn < rounds:
            for c in {c for _, c in found.values()}:
                mine = [kept[i] for i in kept if found[i][1] == c]
                middles[c] = [sum(x) // len(mine) for x in zip(*mine)]
    total = sum(d for d, _ in found.values())
    inside = {c: sum(d for d, e in found.values() if e == c) for c in range(k)}
    return {i: (c, d, inside[c], total, hashlib.sha256(",".join(map(str, middles[c])).encode()).hexdigest()) for i, (d, c) in found.items()}


@pytest.mark.parametrize("n", [300, 30])
def test_clusters_equal_brute_force(spark, n):
    rows = made_vectors(np.random.default_rng(2), max(n, 60))[:n] + [(1000, [0.5] * 63, 1, "x", 1)]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected_clusters(rows, 40, 5)


def test_clusters_of_odd_tables(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [0.5] * 64, 1, "x", 1)] * 3 + [(None, [0.25] * 64, 1, "x", 1)]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=2).collect()
    assert len(got) == 4 and {r["distance"] for r in got if r["vec_id"] == 1} == {0}


def test_transform_keeps_vectors_and_distances():
    x = np.random.default_rng(3).integers(-300, 300, (5, 64))
    c = centroids.coefficients(x)
    assert (centroids.components(c) == x).all()
    assert ((c[0] - c[1]) ** 2).sum() == 64 * ((x[0] - x[1]) ** 2).sum()
