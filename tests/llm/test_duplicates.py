"""Near-duplicate documents and repeated lines against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import line_dedup, near_duplicates
from fleetpulse.llm.components import components
from tests.llm.conftest import words


def edited(rng: random.Random, text: str, n: int) -> str:
    out = text.split()
    for _ in range(n):
        out[rng.randrange(len(out))] = words(rng, 1)
    return " ".join(out)


def shingle_set(text: str) -> set:
    w = text.lower().split()
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_all_pairs(make_docs, monkeypatch):
    """Groups of near copies, one larger than a block, with similarities on both sides of 0.8."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(4)
    texts = []
    for size in (40, 6, 5, 2, 2, 1, 1, 1):
        base = words(rng, 150)
        texts += [base] + [edited(rng, base, rng.randint(1, 4)) for _ in range(size - 1)]
    texts += [texts[0].upper(), texts[0], "a b", "A b", "a c"]
    sets = [shingle_set(t) for t in texts]
    linked = [[len(a & b) >= 0.8 * len(a | b) for b in sets] for a in sets]
    label = list(range(len(texts)))
    while True:
        new = [min(label[j] for j in range(len(texts)) if linked[i][j]) for i in range(len(texts))]
        if new == label:
            break
        label = new
    distinct = {frozenset(s) for s in sets}
    n_links = [sum(len(s & o) >= 0.8 * len(s | o) for o in distinct) - 1 for s in sets]
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(make_docs(texts)).collect()}
    assert [got[k]["class_id"] for k in range(len(texts))] == label
    assert [got[k]["n_links"] for k in range(len(texts))] == n_links
    kept = near_duplicates.drop_near_duplicates(make_docs(texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(label))


@pytest.mark.parametrize("likeness", [0.8, 0.95])
def test_forest_finds_the_wanted_share_of_pairs(make_docs, likeness):
    """Pairs at and above the threshold, made of shared and own words, so that their similarity is known."""
    rng = random.Random(8)
    texts = []
    for _ in range(300):
        # Of n runs, each changed word at the end costs one on either side.
        base, changed = words(rng, 104).split(), round(100 * (1 - likeness) / (1 + likeness))
        texts += [" ".join(base), " ".join(base[: 104 - changed] + words(rng, changed).split())]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(make_docs(texts)).collect()}
    assert sum(got[k] == got[k + 1] for k in range(0, 600, 2)) >= 0.95 * 300


def test_odd_documents_are_classed(odd_docs, make_docs):
    got = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count() and all(r["n_links"] == 0 for r in got)
    assert sorted((r["class_id"] for r in got if r["doc_id"] == 3)) == [3, 3]
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 2
    assert near_duplicates.near_duplicates(odd_docs.limit(0)).count() == 0
    spaced = ["one\u00a0two three four five six", "one two three four five six"]
    assert [r["class_id"] for r in near_duplicates.near_duplicates(make_docs(spaced)).orderBy("doc_id").collect()] == [0, 1]


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 150)] + [(7, 7), (200, 201), (201, 200)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    want = {k: 0 for k in range(61)} | {k: 100 for k in range(100, 150)} | {200: 200, 201: 200}
    assert got == want


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def typo(rng: random.Random, line: str, n: int) -> str:
    out = list(line)
    for _ in range(n):
        k = rng.randrange(len(out))
        out[k : k + 1] = rng.choice(["", "é", out[k] + "z"])
    return "".join(out)


@pytest.mark.parametrize("few", [256, 6])
def test_repeated_lines_equal_all_pairs(make_docs, monkeypatch, few):
    """Also if lines of a common piece must meet in others."""
    monkeypatch.setattr(line_dedup, "BLOCK", 4)
    monkeypatch.setattr(line_dedup, "FEW", few)
    rng = random.Random(5)
    base = [words(rng, rng.randint(4, 9)) for _ in range(8)]
    texts = ["\n".join(typo(rng, rng.choice(base), rng.randint(0, 4)) for _ in range(5)) + "\n\n ab \nok" for _ in range(12)]
    lines = [(d, k, line.strip(" ")) for d, t in enumerate(texts) for k, line in enumerate(t.split("\n")) if line.strip(" ")]
    same = lambda a, b: a == b or (min(len(a), len(b)) >= 20 and levenshtein(a, b) <= 2)
    want = {(d, k) for n, (d, k, line) in enumerate(lines) if any(same(line, o) for _, _, o in lines[:n])}
    got = line_dedup.repeated_lines(make_docs(texts)).collect()
    assert {(r["doc_id"], r["line"]) for r in got} == want and len(got) == len(want)
    text = {(d, k): line for d, k, line in lines}
    assert all(same(text[r["doc_id"], r["line"]], text[r["first_doc_id"], r["first_line"]]) for r in got)


def test_dropping_lines_keeps_whole_copies_and_odd_rows(make_docs, odd_docs):
    first, second, own = "one line of words here", "another line of words", "something else that is new"
    docs = make_docs([f"{first}\n{second}", f"{first}\n{own}\nmore text", f"{first}\n{second}", None])
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    rest = f"{own}\nmore text"
    whole = f"{first}\n{second}"
    assert got == {0: (whole, len(whole)), 1: (rest, len(rest)), 2: (whole, len(whole)), 3: (None, None)}
    kept = line_dedup.drop_repeated_lines(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    plan = line_dedup.repeated_lines(odd_docs.withColumn("text", F.lower("text")))._jdf.queryExecution().toString()
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))


def test_only_copies_of_one_document_keep_repeated_lines(make_docs):
    """Most lines of documents 4 and 5 come from several others; document 6 is a near copy of the first."""
    rng = random.Random(9)
    sources = [[words(rng, 12) for _ in range(10)] for _ in range(4)]
    own = [words(rng, 12) for _ in range(3)]
    mixed = [s[0] for s in sources]
    near = sources[0][:9] + [words(rng, 12)]
    docs = make_docs(["\n".join(lines) for lines in [*sources, mixed + own, mixed, near, sources[1][:3] + own[:1] + ["new here"]]])
    got = {r["doc_id"]: r["text"].split("\n") for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {**dict(enumerate(sources)), 4: own, 6: near, 7: ["new here"]}
