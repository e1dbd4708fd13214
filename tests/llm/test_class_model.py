"""Language-model scores: base scores against brute force, and classes that predict held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import class_model


def tokens(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), ""]


def grammar(rng: random.Random, n: int) -> str:
    """Made-up sentences in which a noun always follows a determiner, and a verb a noun."""
    kinds = [[f"{stem}{k}" for k in range(40)] for stem in ("Det", "noun", "verb")]
    return " ".join(rng.choice(kinds[k % 3]) for k in range(n))


@pytest.mark.parametrize("common", [1 << 20, 30])
def test_scores_follow_their_definition(make_docs, odd_docs, monkeypatch, common):
    """With all words common, and with most of them rare; trained on half of the texts."""
    monkeypatch.setattr(class_model, "COMMON", common)
    monkeypatch.setattr(class_model, "CENTRAL", 25)
    monkeypatch.setattr(class_model, "SLICE", 200)
    rng = random.Random(5)
    texts = [grammar(rng, 30) for _ in range(60)] + ["", None, "unseen DET1 É é", " \n "]
    docs = make_docs(texts).union(odd_docs.withColumn("doc_id", F.col("doc_id") + 1000))
    train = docs.where("doc_id % 2 = 0")
    model = class_model.fit_class_model(train)
    got = class_model.score_texts(docs, model, {"doc_id": "doc_id", "text": "text"}).collect()
    counts = Counter(t for r in train.collect() for t in tokens(r["text"]))
    total = sum(counts.values())
    assert len(got) == docs.count()
    for r in got:
        mine = tokens(r["text"])
        assert r["n_tokens"] == len(mine) and r["train_tokens"] == total
        assert r["n_known"] == sum(t in counts for t in mine)
        assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in mine), rel_tol=1e-9)
        assert r["score"] < 0


def test_probabilities_sum_to_one(make_docs):
    """Over the next class, and over the known words of a class and one unseen word."""
    rng = random.Random(6)
    model = class_model.fit_class_model(make_docs([grammar(rng, 50) for _ in range(40)]))
    assert np.allclose((10**model.steps).sum(1), 1)
    vocabulary = model.vocabulary
    seen = np.bincount(model.classes[vocabulary.symbols], (vocabulary.counts - model.discount) / (model.rows[model.classes[vocabulary.symbols]] + 1), class_model.CLASSES)
    assert np.allclose((seen + 10**model.unseen)[1:], 1)


def test_classes_predict_held_out_texts(make_docs, monkeypatch):
    """The order of words tells more than their frequencies, and less once it is lost."""
    monkeypatch.setattr(class_model, "CLASSES", 8)
    rng = random.Random(7)
    model = class_model.fit_class_model(make_docs([grammar(rng, 60) for _ in range(100)]))
    fresh = [grammar(rng, 60) for _ in range(20)]
    mixed = [" ".join(rng.sample(t.split(), 60)) for t in fresh]
    rows = class_model.score_texts(make_docs(fresh + mixed), model, {"doc_id": "doc_id"}).orderBy("doc_id").collect()
    # 120 equally frequent words, of which 40 can follow: 0.48 in log10 a word.
    assert all(r["score"] > r["base_score"] + 60 * 0.3 for r in rows[:20])
    assert all(r["score"] < a["score"] - 30 for a, r in zip(rows[:20], rows[20:]))


def test_empty_tables(make_docs):
    empty = make_docs([])
    model = class_model.fit_class_model(empty)
    assert class_model.score_texts(empty, model, {"doc_id": "doc_id"}).count() == 0
    r = class_model.score_texts(make_docs(["a b"]), model, {"doc_id": "doc_id"}).first()
    assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) == (3, 0, 0, 0.0)
