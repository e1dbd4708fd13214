"""Small document tables, odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, __lines string, size int"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from texts; ids count from 0. It has extra columns with clashing names."""

    def make(texts, sources=None, ids=None):
        ids = ids if ids is not None else range(len(texts))
        sources = sources or ["s"] * len(texts)
        rows = [(i, t, "en", s, None if t is None else len(t), "x", 1) for i, t, s in zip(ids, texts, sources, strict=True)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null, empty and blank texts, null ids and sources, repeated rows, and a very long text."""
    rng = random.Random(3)
    one = words(rng, 40)
    texts = [None, "", " \n ", one, one, one, "x", words(rng, 60_000), "é　日本 <|endoftext|>\n\n" + words(rng, 30)]
    return make_docs(texts, ["a", None, "a", "b", "b", None, "b", "a", "c"], [0, None, 2, 3, 3, None, 6, 7, 8])
