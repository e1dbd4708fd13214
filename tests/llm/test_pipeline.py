"""The whole corpus pipeline on a small table with odd rows and clashing columns."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from fleetpulse.session import shared_dir
from tests.llm.conftest import words


def test_pipeline_filters_deduplicates_mixes_and_encodes(make_docs, odd_docs, spark, tmp_path):
    """Copies, near copies, repeated lines and odd rows; extra columns keep their names unless a stage needs them."""
    rng = random.Random(30)
    texts = ["\n".join(words(rng, 15) for _ in range(6)) for _ in range(60)]
    near = texts[0].split(" ")
    near[7] = "changed"
    shared = words(rng, 20)
    texts += [texts[0], " ".join(near), "too short", f"{words(rng, 40)}\n{shared}", f"{words(rng, 40)}\n{shared}"]
    docs = make_docs(texts, ["a", "b"] * 32 + ["a"]).union(odd_docs.withColumn("doc_id", F.col("doc_id") + 1000))
    docs = docs.withColumns({"ids": F.lit(1), "Decoded": F.lit("x"), "meta.url": F.lit("u")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    taken = {r["doc_id"] for r in got}
    assert set(got[0].asDict()) == {*docs.columns, "decoded"} - {"text", "Decoded"}
    assert all(r["meta.url"] == "u" and r["ids"] for r in got)
    assert not taken & {60, 61, 62, None} and len(taken & set(range(60))) > 25
    assert sum(shared.split()[0] in r["decoded"].split() and shared.split()[-1] in r["decoded"].split() for r in {r["doc_id"]: r for r in got}.values()) <= 1


def test_stages_remove_only_their_own_tables(make_docs, spark):
    """A table that the next stage still reads stays, as does everything else in the shared folder."""
    rng = random.Random(31)
    docs = make_docs([words(rng, 50) for _ in range(20)])
    docs.write.parquet(f"{shared_dir(spark)}/given")
    first = corpus_pipeline.source_mix(spark, spark.read.parquet(f"{shared_dir(spark)}/given"), "")
    mine = set(corpus_pipeline.LEFT_OVER)
    second = corpus_pipeline.source_mix(spark, first, "")
    assert second.count() > 0 and first.count() > 0
    second.write.parquet(f"{shared_dir(spark)}/written")
    corpus_pipeline.source_mix(spark, spark.read.parquet(f"{shared_dir(spark)}/written"), "")
    folder = shared_dir(spark).removeprefix("file:")
    assert mine and not any(os.path.exists(p.removeprefix("file:")) for p in mine)
    assert os.path.exists(f"{folder}/given") and os.path.exists(f"{folder}/written")


def test_pipeline_of_an_empty_table(make_docs, spark, tmp_path):
    make_docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
