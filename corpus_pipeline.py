"""Prepare a text corpus for training: filter, deduplicate, mix and encode ``documents``."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import line_dedup, mixing, near_duplicates, quality, word_bpe
from fleetpulse.llm.queries import documents, tokenizer_file
from fleetpulse.llm.texts import listed, remove_stored
from fleetpulse.session import shared_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Tables that the stages so far have stored for themselves.
LEFT_OVER: list[str] = []


def tidy(stage: Stage) -> Stage:
    """Free the disk that finished stages hold when the next one begins.

    Write the result of a stage before you call the next one: its own tables
    then go, but for those that ``docs`` reads. Shuffle files go with the query
    that made them, here and in later queries of the session.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
        remove_stored(spark, LEFT_OVER, docs)
        with listed(LEFT_OVER):
            return stage(spark, docs, sf_dir)

    return run


@tidy
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines of the others."""
    return quality.apply_quality_rules(docs)


@tidy
def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that repeat an earlier one but for a few edits."""
    return line_dedup.drop_repeated_lines(docs)


@tidy
def near_duplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


@tidy
def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mixing.mixed_documents(docs)


@tidy
def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and the text they decode to."""
    return word_bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json").decode(), {c: c for c in docs.columns if c != "text"})


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicate_documents),
    ("source mix", source_mix),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, each stored before the next reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
