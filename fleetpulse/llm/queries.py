"""Jobs over the tables of a folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import centroids, class_model, hard_negatives, licenses, line_dedup, mixing, near_duplicates, quality, token_counts, toxicity, word_bpe


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def held_out(one_in: int) -> Column:
    """One document in so many, chosen by its id, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % one_in == 2, F.lit(False))


def tokenizer_file(name: str) -> bytes:
    """The content of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they fit a context of 4096."""
    return token_counts.count_tokens(documents(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"), {"doc_id": "doc_id"})


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line measures of every document, and whether the quality rules keep it."""
    return quality.document_quality(documents(spark, tables_dir))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences named in every document."""
    return licenses.scan_licences(documents(spark, tables_dir), {"doc_id": "doc_id"})


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with weights 1, 2, 3 takes."""
    counts = mixing.copy_counts(documents(spark, tables_dir))
    return counts.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never sees a quarter of the labels."""
    docs, labels = documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out(4)))
    scored = toxicity.score_toxicity(docs, model, {"doc_id": "doc_id", "held_out": held_out(4)})
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that repeats an earlier one, exactly or but for a few edits."""
    return line_dedup.repeated_lines(documents(spark, tables_dir))


def document_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return word_bpe.encoding_digests(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json").decode(), {"doc_id": "doc_id"})


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for one vector in 50, after one label in seven is moved on by one, as noisy labels would be."""
    vectors = embeddings(spark, tables_dir)
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", noisy))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's cluster among 40, and its distance to the centroid."""
    return centroids.cluster_vectors(embeddings(spark, tables_dir))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of word classes that never sees a seventh of them."""
    docs = documents(spark, tables_dir)
    model = class_model.fit_class_model(docs.where(~held_out(7)))
    return class_model.score_texts(docs, model, {"doc_id": "doc_id", "held_out": held_out(7)})
