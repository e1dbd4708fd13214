"""Refund jobs: loading the document feed into tables, merging, audits and reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import accounts
from fleetpulse.operators import refunds as R
from fleetpulse.plans.common import locations
from fleetpulse.session import shared_dir
from fleetpulse.sources.tables import read_table

EXTRACTS = {
    "customers": ("refund_customers", "customer_id"),
    "transactions": ("refund_transactions", "transaction_id"),
    "refunds": ("refund_records", "refund_id"),
    "items": ("refund_order_items", "item_id"),
}


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "refund_feed")


def _extracts(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {k: read_table(spark, tables_dir, t) for k, (t, _) in EXTRACTS.items()}


def refund_tables(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Split the feed into the four tables under ``output``; return the refunds table.

    Documents that are not JSON objects are set aside under ``rejected``.
    """
    loc = locations(spark, "refund_tables", output=output)
    feed = _feed(spark, tables_dir)
    docs = R.documents(feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, df in R.split_documents(docs).items():
            df.write.mode("errorifexists").parquet(f"{loc['output']}/{name}")
    finally:
        docs.unpersist()
    R.document_rejects(feed, with_body=True).filter("reason IN ('null_body', 'not_json')").write.mode(
        "errorifexists").parquet(f"{loc['output']}/rejected")
    return spark.read.parquet(f"{loc['output']}/refunds")


def refund_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each refund with the time it was valid, from the feed."""
    return R.refund_history(_feed(spark, tables_dir))


def feed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest customer row per customer id, from the feed."""
    return R.customer_table(_feed(spark, tables_dir))


def feed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest transaction row per transaction id, from the feed."""
    return R.transaction_table(_feed(spark, tables_dir))


def feed_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest order item row per item id, from the feed's item arrays."""
    return R.item_table(_feed(spark, tables_dir))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violating rows per declared key constraint of the four extracts."""
    return R.constraint_counts(R.constraint_rows(**_extracts(spark, tables_dir)))


def key_violation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each offending key value per constraint, with its row count."""
    return R.constraint_rows(**_extracts(spark, tables_dir))


def refund_upsert(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Merge the feed into the four extracts (by key); write all four, return refunds."""
    loc = locations(spark, "refund_upsert", output=output)
    docs = R.documents(_feed(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        source = R.split_documents(docs)
        for name, (table, key) in EXTRACTS.items():
            target = read_table(spark, tables_dir, table)
            R.upsert(target, source[name], key).write.mode("errorifexists").parquet(f"{loc['output']}/{name}")
    finally:
        docs.unpersist()
    return spark.read.parquet(f"{loc['output']}/refunds")


def refund_document_rejects(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Feed documents that cannot be loaded; written with body and reason to a quarantine table."""
    loc = locations(spark, "refund_document_rejects", quarantine=quarantine)
    R.document_rejects(_feed(spark, tables_dir), with_body=True).write.mode("errorifexists").parquet(
        loc["quarantine"])
    return spark.read.parquet(loc["quarantine"]).select("feed_offset", "reason")


def refunds_by_reason_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund counts and totals per month and normalised reason."""
    return R.refunds_by_reason_monthly(read_table(spark, tables_dir, "refund_records"))


def customer_refund_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: refunds, total refunded, latest refund date."""
    return R.customer_refund_totals(_feed(spark, tables_dir))


def refund_amount_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds above their order total and orders whose lines do not add up."""
    return R.refund_amount_checks(_feed(spark, tables_dir))


def refund_customer_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers registered under several ids with one e-mail address."""
    return R.customer_duplicates(read_table(spark, tables_dir, "refund_customers"))


def refund_customer_duplicate_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared e-mail addresses as (email, customer_id) rows."""
    return R.customer_duplicate_members(read_table(spark, tables_dir, "refund_customers"))


def refund_documents_build(spark: SparkSession, tables_dir: str, decimals_as_double: bool = False) -> DataFrame:
    """One nested JSON document per refund, assembled from the four extracts."""
    return R.build_documents(**_extracts(spark, tables_dir), decimals_as_double=decimals_as_double)


def refund_customer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer accounts linked by e-mail addresses or phone numbers, directly or over other accounts."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return accounts.customer_groups(read_table(spark, tables_dir, "refund_customers"))
