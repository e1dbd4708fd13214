"""Batch jobs over the topic log: decoding, rejects, routing and topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.records import stamp_event_time
from fleetpulse.operators import messages as M
from fleetpulse.plans.common import locations
from fleetpulse.schema import PRODUCER_ROUTES
from fleetpulse.sources.tables import read_archive
from fleetpulse.sources.topics import read_topic_log, write_kafka, write_topic_log


def decode_database_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``database`` message decoded into typed reading columns."""
    return M.decode_database_topic(read_topic_log(spark, tables_dir, ["database"]))


def database_topic_rejects(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Refused ``database`` messages; written with their value to a quarantine table."""
    loc = locations(spark, "database_topic_rejects", quarantine=quarantine)
    rejects = M.database_topic_rejects(read_topic_log(spark, tables_dir, ["database"]), with_value=True)
    rejects.write.mode("errorifexists").parquet(loc["quarantine"])
    return spark.read.parquet(loc["quarantine"]).select("partition", "offset", "reason", "missing")


def route_readings_to_topics(spark: SparkSession, tables_dir: str, output: str | None = None,
                             bootstrap_servers: str | None = None, restamp: bool = False,
                             routes: tuple[str, ...] = PRODUCER_ROUTES) -> DataFrame:
    """Replay archived readings as unkeyed JSON messages on the producer's four topics.

    With ``bootstrap_servers`` the messages are published to Kafka; otherwise
    they are written as a topic log partitioned by topic. ``restamp`` replaces
    each reading's event time by the send time (whole seconds), as a live
    producer does; all four messages of a reading share it.
    """
    archive = read_archive(spark, tables_dir)
    if restamp:
        archive = stamp_event_time(archive)
    routed = M.route_readings(archive, routes)
    if bootstrap_servers:
        write_kafka(routed, bootstrap_servers)
        return routed
    loc = locations(spark, "route_readings_to_topics", output=output)
    write_topic_log(routed, loc["output"])
    return spark.read.parquet(loc["output"]).select("topic", "source_id", "value")


def republish_missing_messages(spark: SparkSession, tables_dir: str, output: str | None = None,
                               bootstrap_servers: str | None = None) -> DataFrame:
    """Close the holes of the derived topics: messages that full readings on ``database`` call for but that never came.

    They are written as a topic log partitioned by topic. With
    ``bootstrap_servers`` they are also published to Kafka, from that log.
    """
    loc = locations(spark, "republish_missing_messages", output=output)
    write_topic_log(M.missing_messages(read_topic_log(spark, tables_dir)), loc["output"])
    schema = "partition int, offset bigint, value binary, topic string"
    missing = spark.read.schema(schema).parquet(loc["output"]).select("topic", "partition", "offset", "value")
    if bootstrap_servers:
        write_kafka(missing, bootstrap_servers)
    return missing


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: counts, offsets, holes, nulls and broker times."""
    return M.topic_partition_summary(read_topic_log(spark, tables_dir))


def topic_validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: how many messages decode cleanly and why the others do not."""
    return M.topic_validation_summary(read_topic_log(spark, tables_dir))


def message_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker arrival lag behind event time, per topic and event hour."""
    return M.message_lateness(read_topic_log(spark, tables_dir))


def duplicate_message_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values resent on a topic, with their first copy."""
    return M.duplicate_messages(read_topic_log(spark, tables_dir))
