"""Streaming jobs over the topic log, each with its own checkpoint and sink.

Run with ``available_now=True`` (the default) a job drains what the topic
holds and returns the committed result; restarted with the same
``checkpoint`` and ``output`` it continues where it stopped, neither losing
nor repeating windows. With ``available_now=False`` the query keeps running
and the returned DataFrame reads whatever has been committed so far.

``messages`` replaces the Parquet topic log by any stream of Kafka-shaped
rows, for example :func:`fleetpulse.sources.topics.stream_kafka`. Other
keyword options (``width``, ``delay``, ``topic``, thresholds) go to the query
definition in :mod:`fleetpulse.streaming.queries`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.messages import decode_topic, fanout_readings
from fleetpulse.plans.common import locations
from fleetpulse.schema import READING_NAMES
from fleetpulse.sources.topics import stream_topic_log
from fleetpulse.streaming import late
from fleetpulse.streaming import queries as Q
from fleetpulse.streaming import runner


def _source(spark: SparkSession, tables_dir: str, topic: str, messages: DataFrame | None,
            build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The message stream; a ``topic`` option given to the query also picks the topic read."""
    topic = getattr(build, "keywords", {}).get("topic", topic)
    return messages if messages is not None else stream_topic_log(spark, tables_dir, [topic])


def _append_job(spark: SparkSession, tables_dir: str, job: str, topic: str,
                build: Callable[[DataFrame], DataFrame], output: str | None, checkpoint: str | None,
                available_now: bool, partition_by: list[str] | None = None,
                messages: DataFrame | None = None, **options) -> DataFrame:
    loc = locations(spark, job, output=output, checkpoint=checkpoint)
    result = build(_source(spark, tables_dir, topic, messages, build))
    q = runner.start_append(result, loc["output"], loc["checkpoint"], available_now=available_now,
                            partition_by=partition_by)
    if available_now:
        runner.run(q)
    out = runner.read_append(spark, loc["output"], result.schema)
    return out.select(*result.columns)


def _complete_job(spark: SparkSession, tables_dir: str, job: str, topic: str,
                  build: Callable[[DataFrame], DataFrame], output: str | None, checkpoint: str | None,
                  available_now: bool, messages: DataFrame | None = None) -> DataFrame:
    loc = locations(spark, job, output=output, checkpoint=checkpoint)
    result = build(_source(spark, tables_dir, topic, messages, build))
    q = runner.start_complete(result, loc["output"], loc["checkpoint"], available_now=available_now)
    if available_now:
        runner.run(q)
    return runner.read_latest_snapshot(spark, loc["output"], result.schema)


def stream_car_health(spark: SparkSession, tables_dir: str, output: str | None = None,
                      checkpoint: str | None = None, available_now: bool = True,
                      messages: DataFrame | None = None, **options) -> DataFrame:
    """10 s car-health means from ``aggregation_car``; 5 s watermark, append."""
    return _append_job(spark, tables_dir, "stream_car_health", "aggregation_car",
                       partial(Q.car_health, **options), output, checkpoint, available_now, messages=messages)


def stream_engine_health(spark: SparkSession, tables_dir: str, output: str | None = None,
                         checkpoint: str | None = None, available_now: bool = True,
                         messages: DataFrame | None = None, **options) -> DataFrame:
    """10 s engine and battery means from ``aggregation_engine``; 5 s watermark, append."""
    return _append_job(spark, tables_dir, "stream_engine_health", "aggregation_engine",
                       partial(Q.engine_health, **options), output, checkpoint, available_now, messages=messages)


def stream_fast_fuelled_count(spark: SparkSession, tables_dir: str, output: str | None = None,
                              checkpoint: str | None = None, available_now: bool = True,
                              messages: DataFrame | None = None, **options) -> DataFrame:
    """10 s fast-and-fuelled counts from ``aggregation_general``, complete mode."""
    return _complete_job(spark, tables_dir, "stream_fast_fuelled_count", "aggregation_general",
                         partial(Q.fast_fuelled_count, **options), output, checkpoint, available_now, messages=messages)


def stream_fast_fuelled_closed_count(spark: SparkSession, tables_dir: str, output: str | None = None,
                                     checkpoint: str | None = None, available_now: bool = True,
                                     messages: DataFrame | None = None, **options) -> DataFrame:
    """10 s fast-and-fuelled counts, each window emitted once when closed."""
    return _append_job(spark, tables_dir, "stream_fast_fuelled_closed_count", "aggregation_general",
                       partial(Q.fast_fuelled_count, **options), output, checkpoint, available_now, messages=messages)


def stream_fault_diagnostics(spark: SparkSession, tables_dir: str, output: str | None = None,
                             checkpoint: str | None = None, available_now: bool = True,
                             messages: DataFrame | None = None, **options) -> DataFrame:
    """10 s means over engine-fault readings from ``diagnostics``; append."""
    return _append_job(spark, tables_dir, "stream_fault_diagnostics", "diagnostics",
                       partial(Q.fault_diagnostics, **options), output, checkpoint, available_now, messages=messages)


def stream_fault_episodes(spark: SparkSession, tables_dir: str, output: str | None = None,
                          checkpoint: str | None = None, available_now: bool = True,
                          messages: DataFrame | None = None, **options) -> DataFrame:
    """One alert per vehicle and fault episode from ``database``; 5 s watermark, append."""
    return _append_job(spark, tables_dir, "stream_fault_episodes", "database",
                       partial(Q.fault_episodes, **options), output, checkpoint, available_now, messages=messages)


def stream_fault_engine_values(spark: SparkSession, tables_dir: str, output: str | None = None,
                               checkpoint: str | None = None, available_now: bool = True,
                               messages: DataFrame | None = None, **options) -> DataFrame:
    """Each ``diagnostics`` fault with the engine values sent on ``aggregation_car``; append."""
    def build(faults: DataFrame) -> DataFrame:
        cars = messages if messages is not None else stream_topic_log(spark, tables_dir, ["aggregation_car"])
        return Q.fault_engine_values(faults, cars, **options)

    return _append_job(spark, tables_dir, "stream_fault_engine_values", "diagnostics", build, output, checkpoint,
                       available_now, messages=messages)


def stream_long_health(spark: SparkSession, tables_dir: str, output: str | None = None,
                       checkpoint: str | None = None, available_now: bool = True,
                       messages: DataFrame | None = None, **options) -> DataFrame:
    """10 min car-health means from ``database``; 11 min watermark, append."""
    return _append_job(spark, tables_dir, "stream_long_health", "database",
                       partial(Q.long_health, **options), output, checkpoint, available_now, messages=messages)


def stream_fleet_windows(spark: SparkSession, tables_dir: str, output: str | None = None,
                         checkpoint: str | None = None, available_now: bool = True,
                         messages: DataFrame | None = None, **options) -> DataFrame:
    """All report measures per 10 s window from one read of ``database``."""
    return _append_job(spark, tables_dir, "stream_fleet_windows", "database",
                       partial(Q.fleet_windows, **options), output, checkpoint, available_now, messages=messages)


def stream_vehicle_health_windows(spark: SparkSession, tables_dir: str, output: str | None = None,
                                  checkpoint: str | None = None, available_now: bool = True,
                                  messages: DataFrame | None = None, **options) -> DataFrame:
    """Per vehicle and 10 s window car-health means from ``database``."""
    return _append_job(spark, tables_dir, "stream_vehicle_health_windows", "database",
                       partial(Q.vehicle_health_windows, **options), output, checkpoint, available_now,
                       messages=messages)


def stream_fault_rate_windows(spark: SparkSession, tables_dir: str, output: str | None = None,
                              checkpoint: str | None = None, available_now: bool = True,
                              messages: DataFrame | None = None, **options) -> DataFrame:
    """Readings, faults and fault share per 10 s window of ``diagnostics``."""
    return _append_job(spark, tables_dir, "stream_fault_rate_windows", "diagnostics",
                       partial(Q.fault_rate_windows, **options), output, checkpoint, available_now, messages=messages)


def stream_approx_distinct_vehicles(spark: SparkSession, tables_dir: str, output: str | None = None,
                                    checkpoint: str | None = None, available_now: bool = True,
                                    messages: DataFrame | None = None, **options) -> DataFrame:
    """Estimated distinct vehicles per 10 min window of ``database``."""
    return _append_job(spark, tables_dir, "stream_approx_distinct_vehicles", "database",
                       partial(Q.approx_distinct_vehicles, **options), output, checkpoint, available_now,
                       messages=messages)


def stream_vehicle_latest_status(spark: SparkSession, tables_dir: str, output: str | None = None,
                                 checkpoint: str | None = None, available_now: bool = True,
                                 messages: DataFrame | None = None, **options) -> DataFrame:
    """Live fleet status board: per vehicle, reading count and latest reading from ``database``."""
    return _complete_job(spark, tables_dir, "stream_vehicle_latest_status", "database",
                         partial(Q.vehicle_latest_status, **options), output, checkpoint, available_now,
                         messages=messages)


def stream_fault_readings(spark: SparkSession, tables_dir: str, output: str | None = None,
                          checkpoint: str | None = None, available_now: bool = True,
                          messages: DataFrame | None = None, **options) -> DataFrame:
    """Alert feed: each engine-fault reading of ``database`` as it arrives."""
    return _append_job(spark, tables_dir, "stream_fault_readings", "database",
                       partial(Q.fault_alerts, **options), output, checkpoint, available_now, messages=messages)


def fanout_database_topic(spark: SparkSession, tables_dir: str, output: str | None = None,
                          checkpoint: str | None = None, available_now: bool = True,
                          messages: DataFrame | None = None, servers: str | None = None, **options) -> DataFrame:
    """Derive the four narrow topics from ``database``; output partitioned by topic.

    With ``servers`` a second query, with a checkpoint of its own, publishes the
    same messages to these Kafka servers, unkeyed, each to its topic.
    """
    loc = locations(spark, "fanout_database_topic", output=output, checkpoint=checkpoint)

    def build(messages: DataFrame) -> DataFrame:
        decoded = decode_topic(messages.filter(F.col("topic") == "database"), READING_NAMES, flag="_obj")
        return fanout_readings(decoded.filter(F.col("_obj")).drop("_obj"), **options)

    if servers:
        derived = build(_source(spark, tables_dir, "database", messages, build))
        query = runner.start_kafka(derived, servers, f"{loc['checkpoint']}-kafka", available_now=available_now)
        if available_now:
            runner.run(query)
    return _append_job(spark, tables_dir, "fanout_database_topic", "database", build, loc["output"],
                       loc["checkpoint"], available_now, partition_by=["topic"], messages=messages)


def stream_late_row_drops(spark: SparkSession, tables_dir: str, output: str | None = None,
                          checkpoint: str | None = None, available_now: bool = True,
                          messages: DataFrame | None = None) -> DataFrame:
    """Readings that come too late for their window in the four window streams of means."""
    loc = locations(spark, "stream_late_row_drops", output=output, checkpoint=checkpoint)
    source = messages if messages is not None else stream_topic_log(spark, tables_dir, list(late.STREAMS))
    query = late.start_late_rows(source, loc["output"], loc["checkpoint"], available_now)
    if available_now:
        runner.run(query)
    schema = spark.createDataFrame([], late.LATE).schema
    return runner.read_append(spark, f"{loc['output']}/late", schema).select(*schema.names)
