"""Watermarked window aggregations over decoded topic streams.

Each function maps a DataFrame of Kafka-shaped rows to a result DataFrame
and is valid on a stream (``readStream``) or on a batch log; only the sink
and output mode differ, see :mod:`fleetpulse.streaming.runner`. Filters are
applied before the watermark, so rows that a query discards never advance
its event-time clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.predicates import FAULT_STATUS, FUEL_THRESHOLD, SPEED_THRESHOLD, engine_fault, fast_fuelled
from fleetpulse.operators.measures import engine_battery_means, fault_means, health_means, report_measures
from fleetpulse.operators.messages import decode_topic
from fleetpulse.operators.windows import LONG_WINDOW, SHORT_WINDOW, tumbling
from fleetpulse.schema import TOPIC_FIELDS, TYRES

SHORT_DELAY = "5 seconds"
LONG_DELAY = "11 minutes"
DISTINCT_RSD = 0.01


def topic_readings(messages: DataFrame, topic: str, fields: tuple[str, ...] | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded readings of one topic (the topic filter reaches the source scan)."""
    return decode_topic(messages.filter(F.col("topic") == topic), fields or TOPIC_FIELDS[topic], keep=keep)


def car_health(messages: DataFrame, topic: str = "aggregation_car", width: str = SHORT_WINDOW,
               delay: str = SHORT_DELAY) -> DataFrame:
    """Engine, battery and tyre means per window from the car topic."""
    r = topic_readings(messages, topic).withWatermark("timestamp", delay)
    return tumbling(r, width, health_means())


def engine_health(messages: DataFrame, topic: str = "aggregation_engine", width: str = SHORT_WINDOW,
                  delay: str = SHORT_DELAY) -> DataFrame:
    """Engine temperature and battery means per window from the engine topic."""
    r = topic_readings(messages, topic).withWatermark("timestamp", delay)
    return tumbling(r, width, engine_battery_means())


def fast_fuelled_count(messages: DataFrame, topic: str = "aggregation_general", width: str = SHORT_WINDOW,
                       delay: str = SHORT_DELAY, speed_min: float = SPEED_THRESHOLD,
                       fuel_min: float = FUEL_THRESHOLD) -> DataFrame:
    """Count of fast, fuelled readings per window (passing readings only)."""
    r = topic_readings(messages, topic).filter(fast_fuelled(speed_min, fuel_min)).withWatermark("timestamp", delay)
    return tumbling(r, width, [F.count(F.lit(1)).alias("count")])


def fault_diagnostics(messages: DataFrame, topic: str = "diagnostics", width: str = SHORT_WINDOW,
                      delay: str = SHORT_DELAY, status: str = FAULT_STATUS) -> DataFrame:
    """Speed, fuel and tyre means per window over engine-fault readings."""
    r = topic_readings(messages, topic).filter(engine_fault(status)).withWatermark("timestamp", delay)
    return tumbling(r, width, fault_means(status))


def long_health(messages: DataFrame, topic: str = "database", width: str = LONG_WINDOW,
                delay: str = LONG_DELAY) -> DataFrame:
    """Car-health means per ten-minute window from full readings."""
    fields = ("timestamp", "engine_temperature", "battery_voltage", *TYRES)
    r = topic_readings(messages, topic, fields).withWatermark("timestamp", delay)
    return tumbling(r, width, health_means())


def fleet_windows(messages: DataFrame, topic: str = "database", width: str = SHORT_WINDOW,
                  delay: str = SHORT_DELAY) -> DataFrame:
    """All 13 report measures per window from one read of the full-reading topic."""
    fields = ("timestamp", "speed", "fuel_level", "engine_status", "engine_temperature", "battery_voltage", *TYRES)
    r = topic_readings(messages, topic, fields).withWatermark("timestamp", delay)
    return tumbling(r, width, report_measures())


def vehicle_health_windows(messages: DataFrame, topic: str = "database", width: str = SHORT_WINDOW,
                           delay: str = SHORT_DELAY) -> DataFrame:
    """Per vehicle and window: readings and car-health means.

    The aggregation combines partially before the state-store shuffle, so a
    vehicle id holding a large share of readings adds one partial row per task.
    """
    fields = ("vehicle_id", "timestamp", "engine_temperature", "battery_voltage", *TYRES)
    r = topic_readings(messages, topic, fields).withWatermark("timestamp", delay)
    return tumbling(r, width, [F.count(F.lit(1)).alias("readings"), *health_means()], keys=("vehicle_id",))


def fault_rate_windows(messages: DataFrame, topic: str = "diagnostics", width: str = SHORT_WINDOW,
                       delay: str = SHORT_DELAY, status: str = FAULT_STATUS) -> DataFrame:
    """Readings, faults and fault share per window."""
    r = topic_readings(messages, topic, ("timestamp", "engine_status")).withWatermark("timestamp", delay)
    out = tumbling(r, width, [F.count(F.lit(1)).alias("readings"), F.count_if(engine_fault(status)).alias("faults")])
    return out.withColumn("fault_share", F.col("faults").cast("double") / F.col("readings"))


def approx_distinct_vehicles(messages: DataFrame, topic: str = "database", width: str = LONG_WINDOW,
                             delay: str = LONG_DELAY, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct vehicle ids per window (HyperLogLog++ state per window)."""
    r = topic_readings(messages, topic, ("vehicle_id", "timestamp")).withWatermark("timestamp", delay)
    return tumbling(r, width, [F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles")])


def fault_alerts(messages: DataFrame, topic: str = "database", status: str = FAULT_STATUS) -> DataFrame:
    """Every engine-fault reading, decoded, as soon as it arrives (stateless)."""
    fields = ("vehicle_id", "timestamp", "speed", "fuel_level", "engine_temperature", "battery_voltage", *TYRES,
              "engine_status")
    r = topic_readings(messages, topic, fields, keep=("partition", "offset"))
    return r.filter(engine_fault(status)).drop("engine_status")


STATUS_FIELDS = ("latitude", "longitude", "speed", "fuel_level", "engine_temperature", "battery_voltage", "odometer",
                 "engine_status")


def vehicle_latest_status(messages: DataFrame, topic: str = "database") -> DataFrame:
    """Per exact vehicle id: readings so far and the latest one (event time, then position).

    State is one row per vehicle, so it is bounded by the fleet, not by time;
    run in complete or update mode. ``max_by`` combines partially before the
    state shuffle, so a vehicle id holding many readings is no hot spot.
    """
    r = topic_readings(messages, topic, ("vehicle_id", "timestamp", *STATUS_FIELDS),
                       keep=("partition", "offset")).filter(F.col("timestamp").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    latest = F.max_by(F.struct("timestamp", "partition", "offset", *STATUS_FIELDS), order)
    return r.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("readings"), latest.alias("_l")).select(
        "vehicle_id", "readings", F.col("_l.timestamp").alias("last_seen"),
        F.col("_l.partition").alias("last_partition"), F.col("_l.offset").alias("last_offset"),
        *[F.col(f"_l.{c}").alias(c) for c in STATUS_FIELDS],
    )


def archive_report(archive: DataFrame) -> DataFrame:
    """The whole-archive report kept as running state over an archive stream."""
    return archive.agg(*report_measures())


def fault_episodes(messages: DataFrame, topic: str = "database", pause: str = "5 minutes", delay: str = SHORT_DELAY,
                   status: str = FAULT_STATUS) -> DataFrame:
    """One row per vehicle and run of engine faults at most ``pause`` apart, once the watermark has closed it."""
    fields = ("timestamp", "vehicle_id", "engine_status", "engine_temperature", "battery_voltage")
    faults = topic_readings(messages, topic, fields).filter(engine_fault(status) & F.col("vehicle_id").isNotNull())
    return (
        faults.withWatermark("timestamp", delay)
        .groupBy("vehicle_id", F.session_window("timestamp", pause).alias("episode"))
        .agg(F.min("timestamp").alias("episode_start"), F.max("timestamp").alias("episode_end"), F.count(F.lit(1)).alias("faults"),
             F.max("engine_temperature").alias("max_engine_temperature"), F.min("battery_voltage").alias("min_battery_voltage"))
        .drop("episode")
    )


def fault_engine_values(faults: DataFrame, cars: DataFrame, within: str = "5 seconds", delay: str = SHORT_DELAY,
                        status: str = FAULT_STATUS) -> DataFrame:
    """Each fault on the diagnostics topic with the engine values that its reading sent on the car topic.

    The topics have no key in common. Messages of one reading have equal times
    and tyre pressures, and reach the broker at most ``within`` apart. Both sides
    are forgotten once the broker times of either topic are further on than that.
    """
    keep = ("partition", "offset", "sent")
    sent = lambda messages, topic: messages.filter(F.col("topic") == topic).withColumnRenamed("timestamp", "sent")
    left = decode_topic(sent(faults, "diagnostics"), ("timestamp", "engine_status", *TYRES), keep=keep)
    right = decode_topic(sent(cars, "aggregation_car"),
                         ("timestamp", "engine_temperature", "battery_voltage", *TYRES), keep=keep)
    left = left.filter(engine_fault(status)).withWatermark("sent", delay).alias("f")
    right = right.withWatermark("sent", delay).alias("c")
    same = F.col("f.timestamp") == F.col("c.timestamp")
    for tyre in TYRES:
        same &= F.col(f"f.{tyre}").eqNullSafe(F.col(f"c.{tyre}"))
    near = F.col("c.sent").between(F.col("f.sent") - F.expr(f"INTERVAL {within}"), F.col("f.sent") + F.expr(f"INTERVAL {within}"))
    return left.join(right, same & near).select(
        "f.partition", "f.offset", F.col("c.partition").alias("car_partition"), F.col("c.offset").alias("car_offset"),
        F.col("f.timestamp").alias("event_time"), "c.engine_temperature", "c.battery_voltage")
