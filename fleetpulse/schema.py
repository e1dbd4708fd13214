"""Schemas of the telemetry reading, the topic routes and the refund domain."""

from __future__ import annotations

from pyspark.sql import types as T

TYRES = ("front_left", "front_right", "rear_left", "rear_right")

# The 16 fields of a reading, in wire order (timestamp last), with their types.
READING_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("vehicle_id", T.StringType()),
    ("latitude", T.StringType()),
    ("longitude", T.StringType()),
    ("speed", T.FloatType()),
    ("fuel_level", T.FloatType()),
    ("engine_temperature", T.FloatType()),
    ("odometer", T.IntegerType()),
    ("engine_status", T.StringType()),
    ("battery_voltage", T.FloatType()),
    ("front_left", T.IntegerType()),
    ("front_right", T.IntegerType()),
    ("rear_left", T.IntegerType()),
    ("rear_right", T.IntegerType()),
    ("owner_name", T.StringType()),
    ("driving_license_number", T.StringType()),
    ("timestamp", T.TimestampType()),
)
READING_NAMES: tuple[str, ...] = tuple(n for n, _ in READING_FIELDS)
READING_TYPES: dict[str, T.DataType] = dict(READING_FIELDS)

READING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in READING_FIELDS])
ARCHIVE_SCHEMA = T.StructType([T.StructField("id", T.LongType(), False), *READING_SCHEMA.fields])
ARCHIVE_COLUMNS: tuple[str, ...] = ("id", *READING_NAMES)

# Topic name -> fields each message on it carries. The first four are what the
# producer publishes; the engine topic is consumed but had no publisher.
TOPIC_FIELDS: dict[str, tuple[str, ...]] = {
    "database": READING_NAMES,
    "aggregation_car": ("timestamp", "engine_temperature", "battery_voltage", *TYRES),
    "aggregation_general": ("timestamp", "speed", "fuel_level", "odometer"),
    "diagnostics": ("timestamp", "speed", "fuel_level", "engine_status", *TYRES),
    "aggregation_engine": ("timestamp", "engine_temperature", "battery_voltage"),
}
PRODUCER_ROUTES: tuple[str, ...] = ("database", "aggregation_car", "aggregation_general", "diagnostics")
NARROW_ROUTES: tuple[str, ...] = ("aggregation_car", "aggregation_general", "diagnostics", "aggregation_engine")

# Kafka record shape; offline, topic logs are Parquet files with these columns.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

TIMING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)

MONEY = T.DecimalType(10, 2)

REFUND_FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("address", T.StringType()),
    ]
)
TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("transaction_date", T.TimestampType()),
        T.StructField("order_total", MONEY),
    ]
)
REFUNDS_SCHEMA = T.StructType(
    [
        T.StructField("refund_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("amount_refunded", MONEY),
        T.StructField("refund_date", T.TimestampType()),
    ]
)
ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
    ]
)
