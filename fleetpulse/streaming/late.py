"""Readings that come too late for their window, reported while the window streams run.

A window stream forgets a window once its watermark has passed the window's end:
the greatest event time among readings that arrived earlier, less a delay. Spark
counts the readings it then drops but does not show them. Here the watermark of
each reading follows from arrival times alone, not from where micro-batches end.

A batch leaves two rows per stream to the next one: the greatest event time up to
its last arrival, and before it. They are read like any other reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.predicates import FAULT_STATUS
from fleetpulse.operators.messages import decode_topic
from fleetpulse.operators.windows import LONG_WINDOW, SHORT_WINDOW
from fleetpulse.streaming.queries import LONG_DELAY, SHORT_DELAY
from fleetpulse.streaming.runner import trigger

#: Topic -> the stream that reads it, its window and its delay.
STREAMS = {
    "aggregation_car": ("stream_car_health", SHORT_WINDOW, SHORT_DELAY),
    "aggregation_engine": ("stream_engine_health", SHORT_WINDOW, SHORT_DELAY),
    "diagnostics": ("stream_fault_diagnostics", SHORT_WINDOW, SHORT_DELAY),
    "database": ("stream_long_health", LONG_WINDOW, LONG_DELAY),
}
SPAN_SECONDS = 60
READINGS = "topic string, partition int, offset bigint, event_time timestamp, arrival_time timestamp"
LATE = ("stream string, topic string, partition int, offset bigint, event_time timestamp, window_start timestamp, "
        "window_end timestamp, watermark timestamp, arrival_time timestamp")


def windowed_readings(messages: DataFrame) -> DataFrame:
    """The messages that the window streams take: those with an event time, and of diagnostics only faults."""
    sent = messages.filter(F.col("topic").isin(*STREAMS)).withColumnRenamed("timestamp", "arrival_time")
    read = decode_topic(sent, ("timestamp", "engine_status"), keep=("topic", "partition", "offset", "arrival_time"))
    taken = (F.col("topic") != "diagnostics") | (F.col("engine_status") == FAULT_STATUS)
    return read.filter(F.col("timestamp").isNotNull() & taken).select(
        "topic", "partition", "offset", F.col("timestamp").alias("event_time"), "arrival_time")


def with_latest_before(readings: DataFrame, span: int = SPAN_SECONDS) -> DataFrame:
    """Add ``latest``, the greatest event time among the topic's readings that arrived strictly earlier.

    Readings are put in order within short spans of arrival time only, so that one
    topic is spread over many tasks.
    """
    rows = readings.withColumn("span", F.floor(F.col("arrival_time").cast("double") / span))
    earlier = Window.partitionBy("topic").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("topic", "span").agg(F.max("event_time").alias("greatest"))
    spans = spans.select("topic", "span", F.max("greatest").over(earlier).alias("before_span"))
    within = Window.partitionBy("topic", "span").orderBy(F.unix_micros("arrival_time")).rangeBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("before_span", F.max("event_time").over(within))
    return rows.join(spans, ["topic", "span"]).withColumn("latest", latest).drop("span", "before_span")


def handed_on(readings: DataFrame) -> DataFrame:
    """What the next batch must know: two rows per topic in place of all readings so far."""
    last = F.max(F.struct("arrival_time", "latest"))
    ends = readings.groupBy("topic").agg(last.alias("last"), F.max("event_time").alias("greatest"))
    at = F.col("last.arrival_time")
    row = lambda event, arrival: F.struct(event.alias("event_time"), arrival.alias("arrival_time"))
    rows = F.array(row(F.col("greatest"), at), row(F.col("last.latest"), at - F.expr("INTERVAL 1 MICROSECOND")))
    ends = ends.select("topic", F.inline(rows)).filter("event_time IS NOT NULL")
    return ends.select("topic", F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
                       "event_time", "arrival_time")


def late_rows(readings: DataFrame) -> DataFrame:
    """Readings whose window had closed before they arrived, from the result of :func:`with_latest_before`."""
    def setting(value) -> Column:
        return F.coalesce(*[F.when(F.col("topic") == topic, value(*stream)) for topic, stream in STREAMS.items()])

    seconds = lambda interval: F.unix_seconds(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {interval}"))
    width = setting(lambda name, window, delay: seconds(window))
    start = F.floor(F.unix_seconds("event_time") / width) * width
    watermark = F.timestamp_seconds(F.unix_seconds("latest") - setting(lambda name, window, delay: seconds(delay)))
    return readings.filter("offset IS NOT NULL").select(
        setting(lambda name, window, delay: F.lit(name)).alias("stream"), "topic", "partition", "offset", "event_time",
        F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + width).alias("window_end"),
        watermark.alias("watermark"), "arrival_time").filter("window_end <= watermark")


def start_late_rows(messages: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                    interval: str | None = None) -> StreamingQuery:
    """Append the late readings of each micro-batch to ``output``.

    Batches must come in order of arrival time. Each writes folders named after its
    number, so that a batch repeated after a failure replaces its own rows.
    """
    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        readings = windowed_readings(batch)
        if number:
            readings = readings.unionByName(spark.read.schema(READINGS).parquet(f"{output}/clock/batch={number - 1}"))
        readings = with_latest_before(readings).persist()
        late_rows(readings).write.mode("overwrite").parquet(f"{output}/late/batch={number}")
        handed_on(readings).write.mode("overwrite").parquet(f"{output}/clock/batch={number}")
        readings.unpersist()

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, interval).start()
