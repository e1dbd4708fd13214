"""Start streaming queries against durable, checkpointed sinks.

* Append-mode results go to the Parquet file sink: its commit log in the
  checkpoint makes output exactly-once across restarts, and readers of the
  folder see only committed files.
* Complete-mode results (the whole result table on every trigger) go through
  ``foreachBatch``: each epoch's snapshot lands in its own ``epoch=<id>``
  folder of the query's output and readers take the newest one, so a replayed
  epoch rewrites only its own folder.

``available_now=True`` drains everything available and stops, which is how
scheduled backfills and tests run; otherwise the query keeps running on a
processing-time trigger.

A stateful query fixes its number of state partitions at its first start and
keeps it in the checkpoint. Unless told otherwise it gets the session's
shuffle setting, not the cores that happen to be there when it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.session import settings
from fleetpulse.sources.tables import read_if_present
from fleetpulse.sources.topics import LOG_FILES, OPEN_TOPICS


def _start(writer, df: DataFrame, state_partitions: int | None) -> StreamingQuery:
    """Start with ``state_partitions`` shuffle partitions; the query keeps its own copy of the setting."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions or previous))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def trigger(writer, available_now: bool, interval: str | None):
    """Apply ``availableNow`` or a processing-time trigger to a stream writer."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def start_append(df: DataFrame, output: str, checkpoint: str, name: str | None = None,
                 available_now: bool = True, interval: str | None = None,
                 partition_by: list[str] | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append rows to a Parquet folder, exactly once per checkpoint."""
    w = df.writeStream.format("parquet").outputMode("append").option("path", output).option(
        "checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if partition_by:
        w = w.partitionBy(*partition_by).options(**LOG_FILES)
    # The query keeps its own copy of the setting: each task writes to all its partitions at once, without a sort.
    with settings(df.sparkSession, maxConcurrentOutputFileWriters=OPEN_TOPICS):
        return _start(trigger(w, available_now, interval), df, state_partitions)


def start_complete(df: DataFrame, output: str, checkpoint: str, name: str | None = None,
                   available_now: bool = True, interval: str | None = None,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Snapshot the complete result table of every epoch below ``output``."""

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/epoch={epoch_id}")

    w = df.writeStream.outputMode("complete").foreachBatch(write_epoch).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return _start(trigger(w, available_now, interval), df, state_partitions)


def start_kafka(df: DataFrame, bootstrap_servers: str, checkpoint: str, available_now: bool = True,
                interval: str | None = None, options: dict[str, str] | None = None) -> StreamingQuery:
    """Publish a stream's ``topic``/``value`` rows as unkeyed Kafka messages (at least once).

    Needs the ``spark-sql-kafka-0-10`` package. Consumers that must not see a
    message twice deduplicate on the source position carried in the value
    or key, as the archiver does with partition and offset.
    """
    w = (df.select("topic", "value").writeStream.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("checkpointLocation", checkpoint))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return _start(trigger(w, available_now, interval), df, None)


def start_console(df: DataFrame, mode: str = "append", checkpoint: str | None = None, rows: int = 20,
                  interval: str | None = None) -> StreamingQuery:
    """Print each micro-batch's result rows (``append``, ``update`` or ``complete``), for watching a query."""
    w = df.writeStream.outputMode(mode).format("console").option("truncate", "false").option("numRows", str(rows))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return _start(trigger(w, False, interval), df, None)


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def read_append(spark: SparkSession, output: str, schema) -> DataFrame:
    """Committed rows of an append sink (none when the query has not committed a batch)."""
    found = read_if_present(spark, output, schema)
    return found if found is not None else spark.createDataFrame([], schema)


def read_latest_snapshot(spark: SparkSession, output: str, schema) -> DataFrame:
    """Newest finished epoch snapshot written by :func:`start_complete` (empty if none).

    Only that epoch's folder is read. An epoch that is still being written has
    no success mark yet and does not count.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{output}/epoch=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    epochs = [int(f.getPath().getParent().getName().partition("=")[2]) for f in files]
    if not epochs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{output}/epoch={max(epochs)}")
