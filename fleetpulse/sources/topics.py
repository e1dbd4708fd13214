"""Topic logs as batch or streaming DataFrames of Kafka-shaped rows.

Two transports give the same columns (topic, partition, offset, timestamp,
timestamp_type, key, value):

* Kafka itself (needs the ``spark-sql-kafka-0-10`` package on the classpath);
* Parquet files holding Kafka-shaped rows, used offline and in tests. As a
  stream, new files appearing in the folder are new messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.schema import MESSAGE_SCHEMA
from fleetpulse.session import ensure_utc, settings

TOPIC_TABLE = "topic_messages"
#: Topics for which a task keeps a file open at once; with more it sorts its messages by topic first.
OPEN_TOPICS = "16"
#: How topic logs are stored. Messages repeat their field names, so they shrink well;
#: small row groups bound the memory of the open files.
LOG_FILES = {"compression": "zstd", "parquet.block.size": str(32 << 20)}


def read_topic_log(spark: SparkSession, folder: str, topics: list[str] | None = None,
                   table: str = TOPIC_TABLE) -> DataFrame:
    """Batch read of a topic log; the topic filter is pushed into the scan."""
    ensure_utc(spark)
    df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def stream_topic_log(spark: SparkSession, folder: str, topics: list[str] | None = None,
                     file_glob: str = f"{TOPIC_TABLE}.parquet*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a topic log kept as Parquet files of Kafka-shaped rows in ``folder``.

    Every file already present counts from the earliest message on the first
    run; files added later are picked up by later micro-batches. Progress lives
    in the caller's checkpoint.
    """
    ensure_utc(spark)
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(folder)
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df


def stream_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """Stream of Kafka topics; same columns as :func:`stream_topic_log`."""
    ensure_utc(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_SCHEMA.fieldNames())


def write_topic_log(messages: DataFrame, path: str) -> None:
    """Store messages below a new folder, partitioned by topic.

    A task writes to the files of all its topics as messages come, so none are
    sorted or spilled.
    """
    with settings(messages.sparkSession, maxConcurrentOutputFileWriters=OPEN_TOPICS):
        messages.write.mode("errorifexists").options(**LOG_FILES).partitionBy("topic").parquet(path)


def write_kafka(df: DataFrame, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Publish rows with ``topic`` and ``value`` columns as unkeyed Kafka messages."""
    writer = df.select("topic", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
