"""Jobs over the timing logs written by the report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import timings
from fleetpulse.plans.common import locations
from fleetpulse.sources.tables import read_table


def parse_timing_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slice index and seconds of every well-formed slice line."""
    return timings.parse_timing_log(read_table(spark, tables_dir, "timing_log"))


def throughput_summary(spark: SparkSession, tables_dir: str, output: str | None = None,
                       rows_per_slice: int = timings.SLICE_ROWS) -> DataFrame:
    """Per log file, mean seconds and rows per second; written apart from the logs."""
    loc = locations(spark, "throughput_summary", output=output)
    summary = timings.throughput_summary(read_table(spark, tables_dir, "timing_log"), rows_per_slice)
    summary.write.mode("errorifexists").parquet(loc["output"])
    return spark.read.parquet(loc["output"])


def timing_by_job_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file and job kind: count, mean and max seconds."""
    return timings.timing_by_job_kind(read_table(spark, tables_dir, "timing_log"))
