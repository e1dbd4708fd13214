"""Parallel JDBC access to an archive held in a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str = "id", lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 1) -> DataFrame:
    """Read a table over JDBC, split into ``num_partitions`` id ranges.

    With bounds given, Spark issues one range query per partition; filters
    and projections are pushed into each query. Credentials come from the
    caller's ``properties``.
    """
    if lower_bound is None or upper_bound is None or num_partitions <= 1:
        return spark.read.jdbc(url=url, table=table, properties=properties)
    return spark.read.jdbc(
        url=url, table=table, column=partition_column, lowerBound=lower_bound,
        upperBound=upper_bound, numPartitions=num_partitions, properties=properties,
    )


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10000) -> None:
    """Append rows in batched inserts, one transaction per task."""
    df.write.option("batchsize", str(batch_size)).jdbc(url=url, table=table, mode="append", properties=properties)
