"""Approximate distinct counts and quantiles with Spark's mergeable sketches.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) both aggregate partially on the map side and merge
fixed-size sketches after the shuffle, so memory per group stays bounded no
matter how many readings a day or an hour holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def approx_distinct_vehicles_daily(archive: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact readings and estimated distinct vehicle ids per UTC day."""
    return (
        archive.filter(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles"))
    )


def approx_speed_quantiles_hourly(archive: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate speed quantiles (stored values) per UTC hour."""
    q = F.percentile_approx("speed", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return (
        archive.filter(F.col("timestamp").isNotNull() & F.col("speed").isNotNull())
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select("hour", "readings", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)])
    )


#: Buckets of a stored sketch, as a power of two; the estimate is within 1% or so.
SKETCH_BITS = 14


def daily_vehicle_summaries(archive: DataFrame) -> DataFrame:
    """One small row per UTC day: its readings and a mergeable sketch of its vehicle ids."""
    return (
        archive.filter(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("vehicle_id", SKETCH_BITS).alias("vehicles"))
    )


def vehicles_between_dates(summaries: DataFrame) -> DataFrame:
    """Readings and estimated distinct vehicles for every pair of days with readings, from daily summaries.

    A day's summary is merged into each range that holds the day.
    """
    ends = summaries.select("day")
    starts, stops = ends.withColumnRenamed("day", "from_day"), ends.withColumnRenamed("day", "to_day")
    ranges = starts.join(stops, F.col("from_day") <= F.col("to_day"))
    held = ranges.join(summaries, F.col("day").between(F.col("from_day"), F.col("to_day")))
    return held.groupBy("from_day", "to_day").agg(
        F.sum("readings").alias("readings"), F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("approx_vehicles"))
