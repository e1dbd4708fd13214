"""Distance driven per vehicle and day, from consecutive odometer readings.

A step is a reading's odometer minus that of the vehicle's reading before it, by
time, then id. It belongs to the later reading's UTC day. The odometer rolls over
at 100,000. Steps back (late readings, glitches) and implausibly long ones add no
distance; they are counted instead.

A busy vehicle's readings are never put in order by one task. Steps are first
summed within fixed spans of time, spread over tasks. Only the spans, of which
there are few, are then chained per vehicle to add the steps between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLLOVER = 100_000
MAX_STEP = 1_000
SPAN_SECONDS = 3600


def driven(step: Column, rollover: int, max_step: int) -> Column:
    """Distance of a step, or null if it is ignored."""
    ahead = F.when(step < 0, step + rollover).otherwise(step)
    return F.when(ahead.between(0, max_step), ahead)


def vehicle_daily_distance(archive: DataFrame, span: int = SPAN_SECONDS, rollover: int = ROLLOVER,
                           max_step: int = MAX_STEP) -> DataFrame:
    """Per vehicle id and UTC day: readings with an odometer, distance driven and number of ignored steps."""
    known = F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("odometer").isNotNull()
    rows = archive.filter(known).select(
        "vehicle_id", "timestamp", "id", "odometer", F.to_date("timestamp").alias("day"),
        F.floor(F.col("timestamp").cast("double") / span).alias("span"))
    keys = ("vehicle_id", "day", "span")
    step, distance = F.col("step"), driven(F.col("step"), rollover, max_step)
    ignored = F.count_if(step.isNotNull() & distance.isNull())
    place = F.struct("timestamp", "id", "odometer")
    before = F.lag("odometer").over(Window.partitionBy(*keys).orderBy("timestamp", "id"))
    spans = rows.withColumn("step", F.col("odometer") - before).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(distance).alias("within"), ignored.alias("ignored"),
        F.min(place)["odometer"].alias("first"), F.max(place)["odometer"].alias("last"))
    before = F.lag("last").over(Window.partitionBy("vehicle_id").orderBy("day", "span"))
    return spans.withColumn("step", F.col("first") - before).groupBy("vehicle_id", "day").agg(
        F.sum("readings").alias("readings"),
        F.sum(F.coalesce("within", F.lit(0)) + F.coalesce(distance, F.lit(0))).alias("distance"),
        (F.sum("ignored") + ignored).alias("ignored_steps"))


# DuckDB statement stating what the report returns (view telemetry_archive).
VEHICLE_DAILY_DISTANCE_SQL = """
WITH r AS (
  SELECT vehicle_id, "timestamp", odometer,
         odometer - lag(odometer) OVER (PARTITION BY vehicle_id ORDER BY "timestamp", id) AS step
  FROM telemetry_archive
  WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL AND odometer IS NOT NULL),
s AS (
  SELECT *, CASE WHEN step BETWEEN 0 AND 1000 THEN step
                 WHEN step < 0 AND step + 100000 BETWEEN 0 AND 1000 THEN step + 100000 END AS driven
  FROM r)
SELECT vehicle_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS readings,
       CAST(coalesce(sum(driven), 0) AS BIGINT) AS distance,
       count(*) FILTER (step IS NOT NULL AND driven IS NULL) AS ignored_steps
FROM s GROUP BY 1, 2
"""
