"""Trips: runs of a vehicle's readings without a long pause.

A busy vehicle's readings are never put in order by one task. Readings are
first joined into stretches within fixed spans of time, spread over tasks.
Only the stretches, of which there are few, are then chained per vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.predicates import FAULT_STATUS, engine_fault

PAUSE_SECONDS = 300
SPAN_SECONDS = 3600
ROLLOVER = 100_000


def vehicle_trips(archive: DataFrame, pause: int = PAUSE_SECONDS, rollover: int = ROLLOVER,
                  status: str = FAULT_STATUS) -> DataFrame:
    """One row per trip: a reading at most ``pause`` seconds after the vehicle's last one continues its trip.

    Readings without a vehicle id or a time are left out. ``distance`` is the
    last odometer value minus the first, over one rollover at most; it is null
    without any value.
    """
    known = archive.filter(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
    span = F.floor(F.col("timestamp").cast("double") / SPAN_SECONDS)
    within = Window.partitionBy("vehicle_id", "span").orderBy("timestamp", "id")
    seconds = lambda c: F.col(c).cast("double")
    apart = lambda at, last: F.coalesce(seconds(at) - last.cast("double") > pause, F.lit(True)).cast("int")
    rows = known.withColumn("span", span)
    rows = rows.withColumn("starts", apart("timestamp", F.lag("timestamp").over(within)))
    rows = rows.withColumn("stretch", F.sum("starts").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    place = F.when(F.col("odometer").isNotNull(), F.struct("timestamp", "id", "odometer"))
    stretches = rows.groupBy("vehicle_id", "span", "stretch").agg(
        F.min("timestamp").alias("trip_start"), F.max("timestamp").alias("trip_end"), F.count(F.lit(1)).alias("readings"),
        F.count_if(engine_fault(status)).alias("faults"), F.sum(F.col("speed").cast("double")).alias("speeds"),
        F.count("speed").alias("measured"), F.min(place).alias("first"), F.max(place).alias("last"),
    )
    chain = Window.partitionBy("vehicle_id").orderBy("trip_start")
    trips = stretches.withColumn("starts", apart("trip_start", F.lag("trip_end").over(chain)))
    trips = trips.withColumn("trip", F.sum("starts").over(chain.rowsBetween(Window.unboundedPreceding, 0)))
    return trips.groupBy("vehicle_id", "trip").agg(
        F.min("trip_start").alias("trip_start"), F.max("trip_end").alias("trip_end"), F.sum("readings").alias("readings"),
        F.sum("faults").alias("faults"), F.try_divide(F.sum("speeds"), F.sum("measured")).alias("avg_speed"),
        F.pmod(F.max("last")["odometer"] - F.min("first")["odometer"], F.lit(rollover)).cast("bigint").alias("distance"),
    ).drop("trip")


# DuckDB statement stating what the report returns (view telemetry_archive).
VEHICLE_TRIPS_SQL = """
WITH r AS (
  SELECT *, coalesce(epoch("timestamp") - lag(epoch("timestamp")) OVER w > 300, true) AS starts
  FROM telemetry_archive WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp", id)),
t AS (SELECT *, sum(starts::INT) OVER (PARTITION BY vehicle_id ORDER BY "timestamp", id ROWS UNBOUNDED PRECEDING) AS trip FROM r)
SELECT vehicle_id, min("timestamp"), max("timestamp"), count(*), count(*) FILTER (engine_status = 'NOT OK'),
       avg(speed::DOUBLE),
       ((last(odometer ORDER BY "timestamp", id) FILTER (odometer IS NOT NULL)
         - first(odometer ORDER BY "timestamp", id) FILTER (odometer IS NOT NULL)) % 100000 + 100000) % 100000
FROM t GROUP BY vehicle_id, trip
"""
