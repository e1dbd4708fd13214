"""Vehicles seen at the same place and time.

Readings are dealt to cells of place and time a few times as wide as a meeting
may be. One side of the join also appears in the next cells if it is near their
edge, so that any two readings that meet share a cell. Equal readings of one
vehicle are counted first and compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEGREES_APART = "0.001"
SECONDS_APART = 10
#: Width of a cell, in widths of a meeting.
CELL = 4
#: Latitude and longitude as exact decimals.
DEGREES = "decimal(38,18)"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]*)?\z"


def degrees(text: Column) -> Column:
    """A plain decimal as an exact number, else null."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(DEGREES))


def vehicles_travelling_together(archive: DataFrame, apart: str = DEGREES_APART, seconds: int = SECONDS_APART) -> DataFrame:
    """Pairs of vehicle ids with readings at most ``apart`` degrees (each way) and ``seconds`` apart.

    ``meetings`` counts the pairs of readings. Readings without an id, a time or
    a plain decimal for either coordinate are left out.
    """
    wide = F.lit(apart).cast(DEGREES)
    spots = archive.select("vehicle_id", "timestamp", degrees(F.col("latitude")).alias("lat"), degrees(F.col("longitude")).alias("lon"))
    spots = spots.dropna().groupBy("vehicle_id", "timestamp", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    sides = {"x": (F.col("lon"), wide), "y": (F.col("lat"), wide), "t": (F.col("timestamp").cast("double"), F.lit(seconds))}
    cell = lambda at, width: F.floor(at / (width * CELL)).cast("bigint")
    cells, spread = spots.withColumns({name: cell(at, width) for name, (at, width) in sides.items()}), spots
    for name, (at, width) in sides.items():
        spread = spread.withColumn(name, F.explode(F.sequence(cell(at - width, width), cell(at + width, width))))
    a = spread.select("x", "y", "t", *[F.col(c).alias(f"{c}_a") for c in spots.columns])
    b = cells.select("x", "y", "t", *[F.col(c).alias(f"{c}_b") for c in spots.columns])
    near = lambda c: F.abs(F.col(f"{c}_a") - F.col(f"{c}_b")) <= wide
    time = F.abs(F.col("timestamp_a").cast("double") - F.col("timestamp_b").cast("double")) <= seconds
    met = a.join(b, ["x", "y", "t"]).filter((F.col("vehicle_id_a") < F.col("vehicle_id_b")) & time & near("lat") & near("lon"))
    return met.groupBy(F.col("vehicle_id_a").alias("vehicle_a"), F.col("vehicle_id_b").alias("vehicle_b")).agg(
        F.sum(F.col("n_a") * F.col("n_b")).alias("meetings"),
        F.min(F.least("timestamp_a", "timestamp_b")).alias("first_met"), F.max(F.greatest("timestamp_a", "timestamp_b")).alias("last_met"),
    )


# DuckDB statement stating what the report returns (view telemetry_archive).
TRAVELLING_TOGETHER_SQL = r"""
WITH r AS (
  SELECT vehicle_id, "timestamp", latitude::DECIMAL(38,18) AS lat, longitude::DECIMAL(38,18) AS lon
  FROM telemetry_archive
  WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND regexp_full_match(latitude, '-?[0-9]+(\.[0-9]*)?') AND regexp_full_match(longitude, '-?[0-9]+(\.[0-9]*)?'))
SELECT a.vehicle_id, b.vehicle_id, count(*), min(least(a."timestamp", b."timestamp")), max(greatest(a."timestamp", b."timestamp"))
FROM r a JOIN r b ON a.vehicle_id < b.vehicle_id
  AND b."timestamp" BETWEEN a."timestamp" - INTERVAL 10 SECOND AND a."timestamp" + INTERVAL 10 SECOND
  AND abs(a.lat - b.lat) <= 0.001 AND abs(a.lon - b.lon) <= 0.001
GROUP BY 1, 2
"""
