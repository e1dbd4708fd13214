"""Engine-fault rates by hour and by vehicle, and the vehicles with most faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.predicates import FAULT_STATUS, HEALTHY_STATUS, engine_fault


def _rates(status: str) -> list:
    fault = engine_fault(status)
    return [
        F.count(F.lit(1)).alias("readings"),
        F.count_if(fault).alias("faults"),
    ]


def hourly_fault_rate(archive: DataFrame, status: str = FAULT_STATUS, healthy: str = HEALTHY_STATUS) -> DataFrame:
    """Readings, faults, unknown statuses and fault share per UTC event hour."""
    known = F.col("engine_status").isin(status, healthy)
    return (
        archive.filter(F.col("timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(*_rates(status), F.count_if(~F.coalesce(known, F.lit(False))).alias("unknown_status"))
        .withColumn("fault_share", F.col("faults").cast("double") / F.col("readings"))
    )


def vehicle_fault_rate(archive: DataFrame, status: str = FAULT_STATUS) -> DataFrame:
    """Readings, faults and fault share per exact vehicle id (null is a group)."""
    return (
        archive.groupBy("vehicle_id").agg(*_rates(status))
        .withColumn("fault_share", F.col("faults").cast("double") / F.col("readings"))
    )


def top_fault_vehicles(archive: DataFrame, k: int = 10, status: str = FAULT_STATUS) -> DataFrame:
    """The ``k`` vehicles with most faults; ties go to the lower id (code-point order).

    Counting is a partial/final hash aggregate; the top ``k`` is taken with a
    distributed take-ordered, so only ``k`` rows per task reach the final step.
    """
    counts = (
        archive.filter(engine_fault(status) & F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("faults"))
    )
    top = counts.orderBy(F.col("faults").desc(), F.col("vehicle_id").asc()).limit(k)
    order = Window.orderBy(F.col("faults").desc(), F.col("vehicle_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "vehicle_id", "faults")


# DuckDB statements stating what each query returns (view telemetry_archive).
HOURLY_FAULT_RATE_SQL = """
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE engine_status = 'NOT OK') AS faults,
       count(*) FILTER (WHERE engine_status IS NULL OR engine_status NOT IN ('OK', 'NOT OK')) AS unknown_status,
       CAST(count(*) FILTER (WHERE engine_status = 'NOT OK') AS DOUBLE) / count(*) AS fault_share
FROM telemetry_archive WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

VEHICLE_FAULT_RATE_SQL = """
SELECT vehicle_id, count(*) AS readings, count(*) FILTER (WHERE engine_status = 'NOT OK') AS faults,
       CAST(count(*) FILTER (WHERE engine_status = 'NOT OK') AS DOUBLE) / count(*) AS fault_share
FROM telemetry_archive GROUP BY 1
"""

TOP_FAULT_VEHICLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY faults DESC, vehicle_id) AS INTEGER) AS rank, vehicle_id, faults
FROM (SELECT vehicle_id, count(*) AS faults FROM telemetry_archive
      WHERE vehicle_id IS NOT NULL AND engine_status = 'NOT OK' GROUP BY 1)
ORDER BY faults DESC, vehicle_id LIMIT 10
"""
