"""Event-time tumbling-window aggregates over the archive, in batch.

These recompute, over the whole archive, what the watermarked streams emit
window by window. With no watermark every row and every window counts, so on
the same readings each window a stream emits equals the row here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.predicates import FAULT_STATUS, FUEL_THRESHOLD, SPEED_THRESHOLD, engine_fault, fast_fuelled
from fleetpulse.operators.measures import fault_means, health_means

SHORT_WINDOW = "10 seconds"
LONG_WINDOW = "10 minutes"


def tumbling(df: DataFrame, width: str, measures: Sequence[Column], keys: Sequence[str] = (),
             time_col: str = "timestamp") -> DataFrame:
    """Aggregate ``measures`` per epoch-aligned ``[start, start + width)`` window.

    Rows with a null event time join no window. Works on batch and streaming
    frames alike (a stream adds its watermark before calling this).
    """
    agg = df.groupBy(*keys, F.window(time_col, width).alias("w")).agg(*measures)
    names = [c for c in agg.columns if c != "w" and c not in keys]
    return agg.filter(F.col("w").isNotNull()).select(
        *keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *names
    )


def car_health_windows(archive: DataFrame, width: str = SHORT_WINDOW) -> DataFrame:
    """Engine, battery and tyre means per window, over all readings."""
    return tumbling(archive.filter(F.col("timestamp").isNotNull()), width, health_means())


def long_health_windows(archive: DataFrame, width: str = LONG_WINDOW) -> DataFrame:
    """As :func:`car_health_windows`, over ten-minute windows."""
    return car_health_windows(archive, width)


def fault_windows(archive: DataFrame, width: str = SHORT_WINDOW, status: str = FAULT_STATUS) -> DataFrame:
    """Speed, fuel and tyre means per window over engine-fault readings."""
    faults = archive.filter(engine_fault(status) & F.col("timestamp").isNotNull())
    return tumbling(faults, width, fault_means(status))


def fast_fuelled_windows(archive: DataFrame, width: str = SHORT_WINDOW, speed_min: float = SPEED_THRESHOLD,
                         fuel_min: float = FUEL_THRESHOLD) -> DataFrame:
    """Count of fast, fuelled readings per window (windows without one are absent)."""
    passing = archive.filter(fast_fuelled(speed_min, fuel_min) & F.col("timestamp").isNotNull())
    return tumbling(passing, width, [F.count(F.lit(1)).alias("count")])


_HEALTH_SQL = """
  avg(CAST(engine_temperature AS DOUBLE)) AS avg_engine_temperature,
  avg(CAST(battery_voltage AS DOUBLE)) AS avg_battery_voltage,
  avg(CAST(front_left AS DOUBLE)) AS avg_front_left, avg(CAST(front_right AS DOUBLE)) AS avg_front_right,
  avg(CAST(rear_left AS DOUBLE)) AS avg_rear_left, avg(CAST(rear_right AS DOUBLE)) AS avg_rear_right"""

# DuckDB statements stating what the backfills return (view telemetry_archive).
CAR_HEALTH_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 10 SECOND, timezone('UTC', "timestamp")) AS window_start,
       time_bucket(INTERVAL 10 SECOND, timezone('UTC', "timestamp")) + INTERVAL 10 SECOND AS window_end, {_HEALTH_SQL}
FROM telemetry_archive WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

LONG_HEALTH_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, timezone('UTC', "timestamp")) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, timezone('UTC', "timestamp")) + INTERVAL 10 MINUTE AS window_end, {_HEALTH_SQL}
FROM telemetry_archive WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

FAULT_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 10 SECOND, timezone('UTC', "timestamp")) AS window_start,
       time_bucket(INTERVAL 10 SECOND, timezone('UTC', "timestamp")) + INTERVAL 10 SECOND AS window_end,
       avg(CAST(speed AS DOUBLE)) AS avg_speed, avg(CAST(fuel_level AS DOUBLE)) AS avg_fuel_level,
       avg(CAST(front_left AS DOUBLE)) AS avg_front_left, avg(CAST(front_right AS DOUBLE)) AS avg_front_right,
       avg(CAST(rear_left AS DOUBLE)) AS avg_rear_left, avg(CAST(rear_right AS DOUBLE)) AS avg_rear_right
FROM telemetry_archive WHERE "timestamp" IS NOT NULL AND engine_status = 'NOT OK' GROUP BY 1, 2
"""

FAST_FUELLED_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 10 SECOND, timezone('UTC', "timestamp")) AS window_start,
       time_bucket(INTERVAL 10 SECOND, timezone('UTC', "timestamp")) + INTERVAL 10 SECOND AS window_end,
       count(*) AS count
FROM telemetry_archive WHERE "timestamp" IS NOT NULL AND speed > 100 AND fuel_level > 15 GROUP BY 1, 2
"""
