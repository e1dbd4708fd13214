"""Repair archived readings: ids and statuses as they were meant, impossible measurements blank, no repeated inserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.schema import ARCHIVE_COLUMNS, READING_NAMES, TYRES

#: What the devices send, both bounds included.
RANGES = {"speed": (10, 140), "fuel_level": (5, 45), "engine_temperature": (40, 105), "battery_voltage": (6, 14.4),
          "odometer": (0, 99_999)} | {tyre: (25, 35) for tyre in TYRES}
ROUNDED = ("speed", "fuel_level", "engine_temperature", "battery_voltage")


def vehicle_id(raw: Column) -> Column:
    """One to four digits, padded to four; anything else is null."""
    digits = F.trim(raw)
    return F.when(digits.rlike(r"^[0-9]{1,4}\z"), F.lpad(digits, 4, "0"))


def status(raw: Column) -> Column:
    """``OK`` or ``NOT OK`` whatever the case, blanks and underscores; anything else is null."""
    letters = F.upper(F.regexp_replace(raw, "[ _]", ""))
    return F.when(letters == "OK", "OK").when(letters == "NOTOK", "NOT OK")


def measurement(name: str) -> Column:
    """The stored value if it lies in the device's range, else null."""
    low, high = RANGES[name]
    value = F.round(F.col(name).cast("double"), 1) if name in ROUNDED else F.col(name)
    return F.when(value.between(low, high), F.col(name))


def repaired_readings(archive: DataFrame) -> DataFrame:
    """Repaired readings; of those equal in all but their id the one with the smallest id.

    Repeats are combined before the shuffle. Repairing the result changes nothing.
    """
    changes = {"vehicle_id": vehicle_id(F.col("vehicle_id")), "engine_status": status(F.col("engine_status"))}
    repaired = archive.withColumns(changes | {name: measurement(name) for name in RANGES})
    return repaired.groupBy(*READING_NAMES).agg(F.min("id").alias("id")).select(*ARCHIVE_COLUMNS)


# DuckDB statement stating what the job returns (view telemetry_archive).
REPAIRED_READINGS_SQL = """
WITH r AS (
  SELECT id,
    CASE WHEN regexp_full_match(trim(vehicle_id), '[0-9]{1,4}') THEN lpad(trim(vehicle_id), 4, '0') END AS vehicle_id,
    latitude, longitude,
    CASE WHEN round(speed::DOUBLE, 1) BETWEEN 10 AND 140 THEN speed END AS speed,
    CASE WHEN round(fuel_level::DOUBLE, 1) BETWEEN 5 AND 45 THEN fuel_level END AS fuel_level,
    CASE WHEN round(engine_temperature::DOUBLE, 1) BETWEEN 40 AND 105 THEN engine_temperature END AS engine_temperature,
    CASE WHEN odometer BETWEEN 0 AND 99999 THEN odometer END AS odometer,
    CASE upper(replace(replace(engine_status, ' ', ''), '_', '')) WHEN 'OK' THEN 'OK' WHEN 'NOTOK' THEN 'NOT OK' END AS engine_status,
    CASE WHEN round(battery_voltage::DOUBLE, 1) BETWEEN 6 AND 14.4 THEN battery_voltage END AS battery_voltage,
    CASE WHEN front_left BETWEEN 25 AND 35 THEN front_left END AS front_left,
    CASE WHEN front_right BETWEEN 25 AND 35 THEN front_right END AS front_right,
    CASE WHEN rear_left BETWEEN 25 AND 35 THEN rear_left END AS rear_left,
    CASE WHEN rear_right BETWEEN 25 AND 35 THEN rear_right END AS rear_right,
    owner_name, driving_license_number, "timestamp"
  FROM telemetry_archive)
SELECT min(id), * EXCLUDE (id) FROM r GROUP BY ALL
"""
