"""Archive audits: value-range validation, redelivered copies and id gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.schema import READING_NAMES, TYRES

# Device value ranges, inclusive: rule name -> (columns, low, high). Float
# readings are compared after rounding to one decimal, their wire precision.
RANGE_RULES: dict[str, tuple[tuple[str, ...], float, float]] = {
    "speed_range": (("speed",), 10, 140),
    "fuel_range": (("fuel_level",), 5, 45),
    "temperature_range": (("engine_temperature",), 40, 105),
    "voltage_range": (("battery_voltage",), 6, 14.4),
    "odometer_range": (("odometer",), 0, 99999),
    "tyre_range": (TYRES, 25, 35),
}
VALID_STATUSES = ("OK", "NOT OK")
VEHICLE_ID_PATTERN = r"^[0-9]{4}\z"
LICENCE_PATTERN = r"^[0-9]{8}\z"
RULES = (*RANGE_RULES, "status_value", "vehicle_id_form", "licence_form", "timestamp_missing")


def _outside(col: str, lo: float, hi: float) -> Column:
    v = F.round(F.col(col).cast("double"), 1)
    return F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))


def rule_checks() -> dict[str, Column]:
    """Rule name -> boolean column true when the reading breaks it (never null)."""
    checks: dict[str, Column] = {}
    for name, (cols, lo, hi) in RANGE_RULES.items():
        broken = F.lit(False)
        for c in cols:
            broken = broken | _outside(c, lo, hi)
        checks[name] = broken
    checks["status_value"] = ~F.coalesce(F.col("engine_status").isin(*VALID_STATUSES), F.lit(False))
    checks["vehicle_id_form"] = ~F.coalesce(F.col("vehicle_id").rlike(VEHICLE_ID_PATTERN), F.lit(False))
    checks["licence_form"] = F.coalesce(~F.col("driving_license_number").rlike(LICENCE_PATTERN), F.lit(False))
    checks["timestamp_missing"] = F.col("timestamp").isNull()
    return checks


def broken_rules(archive: DataFrame) -> DataFrame:
    """Archive rows plus ``broken``: the array of rule names they break."""
    names = [F.when(c, F.lit(n)) for n, c in rule_checks().items()]
    return archive.withColumn("broken", F.filter(F.array(*names), lambda x: x.isNotNull()))


def rule_violations(archive: DataFrame) -> DataFrame:
    """One row per (id, rule) broken; clean readings give none."""
    return broken_rules(archive).select("id", F.explode("broken").alias("rule"))


def duplicate_readings(archive: DataFrame) -> DataFrame:
    """Groups of rows equal in all 16 reading columns (null equals null).

    Two phases keep the wide shuffle small: first a 64-bit hash of the 16
    columns is counted (an 8-byte key per row crosses the shuffle), then only
    rows whose hash occurs more than once are grouped exactly on all 16
    columns. The semi-join on candidate hashes is planned by AQE, which
    broadcasts the candidates only when their measured size is under the
    broadcast threshold. Copies stem from redelivery, so groups are small;
    ``ids`` lists every id of a group in ascending order.
    """
    key = F.xxhash64(*[F.col(c) for c in READING_NAMES]).alias("_h")
    hashed = archive.select("id", *READING_NAMES, key)
    candidates = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_h")
    return (
        hashed.join(candidates, "_h", "left_semi")
        .groupBy(*READING_NAMES)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.collect_list("id").alias("ids"))
        .filter(F.col("copies") > 1)
        .select("first_id", "copies", F.sort_array("ids").alias("ids"))
    )


def duplicate_reading_members(archive: DataFrame) -> DataFrame:
    """Every archived copy as a ``(first_id, id)`` row: the audit without arrays.

    Groups are found as in :func:`duplicate_readings`, then their members are
    joined back on the content hash and null-safe equality of all 16
    columns. No group is ever gathered into one row. Groups are counted on the
    columns and not on the hash, so that the semi-join is followed by a shuffle
    of partial counts; AQE can then split both joins where one reading was
    redelivered very often.
    """
    cols = list(READING_NAMES)
    hashed = archive.select("id", *cols, F.xxhash64(*[F.col(c) for c in cols]).alias("_h"))
    candidates = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_h")
    groups = (
        hashed.join(candidates, "_h", "left_semi").groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("_copies"), F.min("id").alias("first_id"))
        .filter(F.col("_copies") > 1)
        .withColumn("_h", F.xxhash64(*[F.col(c) for c in cols]))
    )
    g = groups.alias("g")
    m = hashed.alias("m")
    cond = [F.col("m._h") == F.col("g._h")] + [F.col(f"m.{c}").eqNullSafe(F.col(f"g.{c}")) for c in cols]
    return m.join(g, cond).select(F.col("g.first_id").alias("first_id"), F.col("m.id").alias("id"))


def id_gaps(archive: DataFrame, bucket: int = 1 << 20) -> DataFrame:
    """Holes between consecutive present ids (``next_id - prev_id > 1``).

    Ids are split into ranges of ``bucket`` ids. Within a range the previous id
    comes from a window partitioned by range (each range holds at most
    ``bucket`` rows since ids are unique); across ranges it is the largest id
    of the nearest non-empty lower range, taken from a per-range summary whose
    size is the id span divided by ``bucket``.
    """
    ids = archive.select("id", F.expr(f"id div {int(bucket)}").alias("b"))
    within = (
        ids.withColumn("prev_id", F.lag("id").over(Window.partitionBy("b").orderBy("id")))
        .filter(F.col("prev_id").isNotNull() & (F.col("id") - F.col("prev_id") > 1))
        .select("prev_id", F.col("id").alias("next_id"))
    )
    ranges = ids.groupBy("b").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    across = (
        ranges.withColumn("prev_id", F.lag("hi").over(Window.orderBy("b")))
        .filter(F.col("prev_id").isNotNull() & (F.col("lo") - F.col("prev_id") > 1))
        .select("prev_id", F.col("lo").alias("next_id"))
    )
    return within.unionByName(across).withColumn("missing", F.col("next_id") - F.col("prev_id") - 1)


# DuckDB statements stating what each audit returns (view telemetry_archive).
DUPLICATE_READINGS_SQL = """
SELECT min(id) AS first_id, count(*) AS copies, list_sort(list(id)) AS ids
FROM telemetry_archive
GROUP BY vehicle_id, latitude, longitude, speed, fuel_level, engine_temperature, odometer, engine_status,
         battery_voltage, front_left, front_right, rear_left, rear_right, owner_name, driving_license_number, "timestamp"
HAVING count(*) > 1
"""

DUPLICATE_MEMBERS_SQL = """
WITH g AS (SELECT min(id) AS first_id, vehicle_id, latitude, longitude, speed, fuel_level, engine_temperature, odometer, engine_status, battery_voltage, front_left, front_right, rear_left, rear_right, owner_name, driving_license_number, "timestamp"
           FROM telemetry_archive GROUP BY ALL HAVING count(*) > 1)
SELECT g.first_id, t.id
FROM telemetry_archive t JOIN g
  ON t.vehicle_id IS NOT DISTINCT FROM g.vehicle_id
      AND t.latitude IS NOT DISTINCT FROM g.latitude
      AND t.longitude IS NOT DISTINCT FROM g.longitude
      AND t.speed IS NOT DISTINCT FROM g.speed
      AND t.fuel_level IS NOT DISTINCT FROM g.fuel_level
      AND t.engine_temperature IS NOT DISTINCT FROM g.engine_temperature
      AND t.odometer IS NOT DISTINCT FROM g.odometer
      AND t.engine_status IS NOT DISTINCT FROM g.engine_status
      AND t.battery_voltage IS NOT DISTINCT FROM g.battery_voltage
      AND t.front_left IS NOT DISTINCT FROM g.front_left
      AND t.front_right IS NOT DISTINCT FROM g.front_right
      AND t.rear_left IS NOT DISTINCT FROM g.rear_left
      AND t.rear_right IS NOT DISTINCT FROM g.rear_right
      AND t.owner_name IS NOT DISTINCT FROM g.owner_name
      AND t.driving_license_number IS NOT DISTINCT FROM g.driving_license_number
      AND t."timestamp" IS NOT DISTINCT FROM g."timestamp"
"""

ID_GAPS_SQL = """
SELECT prev_id, next_id, next_id - prev_id - 1 AS missing
FROM (SELECT lag(id) OVER (ORDER BY id) AS prev_id, id AS next_id FROM telemetry_archive)
WHERE prev_id IS NOT NULL AND next_id - prev_id > 1
"""

RULE_VIOLATIONS_SQL = """
WITH r AS (SELECT id, round(CAST(speed AS DOUBLE), 1) s, round(CAST(fuel_level AS DOUBLE), 1) f,
                  round(CAST(engine_temperature AS DOUBLE), 1) t, round(CAST(battery_voltage AS DOUBLE), 1) v,
                  odometer, front_left, front_right, rear_left, rear_right, engine_status, vehicle_id,
                  driving_license_number, "timestamp" FROM telemetry_archive)
SELECT id, 'speed_range' AS rule FROM r WHERE s < 10 OR s > 140
UNION ALL SELECT id, 'fuel_range' FROM r WHERE f < 5 OR f > 45
UNION ALL SELECT id, 'temperature_range' FROM r WHERE t < 40 OR t > 105
UNION ALL SELECT id, 'voltage_range' FROM r WHERE v < 6 OR v > 14.4
UNION ALL SELECT id, 'odometer_range' FROM r WHERE odometer < 0 OR odometer > 99999
UNION ALL SELECT id, 'tyre_range' FROM r
  WHERE front_left NOT BETWEEN 25 AND 35 OR front_right NOT BETWEEN 25 AND 35
     OR rear_left NOT BETWEEN 25 AND 35 OR rear_right NOT BETWEEN 25 AND 35
UNION ALL SELECT id, 'status_value' FROM r WHERE engine_status IS NULL OR engine_status NOT IN ('OK', 'NOT OK')
UNION ALL SELECT id, 'vehicle_id_form' FROM r
  WHERE vehicle_id IS NULL OR NOT regexp_full_match(vehicle_id, '[0-9]{4}')
UNION ALL SELECT id, 'licence_form' FROM r WHERE NOT regexp_full_match(driving_license_number, '[0-9]{8}')
UNION ALL SELECT id, 'timestamp_missing' FROM r WHERE "timestamp" IS NULL
"""
