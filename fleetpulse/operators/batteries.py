"""When a vehicle's battery voltage fell for good, and how far.

The drop lies where the readings so far exceed the vehicle's mean by most in
total. Voltages are whole tenths of a volt, and means are multiplied out, so that
equal sums are found equal.

A busy vehicle's readings are summed up within fixed spans of time, spread over
tasks. What came before a span is added from a table of one row per span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What the devices send, in tenths of a volt.
LOWEST, HIGHEST = 60, 144
SPAN_SECONDS = 600


def battery_drop_points(archive: DataFrame, lowest: int = LOWEST, highest: int = HIGHEST, span: int = SPAN_SECONDS) -> DataFrame:
    """One row per vehicle whose voltage fell: time of the drop, and readings and mean voltage before and after it.

    Readings without a vehicle id or a time, or with a voltage that no device
    sends, are left out. Vehicles whose voltage is constant or only rises give no row.
    """
    tenths = F.floor(F.col("battery_voltage").cast("double") * 10 + 0.5)
    rows = archive.filter(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "vehicle_id", "timestamp", "id", tenths.alias("tenths"), F.floor(F.col("timestamp").cast("double") / span).alias("span"))
    rows = rows.filter(F.col("tenths").between(lowest, highest))
    vehicle = Window.partitionBy("vehicle_id")
    chain = vehicle.orderBy("span")
    earlier = chain.rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("vehicle_id", "span").agg(
        F.count(F.lit(1)).alias("n"), F.sum("tenths").alias("total"), F.min("timestamp").alias("first"))
    spans = spans.select(
        "vehicle_id", "span", F.lead("first").over(chain).alias("next_first"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_earlier"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("total_earlier"),
        F.sum("n").over(vehicle).alias("n_all"), F.sum("total").over(vehicle).alias("total_all"))
    within = Window.partitionBy("vehicle_id", "span").orderBy("timestamp", "id")
    places = rows.join(spans, ["vehicle_id", "span"]).select(
        "vehicle_id", "n_all", "total_all",
        (F.col("n_earlier") + F.row_number().over(within)).alias("k"),
        (F.col("total_earlier") + F.sum("tenths").over(within.rowsBetween(Window.unboundedPreceding, 0))).alias("so_far"),
        F.coalesce(F.lead("timestamp").over(within), "next_first").alias("drop_time"))
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    excess = exact("so_far") * exact("n_all") - exact("k") * exact("total_all")
    place = F.struct(excess.alias("excess"), (-F.col("k")).alias("order"), "drop_time", "k", "so_far", "n_all", "total_all")
    best = places.filter("k < n_all").groupBy("vehicle_id").agg(F.max(place).alias("at")).select("vehicle_id", "at.*")
    after = F.col("n_all") - F.col("k")
    return best.filter("excess > 0").select(
        "vehicle_id", "drop_time", F.col("k").alias("readings_before"), after.alias("readings_after"),
        (F.col("so_far") / F.col("k") / 10).alias("avg_before"),
        ((F.col("total_all") - F.col("so_far")) / after / 10).alias("avg_after"))


# DuckDB statement stating what the report returns (view telemetry_archive).
BATTERY_DROP_POINTS_SQL = """
WITH r AS (
  SELECT vehicle_id, "timestamp", id, CAST(floor(battery_voltage::DOUBLE * 10 + 0.5) AS HUGEINT) AS v
  FROM telemetry_archive WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL AND battery_voltage BETWEEN 5 AND 15),
s AS (
  SELECT vehicle_id, lead("timestamp") OVER w AS drop_time, row_number() OVER w AS k,
         sum(v) OVER (w ROWS UNBOUNDED PRECEDING) AS so_far,
         count(*) OVER (PARTITION BY vehicle_id) AS n, sum(v) OVER (PARTITION BY vehicle_id) AS total
  FROM r WHERE v BETWEEN 60 AND 144 WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp", id))
SELECT vehicle_id, drop_time, k, n - k, so_far / k / 10, (total - so_far) / (n - k) / 10
FROM s WHERE k < n AND so_far * n > k * total
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY so_far * n - k * total DESC, k) = 1
"""
