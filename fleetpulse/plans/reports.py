"""Batch report jobs over the archive."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.predicates import FAULT_STATUS, FUEL_THRESHOLD, SPEED_THRESHOLD
from fleetpulse.operators import areas as visited
from fleetpulse.operators import audits, batteries, faults, meetings, mileage, reports, sketches, trips, windows
from fleetpulse.operators.timings import slice_timing_lines
from fleetpulse.plans.common import append_line_frame, append_lines, locations
from fleetpulse.sources.tables import read_archive


def fleet_report(spark: SparkSession, tables_dir: str, timing_log: str | None = None,
                 speed_min: float = SPEED_THRESHOLD, fuel_min: float = FUEL_THRESHOLD,
                 status: str = FAULT_STATUS) -> DataFrame:
    """Whole-archive report in one pass; logs ``full DB , time: <s> s``.

    All 13 measures come from one aggregation over one scan, so they share a
    snapshot. The single result row is materialised to time the run.
    """
    loc = locations(spark, "fleet_report", timing_log=timing_log)
    start = time.perf_counter()
    df = reports.fleet_report(read_archive(spark, tables_dir), speed_min, fuel_min, status)
    rows = df.collect()
    seconds = time.perf_counter() - start
    append_lines(spark, [f"full DB , time: {seconds} s"], loc["timing_log"])
    return spark.createDataFrame(rows, df.schema)


def sliced_fleet_report(spark: SparkSession, tables_dir: str, output: str | None = None,
                        timing_log: str | None = None, size: int = reports.SLICE_SIZE, **thresholds) -> DataFrame:
    """The report per 300-id slice, written to ``output``; one timing line per slice.

    One grouped aggregation computes every slice at once. The run's wall time
    is shared evenly among the slices in the log lines.
    """
    loc = locations(spark, "sliced_fleet_report", output=output, timing_log=timing_log)
    start = time.perf_counter()
    report = reports.sliced_fleet_report(read_archive(spark, tables_dir), size, **thresholds)
    report.write.mode("errorifexists").parquet(loc["output"])
    seconds = time.perf_counter() - start
    written = spark.read.parquet(loc["output"])
    n = written.count()
    if n:
        append_line_frame(slice_timing_lines(written, F.lit(seconds / n)), loc["timing_log"])
    return written


def row_count(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Archive row count."""
    return reports.row_count(read_archive(spark, tables_dir), **options)


def fast_fuelled_count(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Count of fast, fuelled archive readings."""
    return reports.fast_fuelled_count(read_archive(spark, tables_dir), **options)


def fault_averages(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Means over engine-fault archive readings."""
    return reports.fault_averages(read_archive(spark, tables_dir), **options)


def tyre_averages(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Tyre-pressure means over the archive."""
    return reports.tyre_averages(read_archive(spark, tables_dir), **options)


def engine_battery_averages(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Engine-temperature and battery-voltage means over the archive."""
    return reports.engine_battery_averages(read_archive(spark, tables_dir), **options)


def vehicle_fleet_report(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The report per exact vehicle id."""
    return reports.vehicle_fleet_report(read_archive(spark, tables_dir), **options)


def daily_fleet_report(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """The report per UTC event day."""
    return reports.daily_fleet_report(read_archive(spark, tables_dir), **options)


def vehicle_latest_status(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Latest reading and reading count per vehicle id."""
    return reports.vehicle_latest_status(read_archive(spark, tables_dir), **options)


def vehicle_daily_distance(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Distance driven per vehicle and UTC day, from odometer increments."""
    return mileage.vehicle_daily_distance(read_archive(spark, tables_dir), **options)


def slice_bounds(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Bounds and counts of the 300-id slices."""
    return reports.slice_bounds(read_archive(spark, tables_dir), **options)


def id_range_readings(spark: SparkSession, tables_dir: str, lo: int = 300, hi: int = 600) -> DataFrame:
    """Archive rows with ``lo <= id < hi`` in id order."""
    return reports.id_range_readings(read_archive(spark, tables_dir), lo, hi)


def fast_fuelled_readings(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Fast and fuelled archive readings."""
    return reports.fast_fuelled_readings(read_archive(spark, tables_dir), **options)


def engine_fault_readings(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Archive readings reporting an engine fault."""
    return reports.engine_fault_readings(read_archive(spark, tables_dir), **options)


def backfill_car_health_windows(spark: SparkSession, tables_dir: str, output: str | None = None,
                                **options) -> DataFrame:
    """Ten-second car-health means over the archive, written where the stream's output can extend them."""
    loc = locations(spark, "backfill_car_health_windows", output=output)
    result = windows.car_health_windows(read_archive(spark, tables_dir), **options)
    result.write.mode("errorifexists").parquet(loc["output"])
    return spark.read.parquet(loc["output"])


def backfill_fault_windows(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Ten-second fault means over the archive."""
    return windows.fault_windows(read_archive(spark, tables_dir), **options)


def backfill_fast_fuelled_windows(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Ten-second fast-and-fuelled counts over the archive."""
    return windows.fast_fuelled_windows(read_archive(spark, tables_dir), **options)


def backfill_long_health_windows(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Ten-minute car-health means over the archive."""
    return windows.long_health_windows(read_archive(spark, tables_dir), **options)


def hourly_fault_rate(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Fault rate per UTC event hour."""
    return faults.hourly_fault_rate(read_archive(spark, tables_dir), **options)


def vehicle_fault_rate(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Fault rate per vehicle id."""
    return faults.vehicle_fault_rate(read_archive(spark, tables_dir), **options)


def top_fault_vehicles(spark: SparkSession, tables_dir: str, k: int = 10, **options) -> DataFrame:
    """The vehicles with most engine faults."""
    return faults.top_fault_vehicles(read_archive(spark, tables_dir), k, **options)


def duplicate_readings_audit(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Readings archived more than once."""
    return audits.duplicate_readings(read_archive(spark, tables_dir), **options)


def duplicate_reading_members(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Every copy of a redelivered reading as a (first_id, id) row."""
    return audits.duplicate_reading_members(read_archive(spark, tables_dir), **options)


def archive_id_gaps(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Holes in the archive's id sequence."""
    return audits.id_gaps(read_archive(spark, tables_dir), **options)


def approx_distinct_vehicles_daily(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Estimated distinct vehicles per UTC day."""
    return sketches.approx_distinct_vehicles_daily(read_archive(spark, tables_dir), **options)


def approx_speed_quantiles_hourly(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Approximate speed quantiles per UTC hour."""
    return sketches.approx_speed_quantiles_hourly(read_archive(spark, tables_dir), **options)


def vehicle_trips(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Each vehicle's trips: when, how far, how fast and with how many engine faults."""
    return trips.vehicle_trips(read_archive(spark, tables_dir), **options)


def vehicles_between_dates(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """Distinct vehicles between any two days, answered from one stored summary per day."""
    loc = locations(spark, "vehicles_between_dates", summaries=summaries)
    sketches.daily_vehicle_summaries(read_archive(spark, tables_dir)).write.mode("errorifexists").parquet(loc["summaries"])
    return sketches.vehicles_between_dates(spark.read.parquet(loc["summaries"]))


def vehicles_travelling_together(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Vehicle ids seen at the same place and time: convoys, towed vehicles, or one device under two ids."""
    return meetings.vehicles_travelling_together(read_archive(spark, tables_dir), **options)


def battery_drop_points(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """When each vehicle's battery voltage fell for good, and how far."""
    return batteries.battery_drop_points(read_archive(spark, tables_dir), **options)


def area_visits(spark: SparkSession, tables_dir: str, areas: DataFrame, **options) -> DataFrame:
    """Which vehicles entered which of the given areas, when and how fast."""
    return visited.area_visits(read_archive(spark, tables_dir), areas, **options)
