"""The fleet report's measures, defined once and applied at any grain.

The report answers four questions in a single aggregation pass: how many
readings were fast and fuelled, the mean speed/fuel/tyres over engine-fault
readings, the tyre means over all readings, and the engine temperature and
battery means over all readings. Conditional measures use ``count_if`` and
``avg(when(...))`` so one scan serves all of them, and every aggregate is
algebraic: partial aggregation runs map-side, so a hot grouping key (one
vehicle holding a large share of rows) costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpulse.functions.predicates import FAULT_STATUS, FUEL_THRESHOLD, SPEED_THRESHOLD, engine_fault, fast_fuelled
from fleetpulse.schema import TYRES

REPORT_MEASURES = (
    "speed_fuel_count",
    "avg_speed", "avg_fuel_level",
    *(f"avg_{t}" for t in TYRES),
    *(f"avg_{t}_all" for t in TYRES),
    "avg_engine_temperature", "avg_battery_voltage",
)


def mean(c: str | Column) -> Column:
    """Double mean of stored values, nulls skipped, null when none."""
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col.cast("double"))


def fast_fuelled_count(speed_min: float = SPEED_THRESHOLD, fuel_min: float = FUEL_THRESHOLD) -> Column:
    """Number of readings with ``speed > speed_min`` and ``fuel_level > fuel_min``."""
    return F.count_if(fast_fuelled(speed_min, fuel_min)).alias("speed_fuel_count")


def fault_means(status: str = FAULT_STATUS, tyres: bool = True) -> list[Column]:
    """Speed, fuel (and tyre) means over readings whose status is the fault status."""
    fault = engine_fault(status)
    cols = ["speed", "fuel_level", *(TYRES if tyres else ())]
    return [mean(F.when(fault, F.col(c))).alias(f"avg_{c}") for c in cols]


def tyre_means(suffix: str = "_all") -> list[Column]:
    """Mean pressure of each tyre over all readings."""
    return [mean(t).alias(f"avg_{t}{suffix}") for t in TYRES]


def engine_battery_means() -> list[Column]:
    """Mean engine temperature and battery voltage over all readings."""
    return [mean("engine_temperature").alias("avg_engine_temperature"),
            mean("battery_voltage").alias("avg_battery_voltage")]


def health_means() -> list[Column]:
    """Engine, battery and tyre means over all rows (the car-health stream)."""
    return [*engine_battery_means(), *tyre_means(suffix="")]


def report_measures(speed_min: float = SPEED_THRESHOLD, fuel_min: float = FUEL_THRESHOLD,
                    status: str = FAULT_STATUS, fault_tyres: bool = True) -> list[Column]:
    """All 13 report measures as aggregate expressions, in report order."""
    return [
        fast_fuelled_count(speed_min, fuel_min),
        *fault_means(status, tyres=fault_tyres),
        *tyre_means(),
        *engine_battery_means(),
    ]
