"""Reading predicates: the fast-and-fuelled test and the engine-fault test.

Both compare stored values exactly as they are: bounds are strict, a null
operand fails, and the fault status is matched byte for byte (``not ok`` or
``NOT_OK`` are not faults).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPEED_THRESHOLD = 100.0
FUEL_THRESHOLD = 15.0
FAULT_STATUS = "NOT OK"
HEALTHY_STATUS = "OK"


def fast_fuelled(speed_min: float = SPEED_THRESHOLD, fuel_min: float = FUEL_THRESHOLD) -> Column:
    """``speed > speed_min AND fuel_level > fuel_min``; null when either is null."""
    return (F.col("speed") > F.lit(speed_min)) & (F.col("fuel_level") > F.lit(fuel_min))


def engine_fault(status: str = FAULT_STATUS) -> Column:
    """``engine_status`` equals the fault status exactly (case and blanks matter)."""
    return F.col("engine_status") == F.lit(status)


def in_id_range(lo: int, hi: int) -> Column:
    """Half-open ``lo <= id < hi``."""
    return (F.col("id") >= F.lit(lo)) & (F.col("id") < F.lit(hi))
