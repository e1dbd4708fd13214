"""Record-level helpers: nested decimal widening and event-time stamping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _widen(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.DecimalType):
        return T.DoubleType()
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _widen(f.dataType), f.nullable) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_widen(dtype.elementType), dtype.containsNull)
    if isinstance(dtype, T.MapType):
        return T.MapType(_widen(dtype.keyType), _widen(dtype.valueType), dtype.valueContainsNull)
    return dtype


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal, at any depth of structs, arrays and maps, to double.

    For consumers whose JSON readers expect binary floating-point numbers;
    one projection of casts, no per-row code.
    """
    return df.select(*[
        F.col(f.name).cast(_widen(f.dataType)).alias(f.name) if _widen(f.dataType) != f.dataType else F.col(f.name)
        for f in df.schema.fields
    ])


def stamp_event_time(df: DataFrame, clock: Column | None = None, name: str = "timestamp") -> DataFrame:
    """Set ``name`` to ``clock`` (default: the query's current time) truncated to whole seconds.

    The stamp is one column of the row, so every message later routed from
    the row carries the same event time.
    """
    clock = F.current_timestamp() if clock is None else clock
    return df.withColumn(name, F.date_trunc("second", clock))
