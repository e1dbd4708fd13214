"""Forecast of a vehicle's engine faults from its latest readings.

What is forecast is the share of faults among the vehicle's readings of the next
five minutes. A linear model learns it from the last five minutes.

Readings are looked at within short spans of time, so that a busy vehicle is spread
over many tasks. Those near a span's edge are also copied to the next span.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.predicates import FAULT_STATUS
from fleetpulse.operators.batteries import HIGHEST, LOWEST

SECONDS = 300
SPAN_SECONDS = 900
FEATURES = ("fault", "fault_share", "volts", "no_volts", "heat", "no_heat")


def recent_and_next(archive: DataFrame, seconds: int = SECONDS, span: int = SPAN_SECONDS) -> DataFrame:
    """Per reading with a vehicle id and a time: features of the last ``seconds``, and ``outcome`` of the next.

    Features use readings up to the reading's own time. ``outcome`` is null if no reading follows.
    """
    tenths = lambda name: F.floor(F.col(name).cast("double") * 10 + 0.5)
    at = F.unix_micros("timestamp")
    number = lambda shift: F.floor((at + shift * 1_000_000) / (span * 1_000_000))
    rows = archive.filter("vehicle_id IS NOT NULL AND timestamp IS NOT NULL").select(
        "id", "vehicle_id", "timestamp", at.alias("at"), number(0).alias("home"),
        F.coalesce(F.col("engine_status") == FAULT_STATUS, F.lit(False)).cast("int").alias("fault"),
        tenths("battery_voltage").alias("volts"), tenths("engine_temperature").alias("heat"),
        F.explode(F.sequence(number(-seconds), number(seconds))).alias("span"))
    near = Window.partitionBy("vehicle_id", "span").orderBy("at")
    last, following = near.rangeBetween(-seconds * 1_000_000, 0), near.rangeBetween(1, seconds * 1_000_000)
    volts = F.avg(F.when(F.col("volts").between(LOWEST, HIGHEST), F.col("volts"))).over(last)
    heat = F.avg(F.when(F.col("heat").between(0, 2000), F.col("heat"))).over(last)
    return rows.select(
        "id", "timestamp", "home", "span", F.col("fault").cast("double").alias("fault"), F.avg("fault").over(last).alias("fault_share"),
        F.coalesce(volts, F.lit(0.0)).alias("volts"), volts.isNull().cast("double").alias("no_volts"),
        F.coalesce(heat, F.lit(0.0)).alias("heat"), heat.isNull().cast("double").alias("no_heat"),
        F.avg("fault").over(following).alias("outcome")).filter("home = span").drop("home", "span")


def train_fault_forecast(archive: DataFrame, split: str, seconds: int = SECONDS) -> PipelineModel:
    """Learn from the readings before ``split``, a UTC time; those whose next ``seconds`` reach it have no full outcome."""
    until = F.lit(split).cast("timestamp")
    known = recent_and_next(archive.filter(F.col("timestamp") < until), seconds)
    known = known.filter(F.col("outcome").isNotNull() & (F.col("timestamp") + F.make_dt_interval(secs=F.lit(seconds)) < until))
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            LinearRegression(featuresCol="features", labelCol="outcome", predictionCol="forecast")]).fit(known)


def forecast_faults(model: PipelineModel, archive: DataFrame, split: str, seconds: int = SECONDS) -> DataFrame:
    """``id`` and ``forecast``, from 0 to 1, of every reading at or after ``split``."""
    since = F.lit(split).cast("timestamp")
    # Older readings count only as the past of the first ones.
    recent = archive.filter(F.col("timestamp") >= since - F.make_dt_interval(secs=F.lit(seconds)))
    rows = recent_and_next(recent, seconds).drop("outcome").filter(F.col("timestamp") >= since)
    return model.transform(rows).select("id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "forecast")).alias("forecast"))
