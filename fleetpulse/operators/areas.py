"""Which vehicles were inside which areas.

Areas are polygons. Each is listed under every cell of a grid that its bounding
box touches, so that a reading is tested only against the areas of its own cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.meetings import PLAIN_DECIMAL

#: Products of two differences of such numbers are still exact.
DEGREES = "decimal(17,14)"
CELL_DEGREES = "1"


def edges(corners: Column) -> Column:
    """The edges of a polygon, each from its lower end (x1, y1) to its upper end (x2, y2)."""
    def edge(corner: Column, place: Column) -> Column:
        after = F.get(corners, (place + 1) % F.size(corners))
        end = lambda c: F.struct(c["latitude"].cast(DEGREES).alias("y"), c["longitude"].cast(DEGREES).alias("x"))
        low, high = F.least(end(corner), end(after)), F.greatest(end(corner), end(after))
        return F.struct(low["x"].alias("x1"), low["y"].alias("y1"), high["x"].alias("x2"), high["y"].alias("y2"))

    return F.transform(corners, edge)


def inside(x: Column, y: Column, edges: Column) -> Column:
    """Whether a point lies on an edge, or has an odd number of edges to its right."""
    side = lambda e: (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])
    beside = lambda e: y.between(e["y1"], e["y2"]) & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
    on_edge = F.exists(edges, lambda e: beside(e) & (side(e) == 0))
    right = F.filter(edges, lambda e: (e["y1"] <= y) & (y < e["y2"]) & (side(e) > 0))
    return on_edge | (F.size(right) % 2 == 1)


def area_visits(archive: DataFrame, areas: DataFrame, cell: str = CELL_DEGREES) -> DataFrame:
    """One row per area and vehicle id with a reading inside: first and last time, readings and greatest speed.

    ``areas`` has a unique ``area`` and its ``corners`` in order, an array of
    structs of ``longitude`` and ``latitude`` in degrees. They may be concave and
    overlap; edges are straight in degrees and belong to the area. Readings without
    an id, a time or a plain decimal for either coordinate are left out. Places are
    exact to 14 decimals.
    """
    at = lambda name: F.when(F.col(name).rlike(PLAIN_DECIMAL), F.col(name).try_cast(DEGREES))
    number = lambda degrees: F.floor(degrees / F.lit(cell).cast(DEGREES)).cast("int")
    spots = archive.filter("vehicle_id IS NOT NULL AND timestamp IS NOT NULL").select(
        "vehicle_id", "timestamp", "speed", at("longitude").alias("x"), at("latitude").alias("y")).dropna(subset=["x", "y"])
    spots = spots.withColumns({"column": number(F.col("x")), "row": number(F.col("y"))})

    def cells(low: str, high: str) -> Column:
        ends = lambda side: F.transform("edges", lambda e: e[side])
        all_ends = F.concat(ends(low), ends(high))
        return F.explode(F.sequence(number(F.array_min(all_ends)), number(F.array_max(all_ends))))

    cover = areas.select("area", edges(F.col("corners")).alias("edges")).filter(F.size("edges") > 0)
    cover = cover.withColumn("column", cells("x1", "x2")).withColumn("row", cells("y1", "y2"))
    met = spots.join(cover, ["column", "row"]).filter(inside(F.col("x"), F.col("y"), F.col("edges")))
    return met.groupBy("area", "vehicle_id").agg(
        F.min("timestamp").alias("first_inside"), F.max("timestamp").alias("last_inside"),
        F.count(F.lit(1)).alias("readings"), F.max("speed").alias("max_speed"))
