"""Groups of points linked by distance, through chains of any length."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import session
from .graph import connected_components


def _outside(value: Column, low: Column, high: Column) -> Column:
    return F.greatest(F.lit(0.0), low - value, value - high)


def linked_points(points: DataFrame, key: str, d: float) -> DataFrame:
    """``points(id, key, x, y)`` with ``group``, the least id among all points reached by steps of at most ``d``.

    Points of different ``key`` are never linked. The grid's cells are so small that any two points of one are linked,
    however many it holds, so only cells are grouped. Two cells are linked if points near their common side are.
    """
    side = d / math.sqrt(2) * (1 - 1e-12)
    placed = points.withColumn("gx", F.floor(F.col("x") / side)).withColumn("gy", F.floor(F.col("y") / side))
    cell = [key, "gx", "gy"]
    boxes = session.materialize(placed.groupBy(*cell).agg(
        F.min("id").alias("cell"), F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")))
    placed = session.materialize(placed.join(boxes.select(*cell, "cell"), cell).select("id", "cell", "x", "y"))

    steps = [(x, y) for x in range(3) for y in range(-2, 3) if (x, y) > (0, 0)]
    near = boxes.withColumn("step", F.explode(F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in steps))))
    near = near.select(key, (F.col("gx") + F.col("step.x")).alias("gx"), (F.col("gy") + F.col("step.y")).alias("gy"),
                       *(F.col(c).alias(f"a_{c}") for c in ("cell", "x0", "x1", "y0", "y1")))
    apart = [F.greatest(F.lit(0.0), F.col(f"{c}0") - F.col(f"a_{c}1"), F.col(f"a_{c}0") - F.col(f"{c}1")) for c in "xy"]
    near = near.join(boxes, cell).filter(F.hypot(*apart) <= d)
    near = session.materialize(near.drop(*cell))
    spots = placed.select("cell", "x", "y").distinct()

    def facing(own: str, box: list[str]) -> DataFrame:
        """Points of one cell that are within ``d`` of the other cell's box."""
        pairs = near.select(F.col("a_cell").alias("a"), F.col("cell").alias("b"), *(F.col(c).alias(f"o{i}") for i, c in enumerate(box)))
        gap = F.hypot(_outside(F.col("x"), F.col("o0"), F.col("o1")), _outside(F.col("y"), F.col("o2"), F.col("o3")))
        return pairs.join(spots.withColumnRenamed("cell", own), own).filter(gap <= d).select("a", "b", F.col("x").alias(f"{own}x"), F.col("y").alias(f"{own}y"))

    first = facing("a", ["x0", "x1", "y0", "y1"])
    second = facing("b", ["a_x0", "a_x1", "a_y0", "a_y1"])
    links = first.join(second, ["a", "b"]).filter(F.hypot(F.col("ax") - F.col("bx"), F.col("ay") - F.col("by")) <= d).select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct()
    groups = connected_components(boxes.select(F.col("cell").alias("id")), links)
    return points.join(placed.select("id", "cell"), "id").join(groups.withColumnsRenamed({"id": "cell", "component": "group"}), "cell").drop("cell")
