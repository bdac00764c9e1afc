"""Nearest-neighbour search between shapes held as cell pieces, without a limit on the distance.

Pieces look for others in their own and the neighbouring cells of a grid. What is found within one cell size is final,
since anything farther than the neighbouring cells is farther away than that. Shapes without such a neighbour look again
on a coarser grid, until the grid is one cell. They lie far apart from one another, so that few of them share a cell.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import session
from ..functions import overlay, points, shapes
from .aggregates import _cell_square

BOX = ("bx0", "by0", "bx1", "by1")
#: How much coarser each further grid is.
COARSER = 4
#: Distances that differ by less count as equal.
EQUAL = 1e-9


def _outline(cell, covered, fragment, x, y):
    """Polygons and vertices of a piece; a point has no polygons."""
    if covered:
        polygons = _cell_square(cell, 1.0)
    elif fragment is not None:
        polygons = shapes.valid_polygons(fragment)
    else:
        return [], np.array([[x, y]])
    return polygons, np.concatenate([ring for polygon in polygons for ring in polygon])


def gaps(a: list, b: list) -> np.ndarray:
    """The distance of each pair of outlines; 0 where their closed shapes share a point."""
    out = np.full(len(a), np.inf)
    for one, other in ((a, b), (b, a)):
        solid = [i for i in range(len(a)) if other[i][0]]
        if solid:
            corners = np.concatenate([one[i][1] for i in solid])
            owner = np.repeat(np.arange(len(solid)), [len(one[i][1]) for i in solid])
            np.minimum.at(out, np.array(solid)[owner], points.distance(corners[:, 0], corners[:, 1], owner, [other[i][0] for i in solid]))
    for i in np.flatnonzero(np.isinf(out)):  # two points
        out[i] = np.hypot(*(a[i][1][0] - b[i][1][0]))
    # edges can cross without a corner of one shape in the other
    crossing = [i for i in np.flatnonzero(out > 0) if a[i][0] and b[i][0]
                and (np.maximum(a[i][1].min(axis=0), b[i][1].min(axis=0)) <= np.minimum(a[i][1].max(axis=0), b[i][1].max(axis=0))).all()]
    if crossing:
        area, touching = overlay.pair_overlap([(a[i][0], b[i][0]) for i in crossing])
        out[np.array(crossing)[(area > 0) | touching]] = 0
    return out


def _gap_batches(batches):
    sides = [[f"{side}_{c}" for c in ("cell", "fully_covered", "fragment", "bx0", "by0")] for side in "ab"]
    for pdf in batches:
        known, outlines = {}, []
        for columns in sides:
            rows = list(zip(*(pdf[c].tolist() for c in columns)))
            outlines.append([known[r] if r in known else known.setdefault(r, _outline(*r)) for r in rows])
        out = pdf[["id", "other"]].copy()
        out["distance"] = gaps(*outlines) if len(pdf) else np.zeros(0)
        yield out


def _gap(lower: bool, axis: str) -> Column:
    low, high = f"b{axis}0", f"b{axis}1"
    if lower:
        return F.greatest(F.lit(0.0), F.col(f"a_{low}") - F.col(f"b_{high}"), F.col(f"b_{low}") - F.col(f"a_{high}"))
    return F.greatest(f"a_{high}", f"b_{high}") - F.least(f"a_{low}", f"b_{low}")


def _nearest_within(pieces: DataFrame, todo: DataFrame, size: int, last: bool) -> DataFrame:
    """The nearest other shape of each shape in ``todo``, if it is within ``size`` degrees or this is the last grid."""
    column, row = (F.floor(c / size) for c in (F.col("cell") % 360, F.floor(F.col("cell") / 360)))
    side = {s: pieces.select(F.col("id").alias("id" if s == "a" else "other"), *(F.col(c).alias(f"{s}_{c}") for c in ("cell", "fully_covered", "fragment", *BOX)),
                             column.alias("gx"), row.alias("gy")) for s in "ab"}
    steps = F.explode(F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1))))
    seeking = side["a"].join(todo, "id").withColumn("step", steps).withColumn("gx", F.col("gx") + F.col("step.x")).withColumn("gy", F.col("gy") + F.col("step.y")).drop("step")
    pairs = seeking.join(side["b"], ["gx", "gy"]).filter("id <> other").withColumn("least", F.hypot(_gap(True, "x"), _gap(True, "y")))
    if not last:
        pairs = pairs.filter(F.col("least") <= size)
    # boxes tell how far the nearest can be at most; only pieces that could be as near are measured
    bound = pairs.groupBy("id").agg(F.min(F.hypot(_gap(False, "x"), _gap(False, "y"))).alias("most"))
    measured = pairs.join(session.materialize(bound), "id").filter(F.col("least") <= F.col("most") + EQUAL).drop("most", "least", "gx", "gy")
    kind = pieces.schema["id"].dataType.simpleString()
    found = measured.repartition("id", "other").mapInPandas(_gap_batches, f"id {kind}, other {kind}, distance double")
    found = session.materialize(found.groupBy("id", "other").agg(F.min("distance").alias("distance")))
    best = found.groupBy("id").agg(F.min("distance").alias("distance"))
    if not last:
        best = best.filter(F.col("distance") <= size)
    tied = found.withColumnRenamed("distance", "d").join(best, "id").filter(F.col("d") <= F.col("distance") + EQUAL)
    return tied.groupBy("id", "distance").agg(F.min("other").alias("nearest")).select("id", "nearest", "distance")


def nearest_others(pieces: DataFrame) -> DataFrame:
    """``(id, nearest, distance)`` for every id of a 1° cell index; NULL where there is no other shape.

    ``pieces`` has ``id`` and the columns of a cell index. A piece that is a point has no fragment and a box without
    extent. Distances are planar, in degrees; of shapes at the same distance the one with the least id counts.
    """
    session.ship_package(pieces.sparkSession)
    pieces = session.materialize(pieces.select("id", "cell", "fully_covered", "fragment", *BOX))
    everyone = session.materialize(pieces.select("id").distinct())
    todo, size, found = everyone, 1, None
    while True:
        last = size >= 360
        near = session.materialize(_nearest_within(pieces, todo, size, last))
        found = near if found is None else found.unionByName(near)
        todo = session.materialize(todo.join(near, "id", "left_anti"))
        if last or todo.isEmpty():
            return everyone.join(found, "id", "left")
        size *= COARSER
