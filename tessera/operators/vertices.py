"""Shapes as a table of their vertices, measured by ordinary aggregations and put together again.

Decoding is the only step that looks at a whole shape. After that a shape is rows of part, ring and vertex, so counts,
boxes, lengths, areas and centroids are sums and extremes that Spark combines before it moves anything.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session
from ..functions import measures, projection, shapes, wkb
from . import grid
from .layers import hull_wkb

#: Vertices that leave a task together.
BATCH = 200_000
HEAD = "status string, stored_kind string, has_z boolean, big_endian boolean, is_simple boolean"
VERTEX = ("areal boolean, part_no int, ring_no int, vertex_no int, x double, y double, z double, is_start boolean, is_end boolean, "
          "next_x double, next_y double, cross double")


def _decoded(buf):
    """Status of a stored shape and, where it decodes, the shape."""
    if buf is None:
        return "null", None
    try:
        shape = wkb.decode(buf)
    except wkb.WKBError:
        return "undecodable", None
    return ("empty" if shape.is_empty else "ok"), shape


def _head(batches):
    for batch in batches:
        rows = []
        for buf in batch.column(batch.num_columns - 1).to_pylist():
            status, shape = _decoded(buf)
            simple = all(measures.polygon_is_simple(rings) for code, rings in shape.parts if code == 3) if status == "ok" else None
            rows.append((status, None, None, None, None) if shape is None else (status, shape.kind, shape.has_z, shape.big_endian, simple))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.string(), pa.bool_(), pa.bool_(), pa.bool_()))] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "status", "stored_kind", "has_z", "big_endian", "is_simple"])


def _explode(batches):
    names = [f.split()[0] for f in VERTEX.split(", ")]

    def table(batch, rings):
        owner, areal, part, ring, xyz = zip(*rings)
        size = np.array([len(r) for r in xyz])
        first = np.cumsum(size) - size
        xy = np.concatenate([r[:, :2] for r in xyz])
        z = np.concatenate([r[:, 2] if r.shape[1] > 2 else np.full(len(r), np.nan) for r in xyz])
        flat = np.repeat(np.array([r.shape[1] < 3 for r in xyz]), size)
        at = np.arange(len(xy)) - np.repeat(first, size)
        last = at == np.repeat(size, size) - 1
        follow = np.arange(1, len(xy) + 1)
        follow[last] = first
        origin = np.repeat(xy[first], size, axis=0)
        (ax, ay), (bx, by) = (xy - origin).T, (xy[follow] - origin).T
        columns = [np.repeat(areal, size), *(np.repeat(np.array(c, np.int32), size) for c in (part, ring)), (at + 1).astype(np.int32), *xy.T,
                   pa.array(z, mask=flat), at == 0, last, *xy[follow].T, ax * by - bx * ay]
        keys = [c.take(pa.array(np.repeat(owner, size))) for c in batch.columns[:-1]]
        return pa.RecordBatch.from_arrays([*keys, *(c if isinstance(c, pa.Array) else pa.array(np.ascontiguousarray(c)) for c in columns)], [*batch.schema.names[:-1], *names])

    for batch in batches:
        rings, held = [], 0
        for row, buf in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
            status, shape = _decoded(buf)
            if status != "ok":
                continue
            for part, (code, parts) in enumerate(shape.parts, 1):
                rings += [(row, code == 3, part, ring, xyz) for ring, xyz in enumerate(parts, 1) if len(xyz)]
            held += shape.n_points
            if held >= BATCH:
                yield table(batch, rings)
                rings, held = [], 0
        if rings:
            yield table(batch, rings)


def _mapped(layer: DataFrame, keys, geom_col: str, run, added: str) -> DataFrame:
    session.ship_package(layer.sparkSession)
    kinds = ", ".join(f"{k} {layer.schema[k].dataType.simpleString()}" for k in keys)
    return layer.select(*keys, geom_col).mapInArrow(run, f"{kinds}, {added}")


def heads(layer: DataFrame, keys, geom_col: str) -> DataFrame:
    """One row per shape: whether it decodes, its stored kind, dimensions and byte order, and whether it is simple."""
    return _mapped(layer, keys, geom_col, _head, HEAD)


def vertex_table(layer: DataFrame, keys, geom_col: str) -> DataFrame:
    """One row per stored vertex of each shape that decodes, numbered from 1 by part, ring and place.

    ``next_x, next_y`` is the vertex that follows, for the last one the ring's first. ``cross`` summed over a ring is
    twice its signed area.
    """
    return _mapped(layer, keys, geom_col, _explode, VERTEX)


def length() -> Column:
    return F.sum(F.hypot(F.col("next_x") - F.col("x"), F.col("next_y") - F.col("y")))


def profile(layer: DataFrame, keys, geom_col: str) -> DataFrame:
    """Counts, extents and validity flags of every shape, with its head; NULL where it has no vertices."""
    rings = vertex_table(layer, keys, geom_col).groupBy(*keys, "part_no", "ring_no").agg(
        F.any_value("areal").alias("areal"), F.count("*").alias("n"), F.sum("cross").alias("cross"), *(F.min(c).alias(f"{c}min") for c in "xyz"),
        *(F.max(c).alias(f"{c}max") for c in "xyz"), F.bool_or(F.col("is_end") & ((F.col("x") != F.col("next_x")) | (F.col("y") != F.col("next_y")))).alias("open"))
    counts = rings.groupBy(*keys).agg(
        F.max("part_no").alias("n_parts"), F.count_if("areal").cast("int").alias("n_rings"), F.count_if(F.col("areal") & (F.col("ring_no") > 1)).cast("int").alias("n_holes"),
        F.sum("n").cast("int").alias("n_points"), *(F.min(f"{c}min").alias(f"{c}min") for c in "xyz"), *(F.max(f"{c}max").alias(f"{c}max") for c in "xyz"),
        (F.count_if(F.col("areal") & F.col("open")) == 0).alias("all_closed"),
        F.count_if(F.col("areal") & (F.col("ring_no") == 1) & (F.col("cross") < 0)).cast("int").alias("clockwise_shells"))
    return heads(layer, keys, geom_col).join(counts, list(keys), "left")


def quality_report(layer: DataFrame, name: str, keys, geom_col: str) -> DataFrame:
    """Per stored kind of one layer: items, defects, vertices and the box of all vertices."""
    return profile(layer, keys, geom_col).groupBy(F.coalesce("stored_kind", "status").alias("kind")).agg(
        F.count("*").alias("n_items"), F.count_if(F.col("status") == "empty").alias("n_empty"), F.count_if("has_z").alias("n_z"),
        F.count_if("big_endian").alias("n_big_endian"), F.count_if(~F.col("all_closed")).alias("n_unclosed"), F.count_if(~F.col("is_simple")).alias("n_not_simple"),
        F.coalesce(F.sum("n_points"), F.lit(0)).alias("n_points"), *(f(c).alias(c) for c, f in (("xmin", F.min), ("ymin", F.min), ("xmax", F.max), ("ymax", F.max)))
    ).select(F.lit(name).alias("layer"), "*")


def measure(layer: DataFrame, keys, geom_col: str, size: float = 1.0) -> DataFrame:
    """Planar area and centroid, Mollweide km² over cells, and the length of all rings.

    Areas come from the valid pieces that a shape leaves in each grid cell. Their vertices are counted from the cell's
    corner, so that small shapes far from the origin keep their centroid.
    """
    keys = list(keys)
    pieces = session.materialize(grid.cell_pieces(layer, keys, geom_col, size))
    columns = int(round(360 / size))
    corner = {"x": (F.col("cell") % columns) * size - 180.0, "y": F.floor(F.col("cell") / columns) * size - 90.0}
    turn = (F.col("x") - corner["x"]) * (F.col("next_y") - corner["y"]) - (F.col("next_x") - corner["x"]) * (F.col("y") - corner["y"])
    moments = vertex_table(pieces.filter("not fully_covered"), [*keys, "cell"], "fragment").groupBy(*keys, "cell").agg(
        (F.sum(turn) / 2).alias("a"), *((F.sum(turn * (F.col(c) + F.col(f"next_{c}") - 2 * corner[c])) / 6).alias(f"m{c}") for c in "xy"))
    whole = pieces.filter("fully_covered").select(*keys, "cell", F.lit(size ** 2).alias("a"), *(F.lit(size ** 3 / 2).alias(f"m{c}") for c in "xy"))
    centre = moments.unionByName(whole).groupBy(*keys).agg(*((F.sum(F.col(f"m{c}") + F.col("a") * corner[c]) / F.sum("a")).alias(f"c{c}") for c in "xy"))
    areas = pieces.groupBy(*keys).agg(F.sum("area_deg2").alias("area_deg2"), (F.sum("area") / 1e6).alias("area_km2"))
    perimeter = vertex_table(layer, keys, geom_col).filter("areal").groupBy(*keys).agg(length().alias("perimeter_deg"))
    return perimeter.join(areas, keys, "left").join(centre, keys, "left").fillna({"area_deg2": 0.0, "area_km2": 0.0})


# ---------------------------------------------------------------------------------------------------------
# Shapes from vertices


def _gathered(vertices: DataFrame, keys, *more: Column) -> DataFrame:
    """One row per shape with its vertices in stored order; a shape fitted into one row before, so it does now."""
    rows = F.array_sort(F.collect_list(F.struct("part_no", "ring_no", "vertex_no", "areal", "x", "y"))).alias("v")
    return vertices.groupBy(*keys).agg(rows, *more)


def _parts(rows: pa.StructArray) -> list:
    """Parts and rings of one shape, as ``[(is polygon, [ring, ...]), ...]``."""
    part, ring, areal, x, y = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("part_no", "ring_no", "areal", "x", "y"))
    cuts = np.flatnonzero((part[1:] != part[:-1]) | (ring[1:] != ring[:-1])) + 1
    out = []
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(part)]):
        if a == 0 or part[a] != part[a - 1]:
            out.append((bool(areal[a]), []))
        out[-1][1].append(np.stack([x[a:b], y[a:b]], axis=1))
    return out


def outlines(layer: DataFrame, keys, geom_col: str) -> DataFrame:
    """Envelope, convex hull and boundary lines of each shape, with their measures."""
    keys = list(keys)
    gathered = _gathered(vertex_table(layer, keys, geom_col), keys, length().alias("boundary_length_deg"), *(f(c).alias(f"{c}{n}") for c in "xy" for n, f in (("0", F.min), ("1", F.max))))

    def run(batches):
        for batch in batches:
            rows = []
            for shape, *box in zip(batch.column("v"), *(batch.column(c).to_pylist() for c in ("x0", "y0", "x1", "y1"))):
                lines = [r for _, rings in _parts(shape.values) for r in rings]
                x0, y0, x1, y1 = box
                hull = measures.convex_hull(np.concatenate(lines))
                rows.append((wkb.polygon_bytes([np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1]])]), hull_wkb(hull),
                             wkb.encode_multilinestring([wkb.closed(r) if len(r) >= 3 else r for r in lines]), shapes.area([[hull]]) if len(hull) > 2 else 0.0))
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.binary(), pa.binary(), pa.float64()))]
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), *columns, batch.column("boundary_length_deg"), *(batch.column(c) for c in ("x0", "y0", "x1", "y1"))],
                                                 [*keys, "envelope", "hull", "boundary", "hull_area_deg2", "boundary_length_deg", "x0", "y0", "x1", "y1"])

    kinds = ", ".join(f"{k} {layer.schema[k].dataType.simpleString()}" for k in keys)
    out = gathered.mapInArrow(run, f"{kinds}, envelope binary, hull binary, boundary binary, hull_area_deg2 double, boundary_length_deg double, x0 double, y0 double, x1 double, y1 double")
    return out.withColumn("envelope_area_deg2", (F.col("x1") - F.col("x0")) * (F.col("y1") - F.col("y0"))).select(
        *keys, "envelope", "hull", "boundary", "envelope_area_deg2", "hull_area_deg2", "boundary_length_deg")


@F.pandas_udf(T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]))
def _mollweide(x: pd.Series, y: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(projection.mollweide_xy(np.stack([x, y], axis=1)), columns=["x", "y"])


def reproject(layer: DataFrame, keys, geom_col: str, src: str = "EPSG:4326", dst: str = "ESRI:54009") -> DataFrame:
    """Polygons with each vertex moved from lon/lat to Mollweide metres, in the structure they had."""
    if src.upper() not in projection.LONLAT_NAMES or dst.upper() not in projection.MOLLWEIDE_NAMES:
        raise ValueError(f"unsupported transform {src} -> {dst}")
    keys = list(keys)
    moved = vertex_table(layer, keys, geom_col).withColumn("p", _mollweide("x", "y")).withColumn("x", F.col("p.x")).withColumn("y", F.col("p.y"))
    boxes = [f(c).alias(f"{c}{n}") for n, f in (("min", F.min), ("max", F.max)) for c in "xy"]
    kind = heads(layer, keys, geom_col).select(*keys, "stored_kind")
    gathered = _gathered(moved, keys, *boxes).join(kind, keys)

    def run(batches):
        for batch in batches:
            geoms = [wkb.encode_decoded(wkb.Decoded(kind, False, False, False, parts=[(3, rings) for _, rings in _parts(v.values)]))
                     for v, kind in zip(batch.column("v"), batch.column("stored_kind").to_pylist())]
            names = ("xmin", "ymin", "xmax", "ymax")
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), pa.array(geoms, pa.binary()), *(batch.column(c) for c in names)], [*keys, "geom", *names])

    kinds = ", ".join(f"{k} {layer.schema[k].dataType.simpleString()}" for k in keys)
    return gathered.mapInArrow(run, f"{kinds}, geom binary, xmin double, ymin double, xmax double, ymax double")
