"""Point jobs against a cell index: containment and distance joins.

A point is joined to the index rows of the cell it falls in (an equi-join on the cell number). Covered
cells answer at once; otherwise the point is located against the cell's fragment in an Arrow batch.
Points exactly on a cell border line can touch up to four cells and lie on the artificial cut edges of
fragments, so those few points are joined to every cell whose closed square holds them and located
against the union of those pieces.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session
from ..functions import overlay, points, shapes
from .aggregates import _cell_square
from .joins import BOX

LOC_FIELDS = [T.StructField("location", T.IntegerType())]


def cell_of(x: Column, y: Column, size: float) -> Column:
    """Cell number of a point; longitude 180 and latitude 90 fall in the last column and row."""
    ncol = int(round(360.0 / size))
    nrow = int(round(180.0 / size))
    cx = F.least(F.floor(x / size) + ncol // 2, F.lit(ncol - 1))
    cy = F.least(F.floor(y / size) + nrow // 2, F.lit(nrow - 1))
    return (cy * ncol + cx).cast("long")


def _on_line(c: Column, size: float) -> Column:
    return (c / size) == F.floor(c / size)


def _near_cells(x: Column, y: Column, size: float, d: float) -> Column:
    """Array of the cells whose closed squares meet the box of half-width ``d`` round a point."""
    ncol = int(round(360.0 / size))
    nrow = int(round(180.0 / size))
    cx0 = F.greatest(F.ceil((x - d) / size) - 1 + ncol // 2, F.lit(0))
    cx1 = F.least(F.floor((x + d) / size) + ncol // 2, F.lit(ncol - 1))
    cy0 = F.greatest(F.ceil((y - d) / size) - 1 + nrow // 2, F.lit(0))
    cy1 = F.least(F.floor((y + d) / size) + nrow // 2, F.lit(nrow - 1))
    xs = F.sequence(cx0.cast("long"), F.greatest(cx0, cx1).cast("long"))
    ys = F.sequence(cy0.cast("long"), F.greatest(cy0, cy1).cast("long"))
    return F.flatten(F.transform(ys, lambda cy: F.transform(xs, lambda cx: cy * ncol + cx)))


# Degrees by which a piece's box is widened before points are compared with it, well above any rounding.
BOX_MARGIN = 1e-6


def _near_box(d: float) -> Column:
    """Is the point within ``d`` of the piece's box on both axes? Only such points can be that near to the piece."""
    d = d + BOX_MARGIN
    return F.col("_x").between(F.col("bx0") - d, F.col("bx1") + d) & F.col("_y").between(F.col("by0") - d, F.col("by1") + d)


def _locate_single(pass_cols, size):
    def run(batches):
        for pdf in batches:
            n = len(pdf)
            loc = np.zeros(n, dtype=np.int64)
            cov = pdf["fully_covered"].to_numpy(dtype=bool)
            loc[cov] = points.INTERIOR
            idx = np.nonzero(~cov)[0]
            if len(idx):
                frags = pdf["fragment"].tolist()
                uniq: dict = {}
                owner = [uniq.setdefault(frags[i], len(uniq)) for i in idx]
                polys = [shapes.valid_polygons(b) for b in uniq]
                loc[idx] = points.locate(pdf["_x"].to_numpy()[idx], pdf["_y"].to_numpy()[idx], owner, polys)
            out = pdf[pass_cols].copy()
            out["location"] = loc
            yield out[out["location"] > 0]
    return run


def _locate_union(pass_cols, size):
    def run(batches):
        for pdf in batches:
            polys = []
            for cells_, covs, frags in zip(pdf["_cells"], pdf["_covs"], pdf["_frags"]):
                pieces = []
                for c, cv, fr in zip(cells_, covs, frags):
                    pieces.extend(_cell_square(c, size) if cv else shapes.valid_polygons(fr))
                polys.append(pieces)
            merged, _ = overlay.union_batch(polys) if polys else ([], None)
            loc = points.locate(pdf["_x"].to_numpy(), pdf["_y"].to_numpy(), np.arange(len(pdf)), merged)
            out = pdf[pass_cols].copy()
            out["location"] = loc
            yield out[out["location"] > 0]
    return run


def locate_in_index(pts: DataFrame, point_keys, x: str, y: str, index: DataFrame, index_keys,
                    size: float = 1.0, same=()) -> DataFrame:
    """Pairs of point and index feature where the point lies in the closed feature.

    ``same`` names columns present on both sides that must also be equal (such as the species id when
    points are matched to their own species' range). Returns ``point_keys``, ``index_keys`` and
    ``location`` (1 interior, 2 boundary).
    """
    session.ship_package(pts.sparkSession)
    same = list(same)
    point_keys = [c for c in point_keys if c not in same] + same
    index_keys = [c for c in index_keys if c not in same]
    p = pts.select(*point_keys, F.col(x).alias("_x"), F.col(y).alias("_y"))
    p = p.withColumn("_line", _on_line(F.col("_x"), size) | _on_line(F.col("_y"), size))
    # the index feeds both the single-cell and the border-point branches: compute it once
    idx = session.materialize(index.select(*index_keys, *same, "cell", "fully_covered", "fragment", *BOX))
    pass_cols = point_keys + index_keys
    schema = T.StructType([p.schema[c] for c in point_keys] + [idx.schema[c] for c in index_keys] + LOC_FIELDS)
    on = ["cell"] + same

    inner = p.filter(~F.col("_line")).withColumn("cell", cell_of(F.col("_x"), F.col("_y"), size))
    single = inner.join(idx, on).filter(_near_box(0.0)).drop(*BOX).mapInPandas(_locate_single(pass_cols, size), schema)

    border = (p.filter(F.col("_line")).withColumn("cell", F.explode(_near_cells(F.col("_x"), F.col("_y"), size, 0.0))))
    # covered cells have no fragment, and collect_list leaves NULLs out
    grouped = (border.join(idx, on).withColumn("fragment", F.coalesce("fragment", F.lit(bytearray())))
               .groupBy(*pass_cols, "_x", "_y")
               .agg(F.collect_list("cell").alias("_cells"), F.collect_list("fully_covered").alias("_covs"),
                    F.collect_list("fragment").alias("_frags")))
    multi = grouped.mapInPandas(_locate_union(pass_cols, size), schema)
    return single.unionByName(multi)


def _dist_batches(pass_cols, size):
    def run(batches):
        for pdf in batches:
            n = len(pdf)
            cov = pdf["fully_covered"].to_numpy(dtype=bool)
            frags = pdf["fragment"].tolist()
            cells_ = pdf["cell"].tolist()
            uniq: dict = {}
            owner = []
            for i in range(n):
                key = ("c", cells_[i]) if cov[i] else frags[i]
                owner.append(uniq.setdefault(key, len(uniq)))
            polys = [(_cell_square(k[1], size) if isinstance(k, tuple) else shapes.valid_polygons(k)) for k in uniq]
            d = points.distance(pdf["_x"].to_numpy(), pdf["_y"].to_numpy(), owner, polys) if n else np.zeros(0)
            out = pdf[pass_cols].copy()
            out["distance"] = d
            yield out
    return run


def near_index(pts: DataFrame, point_keys, x: str, y: str, index: DataFrame, index_keys, d: float,
               size: float = 1.0, same=()) -> DataFrame:
    """Pairs of point and index feature within planar distance ``d``, with the least distance.

    ``same`` names columns that must also match on both sides (such as a species id).
    """
    session.ship_package(pts.sparkSession)
    same = list(same)
    point_keys = [c for c in point_keys if c not in same] + same
    index_keys = [c for c in index_keys if c not in same]
    p = pts.select(*point_keys, F.col(x).alias("_x"), F.col(y).alias("_y"))
    p = p.withColumn("cell", F.explode(_near_cells(F.col("_x"), F.col("_y"), size, d)))
    idx = index.select(*index_keys, *same, "cell", "fully_covered", "fragment", *BOX)
    pass_cols = point_keys + index_keys
    j = p.join(idx, ["cell"] + same).filter(_near_box(d)).drop(*BOX)
    schema = T.StructType([j.schema[c] for c in pass_cols] + [T.StructField("distance", T.DoubleType())])
    dist = j.mapInPandas(_dist_batches(pass_cols, size), schema).filter(F.col("distance") <= d)
    return dist.groupBy(*pass_cols).agg(F.min("distance").alias("distance"))


def point_wkb(x: Column, y: Column, z: Column | None = None) -> Column:
    """WKB points (Point Z where z is not NULL), built in vectorised batches."""
    from pyspark.sql import SparkSession

    session.ship_package(SparkSession.getActiveSession())
    if z is None:
        @F.pandas_udf(T.BinaryType())
        def mk(xs: pd.Series, ys: pd.Series) -> pd.Series:
            return pd.Series(points.point_wkb_batch(xs.to_numpy(), ys.to_numpy()))
        return mk(x, y)

    @F.pandas_udf(T.BinaryType())
    def mkz(xs: pd.Series, ys: pd.Series, zs: pd.Series) -> pd.Series:
        return pd.Series(points.point_wkb_batch(xs.to_numpy(), ys.to_numpy(), zs.astype(float).to_numpy()))
    return mkz(x, y, z)
