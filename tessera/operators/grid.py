"""Grid indexing: cutting a polygon layer into square cells.

A layer is cut into one row per (feature, cell) where the feature has positive area in the cell. Each row
carries ``fully_covered`` (the feature contains the whole cell), the clipped ``fragment`` as lon/lat WKB
(NULL for covered cells, which need no geometry later), the planar area in square degrees and the
equal-area Mollweide area in m² (a covered cell's area is that of its four projected corners).

The cut is a map-only step: rows are processed where they lie, in Arrow batches, and no shuffle is needed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session
from ..functions import cells, projection, shapes
from .batches import by_size

INDEX_FIELDS = [
    T.StructField("cell", T.LongType()),
    T.StructField("fully_covered", T.BooleanType()),
    T.StructField("fragment", T.BinaryType()),
    T.StructField("area_deg2", T.DoubleType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("bx0", T.DoubleType()),
    T.StructField("by0", T.DoubleType()),
    T.StructField("bx1", T.DoubleType()),
    T.StructField("by1", T.DoubleType()),
]
# Columns of a cell index besides its keys; bx0..by1 is the piece's box (the cell's box when covered).
INDEX_COLS = [f.name for f in INDEX_FIELDS]


def piece_box(cell: int, size: float, polys):
    """Box of a piece: of its polygons, or of the whole cell when ``polys`` is None (covered)."""
    import numpy as np

    if polys is None:
        ncol = int(round(360.0 / size))
        cy, cx = divmod(int(cell), ncol)
        x0, y0 = cx * size - 180.0, cy * size - 90.0
        return x0, y0, x0 + size, y0 + size
    allv = np.concatenate([r for p in polys for r in p])
    return float(allv[:, 0].min()), float(allv[:, 1].min()), float(allv[:, 0].max()), float(allv[:, 1].max())

# Cell sizes must divide 90 so that rows and columns tile the globe exactly.
VALID_SIZES = {90.0 / k for k in range(1, 721) if 90 % k == 0} | {0.5, 0.25, 0.125}


class CellAreas:
    """Per-row cache of whole-cell Mollweide areas (they depend on the row only)."""

    def __init__(self, size: float):
        self.size = size
        self.cache: dict[int, float] = {}

    def __call__(self, cell: int) -> float:
        ncol = int(round(360.0 / self.size))
        cy, cx = divmod(int(cell), ncol)
        a = self.cache.get(cy)
        if a is None:
            a = projection.cell_mollweide_area(0, cy, self.size)
            self.cache[cy] = a
        return a


def _cut_batches(key_cols, geom_col, size):
    def run(batches):
        cell_area = CellAreas(size)
        for pdf in by_size(batches):
            parts = [shapes.polygon_parts(b) for b in pdf[geom_col].tolist()]
            ok = [i for i, p in enumerate(parts) if p]
            pieces = cells.cut_shapes([parts[i] for i in ok], size) if ok else []
            if not pieces:  # an empty frame has no column types that Arrow could convert
                continue
            rows = {c: [] for c in key_cols}
            out_cell, out_cov, out_frag, out_a2, out_m2, boxes = [], [], [], [], [], []
            keyvals = {c: pdf[c].tolist() for c in key_cols}
            open_m2 = iter(projection.mollweide_areas([p[3] for p in pieces if not p[2]]))
            for si, cell, covered, polys, a2 in pieces:
                src = ok[si]
                for c in key_cols:
                    rows[c].append(keyvals[c][src])
                out_cell.append(cell)
                out_cov.append(covered)
                if covered:
                    out_frag.append(None)
                    out_m2.append(cell_area(cell))
                else:
                    out_frag.append(shapes.encode(polys))
                    out_m2.append(next(open_m2))
                out_a2.append(a2)
                boxes.append(piece_box(cell, size, None if covered else polys))
            data = dict(rows)
            data.update(cell=out_cell, fully_covered=out_cov, fragment=out_frag, area_deg2=out_a2, area=out_m2)
            for k, name in enumerate(("bx0", "by0", "bx1", "by1")):
                data[name] = [b[k] for b in boxes]
            yield pd.DataFrame(data, columns=list(key_cols) + INDEX_COLS)
    return run


def cell_pieces(layer: DataFrame, key_cols, geom_col: str, size: float = 1.0) -> DataFrame:
    """Cut ``layer`` into per-cell pieces; returns ``key_cols`` plus the index columns.

    Rows whose geometry is NULL, undecodable, not polygonal or empty give no pieces.
    """
    if float(size) not in VALID_SIZES:
        raise ValueError(f"cell size {size} does not divide 90")
    session.ship_package(layer.sparkSession)
    key_cols = list(key_cols)
    src = layer.select(*key_cols, geom_col).filter(F.col(geom_col).isNotNull())
    schema = T.StructType([layer.schema[c] for c in key_cols] + INDEX_FIELDS)
    return src.mapInPandas(_cut_batches(key_cols, geom_col, float(size)), schema)
