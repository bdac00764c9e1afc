"""Geometric aggregation over cell pieces.

Unions run per (key, cell): a cell piece is small whatever the size of the whole shape, so no group holds
a whole range. Like Spark's partial aggregation, pieces are unioned inside each partition before the
shuffle, so a hot group reaches its final task as at most one partial union per upstream partition. A group
with any covering piece is covered without computing a union. Groups are processed from sorted partitions
in Arrow batches, many groups per kernel call.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session
from ..functions import overlay, projection, shapes
from .batches import by_size
from .grid import INDEX_COLS, CellAreas, piece_box


def _cell_square(cell: int, size: float):
    ncol = int(round(360.0 / size))
    cy, cx = divmod(int(cell), ncol)
    x0, y0 = cx * size - 180.0, cy * size - 90.0
    return [[np.array([[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size]])]]


def whole_groups(batches, group_cols):
    """Regroup a stream of batches sorted by ``group_cols`` into frames of whole groups.

    Yields a frame and the positions where its groups begin, with its length at the end. The last group of a batch is
    held back until the next batch shows where it ends, so a group is never split.
    """
    carry = None
    for pdf in by_size(batches):
        if carry is not None and len(carry):
            pdf = pd.concat([carry, pdf], ignore_index=True)
        if len(pdf) == 0:
            continue
        keys = pdf[group_cols]
        change = (keys != keys.shift()).any(axis=1).to_numpy()
        change[0] = True
        starts = change.nonzero()[0]
        carry = pdf.iloc[starts[-1]:]
        if len(starts) > 1:
            yield pdf.iloc[:starts[-1]], starts
    if carry is not None and len(carry):
        yield carry, np.array([0, len(carry)])


def grouped_batches(batches, group_cols):
    """The groups of :func:`whole_groups`, as one list of frames per input batch."""
    for pdf, bounds in whole_groups(batches, group_cols):
        yield [pdf.iloc[i:j] for i, j in zip(bounds[:-1], bounds[1:])]


def _union_cells(key_cols, size):
    """Union each (key, cell) group of pieces; many groups go through the kernel in one call."""
    out_cols = list(key_cols) + INDEX_COLS
    full = size * size

    def run(batches):
        cell_area = CellAreas(size)
        for groups in grouped_batches(batches, list(key_cols) + ["cell"]):
            rows = []
            todo, todo_keys = [], []
            for g in groups:
                first = g.iloc[0]
                keyvals = [first[c] for c in key_cols]
                cell = int(first["cell"])
                if bool(g["fully_covered"].any()):
                    rows.append(keyvals + [cell, True, None, full, cell_area(cell), *piece_box(cell, size, None)])
                elif len(g) == 1:
                    rows.append(keyvals + [cell, False, first["fragment"], float(first["area_deg2"]), float(first["area"]),
                                           float(first["bx0"]), float(first["by0"]), float(first["bx1"]), float(first["by1"])])
                else:
                    todo.append([p for b in g["fragment"].tolist() for p in shapes.valid_polygons(b)])
                    todo_keys.append((keyvals, cell))
            if todo:
                polys, areas = overlay.union_batch(todo)
                m2 = projection.mollweide_areas(polys)
                for (keyvals, cell), u, a, am in zip(todo_keys, polys, areas, m2):
                    a = float(a)
                    if abs(a - full) <= 1e-11 * full:
                        rows.append(keyvals + [cell, True, None, full, cell_area(cell), *piece_box(cell, size, None)])
                    elif u:
                        rows.append(keyvals + [cell, False, shapes.encode(u), a, am, *piece_box(cell, size, u)])
            yield pd.DataFrame(rows, columns=out_cols)
    return run


def union_by_cell(pieces: DataFrame, key_cols, size: float, shuffle: bool) -> DataFrame:
    """One union pass over pieces grouped by (key, cell): map-side when ``shuffle`` is false."""
    key_cols = list(key_cols)
    cols = key_cols + INDEX_COLS
    schema = T.StructType([pieces.schema[c] for c in cols])
    src = pieces.select(*cols)
    if shuffle:
        from ..plans.overlap import work_partitions
        src = src.repartition(work_partitions(pieces.sparkSession), *key_cols, "cell")
    src = src.sortWithinPartitions(*key_cols, "cell")
    return src.mapInPandas(_union_cells(key_cols, size), schema)


def dissolve_cells(pieces: DataFrame, key_cols, salt_col: str | None = None, size: float = 1.0) -> DataFrame:
    """Union cell pieces per (``key_cols``, cell).

    Pieces are first unioned inside each partition, before any shuffle (like a partial aggregate); one
    shuffle on (key, cell) then brings the partial unions together for the final union. A group's final
    input is at most one partial union per upstream partition, however many features the group has.
    """
    session.ship_package(pieces.sparkSession)
    partial = union_by_cell(pieces, key_cols, size, shuffle=False)
    return union_by_cell(partial, key_cols, size, shuffle=True)


def _merge_blocks(key_cols, size, first_level, last_level):
    """Union the pieces of each (key, block) group; many groups per kernel call. A piece alone in its block only needs
    work on the first level, where it comes from the cell index."""
    out_cols = list(key_cols) + ["block", "fully_covered", "fragment", "cell", "n_pieces"]

    def run(batches):
        for pdf, bounds in whole_groups(batches, list(key_cols) + ["block"]):
            cell, cov, frag = (pdf[c].to_numpy() for c in ("cell", "fully_covered", "fragment"))
            merged = frag[bounds[:-1]].copy()
            joined, mixed = [], []
            for k in np.flatnonzero((np.diff(bounds) > 1) | first_level):
                at = range(bounds[k], bounds[k + 1])
                polys = [p for i in at for p in (_cell_square(cell[i], size) if cov[i] else shapes.valid_polygons(frag[i]))]
                (joined if len({cell[i] for i in at}) == len(at) else mixed).append((k, polys))
            for todo, union in ((joined, lambda p: overlay.join_cells(p, size)), (mixed, lambda p: overlay.union_batch(p)[0])):
                for (k, _), u in zip(todo, union([polys for _, polys in todo]) if todo else ()):
                    merged[k] = shapes.encode(u if last_level else [[overlay.from_first_corner(r) for r in poly] for poly in u])
            yield pdf.iloc[bounds[:-1]].assign(fully_covered=False, fragment=merged, n_pieces=np.add.reduceat(pdf["n_pieces"].to_numpy(), bounds[:-1]))[out_cols]
    return run


def whole_shapes(cell_index: DataFrame, key_cols, size: float = 1.0, fanout: int = 8) -> DataFrame:
    """Reassemble whole shapes from a dissolved cell index by merging blocks of cells level by level.

    Each level unions at most ``fanout`` x ``fanout`` neighbouring blocks, so a large range is merged in
    bounded steps rather than in one group. Returns ``key_cols`` plus ``geom`` (WKB).
    """
    session.ship_package(cell_index.sparkSession)
    key_cols = list(key_cols)
    ncol = int(round(360.0 / size))
    nrow = int(round(180.0 / size))
    cur = cell_index.select(*key_cols, "cell", "fully_covered", "fragment").withColumn("n_pieces", F.lit(1))
    # block coordinates start as the cell's column and row
    cur = (cur.withColumn("bx", F.col("cell") % ncol).withColumn("by", F.floor(F.col("cell") / ncol))
           .withColumn("block", F.lit(0).cast("long")))
    schema = T.StructType([cell_index.schema[c] for c in key_cols] + [
        T.StructField("block", T.LongType()), T.StructField("fully_covered", T.BooleanType()),
        T.StructField("fragment", T.BinaryType()), T.StructField("cell", T.LongType()),
        T.StructField("n_pieces", T.LongType())])
    span = 1
    while span < max(ncol, nrow):
        span *= fanout
        grouped = (cur.withColumn("block", (F.floor(F.col("by") / fanout) * ncol + F.floor(F.col("bx") / fanout)).cast("long"))
                   .withColumn("bx", F.floor(F.col("bx") / fanout)).withColumn("by", F.floor(F.col("by") / fanout)))
        from ..plans.overlap import work_partitions
        merged = (grouped.select(*key_cols, "block", "fully_covered", "fragment", "cell", "n_pieces")
                  .repartition(work_partitions(cell_index.sparkSession), *key_cols, "block")
                  .sortWithinPartitions(*key_cols, "block")
                  .mapInPandas(_merge_blocks(key_cols, size, span == fanout, span >= max(ncol, nrow)), schema))
        cur = (merged.withColumn("bx", F.col("block") % ncol).withColumn("by", F.floor(F.col("block") / ncol)))
    return cur.select(*key_cols, F.col("fragment").alias("geom"))
