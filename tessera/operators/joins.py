"""Joins between two cell indexes.

The spatial join is turned into an equi-join on the cell number, so Spark plans an ordinary shuffle (or
broadcast) join; adaptive execution splits crowded cells. Each candidate pair is then decided:

* when either side covers the cell the overlap is known from the stored areas (the whole cell when both
  cover it, otherwise the other side's area), with no geometry work;
* otherwise both fragments are intersected exactly in an Arrow batch UDF, which also reports whether the
  fragments touch. Only these rows reach Python; decided rows stay in whole-stage generated code.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session
from ..functions import overlay, projection, shapes
from .batches import by_size
from .grid import INDEX_COLS

BOX = ("bx0", "by0", "bx1", "by1")
# Range pieces per (cell, salt) bucket in the cell join; crowded cells get more buckets.
SALT_TARGET = 4096

PAIR_FIELDS = [
    T.StructField("overlap", T.DoubleType()),
    T.StructField("meets", T.BooleanType()),
]


# Pairs of one cell that are compared in one task.
PAIRS_TOGETHER = 20_000


def join_in_cells(a: DataFrame, b: DataFrame, only: Column, same=()) -> DataFrame:
    """Pairs of rows of ``a`` and ``b`` that share their cell and the columns ``same``, and for which ``only`` holds.

    Cells with many pairs are dealt over several tasks: their rows of ``b`` are spread, those of ``a`` copied. The
    number of partitions is explicit, as pairs that look small can take long to compare.
    """
    from ..plans.overlap import work_partitions

    on, n = ["cell", *same], work_partitions(a.sparkSession)
    lots = (a.groupBy(*on).agg(F.count("*").alias("_a")).join(b.groupBy(*on).agg(F.count("*").alias("_b")), on)
            .select(*on, F.least(F.ceil(F.col("_a") * F.col("_b") / PAIRS_TOGETHER), F.col("_b")).cast("int").alias("_lots")))
    lots = session.materialize(lots)
    a = a.join(lots, on).withColumn("_lot", F.explode(F.sequence(F.lit(0), F.col("_lots") - 1))).drop("_lots")
    b = b.join(lots, on).withColumn("_lot", F.pmod(F.xxhash64(*b.columns), F.col("_lots")).cast("int")).drop("_lots")
    on = [*on, "_lot"]
    return a.repartition(n, *on).join(b.repartition(n, *on), on).filter(only).drop("_lot")


def _pair_batches(pass_cols, measure):
    """Decide every pair of a batch: from the stored areas when a side covers the cell, otherwise by an
    exact intersection of the two pieces (one kernel call for all open pairs of the batch)."""
    inner = _open_pair_batches(pass_cols, measure)

    def run(batches):
        for pdf in by_size(batches):
            sfc = pdf["species_fully_covered"].to_numpy(dtype=bool)
            wfc = pdf["wdpa_fully_covered"].to_numpy(dtype=bool)
            sa = pdf["species_area"].to_numpy(dtype=float)
            wa = pdf["wdpa_area"].to_numpy(dtype=float)
            decided = sfc | wfc
            out = pdf[pass_cols].copy()
            overlap_ = np.where(sfc & ~wfc, wa, sa)
            meets = decided.copy()
            open_idx = np.nonzero(~decided)[0]
            if len(open_idx):
                sub = next(inner(iter([pdf.iloc[open_idx]])))
                overlap_[open_idx] = sub["overlap"].to_numpy()
                meets[open_idx] = sub["meets"].to_numpy()
            out["overlap"] = overlap_
            out["meets"] = meets
            yield out[out["meets"]]
    return run


def _open_pair_batches(pass_cols, measure):
    def run(batches):
        for pdf in batches:
            # fragments repeat across pairs (a parcel piece meets many species pieces): decode each once
            uniq: dict = {}
            ia = [uniq.setdefault(v, len(uniq)) for v in pdf["species_fragment"].tolist()]
            ib = [uniq.setdefault(v, len(uniq)) for v in pdf["wdpa_fragment"].tolist()]
            decoded = [shapes.valid_polygons(v) for v in uniq]
            a = [decoded[i] for i in ia]
            b = [decoded[i] for i in ib]
            n = len(a)
            if measure == "mollweide":
                proj = projection.project_polygon_lists(decoded)
                areas, _ = overlay.pair_overlap([(proj[i], proj[j]) for i, j in zip(ia, ib)], overlay.METRE_GRID, want_touch=False)
                # contact is decided in lon/lat, where the pieces were cut; only pairs without overlap need it
                zero = np.nonzero(areas <= 0)[0]
                meets = areas > 0
                if len(zero):
                    _, touch = overlay.pair_overlap([(a[i], b[i]) for i in zero])
                    meets[zero] = touch
            else:
                areas, touch = overlay.pair_overlap(list(zip(a, b)))
                meets = (areas > 0) | touch
            out = pdf[pass_cols].copy()
            out["overlap"] = np.maximum(areas, 0.0) if n else np.zeros(0)
            out["meets"] = meets if n else np.zeros(0, dtype=bool)
            yield out
    return run


def cell_pairs(range_index: DataFrame, zone_index: DataFrame, measure: str = "mollweide",
               only: Column | None = None) -> DataFrame:
    """Pairs of range and zone pieces that share a cell and meet, with the overlap of each pair.

    ``range_index``: ``id_no, cell, fully_covered, fragment, area_deg2, area`` (extra key columns such as
    ``objectid`` are carried). ``zone_index``: ``wdpa_pid, wdpa_id, cell, ...`` with the same columns.
    ``measure`` is ``"mollweide"`` (overlap in m²) or ``"planar"`` (square degrees). ``only`` is a further
    join condition on the key columns.
    Returns one row per kept pair with species and zone flags and areas, and ``overlap``.
    """
    session.ship_package(range_index.sparkSession)
    area_col = "area" if measure == "mollweide" else "area_deg2"
    rkeys = [c for c in range_index.columns if c not in INDEX_COLS]
    zkeys = [c for c in zone_index.columns if c not in INDEX_COLS]
    r = range_index.select(*rkeys, "cell", F.col("fully_covered").alias("species_fully_covered"),
                           F.col(area_col).alias("species_area"), F.col("fragment").alias("species_fragment"),
                           *[F.col(c).alias(f"r_{c}") for c in BOX])
    z = zone_index.select(*zkeys, F.col("cell").alias("z_cell"), F.col("fully_covered").alias("wdpa_fully_covered"),
                          F.col(area_col).alias("wdpa_area"), F.col("fragment").alias("wdpa_fragment"),
                          *[F.col(c).alias(f"z_{c}") for c in BOX])
    # pieces whose closed boxes do not meet cannot meet; the test runs inside the join
    boxes_meet = ((F.col("r_bx0") <= F.col("z_bx1")) & (F.col("z_bx0") <= F.col("r_bx1"))
                  & (F.col("r_by0") <= F.col("z_by1")) & (F.col("z_by0") <= F.col("r_by1")))
    if only is not None:
        boxes_meet = boxes_meet & only
    # Crowded cells are split. The right side (parcels: any number per cell) of a cell is spread over
    # ceil(count / SALT_TARGET) salt buckets and the left side's pieces of that cell (one per species after
    # a dissolve) are copied to each bucket. The per-cell counts have at most one row per grid cell
    # (64,800 at 1 degree), a proven bound, so they are broadcast.
    from ..plans.overlap import work_partitions
    spark = range_index.sparkSession
    n = work_partitions(spark)
    z = session.materialize(z)
    counts = z.groupBy("z_cell").agg(F.ceil(F.count("*") / F.lit(SALT_TARGET)).cast("int").alias("n_salt"))
    z = z.join(F.broadcast(counts), "z_cell").withColumn(
        "z_salt", F.pmod(F.xxhash64(*zkeys, "z_cell"), F.col("n_salt")).cast("int")).drop("n_salt")
    r = (r.join(F.broadcast(counts.withColumnRenamed("z_cell", "cell")), "cell")
         .withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("n_salt") - 1))).drop("n_salt"))
    # an explicit partition count keeps the exact refinement below spread over the cluster: adaptive
    # execution would otherwise merge the small-looking join partitions into a few CPU-bound tasks
    joined = (r.repartition(n, "cell", "salt")
              .join(z.repartition(n, "z_cell", "z_salt"),
                    (F.col("cell") == F.col("z_cell")) & (F.col("salt") == F.col("z_salt")) & boxes_meet, "inner")
              .drop("z_cell", "salt", "z_salt"))
    pass_cols = rkeys + zkeys + ["cell", "species_fully_covered", "wdpa_fully_covered", "species_area", "wdpa_area"]
    sfc, wfc = F.col("species_fully_covered"), F.col("wdpa_fully_covered")
    # one pass over the join; pieces travel to Python only for pairs that need the exact test
    decided = sfc | wfc
    src = joined.select(*pass_cols, F.when(~decided, F.col("species_fragment")).alias("species_fragment"),
                        F.when(~decided, F.col("wdpa_fragment")).alias("wdpa_fragment"))
    schema = T.StructType([src.schema[c] for c in pass_cols] + PAIR_FIELDS)
    return src.mapInPandas(_pair_batches(pass_cols, measure), schema).drop("meets")


def sum_overlap(pairs: DataFrame, keys=("id_no", "wdpa_id"), scale: float = 1e-6, out: str = "total_area",
                drop_zero: bool = False) -> DataFrame:
    """Total overlap per key pair (m² to km² by default); partial sums are combined map-side."""
    res = pairs.groupBy(*keys).agg((F.sum("overlap") * F.lit(scale)).alias(out))
    if drop_zero:
        res = res.filter(F.col(out) > 0)
    return res


DIFF_FIELDS = [
    T.StructField("fully_covered", T.BooleanType()),
    T.StructField("fragment", T.BinaryType()),
    T.StructField("outside_m2", T.DoubleType()),
]


def _square(cell, size):
    ncol = int(round(360.0 / size))
    cy, cx = divmod(int(cell), ncol)
    x0, y0 = cx * size - 180.0, cy * size - 90.0
    return [[np.array([[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size]])]]


def _diff_batches(keys, size):
    def run(batches):
        for pdf in by_size(batches):
            n = len(pdf)
            cov_a = pdf["a_cov"].tolist()
            cov_b = pdf["b_cov"].tolist()
            frag_a = pdf["a_frag"].tolist()
            frag_b = pdf["b_frag"].tolist()
            cells_ = pdf["cell"].tolist()
            area_a = pdf["a_area"].to_numpy(dtype=float)
            outs_cov = [False] * n
            outs_frag = [None] * n
            outs_m2 = np.zeros(n)
            todo = []
            for i in range(n):
                if pd.isna(cov_b[i]):
                    # nothing to subtract
                    outs_cov[i] = bool(cov_a[i])
                    outs_frag[i] = frag_a[i]
                    outs_m2[i] = area_a[i]
                elif bool(cov_b[i]):
                    outs_frag[i] = None
                    outs_m2[i] = 0.0
                else:
                    todo.append(i)
            if todo:
                A = [_square(cells_[i], size) if bool(cov_a[i]) else shapes.valid_polygons(frag_a[i]) for i in todo]
                B = [shapes.valid_polygons(frag_b[i]) for i in todo]
                geo, _ = overlay.binary_batch(list(zip(A, B)), overlay.diff_pred)
                proj = projection.project_polygon_lists(A + B)
                pa, pb = proj[:len(todo)], proj[len(todo):]
                inter, _ = overlay.pair_overlap(list(zip(pa, pb)), overlay.METRE_GRID, want_touch=False)
                area_b = pdf["b_area"].to_numpy(dtype=float)
                for k, i in enumerate(todo):
                    outs_frag[i] = shapes.encode(geo[k]) if geo[k] else None
                    # a whole left cell loses exactly the right piece's area, as in the overlap sums
                    shared = area_b[i] if bool(cov_a[i]) else inter[k]
                    outs_m2[i] = max(area_a[i] - shared, 0.0)
            out = pdf[list(keys) + ["cell"]].copy()
            out["fully_covered"] = outs_cov
            out["fragment"] = outs_frag
            out["outside_m2"] = outs_m2
            yield out
    return run


def cell_differences(left_index: DataFrame, right_index: DataFrame, size: float = 1.0) -> DataFrame:
    """Per left piece, the part outside the right side's piece of the same cell (``right_index`` holds at
    most one piece per cell, such as a per-cell union). Returns left keys, cell, ``fully_covered``,
    ``fragment`` (NULL when nothing is left or the cell is whole) and ``outside_m2``."""
    session.ship_package(left_index.sparkSession)
    keys = [c for c in left_index.columns if c not in INDEX_COLS]
    a = left_index.select(*keys, "cell", F.col("fully_covered").alias("a_cov"), F.col("fragment").alias("a_frag"),
                          F.col("area").alias("a_area"))
    b = right_index.select("cell", F.col("fully_covered").alias("b_cov"), F.col("fragment").alias("b_frag"),
                           F.col("area").alias("b_area"))
    j = a.join(b, "cell", "left")
    schema = T.StructType([j.schema[c] for c in keys + ["cell"]] + DIFF_FIELDS)
    return j.mapInPandas(_diff_batches(keys, size), schema)


INTER_FIELDS = [
    T.StructField("fully_covered", T.BooleanType()),
    T.StructField("fragment", T.BinaryType()),
    T.StructField("area_deg2", T.DoubleType()),
    T.StructField("a_minus_b_deg2", T.DoubleType()),
]


def _inter_batches(keys, size):
    def run(batches):
        full = size * size
        for pdf in by_size(batches):
            n = len(pdf)
            ca = pdf["a_cov"].to_numpy(dtype=bool)
            cb = pdf["b_cov"].to_numpy(dtype=bool)
            fa = pdf["a_frag"].tolist()
            fb = pdf["b_frag"].tolist()
            cells_ = pdf["cell"].tolist()
            cov = np.zeros(n, dtype=bool)
            frag = [None] * n
            area = np.zeros(n)
            amb = np.zeros(n)
            todo = []
            for i in range(n):
                if ca[i] and cb[i]:
                    cov[i], area[i] = True, full
                elif ca[i]:
                    frag[i], area[i] = fb[i], float(pdf["b_a2"].iat[i])
                    amb[i] = full - area[i]
                elif cb[i]:
                    frag[i], area[i] = fa[i], float(pdf["a_a2"].iat[i])
                else:
                    todo.append(i)
            if todo:
                A = [shapes.valid_polygons(fa[i]) for i in todo]
                B = [shapes.valid_polygons(fb[i]) for i in todo]
                geo, ar = overlay.binary_batch(list(zip(A, B)), overlay.inter_pred)
                for k, i in enumerate(todo):
                    frag[i] = shapes.encode(geo[k]) if geo[k] else None
                    area[i] = max(float(ar[k]), 0.0)
                    amb[i] = max(float(pdf["a_a2"].iat[i]) - area[i], 0.0)
            out = pdf[list(keys) + ["cell"]].copy()
            out["fully_covered"] = cov
            out["fragment"] = frag
            out["area_deg2"] = area
            out["a_minus_b_deg2"] = amb
            yield out
    return run


def cell_intersections(a_index: DataFrame, b_index: DataFrame, size: float = 1.0) -> DataFrame:
    """Planar intersection of the pairs of pieces that share a cell and whose boxes meet: keys of both sides, cell,
    ``fully_covered``, the intersection ``fragment``, its ``area_deg2`` and the area of a's piece outside b's."""
    session.ship_package(a_index.sparkSession)
    ak = [c for c in a_index.columns if c not in INDEX_COLS]
    bk = [c for c in b_index.columns if c not in INDEX_COLS]
    a = a_index.select(*ak, "cell", F.col("fully_covered").alias("a_cov"), F.col("fragment").alias("a_frag"),
                       F.col("area_deg2").alias("a_a2"), *[F.col(c).alias(f"a_{c}") for c in BOX])
    b = b_index.select(*bk, "cell", F.col("fully_covered").alias("b_cov"), F.col("fragment").alias("b_frag"),
                       F.col("area_deg2").alias("b_a2"), *[F.col(c).alias(f"b_{c}") for c in BOX])
    boxes_meet = ((F.col("a_bx0") <= F.col("b_bx1")) & (F.col("b_bx0") <= F.col("a_bx1"))
                  & (F.col("a_by0") <= F.col("b_by1")) & (F.col("b_by0") <= F.col("a_by1")))
    j = join_in_cells(a, b, boxes_meet).drop(*(f"{side}_{c}" for side in "ab" for c in BOX))
    keys = ak + bk
    schema = T.StructType([j.schema[c] for c in keys + ["cell"]] + INTER_FIELDS)
    return j.mapInPandas(_inter_batches(keys, size), schema)
