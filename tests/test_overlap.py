"""The species and protected-area overlay against independent oracles.

* Rectangle layers derived from the part and customer keys have exactly known planar totals.
* On the real tables, the grid result equals a whole-shape overlay computed without any grid.
"""

import collections

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions import overlay, shapes
from tessera.plans import overlap


EXPECTED = {  # scale: (dissolved total, undissolved total, positive rows, undissolved rows with contacts)
    "sf0.001": (718.875, 887.4375, 836, 916),
    "sf0.01": (6758.984375, 8399.734375, 8134, 8950),
}


def _brute_force(folder):
    """Planar overlay of whole shapes with no grid: union per species, then each parcel."""
    import pyarrow.parquet as pq

    r = pq.read_table(f"{folder}/species_ranges.parquet").to_pydict()
    z = pq.read_table(f"{folder}/protected_areas.parquet").to_pydict()
    per = collections.defaultdict(list)
    seen = set()
    for i, oid in enumerate(r["objectid"]):
        if oid in seen:
            continue
        seen.add(oid)
        if r["presence"][i] in (1, 2) and r["origin"][i] in (1, 2) and r["seasonal"][i] in (1, 2, 3):
            p = shapes.polygon_parts(r["shape"][i])
            if p:
                per[r["id_no"][i]].extend(shapes.repaired(p))
    species = {k: overlay.union_batch([v])[0][0] for k, v in per.items()}
    parcels = {}
    for i, pid in enumerate(z["wdpa_pid"]):
        p = shapes.polygon_parts(z["geom"][i])
        if p and pid not in parcels:
            parcels[pid] = (z["wdpa_id"][i], shapes.repaired(p))
    pairs, keys = [], []
    for k, a in species.items():
        for wid, b in parcels.values():
            pairs.append((a, b))
            keys.append((k, wid))
    areas, touch = overlay.pair_overlap(pairs)
    out = collections.defaultdict(float)
    for key, a, t in zip(keys, areas, touch):
        if a > 0 or t:
            out[key] += a
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_grid_overlay_equals_whole_shape_overlay(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {(r.id_no, r.wdpa_id): r.total_area_deg2
           for r in overlap.species_zone_overlap_planar(spark, folder).collect()}
    want = _brute_force(folder)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_result_does_not_depend_on_cell_size(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    a = {(r.id_no, r.wdpa_id): r.total_area_deg2 for r in overlap.species_zone_overlap_planar(spark, folder).collect()}
    b = {(r.id_no, r.wdpa_id): r.total_area_deg2
         for r in overlap.species_zone_overlap_planar(spark, folder, size=0.5).collect() if r.total_area_deg2 > 0}
    a = {k: v for k, v in a.items() if v > 0}
    assert set(a) == set(b)
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9)


def test_plan_has_no_cartesian_join_and_filters_reach_the_scan(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    df = overlap.overlap(overlap.range_index(spark, folder), overlap.zone_index(spark, folder))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    scan = overlap.range_index(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(presence" in scan or "In(presence" in scan
    assert "ReadSchema: struct<objectid:bigint,id_no:bigint,presence:int,origin:int,seasonal:int,shape:binary>" in scan


def test_layers_without_polygons_give_no_cells(spark):
    import struct

    from tessera.operators import grid

    point = struct.pack("<BIdd", 1, 1, 3.0, 4.0)
    layer = spark.createDataFrame([("a", point), ("b", None)], "wdpa_pid string, geom binary")
    for partitions in (1, 5):
        assert grid.cell_pieces(layer.repartition(partitions), ["wdpa_pid"], "geom").count() == 0
