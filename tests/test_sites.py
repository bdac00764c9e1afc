"""Avro layers, isolation of sites and submitted boundaries, against whole shapes, hand cases and round trips."""

import json
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.functions import  shapes
from tessera.operators import nearest
from tessera.plans import overlap
from tessera.sources import avro, tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_overlap_from_avro_equals_the_overlap(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {(r.id_no, r.wdpa_id): r.total_area for r in overlap.overlap_from_avro_layers(spark, folder).collect()}
    want = {(r.id_no, r.wdpa_id): r.total_area for r in overlap.species_zone_overlap(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9) for k in want)


def test_avro_layers_come_back_unchanged(spark, data_dir, tmp_path):
    for name in ("species_ranges", "protected_areas", "sightings"):
        layer = tables.read_layer(spark, f"{data_dir}/odd", name)
        avro.write_layer(layer.repartition(3), f"{tmp_path}/{name}", f"{tmp_path}/{name}.avsc", name)
        back = avro.read_layer(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}.avsc")
        assert back.columns == layer.columns
        assert back.exceptAll(layer).count() == layer.exceptAll(back).count() == 0


def test_the_schema_file_decides_what_is_read(spark, tmp_path):
    rows = spark.createDataFrame([(1, "Ñandú", b"\x00\xff"), (2, None, None)], "id long, name string, shape binary")
    avro.write_layer(rows, f"{tmp_path}/rows", f"{tmp_path}/rows.avsc", "rows")
    fields = [{"name": "shape", "type": ["null", "bytes"]}, {"name": "status", "type": "string", "default": "none"}, {"name": "id", "type": ["null", "long"]}]
    (tmp_path / "other.avsc").write_text(json.dumps({"type": "record", "name": "rows", "fields": fields}))
    got = avro.read_layer(spark, f"{tmp_path}/rows", f"{tmp_path}/other.avsc").orderBy("id")
    assert [tuple(r) for r in got.collect()] == [(b"\x00\xff", "none", 1), (None, "none", 2)]


def test_lonely_sites_and_ties(spark):
    spots = [(1, -170.5, -80.5), (2, 170.5, 80.5), (3, 171.5, 80.5), (4, 169.5, 80.5), (5, 20.0, 20.0), (6, 20.0, 20.0)]
    rows = [(i, int((y + 90) // 1 * 360 + (x + 180) // 1), False, None, x, y, x, y) for i, x, y in spots]
    kinds = "id long, cell long, fully_covered boolean, fragment binary, bx0 double, by0 double, bx1 double, by1 double"
    got = {r.id: (r.nearest, r.distance) for r in nearest.nearest_others(spark.createDataFrame(rows, kinds)).collect()}
    assert got == {1: (5, math.hypot(190.5, 100.5)), 2: (3, 1.0), 3: (2, 1.0), 4: (2, 1.0), 5: (6, 0.0), 6: (5, 0.0)}
    alone = nearest.nearest_others(spark.createDataFrame(rows[:1], kinds)).collect()
    assert [tuple(r) for r in alone] == [(1, None, None)]


def test_crossing_shapes_without_inner_corners_touch():
    wide, tall = ([[np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1]], float)]] for x0, y0, x1, y1 in ((0, 1, 3, 2), (1, 0, 2, 3)))
    assert nearest.gaps([(wide, wide[0][0])], [(tall, tall[0][0])])[0] == 0
