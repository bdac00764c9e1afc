"""Faces, surveyed boundaries, checklists and extents, against hand cases, laws and plain loops."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.functions import overlay
from tessera.plans import overlap, sightings


def _square(x0, y0, x1, y1):
    return [[np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1]], float)]]


def test_faces_of_overlapping_squares():
    ring = [[np.array([[0, 0], [6, 0], [6, 6], [0, 6]], float), np.array([[1, 1], [1, 5], [5, 5], [5, 1]], float)]]
    first, second = overlay.faces_batch([[_square(0, 0, 2, 2), _square(1, 1, 3, 3), _square(1, 1, 3, 3)], [ring, _square(2, 2, 3, 3), _square(5, 5, 9, 9)]])
    assert {tuple(n): a for n, _, a in first} == pytest.approx({(0,): 3, (0, 1, 2): 1, (1, 2): 3})
    assert {tuple(n): a for n, _, a in second} == pytest.approx({(0,): 19, (1,): 1, (0, 2): 1, (2,): 15})
    assert all(math.isclose(overlay.polygons_area(p), a) for _, p, a in first + second)


def test_checklist_joins_maps_and_sightings(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = {(r.wdpa_id, r.id_no): r for r in sightings.site_species_checklist(spark, folder).collect()}
    mapped = {(r.wdpa_id, r.id_no): r.total_area for r in overlap.species_zone_overlap(spark, folder).collect() if r.total_area > 0}
    seen = {}
    plausible = {r.obs_id: r for r in sightings.sightings(spark, folder).collect() if r.id_no is not None and r.verified is not False}
    for r in sightings.zones_containing_sightings(spark, folder).collect():
        if r.obs_id in plausible:
            seen.setdefault((r.wdpa_id, r.id_no), set()).add(r.obs_id)
    assert rows.keys() == mapped.keys() | seen.keys()
    for key, r in rows.items():
        assert r.evidence == ("both" if key in mapped and key in seen else "mapped" if key in mapped else "sighted")
        assert r.n_sightings == len(seen.get(key, ()))
        assert r.last_seen == max((plausible[o].observed_at for o in seen.get(key, ())), default=None)
