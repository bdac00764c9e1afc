"""Jobs checked against brute-force versions, exact round trips and their stated laws."""

import collections
import datetime
import json
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tessera.functions import points, shapes
from tessera.plans import  overlap, reports, sightings


def _parcels(folder):
    z = pq.read_table(f"{folder}/protected_areas.parquet").to_pydict()
    out = {}
    for i, pid in enumerate(z["wdpa_pid"]):
        p = shapes.polygon_parts(z["geom"][i])
        if p and pid not in out:
            out[pid] = (z["wdpa_id"][i], shapes.repaired(p))
    return out


def _sightings(folder):
    s = pq.read_table(f"{folder}/sightings.parquet").to_pydict()
    seen, out = set(), []
    for i, oid in enumerate(s["obs_id"]):
        lon, lat = s["lon"][i], s["lat"][i]
        if oid in seen or lon is None or lat is None or not (-180 <= lon <= 180 and -90 <= lat <= 90):
            continue
        seen.add(oid)
        out.append((oid, lon, lat, s["id_no"][i]))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_zones_containing_sightings_match_brute_force(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {(r.obs_id, r.wdpa_pid): r.on_boundary for r in sightings.zones_containing_sightings(spark, folder).collect()}
    parcels = _parcels(folder)
    pts = _sightings(folder)
    want = {}
    keys = list(parcels)
    for oid, lon, lat, _ in pts:
        loc = points.locate(np.full(len(keys), lon), np.full(len(keys), lat), np.arange(len(keys)),
                            [parcels[k][1] for k in keys])
        for k, l in zip(keys, loc):
            if l != points.OUTSIDE:
                want[(oid, k)] = bool(l == points.BOUNDARY)
    assert got == want


def test_sightings_near_zones_match_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    d = 0.05
    got = {(r.obs_id, r.wdpa_pid): r.distance for r in sightings.sightings_near_zones(spark, folder, d).collect()}
    parcels = _parcels(folder)
    keys = list(parcels)
    want = {}
    for oid, lon, lat, _ in _sightings(folder):
        dist = points.distance(np.full(len(keys), lon), np.full(len(keys), lat), np.arange(len(keys)),
                               [parcels[k][1] for k in keys])
        for k, v in zip(keys, dist):
            if v <= d:
                want[(oid, k)] = v
    point_pids = {k for k in got if k[1] not in parcels}
    assert {k: got[k] for k in got if k not in point_pids} == pytest.approx(want)


def test_coverage_and_outside_add_up_to_the_range(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    cov = {r.id_no: r for r in reports.species_protection_coverage(spark, folder).collect()}
    out = {r.id_no: r.outside_km2 for r in reports.range_outside_zones(spark, folder).collect()}
    assert set(cov) == set(out)
    for k, c in cov.items():
        assert out[k] + c.protected_km2 == pytest.approx(c.range_km2, rel=1e-9)
        assert 0 <= c.protected_km2 <= c.range_km2 * (1 + 1e-9)
    ov = collections.defaultdict(float)
    for r in overlap.species_zone_overlap(spark, folder).collect():
        ov[r.id_no] += r.total_area
    for k, c in cov.items():
        assert c.protected_km2 <= ov[k] * (1 + 1e-9) + 1e-9


def test_quadkey_tiles_known_tile(spark):
    df = spark.createDataFrame([("0",), ("3",), ("12",), ("", ), ("14",), (None,)], "quadkey string")
    rows = {r.quadkey: r for r in sightings.quadkey_tiles(df).collect()}
    assert set(rows) == {"0", "3", "12"}
    t = rows["0"]
    assert (t.lon_min, t.lon_max) == (-180.0, 0.0)
    assert t.lat_max == pytest.approx(85.0511287798, abs=1e-9) and t.lat_min == pytest.approx(0.0, abs=1e-9)
    assert (rows["3"].lon_min, rows["3"].lat_max) == (0.0, pytest.approx(0.0, abs=1e-9))


def test_sighting_bins_box_and_totals(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = sightings.sighting_bins(spark, folder).collect()
    assert sum(r.n_sightings for r in rows) == len(_sightings(folder))
    for r in rows:
        assert r.xmax - r.xmin == 0.5 and r.ymax - r.ymin == 0.5


def test_code_groups_bound_the_kept_range(spark, data_dir):
    folder = f"{data_dir}/odd"
    groups = reports.range_area_by_codes(spark, folder).collect()
    kept = collections.defaultdict(list)
    for r in groups:
        if r.kept:
            kept[r.id_no].append(r.range_km2)
    ridx = overlap.range_index(spark, folder).groupBy("id_no").agg((F.sum("area") / 1e6).alias("a")).collect()
    for r in ridx:
        assert max(kept[r.id_no]) * (1 - 1e-9) <= r.a <= sum(kept[r.id_no]) * (1 + 1e-9)


def test_results_of_two_folders_stay_apart(spark, data_dir):
    first = overlap.species_zone_overlap(spark, f"{data_dir}/sf0.001")
    rows = sorted(first.collect())
    overlap.species_zone_overlap(spark, f"{data_dir}/sf0.01")
    assert sorted(first.collect()) == rows


def test_zone_index_is_built_once_and_checked(spark, data_dir, tmp_path, monkeypatch):
    folder = str(tmp_path)
    ranges, parcels = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("species_ranges", "protected_areas"))
    ranges.write.parquet(f"{folder}/species_ranges.parquet")
    parcels.write.parquet(f"{folder}/protected_areas.parquet")
    with pytest.raises(LookupError):
        overlap.load_zone_index(spark, folder)
    want = overlap.overlap_from_stored_zone_index(spark, folder).count()
    with monkeypatch.context() as patched:
        patched.setattr(overlap, "zone_index", None)  # a second call must not index parcels
        assert overlap.overlap_from_stored_zone_index(spark, folder).count() == want > 0
    with pytest.raises(ValueError):
        overlap.load_zone_index(spark, folder, size=0.5)
    parcels.limit(0).write.mode("overwrite").parquet(f"{folder}/protected_areas.parquet")
    with pytest.raises(ValueError):
        overlap.load_zone_index(spark, folder)
    assert overlap.species_overlap_all_staged(spark, folder).count() == 0
    assert overlap.overlap_from_stored_zone_index(spark, folder).count() == 0


def test_staged_run_resumes_and_then_starts_anew(spark, data_dir, monkeypatch):
    folder = f"{data_dir}/sf0.001"
    want = {(r.id_no, r.wdpa_id): r.total_area for r in overlap.species_zone_overlap(spark, folder).collect()}
    ids = sorted({i for i, _ in want})[:5]
    overlap.species_overlap_staged(spark, folder, ids, stop_after="range_index")
    with monkeypatch.context() as patched:
        patched.setattr(overlap, "range_index", None)  # stored stages must not be computed again
        got = {(r.id_no, r.wdpa_id): r.total_area for r in overlap.species_overlap_staged(spark, folder, ids).collect()}
        with pytest.raises(TypeError):  # a finished run is not returned again
            overlap.species_overlap_staged(spark, folder, ids)
    assert got == pytest.approx({k: v for k, v in want.items() if k[0] in ids})


def test_species_per_site_are_exact_for_small_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pairs = sightings.zone_sighting_counts(spark, folder).select("wdpa_id", "id_no").collect()
    got = {r.wdpa_id: r.n_species_est for r in sightings.approx_zone_species_richness(spark, folder).collect()}
    assert got == dict(collections.Counter(r.wdpa_id for r in pairs))
