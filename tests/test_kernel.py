"""Geometry kernel: hand cases with known areas and cell counts, codecs and overlay laws."""

import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions import cells, overlay, points, projection, shapes


def P(*rings):
    return [np.array(r, float) for r in rings]


HAND = {
    "aligned": ([P([(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)])], 4, 4, 4),
    "offset": ([P([(0.5, 0.5), (2.5, 0.5), (2.5, 2.5), (0.5, 2.5), (0.5, 0.5)])], 4, 9, 1),
    "donut": ([P([(0, 0), (3, 0), (3, 3), (0, 3), (0, 0)], [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)])], 8, 8, 8),
    "pinhole": ([P([(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)],
                   [(0.25, 0.25), (0.25, 0.75), (0.75, 0.75), (0.75, 0.25), (0.25, 0.25)])], 0.75, 1, 0),
    "triangle": ([P([(0, 0), (2, 0), (0, 2), (0, 0)])], 2, 3, 1),
    "notch": ([P([(0, 0), (3, 0), (3, 2), (2, 2), (2, 0.5), (1, 0.5), (1, 2), (0, 2), (0, 0)])], 4.5, 5, 4),
    "origin": ([P([(-0.5, -0.5), (0.5, -0.5), (0.5, 0.5), (-0.5, 0.5), (-0.5, -0.5)])], 1, 4, 0),
    "dateline": ([P([(179, 0), (180, 0), (180, 1), (179, 1), (179, 0)]),
                  P([(-180, 0), (-179, 0), (-179, 1), (-180, 1), (-180, 0)])], 2, 2, 2),
    "bowtie": ([P([(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)])], 2, 4, 0),
}

OVERLAP_WITH_OFFSET = {"aligned": 2.25, "donut": 3, "pinhole": 0.1875, "triangle": 0.5, "notch": 1.5, "origin": 0}


@pytest.mark.parametrize("name", sorted(HAND))
def test_cut_hand_cases(name):
    parts, area, ncell, ncov = HAND[name]
    pieces = cells.cut_shapes([parts], 1.0)
    assert sum(p[4] for p in pieces) == pytest.approx(area, abs=1e-12)
    assert len(pieces) == ncell
    assert sum(p[2] for p in pieces) == ncov
    for _, _, covered, polys, a in pieces:
        assert (polys is None) == covered
        if polys is not None:
            assert shapes.area(polys) == pytest.approx(a, abs=1e-12)


@pytest.mark.parametrize("name", sorted(OVERLAP_WITH_OFFSET))
def test_overlap_with_offset(name):
    offset = shapes.repaired(HAND["offset"][0])
    other = shapes.repaired(HAND[name][0])
    areas, touch = overlay.pair_overlap([(other, offset)])
    assert areas[0] == pytest.approx(OVERLAP_WITH_OFFSET[name], abs=1e-12)
    assert touch[0] or areas[0] > 0


def test_corner_contact_touches_without_area():
    a = shapes.repaired(HAND["origin"][0])
    b = shapes.repaired(HAND["offset"][0])
    areas, touch = overlay.pair_overlap([(a, b)])
    assert areas[0] == 0 and touch[0]


def test_disjoint_pair_does_not_touch():
    a = [[np.array([(0, 0), (1, 0), (1, 1), (0, 1)], float)]]
    b = [[np.array([(2, 2), (3, 2), (3, 3), (2, 3)], float)]]
    areas, touch = overlay.pair_overlap([(a, b)])
    assert areas[0] == 0 and not touch[0]


def _wkb_polygon(rings, big=False, z=False):
    e = ">" if big else "<"
    code = 1003 if z else 3
    out = [bytes([0 if big else 1]), struct.pack(e + "I", code), struct.pack(e + "I", len(rings))]
    for r in rings:
        out.append(struct.pack(e + "I", len(r)))
        for v in r:
            vals = list(v) + ([7.0] if z else [])
            out.append(struct.pack(e + "d" * len(vals), *vals))
    return b"".join(out)


def test_empty_polygon_has_no_parts():
    empty = b"\x01" + struct.pack("<I", 3) + struct.pack("<I", 0)
    assert shapes.polygon_parts(empty) is None


def test_encode_decode_round_trip():
    polys = shapes.repaired(HAND["donut"][0])
    again = shapes.valid_polygons(shapes.encode(polys))
    assert shapes.area(again) == pytest.approx(8.0)


def test_mollweide_reference_points():
    x, y = projection.mollweide(np.array([180.0, 0.0, 114.0, -60.0]), np.array([0.0, 90.0, 1.0, -45.0]))
    assert x[0] == pytest.approx(18040095.696, abs=1e-3)
    assert y[1] == pytest.approx(9020047.848, abs=1e-3)
    assert (x[2], y[2]) == pytest.approx((11424320.497, 123642.461), abs=1e-3)
    assert (x[3], y[3]) == pytest.approx((-4846214.902, -5340244.912), abs=1e-3)


@pytest.mark.parametrize("lat,km2", [(0, 12391.205855), (30, 10676.982160), (60, 6101.715100),
                                     (80, 2044.359267), (89, 81.083081)])
def test_cell_corner_areas(lat, km2):
    cy = lat + 90
    assert projection.cell_mollweide_area(180, cy, 1.0) / 1e6 == pytest.approx(km2, abs=1e-5)


rects = st.tuples(st.integers(-16, 16), st.integers(-16, 16), st.integers(1, 24), st.integers(1, 24))


def _rect(t):
    x, y, w, h = t
    x, y, w, h = x / 8, y / 8, w / 8, h / 8
    return [np.array([(x, y), (x + w, y), (x + w, y + h), (x, y + h)], float)]


@settings(max_examples=60, deadline=None)
@given(st.lists(rects, min_size=1, max_size=4), st.lists(rects, min_size=1, max_size=4))
def test_inclusion_exclusion_and_symmetry(a_r, b_r):
    a = overlay.union_batch([[_rect(t) for t in a_r]])[0][0]
    b = overlay.union_batch([[_rect(t) for t in b_r]])[0][0]
    ia = overlay.binary_batch([(a, b)], overlay.inter_pred, want_geometry=False)[1][0]
    ib = overlay.binary_batch([(b, a)], overlay.inter_pred, want_geometry=False)[1][0]
    un = overlay.binary_batch([(a, b)], overlay.either_pred, want_geometry=False)[1][0]
    assert ia == pytest.approx(ib, abs=1e-12)
    assert un + ia == pytest.approx(shapes.area(a) + shapes.area(b), abs=1e-12)
    assert ia <= min(shapes.area(a), shapes.area(b)) + 1e-12


@settings(max_examples=40, deadline=None)
@given(st.lists(rects, min_size=1, max_size=5))
def test_cell_pieces_sum_to_whole_and_union_is_idempotent(rs):
    polys = overlay.union_batch([[_rect(t) for t in rs]])[0][0]
    whole = shapes.area(polys)
    pieces = cells.cut_shapes([[p for p in polys]], 0.5)
    assert sum(p[4] for p in pieces) == pytest.approx(whole, abs=1e-12)
    again = overlay.union_batch([polys])[1][0]
    assert again == pytest.approx(whole, abs=1e-12)


def test_overlay_does_not_depend_on_other_shapes_of_the_batch():
    a, b = [[np.array([(0.1, 0.1), (0.7, 0.2), (0.3, 0.9)])]], [[np.array([(0.2, 0.0), (0.9, 0.6), (0.1, 0.7)])]]
    far = [[np.array([(170.0, 80.0), (171.3, 80.0), (171.0, 81.7)])]]
    alone, _ = overlay.pair_overlap([(a, b)])
    together, _ = overlay.pair_overlap([(a, b), (far, far)])
    assert alone[0] == together[0] > 0


def test_points_are_located_alike_in_slices(monkeypatch):
    rng = np.random.default_rng(3)
    polys = [[[np.array([(0.0, 0), (4, 0), (4, 4), (0, 4)]), np.array([(1.0, 1), (1, 2), (2, 2), (2, 1)])]], [[np.array([(1.0, 0), (5, 1), (2, 3)])]]]
    x, y, owner = rng.uniform(-1, 6, 500), rng.uniform(-1, 5, 500), rng.integers(0, 2, 500)
    whole = points.locate(x, y, owner, polys), points.distance(x, y, owner, polys)
    monkeypatch.setattr(overlay, "PAIR_CHUNK", 20)
    assert np.array_equal(points.locate(x, y, owner, polys), whole[0])
    assert np.array_equal(points.distance(x, y, owner, polys), whole[1])


def test_sampled_points_are_uniform():
    ring, hole = np.array([(0.0, 0), (4, 0), (4, 4), (0, 4)]), np.array([(1.0, 1), (1, 3), (3, 3), (3, 1)])
    sliver = np.array([(10.0, 0), (14.0, 4.0), (14.0, 4.000001)])
    x, y = points.sample(np.random.default_rng(5), [[ring, hole]], 20_000)
    assert (points.locate(x, y, np.zeros(len(x), int), [[[ring, hole]]]) != points.OUTSIDE).all()
    assert np.histogram2d(x, y, bins=4, range=[[0, 4], [0, 4]])[0] / 20_000 == pytest.approx(
        np.array([[1, 1, 1, 1], [1, 0, 0, 1], [1, 0, 0, 1], [1, 1, 1, 1]]) / 12, abs=0.01)
    x, y = points.sample(np.random.default_rng(5), [[sliver]], 1000)
    assert len(x) == 1000 and np.abs(x - 10 - y).max() < 1e-5


def _tooth_row(n):
    """A comb ``n`` degrees wide with a hole under each tooth."""
    top = [xy for k in reversed(range(n)) for xy in ((k + 0.75, 0.9), (k + 0.5, 1.6), (k + 0.25, 0.9))]
    shell = np.array([(0.0, 0.0), (float(n), 0.0), *top])
    holes = [np.array([(k + 0.9, 0.2), (k + 0.9, 0.4), (k + 1.1, 0.4), (k + 1.1, 0.2)]) for k in range(n - 1)]
    return [[shell, *holes]]


def test_cut_shapes_are_joined_along_grid_lines_only(monkeypatch):
    pieces = []
    for _, cell, covered, polys, _ in cells.cut_shapes([_tooth_row(12)], 1.0):
        assert not covered
        pieces.extend(polys)
    (expected,), _ = overlay.union_batch([pieces])

    def general(*_):
        raise AssertionError("edges away from grid lines were compared")

    monkeypatch.setattr(overlay, "_split", general)
    (joined,) = overlay.join_cells([pieces], 1.0)
    assert shapes.encode(joined) == shapes.encode(expected)
    assert len(joined) == 1 and len(joined[0]) == 12


def test_overlapping_pieces_of_one_place_are_still_joined():
    square = np.array([(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)])
    (joined,) = overlay.join_cells([[[square], [square]]], 1.0)
    assert shapes.area(joined) == 1.0
