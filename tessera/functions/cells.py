"""Cutting polygons into square grid cells.

Each ring is clipped against a row strip and then against each cell of the row with Sutherland-Hodgman
half-plane clipping. Clipping keeps every ring's winding number inside the cell and leaves only zero-width
runs along the cell border, so the even-odd region of the clipped rings is exactly the shape's piece in the
cell. The overlay kernel then turns those rings into a valid fragment, drops the border runs and gives the
piece's area; a piece whose area is the whole cell's marks the cell as covered.
"""

from __future__ import annotations

import math

import numpy as np

from . import overlay

COVER_TOL = 1e-12


def cell_id(cx, cy, size: float):
    """Cell number for column ``cx`` and row ``cy`` counted from -180 and -90."""
    return cy * int(round(360.0 / size)) + cx


def cell_origin(cell: int, size: float):
    ncol = int(round(360.0 / size))
    cy, cx = divmod(int(cell), ncol)
    return cx * size - 180.0, cy * size - 90.0


def point_cell(lon, lat, size: float):
    """Cell of points; longitude 180 and latitude 90 fall in the last column and row."""
    ncol = int(round(360.0 / size))
    nrow = int(round(180.0 / size))
    cx = np.minimum(np.floor(np.asarray(lon) / size).astype(np.int64) + ncol // 2, ncol - 1)
    cy = np.minimum(np.floor(np.asarray(lat) / size).astype(np.int64) + nrow // 2, nrow - 1)
    return cy * ncol + cx


def clip_half(xy: np.ndarray, axis: int, bound: float, keep_above: bool) -> np.ndarray:
    """Sutherland-Hodgman clip of one ring against ``coord >= bound`` (or ``<=``)."""
    n = len(xy)
    if n == 0:
        return xy
    v = xy[:, axis]
    inside = v >= bound if keep_above else v <= bound
    if inside.all():
        return xy
    if not inside.any():
        return xy[:0]
    nxt = np.concatenate((xy[1:], xy[:1]))
    inside_n = np.concatenate((inside[1:], inside[:1]))
    cross = inside != inside_n
    dv = nxt[:, axis] - v
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(cross, (bound - v) / np.where(dv == 0, 1.0, dv), 0.0)
    ip = xy + t[:, None] * (nxt - xy)
    ip[:, axis] = bound
    slots = np.empty((n, 2, 2))
    slots[:, 0] = xy
    slots[:, 1] = ip
    mask = np.empty((n, 2), dtype=bool)
    mask[:, 0] = inside
    mask[:, 1] = cross
    return slots[mask]


def clip_box(xy, x0, y0, x1, y1):
    r = clip_half(xy, 0, x0, True)
    r = clip_half(r, 0, x1, False)
    r = clip_half(r, 1, y0, True)
    return clip_half(r, 1, y1, False)


def _span(lo: float, hi: float, size: float, ncells: int):
    a = int(math.floor(lo / size)) + ncells // 2
    b = int(math.ceil(hi / size)) - 1 + ncells // 2
    a = max(a, 0)
    b = min(b, ncells - 1)
    return a, max(a, b)


def _clip_rings(rings, boxes, axis, lo, hi):
    """Clip rings to ``lo <= coord <= hi`` on one axis; rings wholly outside are dropped."""
    out, out_boxes = [], []
    for r, b in zip(rings, boxes):
        rmin, rmax = b[axis], b[axis + 2]
        if rmax <= lo or rmin >= hi:
            continue
        if rmin >= lo and rmax <= hi:
            out.append(r)
            out_boxes.append(b)
            continue
        c = r
        if rmin < lo:
            c = clip_half(c, axis, lo, True)
        if rmax > hi and len(c):
            c = clip_half(c, axis, hi, False)
        if len(c) >= 3:
            out.append(c)
            mn = c.min(axis=0)
            mx = c.max(axis=0)
            out_boxes.append((mn[0], mn[1], mx[0], mx[1]))
    return out, out_boxes


def part_cell_rings(rings, size: float):
    """Clip one polygon part's rings into cells: yields ``(cx, cy, clipped_rings)``."""
    ncol = int(round(360.0 / size))
    nrow = int(round(180.0 / size))
    rings = [np.asarray(r, dtype=np.float64)[:, :2] for r in rings if len(r) >= 3]
    if not rings:
        return
    allxy = np.concatenate(rings)
    xmin, ymin = allxy.min(axis=0)
    xmax, ymax = allxy.max(axis=0)
    ca, cb = _span(xmin, xmax, size, ncol)
    ra, rb = _span(ymin, ymax, size, nrow)
    boxes = []
    for r in rings:
        mn = r.min(axis=0)
        mx = r.max(axis=0)
        boxes.append((mn[0], mn[1], mx[0], mx[1]))
    for cy in range(ra, rb + 1):
        y0 = cy * size - 90.0
        strip, sboxes = _clip_rings(rings, boxes, 1, y0, y0 + size)
        if not strip:
            continue
        sa, sb = _span(min(b[0] for b in sboxes), max(b[2] for b in sboxes), size, ncol)
        for cx in range(max(sa, ca), min(sb, cb) + 1):
            x0 = cx * size - 180.0
            pieces, _ = _clip_rings(strip, sboxes, 0, x0, x0 + size)
            if pieces:
                yield cx, cy, pieces


def cut_shapes(shapes, size: float = 1.0, want_geometry: bool = True):
    """Cut many shapes into cells at once.

    ``shapes``: list where each item is a list of polygon parts (each a list of rings, as stored).
    Each part encloses by the even-odd rule; a shape is the union of its parts.
    Returns a list of ``(shape_index, cell, covered, polys, area_deg2)`` for pieces of positive area;
    ``polys`` is the valid fragment (in lon/lat) or ``None`` for a covered cell.
    """
    problems = []
    keys = []
    for si, parts in enumerate(shapes):
        for rings in parts:
            for cx, cy, pieces in part_cell_rings(rings, size):
                problems.append(pieces)
                keys.append((si, cell_id(cx, cy, size)))
    if not problems:
        return []
    polys, areas = overlay.repair_batch(problems, want_geometry=True)
    cell_area = size * size
    groups: dict = {}
    for k, key in enumerate(keys):
        if areas[k] > 0:
            groups.setdefault(key, []).append(k)
    out = []
    multi_keys, multi_polys = [], []
    for key, ks in groups.items():
        if len(ks) == 1:
            k = ks[0]
            out.append((key, polys[k], float(areas[k])))
        else:
            multi_keys.append(key)
            multi_polys.append([p for k in ks for p in polys[k]])
    if multi_keys:
        upolys, uareas = overlay.union_batch(multi_polys, want_geometry=True)
        for key, p, a in zip(multi_keys, upolys, uareas):
            if a > 0:
                out.append((key, p, float(a)))
    res = []
    for (si, cell), p, a in out:
        covered = abs(a - cell_area) <= COVER_TOL * cell_area * 10
        res.append((si, cell, covered, None if covered else p, cell_area if covered else a))
    res.sort(key=lambda t: (t[0], t[1]))
    return res
