"""Small helpers between stored WKB and the overlay kernel's polygon lists."""

from __future__ import annotations

import numpy as np

from . import overlay, wkb

POLYGONAL = ("Polygon", "MultiPolygon")


def polygon_parts(buf):
    """Polygon parts of a stored shape as ``[[ring, ...], ...]`` (2D), or ``None`` when it is NULL,
    undecodable, not polygonal or empty."""
    if buf is None:
        return None
    try:
        g = wkb.decode(buf)
    except wkb.WKBError:
        return None
    if g.kind not in POLYGONAL:
        return None
    parts = []
    for code, rings in g.parts:
        rs = [np.asarray(r[:, :2], dtype=np.float64) for r in rings if len(r) >= 3]
        if rs:
            parts.append(rs)
    return parts or None


def valid_polygons(buf):
    """Polygons of a WKB value this library wrote (already valid), as lists of open rings."""
    if buf is None:
        return []
    g = wkb.decode(buf)
    polys = []
    for code, rings in g.parts:
        if code != 3:
            continue
        poly = []
        for r in rings:
            r = np.asarray(r[:, :2], dtype=np.float64)
            if len(r) >= 2 and r[0, 0] == r[-1, 0] and r[0, 1] == r[-1, 1]:
                r = r[:-1]
            if len(r) >= 3:
                poly.append(r)
        if poly:
            polys.append(poly)
    return polys


def repaired(parts):
    """Valid polygons covering what each part's rings enclose by the even-odd rule, parts unioned."""
    polys, _ = overlay.repair_batch(parts)
    merged = [p for ps in polys for p in ps]
    if len(parts) <= 1:
        return merged
    u, _ = overlay.union_batch([merged])
    return u[0]


def repaired_batch(shapes):
    """:func:`repaired` for many shapes at once (``shapes``: list of part lists)."""
    problems, owner = [], []
    for si, parts in enumerate(shapes):
        for rings in parts or []:
            problems.append(rings)
            owner.append(si)
    out = [[] for _ in shapes]
    if not problems:
        return out
    polys, _ = overlay.repair_batch(problems)
    per = [[] for _ in shapes]
    nparts = [0] * len(shapes)
    for k, si in enumerate(owner):
        per[si].extend(polys[k])
        nparts[si] += 1
    multi = [si for si in range(len(shapes)) if nparts[si] > 1]
    for si in range(len(shapes)):
        if nparts[si] <= 1:
            out[si] = per[si]
    if multi:
        u, _ = overlay.union_batch([per[si] for si in multi])
        for si, p in zip(multi, u):
            out[si] = p
    return out


def encode(polys) -> bytes:
    """WKB of valid polygons: Polygon for one, MultiPolygon otherwise (empty MultiPolygon for none)."""
    return wkb.encode_polygons(polys)


def area(polys) -> float:
    return overlay.polygons_area(polys)
