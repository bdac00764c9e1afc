"""Point location and point-to-polygon distance, batched over many (point, polygon) pairs."""

from __future__ import annotations

import numpy as np

from .overlay import _chunks, _range_pairs

OUTSIDE, INTERIOR, BOUNDARY = 0, 1, 2


def _edges(poly_lists):
    """Flat edge arrays of many polygon lists, with per-list edge offsets."""
    xs1, ys1, xs2, ys2, counts = [], [], [], [], []
    for polys in poly_lists:
        n = 0
        for poly in polys:
            for r in poly:
                r = np.asarray(r, dtype=np.float64)[:, :2]
                if len(r) < 2:
                    continue
                nxt = np.concatenate((r[1:], r[:1]))
                xs1.append(r[:, 0])
                ys1.append(r[:, 1])
                xs2.append(nxt[:, 0])
                ys2.append(nxt[:, 1])
                n += len(r)
        counts.append(n)
    off = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    if xs1:
        return np.concatenate(xs1), np.concatenate(ys1), np.concatenate(xs2), np.concatenate(ys2), off
    z = np.zeros(0)
    return z, z, z, z, off


def locate(px, py, owner, poly_lists) -> np.ndarray:
    """Where each point lies relative to its polygons: OUTSIDE, INTERIOR or BOUNDARY.

    ``owner[k]`` indexes ``poly_lists`` (valid polygons) for point ``k``.
    """
    px = np.asarray(px, dtype=np.float64)
    py = np.asarray(py, dtype=np.float64)
    owner = np.asarray(owner, dtype=np.int64)
    n = len(px)
    out = np.zeros(n, dtype=np.int64)
    if n == 0:
        return out
    x1, y1, x2, y2, off = _edges(poly_lists)
    for c0, c1 in _chunks(off[owner + 1] - off[owner]):
        k, e = _range_pairs(off[owner[c0:c1]], off[owner[c0:c1] + 1])
        out[c0:c1] = _side(px[c0:c1], py[c0:c1], k, x1[e], y1[e], x2[e], y2[e])
    return out


def _side(px, py, k, ax, ay, bx, by) -> np.ndarray:
    """Where each point lies, from the pairs of a point ``k`` and an edge."""
    n = len(px)
    out = np.zeros(n, dtype=np.int64)
    qx, qy = px[k], py[k]
    cross = (bx - ax) * (qy - ay) - (by - ay) * (qx - ax)
    on = ((cross == 0) & (np.minimum(ax, bx) <= qx) & (qx <= np.maximum(ax, bx))
          & (np.minimum(ay, by) <= qy) & (qy <= np.maximum(ay, by)))
    straddle = (ay <= qy) != (by <= qy)
    with np.errstate(divide="ignore", invalid="ignore"):
        xi = ax + (qy - ay) * (bx - ax) / (by - ay)
    hits = straddle & (xi > qx)
    parity = np.bincount(k, weights=hits.astype(np.float64), minlength=n).astype(np.int64) % 2
    onb = np.bincount(k, weights=on.astype(np.float64), minlength=n) > 0
    out[parity == 1] = INTERIOR
    out[onb] = BOUNDARY
    return out


def distance(px, py, owner, poly_lists) -> np.ndarray:
    """Planar distance from each point to its polygons (0 inside or on the boundary)."""
    px = np.asarray(px, dtype=np.float64)
    py = np.asarray(py, dtype=np.float64)
    owner = np.asarray(owner, dtype=np.int64)
    n = len(px)
    loc = locate(px, py, owner, poly_lists)
    out = np.full(n, np.inf)
    out[loc != OUTSIDE] = 0.0
    x1, y1, x2, y2, off = _edges(poly_lists)
    todo = np.nonzero(loc == OUTSIDE)[0]
    if len(todo) == 0:
        return out
    for c0, c1 in _chunks(off[owner[todo] + 1] - off[owner[todo]]):
        part = todo[c0:c1]
        k, e = _range_pairs(off[owner[part]], off[owner[part] + 1])
        best = np.full(len(part), np.inf)
        np.minimum.at(best, k, segment_distance(px[part][k], py[part][k], x1[e], y1[e], x2[e], y2[e]))
        out[part] = best
    return out


def sample(rng: np.random.Generator, polys, n: int):
    """``n`` points drawn uniformly from valid polygons with a positive area.

    The edges cut each stretch between two vertex heights into trapezoids. A trapezoid is chosen by its area
    and the point within it directly, so thin shapes take no longer than others.
    """
    x1, y1, x2, y2, _ = _edges([polys])
    up = y1 < y2
    rising = y1 != y2
    lo_x, lo_y = np.where(up, x1, x2)[rising], np.where(up, y1, y2)[rising]
    hi_x, hi_y = np.where(up, x2, x1)[rising], np.where(up, y2, y1)[rising]
    levels = np.unique(np.concatenate([lo_y, hi_y]))
    e, s = _range_pairs(np.searchsorted(levels, lo_y), np.searchsorted(levels, hi_y))
    slope = (hi_x - lo_x) / (hi_y - lo_y)
    low, high = (lo_x[e] + (levels[at] - lo_y[e]) * slope[e] for at in (s, s + 1))
    order = np.lexsort((low + high, s))
    left, right = order[::2], order[1::2]
    bottom, top = np.maximum(low[right] - low[left], 0), np.maximum(high[right] - high[left], 0)
    height = levels[s[left] + 1] - levels[s[left]]
    share = (bottom + top) * height
    t = rng.choice(len(share), n, p=share / share.sum())
    u = 1 - rng.random(n)
    b, c = bottom[t], top[t]
    v = u * (b + c) / (b + np.sqrt(b * b + u * (c * c - b * b)))
    x = low[left][t] + v * (high[left] - low[left])[t] + rng.random(n) * (b + v * (c - b))
    return x, levels[s[left]][t] + v * height[t]


def segment_distance(px, py, ax, ay, bx, by) -> np.ndarray:
    dx, dy = bx - ax, by - ay
    dd = dx * dx + dy * dy
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(dd > 0, ((px - ax) * dx + (py - ay) * dy) / dd, 0.0)
    t = np.clip(t, 0.0, 1.0)
    cx = ax + t * dx
    cy = ay + t * dy
    return np.hypot(px - cx, py - cy)


def point_wkb_batch(x, y, z=None) -> list:
    """Little-endian WKB points for arrays of ordinates; Point Z where ``z`` is given and not NaN."""
    x = np.asarray(x, dtype="<f8")
    y = np.asarray(y, dtype="<f8")
    n = len(x)
    flat = np.zeros(n, dtype=[("bo", "u1"), ("t", "<u4"), ("x", "<f8"), ("y", "<f8")])
    flat["bo"] = 1
    flat["t"] = 1
    flat["x"] = x
    flat["y"] = y
    raw = flat.tobytes()
    out = [raw[i * 21:(i + 1) * 21] for i in range(n)]
    if z is not None:
        z = np.asarray(z, dtype=np.float64)
        has = ~np.isnan(z)
        if has.any():
            idx = np.nonzero(has)[0]
            zf = np.zeros(len(idx), dtype=[("bo", "u1"), ("t", "<u4"), ("x", "<f8"), ("y", "<f8"), ("z", "<f8")])
            zf["bo"] = 1
            zf["t"] = 1001
            zf["x"] = x[idx]
            zf["y"] = y[idx]
            zf["z"] = z[idx]
            zr = zf.tobytes()
            for j, i in enumerate(idx):
                out[i] = zr[j * 29:(j + 1) * 29]
    return out


def segment_sides(ax, ay, bx, by, owner, poly_lists):
    """For segments against polygons: does some stretch of the segment run through the interior, and
    does some stretch run outside the closed polygon? Returns two boolean arrays."""
    ax, ay, bx, by = (np.asarray(v, dtype=np.float64) for v in (ax, ay, bx, by))
    owner = np.asarray(owner, dtype=np.int64)
    n = len(ax)
    x1, y1, x2, y2, off = _edges(poly_lists)
    k, e = _range_pairs(off[owner], off[owner + 1])
    ts = [np.zeros(n), np.ones(n)]
    ks = [np.arange(n), np.arange(n)]
    if len(k):
        px, py = ax[k], ay[k]
        rx, ry = bx[k] - px, by[k] - py
        qx, qy = x1[e], y1[e]
        sx, sy = x2[e] - qx, y2[e] - qy
        den = rx * sy - ry * sx
        wx, wy = qx - px, qy - py
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (wx * sy - wy * sx) / den
            u = (wx * ry - wy * rx) / den
        hit = (den != 0) & (t > 0) & (t < 1) & (u >= 0) & (u <= 1)
        ts.append(t[hit])
        ks.append(k[hit])
        rr = rx * rx + ry * ry
        for ex, ey in ((qx, qy), (x2[e], y2[e])):
            cr = rx * (ey - py) - ry * (ex - px)
            with np.errstate(divide="ignore", invalid="ignore"):
                tt = ((ex - px) * rx + (ey - py) * ry) / rr
            on = (cr == 0) & (tt > 0) & (tt < 1)
            ts.append(tt[on])
            ks.append(k[on])
    t = np.concatenate(ts)
    kk = np.concatenate(ks)
    o = np.lexsort((t, kk))
    t, kk = t[o], kk[o]
    same = kk[1:] == kk[:-1]
    gap = same & (t[1:] > t[:-1])
    i = np.nonzero(gap)[0]
    mid = 0.5 * (t[i] + t[i + 1])
    seg = kk[i]
    mx = ax[seg] + mid * (bx[seg] - ax[seg])
    my = ay[seg] + mid * (by[seg] - ay[seg])
    loc = locate(mx, my, owner[seg], poly_lists)
    inside = np.zeros(n, dtype=bool)
    outside = np.zeros(n, dtype=bool)
    np.logical_or.at(inside, seg[loc == INTERIOR], True)
    np.logical_or.at(outside, seg[loc == OUTSIDE], True)
    return inside, outside
