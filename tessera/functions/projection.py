"""Mollweide (equal-area) projection on a sphere, vectorised.

The auxiliary angle ``t`` solves ``2t + sin 2t = pi sin(lat)``; ``x = (2 sqrt 2 / pi) R lon cos t`` and
``y = sqrt 2 R sin t`` with lon and lat in radians. The solver is Newton's method kept inside a shrinking
bracket, so it converges everywhere including next to the poles.
"""

from __future__ import annotations

import math

import numpy as np

# Sphere radius in metres used for every equal-area measure.
EARTH_RADIUS_M = 6378137.0

MOLLWEIDE_NAMES = ("EPSG:54009", "ESRI:54009", "MOLLWEIDE")
LONLAT_NAMES = ("EPSG:4326", "WGS84", "LONLAT")


def mollweide_theta(lat_deg: np.ndarray) -> np.ndarray:
    phi = np.radians(np.asarray(lat_deg, dtype=np.float64))
    target = math.pi * np.sin(phi)
    lo = np.full(phi.shape, -math.pi / 2)
    hi = np.full(phi.shape, math.pi / 2)
    t = np.clip(phi, lo, hi)
    for _ in range(60):
        f = 2 * t + np.sin(2 * t) - target
        lo = np.where(f < 0, t, lo)
        hi = np.where(f > 0, t, hi)
        d = 2 + 2 * np.cos(2 * t)
        with np.errstate(divide="ignore", invalid="ignore"):
            step = t - f / d
        bad = ~np.isfinite(step) | (step <= lo) | (step >= hi)
        nt = np.where(bad, 0.5 * (lo + hi), step)
        if np.all(np.abs(nt - t) <= 1e-15):
            t = nt
            break
        t = nt
    t = np.where(np.abs(phi) >= math.pi / 2, np.sign(phi) * math.pi / 2, t)
    return t


def mollweide(lon_deg, lat_deg, radius: float = EARTH_RADIUS_M):
    lon = np.radians(np.asarray(lon_deg, dtype=np.float64))
    t = mollweide_theta(lat_deg)
    x = (2.0 * math.sqrt(2.0) / math.pi) * radius * lon * np.cos(t)
    y = math.sqrt(2.0) * radius * np.sin(t)
    return x, y


def mollweide_xy(xy: np.ndarray) -> np.ndarray:
    x, y = mollweide(xy[:, 0], xy[:, 1])
    return np.stack([x, y], axis=1)


def ring_area(xy: np.ndarray) -> float:
    """Shoelace area of an open or closed ring, positive when counter-clockwise (centred for accuracy)."""
    if len(xy) < 3:
        return 0.0
    x = xy[:, 0] - xy[0, 0]
    y = xy[:, 1] - xy[0, 1]
    return float(0.5 * (np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]) + x[-1] * y[0] - x[0] * y[-1]))


def project_polygon_lists(lists):
    """Project many polygon lists at once (one solver run for all their vertices)."""
    rings = [r for polys in lists for poly in polys for r in poly]
    if not rings:
        return [[] for _ in lists]
    allxy = mollweide_xy(np.concatenate(rings))
    out, k = [], 0
    for polys in lists:
        cur = []
        for poly in polys:
            pr = []
            for r in poly:
                pr.append(allxy[k:k + len(r)])
                k += len(r)
            cur.append(pr)
        out.append(cur)
    return out


def mollweide_areas(lists) -> list:
    """Projected areas (m²) of many valid lon/lat polygon lists, with one solver run."""
    return [float(sum(ring_area(r) for poly in proj for r in poly)) for proj in project_polygon_lists(lists)]


def polygons_mollweide_area(polys) -> float:
    """Planar area, in m², of valid lon/lat polygons after projecting their vertices."""
    (proj,) = project_polygon_lists([polys])
    return float(sum(ring_area(r) for poly in proj for r in poly))


def cell_mollweide_area(cx: int, cy: int, size: float) -> float:
    """Area of one grid cell drawn through its four projected corners, in m²."""
    x0, y0 = cx * size - 180.0, cy * size - 90.0
    sq = np.array([[x0, y0], [x0 + size, y0], [x0 + size, y0 + size], [x0, y0 + size]])
    return ring_area(mollweide_xy(sq))


def inverse_web_mercator(xy: np.ndarray) -> np.ndarray:
    """Lon/lat degrees of spherical Web Mercator metres."""
    return np.degrees(np.stack([xy[:, 0] / EARTH_RADIUS_M, np.arctan(np.sinh(xy[:, 1] / EARTH_RADIUS_M))], axis=1))
