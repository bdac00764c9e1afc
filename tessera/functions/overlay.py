"""Batched polygon overlay on NumPy arrays.

One call solves many independent problems at once (``pid`` tags every ring), which keeps Python overhead per
Arrow batch rather than per row. The method is an edge arrangement:

1. every ring contributes its edges, tagged with a problem, an operand group and a direction;
2. edges are split wherever they cross or touch, with all vertices snapped to a fixed power-of-two grid so
   that coincident pieces become identical;
3. coincident pieces are merged, summing per-group weights (signed for the winding rule, unsigned for the
   even-odd rule);
4. for every piece a vertical ray from its midpoint gives the group states just below and just above it
   (vertical pieces are probed just left and right);
5. a piece is on the result's boundary when a predicate over the group states differs on its two sides;
   it is oriented with the result on its left.

The area of the result follows directly from the oriented boundary pieces. Rings are traced only when a
geometry is asked for: at a vertex the tightest left turn is taken, so touching rings stay separate, and
holes are attached to the smallest shell holding them.
"""

from __future__ import annotations

import numpy as np

# Rings are handed over flat: xy (N, 2), ring offsets (R + 1), and per ring a problem id and group id.


class RingSet:
    """A flat batch of rings: coordinates, offsets, and per-ring problem and group ids."""

    __slots__ = ("xy", "off", "pid", "grp")

    def __init__(self, xy, off, pid, grp):
        self.xy = np.asarray(xy, dtype=np.float64).reshape(-1, 2)
        self.off = np.asarray(off, dtype=np.int64)
        self.pid = np.asarray(pid, dtype=np.int64)
        self.grp = np.asarray(grp, dtype=np.int64)

    @staticmethod
    def build(items):
        """``items``: iterable of ``(pid, grp, ring)`` with ``ring`` an ``(n, >=2)`` array."""
        rings, pids, grps = [], [], []
        for pid, grp, ring in items:
            if len(ring) >= 2:
                rings.append(np.asarray(ring, dtype=np.float64)[:, :2])
                pids.append(pid)
                grps.append(grp)
        if not rings:
            return RingSet(np.zeros((0, 2)), np.zeros(1, np.int64), [], [])
        lens = np.fromiter((len(r) for r in rings), dtype=np.int64, count=len(rings))
        off = np.concatenate([[0], np.cumsum(lens)])
        return RingSet(np.concatenate(rings), off, pids, grps)


# A vertex closer than this many grid steps to an edge is taken to lie on it (the edge is split there).
SNAP_TOL = 64.0
# One fixed grid per coordinate system, so that a result never depends on the rows that share a batch.
DEGREE_GRID = 2.0 ** -34
METRE_GRID = 2.0 ** -15
# Other grids tried, as multiples of the first, when a problem's arrangement comes out inconsistent. The
# coarsest moves an edge by half a metre at most.
GRID_FACTORS = (1.0, 2.0 ** -2, 2.0 ** 2, 2.0 ** 5, 2.0 ** 8)


def unsolved(xy: np.ndarray) -> ArithmeticError:
    """The error for shapes that no grid brings into order, naming where the first of them lies."""
    return ArithmeticError(f"no consistent overlay for the shapes at {tuple(xy[0].tolist())}; repair them first")


def _range_pairs(starts: np.ndarray, ends: np.ndarray):
    """For each i, all items ``starts[i] <= k < ends[i]``; returns (i, k) arrays."""
    cnt = np.maximum(ends - starts, 0)
    tot = int(cnt.sum())
    if tot == 0:
        e = np.zeros(0, dtype=np.int64)
        return e, e
    i_rep = np.repeat(np.arange(len(cnt), dtype=np.int64), cnt)
    offs = np.cumsum(cnt) - cnt
    k = np.arange(tot, dtype=np.int64) - np.repeat(offs - starts, cnt)
    return i_rep, k


# Largest number of candidate pairs materialised at once; longer lists are processed in slices.
PAIR_CHUNK = 4_000_000


def _chunks(counts: np.ndarray):
    """Slices ``[c0, c1)`` of consecutive items whose counts sum to at most about ``PAIR_CHUNK``."""
    n = len(counts)
    if n == 0:
        return []
    csum = np.cumsum(counts)
    if csum[-1] <= PAIR_CHUNK:
        return [(0, n)]
    out, c0, base = [], 0, 0
    while c0 < n:
        c1 = int(np.searchsorted(csum, base + PAIR_CHUNK, side="right"))
        c1 = max(c1, c0 + 1)
        out.append((c0, c1))
        base = int(csum[c1 - 1])
        c0 = c1
    return out


def _block_keys(pid: np.ndarray, x: np.ndarray, pmin: np.ndarray, stride: float) -> np.ndarray:
    return (x - pmin[pid]) + pid.astype(np.float64) * stride


def _segments(rs: RingSet, q: float):
    """Directed edges of all rings, snapped, with zero-length edges dropped."""
    n = len(rs.xy)
    if n == 0:
        z = np.zeros(0)
        zi = np.zeros(0, dtype=np.int64)
        return z, z, z, z, zi, zi
    xy = np.round(rs.xy / q) * q
    lens = np.diff(rs.off)
    ring_of = np.repeat(np.arange(len(lens)), lens)
    idx = np.arange(n)
    nxt = idx + 1
    nxt[rs.off[1:] - 1] = rs.off[:-1]
    x1, y1 = xy[idx, 0], xy[idx, 1]
    x2, y2 = xy[nxt, 0], xy[nxt, 1]
    keep = (x1 != x2) | (y1 != y2)
    return x1[keep], y1[keep], x2[keep], y2[keep], rs.pid[ring_of[keep]], rs.grp[ring_of[keep]]


def _split(x1, y1, x2, y2, pid, q):
    """Split segments at every crossing or touching point; returns per-piece arrays and the parent index."""
    m = len(x1)
    lo = np.minimum(x1, x2)
    hi = np.maximum(x1, x2)
    ylo = np.minimum(y1, y2)
    yhi = np.maximum(y1, y2)
    if m == 0:
        return x1, y1, x2, y2, np.zeros(0, dtype=np.int64)
    npid = int(pid.max()) + 1
    pmin = np.full(npid, np.inf)
    pmax = np.full(npid, -np.inf)
    np.minimum.at(pmin, pid, lo)
    np.maximum.at(pmax, pid, hi)
    pmin[~np.isfinite(pmin)] = 0.0
    span = float(np.max(np.where(np.isfinite(pmax), pmax - pmin, 0.0))) + 1.0
    stride = 2.0 * span + 1.0
    klo = _block_keys(pid, lo, pmin, stride)
    khi = _block_keys(pid, hi, pmin, stride)
    order = np.argsort(klo, kind="stable")
    ks = klo[order]
    slack = 8.0 * np.spacing(max(float(np.max(np.abs(khi))), 1.0))
    starts = np.arange(m, dtype=np.int64) + 1
    ends = np.searchsorted(ks, khi[order] + slack, side="right")
    ii, jj = [], []
    for c0, c1 in _chunks(np.maximum(ends - starts, 0)):
        a, b = _range_pairs(starts[c0:c1], ends[c0:c1])
        i = order[a + c0]
        j = order[b]
        ok = (pid[i] == pid[j]) & (ylo[i] <= yhi[j] + q) & (ylo[j] <= yhi[i] + q) & (lo[i] <= hi[j] + q) & (lo[j] <= hi[i] + q)
        ii.append(i[ok])
        jj.append(j[ok])
    i = np.concatenate(ii) if ii else np.zeros(0, dtype=np.int64)
    j = np.concatenate(jj) if jj else np.zeros(0, dtype=np.int64)

    pts_seg = [np.arange(m), np.arange(m)]
    pts_x = [x1, x2]
    pts_y = [y1, y2]

    if len(i):
        px, py = x1[i], y1[i]
        rx, ry = x2[i] - px, y2[i] - py
        qx, qy = x1[j], y1[j]
        sx, sy = x2[j] - qx, y2[j] - qy
        rr = rx * rx + ry * ry
        ss = sx * sx + sy * sy
        tol = SNAP_TOL * q

        # endpoints of one segment lying on the other (T-junctions and collinear overlaps)
        def on_seg(ax, ay, bx, by, dx, dy, dd):
            cx, cy = ax - bx, ay - by
            cross = dx * cy - dy * cx
            dot = dx * cx + dy * cy
            return (np.abs(cross) <= tol * np.sqrt(dd)) & (dot > 0) & (dot < dd)

        for (ax, ay, seg_b, bx, by, dx, dy, dd) in (
            (qx, qy, i, px, py, rx, ry, rr),
            (x2[j], y2[j], i, px, py, rx, ry, rr),
            (px, py, j, qx, qy, sx, sy, ss),
            (x2[i], y2[i], j, qx, qy, sx, sy, ss),
        ):
            hit = on_seg(ax, ay, bx, by, dx, dy, dd)
            pts_seg.append(seg_b[hit])
            pts_x.append(ax[hit])
            pts_y.append(ay[hit])

        den = rx * sy - ry * sx
        wx, wy = qx - px, qy - py
        par = np.abs(den) <= 1e-12 * np.sqrt(rr * ss)
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (wx * sy - wy * sx) / den
            u = (wx * ry - wy * rx) / den
        lim_t = tol / np.sqrt(rr)
        lim_u = tol / np.sqrt(ss)
        cr = (~par) & (t > lim_t) & (t < 1 - lim_t) & (u > lim_u) & (u < 1 - lim_u)
        cx = np.round((px + t * rx)[cr] / q) * q
        cy = np.round((py + t * ry)[cr] / q) * q
        pts_seg += [i[cr], j[cr]]
        pts_x += [cx, cx]
        pts_y += [cy, cy]

    seg = np.concatenate(pts_seg)
    px_all = np.concatenate(pts_x)
    py_all = np.concatenate(pts_y)
    dxs = (x2 - x1)[seg]
    dys = (y2 - y1)[seg]
    par = (px_all - x1[seg]) * dxs + (py_all - y1[seg]) * dys
    o = np.lexsort((par, seg))
    seg, px_all, py_all = seg[o], px_all[o], py_all[o]
    dup = np.zeros(len(seg), dtype=bool)
    dup[1:] = (seg[1:] == seg[:-1]) & (px_all[1:] == px_all[:-1]) & (py_all[1:] == py_all[:-1])
    seg, px_all, py_all = seg[~dup], px_all[~dup], py_all[~dup]
    same = seg[1:] == seg[:-1]
    a = np.nonzero(same)[0]
    return px_all[a], py_all[a], px_all[a + 1], py_all[a + 1], seg[a]


class Arrangement:
    """Merged, non-crossing edge pieces of a ring batch with their per-group weights."""

    def __init__(self, rs: RingSet, n_groups: int, q: float = DEGREE_GRID):
        self.q = q
        self.G = n_groups
        x1, y1, x2, y2, pid, grp = _segments(rs, self.q)
        sx1, sy1, sx2, sy2, parent = _split(x1, y1, x2, y2, pid, self.q)
        keep = (sx1 != sx2) | (sy1 != sy2)
        sx1, sy1, sx2, sy2, parent = sx1[keep], sy1[keep], sx2[keep], sy2[keep], parent[keep]
        # canonical orientation: lexicographically smaller endpoint first
        flip = (sx1 > sx2) | ((sx1 == sx2) & (sy1 > sy2))
        cx1 = np.where(flip, sx2, sx1)
        cy1 = np.where(flip, sy2, sy1)
        cx2 = np.where(flip, sx1, sx2)
        cy2 = np.where(flip, sy1, sy2)
        sign = np.where(flip, -1, 1)
        ppid = pid[parent]
        pgrp = grp[parent]
        o = np.lexsort((cy2, cx2, cy1, cx1, ppid))
        cx1, cy1, cx2, cy2, sign, ppid, pgrp = cx1[o], cy1[o], cx2[o], cy2[o], sign[o], ppid[o], pgrp[o]
        new = np.ones(len(cx1), dtype=bool)
        if len(cx1):
            new[1:] = ((cx1[1:] != cx1[:-1]) | (cy1[1:] != cy1[:-1]) | (cx2[1:] != cx2[:-1])
                       | (cy2[1:] != cy2[:-1]) | (ppid[1:] != ppid[:-1]))
        uid = np.cumsum(new) - 1
        nu = int(uid[-1]) + 1 if len(uid) else 0
        W = np.zeros((nu, n_groups), dtype=np.int64)
        C = np.zeros((nu, n_groups), dtype=np.int64)
        np.add.at(W, (uid, pgrp), sign)
        np.add.at(C, (uid, pgrp), 1)
        self.x1, self.y1, self.x2, self.y2 = cx1[new], cy1[new], cx2[new], cy2[new]
        self.pid = ppid[new]
        self.W, self.C = W, C
        self._states()

    def _states(self):
        """Group states on both sides of each piece: (below|left, above|right) for W and C."""
        x1, y1, x2, y2, pid, q = self.x1, self.y1, self.x2, self.y2, self.pid, self.q
        n = len(x1)
        G = self.G
        vert = x1 == x2
        nv = np.nonzero(~vert)[0]
        vv = np.nonzero(vert)[0]
        # queries: non-vertical pieces at their midpoint (excluding themselves); vertical pieces probed at
        # half a grid step to either side.
        qx = np.concatenate([(x1[nv] + x2[nv]) * 0.5, x1[vv] - q * 0.5, x1[vv] + q * 0.5])
        qy = np.concatenate([(y1[nv] + y2[nv]) * 0.5, (y1[vv] + y2[vv]) * 0.5, (y1[vv] + y2[vv]) * 0.5])
        qself = np.concatenate([nv, np.full(2 * len(vv), -1)])
        qpid = np.concatenate([pid[nv], pid[vv], pid[vv]])
        nq = len(qx)
        SW = np.zeros((nq, G), dtype=np.int64)
        SC = np.zeros((nq, G), dtype=np.int64)
        if nq and len(nv):
            npid = int(pid.max()) + 1
            pmin = np.full(npid, np.inf)
            pmax = np.full(npid, -np.inf)
            np.minimum.at(pmin, pid, x1)
            np.maximum.at(pmax, pid, x2)
            pmin[~np.isfinite(pmin)] = 0.0
            span = float(np.max(np.where(np.isfinite(pmax), pmax - pmin, 0.0))) + 2.0 * q + 1.0
            stride = 2.0 * span + 1.0
            kq = _block_keys(qpid, qx, pmin, stride)
            oq = np.argsort(kq, kind="stable")
            kqs = kq[oq]
            slack = 8.0 * np.spacing(max(float(np.max(np.abs(kqs))), 1.0))
            fx1, fx2 = x1[nv], x2[nv]
            k1 = _block_keys(pid[nv], fx1, pmin, stride)
            k2 = _block_keys(pid[nv], fx2, pmin, stride)
            st = np.searchsorted(kqs, k1 - slack, side="left")
            en = np.searchsorted(kqs, k2 + slack, side="right")
            for c0, c1 in _chunks(np.maximum(en - st, 0)):
                fi, qk = _range_pairs(st[c0:c1], en[c0:c1])
                f = nv[fi + c0]
                qi = oq[qk]
                ok = (qpid[qi] == pid[f]) & (x1[f] <= qx[qi]) & (qx[qi] < x2[f]) & (qself[qi] != f)
                f, qi = f[ok], qi[ok]
                yf = y1[f] + (y2[f] - y1[f]) * ((qx[qi] - x1[f]) / (x2[f] - x1[f]))
                below = yf < qy[qi]
                f, qi = f[below], qi[below]
                for g in range(G):
                    SW[:, g] += np.bincount(qi, weights=self.W[f, g], minlength=nq).astype(np.int64)
                    SC[:, g] += np.bincount(qi, weights=self.C[f, g], minlength=nq).astype(np.int64)
        k = len(nv)
        lw = np.zeros((n, G), dtype=np.int64)
        lc = np.zeros((n, G), dtype=np.int64)
        rw = np.zeros((n, G), dtype=np.int64)
        rc = np.zeros((n, G), dtype=np.int64)
        lw[nv], lc[nv] = SW[:k], SC[:k]
        rw[nv], rc[nv] = SW[:k] + self.W[nv], SC[:k] + self.C[nv]
        m = len(vv)
        lw[vv], lc[vv] = SW[k:k + m], SC[k:k + m]
        rw[vv], rc[vv] = SW[k + m:], SC[k + m:]
        # side "a" is below (non-vertical) or left (vertical); side "b" is above or right
        self.aW, self.aC, self.bW, self.bC = lw, lc, rw, rc
        self.vert = vert

    def touching(self, n_problems: int) -> np.ndarray:
        """Per problem: do a piece of group 0 and a piece of group 1 share a point?"""
        out = np.zeros(n_problems, dtype=bool)
        if len(self.x1) == 0 or self.G < 2:
            return out
        both = (self.C[:, 0] > 0) & (self.C[:, 1] > 0)
        np.logical_or.at(out, self.pid[both], True)
        xs, ys, ps, gs = [], [], [], []
        for g in (0, 1):
            m = self.C[:, g] > 0
            for x, y in ((self.x1, self.y1), (self.x2, self.y2)):
                xs.append(x[m])
                ys.append(y[m])
                ps.append(self.pid[m])
                gs.append(np.full(int(m.sum()), g))
        x = np.concatenate(xs)
        y = np.concatenate(ys)
        p = np.concatenate(ps)
        g = np.concatenate(gs)
        o = np.lexsort((g, y, x, p))
        x, y, p, g = x[o], y[o], p[o], g[o]
        same = (x[1:] == x[:-1]) & (y[1:] == y[:-1]) & (p[1:] == p[:-1]) & (g[1:] != g[:-1])
        np.logical_or.at(out, p[1:][same], True)
        return out

    def boundary(self, predicate):
        """Directed boundary pieces of the region ``predicate(W, C)``, region on the left.

        ``predicate`` takes per-group winding sums ``W`` and crossing counts ``C`` (both ``(n, G)``) and returns
        a boolean array.
        """
        fa = predicate(self.aW, self.aC)
        fb = predicate(self.bW, self.bC)
        bnd = fa != fb
        # non-vertical: canonical direction is +x, region on the left means region above (side b)
        # vertical: canonical direction is +y, region on the left means region left (side a)
        forward = np.where(self.vert, fa, fb)[bnd]
        x1, y1, x2, y2 = self.x1[bnd], self.y1[bnd], self.x2[bnd], self.y2[bnd]
        bx1 = np.where(forward, x1, x2)
        by1 = np.where(forward, y1, y2)
        bx2 = np.where(forward, x2, x1)
        by2 = np.where(forward, y2, y1)
        return Boundary(bx1, by1, bx2, by2, self.pid[bnd])


class Boundary:
    """Directed boundary edges of overlay results, region on the left."""

    def __init__(self, x1, y1, x2, y2, pid):
        self.x1, self.y1, self.x2, self.y2, self.pid = x1, y1, x2, y2, pid

    def balanced(self, n_problems: int) -> np.ndarray:
        """Per problem: does every vertex have as many boundary edges leaving as arriving?"""
        ok = np.ones(n_problems, dtype=bool)
        n = len(self.x1)
        if n == 0:
            return ok
        p = np.concatenate([self.pid, self.pid])
        x = np.concatenate([self.x1, self.x2])
        y = np.concatenate([self.y1, self.y2])
        d = np.concatenate([np.ones(n, dtype=np.int64), -np.ones(n, dtype=np.int64)])
        o = np.lexsort((y, x, p))
        p, x, y, d = p[o], x[o], y[o], d[o]
        new = np.ones(len(o), dtype=bool)
        new[1:] = (p[1:] != p[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])
        gid = np.cumsum(new) - 1
        tot = np.bincount(gid, weights=d)
        bad_groups = np.nonzero(tot != 0)[0]
        if len(bad_groups):
            first = np.nonzero(new)[0]
            ok[p[first[bad_groups]]] = False
        return ok

    def areas(self, n_problems: int) -> np.ndarray:
        contrib = (self.x1 - self.x2) * (self.y1 + self.y2) * 0.5
        return np.bincount(self.pid, weights=contrib, minlength=n_problems)

    def polygons(self, n_problems: int):
        """Trace rings and assemble polygons: a list per problem of polygons ``[shell, hole, ...]``."""
        out = [[] for _ in range(n_problems)]
        n = len(self.x1)
        if n == 0:
            return out
        P1 = np.stack([self.x1, self.y1], axis=1)
        P2 = np.stack([self.x2, self.y2], axis=1)
        allp = np.concatenate([P1, P2])
        allpid = np.concatenate([self.pid, self.pid])
        o = np.lexsort((allp[:, 1], allp[:, 0], allpid))
        sp, sx, sy = allpid[o], allp[o, 0], allp[o, 1]
        new = np.ones(len(o), dtype=bool)
        new[1:] = (sp[1:] != sp[:-1]) | (sx[1:] != sx[:-1]) | (sy[1:] != sy[:-1])
        inv = np.empty(len(o), dtype=np.int64)
        inv[o] = np.cumsum(new) - 1
        v_from = inv[:n]
        v_to = inv[n:]
        ang_out = np.arctan2(self.y2 - self.y1, self.x2 - self.x1)
        ang_rev = np.arctan2(self.y1 - self.y2, self.x1 - self.x2)
        # outgoing edges sorted by (vertex, angle); for each incoming edge find the outgoing edge at its end
        # vertex with the largest angle strictly below the reverse direction (wrapping round).
        o = np.lexsort((ang_out, v_from))
        vo = v_from[o]
        ao = ang_out[o]
        block_start = np.searchsorted(vo, v_to, side="left")
        block_end = np.searchsorted(vo, v_to, side="right")
        nxt = np.empty(n, dtype=np.int64)
        deg = block_end - block_start
        one = deg == 1
        nxt[one] = o[block_start[one]]
        multi = np.nonzero(~one)[0]
        for e in multi:
            s, t = block_start[e], block_end[e]
            if t <= s:
                nxt[e] = -1
                continue
            angs = ao[s:t]
            k = int(np.searchsorted(angs, ang_rev[e], side="left")) - 1
            if k < 0:
                k = t - s - 1
            cand = o[s + k]
            nxt[e] = cand
        rings_by_pid = [[] for _ in range(n_problems)]
        for lab, order in _cycles(nxt):
            xy = np.stack([self.x1[order], self.y1[order]], axis=1)
            xy = _drop_collinear(xy)
            if len(xy) >= 3:
                rings_by_pid[int(self.pid[lab])].append(xy)
        for p, rings in enumerate(rings_by_pid):
            if rings:
                out[p] = assemble(rings)
        return out


def _cycles(nxt: np.ndarray):
    """Split a successor permutation into its cycles, each in traversal order from its least member.

    Cycle labels come from min-propagation with pointer doubling and positions from list ranking on each
    cycle cut open before its label, so the work is a few vectorised passes rather than a walk per edge.
    Members whose chain reaches a missing successor (-1) are dropped. Returns ``(label, members)`` pairs.
    """
    n = len(nxt)
    if n == 0:
        return []
    idx = np.arange(n)
    ok = nxt >= 0
    p = np.where(ok, nxt, idx)
    rounds = int(np.ceil(np.log2(n + 1))) + 1
    reach = ~ok
    lab = idx.copy()
    step = p.copy()
    for _ in range(rounds):
        reach = reach | reach[step]
        lab = np.minimum(lab, lab[step])
        step = step[step]
    keep = ~reach
    end = p == lab
    succ = np.where(end, idx, p)
    dist = np.where(end, 0, 1).astype(np.int64)
    step = succ.copy()
    for _ in range(rounds):
        dist = dist + dist[step] * (step != idx)
        step = step[step]
    sel = np.nonzero(keep)[0]
    if len(sel) == 0:
        return []
    o = sel[np.lexsort((-dist[sel], lab[sel]))]
    cut = np.nonzero(np.diff(lab[o]))[0] + 1
    return [(int(c[0]), c) for c in np.split(o, cut) if len(c) >= 3]


def roll1(a: np.ndarray) -> np.ndarray:
    """``a`` shifted by one so that row i holds row i + 1 (wrapping)."""
    return np.concatenate((a[1:], a[:1]))


def rollback1(a: np.ndarray) -> np.ndarray:
    return np.concatenate((a[-1:], a[:-1]))


def _drop_collinear(xy: np.ndarray) -> np.ndarray:
    """Remove vertices where the ring goes straight on."""
    for _ in range(3):
        if len(xy) < 3:
            return xy
        prv = rollback1(xy)
        nx = roll1(xy)
        cr = (xy[:, 0] - prv[:, 0]) * (nx[:, 1] - xy[:, 1]) - (xy[:, 1] - prv[:, 1]) * (nx[:, 0] - xy[:, 0])
        dot = (xy[:, 0] - prv[:, 0]) * (nx[:, 0] - xy[:, 0]) + (xy[:, 1] - prv[:, 1]) * (nx[:, 1] - xy[:, 1])
        keep = ~((cr == 0) & (dot > 0))
        if keep.all():
            return xy
        xy = xy[keep]
    return xy


def signed_area(xy: np.ndarray) -> float:
    """Shoelace area of an open or closed ring, positive when counter-clockwise."""
    if len(xy) < 3:
        return 0.0
    x = xy[:, 0] - xy[0, 0]
    y = xy[:, 1] - xy[0, 1]
    return float(0.5 * (np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]) + x[-1] * y[0] - x[0] * y[-1]))


def point_in_ring(px: float, py: float, xy: np.ndarray) -> bool:
    x = xy[:, 0]
    y = xy[:, 1]
    xn = roll1(x)
    yn = roll1(y)
    c = ((y <= py) & (yn > py)) | ((yn <= py) & (y > py))
    with np.errstate(divide="ignore", invalid="ignore"):
        xs = x + (py - y) * (xn - x) / (yn - y)
    return bool(np.count_nonzero(c & (xs > px)) % 2)


def assemble(rings):
    """Group traced rings into polygons: counter-clockwise rings are shells, clockwise rings holes."""
    shells, holes = [], []
    for r in rings:
        a = signed_area(r)
        if a > 0:
            shells.append((a, r))
        elif a < 0:
            holes.append(r)
    shells.sort(key=lambda t: t[0])
    polys = [[r] for _, r in shells]
    if holes:
        low, high = (np.array([f(r, axis=0) for _, r in shells]).reshape(-1, 2) for f in (np.min, np.max))
    for h in holes:
        # a point strictly inside the hole's ring region: midpoint of its first edge nudged inwards is fiddly;
        # the midpoint of an edge is enough because traced rings never share edges.
        px = 0.5 * (h[0, 0] + h[1, 0])
        py = 0.5 * (h[0, 1] + h[1, 1])
        for k in np.flatnonzero((low[:, 0] <= px) & (px <= high[:, 0]) & (low[:, 1] <= py) & (py <= high[:, 1])):
            if point_in_ring(px, py, shells[k][1]):
                polys[k].append(h)
                break
    return polys


# ---------------------------------------------------------------------------------------------------------
# Convenience wrappers over whole batches


def evenodd(W, C):
    return (C[:, 0] % 2) == 1


def union_pred(W, C):
    return W[:, 0] > 0


def inter_pred(W, C):
    return (W[:, 0] > 0) & (W[:, 1] > 0)


def diff_pred(W, C):
    return (W[:, 0] > 0) & (W[:, 1] <= 0)


def rdiff_pred(W, C):
    return (W[:, 0] <= 0) & (W[:, 1] > 0)


def xor_pred(W, C):
    return (W[:, 0] > 0) != (W[:, 1] > 0)


def either_pred(W, C):
    return (W[:, 0] > 0) | (W[:, 1] > 0)


def _solve(build_items, n, n_groups, predicate, want_geometry, q=DEGREE_GRID, want_touch=True):
    """Run one overlay over ``n`` problems, retrying inconsistent problems on other grids.

    ``build_items(indices)`` yields ``(local_pid, grp, ring)`` for the chosen problems, numbered from 0.
    Returns (polygons or None, areas, touching or None). A problem that stays inconsistent is an error.
    """
    idx = np.arange(n)
    polys = [[] for _ in range(n)] if want_geometry else None
    areas = np.zeros(n)
    touch = np.zeros(n, dtype=bool) if n_groups == 2 and want_touch else None
    for f in GRID_FACTORS:
        rs = RingSet.build(build_items(idx))
        arr = Arrangement(rs, n_groups, q=q * f)
        b = arr.boundary(predicate)
        k = len(idx)
        ok = b.balanced(k)
        a = b.areas(k)
        sel = np.nonzero(ok)[0]
        areas[idx[sel]] = a[sel]
        if touch is not None:
            touch[idx[sel]] = arr.touching(k)[sel]
        if want_geometry:
            traced = b.polygons(k)
            for j in sel:
                polys[idx[j]] = traced[j]
        idx = idx[~ok]
        if len(idx) == 0:
            return polys, areas, touch
    raise unsolved(RingSet.build(build_items(idx)).xy)


def polys_to_items(pid, grp, polys):
    for poly in polys:
        for ring in poly:
            yield pid, grp, ring


def repair_batch(problems, want_geometry=True):
    """Even-odd region of each problem's rings as valid polygons. ``problems``: list of ring lists."""
    def items(idx):
        for local, p in enumerate(idx):
            for r in problems[p]:
                yield local, 0, r
    polys, areas, _ = _solve(items, len(problems), 1, evenodd, want_geometry)
    return polys, areas


def union_batch(problems, want_geometry=True):
    """Union of each problem's valid polygons (a list of polygons per problem)."""
    def items(idx):
        for local, p in enumerate(idx):
            yield from polys_to_items(local, 0, problems[p])
    polys, areas, _ = _solve(items, len(problems), 1, union_pred, want_geometry)
    return polys, areas


def _seam_edges(pid, line, start, end):
    """What is left of edges on common lines once opposite ones cancel out.

    Returns problem, line, start and end of each stretch, and which problems hold a stretch more than once.
    """
    at = np.concatenate([np.minimum(start, end), np.maximum(start, end)])
    sign = np.where(end > start, 1, -1)
    step = np.concatenate([sign, -sign])
    pid, line = np.tile(pid, 2), np.tile(line, 2)
    o = np.lexsort((at, line, pid))
    pid, line, at = pid[o], line[o], at[o]
    net = np.cumsum(step[o])
    # edges at one place count together, and every line sums up to zero at its end
    left = np.flatnonzero((net[:-1] != 0) & (at[:-1] != at[1:]))
    up, lo, hi = net[left] > 0, at[left], at[left + 1]
    return pid[left], line[left], np.where(up, lo, hi), np.where(up, hi, lo), np.unique(pid[left[np.abs(net[left]) > 1]])


def join_cells(problems, size: float, q: float = DEGREE_GRID):
    """Union of each problem's valid polygons that were cut to different cells of a grid.

    Such polygons meet on grid lines only. So the union's boundary is all their edges but those on grid lines that
    two neighbours share, and no other edges are compared, however large the shape. Problems whose edges do not
    close that way go through :func:`union_batch`.
    """
    items = ((p, 0, ring if (signed_area(ring) > 0) == (k == 0) else ring[::-1])
             for p, polys in enumerate(problems) for poly in polys for k, ring in enumerate(poly))
    x1, y1, x2, y2, pid, _ = _segments(RingSet.build(items), q)
    upright = (x1 == x2) & (x1 / size == np.floor(x1 / size))
    level = (y1 == y2) & (y1 / size == np.floor(y1 / size))
    vp, vx, va, vb, v_twice = _seam_edges(pid[upright], x1[upright], y1[upright], y2[upright])
    hp, hy, ha, hb, h_twice = _seam_edges(pid[level], y1[level], x1[level], x2[level])
    inner = ~(upright | level)
    x1, y1 = np.concatenate([x1[inner], vx, ha]), np.concatenate([y1[inner], va, hy])
    x2, y2 = np.concatenate([x2[inner], vx, hb]), np.concatenate([y2[inner], vb, hy])
    pid = np.concatenate([pid[inner], vp, hp])
    back = (x1 > x2) | ((x1 == x2) & (y1 > y2))
    o = np.lexsort((np.where(back, y1, y2), np.where(back, x1, x2), np.where(back, y2, y1), np.where(back, x2, x1), pid))
    bounds = Boundary(x1[o], y1[o], x2[o], y2[o], pid[o])
    closed = bounds.balanced(len(problems))
    closed[v_twice] = closed[h_twice] = False
    out = bounds.polygons(len(problems))
    rest = np.flatnonzero(~closed)
    if len(rest):
        for p, polys in zip(rest, union_batch([problems[p] for p in rest])[0]):
            out[p] = polys
    return out


def from_first_corner(ring: np.ndarray) -> np.ndarray:
    """The ring from the start that another overlay would give it, so that shapes need not pass through one for it."""
    k = int(np.lexsort((ring[:, 1], ring[:, 0]))[0])
    after, before = tuple(ring[(k + 1) % len(ring)]), tuple(ring[k - 1])
    return np.roll(ring, -k if after < before else 1 - k, axis=0)


def _cut_faces(arr: Arrangement):
    """Which groups cover each face of an arrangement, the face's problem, and the boundaries of all faces."""
    sides = np.concatenate([arr.aW, arr.bW]) > 0
    rows = np.concatenate([np.tile(arr.pid, 2)[:, None].astype(np.int64).view(np.uint8).reshape(-1, 8), np.packbits(sides, axis=1)], axis=1)
    _, first, face = np.unique(np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel(), return_index=True, return_inverse=True)
    a, b = np.split(face.ravel(), 2)
    held = sides[first]
    # an edge between two faces bounds both, in opposite directions
    edge = np.flatnonzero(a != b)
    edge = np.r_[edge, edge]
    owner = np.r_[a[edge[:len(edge) // 2]], b[edge[len(edge) // 2:]]]
    forward = arr.vert[edge] == (np.arange(len(edge)) < len(edge) // 2)
    kept = held[owner].any(axis=1)
    edge, owner, forward = edge[kept], owner[kept], forward[kept]
    ends = [np.where(forward, u[edge], v[edge]) for u, v in ((arr.x1, arr.x2), (arr.y1, arr.y2), (arr.x2, arr.x1), (arr.y2, arr.y1))]
    return held, np.tile(arr.pid, 2)[first], Boundary(*ends, owner)


def faces_batch(problems):
    """Cut the overlapping shapes of each problem into faces that share no ground.

    Each problem is a list of shapes (valid polygon lists). Returns per problem a list of
    ``(numbers of the shapes that cover the face, polygons, area)``.
    """
    out, idx = [[] for _ in problems], np.arange(len(problems))
    for factor in GRID_FACTORS:
        items = ((local, k, ring) for local, p in enumerate(idx) for k, polygons in enumerate(problems[p]) for polygon in polygons for ring in polygon)
        rings = RingSet.build(items)
        held, problem, bounds = _cut_faces(Arrangement(rings, max(len(problems[p]) for p in idx), q=DEGREE_GRID * factor))
        balanced, areas, polygons = bounds.balanced(len(held)), bounds.areas(len(held)), bounds.polygons(len(held))
        failed = np.zeros(len(idx), bool)
        failed[problem[~balanced]] = True
        for f in np.flatnonzero(held.any(axis=1) & ~failed[problem]):
            out[idx[problem[f]]].append((np.flatnonzero(held[f]).tolist(), polygons[f], float(areas[f])))
        idx = idx[failed]
        if not len(idx):
            return out
    raise unsolved(rings.xy)


def _pair_items(pairs):
    def items(idx):
        for local, p in enumerate(idx):
            a, b = pairs[p]
            yield from polys_to_items(local, 0, a)
            yield from polys_to_items(local, 1, b)
    return items


def binary_batch(pairs, predicate, want_geometry=True, q=DEGREE_GRID):
    """Boolean operation over pairs ``(polys_a, polys_b)`` of valid polygon lists."""
    polys, areas, _ = _solve(_pair_items(pairs), len(pairs), 2, predicate, want_geometry, q)
    return polys, areas


def pair_overlap(pairs, q=DEGREE_GRID, want_touch=True):
    """Intersection area and contact for pairs of valid polygon lists: returns (areas, touching);
    touching is None when not asked for."""
    _, areas, touch = _solve(_pair_items(pairs), len(pairs), 2, inter_pred, False, q, want_touch)
    return areas, touch


def polygons_area(polys) -> float:
    return float(sum(signed_area(r) for poly in polys for r in poly))
