"""Row-wise layer steps: a helper that maps decoded rows in Arrow batches, and the repair of single shapes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .. import session
from ..functions import measures, overlay, shapes, wkb
from .batches import by_size


def map_rows(df: DataFrame, fn, out_fields, pass_cols=()) -> DataFrame:
    """Apply ``fn(row_dict) -> list[dict]`` to every row in Arrow batches (Python kept per batch).

    ``pass_cols`` are copied through; ``fn`` returns zero or more output records per input row.
    """
    session.ship_package(df.sparkSession)
    pass_cols = list(pass_cols)
    schema = T.StructType([df.schema[c] for c in pass_cols] + list(out_fields))
    names = [f.name for f in out_fields]

    def run(batches):
        for pdf in by_size(batches):
            recs = pdf.to_dict("records")
            rows = []
            for rec in recs:
                for o in fn(rec):
                    rows.append([rec[c] for c in pass_cols] + [o.get(n) for n in names])
            yield pd.DataFrame(rows, columns=pass_cols + names)
    return df.mapInPandas(run, schema)


def _status(buf):
    if buf is None:
        return "null", None
    try:
        g = wkb.decode(buf)
    except wkb.WKBError:
        return "undecodable", None
    if g.is_empty:
        return "empty", g
    return "ok", g


def hull_wkb(hull: np.ndarray) -> bytes:
    if len(hull) == 1:
        return wkb.encode_point(float(hull[0, 0]), float(hull[0, 1]))
    if len(hull) == 2:
        return wkb.encode_linestring(hull)
    return wkb.polygon_bytes([hull])


REPAIR_FIELDS = [T.StructField("geom", T.BinaryType()), T.StructField("changed", T.BooleanType()),
                 T.StructField("area_deg2", T.DoubleType())]


def repair_record(buf) -> list:
    status, g = _status(buf)
    if status != "ok" or g.kind not in shapes.POLYGONAL:
        return []
    parts = [[r[:, :2] for r in rs if len(r) >= 3] for code, rs in g.parts if code == 3]
    parts = [p for p in parts if p]
    if not parts:
        return []
    per_part, part_areas = overlay.repair_batch(parts)
    polys = [p for pp in per_part for p in pp]
    if len(parts) > 1:
        u, ua = overlay.union_batch([polys])
        polys = u[0]
        overlapping = float(np.sum(part_areas)) > float(ua[0]) * (1 + 1e-12) + 1e-15
    else:
        overlapping = False
    rings = [r for rs in parts for r in rs]
    unclosed = any(r[0, 0] != r[-1, 0] or r[0, 1] != r[-1, 1] for r in rings)
    repeated = any(bool(np.any(np.all(r[1:] == r[:-1], axis=1))) for r in rings)
    not_simple = not all(measures.polygon_is_simple(rs) for rs in parts)
    oriented = all(overlay.signed_area(rs[0]) > 0 and all(overlay.signed_area(h) < 0 for h in rs[1:]) for rs in parts)
    changed = unclosed or repeated or not_simple or overlapping or not oriented
    return [{"geom": shapes.encode(polys), "changed": bool(changed), "area_deg2": shapes.area(polys)}]


def repair(layer: DataFrame, key_cols, geom_col: str) -> DataFrame:
    """Valid polygons for what the stored rings enclose (even-odd, parts unioned), flagging changed rows."""
    return map_rows(layer.select(*key_cols, geom_col), lambda rec: repair_record(rec[geom_col]),
                    REPAIR_FIELDS, key_cols)
