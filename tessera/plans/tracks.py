"""Tracks against protected areas: which devices' tracks cross a parcel boundary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session
from ..functions import points as pts
from ..functions import shapes
from ..operators import predicates
from . import predicates as pred_plans
from .sightings import sightings


def track_segments(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive fix pairs of each device (by observed_at, then obs_id) that move, with their boxes."""
    f = sightings(spark, base).filter(F.col("device_id").isNotNull())
    w = Window.partitionBy("device_id").orderBy("observed_at", "obs_id")
    s = f.select("device_id", "obs_id", F.col("lon").alias("bx"), F.col("lat").alias("by"),
                 F.lag("lon").over(w).alias("ax"), F.lag("lat").over(w).alias("ay"))
    s = s.filter(F.col("ax").isNotNull() & ((F.col("ax") != F.col("bx")) | (F.col("ay") != F.col("by"))))
    return s.select("device_id", F.col("obs_id").alias("seg"), "ax", "ay", "bx", "by",
                    F.least("ax", "bx").alias("xmin"), F.least("ay", "by").alias("ymin"),
                    F.greatest("ax", "bx").alias("xmax"), F.greatest("ay", "by").alias("ymax"),
                    F.lit("Segment").alias("kind"), F.lit(None).cast("binary").alias("nogeom"))


SIDE_FIELDS = [T.StructField("inside", T.BooleanType()), T.StructField("outside", T.BooleanType())]


def _side_batches(pass_cols):
    def run(batches):
        for pdf in batches:
            uniq: dict = {}
            owner = [uniq.setdefault(b, len(uniq)) for b in pdf["b_geom"].tolist()]
            polys = [shapes.repaired(shapes.polygon_parts(b)) for b in uniq]
            ins, outs = pts.segment_sides(pdf["ax"].to_numpy(), pdf["ay"].to_numpy(), pdf["bx"].to_numpy(),
                                          pdf["by"].to_numpy(), owner, polys)
            out = pdf[pass_cols].copy()
            out["inside"] = ins
            out["outside"] = outs
            yield out
    return run


def tracks_crossing_zones(spark: SparkSession, base: str) -> DataFrame:
    """Devices whose track runs partly inside and partly outside a parcel.

    Segments are paired with parcels whose boxes they meet; a segment not paired with a parcel lies wholly
    outside it, so a device with fewer paired segments than segments is outside somewhere.
    """
    session.ship_package(spark)
    segs = session.materialize(track_segments(spark, base))
    zones = pred_plans.parcel_boxes(spark, base, pred_plans.POLYGONAL)
    cands = predicates.box_candidates(segs, ["device_id", "seg"], zones, ["wdpa_pid", "wdpa_id"])
    pass_cols = ["device_id", "seg", "wdpa_pid", "wdpa_id"]
    src = cands.select(*pass_cols, "ax", "ay", "bx", "by", "b_geom")
    schema = T.StructType([src.schema[c] for c in pass_cols] + SIDE_FIELDS)
    sides = src.mapInPandas(_side_batches(pass_cols), schema)
    per = sides.groupBy("device_id", "wdpa_pid", "wdpa_id").agg(
        F.max(F.col("inside").cast("int")).alias("any_in"), F.max(F.col("outside").cast("int")).alias("any_out"),
        F.count("*").alias("n_paired"))
    nseg = segs.groupBy("device_id").agg(F.count("*").alias("n_segs"))
    j = per.join(nseg, "device_id")
    return (j.filter((F.col("any_in") == 1) & ((F.col("any_out") == 1) | (F.col("n_paired") < F.col("n_segs"))))
            .select("device_id", "wdpa_pid", "wdpa_id"))
