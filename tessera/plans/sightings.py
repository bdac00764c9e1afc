"""Jobs over point sightings, tracking-device tracks and survey tiles."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session
from ..functions import measures, overlay as kernel, projection, wkb
from ..operators import clusters, filters, grid, joins, layers, points
from ..operators.aggregates import grouped_batches
from ..sources import tables
from . import overlap

DEFAULT_BIN = 0.5

# The bin report in SQL over the raw sightings table (bin size 0.5), used to check the Spark job.
SIGHTING_BINS_SQL = """
WITH s AS (
    SELECT DISTINCT ON (obs_id) * FROM sightings
    WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
), b AS (
    SELECT *, LEAST(CAST(floor(lat / 0.5) AS BIGINT) + 180, 359) * 720
              + LEAST(CAST(floor(lon / 0.5) AS BIGINT) + 360, 719) AS bin
    FROM s
)
SELECT bin,
       CAST((bin % 720) * 0.5 - 180.0 AS DOUBLE) AS xmin,
       CAST((bin // 720) * 0.5 - 90.0 AS DOUBLE) AS ymin,
       CAST((bin % 720) * 0.5 - 180.0 + 0.5 AS DOUBLE) AS xmax,
       CAST((bin // 720) * 0.5 - 90.0 + 0.5 AS DOUBLE) AS ymax,
       CAST(COUNT(*) AS BIGINT) AS n_sightings,
       CAST(COUNT(DISTINCT id_no) AS BIGINT) AS n_species,
       CAST(COALESCE(SUM(individuals), 0) AS BIGINT) AS individuals
FROM b GROUP BY bin
"""


def sightings(spark: SparkSession, base: str) -> DataFrame:
    """Sightings with usable coordinates, one row per obs_id."""
    return filters.valid_sightings(tables.read_layer(spark, base, "sightings"))


def sighting_points(spark: SparkSession, base: str) -> DataFrame:
    """Point layer from sighting coordinates; elevation becomes Z where present."""
    s = sightings(spark, base)
    return s.select("obs_id", "id_no", points.point_wkb(F.col("lon"), F.col("lat"), F.col("elev_m")).alias("geom"),
                    F.col("lon").alias("x"), F.col("lat").alias("y"), F.col("elev_m").alias("z"))


def bin_of(x: Column, y: Column, s: float) -> Column:
    """Square bin number; longitude 180 and latitude 90 fall in the last bin."""
    return points.cell_of(x, y, s)


def _check_bin(s: float):
    if float(s) not in grid.VALID_SIZES:
        raise ValueError(f"bin size {s} does not divide 90")


def sighting_bins(spark: SparkSession, base: str, s: float = DEFAULT_BIN) -> DataFrame:
    """Sightings, species and individuals per square bin of ``s`` degrees, with the bin's box."""
    _check_bin(s)
    ncol = int(round(360.0 / s))
    b = sightings(spark, base).withColumn("bin", bin_of(F.col("lon"), F.col("lat"), s))
    agg = b.groupBy("bin").agg(F.count("*").alias("n_sightings"), F.countDistinct("id_no").alias("n_species"),
                               F.coalesce(F.sum("individuals"), F.lit(0)).cast("long").alias("individuals"))
    cx = F.col("bin") % ncol
    cy = F.floor(F.col("bin") / ncol)
    return agg.select("bin", (cx * s - 180.0).alias("xmin"), (cy * s - 90.0).alias("ymin"),
                      (cx * s - 180.0 + s).alias("xmax"), (cy * s - 90.0 + s).alias("ymax"),
                      "n_sightings", "n_species", "individuals")


def approx_observers_per_bin(spark: SparkSession, base: str, s: float = DEFAULT_BIN, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct observers per bin with a HyperLogLog++ sketch (merged across partitions)."""
    _check_bin(s)
    b = sightings(spark, base).filter(F.col("observer_id").isNotNull())
    return (b.withColumn("bin", bin_of(F.col("lon"), F.col("lat"), s)).groupBy("bin")
            .agg(F.approx_count_distinct("observer_id", rsd).cast("long").alias("n_observers_est")))


def quadkey_tiles(df: DataFrame, col: str = "quadkey") -> DataFrame:
    session.ship_package(df.sparkSession)
    return _quadkey_tiles(df, col)


def _quadkey_tiles(df: DataFrame, col: str = "quadkey") -> DataFrame:
    """Decode web-map quadkeys into tile boxes in degrees; invalid keys are dropped."""
    qk = F.col(col)
    valid = qk.isNotNull() & (F.length(qk) > 0) & qk.rlike("^[0-3]+$")
    d = df.filter(valid).withColumn("level", F.length(qk).cast("int"))
    digits = F.transform(F.sequence(F.lit(1), F.col("level")), lambda i: F.substring(qk, i, 1).cast("int"))
    tx = F.aggregate(digits, F.lit(0).cast("long"), lambda acc, v: acc * 2 + (v % 2))
    ty = F.aggregate(digits, F.lit(0).cast("long"), lambda acc, v: acc * 2 + F.floor(v / 2))
    n = F.pow(F.lit(2.0), F.col("level"))

    def lat(row):
        return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (1 - 2 * row / n))))

    d = d.withColumn("_tx", tx).withColumn("_ty", ty)
    return (d.withColumn("lon_min", F.col("_tx") / n * 360.0 - 180.0)
            .withColumn("lon_max", (F.col("_tx") + 1) / n * 360.0 - 180.0)
            .withColumn("lat_max", lat(F.col("_ty")))
            .withColumn("lat_min", lat(F.col("_ty") + 1))
            .drop("_tx", "_ty"))


@F.pandas_udf(T.BinaryType())
def box_wkb(x0: pd.Series, y0: pd.Series, x1: pd.Series, y1: pd.Series) -> pd.Series:
    out = []
    for a, b, c, d in zip(x0.to_numpy(), y0.to_numpy(), x1.to_numpy(), y1.to_numpy()):
        out.append(wkb.polygon_bytes([np.array([[a, b], [c, b], [c, d], [a, d], [a, b]])]))
    return pd.Series(out)


def valid_minutes() -> Column:
    m = F.col("minutes")
    return F.when(m.between(1, 1440), m)


def quadkey_effort_tiles(spark: SparkSession, base: str) -> DataFrame:
    """Survey effort per web-map tile, with the tile as a lon/lat box polygon."""
    session.ship_package(spark)
    t = quadkey_tiles(tables.read_layer(spark, base, "survey_tiles"))
    agg = t.groupBy("quadkey", "level", "lon_min", "lat_min", "lon_max", "lat_max").agg(
        F.count("*").alias("n_surveys"), F.coalesce(F.sum(valid_minutes()), F.lit(0)).cast("long").alias("total_minutes"))
    return agg.withColumn("geom", box_wkb("lon_min", "lat_min", "lon_max", "lat_max"))


def zone_survey_effort(spark: SparkSession, base: str) -> DataFrame:
    """Survey effort per site, from surveys whose tile shares area with one of the site's parcels."""
    surveys = quadkey_tiles(tables.read_layer(spark, base, "survey_tiles"))
    tiles = (surveys.select("quadkey", "lon_min", "lat_min", "lon_max", "lat_max").distinct()
             .withColumn("geom", box_wkb("lon_min", "lat_min", "lon_max", "lat_max")))
    tidx = grid.cell_pieces(tiles, ["quadkey"], "geom")
    pairs = joins.cell_pairs(tidx, overlap.zone_index(spark, base)).filter(F.col("overlap") > 0)
    hit = pairs.select("quadkey", "wdpa_id").distinct()
    j = surveys.select("survey_id", "quadkey", "observer_id", "minutes").join(hit, "quadkey")
    return j.groupBy("wdpa_id").agg(F.countDistinct("survey_id").alias("n_surveys"),
                                    F.coalesce(F.sum(valid_minutes()), F.lit(0)).cast("long").alias("total_minutes"),
                                    F.countDistinct("observer_id").alias("n_observers"))


# ---------------------------------------------------------------------------------------------------------
# Tracks


def _fixes(spark, base):
    return sightings(spark, base).filter(F.col("device_id").isNotNull())


@F.pandas_udf(T.BinaryType())
def _line_wkb(pts: pd.Series) -> pd.Series:
    out = []
    for arr in pts:
        xy = np.array([[p["lon"], p["lat"]] for p in arr], dtype=np.float64)
        out.append(wkb.encode_linestring(xy))
    return pd.Series(out)


def device_tracks(spark: SparkSession, base: str) -> DataFrame:
    """Each device's fixes as a time-ordered line, with its count, time span and planar length.

    The length is summed from consecutive steps found with a window, so only the line itself needs
    the device's ordered fixes gathered in one row.
    """
    session.ship_package(spark)
    f = _fixes(spark, base)
    w = Window.partitionBy("device_id").orderBy("observed_at", "obs_id")
    steps = f.select("device_id", "lon", "lat", F.lag("lon").over(w).alias("plon"), F.lag("lat").over(w).alias("plat"))
    length = steps.groupBy("device_id").agg(
        F.coalesce(F.sum(F.hypot(F.col("lon") - F.col("plon"), F.col("lat") - F.col("plat"))), F.lit(0.0)).alias("length_deg"))
    agg = f.groupBy("device_id").agg(
        F.count("*").cast("int").alias("n_points"), F.min("observed_at").alias("start_at"),
        F.max("observed_at").alias("end_at"),
        F.array_sort(F.collect_list(F.struct("observed_at", "obs_id", "lon", "lat"))).alias("pts"))
    out = agg.filter(F.col("n_points") >= 2).join(length, "device_id")
    return out.select("device_id", "n_points", "start_at", "end_at", "length_deg", _line_wkb("pts").alias("geom"))


@F.pandas_udf(T.DoubleType())
def _geodesic(lon1: pd.Series, lat1: pd.Series, lon2: pd.Series, lat2: pd.Series) -> pd.Series:
    return pd.Series(measures.vincenty_inverse(lon1.to_numpy(), lat1.to_numpy(), lon2.to_numpy(), lat2.to_numpy()))


def track_geodesic_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Length of each device track on the WGS84 ellipsoid, summed over consecutive fixes."""
    session.ship_package(spark)
    f = _fixes(spark, base)
    w = Window.partitionBy("device_id").orderBy("observed_at", "obs_id")
    steps = (f.select("device_id", "lon", "lat", F.lag("lon").over(w).alias("plon"), F.lag("lat").over(w).alias("plat"))
             .filter(F.col("plon").isNotNull()))
    steps = steps.withColumn("m", F.when((F.col("lon") == F.col("plon")) & (F.col("lat") == F.col("plat")), F.lit(0.0))
                             .otherwise(_geodesic("plon", "plat", "lon", "lat")))
    lengths = steps.groupBy("device_id").agg(F.sum("m").alias("length_m"))
    counts = f.groupBy("device_id").agg(F.count("*").cast("int").alias("n_points")).filter(F.col("n_points") >= 2)
    return counts.join(lengths, "device_id").select("device_id", "n_points", "length_m")


# ---------------------------------------------------------------------------------------------------------
# Sightings against protected areas and ranges


def zones_containing_sightings(spark: SparkSession, base: str) -> DataFrame:
    """Parcels holding each sighting in their closed area, flagging points on the boundary."""
    s = sightings(spark, base)
    loc = points.locate_in_index(s, ["obs_id"], "lon", "lat", overlap.zone_index(spark, base), ["wdpa_pid", "wdpa_id"])
    return (loc.join(s.select("obs_id", "id_no"), "obs_id")
            .select("obs_id", "id_no", "wdpa_pid", "wdpa_id", (F.col("location") == 2).alias("on_boundary")))


def site_memberships(spark: SparkSession, base: str) -> DataFrame:
    """(obs_id, wdpa_id) for sightings in the closed area of any of the site's parcels, once per site."""
    s = sightings(spark, base)
    loc = points.locate_in_index(s, ["obs_id"], "lon", "lat", overlap.zone_index(spark, base), ["wdpa_id"])
    return loc.select("obs_id", "wdpa_id").distinct()


def zone_sighting_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sightings, individuals, observers and devices per site and species."""
    s = sightings(spark, base).filter(F.col("id_no").isNotNull())
    j = site_memberships(spark, base).join(s, "obs_id")
    return j.groupBy("wdpa_id", "id_no").agg(
        F.count("*").alias("n_sightings"), F.coalesce(F.sum("individuals"), F.lit(0)).cast("long").alias("individuals"),
        F.countDistinct("observer_id").alias("n_observers"), F.countDistinct("device_id").alias("n_devices"))


def approx_zone_species_richness(spark: SparkSession, base: str, log_entries: int = 12) -> DataFrame:
    """Approximate distinct sighted species per site. The theta sketch is exact up to ``2 ** log_entries`` species."""
    s = sightings(spark, base).filter(F.col("id_no").isNotNull())
    j = site_memberships(spark, base).join(s.select("obs_id", "id_no"), "obs_id")
    return j.groupBy("wdpa_id").agg(F.round(F.theta_sketch_estimate(F.theta_sketch_agg("id_no", log_entries))).cast("long").alias("n_species_est"))


POINT_FIELDS = [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]


def point_sites(spark: SparkSession, base: str) -> DataFrame:
    """Parcels stored as points or multi-points, one row per point."""
    def rec(r):
        try:
            g = wkb.decode(r["geom"]) if r["geom"] is not None else None
        except wkb.WKBError:
            return []
        if g is None or g.kind not in ("Point", "MultiPoint"):
            return []
        return [{"x": float(p[0][0]), "y": float(p[0][1])} for _, rings in g.parts for p in rings if len(p)]
    z = overlap.parcels(spark, base)
    return layers.map_rows(z, rec, POINT_FIELDS, ["wdpa_pid", "wdpa_id"])


def sightings_near_zones(spark: SparkSession, base: str, d: float = 0.05) -> DataFrame:
    """Pairs of sighting and parcel within planar distance ``d`` (0 inside), point sites included."""
    s = sightings(spark, base)
    poly = points.near_index(s, ["obs_id"], "lon", "lat", overlap.zone_index(spark, base), ["wdpa_pid", "wdpa_id"], d)
    ps = point_sites(spark, base).withColumn("cell", points.cell_of(F.col("x"), F.col("y"), overlap.CELL_SIZE))
    near = s.select("obs_id", "lon", "lat").withColumn(
        "cell", F.explode(points._near_cells(F.col("lon"), F.col("lat"), overlap.CELL_SIZE, d)))
    pp = (near.join(ps, "cell").withColumn("distance", F.hypot(F.col("lon") - F.col("x"), F.col("lat") - F.col("y")))
          .groupBy("obs_id", "wdpa_pid", "wdpa_id").agg(F.min("distance").alias("distance"))
          .filter(F.col("distance") <= d))
    return poly.select("obs_id", "wdpa_pid", "wdpa_id", "distance").unionByName(pp)


def sightings_outside_range(spark: SparkSession, base: str) -> DataFrame:
    """Sightings outside their species' closed mapped range, or of species with no kept range."""
    s = sightings(spark, base).filter(F.col("id_no").isNotNull())
    ridx = session.materialize(overlap.range_index(spark, base))
    inside = points.locate_in_index(s, ["obs_id", "id_no"], "lon", "lat", ridx, [], same=["id_no"])
    have = ridx.select("id_no").distinct().withColumn("has_range", F.lit(True))
    out = s.select("obs_id", "id_no").join(inside.select("obs_id"), "obs_id", "left_anti").join(have, "id_no", "left")
    return out.select("obs_id", "id_no", F.when(F.col("has_range"), F.lit("outside")).otherwise(F.lit("no_range")).alias("reason"))


def _hull_points(batches):
    """Replace the points of each group by the corners of their convex hull; the rows arrive sorted by group."""
    for groups in grouped_batches(batches, ["group"]):
        hulls = [measures.convex_hull(g[["x", "y"]].to_numpy()) for g in groups]
        yield pd.DataFrame({"group": np.repeat([g["group"].iat[0] for g in groups], [len(h) for h in hulls]),
                            "x": np.concatenate([h[:, 0] for h in hulls]), "y": np.concatenate([h[:, 1] for h in hulls])})


@F.pandas_udf(T.StructType([T.StructField("hull", T.BinaryType()), T.StructField("area", T.DoubleType())]))
def _hull_of_corners(corners: pd.Series) -> pd.DataFrame:
    hulls = [measures.convex_hull(np.array([[p["x"], p["y"]] for p in c])) for c in corners]
    return pd.DataFrame({"hull": [layers.hull_wkb(h) for h in hulls], "area": [kernel.signed_area(h) if len(h) > 2 else 0.0 for h in hulls]})


def range_extension_candidates(spark: SparkSession, base: str, d: float = 0.25) -> DataFrame:
    """Places where verified sightings outside their species' mapped range suggest that the range reaches farther.

    Sightings of a species at most ``d`` degrees apart belong to one place, through chains of any length. Hulls are taken
    in each partition first, so that a crowded place sends only its corners on.
    """
    far = sightings_outside_range(spark, base).filter("reason = 'outside'").select("obs_id")
    seen = sightings(spark, base).filter("verified").join(far, "obs_id").select(F.col("obs_id").alias("id"), "id_no", F.col("lon").alias("x"), F.col("lat").alias("y"), "observed_at")
    seen = session.materialize(seen)
    groups = session.materialize(clusters.linked_points(seen.drop("observed_at"), "id_no", d).select("id", "group").join(seen, "id"))
    corners = groups.select("group", "x", "y").distinct().sortWithinPartitions("group").mapInPandas(_hull_points, "group bigint, x double, y double")
    hulls = corners.groupBy("group").agg(F.collect_list(F.struct("x", "y")).alias("corners")).select("group", _hull_of_corners("corners").alias("h")).select("group", "h.*")
    out = groups.groupBy("group", "id_no").agg(F.count("*").alias("n_sightings"), F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"))
    return out.join(hulls, "group").select(F.col("group").alias("group_id"), "id_no", "n_sightings", "first_seen", "last_seen", "hull", F.col("area").alias("hull_area_deg2"))


def site_species_checklist(spark: SparkSession, base: str) -> DataFrame:
    """The species of each site: mapped there, sighted there, or both; sightings judged implausible don't count."""
    mapped = overlap.overlap(overlap.range_index(spark, base), overlap.zone_index(spark, base)).filter("total_area > 0")
    seen = sightings(spark, base).filter(F.col("id_no").isNotNull() & F.coalesce("verified", F.lit(True))).select("obs_id", "id_no", "observed_at")
    sighted = site_memberships(spark, base).join(seen, "obs_id").groupBy("wdpa_id", "id_no").agg(
        F.count("*").alias("n_sightings"), F.max("observed_at").alias("last_seen"))
    both = mapped.join(sighted, ["wdpa_id", "id_no"], "full")
    evidence = F.when(F.col("n_sightings").isNull(), "mapped").when(F.col("total_area").isNull(), "sighted").otherwise("both")
    taxa = tables.read_layer(spark, base, "taxa").select("id_no", "binomial", "category")
    return both.join(taxa, "id_no", "left").select(
        "wdpa_id", "id_no", "binomial", "category", evidence.alias("evidence"), F.col("total_area").alias("overlap_km2"),
        F.coalesce("n_sightings", F.lit(0)).cast("long").alias("n_sightings"), "last_seen")


#: Side of the squares in which occupancy is counted, in metres, and the areas in km² below which each category begins.
OCCUPANCY_SIDE = 2000
EXTENT_LIMITS = (("CR", 100, 10), ("EN", 5000, 500), ("VU", 20000, 2000))


@F.pandas_udf(T.StructType(POINT_FIELDS))
def _mollweide_point(lon: pd.Series, lat: pd.Series) -> pd.DataFrame:
    x, y = projection.mollweide(lon.to_numpy(), lat.to_numpy())
    return pd.DataFrame({"x": x, "y": y})


def species_extent_assessment(spark: SparkSession, base: str) -> DataFrame:
    """Extent of occurrence and area of occupancy of each sighted species, and the threat category they suggest."""
    session.ship_package(spark)
    seen = sightings(spark, base).filter(F.col("id_no").isNotNull() & F.coalesce("verified", F.lit(True)))
    seen = session.materialize(seen.select(F.col("id_no").alias("group"), _mollweide_point("lon", "lat").alias("p")).select("group", "p.x", "p.y"))
    corners = seen.distinct().sortWithinPartitions("group").mapInPandas(_hull_points, "group bigint, x double, y double")
    extent = corners.groupBy("group").agg(F.collect_list(F.struct("x", "y")).alias("corners")).select("group", (_hull_of_corners("corners").area / 1e6).alias("eoo_km2"))
    square = [F.floor(F.col(c) / OCCUPANCY_SIDE).alias(c) for c in "xy"]
    squares = seen.select("group", *square).distinct().groupBy("group").agg((F.count("*") * (OCCUPANCY_SIDE / 1000) ** 2).alias("aoo_km2"))
    counts = seen.groupBy("group").agg(F.count("*").alias("n_sightings"))
    suggested = F.coalesce(*(F.when((F.col("eoo_km2") < e) | (F.col("aoo_km2") < a), c) for c, e, a in EXTENT_LIMITS))
    listed = tables.read_layer(spark, base, "taxa").select(F.col("id_no").alias("group"), F.col("category").alias("listed"))
    return counts.join(extent, "group").join(squares, "group").join(listed, "group", "left").select(
        F.col("group").alias("id_no"), "n_sightings", "eoo_km2", "aoo_km2", suggested.alias("suggested"), "listed")
