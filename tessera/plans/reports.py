"""Reports built on the overlay and the cell indexes: rankings, richness, coverage and rollups.

They reuse the same plan pieces (cell indexes, the cell join, per-cell unions) so that every report is
one Spark job with aggregation pushed below the shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..functions import wkb
from ..operators import aggregates, joins
from ..sources import tables
from . import overlap

# IUCN categories counted as threatened.
THREATENED = ("VU", "EN", "CR")
# Quantiles reported for the distribution of overlap areas.
OVERLAP_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _overlap(spark, base):
    return overlap.overlap(overlap.range_index(spark, base), overlap.zone_index(spark, base))


def top_zones_per_species(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """For each species, the ``k`` protected areas holding most of its range.

    The rank filter lets Spark apply a per-partition group limit before the window's shuffle.
    """
    w = Window.partitionBy("id_no").orderBy(F.desc("total_area"), F.asc("wdpa_id"))
    return (_overlap(spark, base).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("id_no", F.col("rank").cast("int"), "wdpa_id", "total_area"))


def _threat_flags(spark, base):
    return (tables.read_layer(spark, base, "taxa").select("id_no", "category")
            .withColumn("threatened", F.coalesce(F.col("category").isin(list(THREATENED)), F.lit(False))))


def zone_species_richness(spark: SparkSession, base: str) -> DataFrame:
    """Species, and threatened species, whose range overlaps each protected area with positive area."""
    ov = _overlap(spark, base).filter(F.col("total_area") > 0).select("wdpa_id", "id_no")
    j = ov.join(_threat_flags(spark, base), "id_no", "left")
    return j.groupBy("wdpa_id").agg(
        F.countDistinct("id_no").alias("n_species"),
        F.countDistinct(F.when(F.col("threatened"), F.col("id_no"))).alias("n_threatened"))


def site_attributes(spark: SparkSession, base: str) -> DataFrame:
    """One row per site with desig_type and iucn_cat of its lowest parcel id."""
    z = tables.read_layer(spark, base, "protected_areas").select("wdpa_id", "wdpa_pid", "desig_type", "iucn_cat")
    first = F.min(F.struct("wdpa_pid", "desig_type", "iucn_cat"))
    return z.groupBy("wdpa_id").agg(first.alias("m")).select("wdpa_id", "m.desig_type", "m.iucn_cat")


def designation_overlap_summary(spark: SparkSession, base: str) -> DataFrame:
    """Overlap totals per designation type and management category."""
    ov = _overlap(spark, base).join(site_attributes(spark, base), "wdpa_id")
    return ov.groupBy("desig_type", "iucn_cat").agg(
        F.countDistinct("wdpa_id").alias("n_sites"),
        F.countDistinct(F.when(F.col("total_area") > 0, F.col("id_no"))).alias("n_species"),
        F.sum("total_area").alias("total_km2"))


def approx_overlap_quantiles(spark: SparkSession, base: str, accuracy: int = 100000) -> DataFrame:
    """Approximate quantiles of overlap areas from a mergeable quantile sketch (no global sort)."""
    qs = list(OVERLAP_QUANTILES)
    agg = _overlap(spark, base).agg(F.percentile_approx("total_area", qs, accuracy).alias("v"))
    return (agg.select(F.posexplode("v").alias("i", "value"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "value"))


def _range_km2(spark, base):
    return overlap.range_index(spark, base).groupBy("id_no").agg((F.sum("area") / 1e6).alias("range_km2"))


def class_range_area(spark: SparkSession, base: str) -> DataFrame:
    """Total range km² and species count per taxonomic class (species missing from taxa under NULL)."""
    sp = _range_km2(spark, base).filter(F.col("range_km2") > 0)
    taxa = tables.read_layer(spark, base, "taxa").select("id_no", "class_name")
    return (sp.join(taxa, "id_no", "left").groupBy("class_name")
            .agg(F.countDistinct("id_no").alias("n_species"), F.sum("range_km2").alias("range_km2")))


def cell_species_richness(spark: SparkSession, base: str) -> DataFrame:
    """Species and threatened species with range area in each 1° cell, and their km²."""
    idx = overlap.range_index(spark, base).select("id_no", "cell", "area")
    j = idx.join(_threat_flags(spark, base), "id_no", "left")
    return j.groupBy("cell").agg(
        F.countDistinct("id_no").alias("n_species"),
        F.countDistinct(F.when(F.col("threatened"), F.col("id_no"))).alias("n_threatened"),
        (F.sum("area") / 1e6).alias("range_km2"))


def protection_index(spark: SparkSession, base: str, size: float = overlap.CELL_SIZE) -> DataFrame:
    """Union of all polygonal parcels per cell: one piece per cell, overlaps counted once."""
    return aggregates.dissolve_cells(overlap.zone_index(spark, base, size), [], size=size)


def species_protection_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Share of each species' range inside the union of all parcels, in Mollweide km² over 1° pieces."""
    ridx = session.materialize(overlap.range_index(spark, base))
    pairs = joins.cell_pairs(ridx, protection_index(spark, base))
    prot = pairs.groupBy("id_no").agg((F.sum("overlap") / 1e6).alias("protected_km2"))
    rng = ridx.groupBy("id_no").agg((F.sum("area") / 1e6).alias("range_km2"))
    out = rng.join(prot, "id_no", "left").fillna({"protected_km2": 0.0})
    return out.select("id_no", "range_km2", "protected_km2",
                      F.when(F.col("range_km2") > 0, F.col("protected_km2") / F.col("range_km2")).alias("share"))


def threatened_species_gaps(spark: SparkSession, base: str, target: float = 0.10) -> DataFrame:
    """Threatened species whose protected share falls below ``target``."""
    cov = species_protection_coverage(spark, base)
    taxa = tables.read_layer(spark, base, "taxa").select("id_no", "binomial", "category")
    return (cov.join(taxa, "id_no").filter(F.col("category").isin(list(THREATENED)) & (F.col("range_km2") > 0)
                                            & (F.col("share") < target))
            .select("id_no", "binomial", "category", "range_km2", "protected_km2", "share"))


def site_index(spark: SparkSession, base: str, size: float = overlap.CELL_SIZE) -> DataFrame:
    """Each site's parcels unioned per cell: ``wdpa_id, cell, ...``."""
    zidx = overlap.zone_index(spark, base, size).drop("wdpa_pid")
    return aggregates.dissolve_cells(zidx, ["wdpa_id"], size=size)


def zone_area_check(spark: SparkSession, base: str) -> DataFrame:
    """Reported against computed Mollweide area per site (union of its polygonal parcels)."""
    z = tables.read_layer(spark, base, "protected_areas").select("wdpa_id", "wdpa_pid", "rep_area")
    first_rep = F.min(F.when(F.col("rep_area").isNotNull(), F.struct("wdpa_pid", "rep_area")))
    rep = z.groupBy("wdpa_id").agg(first_rep.alias("m")).select("wdpa_id", F.col("m.rep_area").alias("rep_area"))
    comp = site_index(spark, base).groupBy("wdpa_id").agg((F.sum("area") / 1e6).alias("computed_km2"))
    out = rep.join(comp, "wdpa_id", "left")
    return out.select("wdpa_id", "rep_area", "computed_km2",
                      F.when((F.col("rep_area").isNotNull()) & (F.col("rep_area") != 0) & F.col("computed_km2").isNotNull(),
                             F.col("computed_km2") / F.col("rep_area")).alias("ratio"))


def country_protection_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per country code: sites, point-only sites and the Mollweide km² of the union of its parcels."""
    z = overlap.parcels(spark, base, cols=("wdpa_pid", "wdpa_id", "iso3", "geom"))
    codes = z.select("wdpa_pid", "wdpa_id", F.explode(F.split("iso3", ";")).alias("code")).select(
        "wdpa_pid", "wdpa_id", F.upper(F.trim("code")).alias("iso3")).filter(F.col("iso3") != "").distinct()
    zidx = session.materialize(overlap.zone_index(spark, base))
    polygonal_sites = zidx.select("wdpa_id").distinct().withColumn("polygonal", F.lit(True))
    per_code_idx = zidx.join(codes.select("wdpa_pid", "iso3"), "wdpa_pid").drop("wdpa_pid", "wdpa_id")
    unioned = aggregates.dissolve_cells(per_code_idx, ["iso3"])
    area = unioned.groupBy("iso3").agg((F.sum("area") / 1e6).alias("protected_km2"))
    sites = (codes.select("iso3", "wdpa_id").distinct().join(polygonal_sites, "wdpa_id", "left")
             .groupBy("iso3").agg(F.countDistinct("wdpa_id").alias("n_sites"),
                                  F.count_if(F.col("polygonal").isNull()).alias("n_point_sites")))
    return (sites.join(area, "iso3", "left").fillna({"protected_km2": 0.0})
            .select("iso3", "n_sites", "n_point_sites", "protected_km2"))


def zone_pair_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Area shared by each pair of distinct sites (each site the union of its parcels), in km²."""
    sidx = session.materialize(site_index(spark, base))
    a = sidx.withColumnRenamed("wdpa_id", "id_no")
    pairs = joins.cell_pairs(a, sidx, only=F.col("id_no") < F.col("wdpa_id"))
    res = pairs.groupBy("id_no", "wdpa_id").agg((F.sum("overlap") / 1e6).alias("area_km2")).filter(F.col("area_km2") > 0)
    return res.select(F.col("id_no").alias("wdpa_id_a"), F.col("wdpa_id").alias("wdpa_id_b"), "area_km2")


def range_outside_zones(spark: SparkSession, base: str) -> DataFrame:
    """The part of each species' range outside every parcel, as a shape and in km².

    Per cell the range piece minus the protection piece is computed exactly; the km² is the range's cell
    area less its protected cell area, so it adds up with the coverage report.
    """
    ridx = session.materialize(overlap.range_index(spark, base))
    prot = protection_index(spark, base)
    diff = session.materialize(joins.cell_differences(ridx, prot))
    shapes_out = aggregates.whole_shapes(diff.filter(F.col("fragment").isNotNull() | F.col("fully_covered")),
                                         ["id_no"])
    km2 = diff.groupBy("id_no").agg((F.sum("outside_m2") / 1e6).alias("outside_km2"))
    sp = ridx.select("id_no").distinct()
    out = sp.join(shapes_out, "id_no", "left").join(km2, "id_no", "left")
    return out.select("id_no", F.coalesce(F.col("geom"), F.lit(wkb.encode_polygons([]))).alias("outside"),
                      F.coalesce("outside_km2", F.lit(0.0)).alias("outside_km2"))


def range_area_by_codes(spark: SparkSession, base: str) -> DataFrame:
    """Range km² per species and code combination (presence, origin, seasonal), flagging the combinations
    the overlay keeps, so a reader sees how much range the code filter leaves out.

    Each combination's shapes are unioned per cell (one feature counted once within its combination;
    combinations of one species may overlap each other). NULL codes form their own combination.
    """
    from ..operators import filters, grid

    raw = tables.read_layer(spark, base, "species_ranges").select(
        "objectid", "id_no", "presence", "origin", "seasonal", "shape")
    raw = raw.repartition(overlap.work_partitions(spark), "objectid").dropDuplicates(["objectid"])
    codes = ["presence", "origin", "seasonal"]
    # NULL codes become -1 while grouping (NULL keys never compare equal), and NULL again at the end
    keyed = raw.select("objectid", "id_no", *[F.coalesce(F.col(c), F.lit(-1)).alias(c) for c in codes], "shape")
    pieces = grid.cell_pieces(keyed, ["id_no", *codes, "objectid"], "shape").drop("objectid")
    unioned = aggregates.dissolve_cells(pieces, ["id_no", *codes])
    out = unioned.groupBy("id_no", *codes).agg((F.sum("area") / 1e6).alias("range_km2"))
    out = out.select("id_no", *[F.when(F.col(c) >= 0, F.col(c)).alias(c) for c in codes], "range_km2")
    return out.withColumn("kept", F.coalesce(filters.code_filter(), F.lit(False))).select(
        "id_no", *codes, "kept", "range_km2")
