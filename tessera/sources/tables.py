"""Declared schemas and readers for the input layers.

Inputs are always read under these schemas rather than inferred ones, so a file with a drifted column type
fails at the scan instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TAXA = T.StructType([
    T.StructField("id_no", T.LongType()),
    T.StructField("binomial", T.StringType()),
    T.StructField("class_name", T.StringType()),
    T.StructField("order_name", T.StringType()),
    T.StructField("family_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("assessed_year", T.IntegerType()),
])

SPECIES_RANGES = T.StructType([
    T.StructField("objectid", T.LongType()),
    T.StructField("id_no", T.LongType()),
    T.StructField("binomial", T.StringType()),
    T.StructField("presence", T.IntegerType()),
    T.StructField("origin", T.IntegerType()),
    T.StructField("seasonal", T.IntegerType()),
    T.StructField("compiler", T.StringType()),
    T.StructField("yrcompiled", T.IntegerType()),
    T.StructField("citation", T.StringType()),
    T.StructField("shape", T.BinaryType()),
])

PROTECTED_AREAS = T.StructType([
    T.StructField("wdpa_id", T.LongType()),
    T.StructField("wdpa_pid", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("desig", T.StringType()),
    T.StructField("desig_type", T.StringType()),
    T.StructField("iucn_cat", T.StringType()),
    T.StructField("marine", T.StringType()),
    T.StructField("rep_area", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("status_yr", T.IntegerType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("geom", T.BinaryType()),
])

SIGHTINGS = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("id_no", T.LongType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("observer_id", T.LongType()),
    T.StructField("observed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("elev_m", T.DoubleType()),
    T.StructField("accuracy_m", T.DoubleType()),
    T.StructField("individuals", T.IntegerType()),
    T.StructField("verified", T.BooleanType()),
])

RANGE_EDITS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("objectid", T.LongType()),
    T.StructField("id_no", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("presence", T.IntegerType()),
    T.StructField("origin", T.IntegerType()),
    T.StructField("seasonal", T.IntegerType()),
    T.StructField("shape", T.BinaryType()),
    T.StructField("edited_at", T.TimestampType()),
])

GEOMETRY_UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("layer", T.StringType()),
    T.StructField("feature_key", T.LongType()),
    T.StructField("fmt", T.StringType()),
    T.StructField("srid", T.IntegerType()),
    T.StructField("payload", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

SURVEY_TILES = T.StructType([
    T.StructField("survey_id", T.LongType()),
    T.StructField("quadkey", T.StringType()),
    T.StructField("observer_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("minutes", T.IntegerType()),
    T.StructField("species_seen", T.IntegerType()),
])

BOUNDARY_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("wdpa_id", T.LongType()),
    T.StructField("ring_no", T.IntegerType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("surveyed_at", T.TimestampType()),
])

SCHEMAS = {
    "taxa": TAXA,
    "species_ranges": SPECIES_RANGES,
    "protected_areas": PROTECTED_AREAS,
    "sightings": SIGHTINGS,
    "range_edits": RANGE_EDITS,
    "geometry_uploads": GEOMETRY_UPLOADS,
    "survey_tiles": SURVEY_TILES,
    "boundary_points": BOUNDARY_POINTS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_layer(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table, optionally database-qualified (``db.table``)."""
    return spark.table(name)
