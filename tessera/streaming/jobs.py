"""Structured Streaming jobs over the sighting, upload and range-edit feeds.

Every job follows one pattern:

* the feed is read with ``readStream`` under its declared schema;
* stateful steps (de-duplication of re-sent rows under an event-time watermark) run in the stream;
* each micro-batch is written with ``foreachBatch`` into a partition named after its batch id, in overwrite
  mode, so a batch replayed after a crash replaces its own output instead of adding to it; together with
  the checkpoint this gives exactly-once results across stops and restarts;
* results are read from the stored batch logs, so late rows simply update the answer.

Queries run with ``trigger(availableNow=True)``: they process what has arrived and stop, and a later run
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session
from ..operators import points
from ..plans import edits, overlap
from ..sources import tables
from . import entries

#: How late a sighting may be received. Re-sent copies are remembered for a day longer, so that the stream itself never
#: drops a row that is in time.
LATENESS, REMEMBERED = "21 days", "22 days"
LATENESS_MICROS = 21 * 86_400 * 1_000_000
#: Bytes of files that one micro-batch takes, or one larger file.
TAKEN_TOGETHER = 1 << 30


def source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A streaming read of one input table (a directory, or a single file taken as a one-file glob).

    Small files that have arrived are taken together: a micro-batch has a fixed cost, whatever its rows.
    """
    path = tables.table_path(base, name)
    if not path.endswith("/") and not any(ch in path for ch in "*?["):
        path = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(tables.SCHEMAS[name]).option("maxBytesPerTrigger", TAKEN_TOGETHER).parquet(path)


def _root(spark: SparkSession, job: str, base: str) -> str:
    return session.stage_path(spark, "streams", f"{job}_{session.folder_tag(base)}")


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    """Replace this batch's partition of a batch log (idempotent when a batch is replayed)."""
    df.write.mode("overwrite").parquet(f"{root}/{table}/batch={batch_id:010d}")


def read_batch(spark: SparkSession, root: str, table: str, batch_id: int) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}/batch={batch_id:010d}")


def read_log(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    path = f"{root}/{table}"
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    if not hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hp):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def run(df: DataFrame, root: str, process, name: str) -> None:
    """Run a streaming query until it has caught up with its input, checkpointing under ``root``."""
    q = (df.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/_checkpoint")
         .trigger(availableNow=True).queryName(name).start())
    q.awaitTermination()


def _validity():
    ok_coords = (F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("lon").between(-180.0, 180.0)
                 & F.col("lat").between(-90.0, 90.0))
    reason = (F.when(F.col("lon").isNull() | F.col("lat").isNull(), F.lit("null coordinates"))
              .when(~F.col("lat").between(-90.0, 90.0), F.lit("latitude out of range"))
              .when(~F.col("lon").between(-180.0, 180.0), F.lit("longitude out of range")))
    return ok_coords, reason


def too_late() -> Column:
    return F.col("received_at") > F.col("observed_at") + F.expr(f"INTERVAL {LATENESS}")


def deduplicated_sightings(spark: SparkSession, base: str) -> DataFrame:
    """The sightings received in time, with re-sent copies dropped."""
    s = source(spark, base, "sightings").filter(~too_late())
    return s.withWatermark("observed_at", REMEMBERED).dropDuplicates(["obs_id", "observed_at"])


INGEST_COLS = ["obs_id", "id_no", "device_id", "observed_at", "lon", "lat"]

# The accepted sightings in SQL: one row per obs_id with usable coordinates.
ACCEPTED_SIGHTINGS_SQL = """
SELECT DISTINCT obs_id, id_no, device_id, observed_at, lon, lat FROM sightings
WHERE lon IS NOT NULL AND lat IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
"""


def stream_sightings_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest sightings in arrival order: valid rows appended once each, bad and late rows quarantined with a reason."""
    root = _root(spark, "sightings_ingest", base)
    ok, reason = _validity()

    def process(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("_ok", ok & ~too_late())
        write_batch(b.filter(F.col("_ok")).select(*INGEST_COLS), root, "accepted", batch_id)
        write_batch(b.filter(~F.col("_ok") | F.col("_ok").isNull()).select("obs_id", "lon", "lat", F.coalesce(reason, F.lit(f"received more than {LATENESS} late")).alias("reason")),
                    root, "quarantine", batch_id)

    late = source(spark, base, "sightings").filter(too_late())
    run(deduplicated_sightings(spark, base).unionByName(late), root, process, "sightings_ingest")
    schema = tables.SIGHTINGS
    fields = [schema[c] for c in INGEST_COLS]
    return read_log(spark, root, "accepted", T.StructType(fields)).select(*INGEST_COLS)


def stream_upload_validation(spark: SparkSession, base: str) -> DataFrame:
    """Parse uploads as they arrive; failures go to the reject log with a reason."""
    root = _root(spark, "upload_validation", base)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = edits.parse_uploads(batch).cache()
        write_batch(edits.upload_layer(parsed), root, "layer", batch_id)
        write_batch(edits.upload_rejects(parsed), root, "rejects", batch_id)
        parsed.unpersist()

    run(source(spark, base, "geometry_uploads"), root, process, "upload_validation")
    schema = T.StructType([
        T.StructField("upload_id", T.LongType()), T.StructField("layer", T.StringType()),
        T.StructField("feature_key", T.LongType()), T.StructField("fmt", T.StringType()),
        T.StructField("kind", T.StringType()), T.StructField("srid", T.IntegerType()),
        T.StructField("n_points", T.IntegerType()), T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()), T.StructField("xmax", T.DoubleType()), T.StructField("ymax", T.DoubleType())])
    return read_log(spark, root, "layer", schema).select(*[f.name for f in schema.fields])


# ---------------------------------------------------------------------------------------------------------
# Range edits merged continuously


def stream_range_edit_merge(spark: SparkSession, base: str) -> DataFrame:
    """Apply range edits as they arrive and store the merged layer.

    A batch logs the edit that decides each of its features, and the layer is merged with the whole log once the feed is
    read. So an older edit that arrives late never overrides a newer one, and no batch rewrites the layer.
    """
    root = _root(spark, "range_edit_log", base)
    run(source(spark, base, "range_edits"), root, lambda batch, batch_id: write_batch(edits.deciding_edits(batch), root, "edits", batch_id), "range_edit_merge")
    merged = edits.apply_edits(tables.read_layer(spark, base, "species_ranges"), read_log(spark, root, "edits", tables.RANGE_EDITS))
    return session.store(merged, spark, "species_ranges_merged").select(*edits.LAYER_COLS)


# ---------------------------------------------------------------------------------------------------------
# Sightings located in protected areas, shared by the zone jobs


def membership_logs(spark: SparkSession, base: str) -> str:
    """Run the located-sightings stream until caught up; returns the folder of its batch logs.

    Logs: ``fixes`` (every counted sighting), ``inside`` (sighting, parcel) pairs for parcels whose closed area
    holds the sighting, and ``device_fixes`` (fixes of tracked devices with all their parcels). The parcel cell index is built once and stored before the stream starts.
    """
    root = _root(spark, "located_sightings", base)
    zidx = session.store(overlap.zone_index(spark, base), spark, "stream_zone_index_" + root.rsplit("_", 1)[-1])
    ok, _ = _validity()

    def process(batch: DataFrame, batch_id: int) -> None:
        good = batch.filter(ok).select("obs_id", "id_no", "device_id", "observed_at", "received_at", "lon", "lat").cache()
        write_batch(good.select("obs_id", "id_no", "device_id", "observed_at"), root, "fixes", batch_id)
        inside = points.locate_in_index(good, ["obs_id"], "lon", "lat", zidx, ["wdpa_pid", "wdpa_id"])
        write_batch(inside.select("obs_id", "wdpa_pid", "wdpa_id"), root, "inside", batch_id)
        around = read_batch(spark, root, "inside", batch_id).groupBy("obs_id").agg(F.collect_set("wdpa_pid").alias("zones"))
        fixes = good.filter("device_id is not null").join(around, "obs_id", "left").select(
            "device_id", "obs_id", F.unix_micros("observed_at").alias("observed"), F.unix_micros("received_at").alias("received"),
            F.coalesce("zones", F.array().cast("array<string>")).alias("zones"))
        write_batch(fixes, root, "device_fixes", batch_id)
        good.unpersist()

    run(deduplicated_sightings(spark, base), root, process, "located_sightings")
    return root


def _logs(spark, base):
    root = membership_logs(spark, base)
    fixes = read_log(spark, root, "fixes", T.StructType([
        T.StructField("obs_id", T.LongType()), T.StructField("id_no", T.LongType()),
        T.StructField("device_id", T.LongType()), T.StructField("observed_at", T.TimestampType())]))
    inside = read_log(spark, root, "inside", T.StructType([
        T.StructField("obs_id", T.LongType()), T.StructField("wdpa_pid", T.StringType()),
        T.StructField("wdpa_id", T.LongType())]))
    return fixes.drop("batch").dropDuplicates(["obs_id"]), inside.drop("batch").dropDuplicates(["obs_id", "wdpa_pid"])


def stream_zone_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Daily sightings and species per site, counting late rows (up to 21 days) as they arrive."""
    fixes, inside = _logs(spark, base)
    site = inside.select("obs_id", "wdpa_id").distinct().join(fixes, "obs_id")
    return (site.groupBy("wdpa_id", F.to_date("observed_at").alias("day"))
            .agg(F.count("*").alias("n_sightings"), F.countDistinct("id_no").alias("n_species")))


def stream_first_sightings_in_zones(spark: SparkSession, base: str) -> DataFrame:
    """First sighting of each species in each site; a late, earlier row replaces the earlier answer."""
    fixes, inside = _logs(spark, base)
    site = inside.select("obs_id", "wdpa_id").distinct().join(fixes.filter(F.col("id_no").isNotNull()), "obs_id")
    first = F.min(F.struct("observed_at", "obs_id"))
    return (site.groupBy("wdpa_id", "id_no").agg(first.alias("f"))
            .select("wdpa_id", "id_no", F.col("f.observed_at").alias("first_seen"), F.col("f.obs_id").alias("first_obs_id")))


DEVICE_FIXES = "device_id bigint, obs_id bigint, observed bigint, received bigint, zones array<string>"


def stream_device_zone_entries(spark: SparkSession, base: str) -> DataFrame:
    """Entries of tracked devices into parcels: a fix inside whose previous fix (by time) was outside.

    A second stream follows the log of located fixes. It keeps each device's recent fixes as state across batches
    and restarts, and logs only what a batch changes: a late fix can add an entry and take back another. Files must
    arrive in the order in which their fixes were received.
    """
    root = membership_logs(spark, base)
    session.ship_package(spark)
    located = spark.readStream.schema(DEVICE_FIXES).option("maxFilesPerTrigger", 1000).parquet(f"{root}/device_fixes/*")
    changes = located.groupBy("device_id").applyInPandasWithState(
        entries.track_device(LATENESS_MICROS), entries.CHANGES, entries.STATE, "append", "NoTimeout")
    made = f"{root}/entries"
    run(changes, made, lambda batch, batch_id: write_batch(batch, made, "changes", batch_id), "device_zone_entries")
    log = read_log(spark, made, "changes", T.StructType.fromDDL(entries.CHANGES))
    valid = log.groupBy("device_id", "wdpa_pid", "obs_id", "observed").agg(F.sum("change").alias("times")).filter("times > 0")
    return valid.select("device_id", "wdpa_pid", "obs_id", F.timestamp_micros("observed").alias("entered_at"))
