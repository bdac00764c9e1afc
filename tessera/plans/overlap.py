"""The species and protected-area overlay: how many km² of each species' range lie in each protected area.

Plan, as one lazy Spark job:

1. read both layers under their declared schemas; filter range codes at the scan;
2. spread features over the cluster by id (one shuffle, which also removes repeated copies);
3. cut each feature into 1° cell pieces, map-side;
4. dissolve ranges per (species, cell) - unions never see more than one cell of a range;
5. equi-join the two cell indexes on the cell number and decide each pair (cheap when a side covers the
   cell, an exact intersection of projected pieces otherwise);
6. sum per (species, protected area), combining partial sums before the shuffle.

Every step's output can be stored as a table in the stage folder, so long runs can stop and resume.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import aggregates, filters, grid, joins
from ..sources import avro, tables

CELL_SIZE = 1.0


def work_partitions(spark: SparkSession) -> int:
    """Partition count for CPU-heavy geometry steps: at least the shuffle setting and twice the cores."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)


def kept_ranges(spark: SparkSession, base: str, ids=None, ranges: DataFrame | None = None) -> DataFrame:
    """Range features passing the code filter, one row per objectid, spread over the cluster.

    ``ids`` restricts the run to chosen species: a list of ids, or a DataFrame with an ``id_no`` column
    (applied as a semi-join, so the list never passes through the Spark driver).
    """
    src = ranges if ranges is not None else tables.read_layer(spark, base, "species_ranges")
    if isinstance(ids, DataFrame):
        kept = filters.filter_ranges(src).join(ids.select("id_no").distinct(), "id_no", "left_semi")
    else:
        kept = filters.filter_ranges(src, ids=ids)
    kept = kept.select("objectid", "id_no", "shape")
    return kept.repartition(work_partitions(spark), "objectid").dropDuplicates(["objectid"])


def all_features(spark: SparkSession, base: str) -> DataFrame:
    """Every range feature whatever its codes, one row per objectid."""
    src = tables.read_layer(spark, base, "species_ranges").select("objectid", "id_no", "shape")
    return src.repartition(work_partitions(spark), "objectid").dropDuplicates(["objectid"])


def parcels(spark: SparkSession, base: str, cols=("wdpa_pid", "wdpa_id", "geom"),
            zones: DataFrame | None = None) -> DataFrame:
    """Protected-area parcels, one row per wdpa_pid, spread over the cluster."""
    src = (zones if zones is not None else tables.read_layer(spark, base, "protected_areas")).select(*cols)
    return src.repartition(work_partitions(spark), "wdpa_pid").dropDuplicates(["wdpa_pid"])


def range_index(spark: SparkSession, base: str, size: float = CELL_SIZE, ids=None,
                ranges: DataFrame | None = None) -> DataFrame:
    """Dissolved range cell index: ``id_no, cell, fully_covered, fragment, area_deg2, area``."""
    pieces = grid.cell_pieces(kept_ranges(spark, base, ids, ranges), ["id_no", "objectid"], "shape", size)
    return aggregates.dissolve_cells(pieces, ["id_no"], salt_col="objectid", size=size)


def feature_index(spark: SparkSession, base: str, size: float = CELL_SIZE,
                  ranges: DataFrame | None = None) -> DataFrame:
    """Undissolved range cell index, one row per (objectid, cell)."""
    return grid.cell_pieces(kept_ranges(spark, base, ranges=ranges), ["objectid", "id_no"], "shape", size)


def zone_index(spark: SparkSession, base: str, size: float = CELL_SIZE, zones: DataFrame | None = None) -> DataFrame:
    """Parcel cell index: ``wdpa_pid, wdpa_id, cell, fully_covered, fragment, area_deg2, area``.

    Point and multi-point parcels have no area and give no rows.
    """
    return grid.cell_pieces(parcels(spark, base, zones=zones), ["wdpa_pid", "wdpa_id"], "geom", size)


def overlap(range_idx: DataFrame, zone_idx: DataFrame, measure: str = "mollweide") -> DataFrame:
    """Overlap per (id_no, wdpa_id): km² for ``mollweide``, square degrees for ``planar``."""
    pairs = joins.cell_pairs(range_idx, zone_idx, measure)
    if measure == "mollweide":
        return joins.sum_overlap(pairs, scale=1e-6, out="total_area")
    return joins.sum_overlap(pairs, scale=1.0, out="total_area_deg2")


# ------------------------------------------------------------------------------------------------------------
# Jobs


def range_cell_index(spark: SparkSession, base: str, size: float = CELL_SIZE) -> DataFrame:
    """Store and return the dissolved range cell index."""
    idx = range_index(spark, base, size)
    stored = session.store(idx, spark, "range_cell_index")
    return stored.select("id_no", "cell", "fully_covered", "area", "fragment")


def zone_cell_index(spark: SparkSession, base: str, size: float = CELL_SIZE) -> DataFrame:
    """Store and return the parcel cell index."""
    stored = store_zone_index(spark, base, size)
    return stored.select("wdpa_pid", "wdpa_id", "cell", "fully_covered", "area", "fragment")


def cell_candidate_pairs(spark: SparkSession, base: str, size: float = CELL_SIZE) -> DataFrame:
    """Store and return range and parcel pieces sharing a cell that cover it or meet."""
    pairs = joins.cell_pairs(range_index(spark, base, size), zone_index(spark, base, size))
    stored = session.store(pairs, spark, "cell_candidate_pairs")
    return stored.select("id_no", "wdpa_id", "wdpa_pid", "cell", "species_fully_covered", "wdpa_fully_covered",
                         "species_area", "wdpa_area")


def species_zone_overlap(spark: SparkSession, base: str, size: float = CELL_SIZE) -> DataFrame:
    """The flagship overlay: km² of each species' dissolved range inside each protected area."""
    res = overlap(range_index(spark, base, size), zone_index(spark, base, size))
    return session.store(res, spark, "species_zone_overlap").select("id_no", "wdpa_id", "total_area")


def species_zone_overlap_planar(spark: SparkSession, base: str, size: float = CELL_SIZE) -> DataFrame:
    """The same overlay in planar square degrees, where results are exact and independent of cell size."""
    res = overlap(range_index(spark, base, size), zone_index(spark, base, size), measure="planar")
    return res.select("id_no", "wdpa_id", "total_area_deg2")


def species_zone_overlap_undissolved(spark: SparkSession, base: str, size: float = CELL_SIZE) -> DataFrame:
    """Overlay of raw features (no dissolve): a species' features add up, so shared ground counts twice.

    Stores the feature-level index and the candidate pairs, and returns rows largest first.
    """
    fidx = session.store(feature_index(spark, base, size), spark, "feature_cell_index")
    pairs = joins.cell_pairs(fidx, zone_index(spark, base, size))
    pairs = session.store(pairs, spark, "feature_candidate_pairs")
    res = joins.sum_overlap(pairs, scale=1e-6, out="total_area")
    return res.orderBy(F.desc("total_area"), "id_no", "wdpa_id")


# ------------------------------------------------------------------------------------------------------------
# Stored zone index, checked before use

def _parcel_version(spark: SparkSession, base: str) -> str:
    return session.content_version(tables.read_layer(spark, base, "protected_areas").select("wdpa_pid", "wdpa_id", "geom"))


def store_zone_index(spark: SparkSession, base: str, size: float = CELL_SIZE, measure: str = "mollweide") -> DataFrame:
    """Build the parcel index and store it with the parcels' version, the cell size and the area measure.

    The description is stored last and names the index by a fresh id, so it never describes another one.
    """
    name = f"zone_cell_index_{uuid.uuid4().hex}"
    version = _parcel_version(spark, base)
    stored = session.store(zone_index(spark, base, size), spark, name)
    meta = spark.createDataFrame([(name, version, float(size), measure)],
                                 "name string, version string, cell_size double, measure string")
    session.store(meta, spark, f"zone_cell_index_of_{session.folder_tag(base)}")
    return stored


def load_zone_index(spark: SparkSession, base: str, size: float = CELL_SIZE, measure: str = "mollweide") -> DataFrame:
    """Read the stored parcel index of ``base``.

    Raises ``LookupError`` when there is none, and ``ValueError`` when it was built from other parcels or with
    another cell size or area measure.
    """
    meta = session.stored(spark, f"zone_cell_index_of_{session.folder_tag(base)}")
    if meta is None:
        raise LookupError("no stored zone cell index")
    built = meta.first()
    if (built["cell_size"], built["measure"]) != (float(size), measure):
        raise ValueError(f"stored zone index was built with cell size {built['cell_size']} and measure "
                         f"{built['measure']}, not {size} and {measure}")
    if built["version"] != _parcel_version(spark, base):
        raise ValueError("stored zone index was built from other parcels")
    return session.stored(spark, built["name"])


def overlap_from_stored_zone_index(spark: SparkSession, base: str, size: float = CELL_SIZE) -> DataFrame:
    """Overlay ranges on the stored parcel index; parcels are indexed only if no stored index fits them."""
    try:
        zidx = load_zone_index(spark, base, size)
    except (LookupError, ValueError):
        zidx = store_zone_index(spark, base, size)
    return overlap(range_index(spark, base, size), zidx).select("id_no", "wdpa_id", "total_area")


# ------------------------------------------------------------------------------------------------------------
# Staged run for chosen species


def species_overlap_all_staged(spark: SparkSession, base: str) -> DataFrame:
    """The staged overlay over every species that has range rows."""
    return species_overlap_staged(spark, base, tables.read_layer(spark, base, "species_ranges").select("id_no"))


def species_overlap_staged(spark: SparkSession, base: str, ids, stage_db: str = "species_stages",
                           size: float = CELL_SIZE, resume: bool = True, stop_after: str | None = None,
                           drop_scratch: bool = True) -> DataFrame:
    """Run the overlay for chosen species, storing each stage so a stopped run resumes where it stopped.

    ``ids``: a list of species ids, or a DataFrame with an ``id_no`` column.

    Only an unfinished run with the same species, cell size and input rows is resumed; otherwise a new run
    computes every stage. ``stop_after`` ends the run after the named stage (for tests and for splitting work
    across sessions). At the end the scratch stages that this process wrote are dropped; the result stays.
    """
    if not isinstance(ids, DataFrame):
        ids = spark.createDataFrame([(int(i),) for i in ids], "id_no long")
    inputs = (ids.select("id_no").distinct(), tables.read_layer(spark, base, "species_ranges"),
              tables.read_layer(spark, base, "protected_areas"))
    run_key = "|".join([str(size), *map(session.content_version, inputs)])
    record = f"run_of_{hashlib.sha1(run_key.encode()).hexdigest()}"
    last = session.stored(spark, record, stage_db) if resume else None
    run = last.first()["run"] if last is not None else None
    if run is None or session.stored(spark, f"result_{run}", stage_db) is not None:
        run = uuid.uuid4().hex
        session.store(spark.createDataFrame([(run,)], "run string"), spark, record, stage_db)

    def stage(name, build):
        have = session.stored(spark, f"{name}_{run}", stage_db)
        return have if have is not None else session.store(build(), spark, f"{name}_{run}", stage_db)

    pieces = stage("dissolved_cells", lambda: range_index(spark, base, size, ids=ids))
    if stop_after == "dissolved_cells":
        return pieces
    ridx = stage("range_index", lambda: pieces.select("id_no", *grid.INDEX_COLS))
    if stop_after == "range_index":
        return ridx
    pairs = stage("candidate_pairs", lambda: joins.cell_pairs(ridx, zone_index(spark, base, size)))
    if stop_after == "candidate_pairs":
        return pairs
    result = stage("result", lambda: joins.sum_overlap(pairs, scale=1e-6, out="total_area"))
    if drop_scratch:
        for name in ("dissolved_cells", "range_index", "candidate_pairs"):
            session.drop_stage(spark, f"{name}_{run}", stage_db)
    return result.select("id_no", "wdpa_id", "total_area")


def stage_legacy_formats(spark: SparkSession, base: str, database: str = "legacy") -> DataFrame:
    """Store the range cell index in the legacy row and columnar formats and read both back.

    With a Hive-enabled session these are SequenceFile and RCFile Hive tables. Without Hive support the
    SequenceFile copy is written through Hadoop's SequenceFile output format on the executors and the
    columnar copy is ORC, Hive's successor to RCFile. Returns the rows read back from the columnar copy,
    after checking that both copies hold exactly the same rows.
    """
    from ..sources import sinks

    idx = session.store(range_index(spark, base), spark, "range_cell_index").select(
        "id_no", "cell", "fully_covered", "area", "fragment")
    if sinks.has_hive(spark):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        seq = sinks.save_legacy(idx, f"{database}.range_cell_index_seq", "sequencefile")
        rc = sinks.save_legacy(idx, f"{database}.range_cell_index_rc", "rcfile")
    else:
        seq = sinks.save_sequencefile(idx, session.stage_path(spark, database, "range_cell_index_seq"))
        rc = sinks.save_columnar(idx, session.stage_path(spark, database, "range_cell_index_orc"))
    if seq.exceptAll(rc).limit(1).count() or rc.exceptAll(seq).limit(1).count():
        raise RuntimeError("SequenceFile and RCFile copies differ")
    return rc.select("id_no", "cell", "fully_covered", "area", "fragment")


def overlap_from_avro_layers(spark: SparkSession, base: str, size: float = CELL_SIZE) -> DataFrame:
    """Keep both layers as Avro directories with separate schema files, and run the overlay on nothing but these.

    The dissolved ranges, both cell indexes and the candidate pairs are stored as tables, and the result becomes the
    current version of its table.
    """
    made = f"{session.stage_root(spark)}/avro-layers-{uuid.uuid4().hex}"
    for name in ("species_ranges", "protected_areas"):
        avro.write_layer(tables.read_layer(spark, base, name), f"{made}/{name}", f"{made}/{name}.avsc", name)
    return overlap_of_avro_layers(spark, *(f"{made}/{name}" for name in ("species_ranges", "species_ranges.avsc", "protected_areas", "protected_areas.avsc")), size)


def overlap_of_avro_layers(spark: SparkSession, ranges: str, ranges_schema: str, zones: str, zones_schema: str,
                           size: float = CELL_SIZE) -> DataFrame:
    """The overlay of two Avro directories, each read under its own schema file."""
    range_layer = avro.read_layer(spark, ranges, ranges_schema)
    zone_layer = avro.read_layer(spark, zones, zones_schema)
    dissolved = session.store(range_index(spark, "", size, ranges=range_layer), spark, "avro_dissolved_ranges")
    range_cells = session.store(dissolved.select("id_no", *grid.INDEX_COLS), spark, "avro_range_cell_index")
    zone_cells = session.store(zone_index(spark, "", size, zones=zone_layer), spark, "avro_zone_cell_index")
    pairs = session.store(joins.cell_pairs(range_cells, zone_cells), spark, "avro_candidate_pairs")
    result = joins.sum_overlap(pairs, scale=1e-6, out="total_area")
    return session.store(result, spark, "avro_species_zone_overlap").select("id_no", "wdpa_id", "total_area")
