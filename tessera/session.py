"""Session helpers: stage storage under the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stage_root(spark: SparkSession) -> str:
    """The shared folder for stored stages and checkpoints.

    It is the ``spark.checkpoint.dir`` the cluster names. Only when none is set (a local session, as in
    tests) a fresh folder is made for this session and set as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = tempfile.mkdtemp(prefix="tessera-stages-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not _has_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _has_checkpoint_dir(spark: SparkSession) -> bool:
    return spark.sparkContext._jsc.sc().getCheckpointDir().isDefined()


def stage_path(spark: SparkSession, database: str, name: str) -> str:
    return f"{stage_root(spark)}/{database}/{name}"


#: Versions of stages that this process has written, by stage; only these are ever deleted.
_WRITTEN: dict[str, list[str]] = {}


def store(df: DataFrame, spark: SparkSession, name: str, database: str = "tessera",
          fmt: str = "parquet", compression: str = "snappy") -> DataFrame:
    """Store ``df`` as the new version of stage ``database.name`` and return a scan of what was written.

    Every call writes a folder of its own, so a result read earlier, or by another session, stays readable.
    The stage is registered as a temporary view named ``database__name`` so SQL users can reach it.
    """
    stage = stage_path(spark, database, name)
    path = f"{stage}/{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.format(fmt).option("compression", compression).save(path)
    _WRITTEN.setdefault(stage, []).append(path)
    out = spark.read.schema(df.schema).format(fmt).load(path)
    out.createOrReplaceTempView(f"{database}__{name}")
    return out


def _path(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stored(spark: SparkSession, name: str, database: str = "tessera", fmt: str = "parquet"):
    """The latest complete version of a stage, or ``None`` when there is none."""
    stage = stage_path(spark, database, name)
    hpath, fs = _path(spark, f"{stage}/*/_SUCCESS")
    complete = sorted(f.getPath().getParent().getName() for f in fs.globStatus(hpath) or [])
    return spark.read.format(fmt).load(f"{stage}/{complete[-1]}") if complete else None


def drop_stage(spark: SparkSession, name: str, database: str = "tessera") -> None:
    """Delete the versions of a stage that this process has written."""
    for path in _WRITTEN.pop(stage_path(spark, database, name), []):
        hpath, fs = _path(spark, path)
        fs.delete(hpath, True)
    spark.catalog.dropTempView(f"{database}__{name}")


def content_version(df: DataFrame) -> str:
    """A tag of the rows of ``df``, whatever their order: it changes when a row does."""
    row = df.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("h")).first()
    return f"{row['n']}:{row['h']}"


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured as the library expects (used by tests and examples)."""
    os.environ.setdefault("PYSPARK_PYTHON", "python")
    return (SparkSession.builder.master(f"local[{cores}]")
            .appName("tessera")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.driver.memory", "8g")
            .getOrCreate())


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor (once per Spark context).

    When the package is installed on the executors already this is harmless; otherwise a zip of it is
    added with ``addPyFile``, the same mechanism as ``--py-files``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tessera-code-")
    zpath = os.path.join(out_dir, "tessera.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in root:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join("tessera", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(zpath)
    _SHIPPED.add(key)


def folder_tag(base: str) -> str:
    """A short stable tag for an input folder, so stages built from different inputs never mix."""
    import hashlib

    place = base.rstrip("/") if "://" in base else os.path.abspath(base)
    return hashlib.sha1(place.encode()).hexdigest()[:10]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return a scan of it.

    Used for expensive intermediates that a job reads more than once: Spark does not reuse a subtree
    holding Python batch operators across two branches of a plan, so without this it would run twice.
    The checkpoint is reliable (it survives the loss of executors) and cuts the lineage.
    """
    stage_root(df.sparkSession)
    return df.checkpoint(eager=True)
