"""A training corpus from raw documents: judge quality, remove copies and benchmark text, mix the sources.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the ``labels`` and ``benchmark`` tables, and works
on all documents that the stage before it kept. ``run`` stores every stage as Parquet under the shared checkpoint
folder, so that a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera import session
from tessera.llm import decontamination, exact_dedup, mixing, near_dedup, quality
from tessera.llm.labels import held_out
from tessera.llm.text import read_table, without_ids


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Labels come from the original documents, which may have lost some by now."""
    labels = read_table(spark, folder, "labels").filter(~held_out())
    return quality.good_documents(docs, quality.learn_quality(read_table(spark, folder, "documents"), labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_ids(docs, exact_dedup.exact_duplicates(docs).filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_ids(docs, near_dedup.near_duplicates(docs, percent=80).filter("not kept"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_ids(docs, decontamination.benchmark_matches(docs, read_table(spark, folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The finished corpus, made from the ``documents`` table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    made = f"{session.stage_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{made}/{number}")
        docs = spark.read.parquet(f"{made}/{number}")
    return docs
