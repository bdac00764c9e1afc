"""Mixing sources to target weights by repeating or thinning out whole documents.

Words are summed per source, each source gets a target and so a repetition rate, and every document is taken
floor(rate) times plus one more time with probability equal to the fraction.

The chance draws are seeded by hashes, so reruns agree. Draws of independent documents would leave a small
source with few long documents well off its target. Documents are therefore drawn from blocks ordered by size:
one hash-seeded start per block decides all its draws, each still with the exact probability, and the sizes
taken and left balance out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text import read_table, word_count

#: Documents drawn together; blocks keep a large source from meeting in one task.
BLOCK_DOCS = 2_000


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float) -> DataFrame:
    """``sizes(source, source_size, ...)`` plus ``target``: the words each source should contribute.

    Weights are dealt in turn to the sources in code-point order, NULL last. The targets share
    ``total_share`` times all words in proportion to the weights. None exceeds ``max_repeats`` times its
    source; what such a source leaves is shared again by weight among the others. With sources sorted by how
    soon they reach that bound, the full ones are a prefix, so running sums give the final share directly.

    The table has one row per source, so its ordering windows are small.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    t = sizes.withColumn("_w", F.element_at(cycle, (F.row_number().over(named) - 1) % len(weights) + 1))
    t = t.withColumn("_most", max_repeats * F.col("source_size")).withColumn("_full_at", F.col("_most") / F.col("_w"))
    by_bound = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before, onward = by_bound.rowsBetween(Window.unboundedPreceding, -1), by_bound.rowsBetween(0, Window.unboundedFollowing)
    every = by_bound.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = total_share * F.sum("source_size").over(every) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    t = t.withColumn("_share", left / F.sum("_w").over(onward))
    t = t.withColumn("_share", F.min(F.when(F.col("_share") <= F.col("_full_at"), F.struct("_full_at", "_share"))).over(every)["_share"])
    target = F.least(F.col("_most"), F.coalesce(F.col("_share") * F.col("_w"), F.col("_most")))
    return t.withColumn("target", target.cast("double")).drop("_w", "_most", "_full_at", "_share")


def repetition_plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
                    max_repeats: float = 2.0, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: the id, ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``copies``. NULL text has size 0; NULL is a source of its own; a source without any words is taken once as
    it is. Documents of equal size are ordered by id, and repeated rows are drawn one by one. An empty table
    gives an empty result.
    """
    sized = docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs")),
                             weights, total_share, max_repeats).withColumnRenamed("source", "_source")
    t = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    blocks = F.ceil(F.col("_docs") / BLOCK_DOCS)
    t = t.withColumn("_block", F.pmod(F.xxhash64("_id", F.lit(seed)), blocks))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    t = t.withColumn("_whole", F.floor(rate)).withColumn("_part", rate - F.floor(rate))
    order = Window.partitionBy("source", "_block").orderBy("size", "_id")
    start = F.pmod(F.xxhash64("source", "_block", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    place = F.row_number().over(order)
    extra = F.floor(start + place * F.col("_part")) - F.floor(start + (place - 1) * F.col("_part"))
    return t.withColumn("copies", (F.col("_whole") + extra).cast("long")).select(
        F.col("_id").alias(id_col), "source", "size", "source_size", "target", "copies")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as ``repetition_plan`` takes it.

    Rows that share an id are each taken as often as the one of them taken most, rows without an id likewise.
    """
    plan = repetition_plan(docs, id_col=id_col, **options)
    taken = plan.groupBy(F.col(id_col).alias("_taken_id")).agg(F.max("copies").alias("copies")).filter("copies > 0")
    taken = taken.select("_taken_id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
    return docs.join(taken, docs[id_col].eqNullSafe(taken["_taken_id"])).select(*[docs[c] for c in docs.columns])


def mixture_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the ``documents`` table: its size, its source's target and the words the mix takes."""
    plan = repetition_plan(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
