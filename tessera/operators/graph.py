"""Connected components of a graph held as DataFrames.

Every node points to a node of its component, at first itself. In each round the least target among a node's
neighbours is offered to the node and to the node it points to, and then each node takes over its target's
target. Whole regions thus join at once and the rounds grow with the logarithm of the longest path. Rounds run
until no target changes; each is checkpointed to the shared checkpoint folder so lineage stays short and a lost
executor only costs the current round.

Least values come from aggregates, not from ``least`` and ``coalesce`` on columns: Spark keeps what it knows of
such expressions across checkpoints, so that planning a round would cost more memory with every round before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)``, ``edges(src, dst)`` (undirected) -> ``(id, component)``, component = least id."""
    spark = nodes.sparkSession
    session.stage_root(spark)
    ways = F.array(F.struct(F.col("src"), F.col("dst")), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = edges.select(F.explode(ways).alias("way")).select("way.src", "way.dst")  # one pass over the edges
    labels = nodes.select("id", F.col("id").alias("label")).distinct().checkpoint()
    und = (und.filter(F.col("src") != F.col("dst")).distinct()
           .join(labels.select(F.col("id").alias("src")), "src", "left_semi")
           .join(labels.select(F.col("id").alias("dst")), "dst", "left_semi").checkpoint())
    while True:
        near = (und.join(labels.select(F.col("id").alias("src"), F.col("label").alias("offer")), "src")
                .groupBy("dst").agg(F.min("offer").alias("offer")))
        near = near.join(labels, near["dst"] == labels["id"])
        offers = near.select(F.explode(F.array("id", "label")).alias("id"), F.col("offer").alias("label"))
        step = labels.unionByName(offers).groupBy("id").agg(F.min("label").alias("label"))
        targets = step.select(F.col("id").alias("label"), F.col("label").alias("next"))
        new = step.join(targets, "label", "left").groupBy("id").agg(F.min("next").alias("label")).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")
