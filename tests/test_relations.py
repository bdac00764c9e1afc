"""Relations decided cell by cell equal those of the whole shapes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import shapes
from tessera.operators import joins


def box(x0, y0, x1, y1):
    return np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1]], dtype=float)


LEFT = {"wide": [box(0, 0, 5, 4)], "holed": [box(0, 0, 5, 4), box(1, 1, 4, 3)[::-1]], "slanted": [np.array([[0, 0], [5, 4], [0, 4]], dtype=float)],
        "small": [box(2.25, 1.25, 2.5, 1.5)]}
RIGHT = {"same": [box(0, 0, 5, 4)], "beside": [box(5, 1, 7, 2)], "corner": [box(5, 4, 6, 5)], "in hole": [box(1, 1, 4, 3)], "below": [np.array([[0, 0], [5, 0], [5, 4]], dtype=float)],
         "across": [box(4.5, -1, 6, 6)], "within": [box(2.125, 1.125, 2.75, 1.75)], "far": [box(20, 20, 21, 21)]}


def test_pairs_of_a_crowded_cell_are_dealt_over_tasks(spark):
    a = spark.range(300).select(F.col("id").alias("a"), F.when(F.col("id") < 290, 7).otherwise(8).alias("cell"))
    b = spark.range(400).select(F.col("id").alias("b"), F.lit(7).alias("cell"))
    pairs = joins.join_in_cells(a, b, F.col("a") <= F.col("b")).withColumn("task", F.spark_partition_id())
    found = pairs.agg(F.count("*").alias("n"), F.countDistinct("a", "b").alias("distinct"), F.countDistinct("task").alias("tasks")).first()
    assert found["n"] == found["distinct"] == sum(400 - k for k in range(290))
    assert found["tasks"] > 1
