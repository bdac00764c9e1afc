"""Growth of protection, choice of further cells, and groups of sightings, against plain loops and hand cases."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators import clusters
from tessera.plans import sightings
from tessera.sources import tables


def _layers(spark, folder, ranges, zones):
    """Write a folder with made-up ranges (species, shape) and parcels (id, year, shape)."""
    for name, rows, kinds in (("species_ranges", [(i, *r, 1, 1, 1) for i, r in enumerate(ranges)], "objectid long, id_no long, shape binary, presence int, origin int, seasonal int"),
                              ("protected_areas", [(i, str(i), *z) for i, z in enumerate(zones)], "wdpa_id long, wdpa_pid string, status_yr int, geom binary")):
        given = spark.createDataFrame(rows, kinds)
        full = given.select(*(F.col(c.name) if c.name in given.columns else F.lit(None).cast(c.dataType).alias(c.name) for c in tables.SCHEMAS[name]))
        full.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _plain_choice(gaps, need):
    need, chosen, steps = {s: n for s, n in need.items() if n > 0}, set(), []
    while True:
        count = {}
        for (s, c) in gaps:
            if s in need and need[s] > 0 and c not in chosen:
                count[c] = count.get(c, 0) + 1
        if not count:
            return steps
        cell = min(count, key=lambda c: (-count[c], c))
        held = [s for (s, c) in gaps if c == cell and need.get(s, 0) > 0]
        for s in held:
            need[s] -= gaps[s, cell]
        chosen.add(cell)
        steps.append((len(steps) + 1, cell, len(held), sum(need[s] <= 0 for s in held), sum(gaps[s, cell] for s in held)))


def test_linked_points_equal_brute_force(spark):
    rng, d = random.Random(6), 0.25
    rows = [(i, rng.randrange(3), rng.uniform(-3, 3), rng.uniform(-3, 3)) for i in range(100, 500)]
    rows += [(i, 1, rng.uniform(0, 0.1), rng.uniform(0, 0.1)) for i in range(500, 900)]  # one crowded cell
    rows += [(900, 4, 0.0, 0.0), (901, 4, 0.25, 0.0), (902, 4, 0.5, 0.0), (903, 4, 0.5, 0.2500001), (904, 4, -0.15, -0.2), (905, 4, 0.0, 0.0)]
    label = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for i, k, x, y in rows:
            least = min(label[j] for j, l, u, v in rows if k == l and math.hypot(x - u, y - v) <= d)
            if least < label[i]:
                label[i], changed = least, True
    got = clusters.linked_points(spark.createDataFrame(rows, "id long, k long, x double, y double"), "k", d)
    assert {r.id: r.group for r in got.collect()} == label
