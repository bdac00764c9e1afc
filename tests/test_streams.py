"""Streams over several files, with a stop between them and rows that arrive late."""

import datetime
import random

import numpy as np
import pandas as pd
import pytest

from tessera import session
from tessera.sources import tables
from tessera.streaming import entries, jobs


def _arrivals(spark, folder, rows):
    """Add a file of made-up sightings: id, day observed, day received, lat."""
    start = datetime.datetime(2015, 1, 1, tzinfo=datetime.timezone.utc)
    day = lambda n: start + datetime.timedelta(days=n)
    full = [(i, 1, 5, None, day(seen), day(got), 10.0, lat, None, None, 1, None) for i, seen, got, lat in rows]
    spark.createDataFrame(full, tables.SIGHTINGS).coalesce(1).write.mode("append").parquet(f"{folder}/sightings.parquet")


def test_late_rows_are_quarantined_and_restarts_add_only_new_files(spark, tmp_path):
    folder = str(tmp_path)
    _arrivals(spark, folder, [(1, 0, 0, 1.0), (2, 40, 40, 1.0), (2, 40, 40, 1.0), (3, 41, 41, 95.0)])
    assert sorted(r.obs_id for r in jobs.stream_sightings_ingest(spark, folder).collect()) == [1, 2]
    _arrivals(spark, folder, [(4, 60, 60, 1.0)])
    _arrivals(spark, folder, [(5, 41, 61, 1.0), (6, 20, 61, 1.0), (2, 40, 40, 1.0)])  # 5 is 20 days late, 6 is 41
    assert sorted(r.obs_id for r in jobs.stream_sightings_ingest(spark, folder).collect()) == [1, 2, 4, 5]
    root = session.stage_path(spark, "streams", f"sightings_ingest_{session.folder_tag(folder)}")
    rejected = {r.obs_id: r.reason for r in spark.read.parquet(f"{root}/quarantine").collect()}
    assert rejected == {3: "latitude out of range", 6: "received more than 21 days late"}


class _State:
    """Stands in for Spark's handle to one device's state."""

    def __init__(self):
        self.exists, self.get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_changes_of_late_fixes_add_up_to_the_entries_of_the_whole_track():
    rng, late = random.Random(8), 20
    for _ in range(50):
        fixes = [(t := rng.randrange(300), k, t + rng.randrange(late + 1), rng.sample(["a", "b", "c"], rng.randrange(3))) for k in range(60)]
        fixes.sort(key=lambda f: f[2])
        fixes += fixes[-1:]  # sent twice
        state, total = _State(), {}
        for first in range(0, len(fixes), 7):
            part = pd.DataFrame(fixes[first:first + 7], columns=["observed", "obs_id", "received", "zones"])
            for changes in entries.track_device(late)((5,), iter([part]), state):
                for row in changes.itertuples(index=False):
                    total[row[1:4]] = total.get(row[1:4], 0) + row[4]
            assert len([f for f in state.get[1] if f[0] < state.get[0] - late]) <= 1
        ordered = sorted((f[0], f[1], set(f[3])) for f in {f[1]: f for f in fixes}.values())
        want = {(z, now[1], now[0]) for before, now in zip(ordered, ordered[1:]) for z in now[2] - before[2]}
        assert {k for k, n in total.items() if n} == want and set(total.values()) <= {0, 1}


def _edit(spark, folder, edit_id, objectid, op, day):
    """Add a file with one made-up range edit."""
    at = datetime.datetime(2015, 1, day, tzinfo=datetime.timezone.utc)
    row = (edit_id, objectid, edit_id, op, 1, 1, 1, bytearray(b"new"), at)
    spark.createDataFrame([row], tables.RANGE_EDITS).coalesce(1).write.mode("append").parquet(f"{folder}/range_edits.parquet")


def test_edits_merge_across_restarts_without_rewriting_the_layer_per_file(spark, tmp_path, monkeypatch):
    folder = str(tmp_path)
    ranges = [(i, 7, None, 1, 1, 1, None, None, None, bytearray(b"old")) for i in (1, 2, 3)]
    spark.createDataFrame(ranges, tables.SPECIES_RANGES).write.parquet(f"{folder}/species_ranges.parquet")
    batches, write = [], jobs.write_batch
    monkeypatch.setattr(jobs, "write_batch", lambda df, *a: batches.append(df.count()) or write(df, *a))
    found = lambda: {r.objectid: r.id_no for r in jobs.stream_range_edit_merge(spark, folder).collect()}
    for edit in ((11, 1, "upsert", 5), (12, 2, "delete", 5), (13, 4, "upsert", 5)):
        _edit(spark, folder, *edit)
    assert found() == {1: 11, 3: 7, 4: 13}
    assert batches == [3]
    _edit(spark, folder, 14, 1, "delete", 4)  # older than the edit that decided
    _edit(spark, folder, 15, 4, "delete", 6)
    assert found() == {1: 11, 3: 7}
    assert batches == [3, 2]
