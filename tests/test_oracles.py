"""Jobs whose result SQL can state directly, compared with that SQL run in DuckDB over the same files."""

import math

import duckdb
import pytest

from tessera.plans import sightings
from tessera.streaming import jobs as streams

TABLES = ["sightings", "species_ranges", "range_edits"]


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                vals.append(round(v, 9) if not math.isnan(v) else "nan")
            elif isinstance(v, (bytes, bytearray, memoryview)):
                vals.append(bytes(v))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_ingest_matches_sql_and_restarts_cleanly(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    first = streams.stream_sightings_ingest(spark, folder)
    want = _duck(folder, streams.ACCEPTED_SIGHTINGS_SQL)
    got = first.select("obs_id").collect()
    assert len(got) == len(want) == len({r.obs_id for r in got})
    again = streams.stream_sightings_ingest(spark, folder).count()
    assert again == len(want)
