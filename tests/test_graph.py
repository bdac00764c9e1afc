"""Connected components of graphs with long paths."""

from tessera.operators import graph


def test_long_paths_end_in_few_rounds(spark, monkeypatch):
    # two paths whose ids jump up and down along the way, and a node without links
    ids = [(i * 7919) % 1009 for i in range(1009)]
    paths = (ids[:200], ids[200:])
    links = [pair for path in paths for pair in zip(path, path[1:])]
    frame = type(spark.range(1))
    stored, checkpoint = [], frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: stored.append(1) or checkpoint(df, *a))
    got = graph.connected_components(spark.createDataFrame([(i,) for i in [*ids, 5000]], "id long"),
                                     spark.createDataFrame(links, "src long, dst long"))
    assert {r["id"]: r["component"] for r in got.collect()} == {5000: 5000} | {i: min(path) for path in paths for i in path}
    assert len(stored) <= 12


def test_links_to_unknown_nodes_are_left_out(spark):
    nodes = spark.createDataFrame([(2,), (3,), (3,)], "id long")
    links = spark.createDataFrame([(1, 2), (1, 3), (3, 3)], "src long, dst long")
    assert sorted(map(tuple, graph.connected_components(nodes, links).collect())) == [(2, 2), (3, 3)]
