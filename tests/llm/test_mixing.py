import pytest

from tessera.llm import mixing


def _targets(sizes, weights, share, most):
    """Shares the excess of full sources again and again, as one would by hand."""
    target, open_, left = {}, dict(enumerate(sizes)), share * sum(sizes)
    while open_:
        unit = left / sum(weights[k % len(weights)] for k in open_)
        full = [k for k, s in open_.items() if unit * weights[k % len(weights)] > most * s]
        if not full:
            return target | {k: unit * weights[k % len(weights)] for k in open_}
        for k in full:
            target[k] = most * open_.pop(k)
            left -= target[k]
    return target


def test_targets_and_taken_words(spark):
    words = [400, 1500, 90, 2500, 700]
    names = ["a", "b", "c", "d", None]
    rows = [(k * 10_000 + i, "w " * (i % 7), n) for k, n in enumerate(names) for i in range(words[k])] + [(-1, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.repetition_plan(docs).toPandas()
    assert len(plan) == len(rows) and plan.copies.max() <= 2
    plan["source"] = plan.source.fillna("~")
    by = plan.assign(taken=plan["size"] * plan.copies).groupby("source").agg(
        {"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by["size"] == by.source_size).all()
    want = _targets(by["size"].tolist(), [3, 1, 2], 1.5, 2.0)
    assert by.target.tolist() == pytest.approx([want[k] for k in range(len(words))])
    assert ((by.taken - by.target).abs() <= 12).all()
    again = mixing.repetition_plan(docs.repartition(5)).toPandas()
    assert sorted(zip(plan.doc_id, plan.copies)) == sorted(zip(again.doc_id, again.copies))


def test_mixed_rows_follow_the_plan(spark):
    rows = [(i, "a b c", f"s{i % 3}", i) for i in range(60)] + [(7, "a b c", "s1", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    copies = {}
    for r in mixing.repetition_plan(docs).collect():
        copies[r.doc_id] = max(copies.get(r.doc_id, 0), r.copies)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(copies[r[0]] for r in rows)


def test_empty_table_and_no_words(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix_documents(spark.createDataFrame([], schema)).count() == 0
    assert mixing.mix_documents(spark.createDataFrame([(1, None, None), (2, " ", "a")], schema)).count() == 2
