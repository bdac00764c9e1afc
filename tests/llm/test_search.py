import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _brute(docs, items, k):
    counts = [(i, Counter(_terms(t)), len(_terms(t))) for i, t in docs]
    counts = [c for c in counts if c[2]]
    n_docs, n_terms = len(counts), sum(c[2] for c in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, tf, n in counts:
            m = 75 + (25 * n * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((1000000000 * tf[t]) // (1000 * tf[t] + 12 * m))
                        for t in _terms(text) if t in tf)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("entries, items_each", [(1_000_000, 512), (700, 7)])
def test_ranking_equals_brute_force(spark, monkeypatch, entries, items_each):
    monkeypatch.setattr(search, "GROUP_ENTRIES", entries)
    monkeypatch.setattr(search, "GROUP_ITEMS", items_each)
    monkeypatch.setattr(search, "AHEAD", 4)
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(120)] + ["É", "é", "Übung", "x_y", "THE", "the", "3.5"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return rng.choice([" ", "\n", "--", "\x7f"]).join(rng.choices(vocabulary, weights, k=n))

    docs = [(0, None), (1, ""), (2, "... !"), (3, "w1"), (4, "w1")] + [(i, text(rng.choice([1, 5, 40, 300]))) for i in range(5, 700)]
    docs += [(i, docs[i % 50 + 5][1]) for i in range(700, 900)]  # equal scores
    items = [(0, None), (1, ""), (2, "unheard of"), (3, "w1 W1 w1")] + [(i, text(rng.choice([2, 12, 50]))) for i in range(4, 40)]
    got = search.rank_documents(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id int, text string, doc_id int"), k=8)
    assert sorted(tuple(r) for r in got.collect()) == _brute(docs, items, 8)


def test_empty_tables_and_shared_ids(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, "blue sky")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "fox"), (None, "fox"), ("a", "sky"), ("a", "fox")], "item_id string, text string")
    rows = [(r.item_id, r.rank, r.doc_id) for r in search.rank_documents(docs, items).collect()]
    assert sorted(rows, key=str) == sorted([(None, 1, 1), (None, 2, 1), (None, 3, None), ("a", 1, 1), ("a", 2, 1), ("a", 3, None), ("a", 1, 2)], key=str)
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
