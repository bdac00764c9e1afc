import random
import re

import numpy as np
import pytest

from tessera.llm import near_dedup


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    sets, label = [_set(t) for _, t in rows], {i: i for i, _ in rows}
    pairs = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in pairs:
            label[rows[a][0]] = label[rows[b][0]] = min(label[rows[a][0]], label[rows[b][0]])
    return {(i, len(s), label[i], label[i] == i) for (i, _), s in zip(rows, sets)}


def test_components_match_all_pairs(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One two", "one TWO", "É", "é"]
    for _ in range(12):
        text = rng.choices(vocabulary, k=rng.choice([6, 60, 300]))
        for _ in range(rng.choice([1, 3, 25])):  # a chain of edits drifts away from its start
            text = list(text)
            for _ in range(len(text) // 150 + 1):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            texts.append(" ".join(text))
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(i, texts[k]) for i, k in enumerate(order)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component int")
    got = near_dedup.near_duplicates(docs).collect()
    assert {tuple(r)[:4] for r in got} == _components(rows)


@pytest.mark.parametrize("block_bytes", [near_dedup.BLOCK_BYTES, 100_000])
def test_large_group_around_the_threshold(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", block_bytes)
    rng = random.Random(7)
    base, texts = [f"w{i}" for i in range(120)], []
    for k in range(1500):  # copies with one to four changed words lie on both sides of the threshold
        text = list(base)
        for _ in range(rng.choice([2, 2, 3, 3, 3, 4])):
            text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(text))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets, label = [_set(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if label[a] != label[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                    low, high = sorted((label[a], label[b]))
                    label = [low if x == high else x for x in label]
    assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()} == dict(enumerate(label))


def test_rows_that_share_ids_go_by_their_text(spark):
    text = [f"w{i}" for i in range(60)]
    other = [f"v{i}" for i in range(60)]
    rows = [(1, " ".join(text)), (1, " ".join(other)), (2, " ".join(other + ["end"])), (3, " ".join(text)), (3, " ".join(text)), (None, " ".join(text))]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 1), (3, 1)]


def test_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bands_follow_the_threshold():
    assert near_dedup.band_rows(85) == 5 and near_dedup.band_rows(80) == 4
    for percent in range(20, 100):
        rows = near_dedup.band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** (near_dedup.MINIMA // rows) < 1e-6


def test_estimate_is_corrected_for_chance():
    rng = np.random.default_rng(1)
    common, own = rng.integers(0, 1 << 63, 900, dtype=np.uint64), rng.integers(0, 1 << 63, (2, 50), dtype=np.uint64)
    packed = [np.frombuffer(near_dedup._pack(near_dedup._minima(np.concatenate([common, o]))), np.uint64)[None] for o in own]
    assert abs(near_dedup.estimated_similarity(*packed)[0] - 0.9) < 0.1
