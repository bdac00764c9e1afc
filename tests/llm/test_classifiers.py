import random

import numpy as np

from tessera.llm import quality, toxicity
from tessera.llm.labels import held_out


def _within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b)))
    return a == b or a[k + 1:] == b[k + 1:] or a[k:] == b[k + 1:] or a[k + 1:] == b[k:]


def test_automaton_accepts_exactly_one_edit():
    rng = random.Random(1)
    terms = ["abcab", "abcde", "bca", "ccccc", "abcabc"]
    automaton = toxicity.SpellingAutomaton(terms)
    words = ["".join(rng.choices("abcdex", k=rng.randrange(1, 8))) for _ in range(4000)] + terms
    chars = toxicity._code_points(" ".join(words))
    begin, _, value = automaton.find(chars)
    got = dict(zip(begin.tolist(), value.tolist()))
    at = 0
    for w in words:
        near = w in terms or any(len(t) >= toxicity.FUZZY_FROM and _within_one_edit(w, t) for t in terms)
        assert (at in got) == near, w
        if near:
            assert got[at] % 2 == (w not in terms)
            assert w not in terms or terms[got[at] // 2] == w
        at += len(w) + 1


def _corpus(spark, bad):
    """Made-up documents; every fourth one is labelled and contains what ``bad`` returns."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("aeiounrst", k=5)) for _ in range(300)]
    rows = []
    for i in range(800):
        text = rng.choices(vocabulary, k=rng.randrange(20, 80))
        rows.append((i, " ".join(bad(text, rng) if i % 4 == 0 else text), int(i % 4 == 0), 0.0))
    return spark.createDataFrame(rows, "doc_id long, text string, label int, score double")


def _held_out_accuracy(docs, scored, flip=False):
    rows = scored.withColumnRenamed("score", "s").join(docs.filter(held_out()), "doc_id").toPandas()
    return float((((rows.s >= 0.5) != flip) == (rows.label == 1)).mean())


def test_toxic_terms_are_learnt_and_found_misspelled(spark):
    docs = _corpus(spark, lambda text, rng: [*text, rng.choice(["gruzzle", "gruzle"]), "blarfed"])
    lexicon = toxicity.learn_lexicon(docs, docs.filter(~held_out()).select("doc_id", "label"), label_col="label")
    assert _held_out_accuracy(docs, toxicity.score_toxicity(docs, lexicon)) > 0.97
    plain, quoted, fine = lexicon.scores(["you gruzzlee blarfed", 'they said "gruzzle" and "blarfed" then', None])
    assert plain > quoted > fine


def test_noise_is_told_from_prose(spark):
    docs = _corpus(spark, lambda text, rng: [w.upper() + "!!" for w in text])
    model = quality.learn_quality(docs, docs.filter(~held_out()).select("doc_id", "label"), label_col="label")
    assert _held_out_accuracy(docs, quality.score_quality(docs, model)) > 0.97


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "word " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for table, n in ((docs, 3), (docs.limit(0), 0)):
        for scored in (quality.score_quality(table, quality.learn_quality(table, labels)),
                       toxicity.score_toxicity(table, toxicity.learn_lexicon(table, labels))):
            rows = scored.collect()
            assert len(rows) == n and all(np.isfinite(r.score) and 0 <= r.score <= 1 for r in rows)
