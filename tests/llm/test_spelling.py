import random
from collections import Counter

import pytest

from tessera.llm import spelling


def _one_edit(word, alphabet):
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cut if b} | {a + c + b[1:] for a, b in cut if b for c in alphabet} | {a + c + b for a, b in cut for c in alphabet}) - {word}


def _brute(counts, min_length, min_count):
    counts = {w: n for w, n in counts.items() if w and len(w) >= min_length and n >= min_count}
    alphabet = {c for w in counts for c in w}
    near = {w: _one_edit(w, alphabet) & set(counts) for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts[form[w]] if form[w] else None))
    return out


@pytest.mark.parametrize("chunk, min_length", [(300_000, 5), (50, 1)])
def test_variants_equal_brute_force(spark, monkeypatch, chunk, min_length):
    monkeypatch.setattr(spelling, "CHUNK", chunk)
    rng = random.Random(8)
    words = ["aaaaa", "aaaaaa", "aaaaaaa", "abcde", "bcdef", "abcdef", "élève", "eleve", "elève", "x" * 300, "x" * 299 + "y", "\U0001F600" * 5, "\U0001F600" * 6]
    for letters, sizes in (("ab", (5, 6, 7, 8)), ("abé", (1, 2, 3, 4, 5)), ("abcdefghij", (5, 6, 9, 12))):
        words += ["".join(rng.choices(letters, k=rng.choice(sizes))) for _ in range(250)]
    for word in words[-250:]:
        at = rng.randrange(len(word))
        words += [word[:at] + rng.choice(["", "z", word[at] * 2]) + word[at + 1:]]
    rows = [(w, 1) for w in words for _ in range(rng.choice([1, 2, 3, 3, 4, 7, 20]))] + [(None, 1), ("", 1)] * 4
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int").repartition(5), min_length=min_length)
    assert {tuple(r) for r in got.collect()} == _brute(Counter(w for w, _ in rows), min_length, 3)


def test_empty_vocabulary(spark):
    rows = spark.createDataFrame([("rare words",), (None,)], "text string").selectExpr("1 as doc_id", "text")
    words = spelling.letter_words(rows)
    assert [r.word for r in words.collect()] == ["rare", "words"]
    assert spelling.spelling_variants(words).count() == 0
