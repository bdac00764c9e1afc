import random
import re

from tessera.llm import repeats


def _brute(rows, size=20):
    seen, out = set(), set()
    for i, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for s in range(len(words) - size + 1):
            window = tuple(words[s:s + size])
            if window in seen:
                gone.update(range(s, s + size))
            seen.add(window)
        out.add((i, " ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone)))
    return out


def test_kept_words_match_brute_force(spark):
    rng = random.Random(4)
    few, many = ["a", "b"], [f"w{i}é" for i in range(3000)]
    passages = [rng.choices(many, k=n) for n in (19, 20, 21, 34, 60, 200)] + [rng.choices(few, k=40), ["x"] * 70]
    rows = [(-1, None), (-2, ""), (-3, "one\x0btwo\n")]
    for i in range(150):
        words = []
        for _ in range(rng.randrange(1, 6)):
            words += rng.choices(many, k=rng.randrange(30))
            p = rng.choice(passages)
            words += p if rng.random() < 0.6 else p[rng.randrange(len(p)):]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(words)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, place int")
    assert {tuple(r) for r in repeats.remove_repeats(docs.repartition(4)).collect()} == _brute(rows)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    assert sorted(r.n_removed for r in repeats.remove_repeats(docs).collect()) == [0, 0, 30]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_rows_that_share_ids_keep_their_own_words(spark):
    copied, unique = (" ".join(f"{c}{i}" for i in range(40)) for c in "cu")
    rows = [(1, copied), (2, copied), (2, unique), (None, copied), (None, unique + " end")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 9, r.text) for r in got) == [(1, copied), (2, ""), (2, unique), (9, ""), (9, "end")]
