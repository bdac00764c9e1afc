import random

from tessera.llm import decontamination as dc


def _distance(a, b):
    """Least edits between ``a`` and any part of ``b``."""
    row = [0] * (len(b) + 1)
    for i, c in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return min(row)


def _edited(text, edits, rng):
    chars = list(text)
    for _ in range(edits):
        k = rng.randrange(len(chars))
        chars[k:k + 1] = rng.choice([[], [rng.choice("xyz")], [chars[k], "q"]])
    return "".join(chars)


def test_matches_equal_alignment_of_every_pair(spark):
    rng = random.Random(6)

    def prose(n):
        return " ".join("".join(rng.choices("aeinrst", k=rng.randrange(2, 7))) for _ in range(n))

    items = [(k, prose(n)) for k, n in enumerate((12, 18, 20, 22, 25))] + [(90, None), (91, "short")]
    rows = [(0, None), (1, ""), (2, "short"), (3, items[1][1]), (4, prose(9000) + "\n " + items[2][1].upper().replace(" ", " \n"))]
    for i in range(5, 45):
        item = rng.choice(items[:5])[1]
        rows.append((i, f"{prose(rng.randrange(30))} {_edited(item, rng.randrange(16), rng)} {prose(rng.randrange(30))}".strip()))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, item_id int")
    got = {(r.doc_id, r.item_id): r for r in dc.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    want, texts = set(), dict(rows)
    for item, text in items[:5]:
        parts = dc.Passages([(item, text)])
        for i, t in rows:
            low = " ".join((t or "").lower().split())
            if any(_distance("".join(map(chr, p)), low) <= k for p, k in zip(parts.chars, parts.edits)) if i != 4 else item == 2:
                want.add((i, item))
    assert set(got) == want and len(want) > 15
    row = got[(4, 2)]
    assert row.edits == 0 and texts[4][row.start:row.stop].lower().split() == items[2][1].split()


def test_quotes_from_anywhere_in_a_long_item(spark):
    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choices("aeinrst", k=rng.randrange(2, 7))) for _ in range(n))

    item, size = prose(70), dc.PASSAGE
    quotes = [item[k:k + size] for k in range(len(item) - size + 1)]
    texts = [text for q in quotes for text in (f"{prose(30)} {q} {prose(30)}", q + prose(30), prose(30) + q)] + [prose(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dc.benchmark_matches(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id for r in got} == set(range(len(texts) - 1))


def test_edits_spread_over_a_long_stretch():
    """120 characters with 9 edits are found wherever the edits lie."""
    rng = random.Random(9)
    item = "".join(rng.choices("abcdefghijklmnop ", k=300))
    parts = dc.Passages([(1, item)])
    for _ in range(200):
        start = rng.randrange(181)
        text = list(item[start:start + 120])
        for k in rng.sample(range(120), 9):
            text[k] = "z"
        chars, _ = dc.normalised("".join(text))
        passages, diagonals = parts.candidates(chars).T
        assert list(parts.align(passages, chars, diagonals))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a" * 100)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a" * 100)], "item_id long, text string")
    assert dc.benchmark_matches(docs, items).count() == 1
    assert dc.benchmark_matches(docs.limit(0), items).count() == 0
    assert dc.benchmark_matches(docs, items.limit(0)).count() == 0
