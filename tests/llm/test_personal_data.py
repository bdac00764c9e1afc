import random
import re

from tessera.llm import personal_data as pd_

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _base(text):
    out = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                  "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if ok:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_known_formats_match_plain_patterns(spark):
    # Made-up strings over the characters that matter to the formats.
    rng = random.Random(11)
    alphabets = ["0123456789 -.", "12.34.@a", "+1 ()-.2a", "a@b.c_%-", "é1.2😀@x"]
    texts = [None, "", "4111 1111 1111 1111", "x 4111-1111-1111-1111-0", "1.2.3.4.5.6.7.8", "a@b.c.@x.y", "1" * 50_000, "a." * 30_000,
             "+1 (017) 555-7713 é 10.0.0.256 010.1.1.1"]
    texts += ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(5, 60))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in docs.selectExpr("doc_id", "coalesce(text, '') as text").select(
        "doc_id", pd_._listed(pd_.known_formats(pd_.F.col("text"))).alias("s")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == ",".join(_base(t or "")), t


def test_contexts_find_identifiers_that_fail_the_checks(spark):
    # Made-up people and numbers.
    rows = [(i, f"some words here, phone: +1 555 010 {1000 + i} and the {i} end") for i in range(20)]
    rows += [(90, "call phone: 555-010-9999, please"), (91, "see the 123456789 end"), (92, None), (92, "phone: 12")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, rank int")
    got = pd_.find_personal_data(docs).collect()
    assert len(got) == len(rows)
    learnt = {r.doc_id: [tuple(s) for s in r.learnt] for r in got if r.learnt}
    assert learnt == {90: [(3, 12, 24)]}
    assert pd_.find_personal_data(docs.limit(0)).count() == 0
