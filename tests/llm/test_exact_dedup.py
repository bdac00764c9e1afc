import hashlib
import random

from tessera.llm import exact_dedup


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_groups_match_brute_force_with_colliding_hashes(spark):
    rng = random.Random(3)
    texts = [None, "", "É", "é", "A b", "a B", "long " * 20_000] + ["".join(rng.choices("abAB", k=3)) for _ in range(200)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(500, "A b", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(_lower(t), []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for bits in (64, 3):
        got = exact_dedup.exact_duplicates(docs, bucket_capacity=5, hash_bits=bits)
        assert {tuple(r) for r in got.collect()} == want


def test_empty_table(spark):
    assert exact_dedup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_directory_splits_only_overfull_buckets():
    sizes = {0: 3, 1: 3, 2: 1, 7: 1}
    assert dict(exact_dedup.split_buckets(sizes, capacity=4, max_depth=3)) == {0: 0, 1: 1, 2: 2, 7: 4}
    assert set(dict(exact_dedup.split_buckets(sizes, capacity=99, max_depth=3)).values()) == {0}


def test_documents_are_found_only_in_the_bucket_their_slot_names(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {i % 50}") for i in range(200)], "doc_id long, text string")
    whole = exact_dedup.split_buckets
    monkeypatch.setattr(exact_dedup, "split_buckets", lambda *a, **k: whole(*a, **k)[::2])  # half the slots lead nowhere
    got = exact_dedup.exact_duplicates(docs, bucket_capacity=5)
    assert got.count() == 100 and {r.group_size for r in got.collect()} == {4}


def test_buckets_own_ranges_of_hashes_within_their_capacity(spark):
    hashed = spark.range(5000).selectExpr("xxhash64(id) as _hash").selectExpr("_hash", f"cast(shiftrightunsigned(_hash, {64 - exact_dedup.MAX_DEPTH}) as int) as _slot")
    directory = exact_dedup.build_directory(hashed, 300)
    held = {r["_bucket"]: r for r in hashed.join(directory, "_slot").groupBy("_bucket").agg({"_hash": "count", "_slot": "max"}).collect()}
    assert sum(r["count(_hash)"] for r in held.values()) == 5000 and max(r["count(_hash)"] for r in held.values()) <= 300
    firsts = sorted(held)
    assert all(held[a]["max(_slot)"] < b for a, b in zip(firsts, firsts[1:]))
