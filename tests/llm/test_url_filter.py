import random

from tessera.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _judge(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:]
    path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
    fits = [r for r in rules for h, p in [(r[:r.index("/")], r[r.index("/"):])]
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, key=len, default=None)
    return host, path, best, rules[best] if best else "allow"


def test_verdicts_match_brute_force_even_with_poor_filters(spark):
    rng = random.Random(5)
    urls = [None, "", "no scheme.net/", "http://", "http://net", "HTTP://a.NET/x#y", "x://b.example.net/en", "x://net?/q",
            "http://example.com/de/a://b", "http://u.org/fr//", "http://xnet/", "http://a.net:80/", "http://.net/\nx?",
            "http://a.org/" + "fr/" * 3000]
    urls += ["".join(["http://", rng.choice(["", "a.", "m.b."]), rng.choice(["example.", "x"]), rng.choice(["net", "com", "org"]),
                      rng.choice(["", "/"]), rng.choice(["en/", "de/", "fr/", "en"]), str(rng.randrange(99))]) for _ in range(500)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    want = {(i, *_judge(u, RULES)) for i, u in enumerate(urls)}
    for options in ({}, {"bits_per_key": 3, "probes": 1}):
        got = url_filter.judge_urls(pages, RULES, **options).select("page_id", "host", "path", "rule", "verdict")
        assert {tuple(r) for r in got.collect()} == want
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(3000).selectExpr("cast(id as string) as key")
    listed = spark.range(0, 3000, 7).selectExpr("cast(id as string) as key")
    cascade = url_filter.Cascade(listed, universe, bits_per_key=2, probes=1)
    assert len(cascade.levels) > 2
    found = universe.filter(cascade.contains(universe.key)).collect()
    assert sorted(int(r.key) for r in found) == list(range(0, 3000, 7))
