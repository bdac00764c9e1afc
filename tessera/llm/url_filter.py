"""URL allow and block lists looked up through Bloom filter cascades.

A rule is a host and a path prefix, such as ``example.net/en/``. It fits the host and all its subdomains when
the url's path starts with the rule's path; of several fitting rules the longest wins. A url can therefore be
judged by a short array of candidate keys: every suffix of its host joined to every directory of its path.

Whether a candidate is listed is answered by a cascade of Bloom filters instead of a join. The first level
encodes the listed keys. Over all candidate keys of the corpus, those it lets through by mistake are encoded in
the second level; the listed keys that the second level lets through by mistake go into the third, and so on
until no mistake is left. Every key of the corpus then gets the exact answer from whether the first level that
rejects it is an even or an odd one.

The filters are constants in the query plan. Their size follows the rule list and the few corpus keys that the
first level confuses with it, not the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from .text import lower_ascii, read_table

#: The site policy of the pages job: rule -> verdict.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Filters of one list may take this many 64-bit words in a plan (8 MiB).
MAX_WORDS = 1 << 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a url; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def candidate_keys(host: Column, path: Column, max_labels: int, max_depth: int) -> Column:
    """Keys of all rules that could fit, with up to ``max_labels`` host labels and ``max_depth`` slashes."""
    labels, parts = F.split(host, r"\."), F.split(path, "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels))),
                        lambda n: F.array_join(F.slice(labels, -n, n), "."))
    paths = F.transform(F.sequence(F.lit(1), F.least(F.size(parts) - 1, F.lit(max_depth))),
                        lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    return F.when((host != "") & path.startswith("/"), keys).otherwise(F.array().cast("array<string>"))


class BloomLevel:
    """One filter of a cascade, as an array of 64-bit words."""

    def __init__(self, keys: DataFrame, level: int, bits_per_key: int, probes: int):
        self.level, self.probes = level, probes
        self.n_words = max(1, -(-keys.count() * bits_per_key // 64))
        if self.n_words > MAX_WORDS:
            raise ValueError(f"a filter of {self.n_words * 8} bytes is too large for a plan; split the rule list")
        spots = keys.select(F.explode(F.array(*self._spots(F.col("key")))).alias("spot"))
        found = spots.groupBy((F.col("spot") / 64).cast("int").alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("spot") % 64).cast("int"))).alias("bits"))
        words = [0] * self.n_words
        for r in found.collect():
            words[r["word"]] = r["bits"]
        self.words = words

    def _spots(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.level), F.lit(i)), F.lit(self.n_words * 64)) for i in range(self.probes)]

    def contains(self, key: Column) -> Column:
        words = F.lit(self.words).cast("array<bigint>")
        hit = F.lit(True)
        for spot in self._spots(key):
            word = F.element_at(words, (spot / 64).cast("int") + 1)
            hit = hit & (F.call_function("getbit", word, (spot % 64).cast("int")) == 1)
        return hit


class Cascade:
    """Exact membership in ``listed(key)`` for every key of ``universe(key)``."""

    def __init__(self, listed: DataFrame, universe: DataFrame, bits_per_key: int = 32, probes: int = 8):
        first = BloomLevel(listed, 0, bits_per_key, probes)
        self.levels = [first]
        wrong = session.materialize(universe.filter(first.contains(F.col("key"))).distinct().join(listed, "key", "left_anti"))
        inside, outside = wrong, listed
        while not inside.isEmpty():
            level = BloomLevel(inside, len(self.levels), bits_per_key, probes)
            self.levels.append(level)
            inside, outside = session.materialize(outside.filter(level.contains(F.col("key")))), inside

    def contains(self, key: Column) -> Column:
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.contains(key), answer).otherwise(F.lit(level.level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: Mapping[str, str], url_col: str = "url", default: str = "allow", **filters) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the key columns of ``pages``.

    ``rules`` maps ``host/path/`` to a verdict; a rule's path must end in a slash. ``rule`` is NULL and the
    verdict is ``default`` where no rule fits, as for NULL urls and those without a scheme. Columns of
    ``pages`` with the names of the results are replaced. Repeated rows are judged alike; an empty table gives
    an empty result.
    """
    if any("/" not in r or not r.endswith("/") for r in rules):
        raise ValueError("a rule is a host and a path that ends in a slash")
    labels = max((r.split("/")[0].count(".") + 1 for r in rules), default=1)
    depth = max((r.count("/") for r in rules), default=1)
    host, path = host_and_path(F.col(url_col))
    keyed = pages.withColumns({"host": host, "path": path})
    keys = candidate_keys(F.col("host"), F.col("path"), labels, depth)
    universe = keyed.select(F.explode(keys).alias("key"))
    spark = pages.sparkSession
    rule, verdict = F.lit(None).cast("string"), F.lit(default)
    for answer in sorted(set(rules.values())):
        listed = spark.createDataFrame([(r,) for r in rules if rules[r] == answer], "key string")
        cascade = Cascade(listed, universe, **filters)
        fitting = F.filter(keys, cascade.contains)
        best = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"))))
        keyed = keyed.withColumn(f"_best_{answer}", best)
    answers = sorted(set(rules.values()))
    if answers:
        best = F.array_max(F.array(*[F.struct(F.col(f"_best_{a}.n"), F.col(f"_best_{a}.rule"), F.lit(a).alias("verdict")) for a in answers]))
        keyed = keyed.withColumn("_best", best)
        rule, verdict = F.col("_best.rule"), F.when(F.col("_best.rule").isNull(), F.lit(default)).otherwise(F.col("_best.verdict"))
    return keyed.withColumns({"rule": rule, "verdict": verdict}).drop("_best", *[f"_best_{a}" for a in answers])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every url of the ``pages`` table."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
