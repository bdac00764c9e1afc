r"""Personal data in text: checked formats, and further identifiers found through the contexts they share.

E-mail addresses, IP addresses, payment card numbers and phone numbers with a country code are found by format
and checked (number ranges, Luhn digit, digit counts). They are the seeds of a bootstrapped search:

* Every run of words holding digits or ``@`` is an instance; the word in front of it is its lexical pattern.
  Runs that contain a checked identifier are seeds of that kind.
* Patterns and instances form a graph. A pattern scores by the share of all its occurrences in the corpus that
  lead to high-scoring instances, and an unchecked instance scores by its best pattern. Scores are passed back and
  forth for a few rounds.
* Unchecked instances behind patterns of high confidence are reported as identifiers of that kind. A common
  word such as "the" never qualifies, as it mostly leads elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from .text import read_table

KINDS = ("email", "ip", "card", "phone")
#: Formats as possessive patterns that start only where a match can start, so each text is read once:
#: without that, a long run of digits or letters would be tried again from each of its characters.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$"
_SPACE, _WORD = r"\x20\x09-\x0D", r"[^\x20\x09-\x0D]"
#: Words with a digit or an @, together with more such words behind single blanks.
INSTANCE = rf"(?<!{_WORD}){_WORD}*[0-9@]{_WORD}*+(?:\x20{_WORD}*[0-9@]{_WORD}*+)*+"

_SPAN = "struct<start:bigint,end:bigint,found:string,before:string>"


def matches(text: Column, pattern: str) -> Column:
    """All matches in order: ``array<struct<start, end, found, before>>``, ``before`` being the text since the last.

    Positions are code points, the end exclusive. They are summed up from the lengths of the matches and of the
    pieces between them.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("piece"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("out"))

    def step(acc, x):
        start = acc["at"] + F.length(x["piece"])
        end = start + F.coalesce(F.length(x["found"]), F.lit(0))
        one = F.struct(start.alias("start"), end.alias("end"), x["found"].alias("found"), x["piece"].alias("before"))
        return F.struct(end.alias("at"), F.when(x["found"].isNull(), acc["out"]).otherwise(F.concat(acc["out"], F.array(one))).alias("out"))

    return F.when(text.rlike(pattern), F.aggregate(pairs, none, step, lambda acc: acc["out"])).otherwise(F.array().cast(f"array<{_SPAN}>"))


def passes_luhn(digits: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total, i):
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(places, F.lit(0), add) % 10 == 0


def checked(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return {"email": F.lit(True), "ip": found.rlike(IP_PARTS), "phone": F.length(digits).between(9, 15),
            "card": F.length(digits).between(13, 19) & passes_luhn(digits)}[kind]


def known_formats(text: Column) -> Column:
    """Checked identifiers as ``array<struct<rank, start, end>>``, by kind and start; ``rank`` numbers ``KINDS``."""

    def of_kind(rank, kind):
        good = F.filter(matches(text, FORMATS[kind]), lambda m: checked(kind, m["found"]))
        return F.transform(good, lambda m: F.struct(F.lit(rank).alias("rank"), m["start"].alias("start"), m["end"].alias("end")))

    return F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(KINDS)])


def instances(text: Column, spans: Column) -> Column:
    """Identifier-like runs of words: ``array<struct<start, end, found, pattern, rank>>``.

    Punctuation around the run is left out. ``pattern`` is the lower-cased word in front of it, ``rank`` the kind
    of the first checked span inside it, NULL without one.
    """
    def describe(m):
        lead = F.length(F.regexp_extract(m["found"], r"^[^\p{L}0-9+(]*", 0))
        core = F.regexp_extract(m["found"], r"(?s)[\p{L}0-9+(](?:.*[\p{L}0-9)])?", 0)
        start = m["start"] + lead
        end = start + F.length(core)
        inside = F.filter(spans, lambda s: (s["start"] < end) & (s["end"] > start))
        before = F.rtrim(F.translate(m["before"], "\t\n\x0b\x0c\r", " " * 5))
        return F.struct(start.alias("start"), end.alias("end"), core.alias("found"),
                        F.lower(F.substring_index(before, " ", -1)).alias("pattern"), F.try_element_at(inside, F.lit(1))["rank"].alias("rank"))

    return F.transform(matches(text, INSTANCE), describe)


def confident_patterns(found: DataFrame, word_counts: DataFrame, rounds: int = 3, confidence: float = 0.5,
                       min_instances: int = 3) -> DataFrame:
    """Score the graph of ``found(pattern, found, rank)`` and return ``(pattern, rank, score)`` of the best.

    ``word_counts(pattern, total)`` tells how often each pattern occurs at all. A pattern is kept for a kind when
    its score reaches ``confidence`` with at least ``min_instances`` different instances behind it.
    """
    edges = session.materialize(found.filter("pattern <> ''").groupBy("pattern", "found", "rank").agg(F.count("*").alias("n"))
                                .join(word_counts, "pattern"))
    known = edges.filter("rank is not null").select("found", "rank", F.lit(1.0).alias("score")).distinct()
    scores = known
    for _ in range(rounds):
        patterns = (edges.drop("rank").join(scores, "found").groupBy("pattern", "rank")
                    .agg((F.sum(F.col("n") * F.col("score")) / F.first("total")).alias("score"), F.countDistinct("found").alias("behind"))
                    .filter(f"behind >= {min_instances}"))
        patterns = session.materialize(patterns)
        learnt = (edges.filter("rank is null").select("pattern", "found").join(patterns, "pattern")
                  .groupBy("found", "rank").agg(F.max("score").alias("score")))
        scores = known.unionByName(learnt).groupBy("found", "rank").agg(F.max("score").alias("score"))
    best = F.max(F.struct("score", (-F.col("rank")).alias("r")))
    return (patterns.filter(F.col("score") >= confidence).groupBy("pattern").agg(best.alias("b"))
            .select("pattern", (-F.col("b.r")).alias("rank"), "b.score"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per document: the id, ``known`` and ``learnt``, arrays of ``struct<rank, start, end>``.

    ``known`` are the checked identifiers, which nothing takes away; ``learnt`` are further ones behind confident
    patterns, with at least five digits or an ``@``. NULL text is empty. Repeated rows are searched one by one;
    other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), known_formats(text).alias("known"))
    rows = rows.select("_id", F.monotonically_increasing_id().alias("_row"), "known", instances(F.col("_text"), F.col("known")).alias("found"))
    rows = session.materialize(rows)
    found = rows.select("_row", F.inline("found"))

    words = docs.select(F.explode(F.split(F.lower(F.col(text_col)), f"[{_SPACE}]+")).alias("pattern"))
    totals = words.groupBy("pattern").agg(F.count("*").alias("total"))
    patterns = confident_patterns(found.select("pattern", "found", "rank"), totals, **options)

    telling = (F.length(F.regexp_replace("found", "[^0-9]", "")) >= 5) | F.col("found").contains("@")
    learnt = (found.filter(F.col("rank").isNull() & telling).drop("rank").join(patterns, "pattern")
              .groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("rank", "start", "end"))).alias("learnt")))
    none = F.array().cast("array<struct<rank:int,start:bigint,end:bigint>>")
    return rows.join(learnt, "_row", "left").select(F.col("_id").alias(id_col), "known", F.coalesce("learnt", none).alias("learnt"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of the personal data in every text of the ``documents`` table.

    Spans are written as ``kind:start:end``. The counts and ``base_sha256`` cover the checked identifiers,
    ``spans`` also those found through their contexts.
    """
    found = find_personal_data(read_table(spark, folder, "documents"))
    counts = [F.size(F.filter("known", lambda s: s["rank"] == rank)).cast("long").alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
                        _listed(F.array_sort(F.concat("known", "learnt"))).alias("spans"))
