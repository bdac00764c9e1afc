"""Abusive language by a learnt lexicon, looked up with room for misspellings.

Words that mark toxic documents are learnt from a bounded labelled sample and stored in a trie. The trie is
intersected with Levenshtein automata into one table of states, which accepts every term with up to one edit.
Tasks run all words of many documents through the table at once, one character per step; most words leave it
after two or three.

The terms found in a text are weighed like independent pieces of evidence: by how much more often toxic documents
of the sample have them, separately for exact and misspelled forms, so that forms which are ordinary words
elsewhere lose their weight. A hit whose surrounding window has quotation marks on both sides is quoted rather
than meant. A term that a text only quotes counts at a reduced weight.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from .labels import held_out, labelled_sample
from .text import read_table

QUOTES = "\"“”„«»‹›「」"
#: Characters on either side of a hit that are searched for quotation marks.
CONTEXT = 40
QUOTED_WEIGHT = 0.4
#: Terms shorter than this must match exactly.
FUZZY_FROM = 5
SLICE_CHARS = 1 << 19


class SpellingAutomaton:
    """All ``terms`` with up to one inserted, missing or wrong character, as a table of states.

    State 0 is dead and state 1 the start. ``accepts[state]`` is ``2 * term + edits`` or -1.
    """

    def __init__(self, terms: Sequence[str]):
        self.letters = {c: k + 1 for k, c in enumerate(sorted(set("".join(terms))))}
        children, ends, fuzzy = [{}], {}, [False]
        for number, term in enumerate(terms):
            node = 0
            for c in term:
                if c not in children[node]:
                    children[node][c] = len(children)
                    children.append({})
                    fuzzy.append(False)
                node = children[node][c]
                fuzzy[node] |= len(term) >= FUZZY_FROM
            ends[node] = number
            fuzzy[0] |= len(term) >= FUZZY_FROM
        long_end = {n for n, k in ends.items() if len(terms[k]) >= FUZZY_FROM}

        def close(places):
            """Add the places reached by leaving out a character of the term."""
            return frozenset(places | {(n, 1) for node, edits in places if not edits for n in children[node].values() if fuzzy[n]})

        def step(places, c):
            after = {(children[n][c], e) for n, e in places if c in children[n]}
            for n, edits in places:
                if not edits:
                    after |= {(k, 1) for k in (n, *children[n].values()) if fuzzy[k]}
            return close(after)

        def accepted(places):
            hits = [(e, ends[n]) for n, e in places if n in ends and (not e or n in long_end)]
            return 2 * min(hits)[1] + min(hits)[0] if hits else -1

        start = close({(0, 0)})
        states, todo, rows = {frozenset(): 0, start: 1}, [start], {0: {}}
        while todo:
            places = todo.pop()
            row = {0: step(places, None)}
            row |= {self.letters[c]: step(places, c) for c in {c for n, _ in places for c in children[n]}}
            for target in row.values():
                if target not in states:
                    states[target] = len(states)
                    todo.append(target)
            rows[states[places]] = {k: states[t] for k, t in row.items()}
        self.table = np.zeros((len(states), len(self.letters) + 1), np.int32)
        for state, row in rows.items():
            self.table[state] = row.get(0, 0)
            for letter, target in row.items():
                self.table[state, letter] = target
        self.accepts = np.array([accepted(p) for p in states], np.int32)

    def find(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and accepted value of each word of ``chars`` (code points) that the table accepts."""
        letter = np.zeros(sys.maxunicode + 1, np.uint16) if len(chars) else np.zeros(1, np.uint16)
        for c, k in self.letters.items():
            letter[ord(c)] = k
        inside = np.r_[False, _word_characters()[chars], False]
        begin, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        alive, state, at = np.arange(len(begin)), np.ones(len(begin), np.int32), begin.copy()
        found, value = [], []
        while len(alive):
            state = self.table[state, letter[chars[at]]]
            at += 1
            over = at == end[alive]
            hit = over & (self.accepts[state] >= 0)
            found.append(alive[hit])
            value.append(self.accepts[state[hit]])
            go = (state > 0) & ~over
            alive, state, at = alive[go], state[go], at[go]
        word = np.concatenate(found) if found else np.zeros(0, int)
        return begin[word], end[word], np.concatenate(value) if value else np.zeros(0, np.int32)


@cache
def _word_characters() -> np.ndarray:
    return np.array([chr(c).isalnum() for c in range(sys.maxunicode + 1)])


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def find_terms(automaton: SpellingAutomaton, texts: Sequence[str | None]):
    """Yield, for groups of texts, the first text's number, the number of texts and each hit as (text, value, quoted)."""
    first = 0
    while first < len(texts):
        group, size = [], 0
        while first + len(group) < len(texts) and (not group or size < SLICE_CHARS):
            group.append((texts[first + len(group)] or "").lower())
            size += len(group[-1]) + 1
        starts = np.cumsum([0] + [len(t) + 1 for t in group])
        chars = _code_points("\n".join(group))
        begin, end, value = automaton.find(chars)
        owner = np.searchsorted(starts, begin, side="right") - 1
        marks = np.r_[0, np.cumsum(np.isin(chars, _code_points(QUOTES)))]
        before = marks[begin] - marks[np.maximum(begin - CONTEXT, starts[owner])]
        after = marks[np.minimum(end + CONTEXT, starts[owner + 1] - 1)] - marks[end]
        yield first, len(group), owner, value, (before > 0) & (after > 0)
        first += len(group)


class Lexicon:
    """An automaton and the evidence of its terms: exact forms at ``2 * term``, misspelled ones at ``2 * term + 1``."""

    def __init__(self, terms: Sequence[str]):
        self.automaton = SpellingAutomaton(terms)
        self.evidence = np.zeros(2 * len(terms))
        self.prior, self.slope = 0.0, 1.0

    def calibrate(self, gathered: np.ndarray, labels: np.ndarray) -> None:
        """Fit the logistic curve from gathered evidence to labels (Newton steps, held near the start by a small penalty)."""
        rows, fit = np.stack([np.ones(len(gathered)), gathered], axis=1), np.array([self.prior, self.slope])
        start = fit.copy()
        for _ in range(50):
            p = 1 / (1 + np.exp(-(rows @ fit).clip(-30, 30)))
            slope = rows.T @ (labels - p) - (fit - start)
            fit = fit + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.eye(2), slope).clip(-1, 1)
        self.prior, self.slope = fit

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.prior - self.slope * self.gather(texts)))

    def gather(self, texts: Sequence[str | None]) -> np.ndarray:
        total = np.zeros(len(texts))
        for first, count, owner, value, quoted in find_terms(self.automaton, texts):
            if not len(owner):
                continue
            forms = len(self.evidence)
            meant = np.unique(owner[~quoted] * forms + value[~quoted])
            said = np.setdiff1d(owner[quoted] * forms + value[quoted], meant)
            for pairs, weight in ((meant, 1.0), (said, QUOTED_WEIGHT)):
                total[first:first + count] += weight * np.bincount(pairs // forms, self.evidence[pairs % forms], minlength=count)
        return total


def _hits(automaton: SpellingAutomaton):
    """``(value, label)`` once per document and value."""
    def run(batches):
        for batch in batches:
            labels = batch.column(0).to_numpy(zero_copy_only=False)
            for first, _, owner, value, _ in find_terms(automaton, batch.column(1).to_pylist()):
                pairs = np.unique(np.stack([owner, value.astype(np.int64)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[1].astype(np.int32)), pa.array(labels[first + pairs[0]], pa.int32())], ["value", "label"])
    return run


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                  sample_size: int = 20_000) -> Lexicon:
    """Learn terms from at most ``sample_size`` labelled documents, which also bounds the size of the lexicon.

    A word is a term when the documents holding it are toxic more often than chance allows. So many words are
    tried that some rare ones look toxic by accident; the log-likelihood gain must therefore exceed the logarithm
    of their number.
    """
    session.ship_package(docs.sparkSession)
    sample = session.materialize(labelled_sample(docs, labels, id_col, text_col, label_col, sample_size))
    toxic, all_docs = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    clean = all_docs - toxic
    words = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
    words = words.filter("length(word) > 2").groupBy("word").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
    words = session.materialize(words)
    share = (toxic + 0.5) / (all_docs + 1)
    both = F.col("t") + F.col("c")
    gain = F.col("t") * F.log(F.col("t") / both / share) + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / both / (1 - share))).otherwise(0)
    best = words.filter(F.col("t") > both * share).withColumn("gain", gain).filter(F.col("gain") > float(np.log(1 + words.count())))
    terms = [r["word"] for r in best.orderBy(F.desc("gain"), "word").collect()]
    lexicon = Lexicon(terms)
    lexicon.prior = float(np.log((toxic + 0.5) / (clean + 0.5)))
    seen = np.zeros((2, 2 * len(terms)))
    hits = sample.select("label", "text").mapInArrow(_hits(lexicon.automaton), "value int, label int").groupBy("value", "label").count()
    for r in hits.collect():
        seen[r["label"], r["value"]] = r["count"]
    evidence = np.log((seen[1] + 0.5) / (toxic + 1) * (clean + 1) / (seen[0] + 1))
    # misspelled forms must be mostly toxic themselves, or long clean texts would gather weak evidence
    lexicon.evidence = np.where(seen[1] > 2 * seen[0] + 1, evidence, 0)
    pairs = sample.select("label", "text").mapInArrow(_gathered(lexicon), "label int, gathered double").toPandas()
    lexicon.calibrate(pairs["gathered"].to_numpy(), pairs["label"].to_numpy())
    return lexicon


def _gathered(lexicon: Lexicon):
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lexicon.gather(batch.column(1).to_pylist()))], ["label", "gathered"])
    return run


def _score(lexicon: Lexicon):
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lexicon.scores(batch.column(1).to_pylist()))], ["id", "score"])
    return run


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and a ``score`` from 0 to 1 for every row; higher means likelier toxic.

    Texts without a hit, such as empty and NULL ones, get the sample's share of toxic documents. Repeated rows score alike, and an empty
    table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_score(lexicon), f"id {kind}, score double").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity score and prediction for every text of the ``documents`` table, learnt from ``labels``."""
    docs = read_table(spark, folder, "documents")
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return score_toxicity(docs, lexicon).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
