"""Ranked lexical search: the best documents for each query item, by a dual-tree search.

Documents are dealt to groups. In each group a tree stands over the documents and one over the items. A tree node holds,
for every term, the largest value of anything below it, so the product of an item node and a document node bounds the
score of all their pairs. Where that bound is below the weakest of the best scores that the node's items have so far,
the whole batch of pairs is passed over. What is left is scored exactly, in matrix products of whole numbers.

A first share of the groups is searched ahead. The scores found there are floors that the best documents of all can only
exceed, so the other groups pass over far more and return little. Every document is searched either way.

A term weighs ``floor(1000 ln((2N + 2) / (2df + 1)))``. Its frequency in a document saturates, the sooner the shorter the
document is. N and L are the number of documents that have terms and the number of all their terms.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from .text import lower_ascii, read_table

#: What separates terms: ASCII characters other than letters and digits.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Item terms up to which the vocabulary is broadcast.
BROADCAST_TERMS = 200_000
#: Entries (a document's count of an item term) in a group of documents, and items that are searched together.
GROUP_ENTRIES, GROUP_ITEMS = 1_000_000, 512
#: One group in so many is searched first.
AHEAD = 32
LEAF, FANOUT = 64, 8
#: Whole numbers below this are exact as floating-point numbers.
EXACT = 1 << 53


def _count_terms(batches):
    """One row per text and distinct term, and one with an empty term that every text with terms has."""
    row = TaskContext.get().partitionId() << 40
    for whole in batches:
        for first in range(0, len(whole), 256):
            batch = whole.slice(first, 256)
            split = pc.split_pattern_regex(batch.column(1).fill_null(""), BREAK)
            begins = split.offsets.to_numpy() - split.offsets[0].as_py()
            tokens = split.flatten()
            text = np.repeat(np.arange(len(batch)), np.diff(begins))
            filled = np.flatnonzero(pc.binary_length(tokens).to_numpy())
            code = tokens.take(pa.array(filled)).dictionary_encode()
            size = len(code.dictionary) + 1
            pair, count = np.unique(text[filled] * size + code.indices.to_numpy() + 1, return_counts=True)
            terms = np.bincount(text[filled], minlength=len(batch))
            used = np.flatnonzero(terms)
            owner, which = np.divmod(np.r_[used * size, pair], size)
            names = pa.concat_arrays([pa.array([""]), code.dictionary.cast(pa.string())])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + owner), batch.column(0).take(pa.array(owner)), pa.array(terms[owner]), names.take(pa.array(which)),
                 pa.array(np.r_[np.zeros(len(used), np.int64), count])], ["row", "id", "n", "term", "tf"])
            row += len(batch)


def _maxima(rows: np.ndarray, fanout: int) -> np.ndarray:
    """The largest value per column of every ``fanout`` rows."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), fanout), axis=0)


class _Items:
    """A tree over weighted items, with the best documents that each has so far."""

    def __init__(self, weights: np.ndarray, floors: np.ndarray, k: int):
        self.levels = [weights]
        while len(self.levels[-1]) > FANOUT:
            self.levels.append(_maxima(self.levels[-1], FANOUT))
        self.scores = np.zeros((len(weights), k), weights.dtype)
        self.places = np.full((len(weights), k), np.iinfo(np.int64).max)
        self.floors = floors
        self._rank()

    def _rank(self):
        self.weakest = [np.maximum(np.maximum(self.scores[:, -1], self.floors), 1)]
        for _ in self.levels[1:]:
            self.weakest.append(np.minimum.reduceat(self.weakest[-1], np.arange(0, len(self.weakest[-1]), FANOUT)))

    def open_to(self, terms: np.ndarray, largest: np.ndarray) -> np.ndarray:
        """Items for which documents with at most these term values could be among the best."""
        nodes = np.arange(len(self.levels[-1]))
        for level in range(len(self.levels) - 1, -1, -1):
            bounds = self.levels[level][np.ix_(nodes, terms)] @ largest
            nodes = nodes[bounds >= self.weakest[level][nodes]]
            if level:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[level - 1])]
        return nodes

    def add(self, items: np.ndarray, scores: np.ndarray, places: np.ndarray):
        k = self.scores.shape[1]
        scores = np.concatenate([self.scores[items], scores], axis=1)
        places = np.concatenate([self.places[items], np.broadcast_to(places, (len(items), len(places)))], axis=1)
        best = np.lexsort((places, -scores), axis=1)[:, :k]
        self.scores[items] = np.take_along_axis(scores, best, axis=1)
        self.places[items] = np.take_along_axis(places, best, axis=1)
        self._rank()


def _by_heaviest(entries: np.ndarray, owner: np.ndarray, term: np.ndarray, size: int) -> np.ndarray:
    """Put rows together whose heaviest entry is of the same term; returns each row's new place."""
    order = np.lexsort((term, -entries, owner))
    first = order[np.unique(owner[order], return_index=True)[1]]
    heaviest = np.zeros(size, np.int64)
    heaviest[owner[first]] = term[first]
    place = np.empty(size, np.int64)
    place[np.argsort(heaviest, kind="stable")] = np.arange(size)
    return place


def best_documents(values: np.ndarray, document: np.ndarray, term: np.ndarray, weights: np.ndarray, item: np.ndarray,
                   item_term: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of a group's documents for each item: item, document and score, as far as they reach the floors.

    Documents are numbered in the order in which equal scores are ranked. Entries of both sides are given as
    (value, owner, term).
    """
    terms, column = np.unique(item_term, return_inverse=True)
    at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
    known = terms[at] == term
    values, document, at = values[known], document[known], at[known]
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    most = np.bincount(item, weights=weights.astype(float)).max() * float(values.max())
    kind = np.float64 if most < EXACT else np.int64
    item_place = _by_heaviest(weights, item, column, len(floors))
    matrix = np.zeros((len(floors), len(terms)), kind)
    np.add.at(matrix, (item_place[item], column), weights)
    sorted_floors = np.empty(len(floors), kind)
    sorted_floors[item_place] = floors
    items = _Items(matrix, sorted_floors, k)

    names, document = np.unique(document, return_inverse=True)
    place = _by_heaviest(values * matrix.max(axis=0)[at], document, at, len(names))
    order = np.lexsort((at, place[document]))
    values, at, place = values[order].astype(kind), at[order], place[document[order]]
    named = np.empty(len(names), np.int64)
    named[place] = names[document[order]]
    ends = np.searchsorted(place, np.arange(0, len(names) + LEAF, LEAF))
    maxima = np.zeros((len(ends) - 1, len(terms)), kind)
    np.maximum.at(maxima, (place // LEAF, at), values)
    levels = [maxima]
    while len(levels[-1]) > FANOUT:
        levels.append(_maxima(levels[-1], FANOUT))

    top = items.levels[-1]
    queue = [(-float(bound), len(levels) - 1, node) for node, bound in enumerate((levels[-1] @ top.T).max(axis=1))]
    heapq.heapify(queue)
    while queue:
        _, level, node = heapq.heappop(queue)
        present = np.flatnonzero(levels[level][node])
        hit = items.open_to(present, levels[level][node][present])
        if not len(hit):
            continue
        if level:
            below = levels[level - 1][node * FANOUT:(node + 1) * FANOUT]
            for child, bound in enumerate((below @ top.T).max(axis=1)):
                heapq.heappush(queue, (-float(bound), level - 1, node * FANOUT + child))
            continue
        part = slice(ends[node], ends[node + 1])
        first = node * LEAF
        docs = np.zeros((len(present), min(LEAF, len(names) - first)), kind)
        docs[np.searchsorted(present, at[part]), place[part] - first] = values[part]
        items.add(hit, matrix[np.ix_(hit, present)] @ docs, named[first:first + docs.shape[1]])

    who, rank = np.nonzero((items.scores > 0) & (items.scores >= items.floors[:, None]))
    back = np.argsort(item_place)
    return back[who], items.places[who, rank], items.scores[who, rank].astype(np.int64)


def _search_group(k: int):
    def run(docs: pa.Table, items: pa.Table) -> pa.Table:
        lists = items.column("vector").combine_chunks()
        owner = np.repeat(np.arange(len(items)), pc.list_value_length(lists).to_numpy())
        entries = lists.flatten()
        ids = docs.column("id").combine_chunks()
        # equal scores go by id, then by row; NULL comes last
        order = pc.sort_indices(docs.select(["id", "row"]), sort_keys=[("id", "ascending"), ("row", "ascending")]).to_numpy()
        row = docs.column("row").to_numpy()[order]
        document = np.empty(len(docs), np.int64)
        document[order] = np.cumsum(np.r_[False, row[1:] != row[:-1]]) if len(docs) else 0
        if len(docs) and len(items):
            item, place, score = best_documents(
                docs.column("value").to_numpy(), document, docs.column("number").to_numpy(), entries.field("weight").to_numpy(),
                owner, entries.field("number").to_numpy(), items.column("floor").to_numpy(), k)
        else:
            item = place = score = np.zeros(0, np.int64)
        any_entry = np.zeros(int(document.max(initial=-1)) + 1, np.int64)
        any_entry[document] = np.arange(len(docs))
        at = pa.array(any_entry[place])
        return pa.table({"item": items.column("item").take(pa.array(item)), "text_key": items.column("text_key").take(pa.array(item)),
                         "id": ids.take(at), "row": docs.column("row").take(at), "score": pa.array(score)})
    return run


def rank_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", k: int = 20) -> DataFrame:
    """The ``k`` best documents for each item: ``(item_col, rank, id_col, score)``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. NULL texts have none.
    Scores are above 0; equal ones rank by ascending id. An item that shares no term with any document has no rows,
    and neither has any item if one of the tables is empty. Fully repeated items count once. Items that share an id
    but not the text are ranked each for itself. Documents that share an id are separate ones, and NULL ids come last
    among equal scores. Other columns are ignored.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    item_kind, id_kind = items.schema[item_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    asked = items.select(F.col(item_col).alias("item"), F.sha2(item_text_col, 256).alias("text_key"), lower_ascii(F.col(item_text_col)).alias("text")).distinct()
    asked = asked.select("item", "text_key", F.explode(F.regexp_extract_all("text", F.lit(TERM), F.lit(0))).alias("term"))
    asked = session.materialize(asked.groupBy("item", "text_key", "term").agg(F.count("*").alias("times")))
    # the empty term stands for a whole document
    vocabulary = asked.select("term").distinct().unionByName(spark.range(1).select(F.lit("").alias("term")))
    vocabulary = session.materialize(vocabulary.withColumn("number", F.monotonically_increasing_id()))
    small = vocabulary.count() <= BROADCAST_TERMS

    texts = docs.select(F.col(id_col).alias("id"), lower_ascii(F.col(text_col)).alias("text"))
    counts = texts.mapInArrow(_count_terms, f"row bigint, id {id_kind}, n bigint, term string, tf bigint")
    counts = session.materialize(counts.join(F.broadcast(vocabulary) if small else vocabulary, "term").drop("term"))
    per_term = session.materialize(counts.groupBy("number").agg(F.count("*").alias("df"), F.sum("n").alias("n")))
    whole = per_term.join(vocabulary.filter("term = ''"), "number").first()
    n_docs, n_terms = (whole["df"], whole["n"]) if whole else (0, 1)

    weight = F.floor(1000 * F.log((F.lit(2.0) * n_docs + 2) / (F.lit(2.0) * F.col("df") + 1)))
    vectors = asked.join(vocabulary, "term").join(per_term, "number").select("item", "text_key", "number", (F.col("times") * weight).alias("weight"))
    vectors = vectors.filter("weight > 0").groupBy("item", "text_key").agg(F.collect_list(F.struct("number", "weight")).alias("vector"))
    vectors = session.materialize(vectors)
    value = F.expr(f"(1000000000 * tf) div (1000 * tf + 12 * (75 + (25 * n * {n_docs}L) div {n_terms}L))")
    entries = counts.filter("tf > 0").select("row", "id", "number", value.alias("value"))

    groups = max(1, -(-entries.count() // GROUP_ENTRIES))
    blocks = max(1, -(-vectors.count() // GROUP_ITEMS))
    entries = entries.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
    if blocks > 1:
        entries = entries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    else:
        entries = entries.withColumn("block", F.lit(0))
    result = f"item {item_kind}, text_key string, id {id_kind}, row bigint, score bigint"

    def search(first: int, last: int, floors: DataFrame | None) -> DataFrame:
        """The best documents of each group from ``first`` to before ``last``."""
        block = F.pmod(F.xxhash64("item", "text_key"), F.lit(blocks)).cast("int").alias("block")
        known = vectors.withColumn("floor", F.lit(0).cast("long")) if floors is None else vectors.join(
            floors, vectors["item"].eqNullSafe(floors["_item"]) & vectors["text_key"].eqNullSafe(floors["_key"]), "left").drop("_item", "_key")
        known = known.select("item", "text_key", "vector", F.coalesce("floor", F.lit(0)).cast("long").alias("floor"), block,
                             F.explode(F.sequence(F.lit(first).cast("long"), F.lit(last - 1).cast("long"))).alias("group"))
        part = entries.filter(F.col("group").between(first, last - 1))
        return part.groupBy("group", "block").cogroup(known.groupBy("group", "block")).applyInArrow(_search_group(k), result)

    ahead = -(-groups // AHEAD)
    found = search(0, ahead, None)
    if ahead < groups:
        found = session.materialize(found)
        order = Window.partitionBy("item", "text_key").orderBy(F.desc("score"))
        floors = found.withColumn("nth", F.row_number().over(order)).filter(F.col("nth") == k)
        floors = floors.select(F.col("item").alias("_item"), F.col("text_key").alias("_key"), F.col("score").alias("floor"))
        found = found.unionByName(search(ahead, groups, floors))
    order = Window.partitionBy("item", "text_key").orderBy(F.desc("score"), F.col("id").asc_nulls_last(), "row")
    found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best of the ``documents`` for each item of the ``benchmark`` table."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
