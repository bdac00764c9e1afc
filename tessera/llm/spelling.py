"""Spelling variants: words one edit apart, found by composing finite-state machines, and the form each leads to.

Of two words that are one edit apart, at least half of the shorter one stands before the edit or behind it. So the
vocabulary is partitioned by the initial states that reading this half leads to: once with words read forwards, once
backwards. In a partition only the other halves are left to compare. They form an acceptor, which is minimised, so that
equal endings are one state. It is composed with a transducer that makes one edit and with itself again: a state of the
result is a pair of acceptor states behind the edit, which have to read the same letters from there on. States from
which no word can be finished are dropped, so that every path that is followed ends in a pair of words.

A partition is worked off layer by layer in numpy, for many initial states at once. What leaves a task is one row per
word with the number of its near words and the best of them, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import session
from .text import lower_ascii
from .words import spread

#: Latin letters, with those from À to ÿ.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words of whole partitions that are composed together.
CHUNK = 300_000
_LABELS = 0x110000


class Layer:
    """Transitions of the states at one depth, by state and label.

    ``before`` counts the words that the state accepts by smaller labels: added up along a path, they number its word.
    """

    def __init__(self, state: np.ndarray, label: np.ndarray, target: np.ndarray, before: np.ndarray, size: int):
        self.state, self.label, self.target, self.before = state, label, target, before
        self.key = state * _LABELS + label
        self.begins = np.searchsorted(state, np.arange(size + 1))

    def of(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All transitions of the given states, and which of them each belongs to."""
        counts = self.begins[states + 1] - self.begins[states]
        return spread(self.begins[states], counts), np.repeat(np.arange(len(states)), counts)

    def find(self, states: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The transition of each state with each label, and whether there is one."""
        at = np.minimum(np.searchsorted(self.key, states * _LABELS + labels), len(self.key) - 1)
        return at, self.key[at] == states * _LABELS + labels


def minimal_acceptor(letters: np.ndarray, root: np.ndarray) -> tuple[list[Layer], list[np.ndarray], list[np.ndarray]]:
    """The minimal acceptor of words of equal length, one per row, sorted by root and letters, without repeats.

    Returns its layers and, by depth, the first row of each distinct beginning and the state it leads to.
    """
    size = letters.shape[1]
    fresh = np.r_[True, root[1:] != root[:-1]]
    firsts = [np.flatnonzero(fresh)]
    for depth in range(size):
        fresh[1:] |= letters[1:, depth] != letters[:-1, depth]
        firsts.append(np.flatnonzero(fresh))
    layers, states = [], [np.zeros(len(firsts[-1]), np.int64)]
    for depth in range(size - 1, -1, -1):
        node, child = firsts[depth], firsts[depth + 1]
        begins = np.searchsorted(child, np.r_[node, len(letters)])
        label, target = letters[child, depth].astype(np.int64), states[-1]
        move = np.unique(label * (target.max() + 1) + target, return_inverse=True)[1]
        degree, state, example = np.diff(begins), np.empty(len(node), np.int64), []
        for d in np.unique(degree):  # beginnings with the same transitions are one state
            rows = np.flatnonzero(degree == d)
            moves = move[begins[rows][:, None] + np.arange(d)]
            same = np.unique(moves[:, 0] if d == 1 else moves, axis=None if d == 1 else 0, return_index=True, return_inverse=True)
            state[rows] = same[2].ravel() + len(example)
            example.extend(rows[same[1]].tolist())
        example = np.array(example)
        at = spread(begins[example], degree[example])
        owner = np.repeat(np.arange(len(example)), degree[example])
        layers.append(Layer(owner, label[at], target[at], child[at] - np.repeat(node[example], degree[example]), len(example)))
        states.append(state)
    return layers[::-1], firsts, states[::-1]


def _compose(firsts: list[np.ndarray], states: list[np.ndarray], edits: list, lower: list[Layer], upper: list[Layer], accepts) -> np.ndarray:
    """Rows of all word pairs that the composition accepts.

    ``edits[d]`` holds what an edit at depth ``d`` leads to: the state before it, the states of both words behind it
    and the words that come before each. ``lower[d]`` and ``upper[d]`` are the layers from which the words read on, and
    ``accepts`` tells which of the last pairs of states end a word on both sides.
    """
    steps, pairs = [], [np.zeros(0, np.int64)] * (len(lower) + 1)
    width = max((int(max(e[1].max(initial=0), e[2].max(initial=0))) for e in edits), default=0)
    width = max([width, *(int(layer.target.max(initial=0)) for layer in lower + upper)]) + 1
    for depth in range(len(lower) + 1):
        pairs[depth] = np.unique(np.r_[pairs[depth], edits[depth][1] * width + edits[depth][2]])
        if depth < len(lower):
            a, b = np.divmod(pairs[depth], width)
            move, owner = lower[depth].of(a)
            other, found = upper[depth].find(b[owner], lower[depth].label[move])
            move, owner, other = move[found], owner[found], other[found]
            steps.append([owner, lower[depth].target[move] * width + upper[depth].target[other], lower[depth].before[move], upper[depth].before[other]])
            pairs[depth + 1] = steps[-1][1]

    alive = accepts(*np.divmod(pairs[-1], width))
    useful = [alive]
    for depth in range(len(lower) - 1, -1, -1):  # drop what never ends in a pair of words
        owner, target = steps[depth][:2]
        target = np.searchsorted(pairs[depth + 1], target)
        kept = useful[-1][target]
        steps[depth] = [owner[kept], target[kept], steps[depth][2][kept], steps[depth][3][kept]]
        useful.append(np.bincount(steps[depth][0], minlength=len(pairs[depth])) > 0)
    useful.reverse()

    at, rows = np.zeros(0, np.int64), np.zeros((2, 0), np.int64)
    for depth in range(len(lower) + 1):
        source, a, b, before_a, before_b, back = edits[depth]
        pair = np.searchsorted(pairs[depth], a * width + b)
        kept = useful[depth][pair]
        source, pair, before_a, before_b = source[kept], pair[kept], before_a[kept], before_b[kept]
        order = np.argsort(source, kind="stable")
        node_state = states[back]  # each beginning that leads to an edited state takes part with words of its own
        begins = np.searchsorted(source[order], np.arange(node_state.max(initial=0) + 2))
        counts = (begins[1:] - begins[:-1])[node_state]
        chosen, node = order[spread(begins[node_state], counts)], np.repeat(firsts[back], counts)
        at = np.r_[at, pair[chosen]]
        rows = np.concatenate([rows, np.stack([node + before_a[chosen], node + before_b[chosen]])], axis=1)
        if depth < len(lower):
            owner, target, step_a, step_b = steps[depth]
            begins = np.searchsorted(owner, np.arange(len(pairs[depth]) + 1))
            counts = begins[at + 1] - begins[at]
            move = spread(begins[at], counts)
            rows = np.repeat(rows, counts, axis=1) + np.stack([step_a[move], step_b[move]])
            at = target[move]
    return rows


def one_edit_pairs(letters: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Pairs of rows with the same root that are one edit apart, each once.

    Words have as many letters as there are columns, or one less and a 0 at the end. Rows are sorted by root and
    letters, without repeats. Two words of full length are not compared.
    """
    layers, firsts, states = minimal_acceptor(letters, root)
    short = letters.shape[1] - 1
    nothing = np.zeros(0, np.int64)

    replaced = [(nothing, nothing, nothing, nothing, nothing, 0)]
    for depth in range(short):
        layer = layers[depth]
        left = np.arange(len(layer.state))
        later = layer.begins[layer.state + 1] - left - 1
        a, b = np.repeat(left, later), spread(left + 1, later)
        replaced.append((layer.state[a], layer.target[a], layer.target[b], layer.before[a], layer.before[b], depth))
    last = layers[short]
    pairs = [_compose(firsts, states, replaced, layers[:short], layers[:short], lambda a, b: last.find(a, 0 * a)[1] & last.find(b, 0 * b)[1])]

    removed = []
    for depth in range(short + 1):
        layer = layers[depth]
        read = np.flatnonzero(layer.label)
        removed.append((layer.state[read], layer.target[read], layer.state[read], layer.before[read], 0 * read, depth))
    pairs.append(_compose(firsts, states, removed, layers[1:], layers[:short], lambda a, b: last.find(b, 0 * b)[1]))
    pairs[1] = np.unique(pairs[1], axis=1)  # removing either of two equal letters gives the same word
    return np.concatenate(pairs, axis=1)


def _partitions(batches) -> Iterator[pa.Table]:
    """Whole partitions of one level, gathered to chunks; the rows arrive sorted by level, side and key."""
    held, rows = [], 0

    def bounds(table):
        level, side, key = (table.column(c).to_numpy(zero_copy_only=False) for c in ("level", "side", "key"))
        new_level = np.r_[True, level[1:] != level[:-1]]
        return np.flatnonzero(new_level), np.flatnonzero(new_level | np.r_[True, (side[1:] != side[:-1]) | (key[1:] != key[:-1])])

    def chunks(table, last):
        """Chunks of the table; unless it is the last, its last partition stays behind."""
        levels, starts = bounds(table)
        end = len(table) if last else int(starts[-1])
        first = 0
        while first < end:
            level_end = next((int(c) for c in levels if c > first), end)
            stop = min(level_end, end)
            inside = starts[(starts > first) & (starts <= first + CHUNK)]
            if stop - first > CHUNK:
                stop = int(inside[-1]) if len(inside) else next((int(s) for s in starts if s > first), stop)
            yield table.slice(first, min(stop, end) - first)
            first = min(stop, end)
        return end

    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows > CHUNK:
            table = pa.Table.from_batches(held).combine_chunks()
            end = yield from chunks(table, False)
            held = table.slice(end).combine_chunks().to_batches()
            rows = len(table) - end
    if rows:
        yield from chunks(pa.Table.from_batches(held).combine_chunks(), True)


def _near_words(batches):
    for table in _partitions(batches):
        side, key = (table.column(c).to_numpy(zero_copy_only=False) for c in ("side", "key"))
        root = np.cumsum(np.r_[False, (side[1:] != side[:-1]) | (key[1:] != key[:-1])])
        several = np.bincount(root)[root] > 1
        if not several.any():
            continue
        table, root, backwards = table.filter(pa.array(several)), root[several], side[several]
        level, half = table.column("level")[0].as_py(), table.column("level")[0].as_py() // 2
        size = level - half + 1
        rest = np.array(table.column("rest").to_pylist(), dtype=f"U{size}")
        first, second = one_edit_pairs(rest.view(np.uint32).reshape(len(rest), size), root)
        # pairs that also share their first half are found reading forwards
        half_before = table.column("start").to_numpy(zero_copy_only=False)
        new = ~backwards[first] | (half_before[first] != half_before[second])
        word, near = np.r_[first[new], second[new]], np.r_[second[new], first[new]]
        if not len(word):
            continue
        names, n = table.column("word").combine_chunks(), table.column("n").to_numpy()
        by_name = pc.rank(names, tiebreaker="min").to_numpy().astype(np.int64)
        order = np.lexsort((by_name[near], -n[near], word))
        word, near = word[order], near[order]
        begin = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(word[begin])), pa.array(np.diff(np.r_[begin, len(word)])), names.take(pa.array(near[begin])),
             pa.array(n[near[begin]])], ["word", "n_near", "near", "near_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` for the words of ``vocabulary(word, n)`` that have near words.

    Near words differ by one inserted, deleted or replaced character. ``near`` is the one with the largest ``n``, the
    first in code-point order if several have it. Words have to be distinct and not NULL or empty.
    """
    session.ship_package(vocabulary.sparkSession)
    length = F.char_length("word")

    def read(word: Column, backwards: bool, level: Column) -> Column:
        half = F.floor(level / 2).cast("int")
        return F.struct(level.alias("level"), F.lit(backwards).alias("side"), F.substring(word, F.lit(1), half).alias("key"),
                        F.substring(word, half + 1, length).alias("rest"), F.substring(F.col("word"), F.lit(1), half).alias("start"))

    # the level is the length of the shorter word of a pair
    readings = F.array(*(read(F.reverse("word") if back else F.col("word"), back, length - less) for back in (False, True) for less in (0, 1)))
    rows = vocabulary.select("word", "n", F.explode(readings).alias("r")).select("r.*", "word", "n").filter("level > 0")
    rows = rows.repartition("level", "side", "key").sortWithinPartitions("level", "side", "key", "rest")
    found = rows.mapInArrow(_near_words, "word string, n_near bigint, near string, near_n bigint")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))


def letter_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every run of Latin letters of every text, with A-Z lower-cased, as ``(id_col, word)``."""
    runs = F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))
    return docs.select(id_col, F.explode(runs).alias("word")).withColumn("word", lower_ascii(F.col("word")))


def spelling_variants(words: DataFrame, word_col: str = "word", min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The established form of each word, from a table with one row per occurrence.

    Words count from ``min_length`` characters and ``min_count`` occurrences. A word's ``form`` is its most frequent
    near word, if that is at least ``ratio`` times as frequent; ``root`` is where following forms ends. Returns
    ``word, form, root, n, n_near, form_n``; ``form`` and ``form_n`` are NULL for words that stand for themselves.
    NULL words are passed over, other columns are ignored, and an empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("forms have to be more frequent than their variants")
    counts = words.filter(F.char_length(word_col) >= max(1, min_length)).groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = session.materialize(counts.filter(F.col("n") >= min_count))
    found = vocabulary.join(near_words(vocabulary), "word", "left")
    leads = F.col("near_n") >= ratio * F.col("n")
    found = session.materialize(found.select("word", F.when(leads, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                             F.when(leads, F.col("near_n")).alias("form_n")))
    # each step doubles how far a word has followed; forms grow in frequency, so there are no circles
    roots = found.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = session.materialize(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if roots.filter("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
