"""Benchmark passages in documents, found by shared character q-grams and confirmed by alignment.

Benchmark items are cut into overlapping passages. A text region that matches a passage of m characters with at
most k edits shares at least m - q + 1 - k * q of its q-grams (the q-gram lemma), all on nearly the same
diagonal. Each task looks up the q-grams of its documents among those of the passages and counts them in
diagonal bands twice as wide as the edit budget, which overlap by half. Regions that reach the bound
are verified by an edit-distance alignment restricted to their band.

The benchmark is a stated query set. It is held by every task in blocks of bounded size, so documents are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from .text import read_table
from .words import mix

Q = 8
#: Edits allowed per character of a passage.
EDIT_RATE = 0.08
#: Longer items are searched as passages of this length, so a quote this long is found wherever it was taken from.
PASSAGE = 56
#: Characters from the beginning of one passage to the next. A quote cut off between two beginnings lacks at most half
#: a step of the nearer passage, which its edit budget covers.
STEP = 8
#: Shorter items say too little to be told from chance.
SHORTEST = 40
#: Passages looked up together; a larger benchmark takes several passes over the documents.
BLOCK_PASSAGES = 50_000
SLICE_CHARS = 1 << 18
#: Regions aligned at once.
ALIGNED = 1 << 12
NO_CHAR = np.uint32(0xFFFFFFFF)


def normalised(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points with runs of white space as one blank, and the place of each in ``text``."""
    text = text or ""
    low = text.lower()
    if len(low) != len(text):  # some capital letters have longer lower forms
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    chars = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (chars == 32) | ((chars >= 9) & (chars <= 13))
    keep = np.flatnonzero(~space | np.r_[True, ~space[:-1]]) if len(chars) else np.zeros(0, int)
    return np.where(space, np.uint32(32), chars)[keep], keep


def qgrams(chars: np.ndarray) -> np.ndarray:
    n = len(chars) - Q + 1
    out = np.zeros(max(0, n), np.uint64)
    for k in range(Q if n > 0 else 0):
        out = out * np.uint64(0x100000001B3) + chars[k:k + n]
    return mix(out)


def passage_places(size: int) -> list[tuple[int, int]]:
    """Begin and end of each passage of an item. One too short for two separate passages is also searched as a whole."""
    if size < SHORTEST:
        return []
    last = max(0, size - PASSAGE)
    places = {(start, min(size, start + PASSAGE)) for start in (*range(0, last, STEP), last)}
    return sorted(places | ({(0, size)} if size < 2 * PASSAGE else set()))


class Passages:
    """Passages of a benchmark with a sorted list of their q-grams."""

    def __init__(self, items: Sequence[tuple[object, str | None]]):
        self.items, self.chars = [], []
        for item, text in items:
            chars, _ = normalised(text)
            for start, stop in passage_places(len(chars)):
                self.items.append(item)
                self.chars.append(chars[start:stop])
        self.sizes = np.array([len(c) for c in self.chars], int)
        self.edits = (self.sizes * EDIT_RATE).astype(int)
        self.bound = self.sizes - Q + 1 - self.edits * Q
        self.band = self.edits + 1
        self.longest = int(self.sizes.max(initial=0))
        grams = [qgrams(c) for c in self.chars]
        flat = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.grams, first = np.unique(flat[order], return_index=True)
        self.first = np.r_[first, len(flat)]  # where the places of each q-gram begin
        self.owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order] if grams else np.zeros(0, int)
        self.known = np.zeros(1 << 20, bool)  # rules out most q-grams of a text before the search
        self.known[self.grams >> np.uint64(44)] = True

    def candidates(self, chars: np.ndarray) -> np.ndarray:
        """Rows ``(passage, diagonal)``: bands of ``chars`` that share enough q-grams with a passage."""
        found = []
        step = SLICE_CHARS + 2 * self.longest
        for start in range(0, max(1, len(chars) - 2 * self.longest), SLICE_CHARS):
            grams = qgrams(chars[start:start + step])
            at = np.flatnonzero(self.known[grams >> np.uint64(44)])
            gram = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
            same = self.grams[gram] == grams[at]
            at, gram = at[same], gram[same]
            lo = self.first[gram]
            count = self.first[gram + 1] - lo
            hit = np.repeat(lo - np.cumsum(count) + count, count) + np.arange(count.sum())
            at, owner = np.repeat(at, count), self.owner[hit]
            enough = (np.bincount(owner, minlength=len(self.bound)) >= self.bound)[owner]  # most texts end here
            if not enough.any():
                continue
            hit, at, owner = hit[enough], at[enough], owner[enough]
            diagonal = at - self.place[hit] + start + self.longest
            bands = diagonal // self.band[owner]
            bands = np.concatenate([bands, bands - 1])
            # one text character counts once per band, however often the passage repeats its q-gram
            texts = np.tile(at, 2)
            width = (len(chars) + self.longest) // int(self.band.min()) + 3
            key = (np.tile(owner, 2) * width + bands + 1) * (step + 1) + texts
            key = np.unique(key) // (step + 1)
            band, shared = np.unique(key, return_counts=True)
            owner, band = band // width, band % width - 1
            good = shared >= self.bound[owner]
            found.append(np.stack([owner[good], band[good] * self.band[owner[good]] - self.longest], axis=1))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), int)

    def align(self, passages: np.ndarray, chars: np.ndarray, diagonals: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Passage, least edits, begin and end of each match within the bands of ``chars`` that start at ``diagonals``."""
        sizes = self.sizes[passages]
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            for k in range(0, len(rows), ALIGNED):
                part = rows[k:k + ALIGNED]
                yield from self._align(int(size), passages[part], chars, diagonals[part])

    def _align(self, size: int, passages: np.ndarray, chars: np.ndarray, diagonals: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        spare, band = int(self.edits[passages[0]]), int(self.band[passages[0]])
        width = 2 * (band + spare) + 1
        first = diagonals - spare
        places = first[:, None] + np.arange(size + width)
        # around the text stand characters that equal none: facing one costs as much as leaving the passage's out
        texts = np.where((places >= 0) & (places < len(chars)), chars[places.clip(0, len(chars) - 1)], NO_CHAR)
        wanted = np.stack([self.chars[p] for p in passages])
        # one number per diagonal: edits * width + where the match begins
        state = np.tile(np.arange(width), (len(passages), 1))
        lead = np.arange(width) * width
        for i in range(size):
            new = state + width * (texts[:, i:i + width] != wanted[:, i:i + 1])
            np.minimum(new[:, :-1], state[:, 1:] + width, out=new[:, :-1])  # the passage character is missing from the text
            state = np.minimum.accumulate(new - lead, axis=1) + lead  # characters added in the text
        last = state.argmin(axis=1)
        edits, begin = np.divmod(state[np.arange(len(last)), last], width)
        begin, end = np.maximum(first + begin, 0), np.minimum(first + size + last, len(chars))
        good = (edits <= spare) & (begin < end)
        yield from zip(*(column[good].tolist() for column in (passages, edits, begin, end)))


def _search(blocks: Passages):
    def run(batches):
        for batch in batches:
            rows, items, edits, starts, ends = [], [], [], [], []
            for k, text in enumerate(batch.column(1)):
                chars, places = normalised(text.as_py())
                best = {}
                passages, diagonals = blocks.candidates(chars).T
                for passage, *match in blocks.align(passages, chars, diagonals):
                    best[passage] = min(match, best.get(passage, match))
                for passage, (cost, begin, end) in best.items():
                    rows.append(k)
                    items.append(blocks.items[passage])
                    edits.append(cost)
                    starts.append(int(places[begin]))
                    ends.append(int(places[end - 1]) + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(edits, pa.int64()),
                 pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], ["id", "item", "edits", "start", "stop"])
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents with passages of the benchmark: one row per document and item.

    Returns the id, the item, ``passages`` (how many of its passages were found), ``edits`` of the best one, and
    ``start`` and ``stop``, the code points of the text from the first to the last match. Case and the amount of
    white space do not matter. Any quote of ``PASSAGE`` characters that is changed in none is found, wherever in its item it
    comes from; of shorter items, the whole. Items shorter than ``SHORTEST`` characters and NULL texts match nothing. Rows
    without an id are searched too; repeated rows fall into one result row. Other columns are ignored, and an empty
    table on either side gives an empty result.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, item bigint, edits bigint, start bigint, stop bigint"
    found = spark.createDataFrame([], schema)
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).filter("text is not null")

    block, size = [], 0
    for item, text in items.toLocalIterator():
        block.append((item, text))
        size += len(text) // STEP + 2
        if size >= BLOCK_PASSAGES:
            found, block, size = found.unionByName(source.mapInArrow(_search(Passages(block)), schema)), [], 0
    if block:
        found = found.unionByName(source.mapInArrow(_search(Passages(block)), schema))
    per = found.groupBy("id", "item").agg(F.count("*").alias("passages"), F.min("edits").alias("edits"), F.min("start").alias("start"), F.max("stop").alias("stop"))
    return per.withColumnsRenamed({"id": id_col, "item": item_col})


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the ``documents`` table that contain passages of ``benchmark``."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
