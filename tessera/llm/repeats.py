"""Removal of passages that already occur earlier in the corpus, by seeds that are extended to full repeats.

A window of consecutive words is a repeat when the same words start earlier: in a document with a smaller id, or
further up in the same one. Looking up every window of the corpus would move many times its size, so:

1. Seeds: each window is represented by the least hash among its short word sequences. Neighbouring windows
   mostly share that anchor, so a text has one anchor for about seven words. Equal windows have equal anchors.
2. Join: anchors that occur once are dropped, and with them all text that is not repeated at all.
3. Extend: an anchor's stretch reaches as far to both sides as the windows it stands for. Of equal stretches all
   but the first are repeats as a whole.
4. First stretches can still overlap earlier text in part, at the ends of a repeat. Their single windows are
   compared, which settles exactly where each maximal repeat begins and ends.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from . import words
from .text import read_table

ANCHOR_WORDS = 5
#: Stretches are sent as one number, start * 64 + windows; a stretch has fewer windows than a window has words.
PACK = 64


def stretches(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, stretch hash and packed place of each stretch of one text."""
    if len(hashes) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    seeds = words.sequence_hashes(hashes, ANCHOR_WORDS)
    chosen = sliding_window_view(seeds, window - ANCHOR_WORDS + 1).argmin(axis=1)
    chosen += np.arange(len(chosen))
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    count = np.diff(np.r_[first, len(chosen)])
    return seeds[chosen[first]], words.span_hashes(hashes, first, first + count - 1 + window), first * PACK + count


def _find_stretches(window: int):
    def run(batches):
        for batch in batches:
            hashes, starts = words.word_hashes(batch.column(1))
            found = [stretches(hashes[a:b], window) for a, b in zip(starts[:-1], starts[1:])]
            if not found:
                continue
            rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            anchor, whole, place = (np.concatenate([f[k] for f in found]) for k in range(3))
            own = [batch.column(k).take(pa.array(rows)) for k in (0, 2)]
            yield pa.RecordBatch.from_arrays([*own, pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(place)],
                                             ["id", "version", "anchor", "whole", "place"])
    return run


def _windows(places: list[int]) -> np.ndarray:
    packed = np.array(places, np.int64)
    count = packed % PACK
    return np.repeat(packed // PACK - np.cumsum(count) + count, count) + np.arange(count.sum())


def _find_windows(window: int):
    def run(batches):
        for batch in batches:
            hashes, starts = words.word_hashes(batch.column(1))
            rows, keys, at = [], [], []
            for k, places in enumerate(batch.column(3).to_pylist()):
                all_windows = words.sequence_hashes(hashes[starts[k]:starts[k + 1]], window)
                here = _windows(places)
                rows.append(np.full(len(here), k))
                keys.append(all_windows[here])
                at.append(here)
            if rows:
                own = [batch.column(k).take(pa.array(np.concatenate(rows))) for k in (0, 2)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(at) * PACK + 1)],
                                                 ["id", "version", "whole", "place"])
    return run


def _cut(window: int):
    def run(batches):
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, places in zip(batch.column(1), batch.column(2).to_pylist()):
                parts = (text.as_py() or "").encode().split()  # bytes split at ASCII white space only
                if places and len(parts) >= window:
                    here = _windows(places)
                    here = here[here <= len(parts) - window]
                    edge = np.zeros(len(parts) + 1, np.int32)
                    np.add.at(edge, here, 1)
                    np.add.at(edge, here + window, -1)
                    keep = np.cumsum(edge)[:-1] == 0
                    kept.append(b" ".join(compress(parts, keep)))
                    removed.append(len(parts) - int(keep.sum()))
                else:
                    kept.append(b" ".join(parts))
                    removed.append(0)
                sizes.append(len(parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                ["id", "text", "n_words", "n_removed"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that starts earlier in the corpus.

    Windows are judged on the input, not on what is left. Returns one row per input row: the id, the kept text
    with words joined by single spaces, ``n_words`` and ``n_removed``. NULL text has no words. Rows that share an
    id go by their own text; the same place in them counts as one, so repeated rows do not remove each other.
    Rows without an id count as the last.
    Other columns are ignored, and an empty table gives an empty result.
    """
    if not ANCHOR_WORDS <= window < PACK:
        raise ValueError(f"the window must have {ANCHOR_WORDS} to {PACK - 1} words")
    session.ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.hash(text_col).alias("version"))
    kind = source.schema["id"].dataType.simpleString()
    order = [F.col("id").asc_nulls_last(), "place"]

    found = source.mapInArrow(_find_stretches(window), f"id {kind}, version int, anchor bigint, whole bigint, place bigint")
    shared = found.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).filter("n > 1")
    # equal stretches have equal anchors, so this needs no second shuffle
    ranked = shared.withColumn("nth", F.rank().over(Window.partitionBy("anchor", "whole").orderBy(*order)))
    ranked = session.materialize(ranked.select("id", "version", "place", "nth"))

    def places(rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_list("place").alias("places"))

    same_row = F.col("id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    texts = source.join(places(ranked.filter("nth = 1")), same_row).select("id", "text", "version", "places")
    single = texts.mapInArrow(_find_windows(window), f"id {kind}, version int, whole bigint, place bigint")
    single = single.withColumn("nth", F.rank().over(Window.partitionBy("whole").orderBy(*order)))

    later = places(ranked.unionByName(single.select("id", "version", "place", "nth")).filter("nth > 1"))
    marked = source.join(later, same_row, "left").select("id", "text", "places")
    out = marked.mapInArrow(_cut(window), f"id {kind}, text string, n_words bigint, n_removed bigint")
    return out.withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the ``documents`` table once repeated passages are gone."""
    out = remove_repeats(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
