"""Text quality by votes of the nearest labelled documents in a latent-semantic space.

A bounded sample of labelled documents is turned into term vectors: hashed three-byte sequences, which tell
prose from symbol noise, shouting and tables in any language, plus a few terms for how much a text repeats
itself. Their truncated singular value decomposition gives the latent space. The labelled vectors, at most
``sample_size`` rows, are sent to all tasks; each task projects its documents and computes exact cosine
products against them, block by block. The labels of the nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from . import words
from .labels import held_out, labelled_sample
from .text import read_table

GRAMS, SHAPES = 2048, 16
#: Weight of a shape term; the byte sequences of a text have length 1 together.
SHAPE_WEIGHT = np.float32(0.5)
BLOCK = 256
_PIECE = 1 << 20


def term_counts(texts: pa.Array) -> np.ndarray:
    """One row of term counts per text; long texts are counted piece by piece."""
    data, offsets = words.text_buffer(texts)
    hashes, starts = words.word_hashes(texts)
    out = np.zeros((len(texts), GRAMS + SHAPES), np.float32)
    for k in range(len(texts)):
        for first in range(offsets[k], offsets[k + 1] - 2, _PIECE):
            part = data[first:min(first + _PIECE + 2, offsets[k + 1])].astype(np.uint32)
            gram = (part[:-2] * np.uint32(0x9E3779B1) + part[1:-1]) * np.uint32(0x85EBCA6B) + part[2:]
            gram *= np.uint32(0xC2B2AE35)
            out[k, :GRAMS] += np.bincount(gram >> np.uint32(21), minlength=GRAMS)
        own = hashes[starts[k]:starts[k + 1]]
        if len(own):
            # the share of words that repeat the last one, and of distinct words, as two one-hot terms
            again = int((own[1:] == own[:-1]).sum() * 7 // len(own))
            distinct = int(len(np.unique(own)) * 7 // len(own))
            out[k, GRAMS + again] = out[k, GRAMS + 8 + distinct] = 1
    return out


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    grams = np.log1p(counts[:, :GRAMS]) * rarity
    grams /= np.linalg.norm(grams, axis=1, keepdims=True) + 1e-9
    return np.hstack([grams, SHAPE_WEIGHT * counts[:, GRAMS:]])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / (np.linalg.norm(rows, axis=1, keepdims=True) + 1e-9)


class NeighbourVotes:
    """Labelled documents as unit vectors of a latent space."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, dimensions: int = 32, neighbours: int = 15):
        self.labels, self.neighbours = labels.astype(np.float32), min(neighbours, len(labels))
        if len(labels):
            self.rarity = np.log((1 + len(labels)) / (1 + (counts[:, :GRAMS] > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
            terms = _weighted(counts, self.rarity)
            _, axes = np.linalg.eigh(terms.T @ terms)
            self.axes = axes[:, ::-1][:, :dimensions].astype(np.float32)
            self.vectors = _unit(terms @ self.axes)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        out = np.full(len(counts), float(self.labels.mean()))
        for first in range(0, len(counts), BLOCK):
            block = counts[first:first + BLOCK]
            cosine = _unit(_weighted(block, self.rarity) @ self.axes) @ self.vectors.T
            near = np.argpartition(-cosine, self.neighbours - 1, axis=1)[:, :self.neighbours]
            weight = np.take_along_axis(cosine, near, axis=1).clip(0).astype(np.float64)
            total = weight.sum(axis=1)
            some = np.flatnonzero((total > 0) & block.any(axis=1))
            out[first + some] = (weight * self.labels[near]).sum(axis=1)[some] / total[some]
        return out.clip(0, 1)


def _counted(batches):
    for batch in batches:
        rows = [r.tobytes() for r in term_counts(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "counts"])


def _score(model: NeighbourVotes):
    def run(batches):
        for batch in batches:
            for first in range(0, len(batch), BLOCK):
                part = batch.slice(first, BLOCK)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.scores(term_counts(part.column(1))))], ["id", "score"])
    return run


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample_size: int = 3_000) -> NeighbourVotes:
    """Fit the latent space on at most ``sample_size`` labelled documents, chosen by the hash of their id."""
    session.ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, sample_size)
    rows = sample.select("label", "text").mapInArrow(_counted, "label int, counts binary").collect()
    counts = np.frombuffer(b"".join(r["counts"] for r in rows), np.float32).reshape(len(rows), GRAMS + SHAPES)
    return NeighbourVotes(counts, np.array([r["label"] for r in rows]))


def score_quality(docs: DataFrame, model: NeighbourVotes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and a ``score`` from 0 to 1 for every row; higher means likelier good.

    Only the text counts. An empty or NULL text has no neighbours and gets the share of good documents in the
    sample; without any labels every score is 0.5. Repeated rows score alike, and an empty table gives an empty
    result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_score(model), f"id {kind}, score double").withColumnRenamed("id", id_col)


def good_documents(docs: DataFrame, model: NeighbourVotes, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, judged where they are read."""
    score = F.arrow_udf(lambda texts: pa.array(model.scores(term_counts(texts))), "double")
    return docs.filter(score(F.coalesce(F.col(text_col), F.lit(""))) >= threshold)


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score and prediction for every text of the ``documents`` table, learnt from ``labels``."""
    docs = read_table(spark, folder, "documents")
    model = learn_quality(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
