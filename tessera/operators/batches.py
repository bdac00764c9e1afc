"""Bounded batches for steps that work on shapes in Python."""

from __future__ import annotations

import numpy as np

# Bytes of shapes that a step decodes and computes at once (about 60,000 vertices).
SHAPE_BYTES = 1_000_000


def by_size(batches, limit: int = SHAPE_BYTES):
    """The rows of ``batches`` in order, in frames whose shapes hold about ``limit`` bytes at most.

    Spark counts rows, not bytes, so a batch of large shapes would need many times the memory of one of small shapes. A
    row larger than the limit comes alone.
    """
    for pdf in batches:
        size = np.zeros(len(pdf), dtype=np.int64)
        for name in pdf.columns[pdf.dtypes == object]:
            size += np.fromiter((len(v) if isinstance(v, (bytes, bytearray)) else 0 for v in pdf[name]), np.int64, len(pdf))
        start, ends = 0, np.cumsum(size)
        while start < len(pdf):
            done = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, done + limit, side="right")), start + 1)
            yield pdf.iloc[start:stop] if stop - start < len(pdf) else pdf
            start = stop
