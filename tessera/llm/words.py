"""Word sequences as arrays of 64-bit hashes, for operators that compare passages inside Spark tasks.

Texts stay in the Arrow buffers Spark hands over. They are hashed in slices cut at white space, so memory
depends on the slice and not on the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return mix(values)


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base², ...; kept for the next slice, which is about as long."""
    if n > len(_POWERS.get(int(base), ())):
        out = np.full(max(n, SLICE_BYTES + 64), base, np.uint64)
        out[0] = 1
        _POWERS[int(base)] = np.multiply.accumulate(out)
    return _POWERS[int(base)][:n]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; NULL texts are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), ends


def _slices(data: np.ndarray, first: int, last: int) -> Iterator[tuple[int, int]]:
    while first < last:
        end = min(last, first + SLICE_BYTES)
        step = SLICE_BYTES
        while end < last and not _SPACE[data[end]]:  # move on to the end of the word
            gap = np.flatnonzero(_SPACE[data[end:min(last, end + step)]])
            end = end + int(gap[0]) if len(gap) else min(last, end + step)
        yield first, end
        first = end


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin (one more entry than texts).

    A word is a run of bytes other than ASCII white space. ``fold_case`` treats A-Z like a-z.
    """
    data, offsets = text_buffer(texts)
    hashes, starts = [], []
    if len(offsets) > 1:
        for first, end in _slices(data, int(offsets[0]), int(offsets[-1])):
            part = data[first:end]
            inside = ~_SPACE[part]
            cut = np.zeros(len(part) + 1, bool)  # where one text ends and the next begins, so does a word
            lo, hi = np.searchsorted(offsets, (first, end + 1))
            cut[offsets[lo:hi] - first] = True
            begin = inside & cut[:-1]
            begin[0] |= inside[0]
            begin[1:] |= inside[1:] & ~inside[:-1]
            stop = np.zeros(len(part) + 1, bool)
            stop[1:] = inside
            stop[1:-1] &= ~inside[1:] | cut[1:-1]
            s, e = np.flatnonzero(begin), np.flatnonzero(stop)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_VALUES[fold_case][part] * _powers(_BASE, len(part)), out=sums[1:])
            hashes.append(mix((sums[e] - sums[s]) * _powers(_BASE_INVERSE, len(part))[s]))
            starts.append(s + first)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(max(1, len(offsets)), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive words, by first word; none where fewer follow."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= _BASE
        out += words[k:k + n]
    return mix(out)


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of word spans of any length, given by first word and end (exclusive)."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_BASE, len(words)), out=sums[1:])
    spans = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(words))[starts]
    return mix(spans ^ mix((ends - starts).astype(np.uint64)))


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes of ``counts`` consecutive places from each of ``starts``."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
