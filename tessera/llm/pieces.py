"""Texts as ids of a byte-pair SentencePiece model, and back, in vectorised merge rounds.

The one-by-one algorithm merges the best-ranked pair of a text, the leftmost first, until no pair is left. Pieces never
run over the start of a word, so words are merged on their own, and each distinct word of a slice only once. All words
lie in one flat array of symbols. A round finds the best pair rank of each word and merges all pairs of that rank at
once, from the left. If such a merge opens a pair that is as good or better, later merges of that word wait for the next
round, which keeps its order. Then the array is compacted, and finished words leave it.

The model is only read here, never trained. Spark's driver reads the file, so executors need no copy of it.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from .text import read_table
from .words import spread

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Bytes of text that are encoded together, and ids that are decoded together; a longer text is a slice of its own.
SLICE_BYTES, SLICE_IDS = 2 << 20, 1 << 20
#: Characters of a word that is split further before it is merged.
LONG = 32
_NO_PAIR = np.int64(1 << 40)
_CODE_POINTS = 0x110000


@dataclass
class PieceModel:
    """A model as arrays. Symbols are piece ids, then single characters that pieces hold, then all other characters."""

    surface: np.ndarray         # bytes of each piece, one after another, with spaces for word marks
    surface_ends: np.ndarray
    marked: np.ndarray          # whether a piece starts with a word mark
    is_byte: np.ndarray
    byte_ids: np.ndarray        # piece id of each byte
    end_id: int
    symbol_of: np.ndarray       # symbol of each code point
    extra: np.ndarray           # characters that are no pieces of their own, by symbol
    pairs: np.ndarray           # left * symbols + right, sorted; then the piece it gives, and its rank
    merged: np.ndarray
    rank: np.ndarray
    opens_better: np.ndarray    # whether a pair with this piece can rank as high as the piece itself
    neighbours: np.ndarray      # characters that can stand side by side in a piece

    @property
    def first_other(self) -> int:
        return len(self.marked) + len(self.extra)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair of symbols."""
        key = left * (self.first_other + _CODE_POINTS) + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = self.pairs[at] == key
        return np.where(found, self.rank[at], _NO_PAIR), self.merged[at]


def read_model(path: str) -> PieceModel:
    """Read a byte-pair model with byte fallback that leaves texts as they are but for a leading space."""
    from sentencepiece import sentencepiece_model_pb2 as format_

    proto = format_.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    kind, trainer, normal = format_.ModelProto.SentencePiece, proto.trainer_spec, proto.normalizer_spec
    texts = [p.piece for p in proto.pieces]
    plain = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kind.NORMAL}
    supported = (trainer.model_type == trainer.BPE and trainer.byte_fallback and normal.add_dummy_prefix
                 and not normal.remove_extra_whitespaces and not normal.precompiled_charsmap
                 and not any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in proto.pieces)
                 and not any(SPACE in t.lstrip(SPACE) for t in plain))
    if not supported:
        raise ValueError(f"{path} is not a plain byte-pair model with byte fallback")

    extra = sorted({c for t in plain for c in t} - set(plain))
    symbols = plain | {c: len(texts) + k for k, c in enumerate(extra)}
    ranks = {s: r for r, s in enumerate(sorted({-p.score for p in proto.pieces}))}
    size = len(texts) + len(extra) + _CODE_POINTS
    table = sorted((symbols[t[:k]] * size + symbols[t[k:]], i, ranks[-proto.pieces[i].score])
                   for t, i in plain.items() for k in range(1, len(t)) if t[:k] in symbols and t[k:] in symbols)
    pairs, merged, rank = (np.array(column, np.int64) for column in zip(*table))
    own_rank = np.array([ranks[-p.score] for p in proto.pieces])
    opens_better = np.zeros(size, bool)
    for part in (pairs // size, pairs % size):
        whole = part < len(texts)
        opens_better[part[whole][rank[whole] <= own_rank[part[whole]]]] = True

    byte_of = {i: int(p.piece[3:5], 16) for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
    hidden = {i for i, p in enumerate(proto.pieces) if p.type == kind.CONTROL}
    surfaces = [b"" if i in hidden else bytes([byte_of[i]]) if i in byte_of else t.replace(SPACE, " ").encode() for i, t in enumerate(texts)]
    surfaces[trainer.unk_id] = trainer.unk_surface.encode()
    symbol_of = np.arange(_CODE_POINTS, dtype=np.int32) + len(texts) + len(extra)
    for c in (c for c in symbols if len(c) == 1):
        symbol_of[ord(c)] = symbols[c]
    return PieceModel(
        surface=np.frombuffer(b"".join(surfaces), np.uint8), surface_ends=np.cumsum([0, *map(len, surfaces)]),
        marked=np.array([t in plain and t.startswith(SPACE) for t in texts]), is_byte=np.isin(np.arange(len(texts)), list(byte_of)),
        byte_ids=np.array(sorted(byte_of, key=byte_of.get), np.int64), end_id=trainer.eos_id,
        symbol_of=symbol_of, extra=np.array([ord(c) for c in extra], np.int64), pairs=pairs, merged=merged, rank=rank, opens_better=opens_better[:len(texts)],
        neighbours=np.array(sorted({ord(a) * _CODE_POINTS + ord(b) for t in plain for a, b in zip(t, t[1:])}), np.int64))


def _chosen(model: PieceModel, symbol, part, rank, merged, best) -> np.ndarray:
    """Places whose pair is merged in this round, in order."""
    at = np.flatnonzero((rank == best[part]) & (rank < _NO_PAIR))
    run = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) > 1], np.arange(len(at)), 0))
    at = at[(np.arange(len(at)) - run) % 2 == 0]  # of overlapping pairs the leftmost is merged
    risky = np.flatnonzero(model.opens_better[merged[at]])
    if not len(risky):
        return at
    here, new = at[risky], merged[at[risky]]
    left = symbol[here - 1]
    after_merge = (risky > 0) & (at[risky - 1] == here - 2)
    left = np.where(after_merge, merged[here - 2], left)
    right_at = np.minimum(here + 2, len(symbol) - 1)
    has_left = (here > 0) & (part[here - 1] == part[here])
    has_right = (here + 2 < len(symbol)) & (part[right_at] == part[here])
    opened = (has_left & (model.look_up(left, new)[0] <= rank[here])) | (has_right & (model.look_up(new, symbol[right_at])[0] <= rank[here]))
    stops = here[opened]
    parts, first = np.unique(part[stops], return_index=True)
    last = np.full(len(best), len(symbol))
    last[parts] = stops[first]
    return at[at <= last[part[at]]]


def merge_symbols(model: PieceModel, symbol: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of each part until no pair is left; ``part`` numbers them from 0 in ascending order.

    Returns the symbols that remain and their parts.
    """
    done = []
    number = part  # the part's own number; ``part`` counts those still in work
    rank = np.full(len(symbol), _NO_PAIR)
    merged = np.zeros(len(symbol), np.int64)
    inside = np.flatnonzero(part[1:] == part[:-1])
    rank[inside], merged[inside] = model.look_up(symbol[inside], symbol[inside + 1])
    while len(symbol):
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        best = np.minimum.reduceat(rank, first)
        part = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(part)]))
        at = _chosen(model, symbol, part, rank, merged, best)
        symbol[at] = merged[at]
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        finished = (best == _NO_PAIR)[part]
        done.append((symbol[finished], number[finished]))
        keep &= ~finished
        at = (np.cumsum(keep) - 1)[at]
        symbol, part, number, rank, merged = (a[keep] for a in (symbol, part, number, rank, merged))
        rank[at] = _NO_PAIR
        touched = np.zeros(len(symbol) + 1, bool)
        touched[at] = touched[at - 1] = True  # the pairs on both sides of each new symbol
        changed = np.flatnonzero(touched[:-2])
        changed = changed[part[changed] == part[changed + 1]]
        rank[changed], merged[changed] = model.look_up(symbol[changed], symbol[changed + 1])
    symbol, number = (np.concatenate(a) if a else np.zeros(0, np.int64) for a in (list(zip(*done)) or ([], [])))
    order = np.argsort(number, kind="stable")
    return symbol[order], number[order]


def _encode_words(model: PieceModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words, and where each word's ids begin."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    length = np.array([len(t) for t in texts], np.int64)
    word = np.repeat(np.arange(len(texts)), length)
    symbol = model.symbol_of[points].astype(np.int64)
    # long words fall apart where no piece holds both neighbours, which leaves shorter parts
    cut = np.r_[True, word[1:] != word[:-1]][:len(points)]
    within = np.flatnonzero((length[word] > LONG) & ~cut)
    both = points[within - 1].astype(np.int64) * _CODE_POINTS + points[within]
    cut[within] = model.neighbours[np.minimum(np.searchsorted(model.neighbours, both), len(model.neighbours) - 1)] != both
    part = np.cumsum(cut) - 1
    word_of_part = word[cut]
    symbol, part = merge_symbols(model, symbol, part)
    word = word_of_part[part]

    pieces = len(model.marked)
    spelled = np.flatnonzero(symbol >= pieces)  # characters without a piece are given byte by byte
    if len(spelled):
        other = symbol[spelled] - pieces
        point = np.where(other < len(model.extra), model.extra[np.minimum(other, len(model.extra) - 1)] if len(model.extra) else 0, symbol[spelled] - model.first_other)
        data = np.frombuffer(point.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)
        counts = np.ones(len(symbol), np.int64)
        counts[spelled] = 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000)
        is_spelled = np.repeat(symbol >= pieces, counts)
        symbol, word = np.repeat(symbol, counts), np.repeat(word, counts)
        symbol[is_spelled] = model.byte_ids[data]
    return symbol, np.searchsorted(word, np.arange(len(texts) + 1))


def _numbered(word: np.ndarray, spaces: np.ndarray, first: int) -> tuple[list, np.ndarray]:
    """The distinct pairs of word and spaces, and the number of each pair, counted on from ``first``."""
    distinct, number = np.unique(np.stack([word, spaces]), axis=1, return_inverse=True)
    return distinct.T.tolist(), first + number.ravel()


def encode_texts(model: PieceModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each closed by the end id, and where each text's ids begin; NULL is an empty text."""
    texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
    split = pc.split_pattern(texts, " ")
    tokens = split.flatten()
    first = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
    text = np.repeat(np.arange(len(texts)), np.diff(np.r_[first, len(tokens)]))
    length = pc.binary_length(tokens).to_numpy()
    # every token follows a space; empty ones are further spaces, which belong to the next word or end the text
    last = np.zeros(len(tokens), bool)
    last[np.r_[first[1:], len(tokens)][:len(texts)] - 1] = True
    kept = np.flatnonzero((length > 0) | (last & (pc.binary_length(texts).to_numpy() > 0)[text]))
    spaces = kept - np.maximum(np.r_[-1, kept[:-1]], first[text[kept]] - 1)
    code = tokens.take(pa.array(kept)).dictionary_encode()
    names, word = code.dictionary.to_pylist(), code.indices.to_numpy().astype(np.int64)
    wide = np.flatnonzero(spaces > 1)
    distinct, word[wide] = _numbered(word[wide], spaces[wide], len(names))
    ids, begins = _encode_words(model, [SPACE + w for w in names] + [SPACE * m + names[w] for w, m in distinct])

    sizes = np.diff(begins)[word]
    total = np.bincount(text[kept], weights=sizes, minlength=len(texts)).astype(np.int64) + 1
    ends = np.cumsum(total)
    out = np.empty(ends[-1] if len(ends) else 0, np.int64)
    is_end = np.zeros(len(out), bool)
    is_end[ends - 1] = True
    out[is_end] = model.end_id
    out[~is_end] = ids[spread(begins[word], sizes)]
    return out, np.r_[0, ends]


def _spell(model: PieceModel, ids: np.ndarray) -> str:
    """One text with byte pieces that are no valid UTF-8: each stray byte becomes a replacement character."""
    out, run = [], b""

    def close(run: bytes) -> str:
        text, at = "", 0
        while at < len(run):
            for size in (1, 2, 3, 4):
                try:
                    text += run[at:at + size].decode()
                    at += size
                    break
                except UnicodeDecodeError:
                    continue
            else:
                text, at = text + "�", at + 1
        return text

    for i in ids.tolist():
        data = model.surface[model.surface_ends[i]:model.surface_ends[i + 1]].tobytes()
        if model.is_byte[i]:
            run += data
        else:
            out += [close(run), data.decode()]
            run = b""
    return "".join([*out, close(run)])


def decode_ids(model: PieceModel, ids: np.ndarray, begins: np.ndarray) -> pa.Array:
    """The texts that the ids stand for, without the space that encoding puts before them."""
    sizes = np.diff(model.surface_ends)[ids]
    start = model.surface_ends[ids]
    shown = np.flatnonzero(sizes)
    opening = shown[np.minimum(np.searchsorted(shown, begins[:-1]), len(shown) - 1)] if len(shown) else np.zeros(0, np.int64)
    opening = np.unique(opening[(opening >= begins[:-1]) & (opening < begins[1:])] if len(shown) else opening)
    opening = opening[model.marked[ids[opening]]]
    start[opening] += 1
    sizes = sizes.copy()
    sizes[opening] -= 1
    data = model.surface[spread(start, sizes)]
    ends = np.r_[0, np.cumsum(sizes)][begins]
    texts = pa.Array.from_buffers(pa.large_binary(), len(begins) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    try:
        return texts.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        out = []
        for k, raw in enumerate(texts):
            try:
                out.append(raw.as_py().decode())
            except UnicodeDecodeError:
                text = _spell(model, ids[begins[k]:begins[k + 1]])
                out.append(text[1:] if np.isin(opening, np.arange(begins[k], begins[k + 1])).any() else text)
        return pa.array(out, pa.string())


def _slices(batches, size_of, limit: int):
    """Parts of the batches with rows of at most ``limit`` together, or with one larger row."""
    for batch in batches:
        sizes = np.cumsum(size_of(batch).fill_null(0).to_numpy().astype(np.int64))
        first = 0
        while first < len(batch):
            before = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def encode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The piece ids of each text, closed by the end id: ``(id_col, ids)``, one row per input row.

    A NULL text is encoded like an empty one, as the end id alone. Ids may be NULL or repeated, other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    model = spark.sparkContext.broadcast(read_model(model_path))

    def run(batches):
        for part in _slices(batches, lambda batch: pc.binary_length(batch.column(1)), SLICE_BYTES):
            ids, begins = encode_texts(model.value, part.column(1))
            lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], [id_col, "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decode(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of each list of piece ids: ``(id_col, ids_col, text)``. NULL lists and empty ones give empty texts."""
    spark = encoded.sparkSession
    session.ship_package(spark)
    model = spark.sparkContext.broadcast(read_model(model_path))

    def run(batches):
        for part in _slices(batches, lambda batch: pc.list_value_length(batch.column(1)), SLICE_IDS):
            lists = part.column(1)
            begins = np.r_[0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy())].astype(np.int64)
            texts = decode_ids(model.value, lists.flatten().to_numpy().astype(np.int64), begins)
            yield pa.RecordBatch.from_arrays([part.column(0), lists, texts], [id_col, ids_col, "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(run, f"`{id_col}` {kind}, `{ids_col}` array<int>, text string")


def document_pieces(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Length and digests of each encoded and decoded text of the ``documents`` table.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names, unless a path is given.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    texts = decode(encode(read_table(spark, folder, "documents"), model_path), model_path)
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
