import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tessera.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def _odd_texts():
    # made-up texts: all kinds of spaces, characters without a piece, markers and long runs
    rng = random.Random(5)
    texts = [None, "", " ", "   ", "a", " a", "a ", "a  b   c    ", "▁x ▁", "</s><s> <0x0A> <unk>", "\n\t \r\n", "\x00 \x7f",
             "naïve 中文字 \U0001F600\U0001F600 ü̈ �", "a" * 3000, " " * 500 + "x", "ab" * 700, "=" * 333, "x" + " " * 37]
    alphabet = ["the", "ing", "tion", " ", " ", "  ", "\n", "é", "ß", "1", "000", "--", "中", "\U0001F600", "q", "Z", "er", "aa", "▁", "͸"]
    return texts + ["".join(rng.choices(alphabet, k=rng.randrange(1, 60))) for _ in range(400)] + \
        ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(32, 0xD7FF)])) for _ in range(80)) for _ in range(200)]


def test_ids_and_texts_equal_the_library(spark, library):
    texts = _odd_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    got = pieces.decode(pieces.encode(docs.repartition(3), MODEL), MODEL).collect()
    ids = library.encode([t or "" for t in texts], add_eos=True)
    assert {r.doc_id: r.ids for r in got} == dict(enumerate(ids))
    assert {r.doc_id: r.text for r in got} == {i: library.decode(x) for i, x in enumerate(ids)}


def test_any_ids_are_decoded_like_the_library(library):
    model, rng = pieces.read_model(MODEL), random.Random(1)
    lists = [[], [2], [1, 2], [3 + 0x20, 28705], [28705, 28705, 259], [1, 28705, 300]]
    lists += [rng.choices([*range(3, 259), *range(260, 600), 1, 2, 28705], k=rng.randrange(12)) for _ in range(800)]
    begins = np.cumsum([0, *map(len, lists)])
    texts = pieces.decode_ids(model, np.array([i for x in lists for i in x], np.int64), begins)
    assert texts.to_pylist() == [library.decode(x) for x in lists]


def test_long_texts_are_slices_of_their_own(library):
    texts = [t or "" for t in _odd_texts()]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"]).slice(3)
    model, got = pieces.read_model(MODEL), []
    for part in pieces._slices([batch], lambda b: pa.compute.binary_length(b.column(0)), 64):
        ids, begins = pieces.encode_texts(model, part.column(0))
        got += [ids[a:b].tolist() for a, b in zip(begins, begins[1:])]
    assert got == library.encode(texts[3:], add_eos=True)


def test_empty_table_and_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")], "doc_id long, text string")
    assert [len(r.ids) for r in pieces.encode(docs, MODEL).collect()] == [3, 3]
    assert pieces.decode(pieces.encode(docs.limit(0), MODEL), MODEL).count() == 0
