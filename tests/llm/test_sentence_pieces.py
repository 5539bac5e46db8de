"""Sentence pieces against the library that defines them, over small made-up texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from furrow.llm import sentence_pieces

ODD = ["", " ", "a", "  a  b ", "Hello\n\tx  ", "▁a", "ﬁ Å①", "a\0b", "<s> </s> <0x0A>", "x" * 3000, " " * 37, "漢字かな交じり文。" * 50, "é ▁▁ b"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def test_ids_and_texts_equal_the_library(model_file, library):
    draw = np.random.default_rng(12)
    parts = ["a", "b", " ", "  ", "▁", "\n", "é", "漢", "the ", "ing", "'s", "1", "23", "①", "(", ").", "Entzachach", "\U0001f600"]
    texts = ODD + ["".join(draw.choice(parts, draw.integers(0, 40))) for _ in range(2000)]
    coder = sentence_pieces.encoder(model_file)
    ids, counts = coder.encode_texts(pa.array(texts, pa.large_string()))
    expected = [library.encode(t, add_bos=True, add_eos=True) for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert coder.vocabulary.decode(ids, counts) == [library.decode(x) for x in expected]


def test_any_ids_decode_like_the_library(model_file, library):
    draw = np.random.default_rng(13)
    rows = [draw.integers(0, 400, draw.integers(0, 12)).tolist() for _ in range(2000)]
    rows = [[i for i in row if i] for row in rows]
    counts = np.array(list(map(len, rows)))
    ids = np.array([i for row in rows for i in row], np.uint32)
    assert sentence_pieces.encoder(model_file).vocabulary.decode(ids, counts) == [library.decode(row) for row in rows]


def test_documents_round_trip(spark, model_file, library):
    rows = [(i, t, "kept") for i, t in enumerate([None, *ODD, *ODD])] + [(None, "no key", "kept"), (3, "same key", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = sentence_pieces.encode_documents(documents, model_file).withColumnRenamed("ids", "found")
    got = sentence_pieces.decode_documents(encoded, model_file, ids="found").collect()
    expected = [library.encode(t or "", add_bos=True, add_eos=True) for _, t, _ in rows]
    assert sorted((r.text or "", r.found, r.decoded) for r in got) == sorted(
        (t or "", ids, library.decode(ids)) for (_, t, _), ids in zip(rows, expected, strict=True)
    )
    assert sentence_pieces.encode_documents(documents.limit(0), model_file).collect() == []
