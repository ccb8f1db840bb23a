"""Encoding by the lattice of pieces, compared with the ids of the sentencepiece library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterflow.llm.pieces import LATTICE_CHARS, Encodings, Pieces, encode_pieces, fold_lattice, frequent_words
from tests.llm.corpus import documents, empty

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up fragments that merge with one another, or that no piece holds.
PARTS = ["the", " cat", "é", "  ", "\n", "日本", "!!", " a", " " * 15, " " * 37, "=====", "aaaaaaa", "▁", "1234", "\x00", "😀", "zhq"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def pieces():
    return Pieces(MODEL)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PARTS), st.text(max_size=5)), max_size=20))
def test_folded_words_equal_the_library(library, pieces, parts):
    text = "".join(parts)
    assert Encodings({}, pieces).encode(text).tolist() == library.encode(text)


def test_the_lattice_of_every_word_equals_the_library(spark, library, pieces):
    words = frequent_words(documents(spark), "text")
    found = {r.word: r.ids for r in fold_lattice(words, pieces).collect()}
    known = [r.word for r in words.collect() if all(c in pieces.ids for c in r.word)]
    assert len(known) > 100 and set(found) == set(known)
    for word, ids in found.items():
        # A line break before the word keeps the library from adding a space; it takes two pieces.
        assert ids == library.encode("\n" + word.replace("▁", " "))[2:]


def test_encoded_documents_equal_the_library(spark, library):
    # Made-up texts: one long word, one long run of spaces, and a column named like an internal one.
    long = spark.createDataFrame([(-1, "ab" * 20_000), (-2, " " * 50_000 + "x"), (-3, "y" * (LATTICE_CHARS + 1))], "doc_id long, text string")
    docs = documents(spark).select("doc_id", "text").union(long).withColumn("encoded text", F.lit(1)).withColumn("word", F.lit(2))
    rows = encode_pieces(docs, MODEL).collect()
    assert len(rows) == docs.count()
    assert all(r.ids == library.encode(r.text or "") and r["encoded text"] == 1 and r.word == 2 for r in rows)


def test_encoding_an_empty_table(spark):
    assert encode_pieces(empty(spark), MODEL).collect() == []
