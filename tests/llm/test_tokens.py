import os
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

import numpy as np

from meterflow.llm.packing import best_fit_decreasing, bin_bound, pack, token_pieces
from meterflow.llm.pieces import decode_pieces, encode_pieces
from meterflow.llm.tokens import count_tokens, encode_whole, encoder
from tests.llm.corpus import documents, empty

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = ["the", " cat", "é", "  ", "\n", "<|endoftext|>", "12", "\t", "日本", "!!", " a", "\x85", "\x1c"]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=80), st.integers(3, 30), st.integers(1, 8))
def test_joined_chunks_equal_one_encoding(parts, chunk, overlap):
    text, enc = "".join(parts), encoder(PATH)
    assert encode_whole(enc, text, chunk, overlap).tolist() == enc.exact.encode(text, add_special_tokens=False).ids


def test_counts_equal_the_library(spark):
    docs = documents(spark)
    enc = encoder(PATH).exact
    expected = {r.doc_id: len(enc.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    counted = count_tokens(docs, PATH, 100).collect()
    assert len(counted) == docs.count() and {r.doc_id: r.n_tokens for r in counted} == expected
    assert all(r.over_limit == (r.n_tokens > 100) for r in counted)


def test_packed_pieces_cover_every_document(spark):
    pieces = pack(token_pieces(documents(spark), PATH, 64), "length", 64, group_items=100).toPandas()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["length"].sum() <= 64 and (own["offset"] == own["length"].cumsum() - own["length"]).all()
    tokens = {r.doc_id: r.n_tokens + 1 for r in count_tokens(documents(spark), PATH, 1).collect()}
    once = pieces.drop_duplicates(["doc_id", "piece"])
    assert once.groupby("doc_id")["length"].sum().to_dict() == tokens
    assert (once[once["piece"] > 0]["length"] == 64).all()
    assert pieces["sequence_id"].nunique() <= bin_bound(np.bincount(pieces["length"], minlength=65)) + 2


def test_pieces_hold_the_ids_of_the_library(spark):
    docs = documents(spark)
    enc = encoder(PATH).exact
    ids = {r.doc_id: np.array([*enc.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4") for r in docs.collect()}
    pieces = token_pieces(docs, PATH, 64).distinct().orderBy("doc_id", "piece").collect()
    ends = dict.fromkeys(ids, 0)
    for r in pieces:
        assert r.start == ends[r.doc_id] and 0 < r.length <= 64
        ends[r.doc_id] = r.start + r.length
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : ends[r.doc_id]].tobytes())
    assert ends == {i: len(own) for i, own in ids.items()}


def test_packing_an_empty_table(spark):
    assert pack(token_pieces(empty(spark), PATH, 64), "length", 64).count() == 0


@given(st.lists(st.integers(1, 50), min_size=1, max_size=60))
def test_bins_hold_their_items_and_respect_the_bound(sizes):
    bins = best_fit_decreasing(np.array(sizes), 50)
    assert np.bincount(bins, sizes).max() <= 50 and bins.max() + 1 >= bin_bound(np.bincount(sizes, minlength=51))


def test_pieces_decode_to_the_text(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    back = decode_pieces(encode_pieces(documents(spark), model), model).collect()
    assert back and all(r.decoded == (r.text or "") for r in back)
