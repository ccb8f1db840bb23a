import pytest
from pyspark.sql import functions as F

from meterflow.llm import passages
from tests.llm.corpus import documents, empty


def _expected(rows):
    seen, out = set(), {}
    for i, text in sorted({(i, t or "") for i, t in rows}):
        data = text.encode()
        removed = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                removed[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        out[i] = bytes(b for b, gone in zip(data, removed) if not gone)
    return out


@pytest.mark.parametrize("hot", [10**6, 1])
def test_kept_bytes_equal_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr(passages, "HOT_DOCUMENTS", hot)
    docs = documents(spark).withColumns({"found": F.lit("x"), "whole_text": F.lit(1), "spans": F.lit("old")})
    cut = passages.remove_repeats(docs).collect()
    assert len(cut) == docs.count()
    expected = _expected([(r.doc_id, r.text) for r in docs.collect()])
    assert {r.doc_id: bytes(r.kept) for r in cut} == expected
    assert all(r.n_bytes == len(r.kept) + sum(s.stop - s.start for s in r.spans) for r in cut)
    assert all((r.row, r.found, r.whole_text) == ("r", "x", 1) for r in cut)


def test_empty_table(spark):
    assert passages.remove_repeats(empty(spark)).count() == 0
