import numpy as np

from meterflow.llm.minhash import circulant_signature, near_duplicates
from meterflow.llm.text import mix
from tests.llm.corpus import documents, empty
from tests.llm.test_similarity import expected_groups


def test_groups_equal_brute_force(spark):
    docs = documents(spark)
    rows = near_duplicates(docs, 2, 80).collect()
    assert len(rows) == docs.count()
    assert {tuple(r) for r in rows} == expected_groups([(r.doc_id, r.text) for r in docs.collect()], 2, 80)


def test_equal_coordinates_estimate_similarity():
    for shared in (100, 500, 900, 8000):
        a, b = mix(np.arange(10_000, dtype=np.uint64)), mix(np.arange(10_000 - shared, 20_000 - shared, dtype=np.uint64))
        same = (circulant_signature(a, 2000) == circulant_signature(b, 2000)).mean()
        assert abs(same - shared / (20_000 - shared)) < 0.05


def test_empty_table(spark):
    assert near_duplicates(empty(spark), 2, 80).count() == 0
