import re

import pytest

from meterflow.llm.components import connected_components
from meterflow.llm.similarity import link_similar
from tests.llm.corpus import documents, empty


def expected_groups(rows, size, percent):
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)}
        sets[i] = runs or ({tuple(found)} if found else set())
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and least[a] > least[b]:
                    least[a], changed = least[b], True
    return {(i, len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("size, percent, block", [(3, 90, 10**6), (5, 80, 200), (2, 50, 10**6)])
def test_groups_equal_brute_force(spark, size, percent, block):
    docs = documents(spark)
    rows = link_similar(docs, size, percent, block_shingles=block).collect()
    assert len(rows) == docs.count()
    assert {tuple(r) for r in rows} == expected_groups([(r.doc_id, r.text) for r in docs.collect()], size, percent)


def test_empty_table(spark):
    assert link_similar(empty(spark), 3, 90).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 1 for i in range(1, 41)} | {100 + i: 100 for i in range(30)}
