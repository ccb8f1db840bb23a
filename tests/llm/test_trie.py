import hashlib
import random

import pytest

from meterflow.llm import ranking
from meterflow.llm.ranking import prefix_sums
from meterflow.llm.trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, parent string"


def _turns():
    """Made-up chat turns with shared starts, copies, nulls and a repeated row."""
    rng = random.Random(2)
    chats = {}
    for c in range(80):
        own = [(rng.choice(["user", None]), rng.choice(["hé", "yes", "no", None])) for _ in range(rng.randint(1, 6))]
        chats[c * 3] = chats[rng.randrange(c) * 3] if c % 4 == 3 else own
    chats[500] = [("user", "x" * 50)] * 400
    rows = [(c, t or None, r, x, "n", None) for c, own in chats.items() for t, (r, x) in enumerate(own)]
    return [*rows, rows[0], (None, 1, "user", "lost", "n", None)]


def _expected(rows, turnless):
    chats = {c: [] for c in turnless}
    for c, t, r, x, *_ in rows:
        if c is not None:
            chats.setdefault(c, []).append((-1 if t is None else t, r or "", x or ""))
    chats = {c: [(r, x) for _, r, x in sorted(own)] for c, own in chats.items()}
    members = {}
    for c, own in chats.items():
        for d in range(len(own) + 1):
            members.setdefault(tuple(own[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    out, totals = set(), {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[k] for k in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
        ends = ",".join(str(c) for c in sorted(members[node]) if len(chats[c]) == len(node))
        out.add((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
            *totals[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return out


@pytest.mark.parametrize("last_rows", [50_000, 20])
def test_nodes_equal_brute_force(spark, monkeypatch, last_rows):
    monkeypatch.setattr(ranking, "LAST_ROWS", last_rows)
    rows, turnless = _turns(), [7, 9999]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = conversation_trie(turns, spark.createDataFrame([(c,) for c in turnless], "conv_id long")).collect()
    expected = _expected(rows, turnless)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_empty_table(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sums_along_a_scrambled_list(spark, monkeypatch):
    monkeypatch.setattr(ranking, "LAST_ROWS", 10)
    ids = random.Random(1).sample(range(10_000), 500)
    rows = [(a, b, i % 7, i % 13) for i, (a, b) in enumerate(zip(ids, [*ids[1:], -1]))]
    sums = prefix_sums(spark.createDataFrame(rows, "id long, next long, w long, near long"), ["w"], "near").collect()
    assert {r.id: r.w for r in sums} == {a: sum(k % 7 for k in range(i)) for i, a in enumerate(ids)}
