import numpy as np
import pytest

from meterflow.llm import vectors
from meterflow.llm.vectors import codebook_digest, compress_vectors, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, row string, entry int"


def _rows(n=150, width=8):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, width))
    rows = [(int(i * 7 % n), (centres[i % 5] + rng.normal(size=width) / 5).tolist(), i % 3 or None, "r", 1) for i in range(n)]
    copies = [(n + i, rows[4][1], 9, None, None) for i in range(60)]
    odd = [
        (900, None, 1, None, None), (901, [1.0, None] * 4, 1, None, None), (902, [float("nan")] * 8, 1, None, None),
        (903, [float("inf")] + [0.0] * 7, 1, None, None), (904, [1.0] * 7, 1, None, None), (905, [], 1, None, None),
    ]
    return [*rows, *copies, *odd]


def _expected(rows, parts, entries, rounds):
    kept = sorted((i, np.float32(v), label) for i, v, label, *_ in rows if i < 900)
    units = {i: [int(np.floor(np.float64(x) * 1024)) for x in v] for i, v, _ in kept}
    width = len(next(iter(units.values()))) // parts
    cut = {i: [u[p * width : (p + 1) * width] for p in range(parts)] for i, u in units.items()}
    books = [[cut[i][p] for i in sorted(units)[:entries]] for p in range(parts)]

    def assign():
        found = {}
        for i in units:
            for p in range(parts):
                apart = [sum((a - b) ** 2 for a, b in zip(cut[i][p], e)) for e in books[p]]
                found[i, p] = apart.index(min(apart)), min(apart)
        return found

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [cut[i][p] for i in units if found[i, p][0] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    codes = {i: ("".join(f"{found[i, p][0]:02x}" for p in range(parts)), sum(found[i, p][1] for p in range(parts))) for i in units}
    labels = {i: label for i, _, label in kept}
    return {(i, *codes[i], sum(codes[j][1] for j in units if labels[j] == labels[i])) for i in units}, books


@pytest.mark.parametrize("task_parts", [250_000, 50])
def test_codes_equal_brute_force(spark, monkeypatch, task_parts):
    monkeypatch.setattr(vectors, "TASK_PARTS", task_parts)
    rows = _rows()
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), entries=20, rounds=4)
    expected, expected_books = _expected(rows, 4, 20, 4)
    assert {tuple(r) for r in coded.collect()} == expected
    assert [b.tolist() for b in books] == expected_books
    assert len(codebook_digest(books)) == 64


def test_empty_table(spark):
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and books == []


def test_repeated_and_missing_ids_are_separate_vectors(spark):
    rows = [(None, [1.0, 2.0, 3.0, 4.0], None, "", 0), (5, [1.0, 2.0, 3.0, 4.0], 1, "", 0), (5, [2.0, 2.0, 3.0, 4.0], 1, "", 0)]
    coded, _ = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (5, 0), (5, 0)]


def test_distances_are_exact_for_large_components():
    parts = np.array([[vectors.LARGEST, -vectors.LARGEST], [1, 1]])
    entry, error = nearest(parts, np.array([[0, 0], [-vectors.LARGEST, vectors.LARGEST]]))
    assert entry.tolist() == [0, 0] and error.tolist() == [2 * vectors.LARGEST**2, 2]
