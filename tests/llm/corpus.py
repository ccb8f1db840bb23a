"""Small invented texts for the tests: random words, copies, edits, and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, id string, row string, n long"


def texts(n: int = 60, seed: int = 5) -> list[str | None]:
    """Random texts, some repeated, edited or sharing a passage, then nulls, blanks and one long text."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ab", "lo", "Ri", "é", "st", "un", "ka"]) for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(40))
    out: list[str | None] = []
    for i in range(n):
        own = [word() for _ in range(rng.randint(5, 90))]
        if i % 5 == 1:
            own = (out[-1] or "x").split()
            own[len(own) // 2] = word()
        if i % 7 == 3:
            own.insert(3, passage)
        out.append(" ".join(own) if i % 9 or not out else out[rng.randrange(len(out))])
    return [*out, None, "", " \n\t", "one", "two words", "again " * 300, " ".join(word() for _ in range(9000))]


def documents(spark):
    """The texts as a table with null and clashing columns, and one row listed twice."""
    rows = [(i, t, None if i % 4 else "xx", None, "r", i) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[2]], SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
