"""Prefix sums along a linked list that lies in a distributed table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import dealt, map_batches, stored

#: List elements that one task joins, and how many may be left for a single task at the end.
TASK_ROWS = 1_000_000
LAST_ROWS = 50_000


def chain(ids: np.ndarray, following: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join elements whose next one is here too.

    Returns the first element of each one's chain, the weights before it in the chain, and whether the chain ends with it.
    """
    order = np.argsort(ids)
    at = np.minimum(np.searchsorted(ids[order], following), len(ids) - 1)
    here = ids[order][at] == following
    jump, before = np.arange(len(ids)), np.zeros_like(weights)
    jump[order[at[here]]] = np.flatnonzero(here)
    inner = jump != np.arange(len(ids))
    before[inner] = weights[jump[inner]]
    while not np.array_equal(further := jump[jump], jump):
        before += before[jump]
        jump = further
    return ids[jump], before, ~here


def _chained(links: DataFrame, weights: list[str]) -> DataFrame:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema)
        if not len(table):
            return
        ids, following, *own = (c.to_numpy() for c in table.columns)
        own = np.stack(own, axis=1)
        head, before, last = chain(ids, following, own)
        columns = [ids, head, following, last, *before.T, *own.T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names)

    schema = pa.schema([(c, pa.int64()) for c in ("id", "next", *weights)])
    names = ["id", "head", "next", "last", *(f"before_{w}" for w in weights), *weights]
    return map_batches(
        links.select("id", "next", *weights), join, ", ".join(f"{n} {'boolean' if n == 'last' else 'long'}" for n in names)
    )


def prefix_sums(links: DataFrame, weights: list[str], near: str) -> DataFrame:
    """The sums of ``weights`` over all elements before each one.

    ``links`` has ``id`` (not negative), ``next`` (-1 at the end), the weights, and ``near``, by which most elements lie in one
    task with their next one. All columns are long. Tasks join what is next to each other to chains, and the
    chains form a shorter list. Its elements then meet in pairs by the toss of a coin, which removes about a
    quarter of them each time, until one task can hold the rest.
    """
    levels: list[DataFrame] = []
    while True:
        n = links.count()
        if n <= LAST_ROWS:
            meeting = links.coalesce(1)
        elif not levels:
            meeting = dealt(links, n, TASK_ROWS, near)
        else:
            coin = F.xxhash64("id", F.lit(len(levels))) % 2 == 0
            meeting = dealt(links.withColumn("pair", F.when(coin, F.col("next")).otherwise(F.col("id"))), n, TASK_ROWS, "pair")
        joined = stored(_chained(meeting, weights), "list-chains")
        levels.append(joined)
        if n <= LAST_ROWS:
            break
        links = joined.where("last").select(
            F.col("head").alias("id"), "next", *((F.col(f"before_{w}") + F.col(w)).alias(w) for w in weights)
        )
    found = levels.pop().select("id", *(F.col(f"before_{w}").alias(w) for w in weights))
    for joined in reversed(levels):
        heads = found.select(F.col("id").alias("head"), *(F.col(w).alias(f"head_{w}") for w in weights))
        sums = ((F.col(f"before_{w}") + F.col(f"head_{w}")).alias(w) for w in weights)
        found = stored(joined.join(heads, "head").select("id", *sums), "list-sums")
    return found
