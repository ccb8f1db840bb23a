"""Packing of documents into fixed-length training sequences, with certified sequence counts."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.tables import stored
from meterflow.llm.tokens import encode_whole, encoder

#: Items that one task packs at a time; each takes some 60 bytes there.
GROUP_ITEMS = 100_000


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise every whole text, close it with ``end_id`` and cut only what exceeds ``capacity``.

    One row per piece: the id, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``ids_crc32`` of its little-endian 32-bit ids. All pieces of a cut document but the first are
    full. A null text counts as empty and gives a piece that holds ``end_id`` alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_path)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(encode_whole(enc, text.as_py() or ""), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                ends = range(first, len(ids) + 1, capacity)
                for k, end in enumerate(ends):
                    begin = max(0, end - capacity) if k else 0
                    row.append(i)
                    piece.append(k)
                    start.append(begin)
                    length.append(end - begin)
                    crc.append(zlib.crc32(ids[begin:end]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(x, pa.int64()) for x in (start, length, crc)),
                ],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("piece", T.IntegerType()),
            *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")),
        ]
    )
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def bin_bound(counts: np.ndarray) -> int:
    """A lower bound on the bins that items need, from dual feasible functions.

    ``counts`` has the number of items of each size, from 0 to the capacity of a bin.
    For each threshold t, items above ``capacity - t`` count as a whole bin, those below t as nothing
    and the others by their size. Each rounded sum is a bound; the largest one is returned.
    """
    capacity = len(counts) - 1
    numbers, volumes = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(1, capacity // 2 + 1)
    whole = numbers[-1] - numbers[capacity - t]
    partial = volumes[capacity - t] - volumes[t - 1]
    bounds = whole + -(-partial // capacity)
    return int(max(bounds.max(initial=0), -(-volumes[-1] // capacity)))


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin that still holds it."""
    bins = np.empty(len(sizes), dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r is set if a bin with r units left exists
    n = 0
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        fitting = free >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                free ^= 1 << room
        else:
            room, b, n = capacity, n, n + 1
        bins[i] = b
        left = room - size
        if left:
            if not open_bins[left]:
                free |= 1 << left
            open_bins[left].append(b)
    return bins


def _pack_partitions(items: DataFrame, size_col: str, capacity: int, parts: int, first_id: int) -> DataFrame:
    """Deal the items to ``parts`` partitions and pack each on its own.

    Adds ``sequence_id``, ``offset``, ``fill`` (of the sequence) and ``open`` (the partition is above its
    bound, or this is its last, part-filled sequence).
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        sizes = table.column(size_col).to_numpy().astype(np.int64)
        bins = best_fit_decreasing(sizes, capacity)
        fill = np.bincount(bins, weights=sizes).astype(np.int64)
        gap = len(fill) > bin_bound(np.bincount(sizes, minlength=capacity + 1))
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        starts = np.searchsorted(bins[order], np.arange(len(fill)))
        offset = np.empty(len(sizes), dtype=np.int64)
        offset[order] = before - before[starts][bins[order]]
        loose = fill < (capacity if gap else fill.min() + 1)
        first = first_id + TaskContext.get().partitionId() * (1 << 24)
        for name, values in (
            ("sequence_id", first + bins),
            ("offset", offset),
            ("open", loose[bins] & (fill[bins] < capacity)),
        ):
            table = table.append_column(name, pa.array(values))
        yield from table.combine_chunks().to_batches()

    schema = T.StructType(
        [
            *items.schema.fields,
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
            T.StructField("open", T.BooleanType()),
        ]
    )
    return items.repartition(parts).mapInArrow(pack, schema)


def _size_counts(items: DataFrame, size_col: str, capacity: int) -> np.ndarray:
    """The number of items of each size up to ``capacity``."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for size, n in items.groupBy(size_col).agg(F.count(F.lit(1))).collect():  # one row per size
        counts[size] = n
    return counts


def pack(items: DataFrame, size_col: str, capacity: int, group_items: int = GROUP_ITEMS) -> DataFrame:
    """Place items into as few sequences of ``capacity`` as can be found, none of them cut.

    Adds ``sequence_id`` and ``offset``; the items of a sequence lie gapless from offset 0. Each partition
    is packed by best-fit decreasing and its sequence count compared with a lower bound. Partitions
    above their bound hand in the items of all part-filled sequences, the others those of their
    emptiest one. These are dealt anew and repacked, until nothing more is saved or their sequences are
    as few as the bound on all of them. Sizes lie between 1 and ``capacity``; equal rows are packed like any others.
    """
    items = stored(items, "pack-items")
    columns = items.columns
    kept, loose, before = [], items, None
    for k in count():
        sizes = _size_counts(loose, size_col, capacity)
        if before is not None and before <= bin_bound(sizes):
            break
        parts = -(-int(sizes.sum()) // group_items) or 1
        placed = stored(_pack_partitions(loose.select(columns), size_col, capacity, parts, k << 48), "packed")
        if before is not None:
            after = placed.select("sequence_id").distinct().count()
            if after >= before:
                break
        kept.append(placed.where(~F.col("open")))
        loose = placed.where("open")
        before = loose.select("sequence_id").distinct().count()
    out = loose
    for part in kept:
        out = out.unionByName(part)
    return out.drop("open")
