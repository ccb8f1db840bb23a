"""Removal of repeated passages by suffix sorting.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts earlier in the corpus.
Each such string is routed by the 24-byte gram in it with the smallest hash, so that equal strings
meet in one task. There their suffixes are sorted, first by their leading bytes and then, where
longer prefixes agree, by blind tries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.tables import dealt, map_batches, stored, unused
from meterflow.llm.text import Block, blocks, run_sums

LENGTH = 100
GRAM = 24
SHALLOW = 16
#: Grams that are matched at a time, and bytes whose suffixes are sorted at a time.
BUCKET_GRAMS = 500_000
SORT_BYTES = 1 << 20
#: Grams and bytes of strings that one task gets.
TASK_GRAMS = 2_000_000
TASK_BYTES = 32 << 20
#: A gram found in more documents than this is routed by the end of each string as well.
HOT_DOCUMENTS = 20_000
_POSITION_BITS = 31


def anchors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Strings of ``LENGTH`` bytes in runs that share their gram with the smallest hash.

    Returns, for each run, the document, the first string's start, the number of strings and the
    gram's hash.
    """
    n = len(block.data) - LENGTH + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    at = np.arange(len(block.data) - GRAM + 1)
    hashes = run_sums(block, at, at + GRAM, False)
    width, done = LENGTH - GRAM + 1, 1
    least = (hashes >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | at.astype(np.uint64)
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    gram = (least & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
    document = np.searchsorted(block.offsets, np.arange(n), side="right") - 1
    valid = np.arange(n) + LENGTH <= block.offsets[document + 1]
    gram = np.where(valid, gram, -1)
    starts = np.flatnonzero(np.concatenate([[True], (gram[1:] != gram[:-1]) | (document[1:] != document[:-1])]))
    counts = np.diff(np.append(starts, n))
    kept = gram[starts] >= 0
    starts, counts = starts[kept], counts[kept]
    return document[starts], starts, counts, hashes[gram[starts]]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def _shared_grams(texts: DataFrame, buckets: int) -> DataFrame:
    """The routing grams of each document (``row``, ``gram``) that another place in the corpus has too."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, grams, owners = batch.column(0).to_numpy().view(np.uint64), [], []
            for block in blocks(batch.column(1)):
                document, _, _, gram = anchors(block)
                grams.append(gram)
                owners.append(rows[block.first + document])
            if not sum(map(len, grams)):
                continue
            gram, owner = np.concatenate(grams), np.concatenate(owners)
            order = np.argsort(gram, kind="stable")
            gram, owner = gram[order], owner[order]
            same = gram[1:] == gram[:-1]
            repeated = np.concatenate([same, [False]]) | np.concatenate([[False], same])
            known = np.stack([owner[repeated], gram[repeated]], axis=1)
            first = np.concatenate([[True], ~same])
            gram, owner = gram[first], owner[first]
            target = (gram >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.searchsorted(target, np.arange(buckets + 1))
            used = np.flatnonzero(np.diff(cuts))
            out = [(int(i), gram[cuts[i] : cuts[i + 1]], owner[cuts[i] : cuts[i + 1]]) for i in used]
            out.append((int(used[-1]), np.zeros(0, np.uint64), known))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([x[0] for x in out], pa.int64()),
                    pa.array([x[1].tobytes() for x in out], pa.binary()),
                    pa.array([x[2].tobytes() for x in out], pa.binary()),
                ],
                ["bucket", "grams", "owners"],
            )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(grams: list, owners: list) -> pa.RecordBatch:
            gram = np.concatenate([np.zeros(0, np.uint64), *grams])
            owner = np.concatenate([np.zeros(0, np.uint64), *owners])
            order = np.argsort(gram)
            same = gram[order][1:] == gram[order][:-1]
            marks = np.zeros(len(gram), dtype=bool)
            marks[order[1:][same]] = True
            marks[order[:-1][same]] = True
            return pa.RecordBatch.from_arrays([_signed(owner[marks]), _signed(gram[marks])], ["row", "gram"])

        current, grams, owners = None, [], []
        for batch in batches:
            for bucket, g, o in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current:
                    yield flush(grams, owners)
                    current, grams, owners = bucket, [], []
                if g:
                    grams.append(np.frombuffer(g, dtype=np.uint64))
                    owners.append(np.frombuffer(o, dtype=np.uint64))
                else:
                    known = np.frombuffer(o, dtype=np.uint64).reshape(-1, 2)
                    yield pa.RecordBatch.from_arrays([_signed(known[:, 0]), _signed(known[:, 1])], ["row", "gram"])
        yield flush(grams, owners)

    routed = map_batches(texts.select("row", "text"), route, "bucket long, grams binary, owners binary")
    routed = dealt(routed, buckets * BUCKET_GRAMS, TASK_GRAMS, "bucket").sortWithinPartitions("bucket")
    return map_batches(routed, match, "row long, gram long").distinct()


def _agreement(block: Block, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the strings at ``a`` and ``b`` share from their start, up to ``LENGTH``."""
    low, high = np.full(len(a), SHALLOW), np.full(len(a), LENGTH)
    whole = run_sums(block, a, a + LENGTH, False) == run_sums(block, b, b + LENGTH, False)
    low[whole] = LENGTH
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_] + 1) // 2
        x, y = a[open_], b[open_]
        equal = run_sums(block, x, x + middle, False) == run_sums(block, y, y + middle, False)
        low[open_] = np.where(equal, middle, low[open_])
        high[open_] = np.where(equal, high[open_], middle - 1)
    return low


def repeated_starts(block: Block, starts: np.ndarray) -> np.ndarray:
    """Marks of the strings at ``starts`` that equal one earlier in the list.

    Sorting by eight bytes at a time orders the suffixes to a depth of ``SHALLOW``. Each group
    that still agrees then descends a blind trie: its members branch by the length at which they
    leave the group's first string and by their byte there, and those equal to it are done.
    """
    wide = np.lib.stride_tricks.sliding_window_view(block.data, 8)
    order, group = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64)
    for depth in range(0, SHALLOW, 8):
        word = np.ascontiguousarray(wide[starts[order] + depth]).view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((word, group)) if depth else np.argsort(word, kind="stable")
        order, word, group = order[by], word[by], group[by]
        group = np.cumsum(np.concatenate([[False], (word[1:] != word[:-1]) | (group[1:] != group[:-1])]))
    marks = np.zeros(len(starts), dtype=bool)
    while len(order):
        begins = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(np.append(begins, len(order)))
        several = np.repeat(sizes > 1, sizes)
        pivot = np.repeat(order[begins], sizes)[several]
        order, group = order[several], group[several]
        depth = _agreement(block, starts[order], starts[pivot])
        same = depth == LENGTH
        marks[order[same & (order != pivot)]] = True
        order, group, depth = order[~same], group[~same], depth[~same]
        branch = depth * 256 + block.data[starts[order] + depth]
        by = np.lexsort((order, branch, group))
        order, group, branch = order[by], group[by], branch[by]
        group = np.cumsum(np.concatenate([[False], (branch[1:] != branch[:-1]) | (group[1:] != group[:-1])])[: len(order)])
    return marks


def _strings(texts: DataFrame, id_type: str) -> DataFrame:
    """The text around every shared gram: runs of strings that it routes, with their first start.

    Of runs with equal text in one batch of documents only the first is kept; the others are
    marked ``repeated`` and lose their text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = pc.sort_indices(
                batch.select(["id", "row"]), sort_keys=[("id", "ascending"), ("row", "ascending")], null_placement="at_start"
            )
            batch = batch.take(order)
            shared, hot = batch.column("grams"), batch.column("hot")
            seen: dict[bytes, tuple[int, int]] = {}
            keys = batch.column("row").to_pylist()
            for block in blocks(batch.column("text")):
                document, start, count, gram = anchors(block)
                out: list[list] = [[], [], [], [], [], []]
                ends = np.searchsorted(document, np.arange(len(block) + 1))
                for i in range(len(block)):
                    row = block.first + i
                    own = np.sort(shared[row].values.to_numpy().view(np.uint64))
                    busy = set(hot[row].as_py() or ())
                    g = gram[ends[i] : ends[i + 1]]
                    hits = np.flatnonzero(own[np.minimum(np.searchsorted(own, g), len(own) - 1)] == g) + ends[i]
                    for k in hits.tolist():
                        s, n = int(start[k]), int(count[k])
                        key = int(gram[k].view(np.int64))
                        pieces = [(s, n)] if key not in busy else [(s + j, 1) for j in range(n)]
                        for a, m in pieces:
                            text = block.data[a : a + m + LENGTH - 1].tobytes()
                            digest = hashlib.blake2b(text, digest_size=16).digest()
                            at = a - int(block.offsets[i])
                            again = digest in seen
                            if again and seen[digest] == (keys[row], at):  # the document is listed twice
                                continue
                            seen.setdefault(digest, (keys[row], at))
                            end = hashlib.blake2b(text[-GRAM:], digest_size=7).digest()
                            route = int.from_bytes(end, "little") if key in busy else key
                            for column, value in zip(out, (row, route, at, m, again, None if again else text)):
                                column.append(value)
                if out[0]:
                    rows = pa.array(out[0])
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("id").take(rows),
                            batch.column("row").take(rows),
                            pa.array(out[1], pa.int64()),
                            pa.array(out[2], pa.int64()),
                            pa.array(out[3], pa.int64()),
                            pa.array(out[4], pa.bool_()),
                            pa.array(out[5], pa.binary()),
                        ],
                        ["id", "row", "route", "start", "n", "repeated", "string"],
                    )

    schema = f"id {id_type}, row long, route long, start long, n long, repeated boolean, string binary"
    return map_batches(texts.select("id", "row", "text", "grams", "hot"), cut, schema)


def _repeated_spans(strings: DataFrame) -> DataFrame:
    """Spans (``row``, ``start``, ``stop``) of bytes covered by a repeated string, from strings dealt by route."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts)
            text = table.column("string").combine_chunks().cast(pa.large_binary())
            offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
            data = np.frombuffer(text.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            block = Block(0, data, offsets - offsets[0])
            n, row, start = (table.column(c).to_numpy() for c in ("n", "row", "start"))
            # a document listed twice is not its own copy
            first = np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] != start[:-1])])
            owner = np.repeat(np.arange(len(n)), n)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            owner, within = owner[first[owner]], within[first[owner]]
            marks = repeated_starts(block, block.offsets[owner] + within)
            owner, at = owner[marks], (start[owner] + within)[marks]
            begins = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1)])[: len(at)])
            last = np.append(begins[1:], len(at))[: len(begins)] - 1
            return pa.RecordBatch.from_arrays(
                [pa.array(row[owner[begins]]), pa.array(at[begins]), pa.array(at[last] + LENGTH)], ["row", "start", "stop"]
            )

        parts: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            routes = batch.column("route").to_numpy()
            edges = np.concatenate([[0], np.flatnonzero(routes[1:] != routes[:-1]) + 1, [len(routes)]])
            if parts and len(routes) and parts[-1].column("route")[-1].as_py() != routes[0] and size > SORT_BYTES:
                yield flush(parts)
                parts, size = [], 0
            begin = 0
            for end in edges[1:-1].tolist():
                own = batch.slice(begin, end - begin)
                if size + own.nbytes > SORT_BYTES:
                    yield flush([*parts, own])
                    parts, size, begin = [], 0, end
            rest = batch.slice(begin)
            if len(rest):
                parts.append(rest)
                size += rest.nbytes
        if parts:
            yield flush(parts)

    size = strings.agg(F.coalesce(F.sum(F.octet_length("string")), F.lit(0))).first()[0]
    own = dealt(strings.where("not repeated"), size, TASK_BYTES, "route")
    own = own.sortWithinPartitions("route", F.asc_nulls_first("id"), "row", "start")
    return map_batches(
        own.select("row", "route", "start", "n", "string"), sort, "row long, start long, stop long"
    ).unionByName(
        strings.where("repeated").select("row", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("stop"))
    )


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", as_text: bool = False
) -> DataFrame:
    """Remove every byte that a 100-byte string covers which also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller position of the same one. Strings
    are compared as they stand in the input. All columns stay, and these are added: ``n_bytes`` (of the
    text), ``spans`` (the removed ``start`` and ``stop`` positions, sorted and apart) and ``kept`` (the remaining
    bytes, which may break characters; ``as_text`` makes it a string without broken ones). A null text counts as empty. Null ids come first, and
    equal ids are ordered by a hash. Rows equal in id and text are one document listed twice and
    are treated alike. Input columns with the names of added ones are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row, whole_text, found = (unused(docs, name) for name in ("row", "whole_text", "found"))
    keyed = docs.withColumns({row: F.xxhash64(F.col(id_col), F.col(id_col).isNull(), text), whole_text: text})
    texts = keyed.select(F.col(id_col).alias("id"), F.col(row).alias("row"), F.col(whole_text).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shared = stored(_shared_grams(texts, 1 + size // 39 // BUCKET_GRAMS), "shared-grams")
    hot = shared.groupBy("gram").count().where(F.col("count") > HOT_DOCUMENTS).select("gram", F.lit(True).alias("busy"))
    grams = (
        shared.join(hot, "gram", "left")
        .groupBy("row")
        .agg(F.collect_list("gram").alias("grams"), F.collect_list(F.when(F.col("busy"), F.col("gram"))).alias("hot"))
    )
    strings = stored(_strings(texts.join(grams, "row"), texts.schema["id"].dataType.simpleString()), "shared-strings")
    spans = _repeated_spans(strings).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(found))

    fields = docs.drop("n_bytes", "spans", "kept").schema.fields
    joined = keyed.join(stored(spans.withColumnRenamed("row", row), "spans"), row, "left").select(
        *(F.col(f"`{f.name}`") for f in fields), whole_text, found
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for whole, found in zip(batch.column(len(fields)), batch.column(len(fields) + 1)):
                data = whole.as_buffer().to_pybytes()
                merged: list[dict] = []
                for span in found.as_py() or ():
                    if merged and span["start"] <= merged[-1]["stop"]:
                        merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
                    else:
                        merged.append(span)
                ends = [0, *(s["stop"] for s in merged)]
                starts = [*(s["start"] for s in merged), len(data)]
                sizes.append(len(data))
                spans.append(merged)
                rest = b"".join(data[a:b] for a, b in zip(ends, starts))
                kept.append(rest.decode(errors="ignore") if as_text else rest)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[: len(fields)],
                    pa.array(sizes, pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                    pa.array(kept, pa.string() if as_text else pa.binary()),
                ],
                [*(f.name for f in fields), "n_bytes", "spans", "kept"],
            )

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])
    added = [("n_bytes", T.LongType()), ("spans", T.ArrayType(span)), ("kept", T.StringType() if as_text else T.BinaryType())]
    return map_batches(joined, cut, T.StructType([*fields, *(T.StructField(*f) for f in added)]))
