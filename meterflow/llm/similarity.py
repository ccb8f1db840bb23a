"""Exact Jaccard links between documents, found by routing and signature trees.

Documents are compared as sets of word shingles; equal sets count once. The hash range is cut
into segments so that two similar sets must agree on at least one whole segment. The sets that agree
on a segment are searched with a signature tree, which pairs them only where token bitmaps and
sizes leave enough room for the overlap. What it connects forms a cluster, and a second tree over
each cluster compares the sets themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.components import connected_components
from meterflow.llm.tables import dealt, map_batches, stored
from meterflow.llm.text import blocks, mix, shingles, words

#: Segment keys that are matched at a time, keys and shingles dealt to one task, and shingles that it compares at a time.
BUCKET_KEYS = 500_000
TASK_KEYS = 2_000_000
TASK_SHINGLES = 4_000_000
BLOCK_SHINGLES = 4_000_000
#: Texts from which common shingles are learned (about as many), and in how many of them such a
#: shingle occurs. Segments leave common shingles out, which changes the work but not the result.
SAMPLE_TEXTS, COMMON_TEXTS = 5000, 5
LEAF = 16


@dataclass(frozen=True)
class Threshold:
    """Sets are linked if ``100 * intersection >= percent * union``."""

    percent: int

    def linked(self, a: int, b: int, shared: int) -> bool:
        return 100 * shared >= self.percent * (a + b - shared)

    def least_shared(self, a, b):
        """The smallest intersection that links sets of sizes ``a`` and ``b``."""
        return -(-self.percent * (a + b) // (100 + self.percent))


@lru_cache(maxsize=4)
def _classes(percent: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Size classes, and for each the numbers of segments and of segments that a set may skip.

    A set's partners lie in its own class or a neighbouring one. If the smaller set of a linked
    pair is in a class, the two differ in at most ``d`` shingles. Of ``d + 1 + 2 * skip`` segments they
    agree on ``2 * skip + 1`` at least, so each may skip its ``skip`` smallest ones.
    """
    starts, segments = [1], []
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
        differ = (starts[-1] - 1) * (100 - percent) // percent
        skip = 0
        for k in range(differ // 2 + 1 if starts[-2] < 1 << 20 else 0):
            empty = (differ + 1 + 2 * k) * np.exp(-starts[-2] / (differ + 1 + 2 * k))
            if k >= empty + 2 * np.sqrt(empty):
                skip = k
                break
        segments.append((differ + 1 + 2 * skip, skip))
    return np.array(starts), segments


@lru_cache(maxsize=1024)
def _edges(segments: int) -> np.ndarray:
    return np.array([(i << 64) // segments for i in range(1, segments)], dtype=np.uint64)


def segment_keys(own: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Keys of a set's segments, at least one of which every linked set shares.

    ``own`` holds the sorted hashes that take part, ``size`` is that of the whole set.
    """
    starts, segments = _classes(percent)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(own, 7), dtype=np.uint64)])
    c = int(np.searchsorted(starts, size, side="right")) - 1
    keys = []
    for k in (c, c - 1):
        if k < 0 or segments[k][0] < 2:
            continue
        m, skip = segments[k]
        bounds = np.concatenate([[0], np.searchsorted(own, _edges(m)), [len(own)]])
        values = mix((sums[bounds[1:]] - sums[bounds[:-1]]) ^ mix(np.arange(m, dtype=np.uint64), 1000 + k))
        keys.append(values[np.argsort(np.diff(bounds), kind="stable")[skip:]] if skip else values)
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, with A-Z read as a-z."""
    for block in blocks(texts):
        hashes, bounds = shingles(words(block, fold_case=True), size)
        for a, b in zip(bounds, bounds[1:]):
            yield np.unique(hashes[a:b])


def set_hash(own: np.ndarray) -> int:
    return int(mix(own, 3).sum(dtype=np.uint64)) if len(own) else 0


def signed(x: np.ndarray | list[int]) -> pa.Array:
    return pa.array(np.asarray(x, dtype=np.uint64).view(np.int64))


def signature(own: np.ndarray) -> bytes:
    """A bitmap of a set's hashes, with at least two bits for each up to a bound."""
    bits = 1 << int(np.clip(np.ceil(np.log2(2 * len(own))), 9, 14))
    row = np.zeros(bits, dtype=bool)
    row[(own % np.uint64(bits)).astype(np.int64)] = True
    return np.packbits(row).tobytes()


def _same_width(signs: list[bytes]) -> np.ndarray:
    """The bitmaps as rows of 64-bit words, wider ones folded to the width of the narrowest."""
    width = min(map(len, signs))
    return np.stack(
        [np.bitwise_or.reduce(np.frombuffer(s, dtype=np.uint64).reshape(-1, width // 8), axis=0) for s in signs]
    )


class SignatureTree:
    """Sets of one group in a hierarchy of token bitmaps and size ranges, with their links.

    Without the ``sets`` themselves, every pair that its bitmaps and sizes allow counts as linked.

    Leaves hold ``LEAF`` sets. A node holds the combined bitmap of its sets, their size range and the
    largest number of shingles that a set has beyond its bits. The search visits pairs of nodes
    and skips those that cannot overlap enough or are linked already.
    """

    def __init__(
        self, signs: list[bytes], sizes: list[int], labels: list[int], threshold: Threshold,
        sets: list[np.ndarray] | None = None,
    ):
        order = sorted(range(len(signs)), key=lambda i: (labels[i], signs[i][:32], sizes[i]))
        self.order, self.threshold = order, threshold
        self.sets = [sets[i] for i in order] if sets else None
        self.parent = list(range(len(signs)))
        first: dict[int, int] = {}
        for i, k in enumerate(order):
            self.parent[i] = first.setdefault(labels[k], i)
        sizes, signs = np.array(sizes)[order], _same_width([signs[i] for i in order])
        self.levels = [(signs, sizes, sizes, sizes - np.bitwise_count(signs).sum(axis=1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            signs, low, high, excess = self.levels[-1]
            at = np.arange(0, len(signs), LEAF)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(signs, at, axis=0),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(excess, at),
                )
            )
        self.single: dict[tuple[int, int], int] = {}
        self.found: list[tuple[int, int]] = []

    def _root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def _component(self, level: int, node: int) -> int | None:
        """A member of the node if all its sets are linked with each other, else None."""
        if level == 0:
            return node
        known = self.single.get((level, node))
        if known is None:
            last = min((node + 1) * LEAF, len(self.levels[level - 1][0]))
            members = [self._component(level - 1, k) for k in range(node * LEAF, last)]
            if None in members or len({self._root(k) for k in members}) > 1:
                return None
            known = self.single[level, node] = members[0]
        return known

    def _possible(self, level: int, left: slice, right: slice) -> np.ndarray:
        """Pairs of nodes, one from each range, whose sets may overlap enough."""
        signs, low, high, excess = self.levels[level]
        shared = np.bitwise_count(signs[left, None] & signs[None, right]).sum(axis=2, dtype=np.int64)
        shared += np.minimum(excess[left, None], excess[None, right])
        shared = np.minimum(shared, np.minimum(high[left, None], high[None, right]))
        return np.argwhere(shared >= self.threshold.least_shared(low[left, None], low[None, right]))

    def _visit(self, level: int, a: int, b: int) -> None:
        """Link the sets below two nodes of a level (or below one, if they are the same)."""
        if a != b:
            one, other = self._component(level, a), self._component(level, b)
            if one is not None and other is not None and self._root(one) == self._root(other):
                return
        if level == 0:
            if a != b:
                if self.sets:
                    x, y = self.sets[a], self.sets[b]
                    shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                if not self.sets or self.threshold.linked(len(x), len(y), shared):
                    self.parent[self._root(a)] = self._root(b)
                    self.found.append((a, b))
            return
        if a == b:
            for k in range(a * LEAF, min((a + 1) * LEAF, len(self.levels[level - 1][0]))):
                self._visit(level - 1, k, k)
        for i, j in self._possible(
            level - 1, slice(a * LEAF, (a + 1) * LEAF), slice(b * LEAF, (b + 1) * LEAF)
        ).tolist():
            i, j = i + a * LEAF, j + b * LEAF
            if a != b or i < j:
                self._visit(level - 1, i, j)

    def links(self) -> list[tuple[int, int]]:
        """Positions of linked sets, enough to connect all that are connected."""
        self._visit(len(self.levels) - 1, 0, 0)
        return [(self.order[a], self.order[b]) for a, b in self.found]


def _common_shingles(docs: DataFrame, size: int, total: int) -> np.ndarray:
    share = min(1.0, SAMPLE_TEXTS / max(total, 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shingle_sets(batch.column(0), size))
            if found:
                keys, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([signed(keys), pa.array(n)], ["shingle", "n"])

    common = (
        docs.where(F.pmod("text_key", F.lit(1_000_000)) < share * 1_000_000)
        .dropDuplicates(["text_key"])
        .select("text")
        .mapInArrow(count, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= COMMON_TEXTS)
        .select("shingle")
        .toPandas()
    )
    return np.sort(common["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def _without(own: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common) or not len(own):
        return own
    return own[common[np.minimum(np.searchsorted(common, own), len(common) - 1)] != own]


def _segment_groups(docs: DataFrame, size: int, percent: int, common: np.ndarray, buckets: int) -> DataFrame:
    """The different sets (``cluster``, ``node``) that share a segment key; equal groups are named alike."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for own in shingle_sets(batch.column(0), size):
                if len(own):
                    keys.append(segment_keys(_without(own, common), len(own), percent))
                    nodes.append(np.full(len(keys[-1]), set_hash(own), dtype=np.uint64))
            key, node = np.concatenate(keys), np.concatenate(nodes)
            first = np.unique(key ^ mix(node), return_index=True)[1]
            first = first[np.argsort(key[first])]
            key, node = key[first], node[first]
            target = (key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            cuts = np.searchsorted(target, np.arange(buckets + 1))
            used = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(used, pa.int64()),
                    *(pa.array([x[cuts[i] : cuts[i + 1]].tobytes() for i in used], pa.binary()) for x in (key, node)),
                ],
                ["bucket", "keys", "nodes"],
            )

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(keys: list, nodes: list) -> pa.RecordBatch:
            key, node = (np.concatenate([np.zeros(0, np.uint64), *x]) for x in (keys, nodes))
            order = np.lexsort((node, key))
            key, node = key[order], node[order]
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])])[: len(key)]
            key, node = key[new], node[new]
            begins = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
            sizes = np.diff(np.append(begins, len(key)))
            names = np.add.reduceat(mix(node, 11), begins) if len(begins) else begins.astype(np.uint64)
            several = np.flatnonzero(sizes > 1)
            several = several[np.unique(names[several], return_index=True)[1]]
            chosen = np.zeros(len(begins), dtype=bool)
            chosen[several] = True
            kept = np.repeat(chosen, sizes)
            return pa.RecordBatch.from_arrays(
                [signed(np.repeat(names, sizes)[kept]), signed(node[kept])], ["cluster", "node"]
            )

        current, keys, nodes = None, [], []
        for batch in batches:
            for bucket, k, n in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current:
                    yield flush(keys, nodes)
                    current, keys, nodes = bucket, [], []
                keys.append(np.frombuffer(k, dtype=np.uint64))
                nodes.append(np.frombuffer(n, dtype=np.uint64))
        yield flush(keys, nodes)

    routed = map_batches(docs.select("text"), route, "bucket long, keys binary, nodes binary")
    routed = dealt(routed, buckets * BUCKET_KEYS, TASK_KEYS, "bucket").sortWithinPartitions("bucket")
    return map_batches(routed, match, "cluster long, node long").distinct()


def _links_within(sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Links between the sets of each ``group`` (columns ``group``, ``node``, ``label``, ``n``, ``sign`` and ``hashes``).

    Where ``hashes`` is null, sets are linked as far as their bitmaps allow.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(rows: dict) -> pa.RecordBatch:
            nodes, pairs = list(rows), []
            if len(rows) > 1:
                labels, sizes, signs, hashes = zip(*rows.values())
                sets = [np.frombuffer(h, dtype=np.uint64) for h in hashes] if hashes[0] else None
                pairs = SignatureTree(signs, sizes, labels, threshold, sets).links()
            return pa.RecordBatch.from_arrays(
                [pa.array([nodes[p[k]] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

        current, rows = None, {}
        for batch in batches:
            for group, node, *values in zip(*(c.to_pylist() for c in batch.columns)):
                if group != current:
                    yield flush(rows)
                    current, rows = group, {}
                rows[node] = values
        yield flush(rows)

    size = sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    groups = dealt(sets.select("group", "node", "label", "n", "sign", "hashes"), size, TASK_SHINGLES, "group")
    return map_batches(groups.sortWithinPartitions("group"), search, "a long, b long")


def _parts(weight, block: int):
    return F.ceil(weight / block).cast("int")


def _search_clusters(sets: DataFrame, threshold: Threshold, block: int) -> DataFrame:
    """All links within clusters, as far as they connect sets (``sets``: ``cluster``, ``node``, ``n``, ``sign``, ``hashes``).

    A cluster of more than ``block`` shingles is dealt to several groups, twice and each time anew.
    That joins most of what belongs together. Then the cluster's largest component, in blocks, meets all
    its other sets, in blocks too, so that every pair not yet connected is compared.
    """
    weights = sets.groupBy("cluster").agg(_parts(F.sum("n"), block).alias("parts"))
    sets = sets.join(weights, "cluster")

    def deal(rows: DataFrame, salt: int) -> DataFrame:
        part = F.pmod(F.xxhash64("node", F.lit(salt)), F.col("parts"))
        return rows.withColumns({"group": F.xxhash64("cluster", part), "label": F.col("node")})

    links = stored(_links_within(deal(sets, 0), threshold), "set-links")
    large = sets.where("parts > 1")
    if not weights.where("parts > 1").limit(1).count():
        return links
    links = stored(links.unionByName(_links_within(deal(large, 1), threshold)), "set-links")
    labelled = large.join(connected_components(links), "node", "left").withColumn(
        "label", F.coalesce("component", "node")
    )
    main = (
        labelled.groupBy("cluster", "label")
        .agg(F.sum("n").alias("n"))
        .groupBy("cluster")
        .agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("main_n"), F.sum("n").alias("all_n"))
        .select(
            "cluster", "main", _parts(F.col("main_n"), block).alias("mains"),
            _parts(F.col("all_n") - F.col("main_n"), block).alias("others"),
        )
    )
    rows = labelled.join(main, "cluster").where("others > 0")
    in_main = F.col("label") == F.col("main")
    own_main = F.pmod(F.xxhash64("node"), F.col("mains")).cast("int")
    own_other = F.pmod(F.xxhash64("node"), F.col("others")).cast("int")
    met = F.when(
        in_main,
        F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda j: F.xxhash64("cluster", F.lit("m"), own_main, j)),
    ).otherwise(
        F.concat(
            F.transform(
                F.sequence(F.lit(0), F.col("mains") - 1), lambda i: F.xxhash64("cluster", F.lit("m"), i, own_other)
            ),
            F.transform(
                F.sequence(F.lit(0), F.col("others") - 1),
                lambda j: F.xxhash64("cluster", F.lit("o"), F.least(j, own_other), F.greatest(j, own_other)),
            ),
        )
    )
    return stored(links.unionByName(_links_within(rows.withColumn("group", F.explode(met)), threshold)), "set-links")


def measured_sets(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The texts (``id``, ``text``, ``text_key``), and for each row its set's hash ``node``, size ``n`` and bitmap ``sign``."""
    source = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("text_key", F.xxhash64("text"))
    id_type = source.schema["id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (set_hash(s), len(s), signature(s) if len(s) else None)
                for s in shingle_sets(batch.column(2), shingle_words)
            ]
            nodes, sizes, signs = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    signed(nodes),
                    pa.array(sizes, pa.int64()),
                    pa.array(signs, pa.binary()),
                ],
                ["id", "text_key", "node", "n", "sign"],
            )

    rows = map_batches(
        source.select("id", "text_key", "text"), measure, f"id {id_type}, text_key long, node long, n long, sign binary"
    )
    return source, stored(rows, "shingle-counts")


def link_similar(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents that are connected by links of at least ``percent`` % Jaccard similarity.

    One row per input row: the id, ``n_shingles`` (distinct runs of ``shingle_words`` words, A-Z read as a-z; a
    text with fewer words is one shingle) and ``component_id``, the smallest id that links reach. A null
    text or one without words has no shingles and is linked with nothing. Ids may repeat or be
    null. Shingles and sets are told apart by 64-bit hashes.
    """
    source, rows = measured_sets(docs, shingle_words, id_col, text_col)
    totals = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    common = _common_shingles(source, shingle_words, totals[0])
    buckets = 1 + totals[1] * 3 * (100 - percent) // 100 // BUCKET_KEYS
    groups = _segment_groups(source, shingle_words, percent, common, buckets)
    return link_candidates(source, rows, groups, shingle_words, percent, block_shingles).withColumnRenamed("id", id_col)


def link_candidates(
    source: DataFrame, rows: DataFrame, groups: DataFrame, shingle_words: int, percent: int, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Confirm on whole sets which sets of the same candidate group are linked, and name what is connected.

    ``source`` and ``rows`` are those of ``measured_sets``, ``groups`` holds the candidates (``cluster``, ``node``). One row
    per text: ``id``, ``n_shingles`` and ``component_id``.
    """
    signs = rows.where("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.first("sign").alias("sign"))
    possible = stored(groups.join(signs, "node").withColumn("hashes", F.lit(None).cast("binary")), "segment-groups")
    threshold = Threshold(percent)
    clusters = connected_components(_search_clusters(possible, threshold, block_shingles))

    chosen = (
        rows.groupBy("node")
        .agg(F.min(F.struct("text_key", "id")).alias("row"), F.first("n").alias("n"), F.first("sign").alias("sign"))
        .join(clusters.withColumnRenamed("component", "cluster"), "node")
        .select("node", "n", "sign", "cluster", "row.*")
    )
    texts = source.join(
        chosen.withColumnRenamed("id", "chosen id"),
        ["text_key"],
    ).where(F.col("id").eqNullSafe(F.col("chosen id")))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column(4), shingle_words)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], sets], ["cluster", "node", "n", "sign", "hashes"])

    sets = map_batches(
        texts.select("cluster", "node", "n", "sign", "text"), to_sets, "cluster long, node long, n long, sign binary, hashes binary"
    )
    sets = stored(sets, "shingle-sets")
    found = connected_components(_search_clusters(sets, threshold, block_shingles))

    smallest = rows.where("n > 0").groupBy("node").agg(F.min("id").alias("least"))
    named = smallest.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(ids, "component").select("node", "component_id")
    return rows.join(named, "node", "left").select(
        "id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
