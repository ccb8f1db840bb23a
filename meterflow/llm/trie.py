"""The prefix tree of conversations, with what sharing each prefix saves.

Subtree totals come from an Euler tour: every node is entered and left once, the tour is a linked list of these arcs,
and a subtree's total is the difference of the list's prefix sums at the two arcs of its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.ordered import PARTITION_BITS, positioned, running
from meterflow.llm.ranking import prefix_sums
from meterflow.llm.tables import map_batches, stored



def _prefixes(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every prefix of every conversation: ``conv``, ``depth``, its key and its parent's, and the last text's bytes.

    A key is the exclusive-or of 64-bit hashes of each turn with its place; there are two, of different hashes.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"),
        F.xxhash64(role, text).alias("one"), F.xxhash64(text, F.lit(1), role).alias("two"), F.octet_length(text).alias("n_bytes"),
    ).where("conv is not null")
    rows = positioned(rows, ["conv", "turn", "role", "text"], ["conv", "one", "two", "n_bytes"], "turns")
    rows = running(rows, "conv", "depth", "sum", F.lit(1))
    for own in ("one", "two"):
        rows = rows.withColumn(own, F.xxhash64("depth", own))
        rows = running(rows, "conv", f"key_{own}", "xor", F.col(own))
    parents = {f"parent_{own}": F.col(f"key_{own}").bitwiseXOR(F.col(own)) for own in ("one", "two")}
    return stored(rows.withColumns(parents).drop("one", "two", "position"), "prefixes")


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of an Euler tour: 2 * node enters a node and 2 * node + 1 leaves it.

    ``nodes`` has ``node``, ``parent`` (null at the root), ``rank`` among its siblings, ``n_children`` and ``saved``.
    """
    children = nodes.where("parent is not null").select("parent", "rank", F.col("node").alias("child"))
    inner = nodes.join(children.where("rank = 1").select(F.col("parent").alias("node"), "child"), "node", "left")
    enter = inner.select(
        (2 * F.col("node")).alias("id"), F.coalesce(2 * F.col("child"), 2 * F.col("node") + 1).alias("next"),
        F.when(F.col("child").isNull(), 1).otherwise(0).cast("long").alias("leaves"), "saved",
    )
    siblings = children.select("parent", (F.col("rank") - 1).alias("rank"), F.col("child").alias("sibling"))
    leave = nodes.join(siblings, ["parent", "rank"], "left").select(
        (2 * F.col("node") + 1).alias("id"),
        F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1, F.lit(-1)).alias("next"),
        F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"),
    )
    return enter.unionByName(leave).withColumn("near", F.shiftrightunsigned("id", PARTITION_BITS + 1))


def _ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each node (``node``, ``ends_sha256``).

    Ids are joined to long strings first, so that a node with very many of them takes few rows of one task.
    """
    ordered = positioned(ends, ["node", "conv"], ["node", "conv"], "conversation-ends")
    strings = ordered.groupBy("node", F.shiftrightunsigned("position", PARTITION_BITS).alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([n for n, _ in out]), pa.array([d for _, d in out])], ["node", "ends_sha256"])

        current, state = None, None
        for batch in batches:
            out: list[tuple[int, str]] = []
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if node != current:
                    if state is not None:
                        out.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            if out:
                yield done()
        if state is not None:
            out = [(current, state.hexdigest())]
            yield done()

    dealt = strings.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
    return map_batches(dealt, digest, "node long, ends_sha256 string")


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The prefix tree of conversations: one row per distinct sequence of first turns, from the textless root.

    Turns are ordered by ``turn_col`` (null first), then by role and text; a null role or text counts as empty. Repeated rows are
    repeated turns. Turns without a conversation id are left out. ``conversations`` may name further ones that have no
    turn. Without any conversation there are no rows.

    ``conv_id`` is the smallest conversation that starts with the node, ``parent_conv_id`` that of its parent, ``n_convs`` their
    number, ``n_leaves`` the childless nodes at or below it, and ``saved_bytes`` the bytes of texts at or below it that need not
    be stored or computed again. ``ends_sha256`` digests the ids of the conversations that end there.
    """
    prefixes = _prefixes(turns, conv_col, turn_col, role_col, text_col)
    known = prefixes.select("conv")
    if conversations is not None:
        known = known.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")).where("conv is not null"))
    known = stored(known.distinct(), "conversations")
    key, parent = ["key_one", "key_two"], ["parent_one", "parent_two"]
    shared = prefixes.groupBy(*key).agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"),
        *(F.first(c).alias(c) for c in ("depth", "n_bytes", *parent)),
    )
    none = F.lit(None).cast("long")
    zero = F.lit(0).cast("long")
    root = known.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(zero.alias(k) for k in key), "conv_id", "n_convs", zero.alias("depth"), F.lit(0).alias("n_bytes"), *(none.alias(p) for p in parent)
    )
    nodes = shared.unionByName(root)
    # Conversations with near ids lie together, and so does most of the tour.
    nodes = positioned(nodes, ["conv_id", "depth"], nodes.columns, "prefix-nodes").withColumnRenamed("position", "node")

    parents = nodes.select(
        *(F.col(k).alias(p) for k, p in zip(key, parent)), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    placed = nodes.join(parents, parent, "left").withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes"))
    columns = ["node", "parent", "parent_conv_id", "conv_id", "depth", "n_convs", "saved"]
    ranked = running(positioned(placed, ["parent", "conv_id"], columns, "siblings"), "parent", "rank", "sum", F.lit(1))
    ranked = stored(ranked.drop("position"), "ranked-nodes")

    sums = prefix_sums(stored(_tour(ranked), "tour"), ["leaves", "saved"], "near")
    below = sums.groupBy(F.shiftrightunsigned("id", 1).alias("node")).agg(
        (F.max("leaves") - F.min("leaves")).alias("n_leaves"), (F.max("saved") - F.min("saved")).alias("saved_bytes")
    )
    last = prefixes.groupBy("conv").agg(F.max(F.struct("depth", *key)).alias("last"))
    ends = known.join(last, "conv", "left").select("conv", *(F.coalesce(f"last.{k}", zero).alias(k) for k in key))
    digests = _ends_digests(ends.join(nodes.select("node", *key), key).select("node", "conv"))
    children = ranked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    found = ranked.join(below, "node").join(children, "node", "left").join(digests, "node", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
