"""Contiguous shards of nearly equal size that never split a group of equal texts.

Groups are ordered by a hash of their text. Among all ways to cut that order into the wanted
number of runs, the cuts used here make the largest run as small as possible.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import stored

#: Bits of the order key by which each pass splits the runs that a cut may fall into.
PASS_BITS = 12
KEY_BITS = 64
#: A group of more than this share of an even shard is put first in the order.
LARGE_SHARE = 0.01


@dataclass
class Run:
    """Neighbouring groups: those whose order key starts with ``prefix`` (of ``bits`` bits)."""

    prefix: int
    bits: int
    size: int
    single: bool

    @property
    def first_key(self) -> int:
        return self.prefix << (KEY_BITS - self.bits)


def _fill(ends: list[int], runs: list[Run], capacity: int, shards: int, divisible: bool = False) -> tuple[bool, set[int]]:
    """Fill one shard after another; tell whether all runs fit, and which runs a cut falls into.

    ``divisible`` lets cuts fall anywhere in a run of several groups, which no real cut can beat.
    """
    at, inside = 0, set()
    for _ in range(shards):
        i = bisect_right(ends, at + capacity)
        if i == len(runs):
            return True, inside
        if divisible and not runs[i].single:
            at += capacity
            inside.add(i)
        else:
            at = max(at, ends[i - 1] if i else 0)
    return False, inside


def smallest_capacity(runs: list[Run], shards: int, divisible: bool = False) -> int:
    """Binary search for the smallest shard capacity into which the runs fit."""
    ends = list(accumulate(r.size for r in runs))
    low, high = -(-ends[-1] // shards), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, runs, middle, shards, divisible)[0]:
            high = middle
        else:
            low = middle + 1
    return low


def _prefix(bits: int):
    return F.shiftrightunsigned("order_key", KEY_BITS - bits) if bits < KEY_BITS else F.col("order_key")


def _runs(rows: DataFrame, bits: int) -> list[Run]:
    sums = rows.groupBy(_prefix(bits).alias("prefix")).agg(
        F.sum("size").alias("size"), (F.min("order_key") == F.max("order_key")).alias("single")
    )
    return [Run(r["prefix"] % (1 << bits), bits, r["size"], r["single"]) for r in sums.collect()]


def minimax_cuts(rows: DataFrame, shards: int) -> list[int]:
    """The first order key (unsigned) of each shard but the first.

    ``rows`` has ``order_key`` (long, equal for the rows of a group) and ``size``. A pass sums the sizes by
    the leading bits of the key. Runs into which a cut may fall are split further, until the
    capacity found equals that of freely divisible runs and so cannot be beaten. Some thousand
    sums reach the driver, however many groups there are.
    """
    runs = sorted(_runs(rows, PASS_BITS), key=lambda r: r.first_key)
    while runs:
        bound = smallest_capacity(runs, shards, divisible=True)
        if bound == smallest_capacity(runs, shards):
            break
        split = _fill(list(accumulate(r.size for r in runs)), runs, bound, shards, divisible=True)[1]
        finer = []
        for bits in {runs[i].bits for i in split}:
            wanted = [runs[i].prefix for i in split if runs[i].bits == bits]
            finer += _runs(rows.where(_prefix(bits).isin(wanted)), min(bits + PASS_BITS, KEY_BITS))
        runs = sorted([r for i, r in enumerate(runs) if i not in split] + finer, key=lambda r: r.first_key)
    cuts, rest = [], runs
    for left in range(shards, 1, -1):
        if rest:
            ends = list(accumulate(r.size for r in rest))
            rest = rest[bisect_right(ends, smallest_capacity(rest, left)) :]
        cuts.append(rest[0].first_key if rest else 1 << KEY_BITS)
    return cuts


def _unsigned_order(key: int) -> int:
    """An unsigned 64-bit key as the signed long that sorts alike."""
    return key - (1 << (KEY_BITS - 1))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into a shard so that equal texts stay together and shard sizes are near equal.

    One row per input row: the id, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``, and
    ``slot``, which numbers the rows of a shard from 0 without gaps. A null text counts as empty. Ids may
    repeat or be null. Texts with one 64-bit hash count as equal. A group that outweighs an even
    shard has one to itself. Only ids, sizes and hashes are shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "shard-rows",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = (
        rows.groupBy("text_key")
        .agg(F.sum("size").alias("size"))
        .where(F.col("size") > total / shards * LARGE_SHARE)
        .select("text_key")
        .collect()
    )  # at most shards / LARGE_SHARE keys
    first = F.col("text_key").isin([r[0] for r in large]) if large else F.lit(False)
    low_bits = F.shiftrightunsigned("text_key", 1)
    rows = rows.withColumn("order_key", F.when(first, low_bits).otherwise(low_bits.bitwiseOR(F.lit(-(1 << 63)))))
    sortable = F.col("order_key").bitwiseXOR(F.lit(-(1 << 63)))
    shard = F.lit(0)
    for cut in minimax_cuts(rows, shards):
        if cut < 1 << KEY_BITS:
            shard = shard + (sortable >= F.lit(_unsigned_order(cut))).cast("int")
    placed = rows.select("id", "size", "text_crc32", "row", shard.alias("shard")).withColumn(
        "block", F.shiftright("row", 33)
    )
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "block").orderBy("row")
    return placed.join(offsets, ["shard", "block"]).select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        "shard",
        (F.col("before") + F.row_number().over(within) - 1).alias("slot"),
    )
