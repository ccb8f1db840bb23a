"""Joining readings to the site dimension, plainly or with hot keys salted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _check_clash(facts: DataFrame, dims: DataFrame, on: Sequence[str]) -> None:
    clash = (set(facts.columns) & set(dims.columns)) - set(on)
    if clash:
        raise ValueError(f"columns on both sides of the join: {sorted(clash)}")


def fits_broadcast(dims: DataFrame, max_rows: int) -> bool:
    """True if ``dims`` has at most ``max_rows`` rows.

    It reads at most ``max_rows + 1`` rows, so the check stays cheap however
    large the dimension grows. Use it before hinting a broadcast.
    """
    return dims.limit(max_rows + 1).count() <= max_rows


def enrich(
    facts: DataFrame,
    dims: DataFrame,
    on: str | Sequence[str] = "site_id",
    broadcast: bool = False,
) -> DataFrame:
    """Left join that adds every dimension attribute to each fact.

    Keys compare exactly. Facts with an unknown or NULL key get NULL attributes;
    a key listed n times in ``dims`` gives n rows. Pass ``broadcast=True`` only
    for a dimension whose size was checked (:func:`fits_broadcast`); otherwise
    Spark picks the join and adaptive execution splits skewed fact partitions.
    """
    keys = [on] if isinstance(on, str) else list(on)
    _check_clash(facts, dims, keys)
    side = F.broadcast(dims) if broadcast else dims
    return facts.join(side, keys, "left")


def salted_enrich(
    facts: DataFrame,
    dims: DataFrame,
    salts: Mapping[str, int],
    on: str = "site_id",
    salt_from: Sequence[str] = ("reading_ts",),
) -> DataFrame:
    """The rows of :func:`enrich`, with each key in ``salts`` spread over that many tasks.

    A fact row of such a hot key gets a salt from a hash of ``salt_from`` (a
    deterministic hash, so a retried task sends every row to the same place);
    other rows get salt 0. The dimension rows of a hot key are copied once per
    salt. Joining on (key, salt) then matches every fact row with exactly the
    dimension rows it would have met unsalted, so repeated keys still multiply
    and unknown keys still get NULLs.

    The join is hinted as a shuffle hash join on (key, salt): both sides are
    partitioned by the pair, and the dimension side is the one held in memory.
    """
    _check_clash(facts, dims, [on])
    if any(n < 1 for n in salts.values()):
        raise ValueError("salts must be at least 1")
    parts = F.lit(1)
    if salts:
        parts = F.coalesce(F.create_map(*[F.lit(x) for pair in salts.items() for x in pair])[F.col(on)], parts)
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(*salt_from), parts).cast("int"))
    salted_dims = dims.withColumn("_salt", F.explode(F.sequence(F.lit(0), parts - 1)))
    return salted_facts.join(salted_dims.hint("shuffle_hash"), [on, "_salt"], "left").drop("_salt")


def hot_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts.

    At most ``1 / min_share`` keys can qualify, so the result is small enough to
    collect. Counting is a partial aggregate per task before a shuffle.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("nb_rows"))
        .where(F.col("nb_rows") >= F.lit(min_share) * total)
    )
