"""Running totals over sorted rows, also where one group holds most of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import stored

#: ``monotonically_increasing_id`` holds the partition above this many bits.
PARTITION_BITS = 33
_TOTALS = {"sum": (F.sum, Column.__add__), "xor": (F.bit_xor, Column.bitwiseXOR)}


def positioned(rows: DataFrame, order: list[str], columns: list[str], name: str) -> DataFrame:
    """``columns`` of the rows, written with their ``position`` in ``order``.

    Positions rise with the order but have gaps between partitions.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.select(*columns, F.monotonically_increasing_id().alias("position")), name)


def running(rows: DataFrame, group: str, name: str, kind: str, value: Column) -> DataFrame:
    """Add ``name``: the ``sum`` or ``xor`` of ``value`` over the group's rows up to this one, by ``position``.

    Rows must lie in groups one after another, as ``positioned`` orders them. Each partition is totalled by itself;
    what a group has in earlier partitions is then added.
    """
    total, combine = _TOTALS[kind]
    part = F.shiftrightunsigned("position", PARTITION_BITS)
    rows = rows.withColumns({"part": part, "value": value})
    so_far = Window.partitionBy(group, "part").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy(group, "part")
        .agg(total("value").alias("value"))
        .select(group, "part", total("value").over(earlier).alias("before"))
        .where("before is not null")
    )
    return (
        rows.withColumn(name, total("value").over(so_far))
        .join(before, [group, "part"], "left")
        .withColumn(name, F.coalesce(combine(F.col(name), F.col("before")), name))
        .drop("part", "value", "before")
    )
