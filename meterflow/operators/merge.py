"""Merging late readings into silver and refreshing gold where they can change it.

Parquet tables have no MERGE, so a merge is planned as DataFrame steps: the
target rows of the days the updates touch lose the keys being updated, the
updates are added, and only those days are rewritten. Staging the result
before replacing the days keeps a job from overwriting the files it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import hour_bucket
from meterflow.operators.cleaning import dedup_latest, valid_readings
from meterflow.schemas import READING_KEY


def latest_valid_updates(updates: DataFrame, keys: Sequence[str] = READING_KEY) -> DataFrame:
    """Valid update rows, one per key as stored: the one ingested last."""
    return dedup_latest(valid_readings(updates), keys)


def merge_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str] = READING_KEY, in_key_order: bool = False
) -> DataFrame:
    """Target rows whose key has no update, plus every update row.

    All target rows of an updated key are replaced, however many there are, and
    keys only in the updates are inserted. A key that holds a NULL replaces
    nothing. Columns are matched by name; missing ones are NULL. Merging the same
    updates again gives the same rows.

    Both sides are stacked and shuffled once by key. With ``in_key_order`` the
    tasks hold consecutive ranges of keys, so that rows can be written into
    folders named by the first keys without being moved again.
    """
    stacked = target.withColumn("_update", F.lit(False)).unionByName(
        updates.withColumn("_update", F.lit(True)), allowMissingColumns=True
    )
    if in_key_order:
        stacked = stacked.repartitionByRange(*keys)
    no_match = F.lit(False)
    for k in keys:
        no_match = no_match | F.col(k).isNull()
    # Updates come first within a key, so its first row tells whether there are any.
    first = F.first("_update").over(Window.partitionBy(*keys).orderBy(F.col("_update").desc()))
    merged = stacked.withColumn("_updated", first).where(F.col("_update") | ~F.col("_updated") | no_match)
    return merged.drop("_update", "_updated")


def partition_filter(values: Sequence[dict], columns: Sequence[str]) -> F.Column:
    """A predicate on partition columns matching exactly the given partitions."""
    cond = F.lit(False)
    for v in values:
        one = F.lit(True)
        for c in columns:
            one = one & (F.col(c).isNull() if v[c] is None else (F.col(c) == F.lit(v[c])))
        cond = cond | one
    return cond


def change_summary(
    before: DataFrame, updates: DataFrame, keys: Sequence[str] = READING_KEY, ts: str = "reading_ts"
) -> DataFrame:
    """Per UTC date: keys updated (in both), inserted (updates only), unchanged (before only).

    Both key sets are stacked and grouped once by key instead of joined, so a
    single shuffle by key does the matching.
    """
    tagged = before.select(*keys, F.lit(True).alias("_before"), F.lit(False).alias("_update")).unionByName(
        updates.select(*keys, F.lit(False).alias("_before"), F.lit(True).alias("_update"))
    )
    per_key = tagged.groupBy(*keys).agg(F.bool_or("_before").alias("b"), F.bool_or("_update").alias("u"))
    return per_key.groupBy(F.to_date(ts).alias("reading_date")).agg(
        F.count_if(F.col("b") & F.col("u")).alias("updated"),
        F.count_if(~F.col("b") & F.col("u")).alias("inserted"),
        F.count_if(F.col("b") & ~F.col("u")).alias("unchanged"),
    )


def changed_hours(updates: DataFrame) -> DataFrame:
    """Distinct (site_id, reading_hour) that have at least one update."""
    return updates.select("site_id", hour_bucket("reading_ts").alias("reading_hour")).distinct()


def replace_hours(old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """``old_rows`` with those of every (site_id, reading_hour) in ``new_rows`` replaced by the new ones."""
    key = ["site_id", "reading_hour"]
    kept = old_rows.join(new_rows.select(*key).distinct(), key, "left_anti").select(*old_rows.columns)
    return kept.unionByName(new_rows)


def correction_summary(before: DataFrame, updates: DataFrame, keys: Sequence[str] = READING_KEY) -> DataFrame:
    """Per site: kept readings the updates change, and by how much.

    ``before`` and ``updates`` hold one row per key. A key counts when both have
    it with different values; the change is measured in kW.
    """
    old = before.select(*keys, F.col("consumption_kw").alias("_old"))
    new = updates.select(*keys, F.col("consumption_kw").alias("_new"))
    change = F.abs(F.col("_new") - F.col("_old"))
    return (
        old.join(new, list(keys), "inner")
        .where(F.col("_new") != F.col("_old"))
        .groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("nb_corrected"),
            F.avg(change).alias("mean_abs_change_kw"),
            F.max(change).alias("max_abs_change_kw"),
        )
    )


def _differs(a: F.Column, b: F.Column, rel: float) -> F.Column:
    """NULL-safe inequality of doubles, ignoring differences below ``rel`` relative."""
    scale = F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
    far = F.abs(a - b) > F.lit(rel) * scale
    return F.when(a.isNull() & b.isNull(), F.lit(False)).when(a.isNull() | b.isNull(), F.lit(True)).otherwise(far)


def row_changes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    entity: str = "site_id",
    rel: float = 1e-9,
) -> DataFrame:
    """Per entity: rows after, and rows changed, added or removed between two versions.

    Rows are matched on ``keys``, NULL matching NULL (a site without a region
    is still one site); a matched row changed when any of ``values`` differs
    (NULL against a value counts, tiny float differences do not).
    Entities with no change are left out.
    """
    b = before.select(
        *[F.col(k).alias(f"_bk_{k}") for k in keys],
        *[F.col(v).alias(f"_b_{v}") for v in values],
        F.lit(True).alias("_in_b"),
    )
    a = after.select(
        *[F.col(k).alias(f"_ak_{k}") for k in keys],
        *[F.col(v).alias(f"_a_{v}") for v in values],
        F.lit(True).alias("_in_a"),
    )
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(f"_bk_{k}").eqNullSafe(F.col(f"_ak_{k}"))
    both = b.join(a, same_key, "full_outer").withColumn(
        entity, F.coalesce(F.col(f"_bk_{entity}"), F.col(f"_ak_{entity}"))
    )
    in_b, in_a = F.coalesce("_in_b", F.lit(False)), F.coalesce("_in_a", F.lit(False))
    changed = F.lit(False)
    for v in values:
        changed = changed | _differs(F.col(f"_b_{v}").cast("double"), F.col(f"_a_{v}").cast("double"), rel)
    return (
        both.groupBy(entity)
        .agg(
            F.count_if(in_a).alias("nb_feature_rows"),
            F.count_if(in_a & in_b & changed).alias("nb_changed"),
            F.count_if(in_a & ~in_b).alias("nb_added"),
            F.count_if(in_b & ~in_a).alias("nb_removed"),
        )
        .where((F.col("nb_changed") + F.col("nb_added") + F.col("nb_removed")) > 0)
    )
