import pytest
from pyspark.sql import functions as F

from meterflow.operators.enrichment import enrich, fits_broadcast, hot_keys, salted_enrich
from tests.rows import as_set, readings, sites, ts


def _facts(spark):
    rows = [("HOT", ts(2, h, m), 1.0, ts(3), "f") for h in range(5) for m in range(0, 60, 5)]
    rows += [("A", ts(2), 2.0, ts(3), "f"), ("a ", ts(2), 3.0, ts(3), "f"), ("B", ts(2), 4.0, ts(3), "f")]
    return readings(spark, rows)


def _dims(spark):
    return sites(
        spark,
        [
            ("HOT", "industrial", "east", 500.0, None),
            ("A", "residential", None, 3.0, None),
            ("B", "commercial", "west", 5.0, None),
            ("B", "Commercial ", "west", 5.0, None),
        ],
    )


def test_unknown_sites_get_null_and_repeated_keys_multiply(spark):
    out = enrich(_facts(spark), _dims(spark), "site_id", broadcast=True)
    assert out.count() == 60 + 1 + 1 + 2
    assert as_set(out.where("site_id = 'a '"), "site_type") == [(None,)]


@pytest.mark.parametrize("salts", [1, 3, 16])
def test_salted_join_gives_the_plain_rows(spark, salts):
    facts, dims = _facts(spark), _dims(spark)
    hot = {r["site_id"]: salts for r in hot_keys(facts, "site_id", 0.5).collect()}
    assert list(hot) == ["HOT"]
    assert as_set(salted_enrich(facts, dims, hot)) == as_set(enrich(facts, dims))
    assert as_set(salted_enrich(facts, dims, {})) == as_set(enrich(facts, dims))


def test_hot_key_rows_spread_over_salts(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = salted_enrich(_facts(spark), _dims(spark), {"HOT": 8}).withColumn("task", F.spark_partition_id())
        tasks = [r["count"] for r in out.where("site_id = 'HOT'").groupBy("task").count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(tasks) == 60 and len(tasks) > 2


def test_name_clash_is_refused(spark):
    with pytest.raises(ValueError):
        enrich(_facts(spark).withColumn("region", F.col("site_id")), _dims(spark))


def test_broadcast_check_is_bounded(spark):
    assert fits_broadcast(_dims(spark), 4)
    assert not fits_broadcast(_dims(spark), 3)
