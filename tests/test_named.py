"""Tasks on named tables."""

import pytest

from meterflow.plans.layers import Warehouse
from meterflow.plans.named import  bronze_task
from tests.rows import readings, sites, ts


def test_a_rerun_replaces_schema_and_rows(spark, tmp_path):
    wh, database = Warehouse(str(tmp_path)), "named_reruns"
    site_rows = sites(spark, [("A", "residential", "north", 1.0, None)])
    spark.sql(f"CREATE DATABASE {database}")
    spark.range(5).write.option("path", wh.bronze).saveAsTable(f"{database}.bronze_smart_meters")
    bronze_task(spark, readings(spark, [("A", ts(2, 1), 1.0, ts(3), "f")]), site_rows, database, wh)
    table = spark.newSession().table(f"{database}.bronze_smart_meters")
    assert table.columns[0] == "site_id" and table.count() == 1
