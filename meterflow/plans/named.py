"""The layers as separate tasks on a lasting warehouse of named tables.

Every task finds its input by table name alone, so each can run by itself, in a session or application of its own. The
tables are external: their rows lie in folders below the warehouse root, and a catalog that forgot them (Spark's
built-in one lives as long as the application) gets them back with :func:`attach`.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.plans import inputs
from meterflow.plans.incremental import table_exists
from meterflow.plans.layers import (
    Warehouse,
    bronze_frame,
    daily_silver,
    features_frame,
    hourly_frame,
    rejected_frame,
    with_empty_regions,
    write_gold,
)
from meterflow.schemas import (
    BRONZE_COLUMNS,
    DATE_PARTS,
    FEATURE_SCHEMA,
    HOURLY_COLUMNS,
    HOURLY_SCHEMA,
    SILVER_COLUMNS,
    SILVER_SCHEMA,
    SITE_SCHEMA,
)
from meterflow.session import pin_utc, run_folder
from meterflow.sources import replace_table, scan_table

_EMPTY_REGION = T.StructField("empty_region", T.BooleanType())
_BRONZE_SCHEMA = T.StructType([SILVER_SCHEMA[c] for c in BRONZE_COLUMNS])
#: The tables of the warehouse with their schema and partition columns.
TABLES = {
    "bronze_smart_meters": (_BRONZE_SCHEMA, ()),
    "site_reference": (SITE_SCHEMA, ()),
    "silver_rejected": (_BRONZE_SCHEMA, ()),
    "silver_smart_meters": (SILVER_SCHEMA, DATE_PARTS),
    "gold_consumption_hourly": (T.StructType([*HOURLY_SCHEMA.fields, _EMPTY_REGION]), ("region",)),
    "gold_forecast_features": (T.StructType([*FEATURE_SCHEMA.fields, _EMPTY_REGION]), ("region",)),
}


def attach(spark: SparkSession, database: str, wh: Warehouse) -> list[str]:
    """Register the tables whose folders exist in ``database`` and recover their partitions; returns the names added.

    Tables that the catalog knows already stay as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    added = []
    for table, (schema, partition_by) in TABLES.items():
        name, path = f"`{database}`.`{table}`", wh.path(table)
        if spark.catalog.tableExists(name) or not table_exists(spark, path):
            continue
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{parts} LOCATION '{location}'")
        if partition_by:
            spark.catalog.recoverPartitions(name)
        added.append(table)
    return added


def _inputs(spark: SparkSession, database: str, wh: Warehouse, *tables: str) -> list[DataFrame]:
    """The named input tables. A missing one raises an error, before the task writes anything."""
    pin_utc(spark)
    attach(spark, database, wh)
    return [scan_table(spark, f"`{database}`.`{t}`") for t in tables]


def _replace(df: DataFrame, database: str, wh: Warehouse, table: str) -> None:
    replace_table(df, wh.path(table), TABLES[table][1], name=f"`{database}`.`{table}`")


def bronze_task(spark: SparkSession, readings: DataFrame, sites: DataFrame, database: str, wh: Warehouse) -> None:
    """Land raw readings and sites unchanged."""
    _inputs(spark, database, wh)
    _replace(bronze_frame(readings), database, wh, "bronze_smart_meters")
    _replace(sites.select(*SITE_SCHEMA.fieldNames()), database, wh, "site_reference")


def silver_task(spark: SparkSession, database: str, wh: Warehouse) -> None:
    """Clean the bronze readings; invalid ones go to a table of their own."""
    bronze, sites = _inputs(spark, database, wh, "bronze_smart_meters", "site_reference")
    _replace(rejected_frame(bronze), database, wh, "silver_rejected")
    _replace(daily_silver(bronze, sites).select(*SILVER_COLUMNS), database, wh, "silver_smart_meters")


def gold_task(spark: SparkSession, database: str, wh: Warehouse) -> None:
    """Aggregate silver by hour, and the hours to forecast features."""
    (silver,) = _inputs(spark, database, wh, "silver_smart_meters")
    write_gold(hourly_frame(silver.select(*SILVER_COLUMNS)), wh.hourly, f"`{database}`.`gold_consumption_hourly`")
    hourly = with_empty_regions(scan_table(spark, f"`{database}`.`gold_consumption_hourly`")).select(*HOURLY_COLUMNS)
    write_gold(features_frame(hourly), wh.features, f"`{database}`.`gold_forecast_features`")


def inventory(spark: SparkSession, database: str) -> DataFrame:
    """One row per table of the database: its name, partition columns and number of rows."""
    rows = []
    for table in spark.catalog.listTables(database):
        name = f"`{database}`.`{table.name}`"
        parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
        rows.append(
            scan_table(spark, name).agg(
                F.lit(table.name).alias("table_name"),
                F.lit(",".join(parts) or None).cast("string").alias("partitioned_by"),
                F.count(F.lit(1)).alias("nb_rows"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


def staged_warehouse_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver and gold run as separate tasks, each in a new session; lists what the warehouse then holds."""
    wh, database = Warehouse(run_folder(spark, "named_warehouse")), f"meterflow_{uuid.uuid4().hex[:12]}"
    session = spark.newSession()
    pin_utc(session)
    bronze_task(session, inputs.readings(session, tables_dir), inputs.sites(session, tables_dir), database, wh)
    silver_task(spark.newSession(), database, wh)
    gold_task(spark.newSession(), database, wh)
    return inventory(spark, database)


# Jobs of this module that take (spark, tables folder) and return a DataFrame.
JOBS = ("staged_warehouse_run",)
