import os
import tempfile
import time

from meterflow.schemas import LIVE_SCHEMA
from meterflow.sources import read_table
from tests.rows import ts


def _events(spark, minutes, site="S", first_id=0):
    rows = [(first_id + i, site, ts(15, 0, m, 30), float(m), ts(15, 1)) for i, m in enumerate(minutes)]
    return spark.createDataFrame(rows, LIVE_SCHEMA)


def _drop(spark, df, folder, name):
    df.coalesce(1).write.parquet(os.path.join(folder, name))
    time.sleep(0.05)


LIVE_WINDOW_SCHEMA = "window struct<start:timestamp,end:timestamp>, site_id string, avg_consumption_kw double"


def test_continuous_query_with_rocksdb_state(spark):
    from meterflow.plans.live import run_live_minute_means

    base = tempfile.mkdtemp(prefix="meterflow-live-", dir="/tmp")
    os.makedirs(f"{base}/in")
    _drop(spark, _events(spark, [0, 1, 30]), f"{base}/in", "batch=0")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    query = run_live_minute_means(spark, f"{base}/in", f"{base}/out", f"{base}/ck", "1 second", rocksdb_state=True)
    try:
        query.processAllAvailable()
        deadline = time.time() + 30
        while time.time() < deadline and read_table(spark, f"{base}/out", LIVE_WINDOW_SCHEMA).count() < 2:
            time.sleep(1)
        minutes = sorted(r["window"]["start"].minute for r in read_table(spark, f"{base}/out", LIVE_WINDOW_SCHEMA).collect())
        assert minutes == [0, 1]
    finally:
        query.stop()
        if before is None:
            spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
        else:
            spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)
