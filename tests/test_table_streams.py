import tempfile

import pytest

from meterflow.plans import live
from tests.rows import as_set


@pytest.mark.parametrize("job", ["stream_minute_means", "stream_hourly_rollup", "replay_minute_means"])
def test_a_table_of_part_files_streams_like_a_single_file(spark, sf001, job):
    folder = tempfile.mkdtemp(prefix="meterflow-parts-")
    for name in ("live_readings", "meter_readings", "site_reference"):
        spark.read.parquet(f"{sf001}/{name}.parquet").coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    whole = [repr(r) for r in as_set(getattr(live, job)(spark, sf001))]  # repr: NaN means equal NaN
    assert whole and [repr(r) for r in as_set(getattr(live, job)(spark, folder))] == whole
