"""Each row together with the next one in the order of an id, without sorting in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_RUN = 4000


def map_with_next(
    docs: DataFrame,
    convert: Callable[[pa.Array, pa.Array, pa.Array], pa.RecordBatch],
    schema: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    rows_per_run: int = ROWS_PER_RUN,
) -> DataFrame:
    """Call ``convert(ids, texts, next_texts)`` on batches of rows in descending order of a long id.

    The row after the last one is the first. Equal ids are ordered by their text and null ids come
    last. The order is cut into runs of about ``rows_per_run`` rows; the first row of each run is also
    sent to the run before it.
    """
    ordered = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("key"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    stats = ordered.agg(F.count("*").alias("n"), F.max("key").alias("top")).first()
    runs = max(1, stats["n"] // rows_per_run)
    shares = [i / runs for i in range(1, runs)]
    cuts = ordered.agg(F.percentile_approx("key", shares, 100 * runs)).first()[0] if shares and stats["n"] else []
    # heads[i] is the id of the first row of run i, in descending order
    heads = np.array(sorted({*cuts, *([stats["top"]] if stats["n"] else [])}, reverse=True), dtype=np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ascending = heads[::-1]
        for batch in batches:
            keys = batch.column(0).to_numpy()
            run = len(heads) - 1 - np.searchsorted(ascending, keys, side="left")
            first = np.flatnonzero(heads[run] == keys)
            rows = np.concatenate([np.arange(len(keys)), first])
            target = np.concatenate([run, (run[first] - 1) % len(heads)])
            extra = np.arange(len(rows)) >= len(keys)
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(target), pa.array(extra), *taken.columns], ["run", "extra", *batch.schema.names])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks().to_batches()[0]
            held = table.slice(len(table) - 1)
            if len(table) > 1:
                own = pa.array(~table.column(1).to_numpy(zero_copy_only=False)[:-1])
                rows = table.slice(0, len(table) - 1).filter(own)
                if len(rows):
                    yield convert(rows.column(3), rows.column(4), table.column(4).slice(1).filter(own))

    id_type = ordered.schema["id"].dataType.simpleString()
    dealt = ordered.mapInArrow(deal, f"run long, extra boolean, key long, id {id_type}, text string")
    return (
        dealt.repartition("run")
        .sortWithinPartitions("run", "extra", F.desc("key"), "text")
        .mapInArrow(walk, schema)
    )
