"""Compression of vectors to short codes by product quantisation.

Every vector is cut into parts, and a codebook of entries is fitted to each part position by
Lloyd's rounds. The parts live with their entry: rows are dealt by position, entry and salt, an entry's
mean comes from the parts that reside with it, and only parts whose entry changes are dealt anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import stored
from meterflow.session import run_folder

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Parts that one task holds, and parts of one entry that share a salt.
TASK_PARTS = 250_000
#: Larger components count as this, so that squared distances stay exact.
LARGEST = 1 << 26
_EXACT_FLOAT = 1 << 53


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each part's nearest codebook entry, the lowest of equally near ones, and the squared distance."""
    largest = max((int(np.abs(x).max()) for x in (parts, codebook) if x.size), default=0)
    # Floating-point products use fast matrix code; they are exact as long as no sum exceeds 53 bits.
    kind = np.float64 if 4 * largest**2 * max(parts.shape[1], 1) < _EXACT_FLOAT else np.int64
    x, c = parts.astype(kind), codebook.astype(kind)
    apart = (c * c).sum(axis=1) - 2 * (x @ c.T)
    entry = apart.argmin(axis=1)
    return entry, (apart[np.arange(len(x)), entry] + (x * x).sum(axis=1)).astype(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    width = rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * width, pa.int32()), pa.array(rows.ravel()))


def _whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """Usable vectors in integers (``row``, ``id``, ``label``, ``units``)."""
    broken = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    units = F.transform(
        vector_col,
        lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"),
    )
    return vectors.where(F.col(vector_col).isNotNull() & ~broken).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(label_col).alias("label"),
        units.alias("units"),
    )


def _start(whole: DataFrame, parts: int, entries: int) -> list[np.ndarray]:
    """Codebooks of the parts of the vectors with the smallest ids."""
    first = whole.orderBy("id", "row").select("units").limit(entries).collect()
    units = np.array([r.units for r in first], dtype=np.int64)
    return np.split(units, parts, axis=1)


def _moved_in(parts: DataFrame, tasks: int, name: str) -> DataFrame:
    """Parts dealt to the tasks of their entries."""
    return stored(parts.repartition(tasks, "position", "entry", "salt"), name)


def _first_members(whole: DataFrame, codebooks: list[np.ndarray], salts: int) -> DataFrame:
    """One row per part, with its nearest entry."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            for position, own in enumerate(np.split(_matrix(batch.column(1)), len(codebooks), axis=1)):
                entry, _ = nearest(own, codebooks[position])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(own), position, np.int32)),
                        pa.array(entry.astype(np.int32)),
                        batch.column(0),
                        _lists(np.ascontiguousarray(own)),
                    ],
                    ["position", "entry", "row", "part"],
                )

    members = whole.select("row", "units").mapInArrow(cut, "position int, entry int, row long, part array<int>")
    return members.withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(salts)).cast("int"))


def _judged(members: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """The members with their nearest entry, the squared distance to it, and whether they ``moved`` to another entry."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            position, old, parts = batch.column(0).to_numpy(), batch.column(1).to_numpy(), _matrix(batch.column(4))
            entry, error = np.zeros(len(batch), np.int32), np.zeros(len(batch), np.int64)
            for p in np.unique(position):
                own = position == p
                entry[own], error[own] = nearest(parts[own], codebooks[p])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(entry), *batch.columns[2:], pa.array(error), pa.array(entry != old)],
                ["position", "entry", "salt", "row", "part", "error", "moved"],
            )

    return members.select("position", "entry", "salt", "row", "part").mapInArrow(
        judge, "position int, entry int, salt int, row long, part array<int>, error long, moved boolean"
    )


def _updated(members: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry as the rounded-down mean of its resident members; entries without any stay."""
    width = codebooks[0].shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            owner = batch.column(0).to_numpy().astype(np.int64) << 32 | batch.column(1).to_numpy()
            order = np.argsort(owner, kind="stable")
            begins = np.flatnonzero(np.concatenate([[True], np.diff(owner[order]) != 0]))
            sums = np.add.reduceat(_matrix(batch.column(2)).astype(np.int64)[order], begins, axis=0)
            counts = np.diff(np.append(begins, len(order)))
            first = pa.array(order[begins])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(first), batch.column(1).take(first), pa.array(counts), _lists(sums)],
                ["position", "entry", "n", "sums"],
            )

    means = (
        members.select("position", "entry", "part")
        .mapInArrow(add, "position int, entry int, n long, sums array<long>")
        .groupBy("position", "entry")
        .agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    )
    codebooks = [c.copy() for c in codebooks]
    for position, entry, n, sums in means.collect():
        codebooks[position][entry] = np.array(sums, dtype=np.int64) // n
    return codebooks


def _settled(members: DataFrame, codebooks: list[np.ndarray], tasks: int) -> DataFrame:
    """The members where their nearest entries are: most stay in place, only those that moved are shuffled."""
    spark = members.sparkSession
    judged = _judged(members, codebooks).drop("error")
    path = run_folder(spark, "judged-parts")
    judged.write.partitionBy("moved").parquet(path)
    judged = spark.read.schema(judged.schema).parquet(path)
    moved = _moved_in(judged.where("moved").drop("moved"), tasks, "moved-parts")
    return judged.where("not moved").drop("moved").unionByName(moved)


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by position, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebooks that decode them.

    Components are used as ``floor(scale * x)``. The codebooks start as the parts of the ``entries`` vectors
    with the smallest ids. One row per vector: the id, ``code`` (the indexes of its parts' nearest entries,
    two hex digits each), ``error`` (their squared distances, summed) and ``label_error`` (the errors of all
    vectors with an equal label, summed; null labels are equal).

    Left out are vectors that are null, hold a null or non-finite component, have a length that
    ``parts`` does not divide, or another length than that of the smallest id. Repeated ids are separate
    vectors, and null ids count as smallest. Without vectors there are no rows and no codebooks.
    """
    # Row numbers hold only once they are written: a second evaluation may deal the input differently.
    whole = stored(_whole_vectors(vectors, id_col, vector_col, label_col, scale), "vectors")
    width = whole.where((F.size("units") > 0) & (F.size("units") % parts == 0)).agg(
        F.min_by(F.size("units"), F.struct("id", "row"))
    )
    whole = whole.where(F.size("units") == F.lit(width.first()[0]))
    n = whole.count()
    codebooks = _start(whole, parts, entries) if n else []
    if not n:
        coded = vectors.sparkSession.createDataFrame([], "row long, code string, error long")
    else:
        tasks = 1 + n * parts // TASK_PARTS
        members = _moved_in(_first_members(whole, codebooks, tasks), tasks, "first-parts")
        for done in range(rounds):
            if done:
                members = _settled(members, codebooks, tasks)
            codebooks = _updated(members, codebooks)
        ends = _judged(members, codebooks)
        digits = [F.max(F.when(F.col("position") == p, F.lower(F.lpad(F.hex("entry"), 2, "0")))) for p in range(parts)]
        coded = ends.groupBy("row").agg(F.concat(*digits).alias("code"), F.sum("error").alias("error"))
    rows = stored(whole.select("row", "id", "label").join(coded, "row"), "vector-codes")
    sums = rows.groupBy(F.col("label").alias("same label")).agg(F.sum("error").alias("label_error"))
    found = rows.join(sums, F.col("label").eqNullSafe(F.col("same label")))
    return found.select(F.col("id").alias(id_col), "code", "error", "label_error"), codebooks
