"""Near-duplicates found by circulant MinHash.

One permutation scatters a set's shingles over a ring. A second one gives every place of the ring a
value, and turning it by one place after another yields all signature coordinates, so each shingle
adds a run of neighbouring values. Bands of coordinates propose candidates, which are then confirmed on
whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.similarity import link_candidates, measured_sets, set_hash, shingle_sets, signed
from meterflow.llm.tables import map_batches, stored
from meterflow.llm.text import mix

RING = 1 << 20
#: Two sets of similarity s share no band with probability (1 - s**BAND_SIZE)**BANDS: 2e-7 at 0.8.
BANDS, BAND_SIZE = 66, 7
_STEP = 4096


@lru_cache(maxsize=2)
def _turned_values(coordinates: int) -> np.ndarray:
    """Row i holds the values that a shingle at place i of the ring has in every coordinate."""
    values = np.random.Generator(np.random.PCG64(11)).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[: coordinates - 1]]), coordinates)


def circulant_signature(own: np.ndarray, coordinates: int) -> np.ndarray:
    """The smallest value of a non-empty set's shingles in every coordinate."""
    turned, places = _turned_values(coordinates), (mix(own, 21) % np.uint64(RING)).astype(np.int64)
    least = turned[places[:_STEP]].min(axis=0)
    for at in range(_STEP, len(places), _STEP):
        np.minimum(least, turned[places[at : at + _STEP]].min(axis=0), out=least)
    return least


def band_keys(own: np.ndarray, bands: int, band_size: int) -> np.ndarray:
    """One key per band of the signature, equal only for the same band with the same values."""
    values = circulant_signature(own, bands * band_size).astype(np.uint64).reshape(bands, band_size)
    salted = mix(values + (np.arange(band_size, dtype=np.uint64) << np.uint64(32)))
    return mix(salted.sum(axis=1, dtype=np.uint64) ^ mix(np.arange(bands, dtype=np.uint64), 22))


def _band_groups(source: DataFrame, shingle_words: int, bands: int, band_size: int) -> DataFrame:
    """The different sets (``cluster``, ``node``) that share a band; equal groups are named alike."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(batch.column(0), shingle_words) if len(s)]
            keys = np.concatenate([np.zeros(0, np.uint64), *(band_keys(s, bands, band_size) for s in sets)])
            offsets = pa.array(np.arange(len(sets) + 1) * bands, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [signed([set_hash(s) for s in sets]), pa.ListArray.from_arrays(offsets, signed(keys))], ["node", "keys"]
            )

    signatures = map_batches(source.select("text"), sign, "node long, keys array<long>").dropDuplicates(["node"])
    keys = stored(signatures.select("node", F.explode("keys").alias("key")), "band-keys")
    several = keys.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("cluster")).where("n > 1")
    return keys.join(several, "key").select("cluster", "node").distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    bands: int = BANDS,
    band_size: int = BAND_SIZE,
) -> DataFrame:
    """Group documents that are connected by links of at least ``percent`` % Jaccard similarity.

    One row per input row: the id, ``n_shingles`` (distinct runs of ``shingle_words`` words, A-Z read as a-z; a text
    with fewer words is one shingle) and ``component_id``, the smallest id that links reach. A null text or
    one without words has no shingles and is linked with nothing. Ids may repeat or be null.

    No wrong link is made, as whole sets are compared. A link is missed if the two sets share no band;
    choose ``bands`` and ``band_size`` for the similarity asked for.
    """
    source, rows = measured_sets(docs, shingle_words, id_col, text_col)
    groups = _band_groups(source, shingle_words, bands, band_size)
    return link_candidates(source, rows, groups, shingle_words, percent).withColumnRenamed("id", id_col)
