"""Document fingerprints from terms of middling document frequency (I-Match with several lexicons)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.text import Block, blocks, mix, owned, words

#: Terms count if between these shares of the documents have them. The lower bound also bounds the
#: lexicon: it has at most (mean distinct terms of a document) / ``LEAST_SHARE`` terms.
LEAST_SHARE, MOST_SHARE = 0.001, 0.1
LEAST_DOCUMENTS = 2
#: Densities of the lexicon subsets: each keeps one term in 2**n. Sparse ones survive heavy edits of
#: long documents, dense ones tell short documents apart.
DENSITIES = (2, 3, 4, 5, 6, 7, 8)
SUBSETS = 6
HEX_DIGITS = 6
WHOLE_DIGITS = 16
EMPTY = "0" * HEX_DIGITS
#: Agreement at one density is judged on at least so many subsets.
LEAST_PAIRS = 3


def learn_lexicon(docs: DataFrame, text_col: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> np.ndarray:
    """Hashes of the terms (case-folded words) within the document-frequency band, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in blocks(batch.column(0)):
                own = words(block, fold_case=True)
                once = np.unique(owned(own.hashes, np.diff(own.bounds)), return_index=True)[1]
                found.append(own.hashes[once])
            if found:
                terms, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])

    total = docs.count()
    frequent = (
        docs.select(text_col)
        .mapInArrow(count, "term long, n long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n").between(max(LEAST_DOCUMENTS, least * total), max(LEAST_DOCUMENTS, most * total)))
        .select("term")
        .toPandas()
    )
    return np.sort(frequent["term"].to_numpy(dtype=np.int64).view(np.uint64))


def fingerprints(block: Block, lexicon: np.ndarray) -> list[str]:
    """The fingerprint of every document of a block.

    It starts with a hash of all the document's distinct lexicon terms, followed by one for the
    terms that each random subset of the lexicon keeps. A document without any lexicon term is
    fingerprinted by all its terms instead, and one without terms has zeros only.
    """
    found = words(block, fold_case=True)
    known = np.zeros(len(found.hashes), dtype=bool)
    if len(lexicon):
        at = np.minimum(np.searchsorted(lexicon, found.hashes), len(lexicon) - 1)
        known = lexicon[at] == found.hashes
    per_document = np.diff(found.bounds)
    owners = np.repeat(np.arange(len(block)), per_document)
    known |= (np.bincount(owners[known], minlength=len(block)) == 0)[owners]
    used = np.flatnonzero(known)
    used = np.sort(used[np.unique(owned(found.hashes, per_document)[used], return_index=True)[1]])
    terms, ends = found.hashes[used], np.searchsorted(owners[used], np.arange(len(block) + 1))
    values = mix(terms, 200)

    def digests(kept: np.ndarray, digits: int) -> list[str]:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.where(kept, values, np.uint64(0)), dtype=np.uint64)])
        return [f"{x:0{digits}x}" for x in ((sums[ends[1:]] - sums[ends[:-1]]) >> np.uint64(64 - 4 * digits)).tolist()]

    parts = [digests(np.ones(len(terms), dtype=bool), WHOLE_DIGITS)]
    for k in range(SUBSETS):
        draw = mix(terms, 100 + k)
        for bits in DENSITIES:
            parts.append(digests((draw >> np.uint64(bits - DENSITIES[0])) % np.uint64(1 << bits) == 0, HEX_DIGITS))
    return ["".join(p) for p in zip(*parts)]


def likeness(a: str, b: str) -> float:
    """How far two fingerprints agree, from 0 to 1.

    For each density it is the share of subsets with equal hashes, without those that keep no
    term of either document. The best density counts.
    """
    if a == b:
        return 1.0
    pairs = [(a[i : i + HEX_DIGITS], b[i : i + HEX_DIGITS]) for i in range(WHOLE_DIGITS, len(a), HEX_DIGITS)]
    best = 0.0
    for k in range(len(DENSITIES)):
        own = [p for p in pairs[k :: len(DENSITIES)] if p != (EMPTY, EMPTY)]
        best = max(best, sum(x == y for x, y in own) / max(len(own), LEAST_PAIRS))
    return best


def text_fingerprints(texts: pa.Array, lexicon: np.ndarray) -> list[str]:
    """The fingerprints of an Arrow string column; null texts count as empty."""
    return [f for block in blocks(texts) for f in fingerprints(block, lexicon)]
