"""Vectorised reading of words from Arrow string columns.

A word is a maximal run of bytes other than space and 0x09 to 0x0D. Words are handled as
64-bit hashes, computed for a whole block of documents at once with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

#: Small enough for the arrays of a block to stay in the processor's cache.
BLOCK_BYTES = 128 << 10
_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1

_is_word = np.ones(256, dtype=bool)
_is_word[[0x20, *range(0x09, 0x0E)]] = False
_values = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_folded_values = _values.copy()
_folded_values[ord("A") : ord("Z") + 1] = _values[ord("a") : ord("z") + 1]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x + np.uint64((0x632BE59BD9B4E019 * (salt + 1)) & _MASK)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def owned(keys: np.ndarray, per_owner: np.ndarray) -> np.ndarray:
    """Keys that are equal only if both the key and its owner are; owner i has the next ``per_owner[i]`` keys."""
    return keys ^ np.repeat(mix(np.arange(len(per_owner), dtype=np.uint64), 5), per_owner)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _powers[name] = np.cumprod(factors, dtype=np.uint64)
    return _powers["up"], _powers["down"]


@dataclass
class Block:
    """The bytes of consecutive documents; document i is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    sums: dict[bool, np.ndarray] = field(default_factory=dict, repr=False)

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of whole documents of about ``limit`` bytes.

    A longer document makes a block of its own. A null text counts as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first : last + 1]
        yield Block(first, data[part[0] : part[-1]], part - part[0])
        first = last


@dataclass
class Words:
    """Word hashes of a block; those of document i are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def run_sums(block: Block, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """Hashes of the byte runs ``data[starts[i]:ends[i]]``, equal for equal runs wherever they lie."""
    up, down = _power_tables(len(block.data) + 1)
    sums = block.sums.get(fold_case)
    if sums is None:
        sums = np.zeros(len(block.data) + 1, dtype=np.uint64)
        np.cumsum((_folded_values if fold_case else _values)[block.data] * up[: len(block.data)], out=sums[1:])
        block.sums[fold_case] = sums
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(block: Block, fold_case: bool = False) -> Words:
    """Hash every word of a block. ``fold_case`` treats A-Z as a-z."""
    data, offsets = block.data, block.offsets
    inside = _is_word[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    before[offsets] = False
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(run_sums(block, starts, ends, fold_case), starts, ends, np.searchsorted(starts, offsets))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the bounds of each document's share.

    A document with fewer words gives its whole sequence as one shingle, and one
    without words gives none.
    """
    hashes, bounds = found.hashes, found.bounds
    counts = np.diff(bounds)
    n = len(hashes)
    sums = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, n)):
        sums[: n - k] += mix(hashes[k:], k + 1)
    wanted = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(wanted)])
    position = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], wanted)
    out = mix(sums[position])
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[bounds[i] : bounds[i + 1]]
        whole = sum(int(mix(own[k : k + 1], k + 1)[0]) for k in range(len(own)))
        out[out_bounds[i]] = mix(np.array([(whole + 0x5851F42D * len(own)) & _MASK], np.uint64), 99)[0]
    return out, out_bounds
