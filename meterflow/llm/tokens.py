"""Token counts of whole texts, with huge documents encoded in overlapping chunks."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The pattern that byte-level BPE tokenizers use to split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


def _byte_of_symbol() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Ids of texts as the ``tokenizers`` library gives them, without added special tokens.

    For a plain byte-level BPE file the same vocabulary is run by ``tiktoken``, which is
    several times faster and gives the same ids. Texts that hold a special token's string, and
    any text that it refuses, go to ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(path)
        self.exact.no_truncation()
        self.exact.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        added = spec.get("added_tokens", [])
        self.special = [t["content"] for t in added]
        self.fast = self._fast(spec)
        #: Chunks can be joined if no token, special ones included, spans white space.
        self.joinable = self.fast is not None and not any(
            t.get("lstrip") or t.get("rstrip") or re.search(r"\s", t["content"]) for t in added
        )
        size = self.exact.get_vocab_size(with_added_tokens=True)
        self.byte_lengths = np.zeros(size, dtype=np.int64)
        if self.fast:
            for piece, i in spec["model"]["vocab"].items():
                self.byte_lengths[i] = len(piece)
        for t in added:
            self.byte_lengths[t["id"]] = len(t["content"].encode())

    def _fast(self, spec: dict):
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        plain = (
            model.get("type") == "BPE"
            and not model.get("dropout")
            and not model.get("ignore_merges")
            and not spec.get("normalizer")
            and split.get("type") == "ByteLevel"
            and not split.get("add_prefix_space")
            and split.get("use_regex", True)
        )
        if not plain:
            return None
        import tiktoken

        symbols = _byte_of_symbol()
        added = {t["content"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(symbols[c] for c in piece): i for piece, i in model["vocab"].items() if piece not in added}
        return tiktoken.Encoding(
            "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text."""
        if self.fast and not any(s in text for s in self.special):
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # its pattern matcher gives up on extremely long runs of white space
                pass
        return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and Python process."""
    return Encoder(path)


# White space right after another character: no token of the split pattern spans such a place,
# whatever comes before or after it.
_STABLE_CUT = re.compile(r"(?<=\S)[ \n]")


def _join(enc: Encoder, overlap: str, before: int, ids: np.ndarray, next_ids: np.ndarray) -> tuple[int, int] | None:
    """Numbers of tokens before a place where two neighbouring chunks can be joined, or None.

    ``ids`` has ``before`` bytes and then ``overlap``; ``next_ids`` starts with ``overlap``. The place is a
    stable cut that is a token boundary in both encodings.
    """
    own, other = np.cumsum(enc.byte_lengths[ids]), np.cumsum(enc.byte_lengths[next_ids])
    for found in _STABLE_CUT.finditer(overlap):
        at = len(overlap[: found.start()].encode())
        i, j = np.searchsorted(own, before + at), np.searchsorted(other, at)
        if own[i] == before + at and other[j] == at:
            return int(i) + 1, int(j) + 1
    return None


def encode_whole(enc: Encoder, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
    """The ids of a text of any length, equal to encoding it in one piece.

    A text longer than ``chunk + overlap`` characters is encoded in chunks that overlap by
    ``overlap`` characters and are joined at a stable boundary within the overlap. Where the two
    encodings share none, the overlap becomes four times as wide; where even the whole chunk has
    none, the chunk itself grows.
    """
    end = chunk + overlap
    if len(text) <= end or not enc.joinable:
        return enc.encode(text)
    parts, start, done, ids = [], 0, 0, enc.encode(text[:end])
    while end < len(text):
        width, joined = overlap, None
        while not joined:
            middle = max(end - width, start + 1)
            next_end = end + chunk
            next_ids = enc.encode(text[middle:next_end])
            joined = _join(enc, text[middle:end], len(text[start:middle].encode()), ids, next_ids)
            if joined and joined[0] < done:
                joined = None
            if middle == start + 1:
                break
            width *= 4
        if joined:
            parts.append(ids[done : joined[0]])
            start, end, done, ids = middle, next_end, joined[1], next_ids
        else:
            end += end - start
            ids = enc.encode(text[start:end])
    return np.concatenate([*parts, ids[done:]])


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    One row per input row: the id, ``n_bytes``, ``n_tokens`` and ``over_limit``. A null text counts as
    empty; rows with equal or null ids stay apart. Other columns are not read. Work stays where
    the texts are read: there is no shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer_path)
        for batch in batches:
            n_bytes, n_tokens = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                n_bytes.append(len(text.encode()))
                n_tokens.append(len(encode_whole(enc, text)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
        ]
    )
    counted = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, schema)
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
