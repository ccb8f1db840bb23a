"""SentencePiece encoding of whole texts, and decoding back to text.

No piece crosses from a word into the next space, so words are encoded apart. Frequent words are encoded
once for the whole table: their substrings are joined to the piece table, and the pieces found, the
edges of the word's lattice, are folded in the order in which byte-pair encoding merges them.
The many rare words are folded the same way where they occur, so that no text is shuffled.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.tables import map_batches, stored, unused

SPACE = "▁"
#: Words that make up at least one in so many of all words are encoded once; there can't be more than this.
FREQUENT_WORDS = 1 << 21
#: The boundaries in a longer word don't fit into the bits of a long, so it is folded where it occurs.
LATTICE_CHARS = 62
#: Encodings of rare words that a Python process remembers.
REMEMBERED_WORDS = 1 << 17
#: Characters encoded in one call, which bounds a task's memory beside its longest text.
CALL_CHARS = 1 << 20


class Pieces:
    """The pieces of a SentencePiece model that encodes by merging pairs.

    Merges are folded in a single pass, best piece first. That is right only if no piece needs a
    worse one on its way, which is checked for all of them; other models raise a ``ValueError``.
    """

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = model = SentencePieceProcessor(model_file=model_path)
        plain = [
            i for i in range(model.get_piece_size())
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        ]
        names = {model.id_to_piece(i): i for i in plain}
        #: Pieces of several spaces merge after all others.
        self.spaces = {len(p): i for p, i in names.items() if not p.strip(SPACE)}
        self.ids = {p: i for p, i in names.items() if p.strip(SPACE) or p == SPACE}
        self.ranks = {p: -model.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        #: What pieces begin with: no piece starts with a substring that isn't here.
        self.beginnings = {p[:size] for p in self.ids for size in range(2, len(p) + 1)}
        joined = sorted({c for p in self.ids if len(p) > 1 for c in p} - {SPACE})
        letters = "".join(map(re.escape, joined))
        #: Parts of a word that no piece crosses: joinable characters with the space before them, or any other character.
        self.units = re.compile(f"{SPACE}?[{letters}]+|[^{letters}]").findall
        self.fold = lru_cache(REMEMBERED_WORDS)(self._fold_word)
        worst = max((r for p, r in self.ranks.items() if p != SPACE), default=0)
        if model.normalize("a") != f"{SPACE}a" or any(-model.get_score(i) <= worst for n, i in self.spaces.items() if n > 1) or any(
            self.units(p) != [p] or self._fold(p) != [i] for p, i in self.ids.items()
        ):
            raise ValueError(f"{model_path} doesn't encode by merging pairs in the order of their scores")

    def _fold_word(self, word: str) -> bytes:
        """The ids of a word and the space before it, as 32-bit integers."""
        return array("i", [i for unit in self.units(SPACE + word) for i in self._fold(unit)]).tobytes()

    def _fold(self, unit: str) -> list[int]:
        ids, ranks, beginnings, n = self.ids, self.ranks, self.beginnings, len(unit)
        if n == 1:
            return [ids[unit]] if unit in ids else [self.model.piece_to_id(f"<0x{b:02X}>") for b in unit.encode()]
        edges = []
        for start in range(n - 1):
            for stop in range(start + 2, n + 1):
                piece = unit[start:stop]
                if piece not in beginnings:
                    break
                if piece in ranks:
                    edges.append((ranks[piece], start, stop))
        edges.sort()
        # ends[i] is the end of the piece that starts at i, or 0 inside a piece.
        ends = [*range(1, n + 1), 0]
        for _, start, stop in edges:
            middle = ends[start]
            if 0 < middle < stop and ends[middle] == stop:
                ends[start], ends[middle] = stop, 0
        return [ids[unit[i:e]] for i, e in enumerate(ends) if e]

    def merge_spaces(self, ids: np.ndarray) -> np.ndarray:
        """Merge runs of single spaces into the longest pieces, from the left."""
        single = np.concatenate([[False], ids == self.ids[SPACE], [False]])
        bounds = np.flatnonzero(single[1:] != single[:-1])
        sizes = sorted(self.spaces, reverse=True)
        parts, done = [], 0
        for start, stop in bounds.reshape(-1, 2)[np.diff(bounds)[::2] > 1].tolist():
            parts.append(ids[done:start])
            left = stop - start
            for size in sizes:
                parts.append(np.full(left // size, self.spaces[size], np.int32))
                left %= size
            done = stop
        return np.concatenate([*parts, ids[done:]])


@lru_cache(maxsize=2)
def _pieces(model_path: str) -> Pieces:
    return Pieces(model_path)


class Encodings(dict):
    """Ids by word; those of words that it lacks are folded when asked for."""

    def __init__(self, known: dict[str, bytes], pieces: Pieces):
        super().__init__(known)
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        return self.pieces.fold(word)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        plain = self.pieces.model.normalize(text) if text else ""
        ids = np.frombuffer(b"".join(map(self.__getitem__, plain.split(SPACE)[1:])), np.int32)
        return self.pieces.merge_spaces(ids) if SPACE * 2 in plain else ids


def fold_lattice(words: DataFrame, pieces: Pieces) -> DataFrame:
    """The piece ids of distinct words (column ``word``) of up to ``LATTICE_CHARS`` characters, their space included.

    Words with a character that is no piece are left out.

    Boundaries between pieces are the bits of ``marks``. An edge joins two pieces if both its ends are
    boundaries and just one lies between them.
    """
    table = words.sparkSession.createDataFrame(
        pa.table({"piece": list(pieces.ids), "id": list(pieces.ids.values()), "rank": list(pieces.ranks.values())})
    )
    one = F.lit(1).cast("long")

    def bit(position):
        return F.call_function("shiftleft", one, position.cast("int"))

    start, size = F.col("start"), F.col("size")
    edges = (
        words.withColumn("start", F.explode(F.sequence(F.lit(0), F.length("word") - 1)))
        .withColumn("size", F.explode(F.sequence(F.lit(1), F.least(F.lit(pieces.longest), F.length("word") - start))))
        .withColumn("piece", F.substring("word", start + 1, size))
        .join(F.broadcast(table), "piece")
        .select(
            "word", "size",
            F.struct(
                "rank", "start", "id",
                bit(start).bitwiseOR(bit(start + size)).alias("ends"),
                (bit(start + size) - bit(start + 1)).alias("inside"),
            ).alias("edge"),
        )
    )

    def bounded(marks, edge):
        return marks.bitwiseAND(edge["ends"]) == edge["ends"]

    def join(marks, edge):
        inner = marks.bitwiseAND(edge["inside"])
        return F.when(bounded(marks, edge) & (F.bit_count(inner) == 1), marks - inner).otherwise(marks)

    marks = F.col("marks")
    kept = F.filter("edges", lambda e: bounded(marks, e) & (marks.bitwiseAND(e["inside"]) == 0))
    in_order = F.array_sort(F.transform(kept, lambda e: F.struct(e["start"], e["id"].cast("int").alias("id"))))
    return (
        edges.groupBy("word")
        .agg(F.array_sort(F.collect_list("edge")).alias("edges"), F.count_if(F.col("size") == 1).alias("known"))
        .where(F.col("known") == F.length("word"))
        .withColumn("marks", F.aggregate("edges", F.lit((1 << 63) - 1), join))
        .select("word", in_order["id"].alias("ids"))
    )


def frequent_words(docs: DataFrame, text_col: str) -> DataFrame:
    """The words, with a space before them, that make up at least one in ``FREQUENT_WORDS`` of all."""
    found = docs.select(F.explode(F.split(F.col(f"`{text_col}`"), " ")).alias("word"))
    counts = stored(found.groupBy("word").count(), "text-words")
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = (F.col("count") * FREQUENT_WORDS >= total) & (F.length("word") < LATTICE_CHARS)
    return counts.where(frequent).select(F.concat(F.lit(SPACE), "word").alias("word"))


def _calls(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The texts in order, in lists of about ``CALL_CHARS`` characters with their first row; null texts are empty."""
    first, own, size = 0, [], 0
    for text in texts:
        own.append(text.as_py() or "")
        size += len(own[-1])
        if size > CALL_CHARS:
            yield first, own
            first, own, size = first + len(own), [], 0
    yield first, own


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the piece ids of every whole text, without begin and end marks.

    All other columns stay; one named ``ids_col`` is replaced. A null text counts as empty and has no
    pieces. Characters outside the vocabulary become byte pieces, so decoding restores them.
    """
    pieces = _pieces(model_path)
    lattice = fold_lattice(frequent_words(docs, text_col), pieces).toArrow()
    known = {w.as_py()[1:]: array("i", ids.as_py()).tobytes() for w, ids in zip(lattice["word"], lattice["ids"])}
    shared = docs.sparkSession.sparkContext.broadcast(known)
    fields = [f for f in docs.schema.fields if f.name != ids_col]
    source = docs.select(*(F.col(f"`{f.name}`") for f in fields), F.col(f"`{text_col}`").alias(unused(docs, "encoded text")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encodings = Encodings(shared.value, _pieces(model_path))
        for batch in batches:
            for first, texts in _calls(batch.column(len(fields))):
                ids = [encodings.encode(text) for text in texts]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *ids]))
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], lists], [*(f.name for f in fields), ids_col])

    schema = T.StructType([*fields, T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    return map_batches(source, encode, schema)


def decode_pieces(docs: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that piece ids stand for. All other columns stay; null ids give an empty text."""
    fields = [f for f in docs.schema.fields if f.name != text_col]
    source = docs.select(*(F.col(f"`{f.name}`") for f in fields), F.col(ids_col).alias("decoded ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _pieces(model_path).model
        for batch in batches:
            texts = [
                model.decode(ids.values.drop_null().to_numpy().tolist()) if ids.is_valid and len(ids) else ""
                for ids in batch.column(len(fields))
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string())], [*(f.name for f in fields), text_col]
            )

    return source.mapInArrow(decode, T.StructType([*fields, T.StructField(text_col, T.StringType())]))
