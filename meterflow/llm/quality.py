"""Document quality: text statistics, and decision lists learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.text import Block, Words, blocks, owned, run_sums, shingles, words

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8
_is_symbol = np.isin(np.arange(256), list(SYMBOLS))
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_flagged",
)
#: Labelled documents from which rules are learned, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: A word or word start is telling if at least so many labelled documents of the bad kind have it,
#: and it is so many times as frequent among them as among the others.
TELLING_DOCUMENTS, TELLING_RATIO = 8, 30.0
START_BYTES = (4, 6)
SPLIT_SEED = 3


def _telling_hashes(block: Block, found: Words) -> list[np.ndarray]:
    """For each word of a block, the hashes of its starts and of the whole word."""
    starts = [run_sums(block, found.starts, np.minimum(found.starts + n, found.ends), True) for n in START_BYTES]
    return [*starts, run_sums(block, found.starts, found.ends, True)]


def _per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between neighbouring offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Marks of the keys that occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    marks = np.zeros(len(keys), dtype=bool)
    marks[order[1:][same]] = True
    marks[order[:-1][same]] = True
    return marks


def _repeated_words(found: Words) -> np.ndarray:
    """Words of each document that lie in a window of ``WINDOW_WORDS`` words which the document repeats."""
    keys, bounds = shingles(found, WINDOW_WORDS)
    per_document = np.diff(bounds)
    owners = np.repeat(np.arange(len(per_document)), per_document)
    marks = np.flatnonzero(_repeated(owned(keys, per_document)))
    first = found.bounds[:-1][owners[marks]] + marks - bounds[:-1][owners[marks]]
    change = np.zeros(len(found.hashes) + WINDOW_WORDS + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + WINDOW_WORDS, -1)
    return _per_document(np.cumsum(change)[: len(found.hashes)] > 0, found.bounds)


def _repeated_lines(block: Block, inside: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their document."""
    breaks = np.flatnonzero(block.data == ord("\n"))
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    ends = np.append(starts[1:], len(block.data))[: len(starts)]
    ends = ends - ((ends > starts) & (block.data[ends - 1] == ord("\n")))
    worded = np.concatenate([[0], np.cumsum(inside)])
    kept = worded[ends] > worded[starts]
    starts, ends = starts[kept], ends[kept]
    owners = np.searchsorted(block.offsets, starts, side="right") - 1
    keys = owned(run_sums(block, starts, ends, False), np.bincount(owners, minlength=len(block)))
    order = np.argsort(keys, kind="stable")
    again = keys[order][1:] == keys[order][:-1]
    return np.bincount(owners[order][1:][again], minlength=len(block))


def text_counts(block: Block, telling: np.ndarray) -> dict[str, np.ndarray]:
    """The statistics named in ``COUNTS`` for every document of a block."""
    data, offsets = block.data, block.offsets
    found = words(block)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[found.starts] += 1
    inside[found.ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool) if len(data) else np.zeros(0, bool)
    flagged = np.zeros(len(found.hashes), dtype=bool)
    if len(telling):
        for hashes in _telling_hashes(block, found):
            at = np.searchsorted(telling, hashes)
            flagged |= telling[np.minimum(at, len(telling) - 1)] == hashes
    return {
        "n_words": np.diff(found.bounds),
        "word_chars": _per_document(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": _per_document(_is_symbol[data], offsets),
        "n_dup_lines": _repeated_lines(block, inside),
        "n_repeat_words": _repeated_words(found),
        "n_upper": _per_document((data >= ord("A")) & (data <= ord("Z")), offsets),
        "n_marks": _per_document((data == ord("!")) | (data == ord("?")), offsets),
        "n_flagged": _per_document(flagged, found.bounds),
    }


def with_text_counts(docs: DataFrame, text_col: str = "text", telling: Sequence[int] = ()) -> DataFrame:
    """Add the statistics named in ``COUNTS`` to every row; a null text has none of anything.

    ``telling`` holds hashes of words and word starts that ``n_flagged`` counts. Columns of the same names
    are replaced.
    """
    telling = np.array(sorted(telling), dtype=np.uint64)
    kept = [f for f in docs.schema.fields if f.name not in COUNTS]
    source = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col(text_col).alias("counted text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [text_counts(b, telling) for b in blocks(batch.column(len(kept)))]
            counts = [np.concatenate([p[c] for p in parts]) if parts else np.zeros(0) for c in COUNTS]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(c.astype(np.int64)) for c in counts)],
                [*(f.name for f in kept), *COUNTS],
            )

    schema = T.StructType([*kept, *(T.StructField(c, T.LongType()) for c in COUNTS)])
    return source.mapInArrow(count, schema)


def telling_words(labelled: DataFrame, text_col: str, bad_col: str) -> list[int]:
    """Hashes of words and word starts that mark the labelled documents with a true ``bad_col``."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for block in blocks(batch.column(0), 2 << 20):
                found = words(block)
                per_document = np.diff(found.bounds)
                keys = _telling_hashes(block, found)
                once = np.unique(np.concatenate([owned(k, per_document) for k in keys]), return_index=True)[1]
                owners = np.tile(np.repeat(np.arange(len(block)), per_document), len(keys))[once]
                term, where = np.unique(np.concatenate(keys)[once], return_inverse=True)
                marks = bad[block.first + owners]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(term.view(np.int64)),
                        pa.array(np.bincount(where, marks, len(term)).astype(np.int64)),
                        pa.array(np.bincount(where, ~marks, len(term)).astype(np.int64)),
                    ],
                    ["term", "bad", "good"],
                )

    totals = labelled.agg(F.count_if(bad_col).alias("bad"), F.count_if(~F.col(bad_col)).alias("good")).first()
    if not totals["bad"]:
        return []
    found = (
        labelled.select(text_col, bad_col)
        .mapInArrow(terms, "term long, bad long, good long")
        .groupBy("term")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .where(F.col("bad") >= TELLING_DOCUMENTS)
        .where(F.col("bad") / totals["bad"] >= TELLING_RATIO * (F.col("good") + 0.5) / (totals["good"] + 1))
    )
    return [r["term"] % (1 << 64) for r in found.collect()]


@dataclass(frozen=True)
class Condition:
    """A threshold on one statistic."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.feature]
        return x >= self.threshold if self.above else x < self.threshold

    def column(self, features: dict[str, Column]) -> Column:
        x = features[self.feature]
        return x >= self.threshold if self.above else x < self.threshold


Rule = tuple[Condition, ...]


def _holds(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([c.holds(values) for c in rule])


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, longest: int) -> Rule:
    """Add the condition with the largest information gain until only bad documents are covered."""
    rule: Rule = ()
    covered = np.ones(len(bad), dtype=bool)
    while len(rule) < longest and not bad[covered].all():
        p, n = bad[covered].sum(), covered.sum()
        best = (0.0, None)
        for name, x in values.items():
            order = np.argsort(x[covered], kind="stable")
            v, b = x[covered][order], bad[covered][order]
            edges = np.flatnonzero(v[1:] > v[:-1]) + 1
            if not len(edges):
                continue
            below = np.cumsum(b)[edges - 1]
            for above, hits, size in ((True, p - below, n - edges), (False, below, edges)):
                gain = hits * (np.log2(np.maximum(hits, 1e-9) / size) - np.log2(p / n))
                k = int(np.argmax(gain))
                if gain[k] > best[0]:
                    best = (gain[k], Condition(name, above, float((v[edges[k]] + v[edges[k] - 1]) / 2)))
        if best[1] is None:
            break
        rule = (*rule, best[1])
        covered &= best[1].holds(values)
    return rule


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, longest: int = 3, most: int = 12
) -> list[Rule]:
    """Sequential covering: an ordered list of conjunctions that cover bad documents.

    Each rule is grown on two thirds of the documents that no earlier rule covers, and pruned on
    the others, where it must reach ``precision``. Learning ends with the first rule that does not.
    """
    rules: list[Rule] = []
    held_out = np.random.default_rng(SPLIT_SEED).permutation(len(bad)) % 3 == 2
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < most and (left & bad & ~held_out).sum() >= 5:
        growing, pruning = left & ~held_out, left & held_out
        rule = _grow({k: v[growing] for k, v in values.items()}, bad[growing], longest)
        scores = []
        for end in range(1, len(rule) + 1):
            covered = _holds(rule[:end], values) & pruning
            right, n = (covered & bad).sum(), covered.sum()
            scores.append(((right - (n - right)) / max(n, 1), -end, right / n if n else 0.0))
        if not scores or max(scores)[2] < precision:
            break
        rule = rule[: -max(scores)[1]]
        rules.append(rule)
        left &= ~_holds(rule, values)
    return rules


#: What rules may test: counts, and shares of the words or their characters.
def rule_features() -> dict[str, Column]:
    """The statistics that rules test, from the columns of ``with_text_counts``."""
    n, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "mean_word_chars": F.col("word_chars") / n,
        "symbol_share": F.col("n_symbols") / chars,
        "repeat_share": F.col("n_repeat_words") / n,
        "duplicate_lines": F.col("n_dup_lines").cast("double"),
        "upper_share": F.col("n_upper") / chars,
        "mark_share": F.col("n_marks") / n,
        "flagged_words": F.col("n_flagged").cast("double"),
        "flagged_share": F.col("n_flagged") / n,
    }


def rejected_by(rules: Sequence[Rule]) -> Column:
    """The number (from 1) of the first rule that covers a document, else null."""
    features = rule_features()
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(reduce(Column.__and__, [c.column(features) for c in rule]), i).otherwise(out)
    return out


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    training_documents: int = TRAINING_DOCUMENTS,
) -> DataFrame:
    """Add text statistics and ``bad_by_rule``, the first learned rule that rejects a document, else null.

    ``labels`` has the id and ``quality`` and ``toxic`` (0 or 1); a document is bad if its quality is 0 or it
    is toxic. Rules are learned from at most ``training_documents`` labelled documents. Without any
    labels no rule rejects. Null texts count as empty; ids may repeat or be null.
    """
    known = labels.select(
        F.col(id_col).alias("label id"),
        F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic label"),
        F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False)).alias("bad label"),
    ).where(F.col("label id").isNotNull())
    known = known.orderBy(F.xxhash64("label id"), "label id", "bad label", "toxic label").limit(training_documents)
    labelled = docs.select(F.col(id_col).alias("label id"), F.col(text_col).alias("text")).join(
        F.broadcast(known), "label id"
    )
    telling = telling_words(labelled, "text", "toxic label")
    features = rule_features()
    sample = (
        with_text_counts(labelled, "text", telling)
        .select("label id", *(c.alias(k) for k, c in features.items()), "bad label")
        .orderBy("label id")
        .limit(2 * training_documents)
        .toPandas()
    )
    rules = learn_rules({k: sample[k].to_numpy() for k in features}, sample["bad label"].to_numpy(dtype=bool))
    return with_text_counts(docs, text_col, telling).withColumn("bad_by_rule", rejected_by(rules))
