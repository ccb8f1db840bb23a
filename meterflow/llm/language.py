"""Language identification by mixture inference over n-gram likelihoods."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.text import blocks

UNKNOWN = "und"
GRAM_BITS = 16
SMOOTHING = 0.5
MAX_STEPS = 12
#: Neighbouring n-grams share bytes, so this many of them count as one independent observation.
GRAM_OVERLAP = 3
#: This share of held-out texts may fit their language worse than the one that sets the margin.
WORST_SHARE = 0.01

# Bytes other than letters become a space, and A-Z become a-z. Bytes above 0x7F belong to letters.
_folded = np.full(256, 0x20, dtype=np.uint32)
_folded[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_folded[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_folded[0x80:] = np.arange(0x80, 0x100)


def grams(data: np.ndarray) -> np.ndarray:
    """Hashes of the byte 3-grams of one text, with a space before and after it."""
    codes = np.full(len(data) + 2, 0x20, dtype=np.uint32)
    codes[1:-1] = _folded[data]
    joined = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    joined = joined[joined != 0x202020]
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Likelihoods of n-grams: ``table[gram, language]``, each row scaled to a largest value of 1.

    ``background[gram]`` is the likelihood if all n-grams are equally likely, on the scale of the row.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    background: np.ndarray

    def with_background(self, margin: float) -> LanguageModel:
        """The model with the background as one more component, named ``und``.

        ``margin`` raises the logarithm of its likelihood. Texts of which it has the largest share
        are in no learned language.
        """
        raised = self.background * np.float32(np.exp(margin))
        return LanguageModel((*self.languages, UNKNOWN), np.column_stack([self.table, raised]), self.background)

    def advantage(self, found: np.ndarray) -> float:
        """By how much the languages explain a text better than the background, as mean log-likelihood."""
        mixed = self.table[found] @ self.proportions(found)
        return float(np.mean(np.log(mixed) - np.log(self.background[found])))

    def proportions(self, found: np.ndarray) -> np.ndarray:
        """The share of each language in a text, by the set of languages that explains it best.

        Expectation-maximisation starts from all languages. The set then grows from the most
        likely language while the gain in likelihood pays for one more proportion.
        """
        likelihood = self.table[found]
        order = np.argsort(-self._fit(likelihood)[0], kind="stable")
        penalty = 0.5 * np.log(max(len(found) / GRAM_OVERLAP, 2.0))
        best, best_value = np.zeros(len(self.languages)), -np.inf
        for size in range(1, len(order) + 1):
            chosen = order[:size]
            shares, value = self._fit(likelihood[:, chosen])
            value = value / GRAM_OVERLAP - penalty * (size - 1)
            if value <= best_value:
                break
            best, best_value = np.zeros(len(self.languages)), value
            best[chosen] = shares
        return best

    @staticmethod
    def _fit(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
        shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1], dtype=np.float32)
        mixed = likelihood @ shares
        for _ in range(MAX_STEPS if len(shares) > 1 else 0):
            updated = shares * ((1 / mixed) @ likelihood) / len(likelihood)
            done = np.abs(updated - shares).max() < 1e-3
            shares = updated
            mixed = likelihood @ shares
            if done:
                break
        return shares, float(np.log(mixed).sum(dtype=np.float64))


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of every labelled text by language. Rows without a language are ignored.

    The table has one row per n-gram hash and one column per language, whatever the corpus size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(1).to_pylist()
            for block in blocks(batch.column(0), 4 << 20):
                own: dict[str, list[np.ndarray]] = {}
                for i in range(len(block)):
                    text = block.data[block.offsets[i] : block.offsets[i + 1]]
                    own.setdefault(languages[block.first + i], []).append(grams(text))
                for lang, found in own.items():
                    n = np.bincount(np.concatenate(found), minlength=1 << GRAM_BITS)
                    totals[lang] = totals.get(lang, 0) + n
        for lang, n in totals.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen].astype(np.int64))],
                ["lang", "gram", "n"],
            )

    counts = (
        labelled.where(F.col(lang_col).isNotNull())
        .select(text_col, lang_col)
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((1 << GRAM_BITS, len(languages)), SMOOTHING)
    table[counts["gram"], np.searchsorted(languages, counts["lang"]) if languages else []] += counts["n"]
    table /= table.sum(axis=0, keepdims=True)
    background = np.full(len(table), 1 / len(table))
    if languages:
        most = table.max(axis=1)
        table /= most[:, None]
        background /= most
    return LanguageModel(languages, table.astype(np.float32), background.astype(np.float32))


def background_margin(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> float:
    """The margin for ``with_background`` at which texts in a labelled language stay.

    A quarter of the labelled texts is held out from a model. The margin is half the advantage over
    the background that all but the worst of them have, so they keep the other half to spare.
    """
    held_out = F.pmod(F.xxhash64(text_col), F.lit(4)) == 2
    model = learn_languages(labelled.where(~held_out), text_col, lang_col)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = (grams(block.data[a:b]) for a, b in zip(block.offsets, block.offsets[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([model.advantage(g) for g in found if len(g)], pa.float64())], ["advantage"]
                )

    least = (
        labelled.where(held_out & F.col(lang_col).isin(*model.languages))
        .select(text_col)
        .mapInArrow(measure, "advantage double")
        .agg(F.percentile_approx("advantage", WORST_SHARE, 10_000))
        .first()[0]
    )
    return 0.0 if least is None else min(least, least / 2)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score"
) -> DataFrame:
    """Add the main language of every whole text and its share of the text (0 to 1).

    A null text, one without any letter, and every text under a model that has learned no
    language get ``und`` and 0. A model with a background also gives ``und`` to texts that fit no
    language, with the background's share. All other columns stay; input columns with the names of the
    added ones are replaced.
    """
    kept = [f for f in docs.schema.fields if f.name not in (lang_col, score_col)]
    source = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col(text_col).alias("judged text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            texts = batch.column(len(kept))
            for block in blocks(texts):
                for i in range(len(block)):
                    found = grams(block.data[block.offsets[i] : block.offsets[i + 1]])
                    lettered = len(found) and any(map(str.isalpha, texts[block.first + i].as_py()))
                    if lettered and model.languages:
                        shares = model.proportions(found)
                        names.append(model.languages[int(shares.argmax())])
                        scores.append(min(1.0, float(shares.max())))
                    else:
                        names.append(UNKNOWN)
                        scores.append(0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*(f.name for f in kept), lang_col, score_col],
            )

    schema = T.StructType([*kept, T.StructField(lang_col, T.StringType()), T.StructField(score_col, T.DoubleType())])
    return source.mapInArrow(judge, schema)
