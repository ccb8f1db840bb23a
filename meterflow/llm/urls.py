"""URL filtering: host and path rules first, and gradient-boosted trees for what no rule covers.

Everything runs on Spark SQL functions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import stored

FEATURES = (
    "url_length",
    "host_length",
    "path_length",
    "host_labels",
    "path_depth",
    "digit_ratio",
    "host_hyphens",
    "parameters",
    "entropy",
    "suffix_urls",
    "suffix_blocked",
)
#: Labelled URLs from which the trees learn, chosen by a hash of the URL.
TRAINING_URLS = 20_000
SEED = 17


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` and ``path``. Both are empty if the url is null or lacks ``://``."""
    at = F.instr(F.col(url_col), "://")
    rest = F.when(at > 0, F.substring(F.col(url_col), at + 3, F.length(url_col))).otherwise("")
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        }
    )


def matching_rule(rules: Sequence[Rule], value: str) -> Column:
    """The ``value`` (``name`` or ``verdict``) of the longest rule that fits ``host`` and ``path``, else null."""
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
            F.lit(getattr(r, value)),
        )
        for r in sorted(rules, key=lambda r: -len(r.name))
    ]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _lexical(url_col: str) -> dict[str, Column]:
    url = F.coalesce(F.col(url_col), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    characters = F.array_distinct(F.split(url, ""))

    def weight(c: Column) -> Column:
        share = (length - F.length(F.replace(url, c, F.lit("")))) / length
        return F.when(share > 0, -share * F.log2(share)).otherwise(0.0)

    def count(column: Column | str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern)).cast("double")

    return {
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "host_labels": count(F.col("host"), r"[^.]+"),
        "path_depth": count(F.col("path"), r"[^/]+"),
        "digit_ratio": count(url, "[0-9]") / length,
        "host_hyphens": count(F.col("host"), "-"),
        "parameters": count(url, "[?&][^&#]+"),
        "entropy": F.aggregate(F.transform(characters, weight), F.lit(0.0), lambda a, b: a + b),
        "suffix": F.substring_index("host", ".", -1),
    }


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
    training_urls: int = TRAINING_URLS,
) -> DataFrame:
    """Allow or block every URL.

    One row per input row: the id, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``. URLs that
    a rule covers are the labelled ones: trees learn from at most ``training_urls`` of them and
    judge the rest by length, depth, digits, entropy, parameters, and how often labelled URLs with the
    same last host label are blocked, counted over all of them. If the labelled URLs all have one verdict, the
    rest get it too; without any labelled URL, they are allowed. Ids and URLs may repeat or be null.
    """
    known = with_host_and_path(
        pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    ).withColumns({"rule": matching_rule(rules, "name"), "by_rule": matching_rule(rules, "verdict")})
    labelled = known.where(F.col("by_rule").isNotNull()).select(
        "url", "host", "path", (F.col("by_rule") == "block").cast("double").alias("label")
    )
    suffixes = stored(
        labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
            F.count("*").cast("double").alias("suffix_urls"), F.avg("label").alias("suffix_blocked")
        ),
        "url-suffixes",
    )  # a written table, which Spark broadcasts only if its files are small
    urls, blocked = suffixes.agg(F.sum("suffix_urls"), F.sum(F.col("suffix_urls") * F.col("suffix_blocked"))).first()
    if not urls or blocked in (0, urls):
        judged = known.withColumn("prediction", F.lit(1.0 if blocked else 0.0))
    else:

        def complete(df: DataFrame) -> DataFrame:
            return df.join(suffixes, "suffix", "left").fillna({"suffix_urls": 0.0, "suffix_blocked": blocked / urls})

        sample = labelled.distinct().orderBy(F.xxhash64("url"), "url").limit(training_urls).withColumns(_lexical("url"))
        trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=SEED)
        model = Pipeline(
            stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]
        ).fit(complete(stored(sample, "url-sample")))
        judged = model.transform(complete(known.withColumns(_lexical("url"))))
    by_trees = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("by_rule", by_trees).alias("verdict")
    )
