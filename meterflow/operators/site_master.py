"""One clean row per site, so that joins do not multiply readings and reports do not split groups."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def _uniform(name: str) -> Column:
    """Without outer spaces, in lower case and composed Unicode form; NULL if empty."""
    return F.nullif(_composed(F.lower(F.trim(name))), F.lit("")).alias(name)


def site_master(sites: DataFrame) -> DataFrame:
    """The latest version of every site in uniform spelling, and how many versions it had.

    A version without an install date counts as earliest. Among equally late ones the smallest site type wins,
    then the smallest region, then the smallest base load, NULL last.
    """
    versions = sites.select(
        F.upper(F.trim("site_id")).alias("site_id"), _uniform("site_type"), _uniform("region"), "base_load_kw", "install_date"
    ).distinct()
    values = ("site_type", "region", "base_load_kw")
    rank = [-F.coalesce(F.unix_micros("install_date"), F.lit(-(1 << 62)))]
    for name in values:
        rank += [F.col(name).isNull(), F.col(name)]
    best = F.min_by(F.struct(*values, "install_date"), F.struct(*(c.alias(f"r{i}") for i, c in enumerate(rank))))
    return (
        versions.groupBy("site_id")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("nb_versions"))
        .select("site_id", "best.*", "nb_versions")
    )
