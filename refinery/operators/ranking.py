"""Ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, partition: Sequence[str], measure: str, name: str = "rk") -> DataFrame:
    """Add ``name``: 1 plus the number of rows in the same partition with a strictly higher
    ``measure``.  Ties share a rank and gaps follow; NULL measures rank first, as in SQL's
    descending order."""
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc_nulls_first())
    return df.withColumn(name, F.rank().over(w))


def top_with_ties(df: DataFrame, partition: Sequence[str], measure: str) -> DataFrame:
    """Every row whose ``measure`` equals the highest in its partition (all ties kept)."""
    rk = "__rk"
    return rank_within(df, partition, measure, rk).where(F.col(rk) == 1).drop(rk)
