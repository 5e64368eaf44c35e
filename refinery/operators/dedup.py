"""Deterministic deduplication: keep one whole row per key, chosen by an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _window(keys: Sequence[str], order: Sequence[Column]):
    return Window.partitionBy(*keys).orderBy(*order)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; fields are never merged.

    ``order`` must end in a unique column (such as the load order) so the survivor does not
    depend on how the data happens to be partitioned.  Spark turns the ``row_number() = 1``
    filter into a group limit that runs before the shuffle as well, so a key holding a large
    share of the rows sends only one candidate per map task across the network.
    """
    return df.withColumn(_RN, F.row_number().over(_window(keys, order))).where(F.col(_RN) == 1).drop(_RN)


def mark_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], flag: str = "kept") -> DataFrame:
    """Every row, with ``flag`` true on the row ``keep_first`` would keep."""
    return df.withColumn(flag, F.row_number().over(_window(keys, order)) == 1)
