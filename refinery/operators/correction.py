"""Targeted value corrections applied before a table is written."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def corrected(key: Column, ids: Iterable, value: Column, old, new) -> Column:
    """``value``, with ``old`` replaced by ``new`` only where ``key`` is one of ``ids``."""
    return F.when(key.isin(list(ids)) & (value == F.lit(old)), F.lit(new)).otherwise(value)


def keyed_correction(df: DataFrame, key: str, ids: Iterable, column: str, old, new) -> DataFrame:
    """Replace ``old`` by ``new`` in ``column`` only on rows whose ``key`` is listed and that
    still hold ``old``; every other row is unchanged."""
    return df.withColumn(column, corrected(F.col(key), ids, F.col(column), old, new))


def correction_log(df: DataFrame, key: str, ids: Iterable, column: str, old, new) -> DataFrame:
    """The rows ``keyed_correction`` would change: key, old value and new value."""
    hit = F.col(key).isin(list(ids)) & (F.col(column) == F.lit(old))
    return df.where(hit).select(F.col(key), F.lit(old).alias("old_value"), F.lit(new).alias("new_value"))
