"""Joins of many rows with one row per group, where one group may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this fraction of all rows is large, so there are fewer than 10,000 large ones.
LARGE = 1 / 10_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``groups`` on ``key``, as an inner or left join.

    ``groups`` has one row per key, with the number of its rows in ``size``; ``total`` is the sum of all sizes or
    more.  Large groups are broadcast, and their rows stay where they are; only rows of other groups shuffle."""
    large = F.col(size) > total * LARGE
    others = rows.join(F.broadcast(groups.where(large).select(key)), key, "left_anti")
    return rows.join(F.broadcast(groups.where(large)), key).unionByName(others.join(groups.where(~large), key, how))
