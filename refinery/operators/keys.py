"""Search for the smallest sets of columns that identify a row."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows in which repeats are looked for first.  One repeat proves that a set is no key; sets without any are
#: checked on all rows, so the number affects only speed.
FIRST_ROWS = 50_000


def _repeating(df: DataFrame, sets: Sequence[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """The sets of columns in which two rows agree, found in one pass with map-side counting."""
    if not sets:
        return set()
    values = F.array(*[F.struct(F.lit(i).alias("i"), F.array(*columns).alias("value")) for i, columns in enumerate(sets)])
    repeats = df.select(F.inline(values)).groupBy("i", "value").count().where("count > 1")
    return {sets[r["i"]] for r in repeats.select("i").distinct().collect()}  # one row a set


def minimal_keys(df: DataFrame, columns: Sequence[str], most: int = 3) -> list[tuple[str, ...]]:
    """All keys of up to ``most`` columns that contain no smaller key, in the order of ``columns``.

    Rows equal in every column count as one.  A column with NULL or '' in any row belongs to no key.  Sets
    that contain a key are never looked at; the others are tried level by level."""
    rows = df.select(*columns).distinct()
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull() | (F.col(c) == "")).alias(c) for c in columns]).collect()[0]
    filled, keys = [c for c in columns if not counts[c]], []
    if not counts["__rows"]:
        return []
    some = df.select(*columns).limit(FIRST_ROWS).distinct()
    for size in range(1, most + 1):
        sets = [s for s in combinations(filled, size) if not any(set(k) <= set(s) for k in keys)]
        refuted = _repeating(some, sets)
        left = [s for s in sets if s not in refuted]
        refuted = _repeating(df, left)
        if len(refuted) < len(left):
            rows = df  # a set without repeats proves that no row comes twice, so whole rows need no shuffle
        if rows is not df:
            refuted = _repeating(rows, [s for s in left if s in refuted])
        keys += [s for s in left if s not in refuted]
    return keys
