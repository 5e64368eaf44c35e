"""Constraint checks that return their violations as DataFrames.

Parquet tables enforce no keys, lengths or NOT NULL, so each constraint is a Spark job.  Checks
that need only one pass (NOT NULL, lengths, casts, value rules) read each row once and emit at
most a handful of rows; key checks shuffle only the key column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.casts import Conversion
from refinery.functions.text import over_length
from refinery.operators.joins import broadcast_if_small


def _unpivot_one_row(one_row: DataFrame, names: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    return one_row.unpivot([], list(names), name_col, value_col)


def primary_key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values that repeat, plus one row for NULL keys: (table_name, key_value, rows).

    Only the key column is shuffled, after a map-side count, so a hot key costs one row per
    map task."""
    counted = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("rows") > 1) | F.col("__k").isNull()).select(
        F.lit(table_name).alias("table_name"), F.col("__k").cast("string").alias("key_value"), "rows"
    )


def is_unique(df: DataFrame, key: str) -> bool:
    """Whether a whole-number key is never NULL and never repeats.

    Each value is one bit of a 64-bit word, so keys near each other share a row before anything is shuffled."""
    k = F.col(key).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), k.bitwiseAND(F.lit(63)).cast("int"))
    words = df.groupBy(F.shiftright(k, 6).alias("__word")).agg(F.bit_or(bit).alias("__bits"), F.count(F.lit(1)).alias("__rows"))
    return words.where(F.col("__word").isNull() | (F.bit_count("__bits") != F.col("__rows"))).isEmpty()


def foreign_key_orphans(
    child: DataFrame,
    child_id: str,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
    constraint_name: str,
    parent_rows: int | None = None,
    broadcast_parent: bool | None = None,
) -> DataFrame:
    """Child rows whose non-NULL reference has no parent: (child_id, constraint_name, missing_key).

    The parent is broadcast when it is known to be small (``broadcast_parent``) or counts small;
    otherwise both key columns are shuffled for an anti join."""
    parent_keys = parent.select(F.col(parent_key).alias("__pk"))
    if broadcast_parent is None:
        parent_keys = broadcast_if_small(parent_keys, rows=parent_rows)
    elif broadcast_parent:
        parent_keys = F.broadcast(parent_keys)
    refs = child.select(F.col(child_id), F.col(child_key).alias("__ck")).where(F.col("__ck").isNotNull())
    orphans = refs.join(parent_keys, refs["__ck"] == parent_keys["__pk"], "left_anti")
    return orphans.select(
        F.col(child_id), F.lit(constraint_name).alias("constraint_name"), F.col("__ck").alias("missing_key")
    )


def _explode_flagged(df: DataFrame, row_key: Column, items: list[Column], flags: list[Column]) -> DataFrame:
    """One row per flagged item.  Rows are first filtered on any flag, so the common clean row
    is checked once and never builds the item array."""
    flagged = F.filter(F.array(*items), lambda x: x.isNotNull())
    any_flag = reduce(lambda a, b: a | b, flags)
    return df.where(any_flag).select(row_key.alias("row_key"), F.explode(flagged).alias("__v"))


def length_violations(df: DataFrame, table_name: str, limits: Mapping[str, int], row_key: Column) -> DataFrame:
    """Text values that do not fit their declared length (trailing spaces beyond the limit are
    allowed): (table_name, column_name, row_key, value, length), length in characters."""
    flags = [over_length(F.col(c), n) for c, n in limits.items()]
    items = [
        F.when(flag, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.length(F.col(c)).alias("length")))
        for flag, c in zip(flags, limits)
    ]
    return _explode_flagged(df, row_key, items, flags).select(
        F.lit(table_name).alias("table_name"), "__v.column_name", "row_key", "__v.value", "__v.length"
    )


def castability_violations(
    df: DataFrame, table_name: str, conversions: Mapping[str, Conversion], row_key: Column
) -> DataFrame:
    """Raw values a strict cast would reject: (table_name, column_name, row_key, value).
    NULL is never a violation here; NOT NULL is checked separately."""
    checked = [(c, conv.failed(F.col(c))) for c, conv in conversions.items() if conv.parse is not None]
    items = [F.when(flag, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, flag in checked]
    return _explode_flagged(df, row_key, items, [flag for _, flag in checked]).select(
        F.lit(table_name).alias("table_name"), "__v.column_name", "row_key", "__v.value"
    )


def value_rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows breaking each named rule: (rule, violations), zeros included; one aggregate pass."""
    one = df.agg(*[F.count_if(pred).alias(name) for name, pred in rules.items()])
    return _unpivot_one_row(one, list(rules), "rule", "violations")
