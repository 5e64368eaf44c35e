"""Value-by-value comparison of two versions of a table, whatever the order of their rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_differences(first: DataFrame, second: DataFrame, table_name: str, key: str, columns: Sequence[str]) -> DataFrame:
    """What changed between two versions with unique keys: (table_name, row_key, change, column_name, old_value, new_value).

    A key in one version only is ``removed`` or ``added``, with NULL in the last three columns; every other
    differing column gives a row ``changed``.  NULL equals only NULL.  Both versions meet once, by key; rows that
    are equal end there."""
    row = F.struct(*[F.col(c).cast("string").alias(c) for c in columns])
    both = first.select(F.col(key).alias("row_key"), row.alias("old")).join(second.select(F.col(key).alias("row_key"), row.alias("new")), "row_key", "full")
    differing = both.where(~F.col("old").eqNullSafe(F.col("new")))
    change = lambda kind, name, old, new: F.struct(F.lit(kind).alias("change"), F.lit(name).cast("string").alias("column_name"), old.alias("old_value"), new.alias("new_value"))
    nothing = F.lit(None).cast("string")
    values = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), change("changed", c, F.col(f"old.{c}"), F.col(f"new.{c}"))) for c in columns]
    changes = (
        F.when(F.col("new").isNull(), F.array(change("removed", None, nothing, nothing)))
        .when(F.col("old").isNull(), F.array(change("added", None, nothing, nothing)))
        .otherwise(F.filter(F.array(*values), lambda c: c.isNotNull()))
    )
    return differing.select("row_key", F.inline(changes)).select(F.lit(table_name).alias("table_name"), "row_key", "change", "column_name", "old_value", "new_value")


def content_sums(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and contents of each table as two numbers: (table_name, rows, contents).

    ``contents`` adds up a hash of every row, so it ignores the order of rows but not how often each occurs: two
    tables that differ in one value differ in it, even with equal row counts."""
    found = None
    for name, df in tables.items():
        total = F.coalesce(F.sum(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in df.columns]).cast("decimal(38,0)")), F.lit(0))
        one = df.agg(F.count(F.lit(1)).alias("rows"), total.alias("contents")).select(F.lit(name).alias("table_name"), "rows", "contents")
        found = one if found is None else found.unionByName(one)
    return found
