"""Column profiles used to choose keys, casts and column sizes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.operators.keysets import key_bit

_WHOLE_NUMBER = r"\A(0|[1-9][0-9]{0,17})\z"


def _nonempty(c) -> F.Column:
    return c.isNotNull() & (c != F.lit(""))


Source = tuple[str, DataFrame, Sequence[str]]


def _pairs(sources: Sequence[Source]) -> DataFrame:
    """Every value of the listed columns as a (column_no, value) row; columns are numbered over all sources."""
    frames, first = [], 0
    for _, df, columns in sources:
        pairs = [F.struct(F.lit(n).alias("column_no"), F.col(c).cast("string").alias("value")) for n, c in enumerate(columns, first)]
        frames.append(df.select(F.inline(F.array(*pairs))))
        first += len(columns)
    return reduce(DataFrame.unionByName, frames)


def _typed_profile(stats: DataFrame) -> DataFrame:
    return stats.select(
        "table_name",
        "column_name",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("empty").cast("bigint").alias("empty"),
        F.col("distinct_nonempty").cast("bigint").alias("distinct_nonempty"),
        F.col("max_len").cast("int").alias("max_len"),
    )


def value_groups(sources: Sequence[Source]) -> DataFrame:
    """Every distinct value of each column, with the rows that have it: (column_no, block, text, rows, bits, max_len).

    A whole number written in the usual way shares a row with its 64 neighbours and is one bit of ``bits``, since a
    task would need much memory for every order or line number on its own.  Any other value is a ``text``.
    Repeated values collapse map-side, so a hot value never concentrates rows in one task."""
    value, number = F.col("value"), F.col("number")
    pairs = _pairs(sources).withColumn("number", F.when(value.rlike(_WHOLE_NUMBER), value.cast("long")))
    return pairs.groupBy("column_no", F.shiftright(number, 6).alias("block"), F.when(number.isNull(), value).alias("text")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_or(key_bit(number)).alias("bits"), F.max(F.length(value)).alias("max_len")
    )


def _exact_stats(sources: Sequence[Source]) -> DataFrame:
    """rows, empty, exact distinct_nonempty and max_len per column.  Columns go by number until their values are
    counted, since their names would take most of a task's memory."""
    filled = F.col("block").isNotNull() | _nonempty(F.col("text"))
    stats = value_groups(sources).groupBy("column_no").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(filled, 0).otherwise(F.col("rows"))).alias("empty"),
        F.sum(F.when(filled, F.coalesce(F.bit_count("bits"), F.lit(1))).otherwise(0)).alias("distinct_nonempty"),
        F.max(F.when(filled, F.col("max_len"))).alias("max_len"),
    )
    names = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name")) for table_name, _, columns in sources for c in columns])
    return _typed_profile(stats.withColumn("of", F.get(names, F.col("column_no"))).select("of.*", "rows", "empty", "distinct_nonempty", "max_len"))


def profile_tables(sources: Sequence[Source]) -> DataFrame:
    """Candidate-key profile of raw text columns, untrimmed, for (table_name, DataFrame,
    columns) sources: (table_name, column_name, rows, empty, distinct_nonempty, max_len).
    ``empty`` counts NULL and exactly ''; spaces are not empty.  A column is a key candidate
    when empty = 0 and distinct_nonempty = rows.

    All columns of all tables are stacked into one aggregate, so each table is read once, the
    whole profile is one job and the distinct counts are exact."""
    return _exact_stats(sources)


def profile_sketches(sources: Sequence[Source], lg_entries: int = 13) -> DataFrame:
    """A profile of each column that can be merged with others: (table_name, column_name, rows, filled, sketch,
    max_len), where ``filled`` counts non-empty values and ``sketch`` is a theta sketch of them.

    One aggregate per table holds all its columns, so one row per task is shuffled and every table is read once.
    A table without rows has no profile, as in the exact one."""
    frames = []
    for table_name, df, columns in sources:
        metrics = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(columns):
            value = F.when(_nonempty(F.col(c).cast("string")), F.col(c).cast("string"))
            metrics += [F.count(value).alias(f"n{i}"), F.theta_sketch_agg(value, lg_entries).alias(f"s{i}"), F.max(F.length(value)).alias(f"m{i}")]
        stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("rows"),
                F.col(f"n{i}").alias("filled"),
                F.col(f"s{i}").alias("sketch"),
                F.col(f"m{i}").alias("max_len"),
            )
            for i, c in enumerate(columns)
        ]
        frames.append(df.agg(*metrics).where("rows > 0").select(F.inline(F.array(*stats))))
    return reduce(DataFrame.unionByName, frames)


def merge_profile_sketches(profiles: DataFrame, lg_entries: int = 13) -> DataFrame:
    """One profile per column from those of several loads, as if all loads were one."""
    return profiles.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("rows"), F.sum("filled").alias("filled"), F.theta_union_agg("sketch", lg_entries).alias("sketch"), F.max("max_len").alias("max_len")
    )


def read_profile_sketches(profiles: DataFrame) -> DataFrame:
    """The profile that sketches stand for, with the columns of ``profile_tables``.  A distinct count is exact while
    the sketch holds all values and off by about 1% beyond; it never exceeds the number of non-empty values."""
    estimate = F.least(F.coalesce(F.theta_sketch_estimate("sketch"), F.lit(0)), F.col("filled"))
    return _typed_profile(profiles.withColumns({"empty": F.col("rows") - F.col("filled"), "distinct_nonempty": estimate}))


def profile_tables_approx(sources: Sequence[Source], lg_entries: int = 13) -> DataFrame:
    """As ``profile_tables`` but with distinct counts estimated from sketches, for very large extracts."""
    return read_profile_sketches(profile_sketches(sources, lg_entries))


def distinct_values(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Distinct raw values of each column, NULL included: (table_name, column_name, value)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(pairs)).distinct().select(F.lit(table_name).alias("table_name"), "column_name", "value")


def max_lengths(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Longest non-NULL value per column in characters: (table_name, column_name, max_len)."""
    one = df.agg(*[F.max(F.length(F.col(c))).alias(c) for c in columns])
    return one.unpivot([], list(columns), "column_name", "max_len").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("max_len").cast("int").alias("max_len")
    )


def duplicate_keys(df: DataFrame, key: str, count_name: str = "qt") -> DataFrame:
    """Non-empty key values (NULL and '' ignored) occurring more than once, with their row
    counts, most frequent first."""
    k = F.col(key)
    return (
        df.where(_nonempty(k))
        .groupBy(k)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
        .orderBy(F.col(count_name).desc())
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Labelled row count of each table: (table_name, rows)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
