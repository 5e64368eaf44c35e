"""Sets of whole-number keys with one bit for each key.

Order and line numbers lie close together, so the keys of a table with many millions of rows fit into a few megabytes
and are sent to all executors.  Rows are then chosen by their key without a shuffle of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.operators.joins import broadcast_if_small

#: 64-bit words in a row of a key set.
WORDS = 16


def key_bit(key: Column) -> Column:
    """A 64-bit word with the bit of a key among its 64 neighbours."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(F.lit(63)).cast("int"))


def key_set(df: DataFrame, key: str) -> DataFrame:
    """The distinct keys of ``df`` but NULL, as one row for each block of neighbouring keys: (__block, __words)."""
    k = F.col(key).cast("long")
    slot = F.shiftright(k, 6).bitwiseAND(F.lit(WORDS - 1))
    words = [F.bit_or(F.when(slot == i, key_bit(k)).otherwise(F.lit(0).cast("long"))).alias(f"w{i}") for i in range(WORDS)]
    blocks = df.where(k.isNotNull()).groupBy(F.shiftright(k, 6 + (WORDS - 1).bit_length()).alias("__block")).agg(*words)
    return broadcast_if_small(blocks.select("__block", F.array(*[f"w{i}" for i in range(WORDS)]).alias("__words")))


def join_key_set(df: DataFrame, key: str, keys: DataFrame, how: str) -> DataFrame:
    """The rows of ``df`` whose key is in the set (``how`` is left_semi) or not (left_anti, with NULL keys)."""
    k = F.col(key).cast("long")
    word = F.get("__words", F.shiftright(k, 6).bitwiseAND(F.lit(WORDS - 1)).cast("int"))
    same_block = F.shiftright(k, 6 + (WORDS - 1).bit_length()) == F.col("__block")
    return df.join(keys, same_block & (word.bitwiseAND(key_bit(k)) != 0), how)


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """One row with the exact number of distinct keys but NULL, as ``distinct_keys``."""
    k = F.col(key).cast("long")
    words = df.where(k.isNotNull()).groupBy(F.shiftright(k, 6).alias("__word")).agg(F.bit_or(key_bit(k)).alias("__bits"))
    return words.agg(F.coalesce(F.sum(F.bit_count("__bits")), F.lit(0)).alias("distinct_keys"))
