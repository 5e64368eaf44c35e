"""Exact, 1-based load order (position among data lines) for distributed scans.

A distributed table has no row order, yet deduplication breaks ties by the order rows were
loaded.  The position is derived from where each row sits in its file: Spark reports the file
and split of every row, and rows within one split keep their order.  Per-split row counts are
metadata-sized (one row per split), so only they are brought to the driver to compute offsets;
the rows themselves never leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.operators.joins import broadcast_if_small

_FILE, _START, _ROW = "__file", "__start", "__row"


def _attach(df: DataFrame, positioned: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Add ``name`` = split offset + row position within the split + 1."""
    stats = positioned.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.min(_ROW).alias("__first")).collect()
    stats.sort(key=lambda r: tuple(r[k] for k in keys))
    offsets, total = [], 0
    for r in stats:
        offsets.append(tuple(r[k] for k in keys) + (total, r["__first"]))
        total += r["__n"]
    spark = positioned.sparkSession
    schema = ", ".join([f"{k} {'string' if k == _FILE else 'bigint'}" for k in keys] + ["__offset bigint", "__first0 bigint"])
    off_df = spark.createDataFrame(offsets, schema)
    joined = positioned.join(broadcast_if_small(off_df, rows=len(offsets)), keys, "left")
    pos = F.col("__offset") + (F.col(_ROW) - F.col("__first0")) + F.lit(1)
    return joined.withColumn(name, pos.cast("bigint")).drop(*keys, _ROW, "__offset", "__first0")


def parquet_load_order(df: DataFrame, name: str) -> DataFrame:
    """Add the load order of rows read from Parquet files (files in path order)."""
    positioned = df.select(
        "*", F.col("_metadata.file_path").alias(_FILE), F.col("_metadata.row_index").alias(_ROW)
    )
    if len(df.inputFiles()) <= 1:
        return positioned.withColumn(name, (F.col(_ROW) + F.lit(1)).cast("bigint")).drop(_FILE, _ROW)
    return _attach(df, positioned, name, [_FILE])


def split_load_order(df: DataFrame, name: str) -> DataFrame:
    """Add the load order of rows read from text-like files (CSV), whose readers report the
    split but not the row index.  Row ids are assigned at scan time; within one split they are
    consecutive, so the position inside a split is the id minus the split's first id."""
    positioned = df.select(
        "*",
        F.col("_metadata.file_path").alias(_FILE),
        F.col("_metadata.file_block_start").alias(_START),
        F.monotonically_increasing_id().alias(_ROW),
    )
    return _attach(df, positioned, name, [_FILE, _START])


def numbered_load_order(df: DataFrame, name: str, split: list[str], order: str) -> DataFrame:
    """Add the load order of rows that know their file split (file and start) and their order within it."""
    within = F.row_number().over(Window.partitionBy(*split).orderBy(order)).cast("bigint")
    return _attach(df, df.withColumn(_ROW, within), name, split)
