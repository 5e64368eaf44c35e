"""Readers for the three sales extracts stored as Parquet (all columns text, export order)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.contracts import LOAD_ORDER, RAW_HEADERS, RAW_LINES, RAW_PRODUCTS, TableContract
from refinery.sources.loadorder import parquet_load_order

# File names of the extracts inside a source folder, by raw table.
EXTRACT_NAMES = {
    RAW_PRODUCTS.name: "product_extract",
    RAW_HEADERS.name: "order_header_extract",
    RAW_LINES.name: "order_line_extract",
}


@dataclass(frozen=True)
class RawTables:
    """The three raw tables as text DataFrames; products carry their load order."""

    products: DataFrame
    headers: DataFrame
    lines: DataFrame


def read_extract(
    spark: SparkSession, path: str, contract: TableContract, load_order: bool = False
) -> DataFrame:
    """Read one extract with the raw contract's text columns, in contract order.

    The contract's schema is given to the reader, so planning does not open the files to
    infer one.  With ``load_order``
    the 1-based position of each row in export order is added as ``src_order`` (taken at scan
    time, before any shuffle)."""
    df = spark.read.schema(contract.schema).parquet(path)
    if load_order:
        df = parquet_load_order(df, LOAD_ORDER)
    cols = [F.col(c) for c in contract.columns]
    if load_order:
        cols.append(F.col(LOAD_ORDER))
    return df.select(*cols)


def extract_path(source_dir: str, contract: TableContract) -> str:
    return f"{source_dir.rstrip('/')}/{EXTRACT_NAMES[contract.name]}.parquet"


class SourceFolder:
    """The extracts of a folder (``product_extract.parquet`` and so on), each opened when first used, so
    that a job needs only the files it reads."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._read = lambda contract, **options: read_extract(spark, extract_path(source_dir, contract), contract, **options)

    @cached_property
    def products(self) -> DataFrame:
        return self._read(RAW_PRODUCTS, load_order=True)

    @cached_property
    def headers(self) -> DataFrame:
        return self._read(RAW_HEADERS)

    @cached_property
    def lines(self) -> DataFrame:
        return self._read(RAW_LINES)


def read_extracts(spark: SparkSession, source_dir: str) -> SourceFolder:
    return SourceFolder(spark, source_dir)
