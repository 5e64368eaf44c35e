"""Exploration and validation queries over the raw extracts and the typed tables: profiles,
duplicates, distinct values, join fan-out and data repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.contracts import LOAD_ORDER, RAW_HEADERS, RAW_LINES, RAW_PRODUCTS
from refinery.functions.casts import parse_date, parse_int
from refinery.functions.dates import business_days, repair_partial_date
from refinery.functions.pricing import line_extended_price
from refinery.operators import profiling
from refinery.operators.comparison import table_differences
from refinery.operators.keys import minimal_keys
from refinery.plans import stages
from refinery.plans.checks import HEADER_SOURCE, LINE_SOURCE, PRODUCT_SOURCE, _union
from refinery.sources.extracts import RawTables
from refinery.sources.warehouse import TableEntry, Warehouse


def _sources(raw: RawTables):
    return [
        (PRODUCT_SOURCE, raw.products, RAW_PRODUCTS.columns),
        (HEADER_SOURCE, raw.headers, RAW_HEADERS.columns),
        (LINE_SOURCE, raw.lines, RAW_LINES.columns),
    ]


def reconcile_row_counts(raw: RawTables) -> DataFrame:
    """Row counts of the three raw tables, labelled by raw table name."""
    return profiling.row_counts(
        {RAW_PRODUCTS.name: raw.products, RAW_LINES.name: raw.lines, RAW_HEADERS.name: raw.headers}
    )


def profile_candidate_keys(raw: RawTables) -> DataFrame:
    """Key profiles of the candidate key columns, as raw untrimmed text."""
    return profiling.profile_tables(
        [
            (PRODUCT_SOURCE, raw.products, ["ProductID"]),
            (HEADER_SOURCE, raw.headers, ["SalesOrderID"]),
            (LINE_SOURCE, raw.lines, ["SalesOrderID", "SalesOrderDetailID", "ProductID"]),
        ]
    )


def profile_raw_columns(raw: RawTables) -> DataFrame:
    """Key profile of every raw column of the three extracts, exact."""
    return profiling.profile_tables(_sources(raw))


def approx_profile_raw_columns(raw: RawTables) -> DataFrame:
    """Key profile of every raw column with estimated distinct counts (exact up to the size of a sketch)."""
    return profiling.profile_tables_approx(_sources(raw))


def add_load_to_profile(warehouse: Warehouse, raw: RawTables) -> DataFrame:
    """Bring the stored profile of every raw column up to date from one more load and return it, without reading
    earlier loads again."""
    found, entry = profiling.profile_sketches(_sources(raw)), ("raw", "column_profiles")
    if entry in warehouse.catalog():
        found = profiling.merge_profile_sketches(warehouse.table(*entry).unionByName(found))
    location = warehouse.new_run().location(*entry)
    found.coalesce(1).write.mode("errorifexists").parquet(location)
    stored = warehouse.spark.read.parquet(location)
    warehouse.commit([TableEntry(*entry, location, stored.count())])
    return profiling.read_profile_sketches(stored)


def find_composite_keys(raw: RawTables) -> DataFrame:
    """The smallest sets of up to three columns that identify a row of each extract: (table_name, key_columns)."""
    keys = [(name, ",".join(key)) for name, df, columns in _sources(raw) for key in minimal_keys(df, columns)]
    return raw.lines.sparkSession.createDataFrame(keys, "table_name string, key_columns string")


def max_column_lengths(raw: RawTables) -> DataFrame:
    """Longest value of every raw column, in characters."""
    return _union([profiling.max_lengths(df, name, cols) for name, df, cols in _sources(raw)])


def distinct_column_values(raw: RawTables) -> DataFrame:
    """Distinct raw values of the low-cardinality columns that decide casts and rules."""
    return _union(
        [
            profiling.distinct_values(raw.products, PRODUCT_SOURCE, ["ProductCategoryName", "MakeFlag", "ProductSubCategoryName"]),
            profiling.distinct_values(raw.headers, HEADER_SOURCE, ["OnlineOrderFlag", "OrderDate"]),
            profiling.distinct_values(raw.lines, LINE_SOURCE, ["UnitPriceDiscount"]),
        ]
    )


def preview_rows(raw_products: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` unchanged rows of the product extract."""
    return raw_products.select(*RAW_PRODUCTS.columns).limit(n)


def duplicate_product_ids(raw_products: DataFrame) -> DataFrame:
    """Product IDs (exact text) on more than one row, most frequent first."""
    return profiling.duplicate_keys(raw_products, "ProductID", "qt")


def repeated_salesperson_ids(raw_headers: DataFrame) -> DataFrame:
    """Salesperson IDs (exact text; spaces kept) on more than one order, most frequent first."""
    return profiling.duplicate_keys(raw_headers, "SalesPersonID", "qt")


def duplicate_product_rows(raw_products: DataFrame) -> DataFrame:
    """Every row of a repeated product ID, marking the one deduplication keeps."""
    marked = stages.mark_product_survivors(raw_products, "kept")
    per_id = F.count(F.lit(1)).over(Window.partitionBy("ProductID"))
    pid = F.col("ProductID")
    return (
        marked.withColumn("__n", per_id)
        .where((F.col("__n") > 1) & pid.isNotNull() & (pid != ""))
        .select(LOAD_ORDER, "ProductID", "ProductCategoryName", "ProductSubCategoryName", "kept")
    )


def partial_order_dates(raw_headers: DataFrame) -> DataFrame:
    """Headers whose order date is month-only, with the date it is repaired to."""
    return raw_headers.where(F.length(F.trim(F.col("OrderDate"))) == 7).select(
        "SalesOrderID", "OrderDate", repair_partial_date(F.col("OrderDate")).alias("repaired_date")
    )


def order_date_quality_by_year(raw_headers: DataFrame) -> DataFrame:
    """Per order year: orders, order dates that were month-only and repaired to the first of the
    month, and orders shipped before they were ordered (lead time 0).  Both distort lead times,
    so this sizes their effect on the lead-time report."""
    t = F.trim(F.col("OrderDate"))
    order_date = repair_partial_date(F.col("OrderDate"))
    ship_date = parse_date(F.col("ShipDate"))
    return (
        raw_headers.select(order_date.alias("order_date"), ship_date.alias("ship_date"), (F.length(t) == 7).alias("month_only"))
        .groupBy(F.year("order_date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("month_only")).alias("month_only_dates"),
            F.count_if(F.col("ship_date") < F.col("order_date")).alias("shipped_before_order"),
        )
    )


def order_lead_times(headers: DataFrame) -> DataFrame:
    """Lead time in business days of every order."""
    return headers.select(
        "sales_order_id",
        "order_date",
        "ship_date",
        business_days(F.col("order_date"), F.col("ship_date")).alias("lead_time_in_business_days"),
    )


def negative_line_prices(lines: DataFrame) -> DataFrame:
    """Lines with a negative extended price (returns)."""
    price = line_extended_price(F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount"))
    return (
        lines.select(
            "sales_order_detail_id", "order_qty", "unit_price", "unit_price_discount", price.alias("total_line_extended_price")
        )
        .where(F.col("total_line_extended_price") < 0)
    )


def join_cardinality_check(raw: RawTables) -> DataFrame:
    """Row counts before and after left-joining the raw lines to the raw headers (text key) and
    to the deduplicated products (key cast to int).  Detects fan-out, not orphans.

    A left join yields, per left row, max(1, number of matching right rows).  So the right side
    is first reduced to one count per key and the joined row count is a sum over the lines; the
    fanned-out rows are never produced."""
    lines = raw.lines.select("SalesOrderID", "ProductID")
    header_keys = raw.headers.groupBy(F.col("SalesOrderID").alias("__h")).agg(F.count(F.lit(1)).alias("__m"))
    product_keys = (
        stages.store_products(raw.products, strict=False)
        .groupBy(F.col("product_id").alias("__p"))
        .agg(F.count(F.lit(1)).alias("__m"))
    )

    def summary(name: str, joined: DataFrame) -> DataFrame:
        counts = joined.agg(
            F.count(F.lit(1)).alias("left_rows"), F.sum(F.coalesce(F.col("__m"), F.lit(1))).cast("bigint").alias("joined_rows")
        )
        return counts.select(
            F.lit(name).alias("join_name"),
            "left_rows",
            F.coalesce(F.col("joined_rows"), F.lit(0)).cast("bigint").alias("joined_rows"),
            (F.coalesce(F.col("joined_rows"), F.lit(0)) > F.col("left_rows")).alias("fanned_out"),
        )

    to_headers = lines.join(header_keys, lines["SalesOrderID"] == header_keys["__h"], "left")
    to_products = lines.join(product_keys, parse_int(lines["ProductID"]) == product_keys["__p"], "left")
    return summary("lines_to_headers", to_headers).unionByName(summary("lines_to_products", to_products))


def lines_left_join_headers(raw: RawTables) -> DataFrame:
    """Raw lines with their raw header fields, matched on exact SalesOrderID text; lines
    without a header keep NULL header fields."""
    header_cols = [c for c in RAW_HEADERS.columns if c != "SalesOrderID"]
    headers = raw.headers.select(F.col("SalesOrderID").alias("__key"), *header_cols)
    joined = raw.lines.join(headers, raw.lines["SalesOrderID"] == headers["__key"], "left")
    return joined.select(*[raw.lines[c] for c in RAW_LINES.columns], *header_cols)


def compare_order_exports(first: RawTables, second: RawTables) -> DataFrame:
    """Every value that differs between two exports of the orders, and the orders and lines in one of them only."""
    parts = [
        table_differences(old, new, name, contract.columns[0 if contract is RAW_HEADERS else 1], contract.columns)
        for name, contract, old, new in ((HEADER_SOURCE, RAW_HEADERS, first.headers, second.headers), (LINE_SOURCE, RAW_LINES, first.lines, second.lines))
    ]
    return parts[0].unionByName(parts[1])
