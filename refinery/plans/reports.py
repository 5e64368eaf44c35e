"""Business reports over the published fact and product dimension.

The product dimension is small (a catalog), so it is broadcast after its size is checked; the
fact is then aggregated with map-side partial sums, and only one row per group crosses the
network.  Sums of DECIMAL(12,4) line prices are exact DECIMAL(22,4).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.dates import year_of
from refinery.functions.rules import DEFAULT_CATEGORY, category_from_subcategory
from refinery.operators.joins import broadcast_if_small
from refinery.operators.ranking import rank_within, top_with_ties


def _with_product(orders: DataFrame, product: DataFrame, columns: list[str], product_rows: int | None) -> DataFrame:
    dim = broadcast_if_small(product.select("product_id", *columns), rows=product_rows)
    return orders.join(dim, "product_id", "inner")


def revenue_by_year_and_color(orders: DataFrame, product: DataFrame, product_rows: int | None = None) -> DataFrame:
    """Exact revenue per order year and published color ('N/A' included, returns included)."""
    lines = orders.select("product_id", "order_date", "total_line_extended_price")
    return (
        _with_product(lines, product, ["color"], product_rows)
        .groupBy(year_of(F.col("order_date")).alias("year"), F.col("color"))
        .agg(F.sum("total_line_extended_price").alias("revenue"))
    )


def revenue_by_year_and_category(orders: DataFrame, product: DataFrame, product_rows: int | None = None) -> DataFrame:
    """Exact revenue per order year and published product category."""
    lines = orders.select("product_id", "order_date", "total_line_extended_price")
    return (
        _with_product(lines, product, ["product_category_name"], product_rows)
        .groupBy(year_of(F.col("order_date")).alias("year"), F.col("product_category_name"))
        .agg(F.sum("total_line_extended_price").alias("revenue"))
    )


def color_revenue_rank_by_year(orders: DataFrame, product: DataFrame, product_rows: int | None = None) -> DataFrame:
    """Every color ranked within its year by revenue, highest first; ties share a rank."""
    return rank_within(revenue_by_year_and_color(orders, product, product_rows), ["year"], "revenue", "rk")


def top_color_by_year(orders: DataFrame, product: DataFrame, product_rows: int | None = None) -> DataFrame:
    """The highest-revenue color of each order year, all tied colors kept, sorted by year."""
    revenue = revenue_by_year_and_color(orders, product, product_rows)
    return top_with_ties(revenue, ["year"], "revenue").orderBy("year")


def avg_lead_time_by_category(orders: DataFrame, product: DataFrame, product_rows: int | None = None) -> DataFrame:
    """Mean lead time in business days per product category, each order line counted once,
    highest first."""
    lines = orders.select("product_id", "lead_time_in_business_days")
    return (
        _with_product(lines, product, ["product_category_name"], product_rows)
        .groupBy("product_category_name")
        .agg(F.avg("lead_time_in_business_days").alias("avg_lead_time_in_business_days"))
        .orderBy(F.col("avg_lead_time_in_business_days").desc())
    )


def orders_with_product(orders: DataFrame, product: DataFrame, product_rows: int | None = None) -> DataFrame:
    """Fact lines widened with their product's color, category and subcategory."""
    lines = orders.select(
        "sales_order_detail_id", "order_date", "product_id", "lead_time_in_business_days", "total_line_extended_price"
    )
    return _with_product(
        lines, product, ["color", "product_category_name", "product_sub_category_name"], product_rows
    ).select(
        "sales_order_detail_id",
        "order_date",
        "product_id",
        "lead_time_in_business_days",
        "total_line_extended_price",
        "color",
        "product_category_name",
        "product_sub_category_name",
    )


def order_freight_by_year(headers: DataFrame) -> DataFrame:
    """Orders and total freight per order year, summed at order grain.

    The fact repeats each order's freight on every one of its lines, so freight must be summed
    over orders, never over fact lines."""
    return headers.groupBy(year_of(F.col("order_date")).alias("year")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("freight").alias("freight")
    )


def others_subcategories(store_products: DataFrame) -> DataFrame:
    """Subcategories whose products had no category and fell to the default 'Others', with
    product counts (exact subcategory text)."""
    sub = F.col("product_sub_category_name")
    return (
        store_products.where(F.col("product_category_name").isNull() & (category_from_subcategory(sub) == DEFAULT_CATEGORY))
        .groupBy(sub)
        .agg(F.count(F.lit(1)).alias("products"))
    )


def orders_with_product_version(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every order line with the version of its product that was valid on the order date, and the margin at the
    standard cost of that time.  A line without a valid version keeps NULL in these columns.

    Versions of one product never overlap, so no line appears twice."""
    columns = ["valid_from", "product_category_name", "list_price", "standard_cost"]
    versions = broadcast_if_small(history.select(F.col("product_id").alias("version_of"), "valid_to", *columns))
    valid = (F.col("valid_from") <= F.col("order_date")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("order_date")))
    joined = orders.join(versions, (F.col("product_id") == F.col("version_of")) & valid, "left")
    margin = (F.col("total_line_extended_price") - F.col("order_qty") * F.col("standard_cost")).cast("decimal(22,4)")
    return joined.select("sales_order_detail_id", "product_id", "order_date", *columns, margin.alias("margin"))
