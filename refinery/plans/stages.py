"""The five layer loads as lazy DataFrame transformations.

Each stage is a pure function of its input DataFrames.  With ``strict`` a value that does not
convert raises when the row is computed, so a bad value can never silently become NULL.  With
``flags`` the stage instead returns NULL for such values and adds boolean columns that mark
every cast failure and over-length text; the pipeline counts those flags while it writes, so the
checks cost no extra pass.  ``keep`` names further columns of the raw table to carry along.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.contracts import (
    LOAD_ORDER,
    PUBLISH_ORDERS,
    PUBLISH_PRODUCT,
    STORE_HEADERS,
    STORE_LINES,
    STORE_PRODUCTS,
    TableContract,
)
from refinery.functions.casts import Conversion, as_boolean, as_date, as_decimal, as_int, as_text
from refinery.functions.dates import business_days, repair_partial_date
from refinery.functions.pricing import line_extended_price
from refinery.functions.rules import DEFAULT_COLOR, default_fill, fill_category
from refinery.functions.text import fit_length, is_blank, over_length
from refinery.operators.correction import corrected, correction_log
from refinery.operators.dedup import keep_first, mark_first

# Products listed as shirts that are really jerseys; only these IDs are corrected.
JERSEY_IDS = (713, 714, 715, 716, 881, 882, 883, 884)
JERSEY_FIX = ("product_sub_category_name", "Shirt", "Jerseys")

CAST_FLAG = "__cast_failed__"
LENGTH_FLAG = "__too_long__"


@dataclass(frozen=True)
class Mapping:
    """A typed column: its name, the raw column it comes from and the conversion."""

    name: str
    raw: str
    conversion: Conversion


PRODUCT_MAPPING = (
    Mapping("product_id", "ProductID", as_int()),
    Mapping("product_desc", "ProductDesc", as_text()),
    Mapping("product_number", "ProductNumber", as_text()),
    Mapping("make_flag", "MakeFlag", as_boolean()),
    Mapping("color", "Color", as_text(blank_is_null=True)),
    Mapping("safety_stock_level", "SafetyStockLevel", as_int()),
    Mapping("reorder_point", "ReorderPoint", as_int()),
    Mapping("standard_cost", "StandardCost", as_decimal(10, 4)),
    Mapping("list_price", "ListPrice", as_decimal(10, 4)),
    Mapping("size", "Size", as_text(blank_is_null=True)),
    Mapping("size_unit_measure_code", "SizeUnitMeasureCode", as_text(blank_is_null=True)),
    Mapping("weight", "Weight", as_decimal(8, 2, blank_is_null=True)),
    Mapping("weight_unit_measure_code", "WeightUnitMeasureCode", as_text(blank_is_null=True)),
    Mapping("product_category_name", "ProductCategoryName", as_text(blank_is_null=True)),
    Mapping("product_sub_category_name", "ProductSubCategoryName", as_text()),
)

HEADER_MAPPING = (
    Mapping("sales_order_id", "SalesOrderID", as_int()),
    Mapping("order_date", "OrderDate", Conversion("date", repair_partial_date)),
    Mapping("ship_date", "ShipDate", as_date()),
    Mapping("online_order_flag", "OnlineOrderFlag", as_boolean()),
    Mapping("account_number", "AccountNumber", as_text()),
    Mapping("customer_id", "CustomerID", as_int()),
    Mapping("sales_person_id", "SalesPersonID", as_int(blank_is_null=True)),
    Mapping("freight", "Freight", as_decimal(10, 4)),
)

LINE_MAPPING = (
    Mapping("sales_order_id", "SalesOrderID", as_int()),
    Mapping("sales_order_detail_id", "SalesOrderDetailID", as_int()),
    Mapping("order_qty", "OrderQty", as_int()),
    Mapping("product_id", "ProductID", as_int()),
    Mapping("unit_price", "UnitPrice", as_decimal(10, 4)),
    Mapping("unit_price_discount", "UnitPriceDiscount", as_decimal(5, 4)),
)


def _typed_columns(
    mapping: tuple[Mapping, ...], contract: TableContract, strict: bool, flags: bool, adjust=None
) -> list[Column]:
    """The contract's typed columns from raw text; ``adjust`` maps a column name to a function
    applied to its typed value (a correction) before it is named."""
    limits = contract.max_lengths
    adjust = adjust or {}
    cols, extra = [], []
    for m in mapping:
        raw = F.col(m.raw)
        if strict:
            message = F.concat(F.lit(f"{contract.name}.{m.name}: cannot convert '"), raw, F.lit(f"' to {m.conversion.type_name}"))
            value = m.conversion.strict_value(raw, message)
        else:
            value = m.conversion.value(raw)
        if flags and m.conversion.parse is not None:
            extra.append(m.conversion.failed(raw).alias(CAST_FLAG + m.name))
        if m.name in limits:
            n = limits[m.name]
            if flags:
                extra.append(over_length(value, n).alias(LENGTH_FLAG + m.name))
            if strict:
                message = F.concat(F.lit(f"{contract.name}.{m.name}: longer than {n} characters: "), value)
                value = F.when(over_length(value, n), F.raise_error(message)).otherwise(value)
            value = fit_length(value, n)
        if m.name in adjust:
            value = adjust[m.name](value)
        cols.append(value.alias(m.name))
    return cols + extra


def product_survivors(raw_products: DataFrame) -> DataFrame:
    """One raw row per ProductID text: the first row in load order whose category is not blank,
    else the first row.  Fields are never merged; '7' and '07' are different keys."""
    return keep_first(raw_products, ["ProductID"], _survivor_order())


def _survivor_order() -> list[Column]:
    return [is_blank(F.col("ProductCategoryName")).asc(), F.col(LOAD_ORDER).asc()]


def mark_product_survivors(raw_products: DataFrame, flag: str = "kept") -> DataFrame:
    """Every raw product row, with ``flag`` true on the deduplication survivor."""
    return mark_first(raw_products, ["ProductID"], _survivor_order(), flag)


def store_products(raw_products: DataFrame, strict: bool = True, flags: bool = False, keep: Sequence[Column] = ()) -> DataFrame:
    """Deduplicate, type and clean the product extract, then correct the jerseys' subcategory
    (in the same projection, so the table is built in one pass)."""
    column, old, new = JERSEY_FIX
    product_id = PRODUCT_MAPPING[0].conversion.value(F.col(PRODUCT_MAPPING[0].raw))
    fix = {column: lambda value: corrected(product_id, JERSEY_IDS, value, old, new)}
    return product_survivors(raw_products).select(*_typed_columns(PRODUCT_MAPPING, STORE_PRODUCTS, strict, flags, fix), *keep)


def jersey_corrections(raw_products: DataFrame) -> DataFrame:
    """Products the jersey correction changes: (product_id, old_value, new_value).  A listing,
    so values that would fail the load elsewhere in a row do not stop it."""
    typed = product_survivors(raw_products).select(*_typed_columns(PRODUCT_MAPPING, STORE_PRODUCTS, False, False))
    return correction_log(typed, "product_id", JERSEY_IDS, *JERSEY_FIX)


def store_headers(raw_headers: DataFrame, strict: bool = True, flags: bool = False, keep: Sequence[Column] = ()) -> DataFrame:
    """Type the order headers, repairing month-only order dates; no deduplication."""
    return raw_headers.select(*_typed_columns(HEADER_MAPPING, STORE_HEADERS, strict, flags), *keep)


def store_lines(raw_lines: DataFrame, strict: bool = True, flags: bool = False, keep: Sequence[Column] = ()) -> DataFrame:
    """Type the order lines; negative (return) quantities are kept."""
    return raw_lines.select(*_typed_columns(LINE_MAPPING, STORE_LINES, strict, flags), *keep)


def publish_product(products: DataFrame) -> DataFrame:
    """Fill missing color with 'N/A' and missing categories by the subcategory rules."""
    return products.withColumns(
        {
            "color": default_fill(F.col("color"), DEFAULT_COLOR),
            "product_category_name": fill_category(F.col("product_category_name"), F.col("product_sub_category_name")),
        }
    ).select(*PUBLISH_PRODUCT.columns)


def publish_orders(lines: DataFrame, headers: DataFrame, strict: bool = True, how: str = "inner") -> DataFrame:
    """The order-line fact: each line with its header's fields, the order's lead time in
    business days and the extended line price.

    Both inputs grow with the data, so this is a shuffle join on sales_order_id; the key is an
    order number with a handful of lines each, so it does not skew.  With ``how="left"`` a line
    without an order is kept, its header fields NULL."""
    joined = lines.join(headers, "sales_order_id", how)
    return joined.select(
        "sales_order_detail_id",
        "sales_order_id",
        "order_qty",
        "product_id",
        "unit_price",
        "unit_price_discount",
        "order_date",
        "ship_date",
        "online_order_flag",
        "account_number",
        "customer_id",
        "sales_person_id",
        F.col("freight").alias("total_order_freight"),
        business_days(F.col("order_date"), F.col("ship_date")).alias("lead_time_in_business_days"),
        line_extended_price(F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount"), strict).alias(
            "total_line_extended_price"
        ),
    )


assert [m.name for m in PRODUCT_MAPPING] == STORE_PRODUCTS.columns
assert [m.name for m in HEADER_MAPPING] == STORE_HEADERS.columns
assert [m.name for m in LINE_MAPPING] == STORE_LINES.columns
assert PUBLISH_ORDERS.columns[-2:] == ["lead_time_in_business_days", "total_line_extended_price"]
