"""Constraint reports over the raw extracts, computed before anything is written.

These are the checks the loads enforce, returned as DataFrames so they can be inspected: which
values would not convert, which required columns would hold NULL, which keys repeat, which
lines have no parent and which text is too long.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.contracts import (
    PUBLISH_ORDERS,
    PUBLISH_PRODUCT,
    RAW_HEADERS,
    RAW_LINES,
    RAW_PRODUCTS,
    STORE_HEADERS,
    STORE_LINES,
    STORE_PRODUCTS,
    TYPED_TABLES,
)
from refinery.functions.casts import as_date, parse_int
from refinery.functions.dates import business_days
from refinery.functions.pricing import is_above, is_negative, line_extended_price
from refinery.functions.rules import DEFAULT_COLOR, default_fill
from refinery.functions.text import over_length
from refinery.operators.joins import broadcast_if_small
from refinery.operators import checks as ops
from refinery.plans import stages
from refinery.sources.extracts import EXTRACT_NAMES, RawTables

# Raw source tables are reported under their extract names; each maps to one store table.
PRODUCT_SOURCE = EXTRACT_NAMES[RAW_PRODUCTS.name]
HEADER_SOURCE = EXTRACT_NAMES[RAW_HEADERS.name]
LINE_SOURCE = EXTRACT_NAMES[RAW_LINES.name]
SOURCE_TO_STORE = {PRODUCT_SOURCE: STORE_PRODUCTS.name, HEADER_SOURCE: STORE_HEADERS.name, LINE_SOURCE: STORE_LINES.name}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _conversions(mapping, overrides=None) -> dict:
    conv = {m.raw: m.conversion for m in mapping}
    conv.update(overrides or {})
    return conv


def product_cast_violations(raw_products: DataFrame) -> DataFrame:
    """Values of surviving product rows that would not convert."""
    return ops.castability_violations(
        stages.product_survivors(raw_products), PRODUCT_SOURCE, _conversions(stages.PRODUCT_MAPPING), F.col("ProductID")
    )


def header_cast_violations(raw_headers: DataFrame, repaired: bool = False) -> DataFrame:
    """Header values that would not convert; month-only order dates count unless ``repaired``."""
    overrides = None if repaired else {"OrderDate": as_date()}
    return ops.castability_violations(
        raw_headers, HEADER_SOURCE, _conversions(stages.HEADER_MAPPING, overrides), F.col("SalesOrderID")
    )


def line_cast_violations(raw_lines: DataFrame) -> DataFrame:
    return ops.castability_violations(raw_lines, LINE_SOURCE, _conversions(stages.LINE_MAPPING), F.col("SalesOrderDetailID"))


def castability_violations(raw: RawTables) -> DataFrame:
    """Raw values a strict cast to their typed column would reject, before any date repair:
    (table_name, column_name, row_key, value)."""
    return _union(
        [product_cast_violations(raw.products), header_cast_violations(raw.headers), line_cast_violations(raw.lines)]
    )


class Typed:
    """The typed tables built lazily from raw text, with failed casts as NULL."""

    def __init__(self, raw: RawTables):
        self.products = stages.store_products(raw.products, strict=False)
        self.headers = stages.store_headers(raw.headers, strict=False)
        self.lines = stages.store_lines(raw.lines, strict=False)
        self.product = stages.publish_product(self.products)
        self.orders = stages.publish_orders(self.lines, self.headers, strict=False)


def not_null_violations(raw: RawTables) -> DataFrame:
    """NULLs per required column of the five typed tables: (table_name, column_name, null_rows).

    One aggregate per extract: the published product differs from the store product only by
    its filled color and category, so both are counted over the same surviving rows; the fact
    is counted over the lines joined to the headers."""
    p_typed = _typed_values(stages.PRODUCT_MAPPING)
    p_filled = dict(p_typed)
    p_filled["color"] = default_fill(p_typed["color"], DEFAULT_COLOR)
    counted = [
        (stages.product_survivors(raw.products), [(STORE_PRODUCTS, p_typed), (PUBLISH_PRODUCT, p_filled)]),
        (raw.headers, [(STORE_HEADERS, _typed_values(stages.HEADER_MAPPING))]),
        (raw.lines, [(STORE_LINES, _typed_values(stages.LINE_MAPPING))]),
    ]
    typed = Typed(raw)
    fact = {c: F.col(c) for c in typed.orders.columns}
    counted.append((typed.orders, [(PUBLISH_ORDERS, fact)]))
    frames = []
    for df, tables in counted:
        cells = [(t.name, c, values[c]) for t, values in tables for c in t.required]
        one = df.agg(*[_count([v.isNull()]).alias(f"n{i}") for i, (_, _, v) in enumerate(cells)])
        items = [
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
            for i, (t, c, _) in enumerate(cells)
        ]
        frames.append(one.select(F.inline(F.array(*items))))
    return _union(frames)


def primary_key_violations(raw: RawTables) -> DataFrame:
    """Repeated or NULL keys of the three store tables: (table_name, key_value, rows)."""
    typed = Typed(raw)
    return _union(
        [
            ops.primary_key_violations(typed.products, STORE_PRODUCTS.name, "product_id"),
            ops.primary_key_violations(typed.headers, STORE_HEADERS.name, "sales_order_id"),
            ops.primary_key_violations(typed.lines, STORE_LINES.name, "sales_order_detail_id"),
        ]
    )


def foreign_key_orphans(raw: RawTables) -> DataFrame:
    """Lines whose order or product is missing: (sales_order_detail_id, constraint_name,
    missing_key)."""
    typed = Typed(raw)
    return _union(
        [
            # Headers grow with the lines, so they are joined by shuffle without being counted.
            ops.foreign_key_orphans(
                typed.lines,
                "sales_order_detail_id",
                "sales_order_id",
                typed.headers,
                "sales_order_id",
                "fk_detail_to_header",
                broadcast_parent=False,
            ),
            ops.foreign_key_orphans(
                typed.lines, "sales_order_detail_id", "product_id", typed.products, "product_id", "fk_detail_to_product"
            ),
        ]
    )


def _text_after_load(m: stages.Mapping) -> Column:
    return m.conversion.value(F.col(m.raw)).alias(m.name)


def max_length_violations(raw: RawTables) -> DataFrame:
    """Text longer than its declared length, after the load's trimming:
    (table_name, column_name, row_key, value, length)."""
    text_maps = [m for m in stages.PRODUCT_MAPPING if m.name in STORE_PRODUCTS.max_lengths]
    products = stages.product_survivors(raw.products).select(F.col("ProductID"), *[_text_after_load(m) for m in text_maps])
    header_maps = [m for m in stages.HEADER_MAPPING if m.name in STORE_HEADERS.max_lengths]
    headers = raw.headers.select(F.col("SalesOrderID"), *[_text_after_load(m) for m in header_maps])
    return _union(
        [
            ops.length_violations(products, STORE_PRODUCTS.name, STORE_PRODUCTS.max_lengths, F.col("ProductID")),
            ops.length_violations(headers, STORE_HEADERS.name, STORE_HEADERS.max_lengths, F.col("SalesOrderID")),
        ]
    )


def value_rule_violations(raw_lines: DataFrame) -> DataFrame:
    """Lines breaking the price sanity rules, read as exact decimals of any size and precision:
    (rule, violations)."""
    price, discount = F.col("UnitPrice"), F.col("UnitPriceDiscount")
    return ops.value_rule_counts(
        raw_lines,
        {
            "negative_unit_price": is_negative(price),
            "negative_discount": is_negative(discount),
            "discount_above_price": is_above(discount, price),
        },
    )


CHECKS = (
    "not_null_violations",
    "primary_key_violations",
    "foreign_key_orphans",
    "max_length_violations",
    "castability_violations",
)


def _count(flags: list[Column]) -> Column:
    """Number of true flags over all rows (0 for an empty list or table)."""
    if not flags:
        return F.lit(0).cast("bigint")
    per_row = reduce(lambda a, b: a + b, [F.when(f, 1).otherwise(0) for f in flags])
    return F.coalesce(F.sum(per_row), F.lit(0)).cast("bigint")


def _typed_values(mapping) -> dict[str, Column]:
    return {m.name: m.conversion.value(F.col(m.raw)) for m in mapping}


def _cast_flags(mapping, overrides=None) -> list[Column]:
    return [conv.failed(F.col(c)) for c, conv in _conversions(mapping, overrides).items() if conv.parse is not None]


def _length_flags(typed: dict[str, Column], contract) -> list[Column]:
    return [over_length(typed[c], n) for c, n in contract.max_lengths.items()]


def _as_rows(one_row: DataFrame, cells: list[tuple[str, str, str]]) -> DataFrame:
    """(check_name, table_name, violations) rows from named columns of a one-row DataFrame."""
    items = [
        F.struct(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), F.col(col).alias("violations"))
        for check, table, col in cells
    ]
    return one_row.select(F.inline(F.array(*items)))


def store_constraint_report(raw: RawTables) -> DataFrame:
    """Every constraint check summarised per (check_name, table_name) over the five typed
    tables: violations (rows the check lists; for NOT NULL the NULL cells) and passed.

    Built to read each extract as few times as possible: the NULL, cast and length checks of a
    table are one aggregate over its rows; the lines' product references are counted in the
    same pass against a broadcast of the catalog keys; the order references and the fact's NULL
    checks share one pass of the lines left-joined to the headers; each key check aggregates
    only its key column."""
    survivors = stages.product_survivors(raw.products)
    p_typed = _typed_values(stages.PRODUCT_MAPPING)
    p_filled = dict(p_typed)
    p_filled["color"] = default_fill(p_typed["color"], DEFAULT_COLOR)
    products = survivors.agg(
        _count([p_typed[c].isNull() for c in STORE_PRODUCTS.required]).alias("store_nulls"),
        _count([p_filled[c].isNull() for c in PUBLISH_PRODUCT.required]).alias("publish_nulls"),
        _count(_cast_flags(stages.PRODUCT_MAPPING)).alias("casts"),
        _count(_length_flags(p_typed, STORE_PRODUCTS)).alias("lengths"),
    )

    h_typed = _typed_values(stages.HEADER_MAPPING)
    headers = raw.headers.agg(
        _count([h_typed[c].isNull() for c in STORE_HEADERS.required]).alias("nulls"),
        _count(_cast_flags(stages.HEADER_MAPPING, {"OrderDate": as_date()})).alias("casts"),
        _count(_length_flags(h_typed, STORE_HEADERS)).alias("lengths"),
    )

    typed = Typed(raw)
    product_keys = broadcast_if_small(typed.products.select(F.col("product_id").alias("__p")).distinct())
    l_typed = _typed_values(stages.LINE_MAPPING)
    lines_checked = raw.lines.join(product_keys, parse_int(F.col("ProductID")) == product_keys["__p"], "left")
    lines = lines_checked.agg(
        _count([l_typed[c].isNull() for c in STORE_LINES.required]).alias("nulls"),
        _count(_cast_flags(stages.LINE_MAPPING)).alias("casts"),
        _count([l_typed["product_id"].isNotNull() & F.col("__p").isNull()]).alias("product_orphans"),
    )

    # Lines left-joined to headers: unmatched lines are order orphans; matched rows are the fact.
    matched_headers = typed.headers.withColumn("__matched", F.lit(True))
    joined = typed.lines.join(matched_headers, "sales_order_id", "left")
    matched = F.col("__matched").isNotNull()
    fact_values = {c: F.col(c) for c in PUBLISH_ORDERS.columns[:-3]}
    fact_values["total_order_freight"] = F.col("freight")
    fact_values["lead_time_in_business_days"] = business_days(F.col("order_date"), F.col("ship_date"))
    fact_values["total_line_extended_price"] = line_extended_price(
        F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount"), strict=False
    )
    fact = joined.agg(
        _count([F.col("sales_order_id").isNotNull() & ~matched]).alias("order_orphans"),
        _count([matched & fact_values[c].isNull() for c in PUBLISH_ORDERS.required]).alias("nulls"),
    )

    def key_groups(df: DataFrame, key: str) -> DataFrame:
        return ops.primary_key_violations(df, "", key).agg(F.count(F.lit(1)).alias("groups"))

    P, H, L, PP, PO = STORE_PRODUCTS.name, STORE_HEADERS.name, STORE_LINES.name, PUBLISH_PRODUCT.name, PUBLISH_ORDERS.name
    found = _union(
        [
            _as_rows(products, [("not_null_violations", P, "store_nulls"), ("not_null_violations", PP, "publish_nulls"),
                                ("castability_violations", P, "casts"), ("max_length_violations", P, "lengths")]),
            _as_rows(headers, [("not_null_violations", H, "nulls"), ("castability_violations", H, "casts"),
                               ("max_length_violations", H, "lengths")]),
            _as_rows(lines, [("not_null_violations", L, "nulls"), ("castability_violations", L, "casts"),
                             ("foreign_key_orphans", L, "product_orphans")]),
            _as_rows(fact, [("foreign_key_orphans", L, "order_orphans"), ("not_null_violations", PO, "nulls")]),
            _as_rows(key_groups(typed.products, "product_id"), [("primary_key_violations", P, "groups")]),
            _as_rows(key_groups(typed.headers, "sales_order_id"), [("primary_key_violations", H, "groups")]),
            _as_rows(key_groups(typed.lines, "sales_order_detail_id"), [("primary_key_violations", L, "groups")]),
        ]
    ).groupBy("check_name", "table_name").agg(F.sum("violations").alias("violations"))
    spark = raw.lines.sparkSession
    grid = spark.createDataFrame(
        [(check, table.name) for check in CHECKS for table in TYPED_TABLES], "check_name string, table_name string"
    )
    violations = F.coalesce(F.col("violations"), F.lit(0)).cast("bigint")
    return grid.join(found, ["check_name", "table_name"], "left").select(
        "check_name", "table_name", violations.alias("violations"), (violations == 0).alias("passed")
    )
