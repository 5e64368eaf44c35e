"""Checks, listings and profiles on the hand fixture with planted faults (rows made up for the test),
against answers worked out by hand."""

from decimal import Decimal

import pytest

from refinery.plans import checks, exploration, reports, stages
from tests import fixtures


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def faulty(spark):
    lines = fixtures.LINES + [("99", "8", "1.5", "12345", "-1000000000000000000000000", "0"), ("1", "10", None, "1", "0", "0.0000000000000000001")]
    return fixtures.raw_frames(spark, headers=fixtures.HEADERS + [fixtures.HEADERS[0]], lines=lines)


def test_keys(faulty):
    assert rows(checks.primary_key_violations(faulty)) == [
        ("store_sales_order_detail", "8", 2),
        ("store_sales_order_header", "1", 2),
    ]
    assert [(r[0], r[1], str(r[2])) for r in rows(checks.foreign_key_orphans(faulty))] == [
        (8, "fk_detail_to_header", "99"),
        (8, "fk_detail_to_product", "12345"),
    ]


def test_values(faulty):
    assert rows(checks.value_rule_violations(faulty.lines)) == [
        ("discount_above_price", 2),  # 0 above a negative price, and a tiny discount above a price of 0
        ("negative_discount", 0),
        ("negative_unit_price", 1),
    ]
    found = {(r.column_name, r.row_key, r.value) for r in checks.castability_violations(faulty).collect()}
    assert {("OrderQty", "8", "1.5"), ("UnitPrice", "8", "-1000000000000000000000000"), ("OrderDate", "3", " 2024-06 ")} <= found


def test_reports_from_typed_tables(spark):
    """Revenue by hand: 2023 has lines 1-4, 2024 the rest; see the fixture for colors and prices."""
    raw = fixtures.raw_frames(spark)
    product = stages.publish_product(stages.store_products(raw.products))
    orders = stages.publish_orders(stages.store_lines(raw.lines), stages.store_headers(raw.headers))
    assert rows(reports.revenue_by_year_and_color(orders, product)) == [
        (2023, "Black", Decimal("199.8000")),
        (2023, "Multi", Decimal("50.0000")),
        (2023, "Red", Decimal("199.8000")),
        (2024, "Blue", Decimal("259.9500")),
        (2024, "N/A", Decimal("280.0003")),
    ]
    assert rows(exploration.duplicate_product_ids(raw.products)) == [("5", 2), ("713", 2)]
    assert rows(stages.jersey_corrections(raw.products)) == [(713, "Shirt", "Jerseys")]


def test_counts_of_raw_rows(spark):
    raw = fixtures.raw_frames(spark, headers=[*fixtures.HEADERS, ("9", *fixtures.HEADERS[2][1:])])
    assert rows(exploration.reconcile_row_counts(raw)) == [("raw_products", 12), ("raw_sales_order_detail", 8), ("raw_sales_order_header", 9)]
    assert rows(exploration.repeated_salesperson_ids(raw.headers)) == [("275", 2)]
