"""Changed orders, successive catalogs and loads that set invalid rows aside, on the hand fixture with
changes and faults made up for the tests."""

from datetime import date

import pytest

from refinery.contracts import TYPED_TABLES
from refinery.plans import incremental, pipeline, quarantine, stages
from refinery.sources.extracts import RawTables
from refinery.sources.warehouse import Warehouse
from tests import fixtures


def tables(warehouse):
    return {c.name: sorted(map(tuple, warehouse.table(c.layer, c.name).collect()), key=repr) for c in TYPED_TABLES}


def test_changed_orders_give_the_tables_of_a_full_load(spark, scratch):
    full, partial = Warehouse(spark, f"{scratch}/full"), Warehouse(spark, f"{scratch}/partial")
    pipeline.run_transform_load(spark, full, fixtures.raw_frames(spark))
    # Earlier, order 6 was missing, and order 1 had another freight and a line that it lost since.
    headers = [(*h[:7], "0") if h[0] == "1" else h for h in fixtures.HEADERS if h[0] != "6"]
    lines = [line for line in fixtures.LINES if line[0] != "6"] + [("1", "-1", "2", "1", "100", "0")]
    pipeline.run_transform_load(spark, partial, fixtures.raw_frames(spark, headers=headers, lines=lines))
    changed = fixtures.raw_frames(
        spark, headers=[h for h in fixtures.HEADERS if h[0] in "16"], lines=[line for line in fixtures.LINES if line[0] in "16"]
    )
    for _ in range(2):
        incremental.apply_changed_orders(partial, changed.headers, changed.lines)
        assert tables(partial) == tables(full)

    before = partial.catalog()
    for bad in (("1", "1", "1", "999", "1", "0"), ("1", "3", "1", "1", "1", "0"), ("2", "3", "1", "1", "1", "0")):
        with pytest.raises(pipeline.ContractViolation):  # unknown product, another order's line, order not exported
            incremental.apply_changed_orders(partial, changed.headers, fixtures.raw_frames(spark, lines=[bad]).lines)
    assert partial.catalog(refresh=True) == before


def test_only_files_with_changed_orders_are_written_again(spark, scratch):
    """Orders lie in one file each here; two of them change and one is new."""
    warehouse, raw = Warehouse(spark, scratch), fixtures.raw_frames(spark, headers=fixtures.HEADERS[:7], lines=fixtures.LINES[:7])
    headers, lines = (df.repartitionByRange(7, "SalesOrderID") for df in (raw.headers, raw.lines))
    pipeline.run_transform_load(spark, warehouse, RawTables(raw.products, headers, lines))
    before = warehouse.catalog()
    export = [h for h in fixtures.HEADERS if h[0] in "238"]
    changed = fixtures.raw_frames(spark, headers=export, lines=[line for line in fixtures.LINES if line[0] in "23"])
    incremental.apply_changed_orders(warehouse, changed.headers, changed.lines)
    after = warehouse.catalog(refresh=True)["store", "store_sales_order_header"]
    orders_of = lambda files: {r[0] for r in spark.read.parquet(*files).select("sales_order_id").collect()}
    assert orders_of(after.kept) == {1, 4, 5, 6, 7} and orders_of([after.location]) == {2, 3, 8}
    assert all(before["store", "store_sales_order_header"].location in f for f in after.kept)
    assert after.rows == 8 == warehouse.table("store", "store_sales_order_header").count()


def test_catalogs_that_change_nothing_count_too(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    product = stages.publish_product(stages.store_products(fixtures.raw_frames(spark).products))
    for month in (1, 3):
        incremental.apply_catalog(warehouse, product, date(2024, month, 1))
    for month in (2, 3):  # earlier than an unchanged catalog, and another one of the same date
        with pytest.raises(ValueError):
            incremental.apply_catalog(warehouse, product.where("product_id <> 1"), date(2024, month, 1))
    assert {r.valid_to for r in warehouse.table("publish", incremental.HISTORY).collect()} == {None}


def test_product_history(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    product = stages.publish_product(stages.store_products(fixtures.raw_frames(spark).products)).where("product_id IN (1, 2, 3, 6)")
    first, second, third = date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)
    incremental.apply_catalog(warehouse, product.where("product_id <> 1"), first)
    changed = product.where("product_id <> 2").selectExpr("* EXCEPT (size)", "CASE WHEN product_id = 3 THEN NULL ELSE size END AS size")
    expected = {(1, second, None), (2, first, second), (3, first, second), (3, second, None), (6, first, None)}
    for _ in range(2):
        found = incremental.apply_catalog(warehouse, changed, second)
        assert sorted((r.product_id, r.valid_from, r.valid_to) for r in found.collect()) == sorted(expected, key=lambda v: v[:2])
    returned = incremental.apply_catalog(warehouse, product, third)
    assert {(r.valid_from, r.valid_to) for r in returned.where("product_id = 2").collect()} == {(first, second), (third, None)}
    with pytest.raises(ValueError):
        incremental.apply_catalog(warehouse, product, first)


def test_quarantine(spark, scratch):
    products = [tuple("x" if c == "True" and row[0] == "9" else c for c in row) for row in fixtures.product_rows()]
    headers = [(h[0], "2023-02-30", *h[2:]) if h[0] == "2" else h for h in fixtures.HEADERS] + [("08", *fixtures.HEADERS[7][1:])]
    lines = fixtures.LINES + [("1", "9", "1.5", "1", "1", "0"), ("1", "10", "1", "9", "1", "0"), ("1", "11", "1", "1", None, "0"), ("77", "12", "1", "1", "1", "0")]
    warehouse, raw = Warehouse(spark, scratch), fixtures.raw_frames(spark, products, headers, lines)
    aside = quarantine.load_with_quarantine(warehouse, raw).collect()
    assert {(r.table_name, r.row_key, r.reason) for r in aside} == {
        ("product_extract", "9", "value"),
        ("order_header_extract", "2", "value"),
        ("order_header_extract", "8", "key"),
        ("order_header_extract", "08", "key"),
        ("order_line_extract", "3", "reference"),  # its order has an impossible date
        ("order_line_extract", "9", "value"),
        ("order_line_extract", "10", "reference"),
        ("order_line_extract", "11", "value"),
        ("order_line_extract", "12", "reference"),
    }
    assert any('"UnitPrice":null' in r.raw_row for r in aside)
    assert {name: len(found) for name, found in tables(warehouse).items()} == {
        "store_products": 9, "store_sales_order_header": 6, "store_sales_order_detail": 7, "publish_product": 9, "publish_orders": 7,
    }
