"""Inputs that must fail the transform and leave every published table as it was."""

import os

import pytest

from refinery.contracts import RAW_LINES
from refinery.plans import pipeline
from refinery.sources.warehouse import Warehouse
from tests import fixtures


def _products_with(index, **changes):
    rows = [dict(p) for p in fixtures.PRODUCTS]
    rows[index].update(changes)
    from refinery.contracts import RAW_PRODUCTS

    return [tuple(p[c] for c in RAW_PRODUCTS.columns) for p in rows]


def _header_with(index, position, value):
    rows = [list(h) for h in fixtures.HEADERS]
    rows[index][position] = value
    return [tuple(r) for r in rows]


def _line_with(index, position, value):
    rows = [list(r) for r in fixtures.LINES]
    rows[index][position] = value
    return [tuple(r) for r in rows]


CASES = {
    "quantity 1.5": dict(lines=_line_with(0, 2, "1.5")),
    "quantity empty": dict(lines=_line_with(0, 2, "")),
    "quantity out of range": dict(lines=_line_with(0, 2, "2147483648")),
    "make flag maybe": dict(products=_products_with(2, MakeFlag="maybe")),
    "order date year only": dict(headers=_header_with(0, 1, "2024")),
    "order date impossible": dict(headers=_header_with(0, 1, "2023-02-30")),
    "ship date month only": dict(headers=_header_with(0, 2, "2024-06")),
    "unit price too large": dict(lines=_line_with(0, 4, "1000000")),
    "discount too large": dict(lines=_line_with(0, 5, "10")),
    "line price overflow": dict(lines=[("1", "1", "1000", "1", "100000", "0")] + fixtures.LINES[1:]),
    "null customer": dict(headers=_header_with(0, 5, None)),
    "repeated header id": dict(headers=fixtures.HEADERS + [fixtures.HEADERS[0]]),
    "repeated line id": dict(lines=fixtures.LINES + [("2", "1", "1", "1", "1", "0")]),
    "product 7 and 07": dict(products=fixtures.product_rows() + [_products_with(9, ProductID="07")[9]]),
    "unknown order": dict(lines=fixtures.LINES + [("99", "99", "1", "1", "1", "0")]),
    "unknown product": dict(lines=fixtures.LINES + [("1", "99", "1", "12345", "1", "0")]),
    "size too long": dict(products=_products_with(2, Size="XXXXXL")),
}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("published")))
    pipeline.run_transform_load(spark, wh, fixtures.raw_frames(spark))
    return wh


@pytest.mark.parametrize("case", sorted(CASES))
def test_bad_input_fails_and_publishes_nothing(spark, published, case):
    before = published.catalog()
    with pytest.raises(pipeline.ContractViolation) as err:
        pipeline.run_transform_load(spark, published, fixtures.raw_frames(spark, **CASES[case]))
    assert err.value.problems
    assert published.catalog(refresh=True) == before


def test_a_dropped_duplicate_is_never_cast(spark, scratch):
    """Product 5's second copy has weight 'abc', but deduplication drops it first."""
    wh = Warehouse(spark, scratch)
    audit = pipeline.run_transform_load(spark, wh, fixtures.raw_frames(spark))
    assert [tuple(r) for r in audit.collect()] == fixtures.EXPECTED_AUDIT


@pytest.mark.parametrize("ragged", ["1,1,2,1,100\n", "1,1,2,1,100,0.10,7\n"])
def test_ragged_csv_line_fails_the_extract(spark, scratch, ragged):
    paths = fixtures.write_fixture_csv(f"{scratch}/csv")
    lines_file = os.path.join(paths[RAW_LINES.name], "lines.csv")
    with open(lines_file, "a", encoding="utf-8") as f:
        f.write(ragged)
    wh = Warehouse(spark, f"{scratch}/warehouse")
    with pytest.raises(Exception):
        pipeline.run_extract(spark, wh, paths)
    # Files loaded before the ragged one stay loaded; the bad table stays declared and empty.
    assert wh.rows("raw", "raw_products") == 12 and wh.rows("raw", "raw_sales_order_header") == 8
    assert wh.rows("raw", RAW_LINES.name) == 0 and wh.table("raw", RAW_LINES.name).count() == 0


def test_lines_loaded_alone_need_their_orders(spark, scratch):
    from refinery.jobs import load_tables

    wh = Warehouse(spark, scratch)
    with pytest.raises(pipeline.ContractViolation, match="unknown order"):
        load_tables(spark, wh, fixtures.raw_frames(spark, **CASES["unknown order"]), "store_sales_order_detail")
    assert wh.catalog(refresh=True) == {}


def test_headers_load_without_good_products(spark, scratch):
    from refinery.jobs import load_tables

    wh = Warehouse(spark, scratch)
    load_tables(spark, wh, fixtures.raw_frames(spark, **CASES["make flag maybe"]), "store_sales_order_header")
    assert {name for _, name in wh.catalog()} == {"store_sales_order_header"}


def test_a_failed_run_from_csv_keeps_the_last_good_tables(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    pipeline.run_end_to_end(spark, wh, fixtures.write_fixture_csv(f"{scratch}/good"))
    before = wh.catalog()
    with pytest.raises(pipeline.ContractViolation):
        pipeline.run_end_to_end(spark, wh, fixtures.write_fixture_csv(f"{scratch}/bad", **CASES["quantity 1.5"]))
    assert wh.catalog(refresh=True) == before and wh.table("publish", "publish_orders").count() == 8
