"""The hand fixture, from CSV files to both reports, against hand-worked answers."""

from decimal import Decimal

from refinery.plans import pipeline
from refinery.sources.warehouse import Warehouse
from tests import fixtures


def test_end_to_end_from_csv(spark, scratch):
    paths = fixtures.write_fixture_csv(f"{scratch}/csv")
    wh = Warehouse(spark, f"{scratch}/warehouse")
    result = pipeline.run_end_to_end(spark, wh, paths)

    tables = {(r.layer, r.table_name): r.rows for r in result.tables.collect()}
    assert tables[("raw", "raw_products")] == 12
    assert tables[("raw", "raw_sales_order_header")] == 8
    assert tables[("raw", "raw_sales_order_detail")] == 8
    for _, name, rows in fixtures.EXPECTED_AUDIT:
        layer = "publish" if name.startswith("publish") else "store"
        assert tables[(layer, name)] == rows

    top = [(r.year, r.color, r.revenue) for r in result.top_color_by_year.collect()]
    assert sorted(top[:2]) == [(2023, "Black", Decimal("199.8000")), (2023, "Red", Decimal("199.8000"))]
    assert top[2] == (2024, "N/A", Decimal("280.0003"))

    lead = [(r.product_category_name, r.avg_lead_time_in_business_days) for r in result.avg_lead_time_by_category.collect()]
    assert sorted(lead[:2]) == [("Accessories", 6.0), ("Bikes", 6.0)]
    assert lead[2][0] == "Clothing" and abs(lead[2][1] - 8 / 3) < 1e-12
    assert lead[3] == ("Components", 1.5)
    assert lead[4] == ("Others", 1.0)


def test_published_product_values(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    pipeline.run_transform_load(spark, wh, fixtures.raw_frames(spark))
    got = {
        r.product_id: (r.color, r.product_category_name, r.product_sub_category_name)
        for r in wh.table("publish", "publish_product").collect()
    }
    assert got == {
        713: ("Multi", "Clothing", "Jerseys"),
        1: ("Red", "Bikes", "Road Bikes"),
        2: ("N/A", "Clothing", "Gloves"),
        3: ("Black", "Accessories", "Helmets"),
        4: ("Black", "Components", "Road Frames"),
        5: ("Blue", "Components", "Wheels"),
        6: ("N/A", "Others", "Caps"),
        7: ("Blue", "Clothing", "Shirt"),
        8: ("Red", "Others", " Gloves"),
        9: ("Red", "Others", "road frames"),
    }


def test_fact_values(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    pipeline.run_transform_load(spark, wh, fixtures.raw_frames(spark))
    fact = {r.sales_order_detail_id: r for r in wh.table("publish", "publish_orders").collect()}
    assert {k: r.lead_time_in_business_days for k, r in fact.items()} == {1: 6, 2: 6, 3: 3, 4: 3, 5: 5, 6: 1, 7: 0, 8: 0}
    assert fact[5].total_line_extended_price == Decimal("300.0003")
    assert fact[6].total_line_extended_price == Decimal("-20.0000")
    assert fact[1].total_order_freight == Decimal("10.1235")
    assert str(fact[5].order_date) == "2024-06-01"
    headers = {r.sales_order_id: r for r in wh.table("store", "store_sales_order_header").collect()}
    assert headers[1].sales_person_id is None and headers[2].sales_person_id is None
    assert headers[3].sales_person_id == 275
    assert headers[7].online_order_flag is True and headers[4].online_order_flag is False


def test_repartitioning_the_inputs_changes_nothing(spark, scratch):
    """Load order is captured before any shuffle, so partitioning cannot change a survivor."""
    from refinery.plans import stages
    from refinery.sources.extracts import RawTables, read_extracts
    from tests.conftest import data_dir

    raw = read_extracts(spark, data_dir("odd"))
    spread = RawTables(raw.products.repartition(7), raw.headers.repartition(5, "CustomerID"), raw.lines.repartition(9))

    def tables(r):
        product = stages.publish_product(stages.store_products(r.products))
        fact = stages.publish_orders(stages.store_lines(r.lines), stages.store_headers(r.headers))
        return sorted(map(tuple, product.collect()), key=repr), sorted(map(tuple, fact.collect()), key=repr)

    assert tables(raw) == tables(spread)
