"""Customer, product and backlog reports against answers worked out by hand, on rows made up for the tests."""

from datetime import date
from decimal import Decimal

import pytest

from refinery.plans import customers, stages
from tests import fixtures


def day(n, month=1, year=2024):
    return date(year, month, n)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def order_days(spark, days):
    return spark.createDataFrame([(i, 1, a, b) for i, (a, b) in enumerate(days)], "sales_order_id int, customer_id int, order_date date, ship_date date")


@pytest.fixture(scope="module")
def typed(spark):
    raw = fixtures.raw_frames(spark)
    headers, product = stages.store_headers(raw.headers), stages.publish_product(stages.store_products(raw.products))
    return headers, stages.publish_orders(stages.store_lines(raw.lines), headers), product


def test_customer_dimension(typed):
    headers, orders, _ = typed
    again = headers.where("sales_order_id = 8").selectExpr("9 AS sales_order_id", "date'2024-01-01' AS order_date", "ship_date", "online_order_flag", "'AC-9' AS account_number", "customer_id", "sales_person_id", "freight")
    found = {r.customer_id: tuple(r)[1:] for r in customers.customers(headers.union(again), orders).collect()}
    assert len(found) == 8
    assert found[11] == (1, day(2, year=2023), day(2, year=2023), 1, Decimal("10.1235"), Decimal("299.7000"))
    assert found[18] == (2, day(1), day(6, 5), 2, Decimal("12.0000"), Decimal("0.0000"))


def test_lead_time_by_salesperson(typed):
    assert rows(customers.lead_time_by_salesperson(typed[0])) == [(275, 1, 5.0), (None, 7, 15 / 7)]


def test_margin_by_product(typed):
    _, orders, product = typed
    found = {r.product_id: tuple(map(float, tuple(r)[1:])) for r in customers.margin_by_product(orders, product).collect()}
    assert len(found) == 10
    assert (found[1], found[6], found[9]) == ((2, 199.8, 21, 178.8), (-1, -20, -10.5, -9.5), (0, 0, 0, 0))


def test_retention(spark):
    orders = [(1, day(31)), (1, day(1, 2)), (1, day(15, 2)), (1, day(1, 1, 2025)), (2, day(5))]
    found = customers.customer_retention_by_month(spark.createDataFrame(orders, "customer_id int, order_date date"))
    assert sorted(map(tuple, found.collect())) == [(day(1), 0, 2, 1.0), (day(1), 1, 1, 0.5), (day(1), 12, 1, 0.5)]


def test_open_orders(spark):
    orders = order_days(spark, [(day(1), day(4)), (day(2), day(2)), (day(3), day(1)), (day(6), day(7))])
    found = sorted(map(tuple, customers.open_orders_by_day(orders).collect()))
    assert found == [(day(i + 1), n) for i, n in enumerate([1, 1, 1, 0, 0, 1, 0])]
    assert customers.open_orders_by_day(orders.limit(0)).count() == 0


def test_returns_find_the_last_purchase(spark):
    headers = spark.createDataFrame([(1, 7, day(1)), (2, 7, day(3)), (3, 7, day(5)), (4, 8, day(9))], "sales_order_id int, customer_id int, order_date date")
    lines = [(1, 10, 2, 5), (2, 11, -1, 5), (3, 12, 1, 5), (3, 13, -1, 5), (4, 14, -1, 5), (2, 15, -1, 6)]
    found = customers.returns_with_purchase(headers, spark.createDataFrame(lines, "sales_order_id int, sales_order_detail_id int, order_qty int, product_id int"))
    assert {r.sales_order_detail_id: r.purchased_on for r in found.collect()} == {11: day(1), 13: day(5), 14: None, 15: None}


def test_products_bought_together(spark):
    lines = [(1, 1, 1), (1, 2, 1), (1, 2, 4), (1, 3, 1), (2, 2, 1), (2, 1, 1), (3, 1, 1), (3, 3, -1), (4, 4, 1)]
    found = customers.products_bought_together(spark.createDataFrame(lines, "sales_order_id int, product_id int, order_qty int"))
    assert rows(found) == [(1, 2, 2, 8 / 6), (1, 3, 1, 4 / 3), (2, 3, 1, 2.0)]


def test_pairs_of_products_are_counted_by_more_tasks_for_more_lines(spark, monkeypatch):
    monkeypatch.setattr(customers, "LINES_PER_TASK", 2)
    lines = spark.createDataFrame([(n // 2, n % 2, 1) for n in range(8)] + [(None, 5, 1), (None, 6, 1)], "sales_order_id int, product_id int, order_qty int")
    found = customers.products_bought_together(lines)
    assert "hashpartitioning(sales_order_id" in (plan := found._jdf.queryExecution().executedPlan().toString()) and ", 6), REPARTITION_BY_NUM" in plan
    assert rows(found) == [(0, 1, 4, 5 / 4), (5, 6, 1, 5.0)]
