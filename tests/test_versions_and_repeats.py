"""Comparisons, key search, merged profiles, product versions and resent lines, on rows made up for the test."""

from datetime import date
from decimal import Decimal
from itertools import combinations

import pytest
from refinery.operators import keys, profiling
from refinery.operators.comparison import content_sums, table_differences
from refinery.operators.keys import minimal_keys
from refinery.plans import reports, restatement
from refinery.plans.pipeline import run_transform_load
from refinery.sources.warehouse import Warehouse
from tests import fixtures


def test_differences_are_listed_value_by_value(spark):
    old = spark.createDataFrame([("1", "a", None), ("2", "b", "x"), ("3", "c", "")], "k string, v string, w string")
    new = spark.createDataFrame([("3", "c", None), ("1", "a", None), ("4", "b", "x")], "k string, v string, w string")
    rows = {tuple(r)[1:] for r in table_differences(old, new, "t", "k", ["k", "v", "w"]).collect()}
    assert rows == {("2", "removed", None, None, None), ("4", "added", None, None, None), ("3", "changed", "w", "", None)}
    assert table_differences(old, old.orderBy("v", ascending=False), "t", "k", ["k", "v", "w"]).isEmpty()


def test_contents_tell_what_row_counts_do_not(spark):
    sums = lambda rows: content_sums({"t": spark.createDataFrame(rows, "a string, b string")}).collect()[0][1:]
    rows = [("1", "x"), ("2", None), ("2", None)]
    assert sums(rows) == sums(rows[::-1])
    assert len({sums(rows), sums([*rows[:2], ("2", "")]), sums([("1", "x"), *rows[:2]])}) == 3
    assert sums([])[0] == 0


def test_minimal_keys(spark):
    columns = ["a", "b", "c", "d", "e"]
    rows = [(str(i % 3), str(i % 4), str(i // 6), "x" if i else "", str(i % 2)) for i in range(12)]
    df = spark.createDataFrame([*rows, rows[3]], ", ".join(f"{c} string" for c in columns))
    unique = lambda s: len({tuple(r[i] for i in s) for r in rows}) == len(rows)
    want = []
    for size in (1, 2, 3):
        want += [s for s in combinations((0, 1, 2, 4), size) if unique(s) and not any(set(k) <= set(s) for k in want)]
    assert minimal_keys(df, columns) == [tuple(columns[i] for i in s) for s in want] and want
    assert minimal_keys(df.limit(0), columns) == []


def test_a_key_is_found_without_a_shuffle_of_whole_rows(spark, monkeypatch):
    plans, repeating = [], keys._repeating
    monkeypatch.setattr(keys, "_repeating", lambda df, sets: plans.append((df._jdf.queryExecution().analyzed().toString(), sets)) or repeating(df, sets))
    df = spark.range(200).selectExpr("string(id) a", "string(id % 3) b", "string(id % 7) c")
    assert minimal_keys(df, ["a", "b", "c"]) == [("a",)]
    assert not [plan for plan, sets in plans if sets and "Deduplicate" in plan and "Limit" not in plan]


def test_merged_profiles_equal_one_over_all_rows(spark):
    rows = [(str(i % 700), None if i % 5 else "é" * (i % 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "a string, b string")
    parts = [profiling.profile_sketches([("t", part, ["a", "b"])]) for part in (df.where("a < '4'"), df.where("a >= '4'"), df.limit(0))]
    merged = profiling.merge_profile_sketches(parts[0].union(parts[1]).union(parts[2]))
    assert sorted(map(tuple, profiling.read_profile_sketches(merged).collect())) == sorted(map(tuple, profiling.profile_tables([("t", df, ["a", "b"])]).collect()))


def test_lines_take_the_version_of_their_date(spark):
    day = lambda d: date(2024, 1, d)
    orders = spark.createDataFrame([(i, 1, day(d), 2, Decimal("9")) for i, d in enumerate((1, 5, 9, 10))], "sales_order_detail_id int, product_id int, order_date date, order_qty int, total_line_extended_price decimal(12,4)")
    history = spark.createDataFrame([(1, day(2), day(9), "Bikes", Decimal("5"), Decimal("3")), (1, day(10), None, "Bikes", Decimal("5"), Decimal("4"))], "product_id int, valid_from date, valid_to date, product_category_name string, list_price decimal(10,4), standard_cost decimal(10,4)")
    got = {r.sales_order_detail_id: (r.valid_from, r.margin) for r in reports.orders_with_product_version(orders, history).collect()}
    assert got == {0: (None, None), 1: (day(2), Decimal("3")), 2: (None, None), 3: (day(10), Decimal("1"))}


@pytest.mark.parametrize("interrupted", [False, True])
def test_restated_reports(spark, scratch, interrupted):
    """Order 4 returns a cap for 20; its export makes that a sale of 100 caps."""
    warehouse, raw = Warehouse(spark, scratch), fixtures.raw_frames(spark)
    run_transform_load(spark, warehouse, raw)
    restatement.store_reports(warehouse)
    if interrupted:  # the fact changed without the reports
        run_transform_load(spark, warehouse, raw)
    export = fixtures.raw_frames(spark, headers=[fixtures.HEADERS[3]], lines=[("4", "6", "100", "6", "20", "0")])
    rows = {(r.report, r.year, r.name): (r.value_before, r.value_after) for r in restatement.restate_reports(warehouse, export.headers, export.lines).collect()}
    assert rows["top_color_by_year", 2024, "N/A"] == (280.0003, 2300.0003)
    assert rows["top_color_by_year", 2023, "Red"] == rows["top_color_by_year", 2023, "Black"] == (199.8, 199.8)
    again = restatement.restate_reports(warehouse, export.headers, export.lines).collect()
    assert {(r.report, r.year, r.name): r.value_before for r in again} == {k: v[1] for k, v in rows.items() if v[1] is not None}
    assert all(r.value_before == r.value_after for r in again)
