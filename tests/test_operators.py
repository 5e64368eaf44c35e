"""Operators on small hand-built tables, each with some odd rows, checked by brute force."""

import os

from pyspark.sql import functions as F

from refinery.contracts import RAW_LINES, RAW_PRODUCTS
from refinery.operators import (
    duplicate_keys,
    keep_first,
    mark_first,
    primary_key_violations,
    profile_tables,
    profile_tables_approx,
    top_with_ties,
)
from refinery.operators.checks import is_unique
from refinery.operators.profiling import value_groups
from refinery.plans import stages
from tests import fixtures
from tests.conftest import data_dir


def test_keep_first_prefers_then_takes_load_order(spark):
    # id, category, load order
    rows = [("1", None, 1), ("1", "A", 2), ("1", "B", 3), ("2", " ", 4), ("2", None, 5), (None, "x", 6), (None, "y", 7)]
    df = spark.createDataFrame(rows, "id string, cat string, n bigint")
    order = [F.coalesce(F.trim("cat") == "", F.lit(True)).asc(), F.col("n").asc()]
    got = sorted(r.n for r in keep_first(df, ["id"], order).collect())
    assert got == [2, 4, 6]
    marked = {r.n: r.kept for r in mark_first(df, ["id"], order).collect()}
    assert sorted(n for n, k in marked.items() if k) == [2, 4, 6]


def test_ids_7_and_07_both_survive_and_collide(spark):
    seven = fixtures.product_rows()[9]
    rows = fixtures.product_rows() + [("07",) + seven[1:]]
    raw = fixtures.raw_frames(spark, products=rows).products
    typed = stages.store_products(raw, strict=False)
    v = primary_key_violations(typed, "store_products", "product_id").collect()
    assert [(r.key_value, r.rows) for r in v] == [("7", 2)]


def test_top_with_ties_keeps_every_tied_row(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (1, "c", 4), (2, "d", 1)], "g int, k string, m int")
    assert sorted((r.g, r.k) for r in top_with_ties(df, ["g"], "m").collect()) == [(1, "a"), (1, "b"), (2, "d")]


def _brute_profile(rows, columns):
    out = {}
    for i, c in enumerate(columns):
        vals = [r[i] for r in rows]
        nonempty = [v for v in vals if v not in (None, "")]
        out[c] = (len(vals), len(vals) - len(nonempty), len(set(nonempty)), max((len(v) for v in nonempty), default=None))
    return out


def test_profiles_match_brute_force_on_odd_rows(spark):
    src = data_dir("odd")
    df = spark.read.parquet(f"{src}/product_extract.parquet").select(*RAW_PRODUCTS.columns)
    want = _brute_profile([tuple(r) for r in df.collect()], RAW_PRODUCTS.columns)
    got = {r.column_name: (r.rows, r.empty, r.distinct_nonempty, r.max_len) for r in profile_tables([("p", df, RAW_PRODUCTS.columns)]).collect()}
    assert got == want
    approx = {r.column_name: (r.rows, r.empty, r.distinct_nonempty, r.max_len) for r in profile_tables_approx([("p", df, RAW_PRODUCTS.columns)]).collect()}
    assert approx == want  # every column here has fewer than 2,000 values, so all are exact


def test_profile_counts_neighbouring_numbers_together(spark):
    odd = [None, "", " ", "0", "00", "-0", "-5", "+5", "5", "5 ", "5\n", "5.0", "1e3", "x", "5", "٣", "9" * 18, "9" * 19, "9" * 40, "64"]
    values = odd + [str(n) for n in range(100_000, 101_000)]
    df = spark.createDataFrame([(v,) for v in values], "a string")
    found = profile_tables([("t", df, ["a"])]).collect()
    assert [tuple(r) for r in found] == [("t", "a", 1020, 2, 1017, 40)]
    assert value_groups([("t", df, ["a"])]).count() <= len(odd) + 17


def test_approx_profile_is_close_on_a_large_column(spark):
    src = data_dir("sf0.01")
    df = spark.read.parquet(f"{src}/order_line_extract.parquet")
    exact = {r.column_name: r.distinct_nonempty for r in profile_tables([("l", df, RAW_LINES.columns)]).collect()}
    approx = {r.column_name: (r.distinct_nonempty, r.rows, r.empty) for r in profile_tables_approx([("l", df, RAW_LINES.columns)]).collect()}
    for c, (d, rows, empty) in approx.items():
        assert d <= rows - empty
        assert abs(d - exact[c]) <= 0.05 * exact[c]
        if exact[c] < 1000:
            assert d == exact[c]


def test_duplicate_keys_ignore_null_and_empty_but_keep_spaces(spark):
    df = spark.createDataFrame([(v,) for v in ["a", "a", "b", None, None, "", "", "  ", "  ", "  "]], "k string")
    assert [(r.k, r.qt) for r in duplicate_keys(df, "k").collect()] == [("  ", 3), ("a", 2)]


def test_load_order_is_exact_across_parquet_files(spark, scratch):
    from refinery.sources.extracts import read_extract

    rows = [(str(i), f"line {i}") + ("x",) * 13 for i in range(1, 3001)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_PRODUCTS.columns))
    ordered = df.withColumn("n", F.col("ProductID").cast("int")).repartitionByRange(5, "n").sortWithinPartitions("n").drop("n")
    ordered.write.parquet(f"{scratch}/pq")
    back = read_extract(spark, f"{scratch}/pq", RAW_PRODUCTS, load_order=True).select("src_order", "ProductDesc").collect()
    assert sorted((r.src_order, r.ProductDesc) for r in back) == [(i, f"line {i}") for i in range(1, 3001)]


def test_unique_keys_are_told_by_their_bits(spark):
    keys = spark.range(-300, 5000, 3).select(F.col("id").cast("int").alias("k"))
    edge = spark.createDataFrame([(-(2**31),), (2**31 - 1,)], "k int")
    assert is_unique(keys.union(edge), "k") and is_unique(keys.limit(0), "k")
    for more in (-300, 0, 63 * 3, None):
        assert not is_unique(keys.union(spark.createDataFrame([(more,)], "k int")), "k")
