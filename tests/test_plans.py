"""The physical plans are the ones intended: built-in expressions only, partitioned windows, the
small catalog broadcast, pruned scans and no row generators."""

import contextlib
import io
import re

import pytest

from refinery import jobs
from refinery.plans import stages
from refinery.sources.extracts import read_extracts
from tests.conftest import data_dir

PLANNED = [
    "top_color_by_year",
    "avg_lead_time_by_category",
    "color_revenue_rank_by_year",
    "orders_with_product",
    "order_lead_times",
    "negative_line_prices",
    "castability_violations",
    "max_length_violations",
    "primary_key_violations",
    "foreign_key_orphans",
    "duplicate_product_rows",
    "profile_raw_columns",
    "join_cardinality_check",
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_and_no_unpartitioned_window(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert not re.search(r"Window \[.*\], \[\]", text), "window without a partition"
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_dedup_limits_each_key_before_the_shuffle(spark):
    raw = read_extracts(spark, data_dir("sf0.001"))
    text = plan(stages.store_products(raw.products))
    assert text.count("WindowGroupLimit") >= 2, "partial and final group limits"


def test_reports_broadcast_the_catalog_and_prune_columns(spark):
    text = plan(jobs.top_color_by_year(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text
    line_scan = [s for s in re.findall(r"ReadSchema: (struct<[^>]*>)", text) if "UnitPrice" in s]
    assert line_scan and "SalesOrderDetailID" not in line_scan[0]


def test_fact_has_no_row_generator(spark):
    raw = read_extracts(spark, data_dir("sf0.001"))
    text = plan(stages.publish_orders(stages.store_lines(raw.lines), stages.store_headers(raw.headers)))
    assert "Generate" not in text and "explode" not in text.lower()
