"""The one-pass constraint summary agrees with the detailed violation listings."""

from collections import Counter

import pytest

from refinery.contracts import TYPED_TABLES
from refinery.plans import checks
from refinery.sources.extracts import read_extracts
from tests import fixtures
from tests.conftest import data_dir


def _expected(raw) -> dict[tuple[str, str], int]:
    want = Counter()
    for r in checks.not_null_violations(raw).collect():
        want[("not_null_violations", r.table_name)] += r.null_rows
    for r in checks.primary_key_violations(raw).collect():
        want[("primary_key_violations", r.table_name)] += 1
    for _ in checks.foreign_key_orphans(raw).collect():
        want[("foreign_key_orphans", "store_sales_order_detail")] += 1
    for r in checks.max_length_violations(raw).collect():
        want[("max_length_violations", r.table_name)] += 1
    for r in checks.castability_violations(raw).collect():
        want[("castability_violations", checks.SOURCE_TO_STORE[r.table_name])] += 1
    return {(c, t.name): want[(c, t.name)] for c in checks.CHECKS for t in TYPED_TABLES}


def _dirty(spark):
    # Made-up violations planted in the hand fixture, several per table.
    products = fixtures.product_rows()
    products[2] = ("1", "x" * 60, "PN-1", "maybe") + products[2][4:]
    products.append(("07",) + products[9][1:])
    products.append((None,) + products[3][1:])
    headers = list(fixtures.HEADERS)
    headers[0] = ("1", "2024", "2023-01-09", "True", "A" * 25, None, "", "10")
    headers.append(fixtures.HEADERS[1])
    lines = list(fixtures.LINES)
    lines[0] = ("1", "1", "1.5", "1", "100", "0.10")
    lines += [("99", "99", "1", "12345", "1", "0"), ("1", "2", "1000", "1", "100000", "0"), (None, "98", "1", "1", "1", "0")]
    return fixtures.raw_frames(spark, products=products, headers=headers, lines=lines)


@pytest.mark.parametrize("which", ["dirty", "odd"])
def test_summary_matches_the_listings(spark, which):
    raw = _dirty(spark) if which == "dirty" else read_extracts(spark, data_dir("odd"))
    got = {(r.check_name, r.table_name): (r.violations, r.passed) for r in checks.store_constraint_report(raw).collect()}
    want = _expected(raw)
    assert {k: v[0] for k, v in got.items()} == want
    assert all(passed == (n == 0) for n, passed in got.values())
    if which == "dirty":
        assert sum(want.values()) > 10 and sum(1 for v in want.values() if v) >= 8
