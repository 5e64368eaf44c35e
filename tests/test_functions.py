"""Column functions against plain-Python statements of the same rules."""

from datetime import date, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from refinery.functions import (
    blank_to_null,
    business_days,
    category_from_subcategory,
    date_series,
    day_of_week,
    fill_category,
    fit_length,
    is_blank,
    line_extended_price,
    over_length,
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_int,
    repair_partial_date,
)
from refinery.functions.pricing import _plain, is_above, is_negative


def _weekdays_brute_force(start: date, end: date) -> int:
    n, d = 0, start
    while d <= end:
        n += d.weekday() < 5
        d += timedelta(days=1)
    return n


def _one(spark, col, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(col(F.col("v"))).collect()]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.dates(date(1900, 1, 1), date(2100, 12, 31)), st.integers(-40, 400)), min_size=1, max_size=60
    )
)
def test_business_days_matches_a_day_by_day_count(spark, pairs):
    rows = [(a, a + timedelta(days=k)) for a, k in pairs]
    df = spark.createDataFrame(rows, "a date, b date")
    got = [r[0] for r in df.select(business_days(F.col("a"), F.col("b"))).collect()]
    assert got == [_weekdays_brute_force(a, b) for a, b in rows]


def test_business_days_examples(spark):
    rows = [
        (date(2023, 1, 2), date(2023, 1, 9), 6),  # Monday to the next Monday
        (date(2023, 1, 7), date(2023, 1, 11), 3),  # Saturday to Wednesday
        (date(2024, 2, 29), date(2024, 2, 29), 1),  # same weekday
        (date(2024, 3, 9), date(2024, 3, 10), 0),  # Saturday to Sunday
        (date(2024, 3, 15), date(2024, 3, 11), 0),  # reversed
        (date(1969, 12, 26), date(1970, 1, 5), 7),  # across the epoch
    ]
    df = spark.createDataFrame(rows, "a date, b date, want int")
    assert all(r[0] == r[1] for r in df.select(business_days(F.col("a"), F.col("b")), "want").collect())


def test_date_series_and_day_of_week(spark):
    df = spark.createDataFrame([(date(2024, 6, 1), date(2024, 6, 3)), (date(2024, 6, 3), date(2024, 6, 1))], "a date, b date")
    got = df.select(date_series(F.col("a"), F.col("b")).alias("s"), day_of_week(F.col("a")).alias("dow")).collect()
    assert got[0].s == [date(2024, 6, 1), date(2024, 6, 2), date(2024, 6, 3)] and got[0].dow == 6
    assert got[1].s == [] and got[1].dow == 1


def test_parse_int(spark):
    values = ["12", " 12 ", "+5", "-7", "\t3\t", "1.5", "", " ", "1e3", "2147483648", "-2147483648", "abc", None]
    assert _one(spark, parse_int, values) == [12, 12, 5, -7, 3, None, None, None, None, None, -2147483648, None, None]


def test_parse_decimal_rounds_half_away_from_zero(spark):
    values = ["100.00005", "-0.00005", "2.5", " 7 ", ".5", "1e2", "999999.99995", "NaN", "", "٣", None]
    got = _one(spark, lambda c: parse_decimal(c, 10, 4), values)
    want = ["100.0001", "-0.0001", "2.5", "7", "0.5", "100", None, None, None, None, None]
    assert got == [None if w is None else Decimal(w) for w in want]


def test_parse_boolean_tokens(spark):
    values = ["True", "false", " YES ", "no", "On", "off", "of", "1", "0", "t", "tr", "f", "fals", "y", "n", "o", "maybe", "", None]
    want = [True, False, True, False, True, False, False, True, False, True, True, False, False, True, False, None, None, None, None]
    assert _one(spark, parse_boolean, values) == want


def test_parse_date_requires_a_full_date(spark):
    values = ["2021-01-08", " 2021-01-08 ", "2021-01-08 00:00:00", "2021-1-8", "2021-06", "2021", "2023-02-30", "2021-06-01 junk", "2021-01-08 25:00:00", None]
    want = [date(2021, 1, 8)] * 4 + [None] * 6
    assert _one(spark, parse_date, values) == want


def test_repair_partial_date(spark):
    values = ["2023-04", " 2023-04 ", "2023-04-17", "2023-4", "2023-13", None]
    assert _one(spark, repair_partial_date, values) == [date(2023, 4, 1), date(2023, 4, 1), date(2023, 4, 17), None, None, None]


def test_text_rules(spark):
    values = [" Red ", "", "   ", "\tTab", None]
    assert _one(spark, blank_to_null, values) == ["Red", None, None, "\tTab", None]
    assert _one(spark, is_blank, values) == [False, True, True, False, True]
    assert _one(spark, lambda c: over_length(c, 5), ["12345", "12345   ", "123456", None]) == [False, False, True, False]
    assert _one(spark, lambda c: fit_length(c, 5), ["12345", "12345   "]) == ["12345", "12345"]


def test_category_rules_are_exact_and_ordered(spark):
    subs = ["Gloves", "Helmets", "Road Frames", "Wheels", "Caps", " Gloves", "road frames", "WHEELS", "Frames Shorts"]
    want = ["Clothing", "Accessories", "Components", "Components", "Others", "Others", "Others", "Others", "Components"]
    assert _one(spark, category_from_subcategory, subs) == want
    df = spark.createDataFrame([("Bikes", "Gloves"), (None, "Gloves")], "c string, s string")
    assert [r[0] for r in df.select(fill_category(F.col("c"), F.col("s"))).collect()] == ["Bikes", "Clothing"]


def test_line_extended_price_subtracts_the_discount_amount(spark):
    df = spark.createDataFrame(
        [(2, Decimal("100.0000"), Decimal("0.1000")), (-1, Decimal("20.0000"), Decimal("0")), (1000, Decimal("100000"), Decimal("0"))],
        "q int, p decimal(10,4), d decimal(5,4)",
    )
    got = [r[0] for r in df.select(line_extended_price(F.col("q"), F.col("p"), F.col("d"), strict=False)).collect()]
    assert got == [Decimal("199.8000"), Decimal("-20.0000"), None]


def test_plain_numbers_compare_as_decimals(spark):
    """Numbers of common size need no digits in text; all others still compare exactly."""
    texts = ["0", "-0", "12.5", "-12.5", "012.50", "999999999999.999999", "1e3", "1000000000000", ".5", "0.0000001", "-1e-9", " 7", "+3", "5."]
    rows = [(a, b, Decimal(a.strip()) > Decimal(b.strip())) for a in texts for b in texts]
    df = spark.createDataFrame([*rows, ("x", "1", False), (None, "1", False)], "a string, b string, want boolean")
    assert df.where(~is_above(F.col("a"), F.col("b")).eqNullSafe(F.col("want"))).isEmpty()
    assert {r.a for r in df.where(is_negative(F.col("a"))).collect()} == {"-12.5", "-1e-9"}
    assert {r.a for r in df.where(_plain(F.col("a")).isNotNull()).collect()} == set(texts[:6])
