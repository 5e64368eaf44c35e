"""Money arithmetic on exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refinery.contracts import LINE_PRICE


def line_extended_price(qty: Column, unit_price: Column, discount: Column, strict: bool = True) -> Column:
    """order_qty * (unit_price - unit_price_discount) as DECIMAL(12,4).

    The discount is an amount per unit, not a rate.  The intermediate product is DECIMAL(22,4),
    so nothing is rounded; a result beyond DECIMAL(12,4) raises when ``strict`` and becomes NULL
    otherwise (the loads then report it as a NOT NULL violation).
    """
    exact = qty * (unit_price - discount)
    fitted = exact.try_cast(LINE_PRICE)
    if not strict:
        return fitted
    # Raise explicitly, so an overflow fails whatever the session's ANSI setting is.
    message = F.concat(F.lit("line price out of DECIMAL(12,4) range: "), exact.cast("string"))
    return F.coalesce(fitted, F.when(exact.isNotNull(), F.raise_error(message)))


def _digits(text: Column) -> Column:
    """A number's text as (sign, exponent, digits): the value is sign * 0.digits * 10**exponent, with
    no zero at either end of the digits.  NULL for text that is no number."""
    plain = F.btrim(text, F.lit(" \t\n\r\f\u000b"))
    part = lambda i: F.regexp_extract(plain, r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$", i)
    given = F.concat(part(2), part(3))
    significant = F.regexp_replace(given, "^0+", "")
    exponent = F.length(part(2)) - (F.length(given) - F.length(significant)) + F.coalesce(part(4).try_cast("decimal(38,0)"), F.lit(0))
    sign = F.when(significant == "", 0).when(part(1) == "-", -1).otherwise(1)
    found = F.struct(sign.alias("sign"), exponent.alias("exponent"), F.regexp_replace(significant, "0+$", "").alias("digits"))
    return F.when(given != "", found)


def _plain(text: Column) -> Column:
    """A number of common size as a decimal; NULL for any other text.  It compares much faster than digits do."""
    return F.when(text.rlike(r"^-?[0-9]{1,12}(?:\.[0-9]{1,6})?\z"), text.try_cast("decimal(18,6)"))


def is_negative(text: Column) -> Column:
    """Whether a number given as text is below zero, whatever its size and precision."""
    return F.coalesce(_plain(text) < 0, _digits(text)["sign"] < 0)


def is_above(text: Column, other: Column) -> Column:
    """Whether one number given as text is above another, whatever their size and precision."""
    a, b = _digits(text), _digits(other)
    size = lambda x: F.struct(x["exponent"], x["digits"])
    same_sign = F.when(a["sign"] > 0, size(a) > size(b)).when(a["sign"] < 0, size(a) < size(b)).otherwise(False)
    by_digits = F.when(a["sign"] != b["sign"], a["sign"] > b["sign"]).otherwise(same_sign)
    return F.coalesce(_plain(text) > _plain(other), by_digits)
