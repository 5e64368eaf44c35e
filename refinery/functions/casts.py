"""Strict text-to-type conversions.

Each ``parse_*`` function returns the typed value, or NULL when the text is not a valid literal
of the type.  A NULL input stays NULL.  The loads treat "input not NULL but result NULL" as a
cast violation, so no bad value ever silently becomes NULL.  Surrounding whitespace is ignored
by every cast.

Spark's integer cast is already strict (it rejects ``'1.5'``, ``'1e3'`` and out-of-range text).
Its decimal cast also reads non-ASCII digits, so decimal text must be ASCII; and its date cast
accepts ``'2021'`` and ``'2021-06'``, so date text must first match the full date shape.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHITESPACE = " \t\n\r\f\u000b"

# Year-month-day, optionally followed by a time of day; the time is validated, then dropped.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$"

# Accepted boolean spellings: true, yes, on, 1 and false, no, off, 0, in any case, plus every
# unambiguous prefix ("o" alone could be on or off, so it is rejected).
TRUE_TOKENS = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
FALSE_TOKENS = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(_WHITESPACE))


def parse_int(c: Column) -> Column:
    """32-bit integer; rejects fractions, exponents, empty text and out-of-range values."""
    return c.try_cast(T.IntegerType())


def parse_decimal(c: Column, precision: int, scale: int) -> Column:
    """DECIMAL(precision, scale), rounding half away from zero; NULL when it does not fit.
    Text with any non-ASCII character (where byte and character counts differ) is rejected."""
    return F.when(F.octet_length(c) == F.length(c), c.try_cast(T.DecimalType(precision, scale)))


def parse_boolean(c: Column) -> Column:
    """Boolean from the accepted spellings, any case, surrounding whitespace ignored."""
    s = F.lower(_strip(c))
    return F.when(s.isin(*TRUE_TOKENS), F.lit(True)).when(s.isin(*FALSE_TOKENS), F.lit(False))


def parse_date(c: Column) -> Column:
    """Calendar date from ``YYYY-MM-DD`` with an optional time part; impossible days fail."""
    s = _strip(c)
    return F.when(s.rlike(_DATE_SHAPE), F.to_date(s.try_cast(T.TimestampNTZType())))


@dataclass(frozen=True)
class Conversion:
    """How one raw text column becomes one typed column.

    ``blank_is_null`` trims the text and turns an empty result into NULL before parsing, which
    is how optional columns are loaded.  ``parse`` is None for text that is kept as text.
    """

    type_name: str
    parse: Callable[[Column], Column] | None = None
    blank_is_null: bool = False

    def source(self, raw: Column) -> Column:
        if self.blank_is_null:
            return F.nullif(F.trim(raw), F.lit(""))
        return raw

    def value(self, raw: Column) -> Column:
        src = self.source(raw)
        return self.parse(src) if self.parse is not None else src

    def strict_value(self, raw: Column, message: Column) -> Column:
        """The converted value; raises ``message`` when a present value does not convert.
        Each value is parsed once."""
        if self.parse is None:
            return self.source(raw)
        src = self.source(raw)
        return F.coalesce(self.parse(src), F.when(src.isNotNull(), F.raise_error(message)))

    def failed(self, raw: Column) -> Column:
        """True when a present value does not convert (a cast violation)."""
        if self.parse is None:
            return F.lit(False)
        src = self.source(raw)
        return src.isNotNull() & self.parse(src).isNull()


def as_int(blank_is_null: bool = False) -> Conversion:
    return Conversion("int", parse_int, blank_is_null)


def as_decimal(precision: int, scale: int, blank_is_null: bool = False) -> Conversion:
    return Conversion(f"decimal({precision},{scale})", lambda c: parse_decimal(c, precision, scale), blank_is_null)


def as_boolean() -> Conversion:
    return Conversion("boolean", parse_boolean)


def as_date() -> Conversion:
    return Conversion("date", parse_date)


def as_text(blank_is_null: bool = False) -> Conversion:
    return Conversion("text", None, blank_is_null)
