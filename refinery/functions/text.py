"""Text cleanup with the semantics of SQL TRIM, NULLIF and VARCHAR(n)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to_null(c: Column) -> Column:
    """TRIM, then NULLIF(.., ''): strip spaces and turn an empty result into NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def is_blank(c: Column) -> Column:
    """True when the value is NULL, empty or only spaces."""
    return F.coalesce(F.trim(c) == F.lit(""), F.lit(True))


def over_length(c: Column, n: int) -> Column:
    """True when the text does not fit VARCHAR(n): longer than n characters once trailing spaces
    are ignored.  Trailing spaces beyond the limit are cut on store, not rejected."""
    return F.coalesce(F.length(F.rtrim(c)) > F.lit(n), F.lit(False))


def fit_length(c: Column, n: int) -> Column:
    """Store text into VARCHAR(n): values over the limit keep their first n characters.

    Only values whose excess is trailing spaces pass the length check, so the cut never loses
    content on a table that passed its checks."""
    return F.when(F.length(c) > F.lit(n), F.substring(c, 1, n)).otherwise(c)
