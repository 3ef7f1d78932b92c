"""Casts from extracted text that give null instead of failing a job.

Text is checked against the accepted shape first, then converted with
``try_cast``, so values of another shape never convert by accident (``8.0`` is
not an integer) and out-of-range values become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes: optional sign and digits; decimal or exponent numbers;
# calendar dates as yyyy-MM-dd.  Surrounding spaces are allowed for numbers.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_or_null(text: Column | str, type_name: str = "bigint") -> Column:
    """Integer from sign-and-digits text; anything else, or out of range, is null."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast(type_name))


def number_or_null(text: Column | str) -> Column:
    """Double from decimal or exponent text such as ``1.413E7``; else null."""
    text = _col(text)
    return F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast("double"))


def date_or_null(text: Column | str) -> Column:
    """Date from ``yyyy-MM-dd`` text naming a real day; else null."""
    text = _col(text)
    return F.when(text.rlike(DATE_TEXT), text.try_cast("date"))


def finite_or_null(value: Column | str) -> Column:
    """NaN and infinities become null; other values, nulls included, stay."""
    value = _col(value)
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
