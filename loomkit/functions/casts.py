"""Lenient casts from text: bad input becomes NULL instead of failing, whatever the ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, and white space around it.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (not only spaces, unlike ``trim``)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_number_text(text: Column) -> Column:
    return text.rlike(NUMBER_TEXT)


def lenient_double(text: Column) -> Column:
    """The number in ``text`` as double; NULL for NULL, empty or non-numeric text (also 'NaN')."""
    return F.when(is_number_text(text), strip_ws(text).try_cast("double"))


def lenient_float(text: Column) -> Column:
    """Like ``lenient_double`` but parsed straight to float, so rounding happens once."""
    return F.when(is_number_text(text), strip_ws(text).try_cast("float"))


def lenient_int(text: Column, to: str = "int") -> Column:
    """The number in ``text`` truncated toward zero ('45.9' gives 45); NULL when out of range.

    The digits before the point are read as they are, so 64-bit values stay exact; only numbers with
    an exponent, or without such digits, go through double.
    """
    digits = F.regexp_replace(strip_ws(text), r"\.\d*$", "").try_cast(to)
    return F.when(is_number_text(text), F.coalesce(digits, lenient_double(text).try_cast(to)))
