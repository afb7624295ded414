"""Expressions that read sale messages of the form '<Material> <Item> was sold for <price>gp'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored sale pattern: material, item (from the last capitalized word on), price digits.
SALE_PATTERN = r"^([A-Z].+) ([A-Z].+) was sold for (\d+)"
# Unanchored listing pattern: full item name from the first capital that matches, and price.
LISTING_PATTERN = r"([A-Z].+) was sold for (\d+)"


def price(digits: Column) -> Column:
    """Price digits as int; NULL for no digits or a value above the 32-bit range."""
    return F.when(digits != F.lit(""), digits.try_cast("int"))


def sale_fields(value: Column) -> tuple[Column, Column, Column]:
    """(material, item, price); a line that does not match gives '', '' and NULL."""
    return (
        F.regexp_extract(value, SALE_PATTERN, 1),
        F.regexp_extract(value, SALE_PATTERN, 2),
        price(F.regexp_extract(value, SALE_PATTERN, 3)),
    )


def listing_fields(value: Column) -> tuple[Column, Column]:
    """(item, price) by the unanchored pattern; no match gives '' and NULL."""
    return (
        F.regexp_extract(value, LISTING_PATTERN, 1),
        price(F.regexp_extract(value, LISTING_PATTERN, 2)),
    )


def is_sale(value: Column) -> Column:
    return F.coalesce(value.rlike(SALE_PATTERN), F.lit(False))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
