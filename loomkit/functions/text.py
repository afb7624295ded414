"""Expressions over lines of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that survive token cleaning: ASCII letters, digits and the underscore.
NON_WORD = r"[^A-Za-z0-9_]"
NON_WORD_OR_SPACE = r"[^A-Za-z0-9_ ]"
# Separators of the whitespace tokenizer: space, tab, line feed, carriage return, form feed.
WHITESPACE = "[ \t\n\r\f]"


def utf16_length(line: Column) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(line, "UTF-16BE")) / 2).cast("long")


def strip_line_end(line: Column) -> Column:
    """Drop one trailing carriage return, which belongs to a CRLF line end."""
    return F.regexp_replace(line, r"\r\z", "")


def clean_piece(piece: Column) -> Column:
    """Delete every character that is not an ASCII letter, digit or underscore."""
    return F.regexp_replace(piece, NON_WORD, "")


def line_tokens(line: Column) -> Column:
    """Lower-case word tokens of a line, split at the space character only.

    Pieces are cleaned of non-word characters and lower-cased; pieces that become empty are
    dropped. A blank line gives an empty array. Cleaning the whole line while keeping its spaces
    and then splitting gives the same pieces as splitting first, with no per-piece lambda.
    """
    cleaned = F.lower(F.regexp_replace(line, NON_WORD_OR_SPACE, ""))
    return F.array_remove(F.split(cleaned, " "), "")


def whitespace_pieces(line: Column) -> Column:
    """Pieces of a line split at any of space, tab, LF, CR and FF (empty pieces kept)."""
    return F.split(line, WHITESPACE)


def repeated_tokens(tokens: Column) -> Column:
    """Distinct tokens that occur at least twice, found by sorting (no quadratic scan).

    Each sorted token is zipped with its successor, so the lambdas see only their own element;
    a lambda that indexed into the sorted array would sort it again for every element.
    """
    ordered = F.array_sort(tokens)
    n = F.greatest(F.size(ordered) - 1, F.lit(0))
    neighbours = F.arrays_zip(F.slice(ordered, 1, n).alias("a"), F.slice(ordered, 2, n).alias("b"))
    same = F.filter(neighbours, lambda e: e["a"] == e["b"])
    return F.array_distinct(F.transform(same, lambda e: e["a"]))
