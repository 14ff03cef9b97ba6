"""Byte-to-text decoding of raw feed lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(binary: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subsequence by U+FFFD.

    The cast reinterprets the bytes without copying; ``make_valid_utf8`` then repairs
    them, which is what a UTF-8 charset setting does to Latin-1 input.
    """
    return F.make_valid_utf8(binary.cast("string"))


def drop_trailing_cr(text: Column) -> Column:
    """Remove one carriage return at the very end (CRLF files)."""
    return F.regexp_replace(text, F.lit("\r\\z"), F.lit(""))


def line_text(binary: Column) -> Column:
    """The text of one raw line: decoded as UTF-8, trailing carriage return dropped."""
    return drop_trailing_cr(decode_utf8(binary))


def is_valid_utf8(binary: Column) -> Column:
    """True when the bytes are well-formed UTF-8."""
    return F.is_valid_utf8(binary.cast("string"))


def is_blank(text: Column) -> Column:
    """Blank lines carry no row: empty or only spaces, as the CSV reader skips them."""
    return F.trim(text) == F.lit("")


def is_blank_line(binary: Column) -> Column:
    """``is_blank`` of ``line_text(binary)``, decided on the raw bytes.

    Testing the bytes keeps the decode out of the filter, so Catalyst cannot copy the
    decoding expression into a pushed-down predicate and run it twice per line.
    """
    return binary.cast("string").rlike(r"^ *\r?\z")
