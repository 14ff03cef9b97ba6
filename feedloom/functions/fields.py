"""Splitting delimited text into fields with the loader's quoting and null rules.

Rules, shared by every job that reads feed rows:

* fields are separated by the delimiter (a pipe by default);
* a field that starts with the quote character runs to the next quote, the quotes are
  dropped and the field may hold delimiters;
* an unquoted empty field and the null token (``null``, case-sensitive, quoted or not)
  are NULL; a quoted empty field is the empty string; anything else (``NULL``, spaces)
  stays text.

The split is one ``regexp_extract_all`` plus a ``transform`` over the array, so it runs
inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

PIPE = "|"
QUOTE = '"'
NULL_TOKEN = "null"


def _field_pattern(sep: str, quote: str) -> str:
    s, q = re.escape(sep), re.escape(quote)
    # one separator, then either a quoted run (plus anything up to the next separator)
    # or a plain run of non-separator characters
    return f"{s}({q}[^{q}]*{q}[^{s}]*|[^{s}]*)"


def raw_fields(text: Column, sep: str = PIPE, quote: str = QUOTE) -> Column:
    """Array of the raw (still quoted) fields of a line."""
    return F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(_field_pattern(sep, quote)), 1)


def _unquote(raw: Column, quote: str) -> tuple[Column, Column]:
    q = re.escape(quote)
    quoted = raw.rlike(f"^{q}[^{q}]*{q}")
    pattern = f"(?s)^{q}([^{q}]*){q}(.*)\\z"
    inner = F.concat(F.regexp_extract(raw, pattern, 1), F.regexp_extract(raw, pattern, 2))
    return quoted, inner


def field_value(raw: Column, quote: str = QUOTE, null_value: str = NULL_TOKEN) -> Column:
    """Apply quoting and null rules to one raw field."""
    quoted, inner = _unquote(raw, quote)
    return (
        F.when(quoted & (inner == F.lit(null_value)), F.lit(None).cast("string"))
        .when(quoted, inner)
        .when((raw == F.lit("")) | (raw == F.lit(null_value)), F.lit(None).cast("string"))
        .otherwise(raw)
    )


def split_fields(text: Column, sep: str = PIPE, quote: str = QUOTE, null_value: str = NULL_TOKEN) -> Column:
    """Array of field values (NULL where the null rules say so)."""
    return F.transform(raw_fields(text, sep, quote), lambda r: field_value(r, quote, null_value))


def header_names(text: Column, sep: str = PIPE, quote: str = QUOTE) -> Column:
    """Array of header names: quotes are removed, but no null rule applies to names."""

    def name(r: Column) -> Column:
        quoted, inner = _unquote(r, quote)
        return F.when(quoted, inner).otherwise(r)

    return F.transform(raw_fields(text, sep, quote), name)


def field_by_name(fields: Column, names: Column, name: str) -> Column:
    """The field under the first header column called ``name`` (case-sensitive).

    NULL when the header lacks the name or the row is too short for it.
    """
    return F.get(fields, F.array_position(names, F.lit(name)).cast("int") - 1)


def unique_names(names: Column) -> Column:
    """Header names with a number added to those that repeat an earlier one, so that every
    field of a file can be told by its name."""

    def add(seen: Column, name: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(2), F.size(names) + 1), lambda k: F.concat(name, F.lit("_"), k.cast("string")))
        free = F.filter(numbered, lambda c: ~F.array_contains(seen, c) & ~F.array_contains(names, c))
        return F.array_append(seen, F.when(F.array_contains(seen, name), F.get(free, F.lit(0))).otherwise(name))

    return F.when(F.size(F.array_distinct(names)) == F.size(names), names).otherwise(
        F.aggregate(names, F.array().cast("array<string>"), add))


def column_names(header_names: list[tuple[str, int]], reserved: set[str], first: tuple[str, ...] = (),
                 known: dict[str, str] | None = None) -> list[tuple[str, str]]:
    """A table column for every header name, given with positions: (column, header name).

    Blank names become ``_c<position>``. Names that repeat an earlier or a ``reserved`` one, if only
    but for letter case, get a number, so no input column is lost. Names in ``first`` are served
    before all others and so keep their own name. ``known`` holds columns that header names
    have already, as in a table loaded before; these stay.
    """
    known = known or {}
    taken, out = {r.lower() for r in (*reserved, *known.values())}, []
    for name, position in sorted(header_names, key=lambda n: (n[0] not in first, n[1], n[0])):
        column = known.get(name)
        if column is None:
            column = base = name if name.strip() else f"_c{position}"
            number = 2
            while column.lower() in taken:
                column, number = f"{base}_{number}", number + 1
            taken.add(column.lower())
        out.append((position, name, column))
    return [(column, name) for _, name, column in sorted(out)]


def has_name(names: Column, name: str) -> Column:
    return F.array_contains(names, F.lit(name))
