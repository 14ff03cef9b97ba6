"""Type inference for delimited text, as the CSV reader's ``inferSchema`` does it.

Each non-NULL value is classified into one bit; a column's bits are OR-ed over its
values (an aggregate Spark combines map-side) and resolved to the narrowest type that
fits them all:

* int, bigint, decimal(p,0) for integers beyond 64 bits, double for other decimals;
* boolean (``true``/``false`` in any case), date (``yyyy-MM-dd``),
  timestamp (``yyyy-MM-dd HH:mm:ss``), else string.

Integers mixed with doubles give double, a date mixed with timestamps gives timestamp,
any other mix or an all-NULL column gives string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.dates import parse_iso_date, parse_timestamp_24h

INT, BIGINT, DECIMAL, DOUBLE, BOOLEAN, DATE, TIMESTAMP, STRING = (1 << i for i in range(8))
INTEGRAL = INT | BIGINT | DECIMAL
NUMERIC = INTEGRAL | DOUBLE
MAX_DECIMAL_DIGITS = 38

_INTEGER = "^[+-]?[0-9]+\\z"
_DECIMAL = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def significant_digits(value: Column) -> Column:
    """Digits of an integer literal without sign and leading zeros (at least 1)."""
    digits = F.regexp_replace(value, "^[+-]?0*", "")
    return F.greatest(F.length(digits), F.lit(1))


def type_bit(value: Column) -> Column:
    """The bit of the narrowest type that a single non-NULL value fits; 0 for NULL.

    Cheap tests come first and the date and timestamp patterns run only on values of
    their exact length.
    """
    is_int = value.rlike(_INTEGER)
    wide = significant_digits(value) > F.lit(MAX_DECIMAL_DIGITS)
    n = F.length(value)
    return (
        F.when(value.isNull(), F.lit(0))
        .when(is_int, F.when(value.try_cast("int").isNotNull(), F.lit(INT))
              .when(value.try_cast("bigint").isNotNull(), F.lit(BIGINT))
              .when(~wide, F.lit(DECIMAL))
              .otherwise(F.lit(DOUBLE)))
        .when(value.rlike(_DECIMAL), F.lit(DOUBLE))
        .when((n <= 5) & F.lower(value).isin("true", "false"), F.lit(BOOLEAN))
        .when((n == 10) & parse_iso_date(value).isNotNull(), F.lit(DATE))
        .when((n == 19) & parse_timestamp_24h(value).isNotNull(), F.lit(TIMESTAMP))
        .otherwise(F.lit(STRING))
    )


def decimal_digits(value: Column, bit: Column | None = None) -> Column:
    """Digits counted toward a decimal(p,0) precision; 0 for values of other types.
    Pass the value's already computed ``bit`` to avoid classifying it twice."""
    b = type_bit(value) if bit is None else bit
    return F.when(b == F.lit(DECIMAL), significant_digits(value)).otherwise(F.lit(0))


def resolve_type(bits: Column, digits: Column) -> Column:
    """Type name for OR-ed bits and the widest decimal precision seen."""
    b = F.coalesce(bits, F.lit(0))

    def only(mask: int) -> Column:
        return b.bitwiseAND(F.lit(~mask & 0xFF)) == F.lit(0)

    return (
        F.when(b == F.lit(0), F.lit("string"))
        .when(only(INTEGRAL) & (b.bitwiseAND(F.lit(DECIMAL)) != 0),
              F.concat(F.lit("decimal("), digits.cast("string"), F.lit(",0)")))
        .when(only(INT | BIGINT) & (b.bitwiseAND(F.lit(BIGINT)) != 0), F.lit("bigint"))
        .when(b == F.lit(INT), F.lit("int"))
        .when(only(NUMERIC), F.lit("double"))
        .when(b == F.lit(BOOLEAN), F.lit("boolean"))
        .when(b == F.lit(DATE), F.lit("date"))
        .when(only(DATE | TIMESTAMP), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )
