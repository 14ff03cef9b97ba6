"""Load-date keys, file periods and timestamp parsing.

Keys are validated by shape before parsing, so ``2.0240115E7`` or ``2024-01-15`` never
reach the parser, and ``try_`` variants turn impossible dates (``20230229``, month 13)
into NULL instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = "DAY"
MONTH = "MONTH"

# request frequency codes and the grain each one selects
FREQUENCY_GRAIN = {"D": DAY, "M": MONTH}

DAY_PATTERN = "yyyyMMdd"
MONTH_PATTERN = "yyyyMM"
TIMESTAMP_24H = "yyyy-MM-dd HH:mm:ss"


def day_key(text: Column) -> Column:
    """Exactly eight digits forming a real calendar date ``yyyyMMdd``, else NULL."""
    s = text.cast("string")
    return F.when(s.rlike("^[0-9]{8}\\z"), F.try_to_date(s, DAY_PATTERN))


def month_key(text: Column) -> Column:
    """Exactly six digits ``yyyyMM`` with month 01-12, as the first day of that month; else NULL.

    An eight-digit day key is not truncated: it gives NULL.
    """
    s = text.cast("string")
    return F.when(s.rlike("^[0-9]{6}\\z"), F.try_to_date(s, MONTH_PATTERN))


def partition_key(text: Column, grain: str | Column) -> Column:
    """Partition key of a load date at the given grain (a literal or a column of grains)."""
    if isinstance(grain, str):
        return day_key(text) if grain == DAY else month_key(text)
    return F.when(grain == F.lit(DAY), day_key(text)).when(grain == F.lit(MONTH), month_key(text))


def valid_key(text: Column, frequency: Column) -> Column:
    """True when the load date is a valid key for the feed frequency (``D`` or ``M``)."""
    return partition_key(text, frequency_grain(frequency)).isNotNull()


def frequency_grain(frequency: Column) -> Column:
    """``DAY`` for exactly ``D``, ``MONTH`` for exactly ``M``, NULL for anything else."""
    out = F.lit(None).cast("string")
    expr = None
    for code, grain in FREQUENCY_GRAIN.items():
        expr = (F.when(frequency == F.lit(code), F.lit(grain)) if expr is None
                else expr.when(frequency == F.lit(code), F.lit(grain)))
    return expr.otherwise(out)


def format_key(key: Column, grain: Column) -> Column:
    """Partition id text: ``yyyyMMdd`` or ``yyyyMM`` by grain, ``__NULL__`` for a NULL key."""
    return (
        F.when(key.isNull(), F.lit("__NULL__"))
        .when(grain == F.lit(DAY), F.date_format(key, DAY_PATTERN))
        .otherwise(F.date_format(key, MONTH_PATTERN))
    )


def file_name(path: Column) -> Column:
    """Last segment of a path."""
    return F.substring_index(path, "/", -1)


def file_period(path: Column, feed_name: Column) -> Column:
    """The digit group after ``<feed name>_`` in a file's name, e.g. ``20240125``."""
    name = file_name(path)
    prefix = F.concat(feed_name, F.lit("_"))
    rest = F.substring(name, F.length(prefix) + 1, 1 << 30)
    digits = F.regexp_extract(rest, "^([0-9]+)", 1)
    return F.when(name.startswith(prefix) & (digits != F.lit("")), digits)


def period_end(period: Column) -> Column:
    """The last day of a ``yyyyMMdd`` (that day) or ``yyyyMM`` (month end) period."""
    return F.coalesce(day_key(period), F.last_day(month_key(period)))


def period_start(period: Column) -> Column:
    """The first day of a ``yyyyMMdd`` or ``yyyyMM`` period."""
    return F.coalesce(day_key(period), month_key(period))


_TS_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def parse_timestamp_24h(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` on a 24-hour clock, the whole field, no zone; else NULL."""
    return F.when(text.rlike(_TS_SHAPE), text.try_cast("timestamp_ntz"))


def parse_timestamp_12h(text: Column) -> Column:
    """The same text read with a 12-hour ``hh`` and no AM/PM marker.

    Hours 01-11 stay, 12 reads as 00, and 00 or 13-23 do not parse (NULL).
    """
    hour = F.substring(text, 12, 2).try_cast("int")
    shifted = F.concat(
        F.substring(text, 1, 11),
        F.lpad((hour % 12).cast("string"), 2, "0"),
        F.substring(text, 14, 6),
    )
    return F.when(text.rlike(_TS_SHAPE) & hour.between(1, 12), shifted.try_cast("timestamp_ntz"))


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``; compact keys give NULL, never years."""
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), text.try_cast("date"))


def run_date_stamp() -> Column:
    """Today's date in the session time zone as ``yyyyMMdd``, one value per query."""
    return F.date_format(F.current_date(), DAY_PATTERN)


def parse_load_date(df, source: str, fmt: str = DAY_PATTERN, target: str = "fecha_cargue"):
    """Build the load date from another column read with ``fmt``; NULL when it does not parse."""
    return df.withColumn(target, F.try_to_date(F.col(source).cast("string"), fmt))


def stamp_load_date(df, as_of=None, target: str = "fecha_cargue"):
    """Stamp every row with one run date as ``yyyyMMdd``: today in the session time zone,
    or ``as_of`` (a date or ``yyyy-MM-dd`` text) when given."""
    value = run_date_stamp() if as_of is None else F.date_format(F.lit(str(as_of)).cast("date"), DAY_PATTERN)
    return df.withColumn(target, value)


EPOCH = "1970-01-01 00:00:00"


def wall_clock_instant(ts_ntz: Column) -> Column:
    """A zone-less timestamp as the instant with the same reading in UTC.

    Watermarks need zoned timestamps; reading the wall clock as UTC (rather than in
    the session zone) keeps hour windows on whole wall-clock hours with no daylight
    saving gaps.
    """
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts_ntz))


def wall_clock(instant: Column) -> Column:
    """Inverse of ``wall_clock_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(EPOCH).cast("timestamp_ntz"))
