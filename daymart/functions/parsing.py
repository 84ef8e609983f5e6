"""Column expressions that turn raw text into typed values.

Every function here is a built-in Spark expression, so it runs inside whole-stage codegen
on the executors. Bad text becomes NULL instead of failing the job, whatever the
session's ANSI setting, and no result depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and time text as the trip logs write it: yyyy-MM-dd HH:mm:ss with an optional
# fraction of a second, nothing before or after (surrounding spaces are trimmed first, other white space isn't).
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"

# Day text as the case file writes it: month/day/four-digit year, leading zeros optional.
MONTH_DAY_YEAR_TEXT = r"^\d{1,2}/\d{1,2}/\d{4}\z"

# Count text: optional sign, digits, optionally a '.' and more digits, with surrounding
# white space. The first group is the whole-number part that the parser keeps.
INTEGER_TEXT = r"^\s*([+-]?\d+)(\.\d*)?\s*$"

EPOCH = dt.datetime(1970, 1, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Parse trip time text into a zone-free timestamp; unusable text gives NULL.

    The text must have the exact shape of TIMESTAMP_TEXT and name a real date and time.
    The shape check matters: a plain cast would accept ``T`` separators and silently drop
    zone suffixes such as ``EST`` or ``-05:00``.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def timestamp_to_day(ts: Column | str) -> Column:
    """The calendar day of a timestamp, as written (no zone shift for timestamp_ntz)."""
    return _col(ts).cast("date")


def pickup_day(text: Column | str) -> Column:
    """Day of trip time text. Parses the timestamp first, so that ``25:00:00`` or
    ``2020-02-30`` give NULL rather than a day."""
    return timestamp_to_day(parse_timestamp(text))


def pickup_day_text(text: Column | str) -> Column:
    """The first ten characters of the trimmed text: for a usable pickup, exactly its day
    as ``yyyy-MM-dd``. A cheap grouping key that needs no parse."""
    return F.substring(F.trim(_col(text)), 1, 10)


def is_usable_pickup(text: Column | str) -> Column:
    """True when the text is a usable pickup time (see ``parse_timestamp``)."""
    return parse_timestamp(text).isNotNull()


def parse_month_day_year(text: Column | str, pattern: str = "M/d/yyyy") -> Column:
    """Parse month/day/four-digit-year text into a date; malformed or impossible dates,
    two-digit years and trailing text give NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(MONTH_DAY_YEAR_TEXT), F.try_to_date(t, pattern))


def parse_integer(text: Column | str) -> Column:
    """Parse count text into a 32-bit integer, cutting off any fraction toward zero.

    ``12.7`` gives 12 and `` 16 `` gives 16; thousands separators, exponents, words,
    empty text and values beyond 32 bits give NULL.
    """
    whole = F.regexp_extract(_col(text), INTEGER_TEXT, 1)
    return whole.try_cast("int")


def day_to_epoch_seconds(day: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00:00 UTC to midnight UTC of a day."""
    return F.unix_date(_col(day)).cast("bigint") * F.lit(86400)


def format_epoch_seconds(seconds: Column | str) -> Column:
    """Epoch seconds written as ``yyyy-MM-dd HH:mm:ss`` in UTC, independent of the
    session time zone (the arithmetic runs on zone-free timestamps)."""
    instant = F.timestamp_add("SECOND", _col(seconds), F.lit(EPOCH).cast("timestamp_ntz"))
    return F.date_format(instant, "yyyy-MM-dd HH:mm:ss")


def format_day(day: Column | str) -> Column:
    """A day written as ``yyyy-MM-dd`` text, for stores that keep days as text."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def date_literal(text: str) -> Column:
    """An ISO ``yyyy-MM-dd`` string as a date constant."""
    return F.lit(dt.date.fromisoformat(text))


def file_month(source_file: Column | str) -> Column:
    """The ``yyyy-MM`` just before ``.csv`` in a monthly file name, or '' if there is none."""
    return F.regexp_extract(_col(source_file), r"(\d{4}-\d{2})\.csv$", 1)


def pickup_problem(text: Column | str) -> Column:
    """Why a pickup is unusable: 'null', 'blank' (empty after trimming) or 'unparseable';
    NULL when the pickup is usable."""
    raw = _col(text)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(F.trim(raw) == "", F.lit("blank"))
        .when(parse_timestamp(raw).isNull(), F.lit("unparseable"))
    )


def parse_amount(text: Column | str) -> Column:
    """Dollars and cents: an optional sign, one to nine digits and at most two decimals. Other
    text gives NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[+-]?\d{1,9}(\.\d{1,2})?\z"), t.try_cast("decimal(11,2)"))


def parse_miles(text: Column | str) -> Column:
    """A distance above zero, written as digits with optional decimals. Other text gives NULL."""
    t = F.trim(_col(text))
    miles = F.when(t.rlike(r"^\d+(\.\d+)?\z"), t.try_cast("double"))
    return F.when(miles > 0, miles)


def parse_zone(text: Column | str) -> Column:
    """A zone number of digits alone that fits 32 bits. Other text gives NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^\d+\z"), t.try_cast("int"))
