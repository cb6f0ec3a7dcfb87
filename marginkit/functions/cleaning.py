"""Column expressions that clean raw order text.

Every function maps Column -> Column and stays inside Spark's code-generated
expression engine: regular expressions gate the casts, so a malformed value
becomes null instead of failing the task, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Price text: a decimal number with surrounding white space, then any run of
# trailing '%' (dropping the '%'s first and trimming second accepts exactly this).
PRICE_TEXT = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*%*\z"
# A day/month/year date: optional leading white space, 1-2 digit day and month,
# 4-digit year and nothing after it.
DAY_MONTH_YEAR = r"^\s*[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DAY_MONTH_YEAR_FORMAT = "d/M/yyyy"

# Exact money: line profits rounded to cents fit 16 integer digits.
MONEY = DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_price(text: Column | str) -> Column:
    """Parse price text at face value ('20%' is 20.0); anything unparseable is null.

    One anchored regular expression both validates and extracts the number.
    """
    number = F.regexp_extract(_col(text), PRICE_TEXT, 1)
    return F.when(number != "", number.cast("double"))


def strict_price(text: Column | str) -> Column:
    """Like clean_price, but fails the query on a non-null price it cannot parse."""
    raw = _col(text)
    cleaned = clean_price(raw)
    return F.when(
        raw.isNotNull() & cleaned.isNull(),
        F.raise_error(F.concat(F.lit("unparseable price: "), raw)),
    ).otherwise(cleaned)


def parse_day_month_year(text: Column | str) -> Column:
    """Parse 'd/M/yyyy' text (leading white space allowed) to a date; else null."""
    raw = _col(text)
    return F.when(
        raw.rlike(DAY_MONTH_YEAR),
        F.try_to_date(F.regexp_replace(raw, r"^\s+", ""), DAY_MONTH_YEAR_FORMAT),
    ).cast("date")


def nan_to_null(value: Column | str) -> Column:
    """Missing measurements are null, never NaN, so they cannot poison sums."""
    return F.nanvl(_col(value), F.lit(None).cast("double"))


def round_cents(value: Column | str) -> Column:
    """Round to cents, half away from zero on the value's shortest decimal text."""
    return F.round(_col(value), 2)


def money(value: Column | str) -> Column:
    """A cent-rounded double as an exact decimal, for sums that do not drift."""
    return _col(value).cast(MONEY)


def exact_sum(value: Column | str) -> Column:
    """Exact decimal sum of cent amounts; null when every value is null."""
    return F.sum(money(value))


def as_double(value: Column | str) -> Column:
    return _col(value).cast("double")


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def month_start(day: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(day), "month")
