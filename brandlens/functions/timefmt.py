"""Time formats of the sentiment store, as column expressions.

All of them assume the session time zone is UTC (see ``session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored time text: date, space, time, optional 1-6 fraction digits,
# optional UTC offset suffix.
STORED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?(\+00:00)?$"


def _micros_of_second(ts: Column) -> Column:
    return F.pmod(F.unix_micros(ts), F.lit(1_000_000))


def _fraction_suffix(ts: Column) -> Column:
    """'.ffffff' with six digits, or '' on a whole second."""
    micros = _micros_of_second(ts)
    return F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))


def row_key(ts: Column) -> Column:
    """Store row key: 'row-' and the ISO time, six fraction digits unless zero."""
    return F.concat(F.lit("row-"), F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), _fraction_suffix(ts))


def format_stored_time(ts: Column) -> Column:
    """Time text as the store keeps it: 'yyyy-MM-dd HH:mm:ss[.ffffff]'."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), _fraction_suffix(ts))


def parse_stored_time(text: Column) -> Column:
    """Parse stored time text; null unless it has exactly the stored form."""
    cleaned = F.regexp_replace(text, r"\+00:00$", "")
    parsed = F.try_to_timestamp(cleaned, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))
    return F.when(text.rlike(STORED_TIME_PATTERN), parsed)


def hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding ``ts``."""
    return F.date_trunc("hour", ts)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.to_date(ts)


def week_start(ts: Column) -> Column:
    """The Monday of the ISO week holding ``ts``."""
    return F.to_date(F.date_trunc("week", ts))


def month_start(ts: Column) -> Column:
    """The first day of the calendar month holding ``ts``."""
    return F.trunc(F.to_date(ts), "MM")
