"""Date keys and sheet-date parsing as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date spellings accepted from the sheet: an ISO date with a four-digit year
# and two-digit month and day, or a US month/day/year date with one- or
# two-digit month and day. The pattern guards reject surrounding spaces,
# signs and other spellings that a lenient parser would accept.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sheet_date(text: str | Column) -> Column:
    """Calendar date of a sheet cell, or null when it is not a real date."""
    t = _col(text)
    iso = F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    us = F.when(t.rlike(US_DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))
    return F.coalesce(iso, us)


def year_key(date: str | Column) -> Column:
    """Four-digit year as text, such as '2023'."""
    return F.date_format(_col(date), "yyyy")


def month_key(date: str | Column) -> Column:
    """Year and two-digit month as text, such as '2023-04'."""
    return F.date_format(_col(date), "yyyy-MM")


def month_start(key: str | Column) -> Column:
    """First day of the month named by a 'yyyy-MM' key."""
    return F.to_date(_col(key), "yyyy-MM")


def month_name(key: str | Column) -> Column:
    """English three-letter month abbreviation of a 'yyyy-MM' key."""
    return F.date_format(month_start(key), "MMM")


def months_between_keys(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from one 'yyyy-MM' key to another."""
    a, b = _col(later), _col(earlier)
    return ((F.substring(a, 1, 4).cast("int") - F.substring(b, 1, 4).cast("int")) * 12
            + F.substring(a, 6, 2).cast("int") - F.substring(b, 6, 2).cast("int"))


def week_start(date: str | Column) -> Column:
    """Monday of the Monday-to-Sunday week holding the date."""
    return F.date_trunc("week", _col(date)).cast("date")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))
