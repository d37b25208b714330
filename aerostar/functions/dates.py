"""Date keys and parts written as text, with leading zeros kept."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_key(col: Column | str) -> Column:
    """Day key 'DDMMYY' (two-digit year): 2009-05-03 gives '030509'.

    The key neither sorts by date nor separates centuries; never order or
    partition by it.
    """
    return F.date_format(_c(col), "ddMMyy")


def day_of_month(col: Column | str) -> Column:
    """'DD'."""
    return F.date_format(_c(col), "dd")


def month_name(col: Column | str) -> Column:
    """English month name, first letter capital, blank-padded to 9 characters."""
    return F.rpad(F.date_format(_c(col), "MMMM"), 9, " ")


def year_text(col: Column | str) -> Column:
    """'YYYY'."""
    return F.date_format(_c(col), "yyyy")


def month_key(col: Column | str) -> Column:
    """Month key 'YYYYMM'."""
    return F.date_format(_c(col), "yyyyMM")


def utc_day(instant: Column | str) -> Column:
    """The UTC day of an instant, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(instant)) / 86400).cast("int"))
