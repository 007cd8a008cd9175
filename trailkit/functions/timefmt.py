"""Time expressions that do not depend on the session time zone.

Trip starts are Unix seconds; point and label times are wall-clock
``timestamp_ntz`` values. Converting with ``timestampadd`` / ``timestampdiff``
on a ``timestamp_ntz`` epoch keeps results identical whatever
``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_PERIOD_S = 15
"""Seconds between two consecutive GPS fixes of a track."""

EXCEL_DAY_ZERO_OFFSET = 25569
"""Days from 1899-12-30 (the day count origin of point files) to 1970-01-01."""

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ntz() -> Column:
    return F.expr(_EPOCH)


def seconds_to_ntz(seconds: Column, tz: str = "UTC") -> Column:
    """Unix seconds to the wall-clock time of ``tz`` as ``timestamp_ntz``."""
    utc = F.timestamp_add("SECOND", seconds, epoch_ntz())
    if tz.upper() in ("UTC", "Z", "+00:00", "ETC/UTC"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def ntz_to_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00 to a ``timestamp_ntz`` value (wall clock)."""
    return F.timestamp_diff("SECOND", epoch_ntz(), ts)


def utc_hour(seconds: Column) -> Column:
    """Hour of day (0-23) of Unix seconds, read in UTC."""
    return F.pmod(F.floor(seconds / 3600), F.lit(24)).cast("int")


def day_number(seconds: Column) -> Column:
    """Whole days from 1899-12-30 00:00 to a time given in Unix seconds, rounded down."""
    return (F.floor(seconds / 86400) + F.lit(EXCEL_DAY_ZERO_OFFSET)).cast("int")


def parse_wallclock(
    date_text: Column,
    time_text: Column,
    date_re: str,
    time_re: str,
    date_sep: str = "-",
    time_sep: str = ":",
) -> Column:
    """Strictly parse a date and a time of day into ``timestamp_ntz``; null when invalid.

    ``date_re`` must match year, month and day separated by ``date_sep``,
    ``time_re`` hour, minute and second separated by ``time_sep``. Impossible
    dates (month 13, 30 February) and seconds above 59 give null rather than
    rolling over. Each text meets one regular expression; once it matched,
    a plain split on the separator yields the numbers.
    """
    d = F.split(date_text, date_sep, 3)
    t = F.split(time_text, time_sep, 3)
    y, mo, dd = (F.get(d, i).try_cast("int") for i in range(3))
    h, mi, sec = (F.get(t, i).try_cast("int") for i in range(3))
    ok = date_text.rlike(date_re) & time_text.rlike(time_re) & (sec < 60)
    ts = F.try_make_timestamp_ntz(y, mo, dd, h, mi, sec)
    return F.when(ok, ts)
