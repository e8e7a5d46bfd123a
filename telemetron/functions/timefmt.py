"""Time expressions.

Every stamp in the data model is a long of epoch milliseconds (or a digit
string).  Calendar fields are always derived in UTC, independently of the
session time zone, by going through ``TIMESTAMP_NTZ`` anchored at the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Seasons by month of the year (1-12).
SEASON_MONTHS = {
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
    "winter": (12, 1, 2),
}


def utc_ntz(ms: Column) -> Column:
    """Epoch milliseconds as a zone-less timestamp holding the UTC wall time."""
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond stamp."""
    return utc_ntz(ms).cast("date")


def utc_month(ms: Column) -> Column:
    return F.month(utc_ntz(ms))


def utc_hour_label(ms: Column) -> Column:
    """``yyyy-MM-dd-HH`` of the UTC hour, the archive's hour directory name."""
    return F.date_format(utc_ntz(ms), "yyyy-MM-dd-HH")


def epoch_minute(ms: Column) -> Column:
    """Epoch minute (milliseconds divided by 60000, rounded down)."""
    return F.floor(ms / F.lit(MS_PER_MINUTE)).cast("bigint")


def instant_from_ms(ms: Column) -> Column:
    """A ``TIMESTAMP`` instant for epoch milliseconds."""
    return F.timestamp_millis(ms)


def ms_from_instant(ts: Column) -> Column:
    """Epoch milliseconds of a ``TIMESTAMP``, rounded down."""
    return F.unix_millis(ts)


def floor_ms(ms: Column, unit_ms: int) -> Column:
    return (F.floor(ms / F.lit(unit_ms)) * F.lit(unit_ms)).cast("bigint")


def season_of_month(month: Column) -> Column:
    """Meteorological season of a month number; null for null."""
    expr = None
    for season, months in SEASON_MONTHS.items():
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(season)) if expr is None else expr.when(cond, F.lit(season))
    return expr


def reading_event_ms(input_time: Column) -> Column:
    """Event time of a stored reading from its ``input_time`` digit string.

    ``input_time`` is the gateway's seconds with the dot removed.  Thirteen
    digits are milliseconds; fewer digits mean trailing zeros of the decimals
    were dropped, so the string is padded on the right to 13 digits.  Texts
    that are not all digits, or longer than 13 digits, have no event time.
    """
    digits = input_time.rlike(r"^[0-9]{1,13}\z")
    return F.when(F.coalesce(digits, F.lit(False)), F.rpad(input_time, 13, "0").cast("bigint"))
