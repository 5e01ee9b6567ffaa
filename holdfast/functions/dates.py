"""Report month and Unix epoch helpers, all independent of the session time zone."""

from __future__ import annotations

import calendar
import re
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.values import column

# File exports of the data mart encode each date column as an offset from 1970-01-01 in this unit.
EPOCH_UNITS = {
    "dt": "days",
    "date_inactive": "days",
    "date_lad": "days",
    "price_change_date": "seconds",
    "act_date": "seconds",
    "date_abonka": "seconds",
    "date_contract": "seconds",
}
# Range of a 64-bit nanosecond timestamp, about +/-292 years. Larger offsets are invalid.
EPOCH_LIMITS = {"days": 106_751, "seconds": 9_223_372_036}
DATE_TYPES = ("date", "timestamp", "timestamp_ntz")

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_EPOCH_STRING_PATTERN = r"\A *([+-]?[0-9]+)(?:\.[0-9]+)? *\z"


def parse_month(month: str | date) -> date:
    """Parse a report month given as ``YYYY-MM`` or as the first day of the month."""
    match = re.fullmatch(r"([0-9]{4})-([0-9]{2})(?:-([0-9]{2}))?", str(month))
    if not match:
        raise ValueError(f"A month is written YYYY-MM or YYYY-MM-DD, not {month!r}")
    if match[3] not in (None, "01"):
        raise ValueError(f"A report date must be the first day of a month, not {month}")
    return date(int(match[1]), int(match[2]), 1)


def month_end(month: date) -> date:
    """Return the last day of the month."""
    return month.replace(day=calendar.monthrange(month.year, month.month)[1])


def add_one_month(day: date) -> date:
    """Return the same day of the next month, clamped to that month's last day."""
    next_month_end = month_end(month_end(day.replace(day=1)) + timedelta(days=1))
    return next_month_end.replace(day=min(day.day, next_month_end.day))


def latest_first_sort_key(time_col: str | Column) -> Column:
    """Return an ascending sort key that orders dates and timestamps latest first."""
    return F.expr(_EPOCH) - column(time_col).cast("timestamp_ntz")


def utc_date(time_col: Column, data_type: str) -> Column:
    """Return the UTC date of a ``date``, ``timestamp`` or ``timestamp_ntz`` column."""
    if data_type == "timestamp":
        return F.date_from_unix_date(
            F.floor(F.unix_seconds(time_col) / 86_400).cast("int")
        )
    return time_col.cast("date")


def from_epoch(offset: Column, unit: str) -> Column:
    """Convert epoch days to a date or epoch seconds to a UTC timestamp; null if out of range."""
    if unit not in EPOCH_LIMITS:
        raise ValueError(f"An epoch unit is 'days' or 'seconds', not {unit!r}")
    valid_offset = F.when(
        offset.between(-EPOCH_LIMITS[unit], EPOCH_LIMITS[unit]), offset
    )
    if unit == "days":
        return F.date_from_unix_date(valid_offset.cast("int"))
    return F.expr(_EPOCH) + valid_offset * F.expr("INTERVAL '1' SECOND")


def decode_epoch_dates(
    df: DataFrame, units: Mapping[str, str] = EPOCH_UNITS
) -> DataFrame:
    """Decode any columns in ``units`` that still hold epoch offsets; invalid values become null."""
    decoded_columns = {}
    for name, data_type in df.dtypes:
        if name in units and data_type not in DATE_TYPES:
            offset = column(name)
            if data_type == "string":
                offset = F.regexp_extract(offset, _EPOCH_STRING_PATTERN, 1)
                offset = F.when(offset != "", offset)
            decoded_columns[name] = from_epoch(offset.try_cast("bigint"), units[name])
    return df.withColumns(decoded_columns)
