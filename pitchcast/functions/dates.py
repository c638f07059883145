"""Calendar arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's built-in `date_trunc` and `timestamp_diff` convert through the session time zone, where daylight saving shifts
some wall-clock times. These functions use only dates and time fields, so results are independent of that setting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchcast.functions.columns import ColumnOrName, as_column

DateLike = str | dt.date | dt.datetime

_MICROSECONDS_PER_PART = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}
_MONTHS_PER_PART = {"month": 1, "quarter": 3, "year": 12}
DATE_PARTS = (*_MICROSECONDS_PER_PART, "week", *_MONTHS_PER_PART)

# 1970-01-01 was a Thursday, four days after a Sunday.
_EPOCH_DAYS_AFTER_SUNDAY = 4


def timestamp_literal(timestamp: DateLike) -> Column:
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def date_add_part(part: str, amount: int | Column, timestamp: ColumnOrName) -> Column:
    """Add `amount` units of the given date part to a timestamp."""
    return F.timestamp_add(
        _validate_date_part(part), F.lit(amount), _to_timestamp_ntz(timestamp)
    )


def date_diff_part(part: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the `part` boundaries crossed from `start` to `end`: 23:30 to 00:15 is one day. Weeks start on Sunday."""
    return _date_part_ordinal(
        _validate_date_part(part), _to_timestamp_ntz(end)
    ) - _date_part_ordinal(part, _to_timestamp_ntz(start))


def date_trunc_part(part: str, timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the given date part. Weeks start on Monday."""
    timestamp = _to_timestamp_ntz(timestamp)
    day = timestamp.cast("date")
    if _validate_date_part(part) not in _MICROSECONDS_PER_PART:
        return _to_timestamp_ntz(F.trunc(day, part))
    return F.timestamp_add(
        part, _parts_since_midnight(part, timestamp), _to_timestamp_ntz(day)
    )


def last_day_of(part: str, timestamp: ColumnOrName) -> Column:
    """Return the last date of the week, month, quarter or year containing the timestamp."""
    return F.date_sub(
        date_add_part(part, 1, date_trunc_part(part, timestamp)).cast("date"), 1
    )


def now_utc() -> Column:
    """Return the query start time in UTC as `timestamp_ntz`. The value is the same for every row."""
    return F.timestamp_add(
        "microsecond",
        F.unix_micros(F.current_timestamp()),
        timestamp_literal("1970-01-01"),
    )


def _date_part_ordinal(part: str, timestamp: Column) -> Column:
    """Return the index of the `part` period containing the timestamp, counted from a fixed origin."""
    day = timestamp.cast("date")
    if part in _MONTHS_PER_PART:
        return F.floor((F.year(day) * 12 + F.month(day) - 1) / _MONTHS_PER_PART[part])
    epoch_days = F.unix_date(day).cast("bigint")
    if part == "week":
        return F.floor((epoch_days + _EPOCH_DAYS_AFTER_SUNDAY) / 7)
    if part == "day":
        return epoch_days
    return epoch_days * (
        _MICROSECONDS_PER_PART["day"] // _MICROSECONDS_PER_PART[part]
    ) + _parts_since_midnight(part, timestamp)


def _parts_since_midnight(part: str, timestamp: Column) -> Column:
    seconds = (
        F.hour(timestamp) * 3600
        + F.minute(timestamp) * 60
        + F.extract(F.lit("second"), timestamp)
    )
    return F.floor(
        (seconds * _MICROSECONDS_PER_PART["second"]).cast("bigint")
        / _MICROSECONDS_PER_PART[part]
    )


def _to_timestamp_ntz(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("timestamp_ntz")


def _validate_date_part(part: str) -> str:
    if part not in DATE_PARTS:
        raise ValueError(
            f"Unknown date part {part!r}; choose from {', '.join(DATE_PARTS)}"
        )
    return part
