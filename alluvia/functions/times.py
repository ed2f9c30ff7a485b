"""Timestamp parsing, formatting and arithmetic.

All timestamps are UTC ``timestamp_ntz`` values, and nothing here depends on the session time zone.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp resolution: the smallest possible difference between two timestamps.
ONE_MICROSECOND = timedelta(microseconds=1)

_EPOCH = datetime(1970, 1, 1)
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
ISO_PATTERN = rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.[0-9]{{1,6}})?"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would shift it by the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_time(text: Column | str) -> Column:
    """Parse a timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``; null if invalid."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def parse_date(text: Column | str) -> Column:
    """Parse a date in the exact format ``yyyy-MM-dd``; null if invalid."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_iso(text: Column | str) -> Column:
    """Parse an ISO timestamp with up to six fractional digits and no time zone; null if invalid."""
    return _cast_if_matches(text, ISO_PATTERN, "timestamp_ntz")


def iso_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSS``.

    Avoids ``date_format``, which would shift timestamps that fall in a daylight saving time gap.
    """
    text = time.cast("string")
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.concat(
        text.substr(1, 10), F.lit("T"), text.substr(12, 8), F.lit("."), fraction
    )


def format_iso_timestamp(value: datetime) -> str:
    """Format a Python datetime the same way as :func:`iso_text`."""
    return value.isoformat(timespec="microseconds")


def date_partition_columns(time: Column) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition columns."""
    formats = {"year": "yyyy", "month": "MM", "day": "dd"}
    return {
        name: F.date_format(time.cast("date"), fmt) for name, fmt in formats.items()
    }


def format_month(date_col: Column | str) -> Column:
    return F.date_format(date_col, "yyyy-MM")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Explode each row into one row per date from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def midnight_after(day: date) -> datetime:
    return datetime(day.year, day.month, day.day) + timedelta(days=1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def epoch_micros(time: Column) -> Column:
    return (seconds_between(timestamp_literal(_EPOCH), time) * 1_000_000).cast("long")


def ceil_time(time: Column, interval: timedelta) -> Column:
    """Round ``time`` up to the nearest multiple of ``interval``."""
    return time + F.lit(ONE_MICROSECOND) * F.pmod(
        -epoch_micros(time), F.lit(interval // ONE_MICROSECOND)
    )


def to_utc(instant: Column) -> Column:
    """Convert a zoned timestamp, such as a file modification time, to a UTC ``timestamp_ntz``."""
    return timestamp_literal(_EPOCH) + F.lit(ONE_MICROSECOND) * F.unix_micros(instant)


def in_time_range(time: Column, after: datetime | None, until: datetime) -> Column:
    """Return whether ``time`` is in ``(after, until]``, with no lower bound if ``after`` is None.

    Consecutive half-open ranges cover every timestamp exactly once.
    """
    within_upper_bound = time <= timestamp_literal(until)
    return (
        within_upper_bound
        if after is None
        else (time > timestamp_literal(after)) & within_upper_bound
    )
