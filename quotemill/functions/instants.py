"""UTC timestamp arithmetic. Calculations use epoch offsets, so they are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from quotemill.functions import ColumnLike, as_column
from quotemill.functions.numbers import decimal_text_or_null
from quotemill.settings import DEFAULT_RANGE

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"
)
_MINUTES_WITHOUT_SECONDS = r"(T\d{2}:\d{2})(?!:)"

# Inclusive bounds, in epoch milliseconds, of years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def to_microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. A naive datetime is interpreted as UTC, never as local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime | None) -> Column:
    """Return a timestamp literal, or null for ``None``."""
    return lit(dt and as_utc(dt).isoformat()).cast("timestamp")


def add_duration(time: ColumnLike, duration: timedelta) -> Column:
    """Add a fixed duration to ``time``. Unlike adding a day interval, this is unaffected by daylight saving."""
    return timestamp_micros(unix_micros(time) + to_microseconds(duration))


def floor_time(time: ColumnLike, interval: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``interval``, aligned to UTC midnight."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(interval)))
    )


def interval_index(time: ColumnLike, interval: timedelta) -> Column:
    """Return the number of full intervals from the epoch to ``time``. ``interval`` must be whole seconds."""
    return floor(unix_seconds(time) / interval.total_seconds())


def utc_date(time: ColumnLike) -> Column:
    """Return the UTC date of a timestamp. Midnight counts as the start of the new day."""
    return date_from_unix_date(interval_index(time, DAY).cast("int"))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def iso_seconds(time: ColumnLike) -> Column:
    """Format a timestamp as ISO-8601 truncated to seconds, e.g. ``2024-03-13T17:55:00+00:00``."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(time), lit("1970-01-01").cast("timestamp_ntz")
    )
    return concat(translate(utc_ntz.cast("string"), " ", "T"), lit("+00:00"))


def parse_iso_instant(text: ColumnLike) -> Column:
    """Parse an ISO-8601 timestamp with a UTC offset. Return null if the date is invalid or the offset is missing."""
    text = as_column(text)
    with_seconds = regexp_replace(text, _MINUTES_WITHOUT_SECONDS, "$1:00")
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))


def parse_epoch_millis(text: ColumnLike) -> Column:
    """Parse a decimal string of epoch milliseconds as a timestamp, rounded to the nearest microsecond."""
    millis = decimal_text_or_null(text).try_cast("decimal(18,3)")
    return when(
        millis.between(*_EPOCH_MILLIS_RANGE),
        timestamp_micros((millis * 1000).cast("long")),
    )


def default_time_range(
    start: ColumnLike, end: ColumnLike, now: ColumnLike
) -> tuple[Column, Column]:
    """Fill null bounds of a chart's time range: ``end`` defaults to ``now``, ``start`` to a week before ``end``."""
    end = coalesce(end, now)
    return coalesce(start, add_duration(end, -DEFAULT_RANGE)), end


def shift_time_range(
    start: ColumnLike, end: ColumnLike, new_end: ColumnLike
) -> tuple[Column, Column]:
    """Shift a time range to end at ``new_end``, preserving its duration."""
    duration_micros = unix_micros(end) - unix_micros(start)
    return timestamp_micros(unix_micros(new_end) - duration_micros), as_column(new_end)
