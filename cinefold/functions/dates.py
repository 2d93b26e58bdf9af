"""Date and timestamp helpers. None of them depends on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int | None) -> datetime | None:
    """Convert a `unix_micros` value to a UTC datetime.

    Collecting a timestamp column directly would drop its time zone.
    """
    return (
        None if epoch_micros is None else _EPOCH + timedelta(microseconds=epoch_micros)
    )


def as_utc(dt: datetime) -> datetime:
    """Treat a naive datetime as UTC. A timezone-aware datetime is returned unchanged."""
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime | None) -> Column:
    """Convert a datetime to a timestamp literal."""
    epoch_micros = None if dt is None else to_micros(as_utc(dt) - _EPOCH)
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def is_after(timestamp: Column, watermark: datetime | None) -> Column:
    """Check whether the timestamp is strictly after the watermark.

    Without a watermark this is always true, even for a null timestamp.
    """
    if watermark is None:
        return F.lit(True)
    return timestamp.isNotNull() & (timestamp > timestamp_literal(watermark))


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers exactly, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(timestamp: Column, period: timedelta) -> Column:
    """Return the number of whole periods from the Unix epoch to the timestamp."""
    return floor_divide(F.unix_micros(timestamp), to_micros(period))


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's calendar date in UTC."""
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def decade(date: Column) -> Column:
    """Return the first year of the date's decade."""
    return F.year(date) - F.pmod(F.year(date), F.lit(10))


def date_filter_ranges(today: Column) -> dict[str, tuple[Column, Column]]:
    """Return the inclusive start and end dates of each date filter option."""
    return {
        "today": (today, today),
        "past_7_days": (F.date_sub(today, 7), today),
        "this_month": (F.trunc(today, "month"), F.last_day(today)),
        "this_year": (
            F.trunc(today, "year"),
            F.make_date(F.year(today), F.lit(12), F.lit(31)),
        ),
    }
