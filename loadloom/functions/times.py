"""Expressions for timestamps, dates, time zones and durations."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions import ColumnOrName, as_column
from loadloom.functions.numbers import DECIMAL_PATTERN

HOUR_SECONDS = 3600
DAY_HOURS = 24
DAY_SECONDS = DAY_HOURS * HOUR_SECONDS
HOUR_MICROS = HOUR_SECONDS * 1_000_000

ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_INSTANT_PATTERN = rf"^ *{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:Z|[+-]\d\d:?\d\d)? *\z"


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp with an optional UTC offset; null if invalid.

    Strings without an offset are treated as UTC. The format is validated first because a plain
    cast would fill in today's date for partial values such as ``12:30``.
    """
    text = as_column(text)
    return F.when(
        text.rlike(_INSTANT_PATTERN), F.btrim(text, F.lit(" Z")).try_cast("timestamp")
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_minutes(text: ColumnOrName) -> Column:
    """Parse ``H:MM`` into total minutes; null if invalid. Text after a second colon is ignored."""
    pattern = rf"^ *({DECIMAL_PATTERN}) *: *({DECIMAL_PATTERN}) *(?::|\z)"
    hours, minutes = (
        F.regexp_extract(text, pattern, group).cast("double") for group in (1, 2)
    )
    return F.when(as_column(text).rlike(pattern), hours * 60 + minutes)


def iso_instant(timestamp: ColumnOrName) -> Column:
    """An instant written like ``2015-01-01T00:00:00Z``."""
    return F.date_format(timestamp, ISO_INSTANT_FORMAT)


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as its UTC month, e.g. ``2015-01``."""
    return F.date_format(timestamp, "yyyy-MM")


def clock_label(seconds: ColumnOrName) -> Column:
    """Format seconds since midnight as ``HH:MM:SS``, rounding half to even and wrapping at 24 hours."""
    second_of_day = F.pmod(F.bround(seconds).cast("long"), F.lit(DAY_SECONDS))
    return F.date_format(F.timestamp_seconds(second_of_day), "HH:mm:ss")


def on_full_hour(timestamp: ColumnOrName = "timestamp") -> Column:
    """Check whether a timestamp falls exactly on a UTC hour boundary."""
    return F.unix_micros(timestamp) % HOUR_MICROS == 0


def add_hours(timestamp: ColumnOrName, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * HOUR_MICROS)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed hours from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / HOUR_MICROS)


def time_block(timestamp: ColumnOrName, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket containing a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / bucket_width.total_seconds())


def local_date(timestamp: ColumnOrName, zone: str) -> Column:
    """Return the local date of a timestamp in ``zone``."""
    return F.to_date(F.from_utc_timestamp(timestamp, zone))


def local_seconds(timestamp: ColumnOrName, zone: str) -> Column:
    """Return wall-clock seconds since local midnight; values repeat for an hour when DST ends."""
    local_epoch_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, zone))
    return F.pmod(local_epoch_seconds, F.lit(DAY_SECONDS)).cast("int")


def local_midnight(day: ColumnOrName, zone: str) -> Column:
    """Return the UTC timestamp at which a date starts in ``zone``."""
    return F.to_utc_timestamp(as_column(day).cast("timestamp"), zone)


def hours_in_local_day(day: ColumnOrName, zone: str) -> Column:
    """Return the length of a local day in hours, which is 23 or 25 on DST transitions."""
    start = local_midnight(day, zone)
    stop = local_midnight(F.date_add(day, 1), zone)
    return hours_between(start, stop).cast("int")
