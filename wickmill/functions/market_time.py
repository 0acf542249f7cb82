"""Date and time helpers for the New York market, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    floor,
    format_string,
    lit,
    make_timestamp,
    month,
    timestamp_add,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

MARKET_TIMEZONE = "America/New_York"


def to_timestamp_ntz_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal, truncated to whole seconds."""
    return lit(f"{dt:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz")


def format_file_timestamp(dt: datetime) -> str:
    """Format a datetime for use in file and folder names."""
    return f"{dt:%Y-%m-%d_%H-%M-%S}"


def trading_day(instant: Column | str) -> Column:
    """Return the date of a timestamp in the New York time zone."""
    utc_ts = timestamp_add(
        "MICROSECOND",
        unix_micros(instant),
        to_timestamp_ntz_literal(datetime(1970, 1, 1)),
    )
    return convert_timezone(lit("UTC"), lit(MARKET_TIMEZONE), utc_ts).cast("date")


def market_midnight(day: Column) -> Column:
    """Return the timestamp of midnight in New York at the start of the given date."""
    zero = lit(0)
    return make_timestamp(
        year(day), month(day), F.day(day), zero, zero, zero, lit(MARKET_TIMEZONE)
    )


def market_midnight_text(day: Column) -> Column:
    """Format New York midnight with its UTC offset, such as ``2025-05-01 00:00:00-04:00``."""
    offset_seconds = (
        unix_seconds(market_midnight(day)) - unix_date(day).cast("bigint") * 86400
    )
    offset = format_string(
        "-%02d:%02d", floor(offset_seconds / 3600), floor(offset_seconds % 3600 / 60)
    )
    return concat(day.cast("string"), lit(" 00:00:00"), offset)
