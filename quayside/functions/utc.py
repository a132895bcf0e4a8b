"""UTC timestamp conversions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_HOUR = 3_600_000_000


def timestamp_literal(iso_string: str) -> Column:
    """Build a timestamp literal from an ISO 8601 string with a time zone, such as ``2026-03-15T00:00:00Z``."""
    return lit(iso_string).cast("timestamp")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("TIMESTAMP_NTZ'1970-01-01'")
    )


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to a timestamp, interpreting it as UTC."""
    return concat(timestamp_ntz.cast("string"), lit("Z")).cast("timestamp")


def to_utc_date(timestamp: Column) -> Column:
    return to_utc_ntz(timestamp).cast("date")


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))


def micros_between(start: Column, end: Column) -> Column:
    return unix_micros(end) - unix_micros(start)
