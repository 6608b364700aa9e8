"""Column expressions for UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert these values through the session time zone,
which shifts any that fall in a daylight-saving gap. The helpers here avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    dayofmonth,
    hour,
    lit,
    lpad,
    make_dt_interval,
    month,
    pmod,
    sequence,
    substring_index,
    translate,
    trunc,
    unix_micros,
    year,
)

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Timezone-aware datetimes are converted to UTC first."""
    offset = timestamp.utcoffset()
    utc = timestamp if offset is None else (timestamp - offset).replace(tzinfo=None)
    return lit(utc.isoformat()).cast("timestamp_ntz")


def hours_interval(hours: int) -> Column:
    """Create an interval literal of whole hours."""
    return make_dt_interval(hours=lit(hours))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(20,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(EPOCH) + make_dt_interval(
        secs=micros.cast("decimal(19,0)") / MICROS_PER_SECOND
    )


def as_utc(timestamp_ltz: Column) -> Column:
    """Convert a timezone-aware timestamp, such as a file or broker timestamp, to ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(unix_micros(timestamp_ltz))


def truncate_to_day(timestamp_col: str = "transaction_at") -> Column:
    """Return the date of a timestamp column."""
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str = "transaction_at") -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return trunc(truncate_to_day(timestamp_col), "month")


def truncate_to_hour(timestamp_col: str = "transaction_at") -> Column:
    """Truncate a timestamp column to the hour."""
    return truncate_to_day(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp_col)
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601, e.g. ``2024-03-01T09:00:00.000000Z``."""
    whole_seconds = translate(
        substring_index(timestamp.cast("string"), ".", 1), " ", "T"
    )
    fraction = lpad(
        pmod(epoch_micros(timestamp), MICROS_PER_SECOND).cast("string"), 6, "0"
    )
    return concat(whole_seconds, lit("."), fraction, lit("Z"))


def date_partition_columns(timestamp_col: str) -> dict[str, Column]:
    """Derive zero-padded ``year``, ``month`` and ``day`` partition columns from a timestamp column."""
    day = truncate_to_day(timestamp_col)
    return {
        "year": lpad(year(day).cast("string"), 4, "0"),
        "month": lpad(month(day).cast("string"), 2, "0"),
        "day": lpad(dayofmonth(day).cast("string"), 2, "0"),
    }


def days_until(start_date: Column, next_date: Column, last_date: Column) -> Column:
    """Return the dates in ``[start_date, next_date)``, or through ``last_date`` if ``next_date`` is null."""
    return sequence(start_date, coalesce(date_sub(next_date, 1), last_date))
