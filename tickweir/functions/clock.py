"""UTC time arithmetic on epoch values, independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweir.functions.columns import ColumnOrName, as_column

SECOND = 1
MINUTE = 60
FIVE_MINUTES = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# The largest epoch millisecond that a time-series store can represent as 64-bit nanoseconds.
MAX_EPOCH_MS = 9_223_372_036_854


def is_storable_ms(epoch_ms: ColumnOrName) -> Column:
    """Return whether epoch milliseconds are within the range that the stores support."""
    return as_column(epoch_ms).between(0, MAX_EPOCH_MS)


def from_epoch_ms(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp; null if out of range."""
    return F.timestamp_millis(F.when(is_storable_ms(epoch_ms), as_column(epoch_ms)))


def event_time(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the second; null if out of range."""
    millis = as_column(epoch_ms)
    return F.timestamp_millis(
        F.when(is_storable_ms(millis), millis - F.pmod(millis, 1000))
    )


def bucket_start(ts: ColumnOrName, seconds: int | Column) -> Column:
    """Return the start of the UTC-aligned bucket of width ``seconds`` that contains ``ts``."""
    micros = F.unix_micros(ts)
    width_micros = F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    return F.timestamp_micros(micros - F.pmod(micros, width_micros))


def plus_seconds(ts: ColumnOrName, seconds: int | Column) -> Column:
    """Add a whole number of seconds to ``ts``."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY).cast("int"))


def row_date(ts: ColumnOrName) -> Column:
    """Format the UTC date of a timestamp as ``yyyy-MM-dd``."""
    return utc_day(ts).cast("string")


def utc_hour(ts: ColumnOrName) -> Column:
    """Format the UTC hour of a timestamp as ``yyyy-MM-dd-HH``."""
    hour = F.floor(F.pmod(F.unix_seconds(ts), DAY) / HOUR)
    return F.concat_ws("-", row_date(ts), F.lpad(hour.cast("string"), 2, "0"))


def timestamp_literal(ts: datetime | Column) -> Column:
    """Return ``ts`` as a column. A naive datetime is treated as UTC."""
    if isinstance(ts, datetime) and ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return F.lit(ts)


def newest(df: DataFrame, ts: ColumnOrName) -> datetime | None:
    """Collect the latest timestamp as a UTC datetime, or ``None`` if ``df`` is empty."""
    micros = df.agg(F.unix_micros(F.max(ts))).first()[0]
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def get_latest_date(df: DataFrame, ts: ColumnOrName) -> date:
    """Collect the UTC date of the latest timestamp, or the epoch date if ``df`` is empty."""
    return (newest(df, ts) or EPOCH).date()
