"""Helpers for ``timestamp_ntz`` columns, independent of the session and host time zones."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
# Epoch seconds at the start of years 1 and 10000.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS_EXCLUSIVE = 253_402_300_800


def timestamp_literal(dt: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Timezone-aware datetimes are converted to UTC."""
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def add_seconds(time: Column, seconds: Column | int) -> Column:
    """Add ``seconds``, which may be negative, to ``time``."""
    return time + F.make_dt_interval(secs=F.lit(seconds))


def epoch_to_timestamp(seconds: Column, time_zone: str = "UTC") -> Column:
    """Convert epoch seconds to local time in ``time_zone``; null outside years 1 to 9999."""
    in_range = (seconds >= _MIN_EPOCH_SECONDS) & (
        seconds < _MAX_EPOCH_SECONDS_EXCLUSIVE
    )
    time = add_seconds(timestamp_literal(_EPOCH), F.when(in_range, seconds))
    if time_zone == "UTC":
        return time
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), time)


def interval_since_epoch(time: Column) -> Column:
    """Return the interval from the Unix epoch to ``time``. Unlike a timestamp, it can be negated."""
    return time - timestamp_literal(_EPOCH)


def slot_start(time: Column, slot_seconds: int) -> Column:
    """Floor ``time`` to a multiple of ``slot_seconds`` since midnight.

    ``date_trunc`` would convert via the session time zone and shift times that fall in a DST gap.
    """
    midnight = time.cast("date").cast("timestamp_ntz")
    elapsed_seconds = (time - midnight).cast("long")
    return add_seconds(midnight, F.floor(elapsed_seconds / slot_seconds) * slot_seconds)


def week_number(time: Column) -> Column:
    """Return the number of whole weeks since the Unix epoch."""
    return F.floor(F.unix_date(time.cast("date")) / 7)


def weekday_name(time: Column) -> Column:
    """Return the three-letter English weekday name, such as 'Fri'."""
    return F.dayname(time)
