"""Date and time helpers. All timestamps are ``timestamp_ntz``, so results do not depend on the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would interpret the datetime in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to microseconds since the Unix epoch."""
    seconds = (F.col(timestamp_col) - time_literal(_EPOCH)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to ``timestamp_ntz``."""
    return time_literal(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Explode each row into one row per date from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"the period ends on {end_date}, before its start on {start_date}"
        )
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
