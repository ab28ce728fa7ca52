"""UTC date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros_to_days(micros: Column) -> Column:
    """Convert microseconds to whole 24-hour days, rounding down."""
    return F.call_function(
        "div", micros - F.pmod(micros, MICROS_PER_DAY), F.lit(MICROS_PER_DAY)
    ).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(micros_to_days(F.unix_micros(timestamp)))


def utc_week(timestamp: Column | str) -> Column:
    """Return the first day (Monday) of a timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def is_late(hours: int) -> Column:
    """Return whether a contact's ``loaded_at`` is more than ``hours`` after its ``seen_at``."""
    return (
        F.unix_micros("loaded_at") - F.unix_micros("seen_at") > hours * MICROS_PER_HOUR
    )
