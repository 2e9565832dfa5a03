"""Calendar-quarter arithmetic on date columns (no fiscal offset)."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_start(day) -> Column:
    """First day of the calendar quarter holding ``day``, as a date."""
    return F.trunc(_col(day), "quarter")


def quarter_end(day) -> Column:
    """Last day of the calendar quarter holding ``day``."""
    return F.date_sub(F.add_months(quarter_start(day), 3), 1)


def days_in_quarter(day) -> Column:
    """Number of days, 90 to 92, in the calendar quarter holding ``day``."""
    return F.datediff(quarter_end(day), quarter_start(day)) + F.lit(1)


def utc_moment(micros: int | None) -> datetime | None:
    """The time that lies so many microseconds after 1970 began in UTC."""
    return None if micros is None else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
