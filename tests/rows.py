"""Builders for small feeds written by the tests themselves."""

from __future__ import annotations

import datetime as dt

from periodcast.spec import DAILY_FEED_SCHEMA, PERIOD_FEED_SCHEMA


def feed_rows(spark, rows):
    """A raw period feed from (ticker, label, period end, index, value, level) tuples."""
    full = [(t, d, p, i, v, c, None, None, None, None) for t, d, p, i, v, c in rows]
    return spark.createDataFrame(full, PERIOD_FEED_SCHEMA)


def daily_rows(spark, rows):
    """A day-level feed from (ticker, period end, index, value, level) tuples."""
    full = [(t, "Day", p, i, v, c, None, None, None, None) for t, p, i, v, c in rows]
    return spark.createDataFrame(full, DAILY_FEED_SCHEMA)


def consecutive_days(start: str, values):
    first = dt.date.fromisoformat(start)
    return [((first + dt.timedelta(days=k)).isoformat(), v) for k, v in enumerate(values)]
