"""Typing and layout of feed rows.

``normalize_feed`` types the raw feed without dropping rows or raising;
``load_daily_feed`` selects the rows labelled exactly ``Day`` for forecasting;
``align_to_feed_schema`` lays converted daily rows out in a feed's own columns;
``ensure_columns`` adds typed null columns a feed lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from periodcast.functions.parse import parse_amount, parse_period_end
from periodcast.spec import (
    CUMULATIVEVALUE,
    DAY_LABEL,
    DURATION,
    PERIOD_FEED_SCHEMA,
    PERIODEND,
    VALUE,
)


def _as_double(df: DataFrame, name: str):
    """A measure as double: text is parsed, numbers are cast."""
    if isinstance(df.schema[name].dataType, StringType):
        return parse_amount(name)
    return F.col(name).cast(DoubleType())


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Every feed row, with VALUE and CUMULATIVEVALUE as doubles and PERIODEND_DATE added.

    Parsing never looks at other rows: unparseable dates and amounts become null
    ('1/8/2024', 'TBD', '2025-02-30', '1,200.50', 'n/a', ''), and no row is dropped.
    """
    return feed.withColumns(
        {
            VALUE: _as_double(feed, VALUE),
            CUMULATIVEVALUE: _as_double(feed, CUMULATIVEVALUE),
            "PERIODEND_DATE": parse_period_end(PERIODEND),
        }
    )


def load_daily_feed(daily: DataFrame) -> DataFrame:
    """Rows labelled exactly ``Day`` (so 'day' and null are dropped), with DAY_DATE added.

    DAY_DATE is PERIODEND parsed like the raw feed's period ends, null when unparseable;
    such rows are kept. The label filter is pushed into the scan.
    """
    return (
        daily.where(F.col(DURATION) == F.lit(DAY_LABEL))
        .withColumns(
            {
                VALUE: _as_double(daily, VALUE),
                CUMULATIVEVALUE: _as_double(daily, CUMULATIVEVALUE),
            }
        )
        .withColumn("DAY_DATE", parse_period_end(PERIODEND))
    )


def align_to_feed_schema(
    daily_rows: DataFrame,
    feed_schema: StructType = PERIOD_FEED_SCHEMA,
    keep_day: bool = False,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Lay typed daily rows (keys, DAY_DATE, VALUE, CUMULATIVEVALUE) out as a day-level feed.

    Columns follow ``feed_schema``'s order: DURATION is 'Day', PERIODEND is the day
    (a date if the feed's PERIODEND is a date, else 'yyyy-MM-dd' text), the measures are
    doubles, and every other column is a null of the feed's type. ``keep_day`` also keeps
    DAY_DATE, as the forecast operators expect of loaded rows; ``extra`` names further
    columns of ``daily_rows`` to keep at the end.
    """
    day_level = daily_rows.withColumns(
        {
            DURATION: F.lit(DAY_LABEL),
            PERIODEND: F.col("DAY_DATE").cast(feed_schema[PERIODEND].dataType),
            VALUE: F.col(VALUE).cast(DoubleType()),
            CUMULATIVEVALUE: F.col(CUMULATIVEVALUE).cast(DoubleType()),
        }
    )
    complete = ensure_columns(day_level, {field.name: field.dataType for field in feed_schema})
    return complete.select(*feed_schema.names, *(["DAY_DATE"] if keep_day else []), *extra)


def ensure_columns(df: DataFrame, columns: dict[str, DataType]) -> DataFrame:
    """Add each missing column as a typed null; existing columns keep their type and values."""
    missing = {name: F.lit(None).cast(dtype) for name, dtype in columns.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df
