"""Column names, table schemas and model constants shared by every operator.

The engine works on keyed series: a series is the pair (TICKER, INDEXNAME), reported
under a cadence label (DURATION) with an exclusive period end (PERIODEND), an additive
amount for the period (VALUE) and a running level (CUMULATIVEVALUE).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TICKER = "TICKER"
INDEXNAME = "INDEXNAME"
DURATION = "DURATION"
PERIODEND = "PERIODEND"
VALUE = "VALUE"
CUMULATIVEVALUE = "CUMULATIVEVALUE"
COMMENT = "COMMENT"
RELEASEDDATE = "RELEASEDDATE"
YOYCHANGE = "YOYCHANGE"
INDEXHEALTH = "INDEXHEALTH"

SERIES_KEYS = (TICKER, INDEXNAME)

FEED_COLUMNS = (
    TICKER,
    DURATION,
    PERIODEND,
    INDEXNAME,
    VALUE,
    CUMULATIVEVALUE,
    COMMENT,
    RELEASEDDATE,
    YOYCHANGE,
    INDEXHEALTH,
)

# Cadence priority used to choose one cadence per series: lower wins. Labels compare
# exactly (case and blanks matter); any other label, `Day` included, ranks 999.
CADENCE_RANKS = {
    "Week": 0,
    "Month": 1,
    "Quarter": 2,
    "Year": 3,
    "Mid-month": 4,
    "Custom Quarter": 5,
}
UNLISTED_RANK = 999

DAY_LABEL = "Day"

# Longest period, in days, that each exactly spelled label may span without a gap.
LONGEST_PERIOD_DAYS = {
    "Day": 1,
    "Week": 7,
    "Month": 31,
    "Mid-month": 31,
    "Quarter": 92,
    "Custom Quarter": 92,
    "Year": 366,
}
LISTED_LABELS = tuple(LONGEST_PERIOD_DAYS)

# Default weight of the run-rate estimate in the hybrid forecast.
DEFAULT_WEIGHT = 0.7
# The snapshot day is the first row on or after the quarter's start plus this many months.
SNAPSHOT_MONTHS = 2

REPORT_DURATION = "Est. Quarter"
REPORT_COMMENT = "QTD Forecast"

REPORT_COLUMNS = (
    TICKER,
    DURATION,
    PERIODEND,
    INDEXNAME,
    "FORECAST_VALUE",
    "ORIGINAL_VALUE",
    "FORECAST_CUMULATIVEVALUE",
    "ORIGINAL_CUMULATIVEVALUE",
    COMMENT,
    "FORECAST_ERROR_PERCENTAGE",
    RELEASEDDATE,
    YOYCHANGE,
    INDEXHEALTH,
)

# Optional metadata carried into the report, with the type used when a feed lacks it.
REPORT_METADATA_TYPES = {
    RELEASEDDATE: TimestampType(),
    YOYCHANGE: DoubleType(),
    INDEXHEALTH: StringType(),
}


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


# Raw mixed-cadence feed: everything delivered as text except the metadata.
PERIOD_FEED_SCHEMA = _fields(
    (TICKER, StringType()),
    (DURATION, StringType()),
    (PERIODEND, StringType()),
    (INDEXNAME, StringType()),
    (VALUE, StringType()),
    (CUMULATIVEVALUE, StringType()),
    (COMMENT, StringType()),
    (RELEASEDDATE, TimestampType()),
    (YOYCHANGE, DoubleType()),
    (INDEXHEALTH, StringType()),
)

# Day-level feed: the same columns with typed measures.
DAILY_FEED_SCHEMA = _fields(
    (TICKER, StringType()),
    (DURATION, StringType()),
    (PERIODEND, StringType()),
    (INDEXNAME, StringType()),
    (VALUE, DoubleType()),
    (CUMULATIVEVALUE, DoubleType()),
    (COMMENT, StringType()),
    (RELEASEDDATE, TimestampType()),
    (YOYCHANGE, DoubleType()),
    (INDEXHEALTH, StringType()),
)

DELIVERY_FIELDS = ("RECORD_ID", "BATCH_ID", "RECEIVED_AT")

# Incremental deliveries: a record id, its batch and arrival time, then a raw feed row.
DELIVERIES_SCHEMA = StructType(
    [
        StructField("RECORD_ID", LongType(), True),
        StructField("BATCH_ID", LongType(), True),
        StructField("RECEIVED_AT", TimestampType(), True),
    ]
    + list(PERIOD_FEED_SCHEMA.fields)
)

# Deliveries after the day-level feed, with typed measures.
DAILY_DELIVERIES_SCHEMA = StructType(DELIVERIES_SCHEMA.fields[: len(DELIVERY_FIELDS)] + list(DAILY_FEED_SCHEMA.fields))

# Official quarter totals with revisions.
QUARTER_ACTUALS_SCHEMA = _fields(
    ("ACTUAL_ID", LongType()),
    (TICKER, StringType()),
    (INDEXNAME, StringType()),
    ("QUARTER_END", DateType()),
    ("OFFICIAL_TOTAL", DoubleType()),
    ("REVISION", IntegerType()),
    ("PUBLISHED_AT", TimestampType()),
)

TABLE_SCHEMAS = {
    "period_feed": PERIOD_FEED_SCHEMA,
    "daily_feed": DAILY_FEED_SCHEMA,
    "feed_deliveries": DELIVERIES_SCHEMA,
    "cadence_backfills": DELIVERIES_SCHEMA,
    "daily_deliveries": DAILY_DELIVERIES_SCHEMA,
    "quarter_actuals": QUARTER_ACTUALS_SCHEMA,
}
