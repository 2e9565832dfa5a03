"""Parsing of the raw feed's text columns into typed values.

Parsing is a pure per-row expression (no other row is consulted) and never raises:
text that does not have the expected shape becomes null. The shape is checked with a
regular expression (one extraction, empty when the text does not match) and the value
converted with ``try_cast``, so the result does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written yyyy-MM-dd (one-digit month or day allowed), alone or followed
# by a blank or 'T' and a time of day, with optional surrounding whitespace.
DATE_TEXT_PATTERN = r"^\s*(\d{4}-\d{1,2}-\d{1,2})([ T]\d{1,2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\s*$"

# A decimal number with optional sign and exponent, with optional surrounding whitespace.
AMOUNT_TEXT_PATTERN = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_period_end(c) -> Column:
    """Date of a period-end text, or null when it is not a valid yyyy-MM-dd date.

    Impossible dates such as 2025-02-30 are null, as are '1/8/2024' and 'TBD'.
    """
    date_part = F.regexp_extract(_col(c).cast("string"), DATE_TEXT_PATTERN, 1)
    return F.when(date_part != F.lit(""), date_part.try_cast("date"))


def parse_amount(c) -> Column:
    """Double value of an amount text, or null when it is not a plain decimal number.

    Thousands separators ('1,200.50'), 'n/a' and empty text are null. A column that is
    already numeric is cast to double unchanged.
    """
    number = F.regexp_extract(_col(c).cast("string"), AMOUNT_TEXT_PATTERN, 1)
    return F.when(number != F.lit(""), number.try_cast("double"))


def series_label(ticker="TICKER", indexname="INDEXNAME") -> Column:
    """Chart label of a series: its keys joined by '-', null parts skipped."""
    return F.concat_ws("-", _col(ticker), _col(indexname))
