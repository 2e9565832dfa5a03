"""Column-level helpers: parsing of raw text, the quarter calendar and safe arithmetic."""

from periodcast.functions.calendar import days_in_quarter, quarter_end, quarter_start
from periodcast.functions.parse import parse_amount, parse_period_end, series_label
from periodcast.functions.numeric import ratio, round_half_away

__all__ = [
    "days_in_quarter",
    "parse_amount",
    "parse_period_end",
    "quarter_end",
    "quarter_start",
    "ratio",
    "round_half_away",
    "series_label",
]
