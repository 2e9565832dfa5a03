"""Arithmetic helpers that keep nulls and zero denominators from raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    den = _col(denominator)
    return F.when(den != 0, _col(numerator) / den)


def round_half_away(c, scale: int) -> Column:
    """Round a double to ``scale`` decimals, halves away from zero (Spark's HALF_UP)."""
    return F.round(_col(c), scale)


def differs(old: Column, new: Column, rel_tol: float) -> Column:
    """Whether two measures are more than ``rel_tol`` of the larger one apart, or just one is null."""
    apart = F.abs(new - old) > rel_tol * F.greatest(F.abs(old), F.abs(new))
    return (old.isNull() != new.isNull()) | F.coalesce(apart, F.lit(False))
