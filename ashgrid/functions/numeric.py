"""Numeric hygiene: missing values, non-finite values and float32 rounding.

Missing means SQL NULL or NaN.  Infinities are values unless a rule says
otherwise.  Spark orders NaN above every number and averages it into NaN, so
operators convert NaN to NULL before aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    col = _col(c)
    return col.isNull() | F.isnan(col)


def is_nonfinite(c) -> Column:
    """NULL, NaN or +-infinity."""
    col = _col(c)
    return col.isNull() | F.isnan(col) | (F.abs(col) == F.lit(float("inf")))


def missing_to_null(c) -> Column:
    col = _col(c)
    return F.when(~F.isnan(col), col)


def finite_or_null(c) -> Column:
    col = _col(c)
    return F.when(~is_nonfinite(col), col)


def to_float32(c) -> Column:
    """Round a double to the nearest 32-bit float (kept as double)."""
    return _col(c).cast("float").cast("double")


def zero_nonfinite(c) -> Column:
    """NULL, NaN and +-infinity become 0."""
    col = _col(c)
    return F.when(is_nonfinite(col), F.lit(0.0)).otherwise(col)


def equal_width_bin(value, lo, hi, bins: int) -> Column:
    """Bin index 0..bins-1 of ``value`` on ``bins + 1`` equal-spaced edges from lo to hi.

    Edge i is ``lo + i * (hi - lo) / bins``; bins are [left, right) except the
    last, which includes hi.  The index from the arithmetic is corrected by
    comparing with its edges, so a value on an edge lands in the bin that the
    edge opens whatever the rounding.
    """
    v, lo, hi = _col(value), _col(lo), _col(hi)
    step = (hi - lo) / F.lit(bins)

    def edge(i):
        return lo + i * step

    raw = F.least(F.greatest(F.floor((v - lo) / step), F.lit(0)), F.lit(bins - 1)).cast("int")
    down = F.when((raw > 0) & (v < edge(raw)), raw - 1).otherwise(raw)
    return F.when((down < bins - 1) & (v >= edge(down + 1)), down + 1).otherwise(down)
