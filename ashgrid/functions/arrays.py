"""Array expressions for class-probability vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_first(c) -> Column:
    """0-based position of the largest element, the first one on ties.

    NaN elements are ignored; an all-NULL array gives NULL.
    """
    arr = F.col(c) if isinstance(c, str) else c
    clean = F.transform(arr, lambda x: F.when(~F.isnan(x), x))
    best = F.array_max(clean)
    pos = F.array_position(clean, best).cast("int") - F.lit(1)
    return F.when(best.isNotNull(), pos)
