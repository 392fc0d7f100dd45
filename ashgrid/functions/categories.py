"""Covariate categories from ordered name rules (first match wins)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ashgrid.presets import DEFAULT_CATEGORY, FEATURE_CATEGORY_RULES


def categorize_feature(c, rules=FEATURE_CATEGORY_RULES, default: str = DEFAULT_CATEGORY) -> Column:
    name = F.col(c) if isinstance(c, str) else c
    low = F.lower(name)
    out = F.lit(default)
    for category, kind, patterns in reversed(rules):
        if kind == "is":
            cond = name.isin(list(patterns))
        elif kind == "starts":
            cond = reduce(lambda a, b: a | b, [name.startswith(p) for p in patterns])
        else:
            cond = reduce(lambda a, b: a | b, [low.contains(p) for p in patterns])
        out = F.when(cond, F.lit(category)).otherwise(out)
    return out


def categorize_name(name: str, rules=FEATURE_CATEGORY_RULES, default: str = DEFAULT_CATEGORY) -> str:
    """The same rules for a Python string (used for small driver-side lists)."""
    low = name.lower()
    for category, kind, patterns in rules:
        if kind == "is" and name in patterns:
            return category
        if kind == "starts" and any(name.startswith(p) for p in patterns):
            return category
        if kind == "contains" and any(p in low for p in patterns):
            return category
    return default
