"""Label cleaning and encoding expressions.

Two label rules are in use:
  * exact: only whole-value aliases are applied (``mod`` -> ``moderate``);
    case and blanks count, so ``High`` or `` low`` are not classes.
  * lower: the label is lower-cased first, then aliases apply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ashgrid.presets import CLASSES, LABEL_ALIASES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def alias_label(c, aliases: dict[str, str] = LABEL_ALIASES) -> Column:
    """Replace whole values by their alias; everything else is unchanged."""
    col = _col(c)
    out = col
    for raw, target in aliases.items():
        out = F.when(col == F.lit(raw), F.lit(target)).otherwise(out)
    return out


def normalize_label(c, lower: bool = True, aliases: dict[str, str] = LABEL_ALIASES) -> Column:
    """Optionally lower-case, then apply whole-value aliases. Blanks are kept."""
    col = _col(c)
    if lower:
        col = F.lower(col)
    return alias_label(col, aliases)


def strict_label(c, classes=CLASSES, lower: bool = False) -> Column:
    """The normalised label if it is exactly one of the classes, else NULL."""
    lab = normalize_label(c, lower=lower)
    return F.when(lab.isin(list(classes)), lab)


def class_array(classes=CLASSES) -> Column:
    return F.array(*[F.lit(k) for k in classes])


def label_code(c, classes=CLASSES) -> Column:
    """0-based position of the label in the class list (NULL if absent)."""
    pos = F.array_position(class_array(classes), _col(c)).cast("int") - F.lit(1)
    return F.when(pos >= 0, pos)


def decode_label(code, classes=CLASSES) -> Column:
    """Class name of a 0-based code."""
    return F.element_at(class_array(classes), _col(code).cast("int") + F.lit(1))


def accepted_raw_labels(classes=CLASSES, aliases: dict[str, str] = LABEL_ALIASES) -> list[str]:
    """Stored values that the exact rule keeps: the classes and aliases of a class.

    ``col.isin(accepted_raw_labels())`` is equivalent to the exact label rule
    but is a plain IN filter, which Parquet scans can evaluate themselves.
    """
    return list(classes) + [raw for raw, target in aliases.items() if target in classes and raw not in classes]
