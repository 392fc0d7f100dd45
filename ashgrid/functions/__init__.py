"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from ashgrid.functions.labels import (
    alias_label, class_array, decode_label, label_code, normalize_label, strict_label,
)
from ashgrid.functions.numeric import is_missing, is_nonfinite, missing_to_null, to_float32, zero_nonfinite
from ashgrid.functions.hashing import seeded_uniform
from ashgrid.functions.categories import categorize_feature
from ashgrid.functions.arrays import argmax_first

__all__ = [
    "alias_label", "class_array", "decode_label", "label_code", "normalize_label", "strict_label",
    "is_missing", "is_nonfinite", "missing_to_null", "to_float32", "zero_nonfinite",
    "seeded_uniform", "categorize_feature", "argmax_first",
]
