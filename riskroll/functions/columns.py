"""Null-aware column expressions shared by the operators.

All of them stay inside Catalyst (no Python per row), and each one
documents how it treats a missing value, because the recipes depend on
the difference between null, zero and false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN turned into SQL null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def clamp(c: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp into [lo, hi]; null stays null (unlike least/greatest, which skip nulls)."""
    c = F.col(c) if isinstance(c, str) else c
    out = c
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(out)
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(out)
    return out


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; null when either is null or den is zero, never infinite."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def is_true(p: Column) -> Column:
    """A predicate where unknown counts as false."""
    return F.coalesce(p, F.lit(False))


def positive_to_null(c: Column | str) -> Column:
    """Keep zero and negative day offsets; a positive offset (a 'not applicable' code) is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c <= 0, c)


def category_label(c: Column | str) -> Column:
    """A category value as a safe label for a one-hot column name.

    Deletes ',', '/' and ':'; turns '-' and space into '_'; then replaces
    '__' by '_' in one left-to-right pass, so '___' becomes '__'.
    """
    c = F.col(c) if isinstance(c, str) else c
    # translate maps '-' and ' ' to '_' and deletes the characters with no counterpart.
    return F.replace(F.translate(c, "- ,/:", "__"), F.lit("__"), F.lit("_"))
