"""Name folding: sensor and machine names compared without letter case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_name(name: str | Column) -> Column:
    """Lower-case by Unicode rules; no trimming, so spaces and accents stay."""
    return F.lower(F.col(name) if isinstance(name, str) else name)


def normalize_names(df: DataFrame, columns: tuple[str, ...] = ("sensor", "machine")) -> DataFrame:
    """Fold the named columns in place; other columns, the key included, are kept.

    Folding twice changes nothing.
    """
    return df.withColumns({c: fold_name(c) for c in columns})
