"""Row filters on the upstream quality flags.

Each flag is compared as the source delivers it: a NULL flag fails the test,
so the row is dropped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_copies(df: DataFrame) -> DataFrame:
    """Rows ranked first in their duplicate group (``dup_rank = 1``)."""
    return df.where(F.col("dup_rank") == 1)


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows that passed upstream validation (``is_valid`` true)."""
    return df.where(F.col("is_valid"))


def unflagged_rows(df: DataFrame) -> DataFrame:
    """Rows not flagged as duplicates (``is_duplicate`` false)."""
    return df.where(~F.col("is_duplicate"))


def eligible_trips(df: DataFrame) -> DataFrame:
    """First copies that are valid and unflagged: the rows the trip facts count."""
    return df.where((F.col("dup_rank") == 1) & F.col("is_valid") & ~F.col("is_duplicate"))


def require_key(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``cols``."""
    cond = None
    for c in cols:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return df if cond is None else df.where(cond)
