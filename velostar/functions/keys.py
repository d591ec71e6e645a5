"""Hashed surrogate keys: SHA-256 hex of business keys written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(value: Column | str) -> Column:
    """SHA-256 hex of one business key as text.

    Integral ids must be integral columns, so that 4021 hashes as ``'4021'``.
    """
    col = F.col(value) if isinstance(value, str) else value
    return F.sha2(col.cast("string"), 256)


def literal_key(text: str) -> Column:
    """SHA-256 hex of a constant text; folded to a literal by the optimizer."""
    return F.sha2(F.lit(text), 256)


def composite_key(*parts: Column | str, sep: str = "|") -> Column:
    """SHA-256 hex of the parts joined by ``sep``; a NULL part is written as empty."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.sha2(F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]), 256)
