"""Label derivations: weather condition and rider-type normal forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velostar.config import CONDITION_RULES, DEFAULT_CONDITION, UNKNOWN_TEXT


def weather_condition(rules=CONDITION_RULES, default: str = DEFAULT_CONDITION) -> Column:
    """First rule whose column contains one of its words, compared lower-cased.

    NULL text matches no rule, so a row with NULL main and description gets
    ``default``; the result is never NULL.
    """
    expr = None
    for label, tests in rules:
        cond = None
        for column, word in tests:
            hit = F.coalesce(F.lower(F.col(column)).contains(word), F.lit(False))
            cond = hit if cond is None else cond | hit
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def dim_user_type_form(col: Column | str = "user_type") -> Column:
    """Trim U+0020 spaces at both ends; empty or NULL becomes ``UNKNOWN``; case kept."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.trim(c, F.lit(" "))
    return F.coalesce(F.nullif(trimmed, F.lit("")), F.lit(UNKNOWN_TEXT))


def fact_user_type_form(col: Column | str = "user_type") -> Column:
    """NULL becomes ``UNKNOWN``, then upper-case; no trimming."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.coalesce(c, F.lit(UNKNOWN_TEXT)))


def corrected_user_type_form(col: Column | str = "user_type") -> Column:
    """The dimension form, upper-cased, so both sides of the lookup agree."""
    return F.upper(dim_user_type_form(col))
