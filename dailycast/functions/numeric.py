"""Null-safe arithmetic: tolerant equality, division and the two rounding modes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def isclose(a: str | Column, b: str | Column, rel_tol: float = 1e-5, abs_tol: float = 1e-8) -> Column:
    """``abs(a - b) <= abs_tol + rel_tol * abs(b)``; two NULLs count as close."""
    a, b = _c(a), _c(b)
    close = F.abs(a - b) <= F.lit(abs_tol) + F.lit(rel_tol) * F.abs(b)
    return F.when(a.isNull() & b.isNull(), F.lit(True)).otherwise(F.coalesce(close, F.lit(False)))


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """``num / den``, NULL when the denominator is NULL or zero."""
    num, den = _c(num), _c(den)
    return F.when(den != 0, num.cast("double") / den)


def is_fractional(col: str | Column) -> Column:
    """True for a number with a non-zero fractional part."""
    c = _c(col)
    return (c % 1) != 0


def round_half_up(col: str | Column, places: int) -> Column:
    """SQL-style rounding, half away from zero (report means)."""
    return F.round(_c(col), places)


def round_half_even(col: str | Column, places: int) -> Column:
    """Banker's rounding, as NumPy rounds forecasts and errors."""
    return F.bround(_c(col), places)
