"""Fail-fast wrappers around violation tables.

Every check has two forms: a DataFrame listing its violations, and a function
that raises when that DataFrame has rows. Only a bounded sample of violations
ever reaches the Spark driver, for the error message.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row


class DataCheckError(ValueError):
    """A data contract was broken; the message names what and where."""


def sample_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> list[Row]:
    """At most ``n`` rows, optionally the smallest by ``order_by``."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n).collect()


def raise_if_any(
    violations: DataFrame,
    describe: Callable[[list[Row]], str],
    sample: int = 5,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Raise ``DataCheckError`` when ``violations`` has a row; return it otherwise."""
    rows = sample_rows(violations, sample, order_by)
    if rows:
        raise DataCheckError(describe(rows))
    return violations


def raise_unless_all(
    results: DataFrame,
    flag: str,
    describe: Callable[[list[Row]], str],
    sample: int = 5,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Raise when any row of ``results`` has ``flag`` false or NULL."""
    failed = results.filter(~results[flag] | results[flag].isNull())
    raise_if_any(failed, describe, sample, order_by)
    return results
