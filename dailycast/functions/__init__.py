"""Column expressions: text parsing, dates, labels and tolerant arithmetic.

Every helper returns a ``pyspark.sql.Column`` built from Spark's own functions,
so all of them stay inside whole-stage code generation.
"""

from dailycast.functions.text import (
    DATE_PATTERN,
    NUMBER_PATTERN,
    is_missing,
    is_number_text,
    is_valid_date_text,
    is_non_numeric_text,
    missing_or,
    parse_date,
    parse_number,
    promo_value,
    strip_ws,
    normalize_token,
)
from dailycast.functions.numeric import isclose, is_fractional, safe_divide, round_half_even, round_half_up

__all__ = [
    "DATE_PATTERN",
    "NUMBER_PATTERN",
    "is_missing",
    "is_number_text",
    "is_valid_date_text",
    "is_non_numeric_text",
    "missing_or",
    "parse_date",
    "parse_number",
    "promo_value",
    "strip_ws",
    "normalize_token",
    "isclose",
    "is_fractional",
    "safe_divide",
    "round_half_even",
    "round_half_up",
]
