"""Parsing raw upload text into typed values without a Python UDF.

Uploads arrive as text. The rules here decide what counts as missing, what is
a number and what is a real date; everything else is left to the checks.

Each helper takes a column name (or a SQL expression) and returns a Column
built from one SQL expression string, which Spark parses in a single call;
the resulting expressions are ordinary built-ins inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction or a leading
# point, optional exponent. Applied after outer white space is stripped. The
# end is \z, as $ also matches before a final line separator such as U+2028.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Four-digit year, one- or two-digit month and day, '-' separated, nothing else.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
DATE_FORMAT = "yyyy-M-d"

# White space stripped from both ends of a value: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CHARS = " \t\n\x0b\f\r"

# Tokens that mean "no value" once stripped and lower-cased.
MISSING_TOKENS: tuple[str, ...] = ("", "nan")

# Promo tokens after stripping and lower-casing, and their values.
PROMO_TOKEN_VALUES: dict[str, int] = {"0": 0, "1": 1, "yes": 1}


def sql_literal(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ref(col: str) -> str:
    """A column name as a quoted identifier; anything else is taken as a SQL expression."""
    if col.replace("_", "").isalnum():
        return f"`{col}`"
    return f"({col})"


def strip_ws_sql(col: str) -> str:
    return f"trim(BOTH {sql_literal(WHITESPACE_CHARS)} FROM {_ref(col)})"


def normalize_token_sql(col: str) -> str:
    return f"lower({strip_ws_sql(col)})"


def is_missing_sql(col: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    listed = ", ".join(sql_literal(t) for t in tokens)
    return f"({_ref(col)} IS NULL OR {normalize_token_sql(col)} IN ({listed}))"


def is_number_text_sql(col: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    return (f"coalesce(NOT {is_missing_sql(col, tokens)} AND {strip_ws_sql(col)} RLIKE {sql_literal(NUMBER_PATTERN)}, "
            "false)")


def is_non_numeric_text_sql(col: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    return (f"coalesce(NOT {is_missing_sql(col, tokens)} AND NOT ({strip_ws_sql(col)} RLIKE "
            f"{sql_literal(NUMBER_PATTERN)}), false)")


def parse_number_sql(col: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    return f"CASE WHEN {is_number_text_sql(col, tokens)} THEN TRY_CAST({strip_ws_sql(col)} AS DOUBLE) END"


def parse_date_sql(col: str) -> str:
    return (f"CASE WHEN {_ref(col)} RLIKE {sql_literal(DATE_PATTERN)} "
            f"THEN try_to_date({_ref(col)}, {sql_literal(DATE_FORMAT)}) END")


def missing_stripped_sql(stripped: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    """Missing test for text that is already stripped."""
    listed = ", ".join(sql_literal(t) for t in tokens)
    return f"({_ref(stripped)} IS NULL OR lower({_ref(stripped)}) IN ({listed}))"


def number_stripped_sql(stripped: str) -> str:
    """Decimal-number test for text that is already stripped (NULL for NULL)."""
    return f"({_ref(stripped)} RLIKE {sql_literal(NUMBER_PATTERN)})"


def promo_value_sql(col: str) -> str:
    token = normalize_token_sql(col)
    branches = " ".join(f"WHEN {token} = {sql_literal(t)} THEN {v}" for t, v in PROMO_TOKEN_VALUES.items())
    return f"CAST(CASE {branches} END AS INT)"


def strip_ws(col: str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.expr(strip_ws_sql(col))


def normalize_token(col: str) -> Column:
    """Stripped and lower-cased text; NULL stays NULL."""
    return F.expr(normalize_token_sql(col))


def is_missing(col: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL, blank or white space only, or 'nan' in any case."""
    return F.expr(is_missing_sql(col, tokens))


def missing_or(col: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The raw text, or NULL when it is a missing marker (so all missing forms compare equal)."""
    return F.expr(f"CASE WHEN NOT {is_missing_sql(col, tokens)} THEN {_ref(col)} END")


def is_number_text(col: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Non-missing text that is a decimal number."""
    return F.expr(is_number_text_sql(col, tokens))


def is_non_numeric_text(col: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Text that is neither missing nor a number ('1d', '1 200,50', 'brak')."""
    return F.expr(is_non_numeric_text_sql(col, tokens))


def parse_number(col: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The number as a double, NULL when missing or not a number."""
    return F.expr(parse_number_sql(col, tokens))


def parse_date(col: str) -> Column:
    """The day as a DATE, NULL unless the text is a real year-month-day date.

    The pattern gate matters: the date parser alone would accept a three-digit
    month or trailing characters."""
    return F.expr(parse_date_sql(col))


def is_valid_date_text(col: str) -> Column:
    """True for text naming a real day in year-month-day form; NULL text is invalid."""
    return F.expr(f"({parse_date_sql(col)}) IS NOT NULL")


def promo_value(col: str) -> Column:
    """0 or 1 for the tokens 0, 1 and yes (after stripping and lower-casing), else NULL."""
    return F.expr(promo_value_sql(col))
