"""Column roles, rule names and default parameters shared by every job.

A series is one product line of one shop; most operators take the series
key columns as a parameter so the same code serves one series or millions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

SERIES_KEYS: tuple[str, ...] = ("shop_id", "line_code")

# The six data fields of an upload row, in file order.
DATA_FIELDS: tuple[str, ...] = (
    "date",
    "promo",
    "planned_ad_spend_pln",
    "orders",
    "visits",
    "revenue_pln",
)
NUMERIC_FIELDS: tuple[str, ...] = ("planned_ad_spend_pln", "orders", "visits", "revenue_pln")
REQUIRED_UPLOAD_COLUMNS: tuple[str, ...] = SERIES_KEYS + DATA_FIELDS
REQUIRED_CALENDAR_COLUMNS: tuple[str, ...] = ("date", "day_of_week")

TARGET = "orders"
# Known only after the day ends, so never usable as a model input.
FORBIDDEN_FEATURES: tuple[str, ...] = ("orders", "visits", "revenue_pln")
DEFAULT_FEATURES: tuple[str, ...] = ("day_of_week", "promo", "planned_ad_spend_pln")

# Strict cleaning rules, in the order they are checked; a quarantined series
# reports the first one it breaks.
QUARANTINE_RULES: tuple[str, ...] = (
    "promo_domain",
    "date_format",
    "date_conflict",
    "budget_text",
    "budget_negative",
    "orders_text",
    "calendar_coverage",
)

SPLITS: tuple[str, ...] = ("train", "validation", "test")

# English weekday names, Monday = 0.
WEEKDAY_NAMES: tuple[str, ...] = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Feature names of the model matrix, in index order.
WEEKDAY_INDICATORS: tuple[str, ...] = tuple(f"dow_{d}" for d in range(7))
MODEL_FEATURE_NAMES: tuple[str, ...] = ("planned_ad_spend_pln",) + WEEKDAY_INDICATORS + ("promo",)


@dataclass(frozen=True)
class SplitBoundaries:
    """Chronological split: train up to ``train_end``, validation up to
    ``validation_end``, test after. Boundaries are calendar dates, so a missing
    target never moves them."""

    train_end: dt.date = dt.date(2024, 10, 31)
    validation_end: dt.date = dt.date(2025, 5, 31)


DEFAULT_SPLITS = SplitBoundaries()
