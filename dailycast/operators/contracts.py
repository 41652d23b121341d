"""Schema contracts: reject empty inputs and name missing or forbidden columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dailycast.operators.checks import DataCheckError
from dailycast.spec import REQUIRED_CALENDAR_COLUMNS, REQUIRED_UPLOAD_COLUMNS

PROBLEM_SCHEMA = "stage string, problem string, column string"


def column_problems(df: DataFrame, stage: str, required: tuple[str, ...] = (),
                    forbidden: tuple[str, ...] = (), check_empty: bool = True) -> list[tuple]:
    """Problems of one frame: empty, missing required columns, present forbidden ones."""
    problems: list[tuple] = []
    if check_empty and df.isEmpty():
        problems.append((stage, "empty", None))
    present = set(df.columns)
    problems += [(stage, "missing_column", c) for c in required if c not in present]
    problems += [(stage, "forbidden_column", c) for c in forbidden if c in present]
    return problems


def schema_problems(spark: SparkSession, uploads: DataFrame, calendar: DataFrame | None = None,
                    joined: DataFrame | None = None,
                    required_uploads: tuple[str, ...] = REQUIRED_UPLOAD_COLUMNS,
                    required_calendar: tuple[str, ...] = REQUIRED_CALENDAR_COLUMNS) -> DataFrame:
    """One row per problem, by stage: 'input', 'calendar', 'joined'."""
    problems = column_problems(uploads, "input", required_uploads)
    if calendar is not None:
        problems += column_problems(calendar, "calendar", required_calendar)
    if joined is not None:
        problems += column_problems(joined, "joined", ("day_of_week",), ("is_weekend",), check_empty=False)
    return spark.createDataFrame(problems, PROBLEM_SCHEMA)


def require_schema(df: DataFrame, stage: str, required: tuple[str, ...] = (),
                   forbidden: tuple[str, ...] = (), check_empty: bool = True) -> DataFrame:
    """Raise ``DataCheckError`` naming the columns when the frame breaks its contract."""
    problems = column_problems(df, stage, required, forbidden, check_empty)
    if problems:
        parts = []
        if any(p[1] == "empty" for p in problems):
            parts.append(f"{stage} is empty")
        missing = sorted(p[2] for p in problems if p[1] == "missing_column")
        if missing:
            parts.append(f"{stage} lacks columns {missing}")
        extra = sorted(p[2] for p in problems if p[1] == "forbidden_column")
        if extra:
            parts.append(f"{stage} must not have columns {extra}")
        raise DataCheckError("; ".join(parts))
    return df
