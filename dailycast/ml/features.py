"""Feature preparation as Spark ML estimators that save and load with a ``PipelineModel``.

* ``MedianImputer`` learns the exact median of a column from the fitting rows
  (or, opt-in, an approximate one) and fills NULLs with it; zero stays zero.
* ``WeekdayIndicators`` learns which weekdays occur in the fitting rows and
  emits one 0/1 column per weekday; an unseen weekday gives all zeros.

Both models are plain column expressions at transform time, so scoring stays
inside whole-stage code generation and never shuffles.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailycast.operators.checks import DataCheckError
from dailycast.operators.ordered import exact_median
from dailycast.spec import FORBIDDEN_FEATURES, MODEL_FEATURE_NAMES, WEEKDAY_INDICATORS

FEATURE_COLUMNS: tuple[str, ...] = ("budget_imputed",) + WEEKDAY_INDICATORS + ("promo",)


def leakage_report(features: list[str] | tuple[str, ...],
                   forbidden: tuple[str, ...] = FORBIDDEN_FEATURES) -> list[tuple[str, bool]]:
    """(feature, allowed) for each requested feature."""
    return [(f, f not in forbidden) for f in features]


def validate_features(features: list[str] | tuple[str, ...], forbidden: tuple[str, ...] = FORBIDDEN_FEATURES) -> None:
    """Raise naming the forbidden features, sorted, when any is requested."""
    bad = sorted({f for f in features if f in forbidden})
    if bad:
        raise DataCheckError(f"features known only after the day ends cannot be used: {bad}")


class _HasInOut(Params):
    inputCol = Param(Params._dummy(), "inputCol", "input column", typeConverter=TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "output column", typeConverter=TypeConverters.toString)

    def getInputCol(self) -> str:
        return self.getOrDefault(self.inputCol)

    def getOutputCol(self) -> str:
        return self.getOrDefault(self.outputCol)


class MedianImputerModel(Model, _HasInOut, DefaultParamsReadable, DefaultParamsWritable):
    median = Param(Params._dummy(), "median", "learned fill value", typeConverter=TypeConverters.toFloat)
    flagCol = Param(Params._dummy(), "flagCol", "optional column flagging filled rows", typeConverter=TypeConverters.toString)

    def __init__(self, inputCol: str = "planned_ad_spend_pln", outputCol: str = "budget_imputed",
                 median: float = 0.0, flagCol: str = ""):
        super().__init__()
        self._setDefault(inputCol="planned_ad_spend_pln", outputCol="budget_imputed", median=0.0, flagCol="")
        self._set(inputCol=inputCol, outputCol=outputCol, median=median, flagCol=flagCol)

    def getMedian(self) -> float:
        return self.getOrDefault(self.median)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        c = F.col(self.getInputCol()).cast("double")
        out = dataset.withColumn(self.getOutputCol(), F.coalesce(c, F.lit(self.getMedian())))
        flag = self.getOrDefault(self.flagCol)
        if flag:
            out = out.withColumn(flag, c.isNull())
        return out


class MedianImputer(Estimator, _HasInOut, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the median of ``inputCol`` over the fitting rows.

    Exact by default (mean of the two middle values for an even count). With
    ``relativeError > 0`` it uses Spark's approximate percentile instead, for
    training sets too large for an exact median."""

    relativeError = Param(Params._dummy(), "relativeError", "0 for exact, else approximate",
                          typeConverter=TypeConverters.toFloat)
    flagCol = Param(Params._dummy(), "flagCol", "optional column flagging filled rows", typeConverter=TypeConverters.toString)

    def __init__(self, inputCol: str = "planned_ad_spend_pln", outputCol: str = "budget_imputed",
                 relativeError: float = 0.0, flagCol: str = ""):
        super().__init__()
        self._setDefault(inputCol="planned_ad_spend_pln", outputCol="budget_imputed", relativeError=0.0, flagCol="")
        self._set(inputCol=inputCol, outputCol=outputCol, relativeError=relativeError, flagCol=flagCol)

    def _fit(self, dataset: DataFrame) -> MedianImputerModel:
        value = learned_median(dataset, self.getInputCol(), self.getOrDefault(self.relativeError))
        if value is None:
            raise DataCheckError(f"no non-NULL {self.getInputCol()} to learn a median from")
        return MedianImputerModel(self.getInputCol(), self.getOutputCol(), value, self.getOrDefault(self.flagCol))


def learned_median(df: DataFrame, col: str, relative_error: float = 0.0) -> float | None:
    """The median of the non-NULL values; with ``relative_error`` an approximate one from a single pass."""
    if not relative_error:
        return exact_median(df, col)
    accuracy = max(1, int(round(1.0 / relative_error)))
    found = df.agg(F.percentile_approx(F.col(col).cast("double"), 0.5, accuracy)).first()[0]
    return None if found is None else float(found)


class WeekdayIndicatorsModel(Model, _HasInOut, DefaultParamsReadable, DefaultParamsWritable):
    categories = Param(Params._dummy(), "categories", "weekday codes seen at fit, JSON list",
                       typeConverter=TypeConverters.toString)

    def __init__(self, inputCol: str = "day_of_week", categories: str = "[]"):
        super().__init__()
        self._setDefault(inputCol="day_of_week", outputCol="", categories="[]")
        self._set(inputCol=inputCol, categories=categories)

    def getCategories(self) -> list[int]:
        return list(json.loads(self.getOrDefault(self.categories)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        seen = set(self.getCategories())
        day = F.col(self.getInputCol()).cast("int")
        cols = {
            name: (F.when(day == d, F.lit(1.0)).otherwise(F.lit(0.0)) if d in seen else F.lit(0.0))
            for d, name in enumerate(WEEKDAY_INDICATORS)
        }
        return dataset.withColumns(cols)


class WeekdayIndicators(Estimator, _HasInOut, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the weekday codes present in the fitting rows (at most seven values)."""

    def __init__(self, inputCol: str = "day_of_week"):
        super().__init__()
        self._setDefault(inputCol="day_of_week", outputCol="")
        self._set(inputCol=inputCol)

    def _fit(self, dataset: DataFrame) -> WeekdayIndicatorsModel:
        row = dataset.agg(F.sort_array(F.collect_set(F.col(self.getInputCol()).cast("int"))).alias("c")).first()
        cats = [int(v) for v in (row["c"] or []) if 0 <= int(v) <= 6]
        return WeekdayIndicatorsModel(self.getInputCol(), json.dumps(cats))


def feature_names() -> tuple[str, ...]:
    """Names of the nine model features, in index order."""
    return MODEL_FEATURE_NAMES
