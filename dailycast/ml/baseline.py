"""Median baselines: one pooled constant, or one constant per series."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailycast.ml.features import learned_median
from dailycast.operators.checks import DataCheckError
from dailycast.spec import SERIES_KEYS


class _BaselineParams(Params):
    labelCol = Param(Params._dummy(), "labelCol", "target column", typeConverter=TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output column", typeConverter=TypeConverters.toString)


class MedianBaselineModel(Model, _BaselineParams, DefaultParamsReadable, DefaultParamsWritable):
    median = Param(Params._dummy(), "median", "median training target", typeConverter=TypeConverters.toFloat)

    def __init__(self, labelCol: str = "orders", predictionCol: str = "forecast", median: float = 0.0):
        super().__init__()
        self._setDefault(labelCol="orders", predictionCol="forecast", median=0.0)
        self._set(labelCol=labelCol, predictionCol=predictionCol, median=median)

    def getMedian(self) -> float:
        return self.getOrDefault(self.median)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOrDefault(self.predictionCol), F.lit(self.getMedian()).cast("double"))


class MedianBaseline(Estimator, _BaselineParams, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts the exact median of the fitting rows' target for every row."""

    def __init__(self, labelCol: str = "orders", predictionCol: str = "forecast"):
        super().__init__()
        self._setDefault(labelCol="orders", predictionCol="forecast")
        self._set(labelCol=labelCol, predictionCol=predictionCol)

    def _fit(self, dataset: DataFrame) -> MedianBaselineModel:
        label = self.getOrDefault(self.labelCol)
        value = learned_median(dataset, label)
        if value is None:
            raise DataCheckError("no training targets to learn a median from")
        return MedianBaselineModel(label, self.getOrDefault(self.predictionCol), value)


def series_medians(train: DataFrame, label: str = "orders", series_keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Exact median of each series' training targets.

    A cleaned series has at most one row per day, so each group's buffer is
    bounded by the length of the training period."""
    return train.filter(F.col(label).isNotNull()).groupBy(*series_keys).agg(
        F.median(F.col(label).cast("double")).alias("median"))


def per_series_baseline(rows: DataFrame, medians: DataFrame, series_keys: tuple[str, ...] = SERIES_KEYS,
                        prediction_col: str = "forecast") -> DataFrame:
    """Forecast each row with its series' median; NULL for series without training rows."""
    return rows.join(medians.withColumnRenamed("median", prediction_col), list(series_keys), "left")
