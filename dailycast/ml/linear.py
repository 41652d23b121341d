"""A linear forecast that keeps following the budget beyond the amounts seen in training."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailycast.ml.features import FEATURE_COLUMNS


def fit_linear(train: DataFrame, prepared: PipelineModel, penalty: float = 1.0, label: str = "orders", output: str = "forecast") -> PipelineModel:
    """Constant and coefficients with the least sum of squared errors plus ``penalty`` times that of squared coefficients.

    ``prepared`` holds the fitted preparation, which the returned pipeline starts with. Features keep their scale and the
    constant is free. Spark divides the squared errors by the number of rows and its penalty by the label's deviation, so
    its own parameter is set to undo both."""
    rows, deviation = train.agg(F.count(label), F.stddev_pop(label)).first()
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    regression = LinearRegression(labelCol=label, predictionCol=output, regParam=penalty * deviation / rows, standardization=False, solver="normal")
    ready = assembler.transform(prepared.transform(train))
    return PipelineModel(stages=[*prepared.stages, assembler, regression.fit(ready)])
