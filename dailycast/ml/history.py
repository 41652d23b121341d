"""Recent order level of a series as model inputs, kept in saved pipelines."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailycast.spec import SERIES_KEYS


class RecentLevels(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``mean_<n>`` for each span: the mean known orders of the series over n calendar days.

    The spans end ``delay`` days before a row's date, 2 by default: a forecast is made the evening before, when that day's
    count isn't final. So neither the day forecast nor the one before it can leak into its inputs. The rows must hold the
    series' past; a span without known orders gives NULL."""

    spans = Param(Params._dummy(), "spans", "lengths in days", typeConverter=TypeConverters.toListInt)
    delay = Param(Params._dummy(), "delay", "days between the last day used and the row's date", typeConverter=TypeConverters.toInt)

    def __init__(self, spans: list[int] | None = None, delay: int = 2):
        super().__init__()
        self._setDefault(spans=[7, 28], delay=2)
        self._set(spans=spans or [7, 28], delay=delay)

    def columns(self) -> list[str]:
        return [f"mean_{n}" for n in self.getOrDefault(self.spans)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        delay = self.getOrDefault(self.delay)
        days = Window.partitionBy(*SERIES_KEYS).orderBy(F.unix_date("date"))
        means = {f"mean_{n}": F.avg("orders").over(days.rangeBetween(1 - n - delay, -delay)) for n in self.getOrDefault(self.spans)}
        return dataset.withColumns(means)
