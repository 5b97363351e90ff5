"""Measurement preparation as a pipeline stage that can be saved and reloaded.

The stage learns which measurements tell rows apart and each one's median and
quartile range, and keeps them with their names.  Transforming a row needs only
that row and what was learned.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.columns import aligned_numbers
from rarecast.operators.prepare import RobustScaler, RobustScalerModel, RowMedianImputer
from rarecast.operators.profile import exploded_items


class _Columns(HasInputCol, HasOutputCol):
    """A map of measurements in, an array of numbers out."""

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(inputCol="items", outputCol="features")

    def _filled(self, df: DataFrame, names: list[str]) -> DataFrame:
        """Add the numbers of the named measurements, with gaps filled by the median of the row's own."""
        out = self.getOutputCol()
        return RowMedianImputer(out).transform(df.withColumn(out, aligned_numbers(F.col(self.getInputCol()), names)))


class MeasurementPreparation(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Learn the measurements with at least two different numbers, and how to scale them."""

    @keyword_only
    def __init__(self, *, inputCol: str = "items", outputCol: str = "features"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MeasurementPreparationModel":
        values = exploded_items(df.select(F.col(self.getInputCol()).alias("items")))
        varied = values.groupBy("item").agg(F.min("value").alias("least"), F.max("value").alias("most")).filter("least < most")
        names = sorted(row["item"] for row in varied.select("item").collect())  # one for each measurement of a board test
        scaling = RobustScaler(input_col=self.getOutputCol()).fit(self._filled(df, names), len(names)) if names else None
        model = MeasurementPreparationModel()
        model._set(names=names, medians=scaling.stats["median"] if names else [], ranges=scaling.stats["iqr"] if names else [])
        return self._copyValues(model)


class MeasurementPreparationModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Prepare rows with what was learned; a row without any of the measurements has only NULLs."""

    names = Param(Params._dummy(), "names", "measurements in the order of the output", TypeConverters.toListString)
    medians = Param(Params._dummy(), "medians", "median of each measurement", TypeConverters.toListFloat)
    ranges = Param(Params._dummy(), "ranges", "quartile range of each measurement", TypeConverters.toListFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        names = self.getOrDefault("names")
        if not names:
            return df.withColumn(self.getOutputCol(), F.array().cast("array<double>"))
        scaling = RobustScalerModel({"median": self.getOrDefault("medians"), "iqr": self.getOrDefault("ranges")}, self.getOutputCol())
        return scaling.transform(self._filled(df, names))
