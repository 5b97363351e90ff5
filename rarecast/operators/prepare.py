"""Imputation, scaling and class weights for aligned feature arrays.

Each estimator's ``fit`` computes per-position statistics in one pass over
``posexplode(features)`` with partial aggregation (one group per feature
position, combined map-side).  The fitted statistics are one value per
position, so they are small, saved as a table for scoring, and applied as
literal arrays inside a single ``transform`` expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.functions.columns import array_median, double_array_literal, nan_to_null
from rarecast.operators.quantiles import exact_quantiles


def _positions(df: DataFrame, col: str) -> DataFrame:
    # the outer form: for the plain one Spark first tests the array's size, which computes the array again
    return df.select(F.posexplode_outer(col).alias("pos", "x")).where(F.col("x").isNotNull())


def _collect_stats(stats: DataFrame, names: list[str], width: int) -> dict[str, list]:
    out = {n: [None] * width for n in names}
    for row in stats.collect():
        for n in names:
            out[n][row["pos"]] = row[n]
    return out


def array_width(df: DataFrame, col: str = "features") -> int:
    """Length of the longest array."""
    w = df.agg(F.max(F.size(col))).first()[0]
    return int(w or 0)


class RowMedianImputer:
    """Fill each NULL element with the median of the same row's present elements."""

    def __init__(self, input_col: str = "features"):
        self.input_col = input_col

    def transform(self, df: DataFrame) -> DataFrame:
        c = F.col(self.input_col)
        # the median is computed once per row and paired with each element
        fill = F.array_repeat(array_median(c), F.size(c))
        return df.withColumn(self.input_col, F.zip_with(c, fill, lambda x, m: F.coalesce(x, m)))


class PositionStatsModel:
    """Per-position statistics and the element-wise expression that applies them."""

    kind = ""

    def __init__(self, stats: dict[str, list], input_col: str = "features"):
        self.stats = stats
        self.input_col = input_col

    @property
    def width(self) -> int:
        return len(next(iter(self.stats.values()))) if self.stats else 0

    def element(self, x: Column, i: Column) -> Column:
        raise NotImplementedError

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.input_col, F.transform(F.col(self.input_col), self.element))

    def stat(self, name: str, i: Column) -> Column:
        return nan_to_null(F.element_at(double_array_literal(self.stats[name]), i + 1))

    def to_table(self, spark: SparkSession) -> DataFrame:
        names = list(self.stats)
        rows = [(i, *[self.stats[n][i] for n in names]) for i in range(self.width)]
        schema = "pos int, " + ", ".join(f"{n} double" for n in names)
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, input_col: str = "features"):
        t = spark.read.parquet(path)
        names = [c for c in t.columns if c != "pos"]
        rows = t.orderBy("pos").collect()
        return cls({n: [r[n] for r in rows] for n in names}, input_col)


class ColumnImputerModel(PositionStatsModel):
    def element(self, x, i):
        return F.coalesce(x, self.stat("fill", i))


class ColumnImputer:
    """Fill each NULL at position i with the exact median (or minimum) of position i."""

    def __init__(self, strategy: str = "median", input_col: str = "features"):
        if strategy not in ("median", "min"):
            raise ValueError("strategy must be 'median' or 'min'")
        self.strategy = strategy
        self.input_col = input_col

    def fit(self, df: DataFrame) -> ColumnImputerModel:
        values = _positions(df, self.input_col)
        if self.strategy == "median":
            stats = exact_quantiles(values, "pos", "x", [0.5]).select("pos", F.col("q")[0].alias("fill"))
        else:
            stats = values.groupBy("pos").agg(F.min("x").alias("fill"))
        return ColumnImputerModel(_collect_stats(stats, ["fill"], array_width(df, self.input_col)), self.input_col)


class RobustScalerModel(PositionStatsModel):
    def element(self, x, i):
        med, iqr = self.stat("median", i), self.stat("iqr", i)
        return F.when(iqr == 0.0, x - med).otherwise((x - med) / iqr)


class RobustScaler:
    """Centre on the median and divide by the interquartile range (kept as is when it is 0).

    ``exact=True`` uses exact interpolated quartiles;
    ``exact=False`` uses ``percentile_approx`` with rank error below
    1/accuracy, for tables too large for exact per-position quantiles.
    """

    def __init__(self, exact: bool = True, accuracy: int = 10000, input_col: str = "features"):
        self.exact = exact
        self.accuracy = accuracy
        self.input_col = input_col

    def fit(self, df: DataFrame, width: int | None = None) -> RobustScalerModel:
        """``width`` is the length of the arrays; giving it saves computing them once more to find it."""
        width = array_width(df, self.input_col) if width is None else width
        values, shares = _positions(df, self.input_col), [0.25, 0.5, 0.75]
        quartiles = exact_quantiles(values, "pos", "x", shares) if self.exact else \
            values.groupBy("pos").agg(F.percentile_approx("x", shares, self.accuracy).alias("q"))
        stats = quartiles.select(
            "pos", F.col("q")[1].cast("double").alias("median"),
            (F.col("q")[2] - F.col("q")[0]).cast("double").alias("iqr"))
        return RobustScalerModel(_collect_stats(stats, ["median", "iqr"], width), self.input_col)


class StandardScalerModel(PositionStatsModel):
    def element(self, x, i):
        mean, sd = self.stat("mean", i), self.stat("sd", i)
        return F.when(x.isNull(), x).when(sd == 0.0, F.lit(0.0)).otherwise((x - mean) / sd)


class StandardScaler:
    """Population z-score per position; a constant position maps to 0."""

    def __init__(self, input_col: str = "features"):
        self.input_col = input_col

    def fit(self, df: DataFrame) -> StandardScalerModel:
        stats = _positions(df, self.input_col).groupBy("pos").agg(
            F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"))
        return StandardScalerModel(_collect_stats(stats, ["mean", "sd"], array_width(df, self.input_col)),
                                   self.input_col)


class MinMaxScalerModel(PositionStatsModel):
    def element(self, x, i):
        lo, hi = self.stat("lo", i), self.stat("hi", i)
        return F.when(x.isNull(), x).when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


class MinMaxScaler:
    """Scale each position to [0, 1] by its minimum and maximum; a constant position maps to 0."""

    def __init__(self, input_col: str = "features"):
        self.input_col = input_col

    def fit(self, df: DataFrame) -> MinMaxScalerModel:
        stats = _positions(df, self.input_col).groupBy("pos").agg(
            F.min("x").alias("lo"), F.max("x").alias("hi"))
        return MinMaxScalerModel(_collect_stats(stats, ["lo", "hi"], array_width(df, self.input_col)),
                                 self.input_col)


def balanced_weights(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """``weight = n / (c * n_label)``: each class's weights sum to n / c."""
    counts = df.groupBy(label).agg(F.count("*").alias("_n_y"))
    totals = counts.agg(F.sum("_n_y").alias("_n"), F.count("*").alias("_c"))
    per_class = counts.crossJoin(totals).select(
        label, (F.col("_n") / (F.col("_c") * F.col("_n_y"))).cast("double").alias(weight_col))
    return df.join(F.broadcast(per_class), label, "left")
