import warnings

import numpy as np
import pytest
from pyspark.mllib.classification import LogisticRegressionWithSGD
from pyspark.mllib.linalg import SparseVector
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql import functions as F

from rarecast.operators.skew import lookup_by_frequency

WIDTH = 50


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    out = []
    for i in range(300):
        indices = np.sort(rng.choice(WIDTH - 3, rng.integers(0, 6), replace=False)).tolist()  # the last columns stay empty
        label = float(rng.random() < (0.8 if 1 in indices or 2 in indices else 0.2))
        out.append((i, label, indices, rng.integers(1, 4, len(indices)).astype(float).tolist()))
    return out


@pytest.fixture(scope="module")
def points(spark, rows):
    return spark.createDataFrame(rows, "line_id long, label double, indices array<int>, values array<double>")


def library_fit(spark, rows, step, penalty, iterations):
    data = spark.sparkContext.parallelize([LabeledPoint(y, SparseVector(WIDTH, i, v)) for _, y, i, v in rows], 3)
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", FutureWarning)
        model = LogisticRegressionWithSGD.train(data, iterations=iterations, step=step, regParam=penalty, regType="l2",
                                                intercept=True, convergenceTol=0.0)
    return [*model.weights.toArray(), model.intercept]


def test_frequent_keys_are_not_shuffled(spark):
    # nine tenths of the rows have one of two keys, and one of these isn't in the table
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 < 6, "hot").when(F.col("id") % 10 < 9, "unknown")
                                      .otherwise((F.col("id") % 5000).cast("string")).alias("key"), "id").repartition(4)
    table = spark.range(4000).select(F.col("id").cast("string").alias("key"), "id").union(spark.createDataFrame([("hot", -1)], "key string, id long"))
    table = table.withColumnRenamed("id", "n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = lookup_by_frequency(rows, table, ["key"])
        assert joined.exceptAll(rows.join(table, "key", "left").select(joined.columns)).count() == 0 and joined.count() == 20_000
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
