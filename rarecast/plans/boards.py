"""Analyses of the first-pass cohorts: what sets returned boards apart from clean ones."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.functions.columns import aligned_numbers, double_array_literal
from rarecast.operators import prepare as P
from rarecast.operators import profile as PR
from rarecast.operators.metrics import separation_by_key
from rarecast.operators.quantiles import exact_quantiles
from rarecast.plans.cohorts import build_cohorts
from rarecast.plans.features import ROW_KEYS, fit_cleaner
from rarecast.session import fresh_path, remember, recall, write_table

# A value this many interquartile ranges outside the quartiles is unusual (Tukey's fences).
FENCE = 1.5
ROUNDING = 1e-9


def measurement_return_separation(spark: SparkSession, root: str) -> DataFrame:
    """How well each single measurement tells returned boards from clean ones (0.5: not at all)."""
    values = PR.exploded_items(build_cohorts(spark, root), ["return_label"])
    return separation_by_key(values, "item", "value", "return_label").select(
        "item", F.col("n_positive").alias("n_returned"), F.col("n_negative").alias("n_clean"), "auc")


def normal_ranges(clean: DataFrame) -> DataFrame:
    """``item, low, high``: the range of usual values of every measurement of clean boards."""
    quartiles = exact_quantiles(PR.exploded_items(clean), "item", "value", [0.25, 0.75])
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return quartiles.select("item", (q1 - FENCE * (q3 - q1)).alias("low"), (q3 + FENCE * (q3 - q1)).alias("high"))


def board_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Share of each cohort row's measurements outside the normal range of clean boards; ranges are saved."""
    cohort = build_cohorts(spark, root)
    ranges = write_table(normal_ranges(cohort.where("return_label = 0")), spark, "normal_ranges")
    # one range for each measurement name, so their number doesn't grow with the boards
    known = sorted((r["item"], r["low"], r["high"]) for r in ranges.collect())
    keys, lows, highs = zip(*known) if known else ((), (), ())
    below = F.zip_with("x", double_array_literal(lows), lambda x, low: x < low - ROUNDING)
    above = F.zip_with("x", double_array_literal(highs), lambda x, high: x > high + ROUNDING)
    rows = cohort.select(*ROW_KEYS, aligned_numbers(F.col("items"), keys).alias("x")).select(
        *ROW_KEYS, F.size(F.filter("x", lambda x: x.isNotNull())).cast("bigint").alias("n_values"),
        F.size(F.filter(F.zip_with(below, above, lambda a, b: a | b), lambda out: out)).cast("bigint").alias("n_unusual"))
    return rows.withColumn("unusual_share", F.when(F.col("n_values") > 0, F.col("n_unusual") / F.col("n_values")))


def return_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Raw factory records to a labelled table of measurements scaled to 0..1 without gaps.

    Missing measurements take the smallest scaled value, 0.  The measurement
    order, the scaling and a report of missing values are saved beside it.
    """
    cohort = build_cohorts(spark, root)
    write_table(PR.missing_value_report(cohort), spark, "training_missing_values", read_back=False)
    cleaner = fit_cleaner(spark, root, cohort)
    arrays = write_table(cleaner.transform(cohort, ROW_KEYS), spark, "training_arrays")
    scaler = P.MinMaxScaler().fit(arrays)
    scaler.save(spark, fresh_path(spark, "training_scaling"))
    scaled = scaler.transform(arrays).withColumn("features", F.transform("features", lambda x: F.coalesce(x, F.lit(0.0))))
    remember(spark, "training_measurements", root, cleaner.keys)
    return write_table(scaled, spark, "return_training_table")


def fit_clusters(rows: DataFrame, k: int, attempts: int = 20):
    """K-means over the distinct ``features`` of ``rows``, weighted by how often each occurs.

    Starting from distinct arrays gives every cluster a row of its own; should
    one lose all of its rows on the way, the next seed is tried.
    """
    points = rows.groupBy("features").agg(F.count("*").cast("double").alias("weight")) \
        .select(array_to_vector("features").alias("vector"), "weight").persist()
    try:
        for seed in range(attempts):
            model = KMeans(k=k, featuresCol="vector", weightCol="weight", predictionCol="cluster", initMode="random",
                           maxIter=1000, tol=1e-9, seed=seed).fit(points)
            if model.transform(points).select("cluster").distinct().count() == k:
                return model
        raise RuntimeError(f"no grouping into {k} clusters without an empty one in {attempts} attempts")
    finally:
        points.unpersist()


def returned_board_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Groups of returned boards with similar measurements; the centres are written by measurement name."""
    returned = return_training_table(spark, root).where("return_label = 1").drop("return_label")
    keys = recall(spark, "training_measurements", root)
    k = min(k, returned.select("features").distinct().limit(k).count())
    if k > 1:
        model = fit_clusters(returned, k)
        grouped = model.transform(returned.withColumn("vector", array_to_vector("features"))).drop("vector")
        centres = [[float(x) for x in centre] for centre in model.clusterCenters()]
    else:  # no rows, or equal ones
        grouped = returned.withColumn("cluster", F.lit(0))
        centres = [r["features"] for r in returned.select("features").limit(k).collect()]
    table = [(i, key, x) for i, centre in enumerate(centres) for key, x in zip(keys, centre)]
    write_table(spark.createDataFrame(table, "cluster int, item string, centre double"), spark, "return_cluster_centres",
                read_back=False)
    distance = F.lit(0.0)
    for i, centre in enumerate(centres):
        squares = F.zip_with("features", double_array_literal(centre), lambda x, c: (x - c) * (x - c))
        distance = F.when(F.col("cluster") == i, F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, x: a + x))).otherwise(distance)
    return grouped.select("serial_number", "fct_test_time", F.col("cluster").cast("int").alias("cluster"),
                          distance.alias("distance"))
