"""Measurement profiling and feature preparation jobs.

Profiles run over every FCT test run; feature arrays are built for the
first-pass cohort rows in the code-point order of the profiled keys.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.operators import prepare as P
from rarecast.operators import profile as PR
from rarecast.operators.preparation import MeasurementPreparation
from rarecast.operators.sampling import bernoulli_sample as _bernoulli
from rarecast.plans.cohorts import build_cohorts
from rarecast.session import fresh_path, write_table
from rarecast.sources import tables as T

STATION = "FCT"
ROW_KEYS = ["serial_number", "fct_test_time", "return_label"]


def fct_runs(spark: SparkSession, root: str, station: str = STATION) -> DataFrame:
    runs = T.read_table(spark, root, "test_runs")
    return T.spread(runs.where(F.col("station") == station))


def profile_items(spark: SparkSession, root: str) -> DataFrame:
    """Kind of every measurement key over all FCT runs: 'string', 'singleton' or 'final'."""
    return write_table(PR.profile_items(fct_runs(spark, root)), spark, "profile_items")


def missing_value_report(spark: SparkSession, root: str) -> DataFrame:
    """How often each measurement is absent, NULL or unreadable over FCT runs with a map."""
    return PR.missing_value_report(fct_runs(spark, root))


def coerce_numeric_items(spark: SparkSession, root: str) -> DataFrame:
    """Every FCT measurement with its raw text and its number (NULL when unreadable)."""
    return PR.coerce_numeric_items(fct_runs(spark, root))


def bernoulli_sample(spark: SparkSession, root: str, fraction: float = 0.005, seed: int = 42) -> DataFrame:
    """Seeded, content-keyed half-percent sample of FCT runs."""
    sample = _bernoulli(fct_runs(spark, root), fraction, seed)
    return sample.select("serial_number", "test_start_time", "hour", "items")


def sampled_item_profile(spark: SparkSession, root: str, fraction: float = 0.005, seed: int = 42) -> DataFrame:
    """Profile of the measurement keys from a seeded sample of FCT runs (cheaper, may miss keys)."""
    return PR.profile_items(_bernoulli(fct_runs(spark, root), fraction, seed))


def profiled_final_keys(spark: SparkSession, root: str) -> list[str]:
    return PR.final_keys(PR.profile_items(fct_runs(spark, root)))


def filter_item_keys(spark: SparkSession, root: str) -> DataFrame:
    """FCT measurement maps shrunk to the profiled numeric ('final') keys."""
    keys = profiled_final_keys(spark, root)
    runs = fct_runs(spark, root).select("serial_number", "test_start_time", "hour", "items")
    return PR.filter_item_keys(runs, keys)


def feature_arrays(spark: SparkSession, root: str) -> DataFrame:
    """Cohort measurements aligned to the sorted 'final' keys as numeric arrays.

    The key list with its positions is written beside the arrays.
    """
    keys = profiled_final_keys(spark, root)
    write_table(PR.key_table(spark, keys), spark, "feature_keys", read_back=False)
    cohort = build_cohorts(spark, root)
    return write_table(PR.feature_arrays(cohort, keys, ROW_KEYS), spark, "feature_arrays")


def fit_cleaner(spark: SparkSession, root: str, cohort: DataFrame) -> PR.FeatureCleanerModel:
    model = PR.FeatureCleaner(profiled_final_keys(spark, root)).fit(cohort)
    model.save(spark, fresh_path(spark, "clean_feature_keys"))
    return model


def clean_features(spark: SparkSession, root: str) -> DataFrame:
    """Fit the cleaner on the cohort rows (keys with any numeric value), save its key list,
    and transform the same rows."""
    cohort = build_cohorts(spark, root)
    model = fit_cleaner(spark, root, cohort)
    return write_table(model.transform(cohort, ROW_KEYS), spark, "clean_features")


def impute_row_median(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing features with the median of the same row's present features."""
    return P.RowMedianImputer().transform(clean_features(spark, root))


def impute_column_median(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing features with that feature's exact median; medians saved for scoring."""
    rows = clean_features(spark, root)
    model = P.ColumnImputer("median").fit(rows)
    model.save(spark, fresh_path(spark, "column_medians"))
    return model.transform(rows)


def impute_column_min(spark: SparkSession, root: str) -> DataFrame:
    """Fill missing features with that feature's smallest observed value."""
    rows = clean_features(spark, root)
    return P.ColumnImputer("min").fit(rows).transform(rows)


def robust_scale(spark: SparkSession, root: str, exact: bool = True) -> DataFrame:
    """Centre each feature on its median and divide by its IQR; statistics saved for scoring."""
    cleaned = clean_features(spark, root)
    rows = P.RowMedianImputer().transform(cleaned)
    model = P.RobustScaler(exact=exact).fit(rows, P.array_width(cleaned))
    model.save(spark, fresh_path(spark, "robust_scale_stats" if exact else "approx_robust_scale_stats"))
    return model.transform(rows)


def approx_robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """Robust scaling with approximate quartiles for very large feature tables."""
    return robust_scale(spark, root, exact=False)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Population z-score of each feature."""
    rows = clean_features(spark, root)
    return P.StandardScaler().fit(rows).transform(rows)


def min_max_scale(spark: SparkSession, root: str) -> DataFrame:
    """Each feature scaled to [0, 1] by its observed minimum and maximum."""
    rows = clean_features(spark, root)
    return P.MinMaxScaler().fit(rows).transform(rows)


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per-row class weights that make returned and clean cohort rows weigh equally."""
    cohort = build_cohorts(spark, root)
    return P.balanced_weights(cohort.select(*ROW_KEYS), "return_label").select(*ROW_KEYS, "weight")


def prepare_new_boards(spark: SparkSession, root: str, first_new: str = "2026-03-23") -> DataFrame:
    """Prepare the cohort rows tested from ``first_new`` on with what the rows before it teach.

    The preparation is saved as a pipeline and reloaded before its use, as a
    scoring job would do.
    """
    cohort = build_cohorts(spark, root)
    path = fresh_path(spark, "measurement_preparation")
    Pipeline(stages=[MeasurementPreparation()]).fit(cohort.filter(F.col("fct_test_time") < first_new)).save(path)
    later = cohort.filter(~F.coalesce(F.col("fct_test_time") < first_new, F.lit(False)))
    return PipelineModel.load(path).transform(later).select(*ROW_KEYS, "features")
