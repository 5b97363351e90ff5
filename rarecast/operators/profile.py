"""Profiling, cleaning and widening of measurement maps.

Profiles are computed in one pass over the exploded ``(item, raw)`` form with
partial aggregation, so each key's statistics are combined map-side before
the shuffle however many rows hold it.  The resulting key lists are bounded
by the number of distinct measurement names (hundreds), not by the number of
rows, and are the only thing brought back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.functions.columns import aligned_numbers, aligned_values, with_number

def exploded_items(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (row, key): ``item``, ``raw`` and its number ``value``."""
    # the outer form: for the plain one Spark first tests the map's size, which computes a filtered map again
    e = df.select(*keep, F.explode_outer("items").alias("item", "raw")).where(F.col("item").isNotNull())
    return with_number(e, "raw", "value")


def profile_items(runs: DataFrame) -> DataFrame:
    """Classify every key: 'string' (no numeric value), 'singleton' (one number), 'final'."""
    stats = exploded_items(runs).groupBy("item").agg(
        F.count("*").alias("n_present"),
        F.count("value").alias("n_numeric"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))
    kind = (F.when(F.col("n_numeric") == 0, F.lit("string"))
            .when(F.col("min_value") == F.col("max_value"), F.lit("singleton"))
            .otherwise(F.lit("final")))
    return stats.select("item", kind.alias("kind"), "n_present", "n_numeric", "min_value", "max_value")


def missing_value_report(runs: DataFrame) -> DataFrame:
    """Per key: rows lacking it, holding NULL, or holding unreadable text, over rows with a map."""
    with_map = runs.where(F.col("items").isNotNull())
    n_rows = with_map.agg(F.count("*").alias("n_rows"))
    per_key = exploded_items(with_map).groupBy("item").agg(
        F.count("*").alias("_present"),
        F.count_if(F.col("raw").isNull()).alias("n_null"),
        F.count_if(F.col("raw").isNotNull() & F.col("value").isNull()).alias("n_bad"))
    out = per_key.crossJoin(F.broadcast(n_rows))
    out = out.withColumn("n_absent", F.col("n_rows") - F.col("_present"))
    share = (F.col("n_absent") + F.col("n_null") + F.col("n_bad")).cast("double") / F.col("n_rows")
    return out.select("item", "n_rows", "n_absent", "n_null", "n_bad", share.alias("missing_share"))


def coerce_numeric_items(runs: DataFrame, keep: Sequence[str] = ("serial_number", "test_start_time", "hour")) -> DataFrame:
    """Long table: one row per (run, key) with the raw text and its number (NULL if unreadable)."""
    return exploded_items(runs, keep)


def key_list(df: DataFrame, column: str = "item") -> list[str]:
    """Bring the distinct keys to the driver, sorted by code point.

    Keys name the measurements of a test program; their number does not grow with the data.
    """
    rows = df.select(column).distinct().collect()
    return sorted(r[0] for r in rows if r[0] is not None)


def final_keys(profile: DataFrame) -> list[str]:
    """The keys profiled as usable numeric features, sorted."""
    return key_list(profile.where(F.col("kind") == "final"))


def item_keys(df: DataFrame) -> list[str]:
    """Every key appearing in any row's items, sorted."""
    return key_list(df.select(F.explode(F.map_keys("items")).alias("item")))


def filter_item_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the listed keys in ``items`` (values unchanged; NULL map stays NULL)."""
    keys = list(keys)
    if not keys:
        return df.withColumn("items", F.map_filter("items", lambda k, v: F.lit(False)))
    return df.withColumn("items", F.map_filter("items", lambda k, v: k.isin(keys)))


def widen_items(df: DataFrame, keys: Sequence[str], keep: Sequence[str] = (),
                keep_after: Sequence[str] = ()) -> DataFrame:
    """One string column per key (in ``keys`` order), NULL where absent; built by one select.

    Columns are built by position, never looked up by name, so keys that
    differ only by case stay distinct.  Write the result inside
    :func:`rarecast.session.case_sensitive`.
    """
    keys = list(keys)
    values = aligned_values(F.col("items"), keys)
    arr = df.select(*keep, *keep_after, values.alias("_vals"))
    return arr.select(*keep, *[F.col("_vals")[i].alias(k) for i, k in enumerate(keys)], *keep_after)


def feature_arrays(df: DataFrame, keys: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``features``: the numeric value of each key in ``keys`` order (NULL if absent or unreadable)."""
    return df.select(*keep, aligned_numbers(F.col("items"), list(keys)).alias("features"))


def key_table(spark: SparkSession, keys: Sequence[str]) -> DataFrame:
    """The key list with 0-based positions, for writing beside feature arrays."""
    return spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "position int, item string")


class FeatureCleaner:
    """Fit-and-transform cleaning of measurement maps into aligned numeric arrays.

    ``fit`` keeps the candidate keys (normally the 'final' keys of the
    profile) that hold at least one numeric value among the training rows,
    sorted by code point.  The key list is frozen: transforming any other
    rows later produces arrays of the same keys and length.
    """

    def __init__(self, candidates: Sequence[str]):
        self.candidates = sorted(set(candidates))

    def fit(self, df: DataFrame) -> "FeatureCleanerModel":
        cand = self.candidates
        if not cand:
            return FeatureCleanerModel([])
        e = exploded_items(filter_item_keys(df.select("items"), cand))
        present = e.where(F.col("value").isNotNull()).select("item").distinct()
        return FeatureCleanerModel(key_list(present))


class FeatureCleanerModel:
    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        return feature_arrays(df, self.keys, keep)

    def save(self, spark: SparkSession, path: str) -> None:
        key_table(spark, self.keys).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureCleanerModel":
        rows = spark.read.parquet(path).orderBy("position").collect()
        return cls([r["item"] for r in rows])
