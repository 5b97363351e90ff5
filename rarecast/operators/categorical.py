"""Categorical click features: the (feature, value) dictionary, one-hot and hashed encodings.

Lines are kept in a wide form ``(line_id, label, feats)`` where ``feats[i]``
is the text of feature ``i``.  The dictionary is a table, never a driver-side
dict: its dense numbering is a range-partitioned global row number, and lines
look up frequent pairs apart from rare ones.  Hashing needs no dictionary and no shuffle: each line's tokens are
hashed and counted inside the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.columns import md5_mod
from rarecast.operators.ordering import global_row_number
from rarecast.operators.skew import lookup_by_frequency
from rarecast.sources.text import click_pairs

HASH_BUCKETS = 2 ** 15
# Upper bounds of the power-of-two frequency bins.
FREQUENCY_BINS = (1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024)


def distinct_features(accepted: DataFrame) -> DataFrame:
    """Distinct (feature_id, value) pairs; '' is a value like any other."""
    return click_pairs(accepted).select("feature_id", "value").distinct()


def one_hot_dictionary(accepted: DataFrame) -> DataFrame:
    """Dense index 0..n-1 over the distinct pairs, ordered by feature_id then value."""
    pairs = distinct_features(accepted)
    numbered = global_row_number(pairs, ["feature_id", "value"], name="_rn")
    return numbered.select("feature_id", "value", (F.col("_rn") - 1).alias("idx"))


def one_hot_points(accepted: DataFrame, dictionary: DataFrame, n_features: int | None = None,
                   strict: bool = False) -> DataFrame:
    """Sorted one-hot indices per line; pairs missing from the dictionary are skipped.

    With ``strict`` such a pair is an error, so that lines can't silently be
    encoded with the dictionary of other data.

    Lines with no known pair keep empty arrays.  ``num_features`` is the
    dictionary size.
    """
    size = dictionary.count() if n_features is None else n_features
    pairs = click_pairs(accepted)
    looked = lookup_by_frequency(pairs, dictionary.select("feature_id", "value", "idx"), ["feature_id", "value"])
    if strict:
        unknown = F.format_string("feature %s has no index for value '%s'", F.col("feature_id").cast("string"), F.col("value"))
        looked = looked.withColumn("idx", F.when(F.col("idx").isNull(), F.raise_error(unknown)).otherwise(F.col("idx")))
    per_line = looked.groupBy("line_id", "label").agg(F.sort_array(F.collect_set("idx")).alias("indices"))
    return per_line.select(
        "line_id", F.col("label").cast("double").alias("label"), "indices",
        F.transform("indices", lambda _: F.lit(1.0)).alias("values"),
        F.lit(size).cast("bigint").alias("num_features"))


def _tokens(feats):
    """Token of each pair: the value text followed by the feature id in decimal."""
    return F.transform(feats, lambda v, i: F.concat(v, i.cast("string")))


def _run_lengths(sorted_values, name: str):
    """``array<struct<name, n_tokens double>>`` counting equal neighbours of a sorted array."""
    first = F.array().cast(f"array<struct<{name}:int,n_tokens:double>>")
    return F.aggregate(sorted_values, first, lambda acc, b: F.when(
        (F.size(acc) > 0) & (F.element_at(acc, -1)[name] == b),
        F.concat(F.slice(acc, 1, F.size(acc) - 1),
                 F.array(F.struct(b.alias(name), (F.element_at(acc, -1)["n_tokens"] + 1.0).alias("n_tokens")))))
        .otherwise(F.concat(acc, F.array(F.struct(b.alias(name), F.lit(1.0).alias("n_tokens"))))))


def hashed_entries(feats, n_buckets: int = HASH_BUCKETS):
    """``array<struct<bucket int, n_tokens double>>``: distinct tokens counted per bucket, sorted.

    Each token is hashed once; the sorted bucket list is then run-length
    counted in a single pass.
    """
    buckets = F.transform(F.array_distinct(_tokens(feats)), lambda t: md5_mod(t, n_buckets).cast("int"))
    return _run_lengths(F.array_sort(buckets), "bucket")


def hash_features(accepted: DataFrame, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """One row per (line, bucket) with a positive token count; no shuffle."""
    e = accepted.select("line_id", F.col("label").cast("double").alias("label"),
                        F.explode(hashed_entries(F.col("feats"), n_buckets)).alias("e"))
    return e.select("line_id", "label", F.col("e.bucket").alias("bucket"), F.col("e.n_tokens").alias("n_tokens"))


def hashed_points(accepted: DataFrame, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Sparse hashed vectors as ``indices`` / ``values`` arrays per line."""
    entries = hashed_entries(F.col("feats"), n_buckets)
    return accepted.select(
        "line_id", F.col("label").cast("double").alias("label"),
        F.transform(entries, lambda e: e["bucket"]).alias("indices"),
        F.transform(entries, lambda e: e["n_tokens"]).alias("values"),
        F.lit(n_buckets).cast("bigint").alias("num_features"))


def token_buckets(accepted: DataFrame, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Every distinct token with its bucket, the smallest pair giving it, and its line count."""
    entries = F.array_sort(F.transform("feats", lambda v, i: F.struct(
        F.concat(v, i.cast("string")).alias("token"), i.cast("int").alias("feature_id"), v.alias("value"))))
    # keep the first (smallest feature_id) entry of each token within the line
    empty = F.array().cast("array<struct<token:string,feature_id:int,value:string>>")
    first = F.aggregate(entries, empty, lambda acc, e: F.when(
        (F.size(acc) > 0) & (F.element_at(acc, -1)["token"] == e["token"]), acc).otherwise(F.concat(acc, F.array(e))))
    e = accepted.select(F.explode(first).alias("e")).select("e.*")
    out = e.groupBy("token").agg(F.min(F.struct("feature_id", "value")).alias("_p"), F.count("*").alias("n_lines"))
    return out.select("token", F.col("_p.feature_id").alias("feature_id"), F.col("_p.value").alias("value"),
                      md5_mod(F.col("token"), n_buckets).cast("int").alias("bucket"), "n_lines")


def feature_cardinality(accepted: DataFrame) -> DataFrame:
    """Distinct value texts per feature (two-phase: distinct pairs, then a count), sorted by feature."""
    return distinct_features(accepted).groupBy("feature_id").agg(F.count("*").alias("n_values")).orderBy("feature_id")


def approx_feature_cardinality(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct values per feature (relative std. error ``rsd``)."""
    return click_pairs(accepted).groupBy("feature_id").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("n_values_est"))


def feature_frequency(accepted: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Lines holding each one-hot index: counted per pair first, then joined to the dictionary."""
    counts = click_pairs(accepted).groupBy("feature_id", "value").agg(F.count("*").alias("n_lines"))
    return counts.join(dictionary, ["feature_id", "value"]).select("idx", "n_lines")


def frequency_histogram(frequency: DataFrame) -> DataFrame:
    """Features per power-of-two frequency bin (bins above 1024 dropped), with natural logs."""
    n = F.col("n_lines")
    bin_expr = F.lit(None).cast("int")
    for b in reversed(FREQUENCY_BINS):
        bin_expr = F.when(n <= b, F.lit(b)).otherwise(bin_expr)
    binned = frequency.select(bin_expr.alias("bin")).where(F.col("bin").isNotNull())
    out = binned.groupBy("bin").agg(F.count("*").alias("n_features"))
    return out.select("bin", "n_features", F.log(F.col("bin").cast("double")).alias("log_bin"),
                      F.log(F.col("n_features").cast("double")).alias("log_count"))


def label_rate(accepted: DataFrame) -> DataFrame:
    """Lines, positive lines and their ratio."""
    return accepted.agg(F.count("*").alias("n_lines"), F.count_if(F.col("label") == 1).alias("n_positive")) \
        .withColumn("rate", F.col("n_positive").cast("double") / F.col("n_lines"))


def sparsity(points: DataFrame, encoding: str, d: int) -> DataFrame:
    """Stored entries and mean density of sparse vectors with dimension ``d``."""
    entries = F.size("indices")
    return points.agg(F.coalesce(F.sum(entries), F.lit(0)).cast("bigint").alias("nonzero_total"),
                      F.avg(entries / F.lit(float(d))).alias("avg_density")) \
        .select(F.lit(encoding).alias("encoding"), F.lit(d).cast("bigint").alias("d"), "nonzero_total", "avg_density")
