"""Reproducible sampling, buckets and splits.

Every draw is a pure function of a key (or of the row's own content) and a
salted seed, so it survives reruns, repartitioning, executor loss and
row-order changes.  Different salts keep buckets, splits and folds
independent of one another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.columns import keyed_bucket, keyed_uniform, map_fingerprint

SPLIT_SALT = "split"
HOLDOUT_SALT = "holdout"
SAMPLE_SALT = "sample"
FOLD_SALT = "fold"


def assign_buckets(units: DataFrame, seed: int = 42, key: str = "serial_number") -> DataFrame:
    """One row per distinct board with its bucket 1..100."""
    return units.select(key).distinct().withColumn("bucket", keyed_bucket(f"bucket:{seed}", F.col(key)))


def row_content_key(df: DataFrame) -> Column:
    """Text key made of the whole row's content; exact repeats share it."""
    parts = []
    for field in df.schema.fields:
        col = F.col(field.name)
        if field.dataType.typeName() == "map":
            parts.append(map_fingerprint(col).cast("string"))
        else:
            parts.append(F.coalesce(F.to_json(F.struct(col.alias("v"))), F.lit("")))
    return F.concat_ws("\u0001", *parts)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by the seed and the row's content.

    Unlike ``DataFrame.sample`` the decision does not depend on partitioning,
    so reruns and retried tasks keep exactly the same rows; exact repeats are
    kept or dropped together.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    u = keyed_uniform(f"{SAMPLE_SALT}:{seed}", row_content_key(df))
    return df.where(u < F.lit(fraction))


def weighted_split(df: DataFrame, key: str, weights: Sequence[float], names: Sequence[str],
                   seed: int = 42, salt: str = SPLIT_SALT) -> DataFrame:
    """Add ``split``: each key falls in exactly one part, with shares close to ``weights``."""
    if len(weights) != len(names) or not weights:
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = keyed_uniform(f"{salt}:{seed}", F.col(key))
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return df.withColumn("split", expr)


def holdout_split(df: DataFrame, test_size: float = 0.3, seed: int = 0,
                  key: str = "serial_number") -> DataFrame:
    """``split`` 'train' / 'test' by board, so all rows of a board land on one side."""
    return weighted_split(df, key, [1.0 - test_size, test_size], ["train", "test"], seed, HOLDOUT_SALT)


def stratified_folds(df: DataFrame, n_folds: int = 3, seed: int = 0, key: str = "serial_number",
                     label: str = "y") -> DataFrame:
    """``fold`` 0..n-1 per board, balanced within each class.

    Boards of each class are ranked by a keyed hash and dealt round-robin,
    so every fold holds a share of each class (at least one positive when
    there are at least ``n_folds`` positive boards).  Only the (board, label)
    pairs are ranked: one row per board, spread over range partitions.
    """
    boards = df.groupBy(key).agg(F.max(label).alias("_cls"))
    u = keyed_uniform(f"{FOLD_SALT}:{seed}", F.col(key))
    from rarecast.operators.ordering import global_row_number
    ranked = global_row_number(boards.withColumn("_u", u), ["_cls", "_u", key])
    # the rank restarts per class: subtract the class's first rank
    first = ranked.groupBy("_cls").agg(F.min("_rn").alias("_first"))
    folds = ranked.join(F.broadcast(first), "_cls").select(
        key, (F.pmod(F.col("_rn") - F.col("_first"), F.lit(n_folds))).cast("int").alias("fold"))
    return df.join(folds, key)


def validate_ratio(ratio: float) -> int:
    """Check that ``ratio`` is one of 0.01, 0.02, ..., 1.00 and return ``round(100 * ratio)``."""
    k = round(ratio * 100)
    if not 1 <= k <= 100 or abs(ratio * 100 - k) > 1e-6:
        raise ValueError(f"ratio must be one of 0.01, 0.02, ..., 1.00, not {ratio!r}")
    return k


def sample_buckets(matrix: DataFrame, buckets: Sequence[int]) -> DataFrame:
    """Rows of either class whose bucket is in ``buckets``."""
    return matrix.where(F.col("bucket").isin(list(buckets)))


def sample_negatives(matrix: DataFrame, buckets: Sequence[int], with_positives: bool = True) -> DataFrame:
    """Negatives in ``buckets``, plus every positive when ``with_positives``."""
    cond = (F.col("y") == 0) & F.col("bucket").isin(list(buckets))
    if with_positives:
        cond = cond | (F.col("y") == 1)
    return matrix.where(cond)


def undersample_ratio(matrix: DataFrame, ratio: float) -> DataFrame:
    """All positives plus negatives in buckets 1..round(100 * ratio)."""
    k = validate_ratio(ratio)
    return matrix.where((F.col("y") == 1) | ((F.col("y") == 0) & (F.col("bucket") <= k)))


def undersample_slice(matrix: DataFrame, ratio: float) -> DataFrame:
    """All positives plus negatives of the single bucket round(100 * ratio)."""
    k = validate_ratio(ratio)
    return matrix.where((F.col("y") == 1) | ((F.col("y") == 0) & (F.col("bucket") == k)))


EVALUATION_MODES = ("all", "validate", "leftover")


def evaluation_population(matrix: DataFrame, mode: str, ratio: float = 0.01) -> DataFrame:
    """Rows a trained return model is evaluated on.

    'all': every row.  'validate': the undersampled training population for
    ``ratio``.  'leftover': rows of either class with bucket above
    round(100 * ratio); it may contain positives a model trained on, so it is
    not a holdout.
    """
    k = validate_ratio(ratio)
    if mode == "all":
        return matrix
    if mode == "validate":
        return undersample_ratio(matrix, ratio)
    if mode == "leftover":
        return matrix.where(F.col("bucket") > k)
    raise ValueError(f"unknown evaluation mode {mode!r}; use one of {EVALUATION_MODES}")
