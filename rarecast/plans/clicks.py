"""Click-log jobs over the raw ad lines.

Scores for the evaluation jobs come from a fixed stand-in model so their
results are exact and reproducible: with ``k`` the number of non-empty
fields of a line, margin ``(k - 33) / 2`` clamped to [-20, 20].
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.functions.columns import clamp, clamped_probability
from rarecast.operators import categorical as CAT
from rarecast.operators import metrics as MET
from rarecast.operators.sampling import weighted_split as _weighted_split
from rarecast.session import write_table
from rarecast.sources import tables as T
from rarecast.sources.files import read_lines
from rarecast.sources.text import click_pairs, parse_click_lines as _parse, parse_libsvm, set_aside_count

SPLIT_WEIGHTS = (0.8, 0.1, 0.1)
SPLIT_NAMES = ("train", "validation", "test")


def accepted_lines(spark: SparkSession, root: str) -> DataFrame:
    accepted, _ = _parse(T.read_table(spark, root, "ad_log_lines"))
    return accepted


def set_aside_rejected(spark: SparkSession, root: str) -> None:
    """Write the malformed ad lines, and their count, beside the results."""
    _, rejected = _parse(T.read_table(spark, root, "ad_log_lines"))
    rejected = write_table(rejected, spark, "click_lines_rejected")
    write_table(set_aside_count(rejected), spark, "click_lines_rejected_count", read_back=False)


def parse_click_lines(spark: SparkSession, root: str) -> DataFrame:
    """Label and 39 numbered categorical fields per accepted line; rejected lines set aside with a count."""
    set_aside_rejected(spark, root)
    return click_pairs(accepted_lines(spark, root))


def click_files(spark: SparkSession, folder: str) -> DataFrame:
    """Label and fields of every click line in a folder of text files, known by file and line number.

    Malformed lines are set aside in a table of their own, with file and number.
    """
    accepted, rejected = _parse(read_lines(spark, folder), keys=("file", "line_no"))
    write_table(rejected, spark, "click_file_lines_rejected", read_back=False)
    return accepted.withColumnRenamed("feats", "features")


def split_lines(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return _weighted_split(accepted_lines(spark, root), "line_id", SPLIT_WEIGHTS, SPLIT_NAMES, seed)


def weighted_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Reproducible 80/10/10 train/validation/test split of every ad line by line_id."""
    lines = T.read_table(spark, root, "ad_log_lines")
    return _weighted_split(lines, "line_id", SPLIT_WEIGHTS, SPLIT_NAMES, seed).select("line_id", "split")


def one_hot_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Dense index over every distinct (feature_id, value) pair, ordered by feature then value."""
    return CAT.one_hot_dictionary(accepted_lines(spark, root))


def one_hot_points(spark: SparkSession, root: str) -> DataFrame:
    """Each line as a labelled sparse one-hot vector over the pair dictionary."""
    accepted = accepted_lines(spark, root)
    return CAT.one_hot_points(accepted, CAT.one_hot_dictionary(accepted))


def one_hot_points_strict(spark: SparkSession, root: str) -> DataFrame:
    """One-hot vectors in which every pair is encoded: a pair without an index fails the job."""
    accepted = accepted_lines(spark, root)
    return CAT.one_hot_points(accepted, CAT.one_hot_dictionary(accepted), strict=True)


def one_hot_strict(spark: SparkSession, root: str) -> DataFrame:
    """The dictionary positions of every line's pairs; a pair that the dictionary lacks fails the job."""
    return one_hot_points_strict(spark, root).select("line_id", "label", "indices", "num_features")


def hash_features(spark: SparkSession, root: str) -> DataFrame:
    """Each line's (feature, value) tokens hashed into 2^15 buckets with counts."""
    return CAT.hash_features(accepted_lines(spark, root))


def token_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct hashed token with its bucket and the number of lines holding it."""
    return CAT.token_buckets(accepted_lines(spark, root))


def distinct_features(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (feature_id, value) pairs of the accepted lines."""
    return CAT.distinct_features(accepted_lines(spark, root))


def feature_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values per categorical field."""
    return CAT.feature_cardinality(accepted_lines(spark, root))


def approx_feature_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct values per field, for very large logs."""
    return CAT.approx_feature_cardinality(accepted_lines(spark, root))


def feature_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Lines holding each one-hot feature."""
    accepted = accepted_lines(spark, root)
    return CAT.feature_frequency(accepted, CAT.one_hot_dictionary(accepted))


def frequency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """One-hot feature frequencies in power-of-two bins with natural logs."""
    return CAT.frequency_histogram(feature_frequency(spark, root))


def label_rate(spark: SparkSession, root: str) -> DataFrame:
    """Click-through rate of the accepted lines."""
    return CAT.label_rate(accepted_lines(spark, root))


def sparsity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stored entries and mean density of the one-hot and the hashed encoding."""
    accepted = accepted_lines(spark, root)
    dictionary = CAT.one_hot_dictionary(accepted)
    d = dictionary.count()
    one_hot = CAT.sparsity(CAT.one_hot_points(accepted, dictionary, d), "one_hot", d)
    hashed = CAT.sparsity(CAT.hashed_points(accepted), "hashed", CAT.HASH_BUCKETS)
    return one_hot.unionByName(hashed)


def stand_in_scores(accepted: DataFrame) -> DataFrame:
    """Fixed stand-in click probability: margin (k - 33) / 2 with k the non-empty fields."""
    k = F.size(F.filter("feats", lambda v: v != ""))
    margin = clamp((k - F.lit(33)).cast("double") / 2.0, -20.0, 20.0)
    return accepted.select("line_id", "label", clamped_probability(margin).alias("p"))


def scored_lines(spark: SparkSession, root: str) -> DataFrame:
    return stand_in_scores(accepted_lines(spark, root))


def row_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per-line logistic loss of the stand-in probability."""
    return MET.row_log_loss(scored_lines(spark, root))


def mean_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Mean logistic loss over all accepted lines."""
    return MET.mean_log_loss(scored_lines(spark, root))


def baseline_log_loss(spark: SparkSession, root: str) -> DataFrame:
    """Loss on each split of always predicting the training click rate."""
    return MET.baseline_log_loss(split_lines(spark, root))


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points at every distinct stand-in score."""
    return MET.roc_curve(scored_lines(spark, root))


def precision_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall points down to full recall, plus the (recall 0, precision 1) point."""
    return MET.precision_recall_curve(scored_lines(spark, root))


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """TP, FP, TN, FN of the stand-in predictions at probability 0.5."""
    return MET.confusion_counts(MET.predictions(scored_lines(spark, root)))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus the support-weighted means."""
    return MET.classification_report(MET.predictions(scored_lines(spark, root)))


def expected_positives(spark: SparkSession, root: str) -> DataFrame:
    """Sum of predicted probabilities against the actual number of clicks."""
    return MET.expected_positives(scored_lines(spark, root))


def rank_by_score(spark: SparkSession, root: str) -> DataFrame:
    """Lines ranked from the most to the least likely click."""
    return MET.rank_by_score(scored_lines(spark, root)).select("line_id", "label", "p", "rank")


def stand_in_bucket_weight_tenths(bucket):
    """Stand-in hashed weights in tenths: w_b = ((b mod 7) - 3) / 10 for bucket b."""
    return (F.pmod(bucket, F.lit(7)) - F.lit(3)).cast("double")


def hashed_margin_scores(spark: SparkSession, root: str, intercept: float = -1.0) -> DataFrame:
    """Sparse dot product of each hashed line with stand-in weights, margin and probability.

    The weights are whole tenths, so the dot product is summed in tenths
    (exact for integer token counts) and divided once, which makes it
    independent of summation order.
    """
    points = CAT.hashed_points(accepted_lines(spark, root))
    dot = MET.sparse_margin(F.col("indices"), F.col("values"), stand_in_bucket_weight_tenths) / 10.0
    margin = clamp(dot + F.lit(intercept), -20.0, 20.0)
    return points.select("line_id", dot.alias("dot"), margin.alias("margin"), clamped_probability(margin).alias("p"))


def parse_libsvm_points(spark: SparkSession, root: str) -> DataFrame:
    """LIBSVM lines as labelled sparse vectors with zero-based indices."""
    return parse_libsvm(T.read_table(spark, root, "sparse_points"))
