"""Scoring and evaluation as DataFrame jobs.

Curves are built from counts per distinct score (partial aggregation), then
cumulative sums in score order computed with range-partitioned running sums,
so no step sorts all rows in one task or on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.columns import clamped_probability, log_loss
from rarecast.operators.ordering import global_row_number, global_running_sums


def row_log_loss(scored: DataFrame, p: str = "p", label: str = "label") -> DataFrame:
    return scored.withColumn("loss", log_loss(F.col(p), F.col(label)))


def mean_log_loss(scored: DataFrame, p: str = "p", label: str = "label") -> DataFrame:
    return scored.agg(F.count("*").alias("n_lines"), F.avg(log_loss(F.col(p), F.col(label))).alias("log_loss"))


def _score_counts(scored: DataFrame, p: str, label: str) -> DataFrame:
    return scored.groupBy(F.col(p).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))


def _cumulative(scored: DataFrame, p: str, label: str) -> DataFrame:
    counts = _score_counts(scored, p, label)
    cum = global_running_sums(counts, [F.desc("threshold")], ["pos", "neg"])
    totals = scored.agg(F.count_if(F.col(label) == 1).alias("total_pos"),
                        F.count_if(F.col(label) != 1).alias("total_neg"))
    return cum.crossJoin(F.broadcast(totals))


def roc_curve(scored: DataFrame, p: str = "p", label: str = "label") -> DataFrame:
    """True and false positive rates at every distinct score (``score >= threshold``)."""
    c = _cumulative(scored, p, label)
    tpr = F.when(F.col("total_pos") > 0, F.col("cum_pos") / F.col("total_pos"))
    fpr = F.when(F.col("total_neg") > 0, F.col("cum_neg") / F.col("total_neg"))
    return c.select("threshold", tpr.cast("double").alias("tpr"), fpr.cast("double").alias("fpr"))


def precision_recall_curve(scored: DataFrame, p: str = "p", label: str = "label") -> DataFrame:
    """Precision and recall at each distinct score down to the first point of full recall,
    plus a final point with precision 1, recall 0 and a NULL threshold."""
    c = _cumulative(scored, p, label)
    lowest_positive = scored.where(F.col(label) == 1).agg(F.min(p).alias("_t_full"))
    c = c.crossJoin(F.broadcast(lowest_positive))
    keep = F.col("_t_full").isNull() | (F.col("threshold") >= F.col("_t_full"))
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    recall = F.when(F.col("total_pos") > 0, F.col("cum_pos") / F.col("total_pos"))
    curve = c.where(keep).select("threshold", precision.cast("double").alias("precision"),
                                 recall.cast("double").alias("recall"))
    spark = scored.sparkSession
    last = spark.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return curve.unionByName(last)


def area_under_roc(scored: DataFrame, p: str = "p", label: str = "label") -> float | None:
    """Area under the ROC curve (ties counted half), from per-score counts."""
    c = _cumulative(scored, p, label)
    prev_pos = F.col("cum_pos") - F.col("pos")
    row = c.agg(F.sum(F.col("neg") * (prev_pos + F.col("pos") / 2.0)).alias("s"),
                F.first("total_pos").alias("tp"), F.first("total_neg").alias("tn")).first()
    if not row or not row["tp"] or not row["tn"]:
        return None
    return float(row["s"]) / (row["tp"] * row["tn"])


def separation_by_key(df: DataFrame, key: str, value: str, label: str) -> DataFrame:
    """``key, n_positive, n_negative, auc`` over the rows with a value; every key gets a row.

    ``auc`` is the share of (positive, negative) pairs in which the positive
    row has the greater value, equal values counting half; NULL without pairs.
    """
    known = F.col(value).isNotNull()
    counts = df.groupBy(F.col(key).alias("_key"), F.col(value).alias("_value")).agg(
        F.count_if(known & (F.col(label) == 1)).alias("pos"), F.count_if(known & (F.col(label) == 0)).alias("neg"))
    running = global_running_sums(counts, ["_key", "_value"], ["neg"])
    # twice the negatives below each positive, still counting those of earlier keys
    below = 2 * F.col("cum_neg") - F.col("neg")
    sums = running.groupBy(F.col("_key").alias(key)).agg(
        F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"),
        F.sum(F.col("pos").cast("decimal(19,0)") * below).alias("_won"), F.min(F.col("cum_neg") - F.col("neg")).alias("_earlier"))
    won = F.col("_won") - 2 * F.col("n_positive").cast("decimal(19,0)") * F.col("_earlier")
    pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return sums.select(key, "n_positive", "n_negative", F.when(pairs > 0, won.cast("double") / (2 * pairs)).alias("auc"))


def predictions(scored: DataFrame, p: str = "p", threshold: float = 0.5) -> DataFrame:
    return scored.withColumn("prediction", (F.col(p) >= threshold).cast("int"))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    y, yhat = F.col(label), F.col(prediction)
    return scored.agg(F.count_if((yhat == 1) & (y == 1)).alias("tp"), F.count_if((yhat == 1) & (y == 0)).alias("fp"),
                      F.count_if((yhat == 0) & (y == 0)).alias("tn"), F.count_if((yhat == 0) & (y == 1)).alias("fn"))


def per_class_report(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     group: Sequence[str] = (), classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Precision, recall, F1 and support per class, plus a support-weighted row with NULL label.

    Each measure is 0 when its denominator is 0.  One aggregation per group.
    """
    y, yhat = F.col(label), F.col(prediction)
    aggs = []
    for c in classes:
        aggs += [F.count_if((y == c) & (yhat == c)).alias(f"tp{c}"), F.count_if(yhat == c).alias(f"pred{c}"),
                 F.count_if(y == c).alias(f"sup{c}")]
    counts = scored.groupBy(*group).agg(*aggs)

    def safe(num, den):
        return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))

    rows = []
    for c in classes:
        pr = safe(F.col(f"tp{c}"), F.col(f"pred{c}"))
        rc = safe(F.col(f"tp{c}"), F.col(f"sup{c}"))
        f1 = F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))
        rows.append(counts.select(*group, F.lit(c).cast("int").alias("label"), pr.alias("precision"),
                                  rc.alias("recall"), f1.alias("f1"), F.col(f"sup{c}").alias("support")))
    per_class = rows[0]
    for r in rows[1:]:
        per_class = per_class.unionByName(r)
    weighted = per_class.groupBy(*group).agg(
        F.lit(None).cast("int").alias("label"),
        *[safe(F.sum(F.col(m) * F.col("support")), F.sum("support")).alias(m) for m in ("precision", "recall", "f1")],
        F.sum("support").cast("bigint").alias("support"))
    return per_class.unionByName(weighted)


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class report with class names '0', '1' and 'weighted avg'."""
    r = per_class_report(scored, label, prediction)
    name = F.coalesce(F.col("label").cast("string"), F.lit("weighted avg"))
    return r.select(name.alias("class_name"), "precision", "recall", "f1", "support")


def expected_positives(scored: DataFrame, p: str = "p", label: str = "label") -> DataFrame:
    return scored.agg(F.sum(p).alias("expected"), F.count_if(F.col(label) == 1).alias("actual"),
                      F.count("*").alias("n_lines"))


def rank_by_score(scored: DataFrame, p: str = "p", key: str = "line_id") -> DataFrame:
    """``rank`` 1..n by score descending, ties by key ascending."""
    return global_row_number(scored, [F.desc(p), F.asc(key)], name="rank")


def baseline_log_loss(split_lines: DataFrame, label: str = "label", train_name: str = "train",
                      eps: float = 1e-11) -> DataFrame:
    """Loss per split of always predicting the training split's positive rate."""
    per_split = split_lines.groupBy("split").agg(F.count("*").alias("n_lines"),
                                                 F.count_if(F.col(label) == 1).alias("n_positive"))
    rate = per_split.where(F.col("split") == train_name).select(
        (F.col("n_positive").cast("double") / F.col("n_lines")).alias("train_rate"))
    out = per_split.crossJoin(F.broadcast(rate))
    r = F.col("train_rate")
    q = F.when(r == 0.0, F.lit(eps)).when(r == 1.0, F.lit(1.0 - eps)).otherwise(r)
    loss = -(F.col("n_positive") * F.log(q) + (F.col("n_lines") - F.col("n_positive")) * F.log(1.0 - q)) \
        / F.col("n_lines")
    return out.select("split", "n_lines", "n_positive", "train_rate", loss.alias("log_loss"))


def sparse_margin(indices, values, weight_of, intercept: float | None = None):
    """Dot product of a sparse vector with weights given by ``weight_of(index)`` plus an intercept."""
    terms = F.transform(indices, lambda ix, i: F.element_at(values, i + 1).cast("double") * weight_of(ix))
    dot = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    return dot if intercept is None else dot + F.lit(intercept)


def probability(margin, bound: float = 20.0):
    return clamped_probability(margin, bound)
