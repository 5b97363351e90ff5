"""Return-model training, tuning and scoring jobs.

Training rows are the undersampled return matrix (all returned rows plus a
bucketed share of clean rows), split 70/30 by board.  Feature preparation
(frozen key list, row-median imputation, robust scaling) is fitted on the
training side only; the classifier's grid search runs over three folds of the
training boards, stratified by label, and the best point is refitted on all
training rows.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.operators import metrics as MET
from rarecast.operators import models as MOD
from rarecast.operators import sampling as S
from rarecast.operators import svm as SVM
from rarecast.operators.logistic import grid_search_logistic
from rarecast.functions.columns import aligned_numbers, double_array_literal, sigmoid
from rarecast.operators import matrix as M
from rarecast.operators.prepare import RowMedianImputer
from rarecast.operators.profile import final_keys, profile_items
from rarecast.plans.features import profiled_final_keys
from rarecast.plans.returns import board_runs, build_return_matrix
from rarecast.session import fresh_path, recall, remember, write_table
from rarecast.sources import tables as T

KEEP = ["serial_number", "label"]
#: Ensemble members that are fitted side by side.
ENSEMBLE_FITS = 5


def training_split(spark: SparkSession, root: str, ratio: float = 0.1, iterative: bool = False) -> DataFrame:
    """Undersampled matrix rows with ``label`` (= y) and a 70/30 board ``split``."""
    S.validate_ratio(ratio)
    matrix, _ = build_return_matrix(spark, root)
    rows = S.undersample_slice(matrix, ratio) if iterative else S.undersample_ratio(matrix, ratio)
    rows = rows.withColumn("label", F.col("y"))
    return S.holdout_split(rows, 0.3, seed=0)


def _prepared(spark: SparkSession, root: str, train: DataFrame) -> MOD.PreparedFeatures:
    return MOD.prepare_return_features(train, profiled_final_keys(spark, root))


def _folded(train: DataFrame) -> DataFrame:
    return S.stratified_folds(train, 3, seed=0, key="serial_number", label="label")


def fit_logistic(spark: SparkSession, train: DataFrame, prepared: MOD.PreparedFeatures):
    """Grid search the balanced L1 logistic model, refit the best point on all training rows."""
    arrays = MOD.right_sized(prepared.arrays(_folded(train), ["serial_number", "label", "fold"]))
    try:
        results, best = grid_search_logistic(arrays, prepared.width)
        full = MOD.right_sized(MOD.with_balanced_weights(arrays.withColumn("features", array_to_vector("features")), "label"))
        clf = MOD.l1_logistic(best["c"], best["tol"], MOD.weight_total(full)).fit(full)
        full.unpersist()
    finally:
        arrays.unpersist()
    return MOD.ReturnModel("logistic", prepared, clf), results, best


def fit_svm(spark: SparkSession, train: DataFrame, prepared: MOD.PreparedFeatures, n_components: int = 128,
            seed: int = 7):
    """Grid search the balanced RBF-approximating SVM, calibrate it, refit the best point."""
    arrays = MOD.right_sized(prepared.arrays(_folded(train), ["serial_number", "label", "fold"]))
    try:
        results, best, fold_weights = SVM.grid_search_svm(arrays, prepared.width, n_components=n_components, seed=seed)
        w, b = MOD.rff_params(prepared.width, best["gamma"], n_components, seed)
        mapped = arrays.withColumn("features", MOD.rff_column(F.col("features"), w, b))
        margin = F.coalesce(*(F.when(F.col("fold") == fold, SVM.margin(F.col("features"), weights))
                              for fold, weights in fold_weights.items()))
        platt = MOD.platt_scaling(mapped.select("label", margin.alias("m")))
        weights = SVM.fit_best(mapped, best)
    finally:
        arrays.unpersist()
    return MOD.ReturnModel("SVM", prepared, weights, (w, b), platt), results, best


def train_return_model(spark: SparkSession, root: str, classifier: str = "logistic", ratio: float = 0.1,
                       iterative: bool = False):
    """Fit a return model; returns ``(model, split_rows, results, best)``."""
    if classifier not in ("logistic", "SVM"):
        raise ValueError("classifier must be 'logistic' or 'SVM'")
    rows = training_split(spark, root, ratio, iterative)
    rows = write_table(rows, spark, "training_rows")
    train = rows.where(F.col("split") == "train")
    prepared = _prepared(spark, root, train)
    fit = fit_logistic if classifier == "logistic" else fit_svm
    model, results, best = fit(spark, train, prepared)
    return model, rows, results, best


def split_report(model: MOD.ReturnModel, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scored rows and the per-split, per-class report."""
    scored = model.score(rows, ["serial_number", "label", "split"])
    report = MET.per_class_report(scored, "label", "prediction", group=["split"])
    return scored, report.select("split", "label", "precision", "recall", "f1", "support")


def train_l1_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Per-split, per-class quality of the tuned, class-balanced L1 logistic return model."""
    model, rows, _, _ = train_return_model(spark, root, "logistic")
    model.save(spark, fresh_path(spark, "return_model_logistic"))
    return split_report(model, rows)[1]


def train_rbf_svm(spark: SparkSession, root: str) -> DataFrame:
    """Per-split, per-class quality of the tuned, calibrated RBF-approximating SVM return model."""
    model, rows, _, _ = train_return_model(spark, root, "SVM")
    model.save(spark, fresh_path(spark, "return_model_svm"))
    return split_report(model, rows)[1]


def cv_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Mean class-1 precision of every (C, tol) point of the L1 logistic grid, best point flagged."""
    model, _, results, best = train_return_model(spark, root, "logistic")
    rows = [(r["c"], r["tol"], r["mean_precision"], r["c"] == best["c"] and r["tol"] == best["tol"])
            for r in results]
    return spark.createDataFrame(rows, "c double, tol double, mean_precision double, is_best boolean")


def sample_and_train(spark: SparkSession, root: str, classifier: str = "logistic", ratio: float = 0.1,
                     iterative: bool = False) -> DataFrame:
    """Undersample, train the chosen classifier with grid search, and report train/test quality.

    Writes the scored training rows and saves the fitted model.
    """
    model, rows, _, _ = train_return_model(spark, root, classifier, ratio, iterative)
    path = fresh_path(spark, "sample_and_train_model")
    model.save(spark, path)
    remember(spark, "sample_and_train_model", root, path)
    scored, report = split_report(model, rows)
    write_table(scored, spark, "sample_and_train_scored", read_back=False)
    return report


def score_and_report(spark: SparkSession, root: str, ratio: float = 0.01) -> DataFrame:
    """Score the 'leftover' evaluation population with the saved model; precision-recall curve.

    Writes the scored rows and the per-class report beside the curve.
    """
    if recall(spark, "sample_and_train_model", root) is None:
        sample_and_train(spark, root)
    model = MOD.ReturnModel.load(spark, recall(spark, "sample_and_train_model", root))
    matrix, _ = build_return_matrix(spark, root)
    population = S.evaluation_population(matrix, "leftover", ratio).withColumn("label", F.col("y"))
    scored = write_table(model.score(population, ["serial_number", "label"]), spark, "score_and_report_scored")
    write_table(MET.per_class_report(scored, "label", "prediction"), spark, "score_and_report_classes",
                read_back=False)
    return MET.precision_recall_curve(scored, "probability", "label")


def slice_ensemble(spark: SparkSession, root: str, members: int = 10) -> DataFrame:
    """Probabilities of return models that share the returned boards but no clean board, and their mean.

    Member b learns from the train side's returned boards and its clean boards
    of bucket b.  A member whose rows lack a class gives NULL and doesn't count
    in the mean.  Saves every member for later scoring.
    """
    matrix, _ = build_return_matrix(spark, root)
    rows = S.holdout_split(matrix.select("serial_number", "y", "bucket", "items"), 0.3, seed=0)
    rows = write_table(rows.withColumn("label", F.col("y")), spark, "ensemble_rows")
    keys = profiled_final_keys(spark, root)

    def fit(member: int) -> MOD.ReturnModel | None:
        train = S.undersample_slice(rows.where(F.col("split") == "train"), member / 100)
        if train.select("label").distinct().count() < 2:
            return None
        model, _, _ = fit_logistic(spark, train, MOD.prepare_return_features(train, keys))
        model.save(spark, fresh_path(spark, f"ensemble_member_{member}"))
        return model

    scored, probabilities = rows, [f"p_{member}" for member in range(1, members + 1)]
    for name, model in zip(probabilities, MOD.fit_many(fit, range(1, members + 1), ENSEMBLE_FITS)):
        if model is None:
            scored = scored.withColumn(name, F.lit(None).cast("double"))
        else:  # every member reads the row where it is, so no measurement is shuffled
            scored = model.score(scored, scored.columns).drop("prediction").withColumnRenamed("probability", name)
    known = F.array_compact("member_p")
    mean = F.aggregate(known, F.lit(0.0), lambda total, p: total + p) / F.nullif(F.size(known), F.lit(0))
    return write_table(scored.select("serial_number", "y", "split", F.array(*probabilities).alias("member_p"))
                       .withColumn("p", mean), spark, "ensemble_scored")


INTERCEPT = "(intercept)"


def linear_probability(rows: DataFrame, terms: list, keep: list[str]) -> DataFrame:
    """``p`` of each row's ``items`` under a logistic model given as (item, center, scale, weight) terms.

    A missing measurement takes the median of the row's present ones; a row
    without any gets the intercept alone.
    """
    intercept = float(sum(t["weight"] for t in terms if t["item"] == INTERCEPT))
    terms = sorted((t for t in terms if t["item"] != INTERCEPT), key=lambda t: t["item"])
    keys = sorted({t["item"] for t in terms})
    values = aligned_numbers(F.col("items"), keys)
    if len(keys) < len(terms):  # a measurement with several terms counts once for each
        repeats = F.array(*(F.lit(sum(t["item"] == key for t in terms)) for key in keys))
        values = F.flatten(F.zip_with(values, repeats, lambda x, n: F.array_repeat(x, n)))
    filled = RowMedianImputer("x").transform(rows.select(*keep, values.alias("x")))
    centred = F.zip_with("x", double_array_literal([t["center"] for t in terms]), lambda x, c: x - c)
    slopes = double_array_literal([t["weight"] / (t["scale"] or 1.0) for t in terms])
    parts = F.zip_with(centred, slopes, lambda x, w: x * w)
    margin = F.aggregate(parts, F.lit(intercept), lambda total, x: total + F.coalesce(x, F.lit(0.0)))
    return filled.select(*keep, F.round(sigmoid(margin), 6).alias("p"))


def score_with_given_model(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall at every threshold of the latest exported return model over all labelled boards.

    Writes the scored rows and the per-class report.  Every run is scored where
    it is read, so no measurement is shuffled; a board keeps the highest
    probability of its earliest runs.
    """
    models = T.read_table(spark, root, "return_model_terms")
    latest = models.agg(F.max("model_id").alias("model_id"))
    terms = models.join(F.broadcast(latest), "model_id").collect()  # one for each measurement name
    runs, assembly = board_runs(spark, root)
    scored = linear_probability(M.passing_runs(runs), terms, ["serial_number", "test_start_time"])
    first = F.min(F.struct("test_start_time", (-F.col("p")).alias("p")))
    boards = M.reached_assembly(scored.groupBy("serial_number").agg((-first["p"]).alias("p")), assembly)
    rows = M.label_units(boards, T.read_table(spark, root, "repair_records")).select(
        "serial_number", "y", (F.col("p") >= 0.5).cast("int").alias("prediction"), F.col("p").alias("probability"))
    rows = write_table(rows, spark, "given_model_scored")
    write_table(MET.per_class_report(rows, "y", "prediction"), spark, "given_model_classes", read_back=False)
    curve = MET.precision_recall_curve(rows, "probability", "y")
    return curve.where(F.col("recall").isNotNull())  # without returned boards only the end point is defined


def return_model_backtest(spark: SparkSession, root: str, c: float = 0.1, tol: float = 1e-4) -> DataFrame:
    """Each month, train on what was known by then, score that month's boards, compare with later returns.

    Saves every month's model and scored boards.
    """
    runs, assembly = board_runs(spark, root)
    first = F.min("add_date").alias("first_ticket")
    tickets = T.read_table(spark, root, "repair_records").groupBy("serial_number").agg(first)
    boards = M.unit_features(runs, assembly, keep_start=True).join(tickets, "serial_number", "left").select(
        "serial_number", "items", F.substring("test_start_time", 1, 7).alias("month"), "first_ticket")
    boards = write_table(boards, spark, "backtest_boards")
    months = sorted(r[0] for r in boards.select("month").distinct().collect())
    results = []
    for month in months[1:]:
        known = F.coalesce(F.col("first_ticket") < F.lit(f"{month}-01"), F.lit(False)).cast("int")
        train = boards.where(F.col("month") < month).withColumn("label", known)
        test = boards.where(F.col("month") == month).withColumn("label", F.col("first_ticket").isNotNull().cast("int"))
        sizes = [df.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first() for df in (train, test)]
        auc = None
        if 0 < sizes[0][1] < sizes[0][0]:
            prepared = MOD.prepare_return_features(train, final_keys(profile_items(train)))
            rows = MOD.right_sized(MOD.with_balanced_weights(prepared.vectors(train, KEEP), "label"))
            model = MOD.ReturnModel("logistic", prepared, MOD.l1_logistic(c, tol, MOD.weight_total(rows)).fit(rows))
            rows.unpersist()
            model.save(spark, fresh_path(spark, f"backtest_model_{month}"))
            scored = write_table(model.score(test, KEEP), spark, f"backtest_scored_{month}")
            auc = MET.area_under_roc(scored, "probability", "label")
        results.append((month, *sizes[0], *sizes[1], auc))
    return spark.createDataFrame(results, "month string, n_train bigint, n_train_returned bigint, n_test bigint, "
                                          "n_returned bigint, auc double")
