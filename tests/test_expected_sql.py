"""Each fully determined job against its expected-result SQL in DuckDB, on small and odd tables."""

import pytest

from compare import diff, duckdb_rows
from rarecast.plans import boards, clicks, cohorts, expected_sql, features, history, io, returns, training

CASES = [
    (history.board_timeline, history.BOARD_TIMELINE_SQL),
    (history.repair_serial_audit, history.REPAIR_SERIAL_AUDIT_SQL),
    (returns.scan_assembly_stage, expected_sql.SCAN_ASSEMBLY_STAGE_SQL),
    (returns.scan_station_history, expected_sql.SCAN_STATION_HISTORY_SQL),
    (returns.scan_repairs, expected_sql.SCAN_REPAIRS_SQL),
    (cohorts.triage_repairs, expected_sql.TRIAGE_REPAIRS_SQL),
    (returns.top_return_symptoms, expected_sql.TOP_RETURN_SYMPTOMS_SQL),
    (returns.return_matrix_without_items, expected_sql.RETURN_MATRIX_WITHOUT_ITEMS_SQL),
    (returns.return_rate_by_age, expected_sql.RETURN_RATE_BY_AGE_SQL),
    (training.score_with_given_model, expected_sql.GIVEN_MODEL_CURVE_SQL),
    (boards.measurement_return_separation, expected_sql.MEASUREMENT_RETURN_SEPARATION_SQL),
    (boards.board_anomalies, expected_sql.BOARD_ANOMALIES_SQL),
    (clicks.one_hot_strict, expected_sql.ONE_HOT_STRICT_SQL),
    (returns.select_target, expected_sql.SELECT_TARGET_SQL),
    (returns.sample_negatives, expected_sql.SAMPLE_NEGATIVES_SQL),
    (returns.undersample_ratio, expected_sql.UNDERSAMPLE_RATIO_SQL),
    (returns.undersample_slice, expected_sql.UNDERSAMPLE_SLICE_SQL),
    (returns.evaluation_population, expected_sql.EVALUATION_POPULATION_SQL),
    (returns.assign_buckets, expected_sql.ASSIGN_BUCKETS_SQL),
    (returns.holdout_split, expected_sql.HOLDOUT_SPLIT_SQL),
    (cohorts.cohort_stage_counts, expected_sql.COHORT_STAGE_COUNTS_SQL),
    (cohorts.parse_fct_extract_lines, expected_sql.PARSE_FCT_EXTRACT_SQL),
    (cohorts.item_count_audit, expected_sql.ITEM_COUNT_AUDIT_SQL),
    (cohorts.repairs_in_cohort, expected_sql.REPAIRS_IN_COHORT_SQL),
    (cohorts.return_details, expected_sql.RETURN_DETAILS_SQL),
    (features.balanced_weights, expected_sql.BALANCED_WEIGHTS_SQL),
    (features.profile_items, expected_sql.PROFILE_ITEMS_SQL),
    (features.coerce_numeric_items, expected_sql.COERCE_NUMERIC_ITEMS_SQL),
    (features.missing_value_report, expected_sql.MISSING_VALUE_REPORT_SQL),
    (io.test_log_extract, expected_sql.TEST_LOG_EXTRACT_SQL),
    (io.validate_test_runs, expected_sql.VALIDATE_TEST_RUNS_SQL),
    (clicks.parse_click_lines, expected_sql.PARSE_CLICK_LINES_SQL),
    (clicks.weighted_split, expected_sql.WEIGHTED_SPLIT_SQL),
    (clicks.distinct_features, expected_sql.DISTINCT_FEATURES_SQL),
    (clicks.one_hot_dictionary, expected_sql.ONE_HOT_DICTIONARY_SQL),
    (clicks.one_hot_points, expected_sql.ONE_HOT_POINTS_SQL),
    (clicks.feature_cardinality, expected_sql.FEATURE_CARDINALITY_SQL),
    (clicks.feature_frequency, expected_sql.FEATURE_FREQUENCY_SQL),
    (clicks.frequency_histogram, expected_sql.FREQUENCY_HISTOGRAM_SQL),
    (clicks.label_rate, expected_sql.LABEL_RATE_SQL),
    (clicks.hash_features, expected_sql.HASH_FEATURES_SQL),
    (clicks.token_buckets, expected_sql.TOKEN_BUCKETS_SQL),
    (clicks.sparsity_summary, expected_sql.SPARSITY_SUMMARY_SQL),
    (clicks.row_log_loss, expected_sql.ROW_LOG_LOSS_SQL),
    (clicks.mean_log_loss, expected_sql.MEAN_LOG_LOSS_SQL),
    (clicks.baseline_log_loss, expected_sql.BASELINE_LOG_LOSS_SQL),
    (clicks.roc_curve, expected_sql.ROC_CURVE_SQL),
    (clicks.precision_recall_curve, expected_sql.PRECISION_RECALL_CURVE_SQL),
    (clicks.confusion_counts, expected_sql.CONFUSION_COUNTS_SQL),
    (clicks.classification_report, expected_sql.CLASSIFICATION_REPORT_SQL),
    (clicks.expected_positives, expected_sql.EXPECTED_POSITIVES_SQL),
    (clicks.rank_by_score, expected_sql.RANK_BY_SCORE_SQL),
    (clicks.hashed_margin_scores, expected_sql.HASHED_MARGIN_SCORES_SQL),
    (clicks.parse_libsvm_points, expected_sql.PARSE_LIBSVM_POINTS_SQL),
]


def _check(spark, root, job, sql):
    df = job(spark, root)
    rows = df.collect()
    cols, expected = duckdb_rows(sql, root)
    assert df.columns == cols
    problem = diff(rows, expected)
    assert not problem, problem


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_small_tables(spark, small_root, job, sql):
    _check(spark, small_root, job, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_root, job, sql):
    _check(spark, odd_root, job, sql)
