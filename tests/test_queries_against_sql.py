"""Compare every query that can be expressed in SQL against its DuckDB reference result."""

import pytest

from fitloom.plans import (
    batches,
    batches_sql,
    bookkeeping,
    bookkeeping_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    profiles,
    profiles_sql,
    scans,
    scans_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_same_rows, get_physical_plan, run_sql, written_plans

CASES = [
    (scans.csv_header_scan, scans_sql.CSV_HEADER_SCAN),
    (scans.csv_headerless_scan, scans_sql.CSV_HEADERLESS_SCAN),
    (scans.csv_wide_scan, scans_sql.CSV_WIDE_SCAN),
    (scans.csv_schema_inference, scans_sql.CSV_SCHEMA_INFERENCE),
    (scans.claims_delivery_upsert, scans_sql.CLAIMS_DELIVERY_UPSERT),
    (scans.libsvm_scan, scans_sql.LIBSVM_SCAN),
    (scans.ffm_scan, scans_sql.FFM_SCAN),
    (scans.ffm_training_file_export, scans_sql.FFM_TRAINING_FILE_EXPORT),
    (profiles.input_shape_report, profiles_sql.INPUT_SHAPE_REPORT),
    (profiles.distinct_values, profiles_sql.DISTINCT_VALUES),
    (profiles.cardinality_gate, profiles_sql.CARDINALITY_GATE),
    (profiles.column_mean_std, profiles_sql.COLUMN_MEAN_STD),
    (profiles.column_median, profiles_sql.COLUMN_MEDIAN),
    (profiles.column_range, profiles_sql.COLUMN_RANGE),
    (profiles.unseen_levels, profiles_sql.UNSEEN_LEVELS),
    (profiles.wide_column_profile, profiles_sql.WIDE_COLUMN_PROFILE),
    (features.feature_recipe_a, features_sql.FEATURE_RECIPE_A),
    (features.feature_recipe_b, features_sql.FEATURE_RECIPE_B),
    (features.assemble_features, features_sql.ASSEMBLE_FEATURES),
    (features.fill_missing, features_sql.FILL_MISSING),
    (features.one_hot_self_vocab, features_sql.ONE_HOT_SELF_VOCAB),
    (features.interaction_product, features_sql.INTERACTION_PRODUCT),
    (features.above_median_flags, features_sql.ABOVE_MEDIAN_FLAGS),
    (features.above_mean_flags, features_sql.ABOVE_MEAN_FLAGS),
    (features.zscore_normalize, features_sql.ZSCORE_NORMALIZE),
    (features.mean_range_normalize, features_sql.MEAN_RANGE_NORMALIZE),
    (features.square_log_exp_features, features_sql.SQUARE_LOG_EXP_FEATURES),
    (features.label_one_hot, features_sql.LABEL_ONE_HOT),
    (features.image_conv2d, features_sql.IMAGE_CONV2D),
    (features.image_max_pool, features_sql.IMAGE_MAX_POOL),
    (batches.head_limit, batches_sql.HEAD_LIMIT),
    (batches.row_index_chunks, batches_sql.ROW_INDEX_CHUNKS),
    (batches.cyclic_minibatches, batches_sql.CYCLIC_MINIBATCHES),
    (scoring.score_softmax_linear, scoring_sql.SCORE_SOFTMAX_LINEAR),
    (scoring.score_sigmoid_network, scoring_sql.SCORE_SIGMOID_NETWORK),
    (scoring.score_value_network, scoring_sql.SCORE_VALUE_NETWORK),
    (scoring.score_boosted_trees, scoring_sql.SCORE_BOOSTED_TREES),
    (scoring.score_ffm, scoring_sql.SCORE_FFM),
    (scoring.score_checkpoint_snapshots, scoring_sql.SCORE_CHECKPOINT_SNAPSHOTS),
    (scoring.threshold_prediction, scoring_sql.THRESHOLD_PREDICTION),
    (scoring.claim_submission_job, scoring_sql.CLAIM_SUBMISSION),
    (scoring.digit_submission_job, scoring_sql.DIGIT_SUBMISSION),
    (scoring.value_submission_job, scoring_sql.VALUE_SUBMISSION),
    (evaluation.multiclass_accuracy, evaluation_sql.MULTICLASS_ACCURACY),
    (evaluation.softmax_cross_entropy, evaluation_sql.SOFTMAX_CROSS_ENTROPY),
    (evaluation.clipped_cross_entropy, evaluation_sql.CLIPPED_CROSS_ENTROPY),
    (evaluation.digit_confusion_matrix, evaluation_sql.DIGIT_CONFUSION_MATRIX),
    (evaluation.binary_accuracy, evaluation_sql.BINARY_ACCURACY),
    (evaluation.checkpoint_log_loss, evaluation_sql.CHECKPOINT_LOG_LOSS),
    (evaluation.claim_ranking_gini, evaluation_sql.CLAIM_RANKING_GINI),
    (evaluation.claim_metrics_by_vehicle, evaluation_sql.CLAIM_METRICS_BY_VEHICLE),
    (evaluation.regression_errors, evaluation_sql.REGRESSION_ERRORS),
    (bookkeeping.model_store_roundtrip, bookkeeping_sql.MODEL_STORE_ROUNDTRIP),
    (bookkeeping.saved_input_coverage, bookkeeping_sql.SAVED_INPUT_COVERAGE),
    (bookkeeping.cost_log_merge, bookkeeping_sql.COST_LOG_MERGE),
    (bookkeeping.cost_curves, bookkeeping_sql.COST_CURVES),
    (streams.stream_claim_scoring, streams_sql.SCORED_POLICIES),
    (streams.stream_digit_file_scoring, streams_sql.CLASSIFIED_LINES),
    (streams.stream_claims_upsert, streams_sql.LATEST_POLICIES),
    (streams.stream_column_profile, streams_sql.COLUMN_PROFILE),
    (streams.stream_vocabulary, streams_sql.VOCABULARY),
    (streams.stream_hourly_cost, streams_sql.HOURLY_COST),
    (streams.stream_run_status, streams_sql.RUN_STATUS),
]

# Physical operators that do not scale: Cartesian and nested loop joins, and row-at-a-time Python UDFs.
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, tables, query, sql):
    with written_plans() as plans:
        result = query(spark, tables)
        expected = run_sql(tables, sql)

    assert result.columns == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(result, expected)
    assert not [
        operator
        for plan in [*plans, get_physical_plan(result)]
        for operator in FORBIDDEN_OPERATORS
        if operator in plan
    ]
