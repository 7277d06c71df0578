"""End-to-end query tests on a few synthetic policies, with hand-computed expected results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fitloom.datasets import claims
from fitloom.jobs.ingest import merge_claim_deliveries
from fitloom.operators.columns import non_binary_features
from fitloom.plans import evaluation, features
from fitloom.sources.tables import SCHEMAS, arrow_table, table_path
from tests.helpers import assert_same_rows

SCHEMA = {
    "claims_train": claims.SCHEMA,
    "claims_test": claims.SCHEMA.replace("target int, ", ""),
    **SCHEMAS,
}
CODE, MEASURE = "ps_ind_01_cat", "ps_car_13"


def _write(data_dir: Path, **tables: list) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(rows, SCHEMA[name]), table_path(str(data_dir), name))
    return str(data_dir)


def _make_policy(
    *leading_values: int | None, code: int | None = 0, measure: float | None = 0.0
) -> tuple:
    """Build a policy row with every feature other than CODE and MEASURE set to 2."""
    return *leading_values, *(
        {CODE: code, MEASURE: measure}.get(name, 2) for name in claims.FEATURES
    )


@pytest.fixture(scope="module")
def recipe_dir(tmp_path_factory):
    """Write train and test tables for the feature engineering tests.

    In the training set, CODE has levels 0, 1 and 6 (median 0.5, mean 1.75), and MEASURE has mean 2 and range 4.
    """
    train = [
        _make_policy(policy_id, 0, code=code, measure=1.0 + 4 * (code == 6))
        for policy_id, code in enumerate([0, 0, 1, 6])
    ]
    test = [
        _make_policy(policy_id, code=code, measure=3.0)
        for policy_id, code in enumerate([0, 1, 2, None])
    ]
    return _write(
        tmp_path_factory.mktemp("recipe"), claims_train=train, claims_test=test
    )


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    """Write training data and a saved network whose logit is max(MEASURE, 0).

    Positive examples have logits 3 and 1; negative examples have logits 1 and 0.
    """
    cases = [(1, 3.0), (1, 1.0), (0, 1.0), (0, None), (2, 9.0)]
    return _write(
        tmp_path_factory.mktemp("model"),
        claims_train=[
            _make_policy(policy_id, target, measure=measure)
            for policy_id, (target, measure) in enumerate(cases)
        ],
        model_saves=[(1, "claim_net", 10, datetime.now(UTC), [(MEASURE, None)])],
        model_weights=[(1, tensor, 0, 0, 1.0) for tensor in ("w1", "w2", "w3")],
    )


def test_recipe_b_sums_only_active_indicators(spark, recipe_dir):
    result_df = features.feature_recipe_b(spark, recipe_dir)
    columns = (
        "features[0]",
        "features[1]",
        "ps_car_13_x_ps_reg_03",
        "median_range[0]",
        "mean_range[0]",
    )
    expected = [
        (0, -1.75 / 6, None, 0.25, -0.5, -0.25, f"{CODE}_oh_0", 0.5),
        (1, -0.75 / 6, None, 0.25, 0.5, -0.25, f"{CODE}_oh_1", 0.75),
        (2, 0.25 / 6, None, 0.25, 0.5, 0.75, "", 0.0),
        (3, -2.75 / 6, None, 0.25, -0.5, -0.25, "", 0.0),
    ]
    assert_same_rows(
        result_df.selectExpr("id", *columns, "indicators", "indicator_sum"), expected
    )


@pytest.mark.parametrize(
    ("query", "flags"),
    [
        (features.above_median_flags, [0, 1, 1, 0]),
        (features.above_mean_flags, [0, 0, 1, 0]),
    ],
)
def test_flags_require_value_strictly_above_training_statistic(
    spark, recipe_dir, query, flags
):
    expected = [
        [
            {CODE: flag, MEASURE: 1}.get(name, 0)
            for name in non_binary_features(claims.FEATURES)
        ]
        for flag in flags
    ]
    assert [
        list(row[1:]) for row in sorted(query(spark, recipe_dir).collect())
    ] == expected


def test_probability_equal_to_threshold_predicts_no_claim(spark, model_dir):
    accuracy_df = evaluation.binary_accuracy(spark, model_dir).filter(
        "threshold_pct IN (49, 50, 74, 96)"
    )
    expected = [
        (49, 2, 2, 0, 0, 0.5),
        (50, 2, 1, 1, 0, 0.75),
        (74, 1, 0, 2, 1, 0.75),
        (96, 0, 0, 2, 2, 0.5),
    ]
    assert_same_rows(accuracy_df, expected)


def test_ranking_gini_gives_half_credit_for_ties(spark, model_dir):
    assert_same_rows(
        evaluation.claim_ranking_gini(spark, model_dir), [(1, 10, 2, 2, 0.875, 0.75)]
    )


def test_feature_reliance_is_nonzero_only_for_model_input(spark, model_dir):
    baseline_loss = sum(math.log1p(math.exp(logit)) for logit in (-3, -1, 1, 0)) / 4
    probability_shift = sum(1 / (1 + math.exp(-logit)) - 0.5 for logit in (3, 1, 1)) / 4
    expected = dict.fromkeys(
        claims.FEATURES, (4, baseline_loss, baseline_loss, 0.0)
    ) | {MEASURE: (3, baseline_loss, math.log(2), probability_shift)}
    reliance_df = evaluation.claim_feature_reliance(spark, model_dir)
    assert_same_rows(
        reliance_df, [(name, *metrics) for name, metrics in expected.items()]
    )


def test_late_arriving_file_does_not_overwrite_newer_records(spark, tmp_path):
    def merge_delivery(day: int, *policies: tuple):
        lines = [
            ",".join(map(str, row)).replace("None", "")
            for row in (claims.COLUMN_TYPES, *policies)
        ]
        exported_at = datetime(2031, 3, day, tzinfo=UTC)
        rows = [
            (100 * day + i, day, "claims", exported_at, line)
            for i, line in enumerate(lines)
        ]
        delivery_path = table_path(
            _write(tmp_path / str(day), csv_lines=rows), "csv_lines"
        )
        merged_df = merge_claim_deliveries(
            spark,
            table_path(base_dir, "claims_train"),
            delivery_path,
            str(tmp_path / "merged"),
        )
        return merged_df.select("id", CODE, "outcome")

    base_dir = _write(
        tmp_path,
        claims_train=[
            _make_policy(1, 0, code=1),
            _make_policy(2, 0, code=2),
            _make_policy(2, 0, code=2),
        ],
    )
    after_newer_df = merge_delivery(
        20,
        _make_policy(1, 1, code=19),
        _make_policy(1, 1, code=None),
        _make_policy(3, 0, code=20),
    )
    after_older_df = merge_delivery(
        5,
        _make_policy(1, 0, code=5),
        _make_policy(2, 0, code=5),
        _make_policy(3, 0, code=5),
    )

    assert_same_rows(
        after_newer_df, [(1, None, "updated"), (2, 2, "kept"), (3, 20, "inserted")]
    )
    assert_same_rows(
        after_older_df, [(1, None, "kept"), (2, 5, "updated"), (3, 20, "kept")]
    )
