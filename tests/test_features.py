"""Tests for profiling, vocabularies and recipes on small tables with known results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.datasets import claims
from fitloom.operators import columns, features, profiling
from fitloom.operators.recipes import IndicatorRecipe, ScaledRecipe
from fitloom.operators.vocabulary import Vocabulary
from fitloom.plans import profiles
from fitloom.sources.tables import create_dataframe
from tests.helpers import assert_same_rows, read_arrow_table


@pytest.mark.parametrize(("bound", "kept"), [(20, [3, 6, 7, 19]), (7, [3, 6])])
def test_cardinality_bounds_are_exclusive(spark, bound, kept):
    df = spark.range(400).selectExpr(
        *[f"id * {n} div 400 AS c{n}" for n in (2, 3, 6, 7, 19, 20, 400)]
    )
    indicators = Vocabulary.fit(df, df.columns, bound).indicators
    assert [indicator.feature for indicator in indicators] == [
        f"c{n}" for n in kept for _ in range(n)
    ]


def test_indicators_are_named_by_level_and_ignore_unseen_values(spark):
    schema = "c int, d double"
    train_df = create_dataframe(spark, [(2, 1e-7), (-1, -0.0), (0, 1e21)], schema)
    result = Vocabulary.fit(train_df, train_df.columns).encode(
        create_dataframe(spark, [(0, 0.0), (9, None)], schema)
    )

    assert result.columns[2:] == [
        "c_-1",
        "c_0",
        "c_2",
        "d_0.0",
        "d_0.0000001",
        "d_1000000000000000000000.0",
    ]
    assert {data_type for _, data_type in result.dtypes[2:]} == {"tinyint"}
    assert_same_rows(result, [(0, 0.0, 0, 1, 0, 1, 0, 0), (9, None, 0, 0, 0, 0, 0, 0)])


def test_medians_and_scaling_match_known_values(spark):
    df = create_dataframe(spark, [(1, 5), (2, 5), (3, 5), (10, 5)], "x int, same int")
    mean_range_df = features.rescale(df, features.fit_mean_range(df, df.columns))
    zscore_df = features.rescale(df, features.fit_zscore(df, df.columns))

    assert features.fit_medians(df, ["x"]) == {"x": 2.5}
    assert_same_rows(mean_range_df, [(value / 9, None) for value in (-3, -2, -1, 6)])
    assert_same_rows(
        zscore_df, [(value / math.sqrt(50 / 3), None) for value in (-3, -2, -1, 6)]
    )


@pytest.mark.parametrize(("fill", "expected"), [(True, 3), (False, 2)])
def test_sentinel_count_includes_nulls_only_when_filled(spark, fill, expected):
    df = create_dataframe(
        spark, [(-1, 3, -1.0, None)], "a int, b int, c double, d float"
    )
    transformed_df = IndicatorRecipe.fit(df, df.columns, fill=fill).transform(df)

    assert transformed_df.dtypes[:4] == df.dtypes
    assert transformed_df.first()[features.SENTINEL_COUNT] == expected


def test_recipe_save_load_round_trip(spark, tmp_path):
    df = spark.range(40).selectExpr(
        "int(id % 4) AS a", "id / 8 AS b", "int(id % 2) AS c_bin", "double(NULL) AS d"
    )
    for recipe in (
        IndicatorRecipe.fit(df, df.columns),
        ScaledRecipe.fit(df, df.columns, ("a", "b")),
    ):
        recipe.save(spark, str(tmp_path))
        assert type(recipe).load(spark, str(tmp_path)) == recipe
        assert recipe.transform(df).columns == recipe.columns


def test_feature_column_selection_and_validation(spark):
    df = create_dataframe(spark, [], "id string, target int, a int, b double")

    assert columns.feature_columns(df, roles=[0, 1, "b"]) == ["a"]
    assert columns.feature_names(df.select(columns.feature_vector(df, ["b", "a"]))) == [
        "b",
        "a",
    ]
    with pytest.raises(TypeError, match="must be numeric: id"):
        columns.feature_columns(df, roles=["target"])
    with pytest.raises(ValueError, match="only one table: b"):
        columns.shared_features(df, df.drop("b"))
    with pytest.raises(ValueError, match="collides"):
        features.add_sentinel_count(df, ["a"], name="B")


def test_profiles_784_columns_in_one_aggregation(spark):
    df = spark.range(5).selectExpr(*[f"id * {i} AS `{i}`" for i in range(784)])
    assert list(features.fit_means(df, df.columns).values()) == [
        2.0 * i for i in range(784)
    ]


def _assert_approx_median(
    values: np.ndarray, n_values: int, median: float | None
) -> None:
    values = values[np.isfinite(values)]
    assert n_values == len(values)
    if n_values:
        assert median in values
        assert (
            max(np.sum(values < median), np.sum(values > median))
            <= 0.501 * n_values + 1
        )
    else:
        assert median is None


def test_approximate_medians_on_claims_tables(spark, awkward_dir):
    result = profiles.approx_column_median(spark, awkward_dir).collect()
    policies = {
        dataset: read_arrow_table(awkward_dir, f"claims_{dataset}").to_pandas()
        for dataset in ("train", "test")
    }

    assert len(result) == 2 * len(claims.FEATURES)
    for dataset, feature, n_values, median in result:
        _assert_approx_median(
            policies[dataset][feature].to_numpy(float), n_values, median
        )


def test_approximate_medians_merge_many_lossy_summaries(spark, monkeypatch):
    monkeypatch.setattr(profiling, "SUMMARY_CELLS", 60_000)
    df = spark.range(300_001, numPartitions=3).selectExpr(
        "double(id) AS rising", "tan(id) AS wild", "id % 2 AS flag"
    )
    values = df.toPandas().to_numpy(float)

    for index, n_values, median in profiling.approximate_medians(
        df, df.columns
    ).collect():
        _assert_approx_median(values[:, index], n_values, median)


def test_approximate_distinct_counts_are_exact_at_low_cardinality(spark):
    exprs = [
        "id % 19",
        "id % 20",
        "id % 19 + 1",
        "0",
        "NULL",
        "if(id < 9, double('nan'), -0.0D)",
        "id",
        "id % 3000",
    ]
    df = spark.range(50_000).select(
        F.expr(f"CAST(array({', '.join(exprs)}) AS array<double>)").alias("features")
    )
    estimates = [
        count
        for _, count in sorted(
            profiling.approximate_level_counts(df, len(exprs)).collect()
        )
    ]

    assert estimates[:6] == [19, 20, 19, 1, 1, 2]
    assert estimates[6:] == pytest.approx([50_000, 3000], rel=0.1)


def test_approximate_distinct_counts_on_account_table(spark, awkward_dir):
    rows = [
        row
        for row in read_arrow_table(awkward_dir, "value_train")["features"].to_pylist()
        if len(row or []) == 4991
    ]
    matrix = np.nan_to_num(
        np.array(rows, dtype=float), nan=np.inf, posinf=np.inf, neginf=np.inf
    )

    result = sorted(profiles.approx_level_counts(spark, awkward_dir).collect())
    assert result == [
        (index, len(set(column)), 3 <= len(set(column)) <= 19)
        for index, column in enumerate(matrix.T)
    ]
