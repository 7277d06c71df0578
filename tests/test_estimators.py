"""Tests for estimator integration with Spark ML pipelines and cross-validation."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.tuning import CrossValidator

from fitloom.estimators import (
    BoostedTreesEstimator,
    FactorizationEstimator,
    FactorizationModel,
    NetworkEstimator,
    NetworkModel,
    RecipeEstimator,
)
from fitloom.jobs.bundles import score_with_bundle
from fitloom.models.boosting import BoostingSettings
from fitloom.models.factorization import FFMSettings
from fitloom.models.network import Architecture, Network
from fitloom.models.settings import TrainingSettings, init_parameters
from fitloom.operators.sampling import fold
from tests.helpers import assert_same_rows, get_physical_plan

FAST_SETTINGS = TrainingSettings(rate=0.1, steps=40, sync_every=40)


@pytest.mark.parametrize(
    "learner",
    [
        NetworkEstimator([None, 8, 1], settings=FAST_SETTINGS, label="target"),
        NetworkEstimator(
            [None, 2], output="softmax", settings=FAST_SETTINGS, label="target"
        ),
        BoostedTreesEstimator(BoostingSettings(rounds=1, depth=1), label="target"),
    ],
    ids=["network", "softmax", "trees"],
)
def test_recipe_and_estimator_pipeline_fits_saves_and_loads(spark, tmp_path, learner):
    df = spark.range(600).selectExpr(
        "id", "double(id % 5 = 2) AS target", "int(id % 5) AS code", "sin(id) AS noise"
    )
    model = Pipeline(stages=[RecipeEstimator(), learner]).fit(df.filter("id < 400"))

    scored_df = model.transform(df.filter("id >= 400"))
    assert scored_df.columns == ["id", "target", "probability", "prediction"]
    assert (
        MulticlassClassificationEvaluator(
            labelCol="target", metricName="accuracy"
        ).evaluate(scored_df)
        == 1
    )

    model.save(str(tmp_path / "pipeline"))
    reloaded = PipelineModel.load(str(tmp_path / "pipeline"))
    assert reloaded.transform(df.filter("id >= 400")).collect() == scored_df.collect()


def test_cross_validation_tunes_hyperparameters(spark, tmp_path):
    ffm_exprs = (
        "array(0) AS fields",
        "array(int(id % 4)) AS indexes",
        "array(1D) AS values",
    )
    df = (
        spark.range(400)
        .selectExpr("id", "double(id % 4) AS label", *ffm_exprs)
        .withColumn("fold", fold("id", 2))
    )
    estimator = FactorizationEstimator()
    grid = [
        {
            estimator.settings: FFMSettings(
                rate=rate, epochs=4, sync_every=4, batch_size=4
            )
        }
        for rate in (1e-4, 0.5)
    ]

    cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(),
        numFolds=2,
        foldCol="fold",
    )
    cv_model = cv.fit(df)
    low_rate_rmse, high_rate_rmse = cv_model.avgMetrics
    assert high_rate_rmse < 0.1 < 1 < low_rate_rmse

    cv_model.bestModel.save(str(tmp_path / "best"))
    assert_same_rows(
        FactorizationModel.load(str(tmp_path / "best")).transform(df),
        cv_model.transform(df),
    )


@pytest.mark.parametrize("pair", [None, ("x", "y")], ids=["indicators", "scaled"])
def test_bundle_scoring_matches_pipeline_stages_without_building_wide_rows(spark, pair):
    features = (
        "int(nullif(id % 5, 4)) AS code",
        "sin(id) / 9 AS x",
        "cos(id) AS y",
        "1 AS same",
        "id % 2 AS z_bin",
    )
    recipe = RecipeEstimator(pair=pair).fit(
        spark.range(100).selectExpr("id", *features)
    )
    architecture = Architecture((len(recipe.fitted.columns), 4, 1), "relu", "sigmoid")
    network = NetworkModel(
        Network(architecture, init_parameters(architecture, FAST_SETTINGS))
    )
    edge_cases = "get(array(0.1D, -1, NULL, double('nan'), double('-inf'), 1e308), int(id % 6)) AS x"
    df = spark.range(400, numPartitions=1).selectExpr(
        "id", "id % 7 AS code", edge_cases, "id / 9 AS y", "2 AS same"
    )

    scored_df = score_with_bundle(df, PipelineModel([recipe, network]))
    wide_df = recipe.transform(df)
    abs_sums = {
        row.id: sum(abs(value or 0.0) for value in row.features)
        for row in wide_df.collect()
    }
    expected = [
        (row.id, abs_sums[row.id], float(row.probability[1]))
        for row in network.transform(wide_df).collect()
    ]

    assert scored_df.columns == ["id", "input_abs_sum", "probability"]
    assert_same_rows(scored_df, expected)
    assert "lambdafunction" not in get_physical_plan(
        scored_df
    ) and "array_remove" not in get_physical_plan(scored_df)
