"""Package a fitted feature recipe and its claim network as a single artifact that scores raw policies.

A *bundle* is a ``PipelineModel`` with these two stages. Its directory holds numbered versions and readers load the
latest committed one, so each save replaces the bundle atomically and an interrupted save has no effect.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom import filesystem
from fitloom.datasets import claims
from fitloom.estimators import NetworkEstimator, RecipeEstimator
from fitloom.jobs.claims import CLAIM_TRIALS
from fitloom.models.catalog import claim_architecture
from fitloom.models.settings import TrainingSettings
from fitloom.sources.inputs import PARQUET, load_claims
from fitloom.sources.predictions import write_probabilities
from fitloom.sources.tables import create_dataframe, write_table
from fitloom.sources.versioned import VERSION, Versions
from fitloom.workspace import spread

# The feature pair used for each recipe's interaction term, if any.
RECIPES = {"a": None, "b": claims.INTERACTION_PAIR}


def save_bundle(spark: SparkSession, bundle: PipelineModel, bundle_dir: str) -> None:
    """Save the vocabulary, statistics, input order, layer widths and weights as a new version in ``bundle_dir``."""
    store = Versions(spark, bundle_dir)
    version = (
        max(filesystem.list_partition_values(spark, bundle_dir, VERSION), default=-1)
        + 1
    )
    bundle.save(store.path(version))
    store.commit(version, whole=True)


def load_bundle(spark: SparkSession, bundle_dir: str) -> PipelineModel:
    """Load the latest committed bundle from ``bundle_dir``. No other artifacts are required."""
    store = Versions(spark, bundle_dir)
    if not (live_versions := store.live()):
        raise LookupError(f"{bundle_dir} holds no complete bundle")
    return PipelineModel.load(store.path(live_versions[-1]))


def score_with_bundle(policies_df: DataFrame, bundle: PipelineModel) -> DataFrame:
    """Score raw policies, replacing their features with ``probability`` and ``input_abs_sum`` (the input L1 norm)."""
    recipe, network = bundle.stages
    scored_df = network.transform_after(recipe, policies_df)
    return scored_df.withColumn(
        "probability", vector_to_array(F.col("probability"))[1]
    ).drop("prediction")


def train_claim_bundle(
    spark: SparkSession,
    train_path: str,
    output_dir: str,
    recipe: str = "a",
    settings: TrainingSettings = CLAIM_TRIALS,
) -> PipelineModel:
    """Fit recipe 'a' or 'b' on all policies and a network on the labelled ones, and save both as one bundle."""
    if recipe not in RECIPES:
        raise ValueError(f"recipe must be one of {', '.join(RECIPES)}")
    train_df = claims.read(spark, train_path)
    recipe_model = RecipeEstimator(pair=RECIPES[recipe]).fit(train_df)
    widths = claim_architecture(len(recipe_model.fitted.columns)).widths
    estimator = NetworkEstimator(
        widths, settings=settings, label=claims.TARGET, key=claims.ID
    )
    bundle = PipelineModel(
        [
            recipe_model,
            estimator.fit(
                recipe_model.transform(spread(train_df.filter(claims.is_labelled())))
            ),
        ]
    )
    save_bundle(spark, bundle, output_dir)
    return bundle


def submit_claim_bundle(
    spark: SparkSession,
    test_path: str,
    bundle_dir: str,
    output_dir: str,
    file_format: str = PARQUET,
) -> DataFrame:
    """Score raw policies with a saved bundle and write the ``predictions`` CSV file.

    Features are matched by name. Missing columns are filled with nulls and listed in the ``missing_features`` table.
    """
    test_df = load_claims(
        spark, test_path, file_format, f"{output_dir}/quarantine/test_lines"
    )
    bundle = load_bundle(spark, bundle_dir)
    missing_features_df = create_dataframe(
        spark, zip(bundle.stages[0].missing_features(test_df)), "feature string"
    )
    write_table(missing_features_df, f"{output_dir}/missing_features")
    return write_probabilities(
        score_with_bundle(spread(test_df), bundle), f"{output_dir}/predictions"
    )
