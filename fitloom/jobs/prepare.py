"""Jobs that prepare tables for training: feature recipes, splits and resamples."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.datasets import claims
from fitloom.functions.hashing import DEFAULT_SEED
from fitloom.operators.columns import feature_columns, shared_features
from fitloom.operators.recipes import ONE_HOT_INFIX, IndicatorRecipe, ScaledRecipe
from fitloom.operators.sampling import HOLDOUT, HOLDOUT_FRACTION, TRAIN, bootstrap, side
from fitloom.operators.vocabulary import (
    NARROW_CARDINALITY_LIMIT,
    WIDE_CARDINALITY_LIMIT,
    Vocabulary,
)
from fitloom.sources.tables import union_labelled, write_table
from fitloom.workspace import run_concurrently, spread

Recipe = IndicatorRecipe | ScaledRecipe


def _write_feature_tables(
    recipe: Recipe, output_dir: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession

    def write_features(name: str) -> DataFrame:
        return write_table(
            recipe.transform(spread(tables[name])), f"{output_dir}/{name}"
        )

    save_recipe = partial(recipe.save, spark, f"{output_dir}/recipe")
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *[partial(write_features, name) for name in tables], save_recipe
            ),
        )
    )


def widen_with_indicators(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    bound: int = WIDE_CARDINALITY_LIMIT,
    fill: bool = True,
) -> tuple[IndicatorRecipe, dict[str, DataFrame]]:
    """Fit recipe A on the training table, then write the encoded train and test tables and the ``recipe``."""
    train = claims.read(spark, train_path)
    test = claims.read(spark, test_path)
    recipe = IndicatorRecipe.fit(train, shared_features(train, test), bound, fill)
    return recipe, _write_feature_tables(recipe, output_dir, train=train, test=test)


def widen_and_scale(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    pair: tuple[str, ...] = claims.INTERACTION_PAIR,
) -> tuple[ScaledRecipe, dict[str, DataFrame]]:
    """Fit recipe B on the training table, then write the encoded, scaled train and test tables and the ``recipe``."""
    train = claims.read(spark, train_path)
    test = claims.read(spark, test_path)
    recipe = ScaledRecipe.fit(train, shared_features(train, test), pair)
    return recipe, _write_feature_tables(recipe, output_dir, train=train, test=test)


def apply_recipe(
    spark: SparkSession,
    input_path: str,
    recipe_dir: str,
    output_dir: str,
    scaled: bool = False,
) -> DataFrame:
    """Transform a new table with a saved recipe (A, or B if ``scaled``) and write the ``widened`` table."""
    recipe = (ScaledRecipe if scaled else IndicatorRecipe).load(spark, recipe_dir)
    return write_table(
        recipe.transform(spread(spark.read.parquet(input_path))),
        f"{output_dir}/widened",
    )


def encode_own_levels(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    bound: int = NARROW_CARDINALITY_LIMIT,
) -> tuple[Vocabulary, DataFrame]:
    """Fit a vocabulary on a table, one-hot encode the table without imputation and write it to ``widened``."""
    df = spark.read.parquet(input_path)
    vocabulary = Vocabulary.fit(
        df, feature_columns(df), bound, ONE_HOT_INFIX, fill=False
    )
    return vocabulary, write_table(
        vocabulary.encode(spread(df), "int"), f"{output_dir}/widened"
    )


def split_table(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    key: str = claims.ID,
    holdout_share: float = HOLDOUT_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split a table into ``train`` and ``holdout`` tables using a seeded hash of its key."""
    df = spark.read.parquet(input_path)

    def write_split(name: str) -> DataFrame:
        return write_table(
            df.filter(side(key, holdout_share, seed) == F.lit(name)),
            f"{output_dir}/{name}",
        )

    train, holdout = run_concurrently(
        spark, partial(write_split, TRAIN), partial(write_split, HOLDOUT)
    )
    return union_labelled("side", **{TRAIN: train, HOLDOUT: holdout})


def resample_table(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    key: str = claims.ID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a bootstrap sample (rows drawn with replacement, same size as the input) to the ``sample`` table."""
    return write_table(
        bootstrap(spark.read.parquet(input_path), key, seed), f"{output_dir}/sample"
    )
