"""Feature engineering queries for policies and images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.datasets import claims, digits
from fitloom.functions.numeric import array_sum, elements, one_hot
from fitloom.jobs import prepare
from fitloom.operators import images
from fitloom.operators import features as derive
from fitloom.operators.columns import (
    feature_columns,
    non_binary_features,
    to_array_column,
    shared_features,
)
from fitloom.sources.tables import read_table, table_path, union_labelled
from fitloom.workspace import create_scratch_dir


def _load_claims(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    train = read_table(spark, data_dir, "claims_train")
    test = read_table(spark, data_dir, "claims_test")
    return train, test, shared_features(train, test)


def _claim_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "claims_train"), table_path(data_dir, "claims_test")


def feature_recipe_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply recipe A to both claims tables, returning filled features, sentinel counts and active indicators."""
    recipe, transformed = prepare.widen_with_indicators(
        spark, *_claim_paths(data_dir), create_scratch_dir(spark, "recipe-a")
    )
    summary_cols = [
        to_array_column(recipe.features).alias("features"),
        derive.SENTINEL_COUNT,
        F.lit(len(recipe.vocabulary.names)).alias("n_indicators"),
        recipe.vocabulary.matching_names().alias("indicators"),
    ]
    return union_labelled(
        "dataset",
        train=transformed["train"].select("id", "target", *summary_cols),
        test=transformed["test"].select("id", *summary_cols),
    )


def feature_recipe_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply recipe B to the test policies and pack the scaled columns by feature group."""
    recipe, transformed = prepare.widen_and_scale(
        spark, *_claim_paths(data_dir), create_scratch_dir(spark, "recipe-b")
    )
    return transformed["test"].select(
        "id",
        to_array_column(recipe.features).alias("features"),
        derive.product_name(recipe.pair),
        derive.SENTINEL_COUNT,
        to_array_column(recipe.flag_columns(derive.MEDIAN_FLAG)).alias("median_range"),
        to_array_column(recipe.flag_columns(derive.MEAN_FLAG)).alias("mean_range"),
        recipe.vocabulary.positive_names().alias("indicators"),
        array_sum(
            F.filter(to_array_column(recipe.vocabulary.names), lambda x: x > 0)
        ).alias("indicator_sum"),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled policy's id, label and feature vector, with feature names in the column metadata."""
    return claims.examples(
        read_table(spark, data_dir, "claims_train")
    ).withColumnRenamed("key", "id")


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the test policies with -1, counting existing sentinels and filled values per row."""
    test = read_table(spark, data_dir, "claims_test")
    features = feature_columns(test)
    return (
        test.transform(derive.add_sentinel_count, features, "n_sentinels")
        .transform(derive.fill_missing, features)
        .transform(derive.add_sentinel_count, features, "n_filled")
        .withColumn("n_filled", F.col("n_filled") - F.col("n_sentinels"))
    )


def one_hot_self_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test policy's active one-hot indicators for features with 3 to 6 levels in the test table."""
    path = table_path(data_dir, "claims_test")
    output_dir = create_scratch_dir(spark, "own-levels")
    vocabulary, encoded = prepare.encode_own_levels(spark, path, output_dir)
    return encoded.select(
        "id",
        F.lit(len(vocabulary.names)).alias("n_indicators"),
        vocabulary.matching_names().alias("indicators"),
    )


def interaction_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a vehicle feature, a region feature and their interaction term for each test policy."""
    pair = claims.INTERACTION_PAIR
    pair_df = read_table(spark, data_dir, "claims_test").select("id", *pair)
    return derive.add_product(derive.nullify_non_finite(pair_df, pair), pair)


def _above_cutoff_flags(
    test: DataFrame, cutoffs: dict[str, float | None], suffix: str
) -> DataFrame:
    return derive.add_above_flags(test, cutoffs, suffix).drop(*feature_columns(test))


def above_median_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each test policy's non-binary features that exceed the training median."""
    train, test, features = _load_claims(spark, data_dir)
    return _above_cutoff_flags(
        test,
        derive.fit_medians(train, non_binary_features(features)),
        derive.MEDIAN_FLAG,
    )


def above_mean_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each test policy's non-binary features that exceed the training mean."""
    train, test, features = _load_claims(spark, data_dir)
    return _above_cutoff_flags(
        test, derive.fit_means(train, non_binary_features(features)), derive.MEAN_FLAG
    )


def zscore_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the test policies using each feature's training mean and standard deviation."""
    train, test, features = _load_claims(spark, data_dir)
    return derive.rescale(test, derive.fit_zscore(train, features))


def mean_range_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the test policies by subtracting each feature's training mean and dividing by its training range."""
    train, test, features = _load_claims(spark, data_dir)
    return derive.rescale(test, derive.fit_mean_range(train, features))


def square_log_exp_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return square, log-magnitude and exponential transforms of each test policy's non-binary features as arrays."""
    test = read_table(spark, data_dir, "claims_test")
    features = non_binary_features(feature_columns(test))
    return derive.add_nonlinear_features(test, features).select(
        "id",
        to_array_column([f"{name}_sq" for name in features], "float").alias("squares"),
        to_array_column([f"{name}_log" for name in features]).alias("logs"),
        to_array_column([f"{name}_exp" for name in features]).alias("exps"),
    )


def label_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each training image's label into ten columns, all zero for a missing or unknown label."""
    indicators = elements(
        one_hot(F.col("label"), digits.N_CLASSES), "y", digits.N_CLASSES
    )
    return read_table(spark, data_dir, "digit_train").select(digits.ID, *indicators)


def image_conv2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convolve each valid training image with three edge detection kernels."""
    kernels = [images.VERTICAL_EDGES, images.HORIZONTAL_EDGES, images.DIAGONAL_EDGES]
    valid_images = digits.vectors(read_table(spark, data_dir, "digit_train"), digits.ID)
    return images.apply_filter_bank(valid_images, "features", digits.SHAPE, kernels)


def image_max_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid training image after one, two and three rounds of 2 x 2 max pooling."""
    valid_images = digits.vectors(read_table(spark, data_dir, "digit_train"), digits.ID)
    pyramid = images.pooling_pyramid(
        valid_images, "features", digits.SHAPE, n_poolings=3
    )
    return pyramid.selectExpr(digits.ID, "pool_no", "width AS side", "pooled")
