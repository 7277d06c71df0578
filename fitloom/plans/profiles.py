"""Table and column profiling queries that run before training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.datasets import accounts, claims, digits
from fitloom.operators import profiling
from fitloom.operators.columns import feature_columns, shared_features
from fitloom.operators.profiling import FEATURE_INDEX, with_feature_names
from fitloom.operators.vocabulary import (
    NARROW_CARDINALITY_LIMIT,
    WIDE_CARDINALITY_LIMIT,
    Vocabulary,
    is_encodable,
)
from fitloom.sources.tables import read_table, union_labelled
from fitloom.workspace import run_concurrently


def _load_claims(
    spark: SparkSession, data_dir: str, dataset: str = "train"
) -> tuple[DataFrame, list[str]]:
    policies = read_table(spark, data_dir, f"claims_{dataset}")
    return policies, feature_columns(policies)


def input_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input table's row count, distinct id count, most common feature count and valid row count."""

    def summarize_table(
        table_name: str, is_valid: Column, array_col: str | None = None
    ) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        n_features = (
            F.mode(F.array_size(array_col), deterministic=True)
            if array_col
            else F.lit(len(feature_columns(df)))
        )
        return df.agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(df.columns[0]).alias("n_ids"),
            n_features.alias("n_features"),
            F.count_if(is_valid).alias("n_usable"),
        )

    return union_labelled(
        "table_name",
        claims_train=summarize_table("claims_train", claims.is_labelled()),
        claims_test=summarize_table("claims_test", F.lit(True)),
        digit_train=summarize_table("digit_train", digits.defect().isNull(), "pixels"),
        digit_test=summarize_table(
            "digit_test", digits.image_rejection_reason().isNull(), "pixels"
        ),
        value_train=summarize_table(
            "value_train", accounts.rejection_reason().isNull(), "features"
        ),
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per distinct value of each claims feature. Missing values are grouped under a null level."""
    train, features = _load_claims(spark, data_dir)
    return with_feature_names(profiling.level_counts(train, features), features)


def cardinality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claims feature's exact cardinality and one-hot encoding eligibility under each limit."""
    train, features = _load_claims(spark, data_dir)
    counts = (
        profiling.cells(train, features)
        .distinct()
        .groupBy(FEATURE_INDEX)
        .agg(F.count("*").alias("n_levels"))
    )
    encodable_flags = {
        f"passes_{limit}": is_encodable(F.col("n_levels"), limit)
        for limit in (WIDE_CARDINALITY_LIMIT, NARROW_CARDINALITY_LIMIT)
    }
    return with_feature_names(
        profiling.add_missing_features(counts, len(features)), features
    ).withColumns(encodable_flags)


def column_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and sample standard deviation of each claims feature's finite values."""
    train, features = _load_claims(spark, data_dir)
    return with_feature_names(
        profiling.column_statistics(train, features), features
    ).select("feature", "n_values", "mean", "std")


def column_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median of each claims feature's finite values."""
    train, features = _load_claims(spark, data_dir)
    return with_feature_names(profiling.exact_medians(train, features), features)


def column_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and range of each claims feature in the training and test tables."""

    def compute_ranges(dataset: str) -> DataFrame:
        policies, features = _load_claims(spark, data_dir, dataset)
        return with_feature_names(
            profiling.column_statistics(policies, features), features
        ).selectExpr(
            "feature", "min_value", "max_value", "max_value - min_value AS value_range"
        )

    return union_labelled(
        "dataset", train=compute_ranges("train"), test=compute_ranges("test")
    )


def approx_column_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each claims feature's median in the training and test tables, with at most 0.05% rank error."""

    def compute_medians(dataset: str) -> DataFrame:
        policies, features = _load_claims(spark, data_dir, dataset)
        return with_feature_names(
            profiling.approximate_medians(policies, features), features
        )

    train, test = run_concurrently(
        spark, lambda: compute_medians("train"), lambda: compute_medians("test")
    )
    return union_labelled("dataset", train=train, test=test)


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-vocabulary test values of one-hot encoded features, with their row counts."""
    train = read_table(spark, data_dir, "claims_train")
    test = read_table(spark, data_dir, "claims_test")
    features = shared_features(train, test)
    return Vocabulary.fit(train, features).unseen_levels(test)


def wide_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact counts, mean, standard deviation, median, minimum and maximum of each account feature."""
    valid_df = accounts.filter_valid_accounts(
        read_table(spark, data_dir, "value_train")
    )
    profile = profiling.level_profile(
        profiling.wide_level_counts(valid_df, accounts.N_FEATURES), accounts.N_FEATURES
    )
    return profile.select(
        FEATURE_INDEX,
        "n_values",
        "n_nonzero",
        "n_levels",
        "mean",
        "std",
        "median",
        "min_value",
        "max_value",
    )


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each account feature's cardinality. Small counts are exact, so the cardinality check is too."""
    valid_df = accounts.filter_valid_accounts(
        read_table(spark, data_dir, "value_train")
    )
    counts = profiling.approximate_level_counts(valid_df, accounts.N_FEATURES)
    return counts.withColumn(
        f"passes_{WIDE_CARDINALITY_LIMIT}",
        is_encodable(F.col("approx_levels"), WIDE_CARDINALITY_LIMIT),
    )
