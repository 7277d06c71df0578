"""Insurance claims dataset: a policy id, a binary claim target and 57 numeric features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.columns import feature_columns, feature_vector

ID = "id"
TARGET = "target"
# Outcome of the latest delivery merge for a policy. This is metadata, not a feature.
OUTCOME = "outcome"

# Feature columns in table order, as (family, first number, last number, suffix, data type).
_FEATURE_RANGES = (
    ("ind", 1, 2, "_cat", "int"),
    ("ind", 3, 13, "_bin", "int"),
    ("ind", 14, 18, "", "int"),
    ("reg", 1, 3, "", "double"),
    ("car", 1, 11, "_cat", "int"),
    ("car", 12, 16, "", "double"),
    ("calc", 1, 11, "", "int"),
    ("calc", 12, 14, "", "double"),
    ("calc", 15, 20, "_bin", "int"),
)
FEATURE_TYPES = {
    f"ps_{family}_{number:02d}{suffix}": data_type
    for family, first, last, suffix, data_type in _FEATURE_RANGES
    for number in range(first, last + 1)
}
FEATURES = tuple(FEATURE_TYPES)
COLUMN_TYPES = {ID: "bigint", TARGET: "int", **FEATURE_TYPES}
SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items())

# Ordering columns for deduplication: the record that sorts highest is kept for each policy.
RECENCY_COLUMNS = ("exported_at", "line_id")

VEHICLE_MODEL = "ps_car_11_cat"
INTERACTION_PAIR = ("ps_car_13", "ps_reg_03")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a policy table, dropping the lineage columns added by ingestion and merging."""
    return spark.read.parquet(path).drop(OUTCOME, *RECENCY_COLUMNS, "file_id", "line")


def is_labelled() -> Column:
    """Return whether a policy has a valid binary target."""
    return F.col(TARGET).isin(0, 1)


def rejection_reason() -> Column:
    """Return the reason a policy is invalid for training, or null if it is valid."""
    return F.when(is_labelled(), None).otherwise("bad_target")


def vectors(policies_df: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Select ``passthrough_cols`` and a ``features`` vector with missing values filled."""
    return policies_df.select(
        *passthrough_cols, feature_vector(policies_df, feature_columns(policies_df))
    )


def examples(policies_df: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Build training examples from policies with a 0/1 target."""
    key_and_label_cols = F.col(ID).alias("key"), F.col(TARGET).alias("label")
    return vectors(
        policies_df.filter(is_labelled()), *key_and_label_cols, *passthrough_cols
    )
