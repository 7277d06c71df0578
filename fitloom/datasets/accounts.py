"""Accounts dataset: an id, a target amount and 4,991 mostly zero features stored in one array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numeric import is_finite
from fitloom.operators.columns import to_sparse

ID = "id"
TARGET = "target"
N_FEATURES = 4991


def has_expected_width() -> Column:
    """Return whether the ``features`` array has exactly ``N_FEATURES`` elements."""
    return F.array_size("features").eqNullSafe(N_FEATURES)


def rejection_reason() -> Column:
    """Return the reason a row is invalid for training, or null if it is valid."""
    return F.when(~has_expected_width(), "bad_width").when(
        ~is_finite(F.col(TARGET)), "bad_target"
    )


def filter_valid_accounts(accounts_df: DataFrame) -> DataFrame:
    """Keep the rows that have the feature count required for scoring."""
    return accounts_df.filter(has_expected_width())


def vectors(accounts_df: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Select ``passthrough_cols`` and sparse features for accounts with the expected feature count."""
    return to_sparse(
        filter_valid_accounts(accounts_df).select(*passthrough_cols, "features"),
        N_FEATURES,
    )


def examples(accounts_df: DataFrame) -> DataFrame:
    """Build training examples from accounts with the expected feature count and a finite target."""
    return vectors(
        accounts_df.filter(rejection_reason().isNull()),
        F.col(ID).alias("key"),
        F.col(TARGET).alias("label"),
    )
