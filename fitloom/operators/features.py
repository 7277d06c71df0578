"""Feature engineering transformations. Each is a single projection, with fitted values inlined as literals."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from fitloom.functions.sql_text import array_of, finite_or, number, quoted
from fitloom.operators.columns import SENTINEL, add_columns, replace_columns
from fitloom.operators.profiling import (
    collect_by_feature,
    column_statistics,
    exact_medians,
)

SENTINEL_COUNT = "negative_one_vals"
MEDIAN_FLAG = "_median_range"
MEAN_FLAG = "_mean_range"
# Column suffix and SQL template for each transform applied by ``add_nonlinear_features``.
NONLINEAR_TRANSFORMS = {
    "_sq": "float({x} * {x})",
    "_log": "log1p(abs({x}))",
    "_exp": "expm1({x})",
}


class ScalingParams(NamedTuple):
    """Parameters for scaling x to ``(x - centre) / spread``. A zero or missing spread yields null."""

    centre: float | None
    spread: float | None


def _finite_values(rows: DataFrame, features: Sequence[str]) -> dict[str, str]:
    dtypes = dict(rows.dtypes)
    return {
        name: finite_or(quoted(name), data_type=dtypes.get(name, "double"))
        for name in features
    }


def nullify_non_finite(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return replace_columns(rows, _finite_values(rows, features))


def fill_missing(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinite values with the sentinel, preserving each column's type."""
    dtypes = {name: "double" for name in features} | dict(rows.dtypes)
    fill_exprs = {
        name: finite_or(
            quoted(name), f"CAST({SENTINEL} AS {dtypes[name]})", dtypes[name]
        )
        for name in features
    }
    return replace_columns(rows, fill_exprs)


def add_sentinel_count(
    rows: DataFrame, features: Sequence[str], name: str = SENTINEL_COUNT
) -> DataFrame:
    """Append the number of features that equal the sentinel. Nulls are not counted."""
    non_sentinel_count = (
        f"size(array_remove({array_of(map(quoted, features))}, {number(SENTINEL)}))"
    )
    return add_columns(rows, [(name, f"{len(features)} - {non_sentinel_count}")])


def product_name(feature_pair: tuple[str, str]) -> str:
    """Return the name of the column that ``add_product`` appends."""
    return "_x_".join(feature_pair)


def add_product(rows: DataFrame, feature_pair: tuple[str, str]) -> DataFrame:
    """Append the product of two features, or null if it is not finite. Sentinels are treated as ordinary values."""
    left, right = map(quoted, feature_pair)
    return add_columns(
        rows,
        [(product_name(feature_pair), finite_or(f"double({left}) * double({right})"))],
    )


def add_nonlinear_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Append ``x * x``, ``log1p(abs(x))`` and ``expm1(x)`` for each feature. Results that overflow become null."""
    return add_columns(
        rows,
        [
            (name + suffix, finite_or(template.format(x=f"double({value_expr})")))
            for name, value_expr in _finite_values(rows, features).items()
            for suffix, template in NONLINEAR_TRANSFORMS.items()
        ],
    )


def add_above_flags(
    rows: DataFrame, cutoffs: Mapping[str, float | None], suffix: str
) -> DataFrame:
    """Append a flag per feature: 1 if its value is finite and strictly above its cutoff, else 0."""
    value_exprs = _finite_values(rows, list(cutoffs))
    return add_columns(
        rows,
        [
            (name + suffix, f"if({value_exprs[name]} > {number(cutoff)}, 1, 0)")
            for name, cutoff in cutoffs.items()
        ],
    )


def rescale(rows: DataFrame, scaling_params: Mapping[str, ScalingParams]) -> DataFrame:
    """Replace features with scaled values. Missing values and columns that were constant at fit time become null."""
    value_exprs = _finite_values(rows, list(scaling_params))
    return replace_columns(
        rows,
        {
            name: (
                f"({value_exprs[name]} - {number(centre)}) / {number(spread)}"
                if spread
                else number(None)
            )
            for name, (centre, spread) in scaling_params.items()
        },
    )


def fit_means(train_df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Compute each feature's mean over its finite values."""
    return {
        name: row["mean"]
        for name, row in collect_by_feature(
            column_statistics(train_df, features), features
        ).items()
    }


def fit_medians(
    train_df: DataFrame, features: Sequence[str]
) -> dict[str, float | None]:
    """Compute each feature's exact median over its finite values."""
    return {
        name: row["median"]
        for name, row in collect_by_feature(
            exact_medians(train_df, features), features
        ).items()
    }


def fit_zscore(
    train_df: DataFrame, features: Sequence[str]
) -> dict[str, ScalingParams]:
    """Fit z-score scaling parameters: each feature's mean and sample standard deviation."""
    statistics = collect_by_feature(column_statistics(train_df, features), features)
    return {
        name: ScalingParams(row["mean"], row["std"]) for name, row in statistics.items()
    }


def fit_mean_range(
    train_df: DataFrame, features: Sequence[str]
) -> dict[str, ScalingParams]:
    """Fit mean normalization parameters: each feature's mean and range (max - min)."""
    statistics = collect_by_feature(column_statistics(train_df, features), features)
    return {
        name: ScalingParams(
            row["mean"],
            row["max_value"] - row["min_value"] if row["n_values"] else None,
        )
        for name, row in statistics.items()
    }
