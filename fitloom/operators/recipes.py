"""Two feature engineering recipes. Each is fitted on training data, then applies the same transform to any table."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.columns import SENTINEL, non_binary_features
from fitloom.operators.features import (
    MEAN_FLAG,
    MEDIAN_FLAG,
    SENTINEL_COUNT,
    ScalingParams,
    add_above_flags,
    add_product,
    add_sentinel_count,
    fill_missing,
    fit_mean_range,
    product_name,
    rescale,
)
from fitloom.operators.profiling import (
    FEATURE_INDEX,
    collect_by_feature,
    fill_null_levels,
    level_counts,
    level_profile,
    level_range_fractions,
)
from fitloom.operators.vocabulary import (
    NARROW_CARDINALITY_LIMIT,
    WIDE_CARDINALITY_LIMIT,
    Vocabulary,
)
from fitloom.sources.tables import create_dataframe, write_table
from fitloom.workspace import run_concurrently, materialize

ONE_HOT_INFIX = "_oh_"

# Maps a matrix of a recipe's input features (nulls as NaN) to a matrix of its output columns (nulls as 0).
FeatureExpander = Callable[[np.ndarray], np.ndarray]


def _transpose_and_fill(matrix: np.ndarray, fill_value: float = SENTINEL) -> np.ndarray:
    """Transpose to one row per feature, replacing non-finite values with ``fill_value``."""
    return np.ascontiguousarray(np.where(np.isfinite(matrix), matrix, fill_value).T)


def _comparison_operands(
    features: Sequence[str], pairs: Sequence[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Convert (feature, value, ...) tuples into feature indices and a column vector of values."""
    indices = np.array([features.index(pair[0]) for pair in pairs], dtype=int)
    return indices, np.array([pair[1] for pair in pairs], dtype=float)[:, np.newaxis]


def _save_recipe(
    spark: SparkSession, path: str, vocabulary: Vocabulary, params: tuple, schema: str
) -> None:
    run_concurrently(
        spark,
        lambda: vocabulary.save(spark, f"{path}/vocabulary"),
        lambda: write_table(
            create_dataframe(spark, [params], schema), f"{path}/fitted"
        ),
    )


@dataclass(frozen=True)
class IndicatorRecipe:
    """Recipe A: outputs the features, the sentinel count and an 8-bit one-hot indicator per frequent level."""

    features: tuple[str, ...]
    vocabulary: Vocabulary
    fill: bool = True

    SCHEMA = "features array<string>, fill boolean"

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        bound: int = WIDE_CARDINALITY_LIMIT,
        fill: bool = True,
    ) -> "IndicatorRecipe":
        """Fit the vocabulary. If ``fill`` is false, missing values are neither imputed nor counted."""
        return cls(
            tuple(features), Vocabulary.fit(train, features, bound, fill=fill), fill
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IndicatorRecipe":
        """Load a saved recipe."""
        params = spark.read.schema(cls.SCHEMA).parquet(f"{path}/fitted").first()
        return cls(
            tuple(params.features),
            Vocabulary.load(spark, f"{path}/vocabulary"),
            params.fill,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted recipe so that new data gets the same output columns."""
        _save_recipe(
            spark, path, self.vocabulary, (self.features, self.fill), self.SCHEMA
        )

    @property
    def columns(self) -> list[str]:
        """The model input columns produced by ``transform``, in order."""
        return [*self.features, SENTINEL_COUNT, *self.vocabulary.names]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the derived features. Non-feature columns pass through unchanged."""
        filled_df = fill_missing(rows, self.features) if self.fill else rows
        return self.vocabulary.encode(add_sentinel_count(filled_df, self.features))

    def widener(self) -> FeatureExpander:
        """Return a NumPy equivalent of ``transform`` for tasks that consume the expanded features directly."""
        encoded_idx, levels = _comparison_operands(
            self.features, self.vocabulary.indicators
        )
        fill = self.fill

        def expand_features(matrix: np.ndarray) -> np.ndarray:
            values = _transpose_and_fill(matrix, SENTINEL if fill else np.nan)
            derived = (values == SENTINEL).sum(axis=0), values[encoded_idx] == levels
            return np.vstack([values if fill else np.nan_to_num(values), *derived]).T

        return expand_features


def _with_product_and_count(
    rows: DataFrame, features: Sequence[str], pair: tuple[str, str]
) -> DataFrame:
    return add_sentinel_count(add_product(fill_missing(rows, features), pair), features)


@dataclass(frozen=True)
class ScaledRecipe:
    """Recipe B: adds derived features, then scales all model inputs.

    The derived features are an interaction term, the sentinel count, above-median and above-mean
    flags, and one-hot indicators for low-cardinality features.
    """

    features: tuple[str, ...]
    pair: tuple[str, str]
    medians: Mapping[str, float | None]
    means: Mapping[str, float | None]
    vocabulary: Vocabulary
    scales: Mapping[str, ScalingParams]

    SCHEMA = (
        "features array<string>, pair array<string>, "
        "cutoffs array<struct<feature: string, median: double, mean: double>>, "
        "scales array<struct<feature: string, centre: double, spread: double>>"
    )

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        pair: tuple[str, str],
        bound: int = NARROW_CARDINALITY_LIMIT,
    ) -> "ScaledRecipe":
        """Fit in two scans without building the binary columns; their scaling parameters come from level counts."""
        spark = train.sparkSession
        numeric_cols = [*features, product_name(pair), SENTINEL_COUNT]
        levels, scales = run_concurrently(
            spark,
            lambda: materialize(level_counts(train, features), "levels"),
            lambda: fit_mean_range(
                _with_product_and_count(train, features, pair), numeric_cols
            ),
        )
        profile, vocabulary = run_concurrently(
            spark,
            lambda: collect_by_feature(
                level_profile(levels, len(features)).select(
                    FEATURE_INDEX, "median", "mean"
                ),
                features,
            ),
            lambda: Vocabulary.from_levels(
                fill_null_levels(levels), train, features, bound, ONE_HOT_INFIX
            ),
        )
        medians = {
            name: profile[name]["median"] for name in non_binary_features(features)
        }
        means = {name: profile[name]["mean"] for name in non_binary_features(features)}

        flag_ranges = {
            name
            + suffix: (
                name,
                math.inf if cutoff is None else math.nextafter(cutoff, math.inf),
                math.inf,
            )
            for suffix, cutoffs in ((MEDIAN_FLAG, medians), (MEAN_FLAG, means))
            for name, cutoff in cutoffs.items()
        }
        ranges_by_col = flag_ranges | {
            name: (feature, level, level)
            for feature, level, name in vocabulary.indicators
        }
        ranges = [
            (name, features.index(feature), *bounds)
            for name, (feature, *bounds) in ranges_by_col.items()
        ]
        fractions = dict.fromkeys(ranges_by_col, 0.0) | level_range_fractions(
            fill_null_levels(levels), ranges
        )
        scales |= {
            name: ScalingParams(fraction, float(0 < fraction < 1))
            for name, fraction in fractions.items()
        }
        return cls(tuple(features), tuple(pair), medians, means, vocabulary, scales)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScaledRecipe":
        """Load a saved recipe."""
        params = spark.read.schema(cls.SCHEMA).parquet(f"{path}/fitted").first()
        return cls(
            features=tuple(params.features),
            pair=tuple(params.pair),
            medians={feature: median for feature, median, _ in params.cutoffs},
            means={feature: mean for feature, _, mean in params.cutoffs},
            vocabulary=Vocabulary.load(spark, f"{path}/vocabulary"),
            scales={
                feature: ScalingParams(centre, spread)
                for feature, centre, spread in params.scales
            },
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted statistics and vocabulary."""
        cutoffs = [
            (name, median, self.means[name]) for name, median in self.medians.items()
        ]
        scales = [(name, *scale) for name, scale in self.scales.items()]
        _save_recipe(
            spark,
            path,
            self.vocabulary,
            (self.features, self.pair, cutoffs, scales),
            self.SCHEMA,
        )

    def flag_columns(self, suffix: str) -> list[str]:
        """Return the median or mean flag column names, in feature order."""
        return [name + suffix for name in self.medians]

    @property
    def columns(self) -> list[str]:
        """The model input columns produced by ``transform``, in order."""
        flag_cols = [*self.flag_columns(MEDIAN_FLAG), *self.flag_columns(MEAN_FLAG)]
        return [
            *self.features,
            product_name(self.pair),
            SENTINEL_COUNT,
            *flag_cols,
            *self.vocabulary.names,
        ]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the derived features and scale all model inputs. Non-feature columns pass through unchanged."""
        expanded_df = (
            _with_product_and_count(rows, self.features, self.pair)
            .transform(add_above_flags, self.medians, MEDIAN_FLAG)
            .transform(add_above_flags, self.means, MEAN_FLAG)
            .transform(self.vocabulary.encode, "int")
        )
        return rescale(expanded_df, self.scales)

    def widener(self) -> FeatureExpander:
        """Return a NumPy equivalent of ``transform`` for tasks that consume the expanded features directly."""
        left_idx, right_idx = map(self.features.index, self.pair)
        flag_cutoffs = [
            (name, cutoffs[name])
            for cutoffs in (self.medians, self.means)
            for name in self.medians
        ]
        flag_idx, cutoffs = _comparison_operands(self.features, flag_cutoffs)
        encoded_idx, levels = _comparison_operands(
            self.features, self.vocabulary.indicators
        )
        centres, spreads = np.array(
            [self.scales[name] for name in self.columns], dtype=float
        ).T[:, :, np.newaxis]
        constant_idx = np.flatnonzero(
            [not self.scales[name].spread for name in self.columns]
        )

        def expand_features(matrix: np.ndarray) -> np.ndarray:
            values = _transpose_and_fill(matrix)
            with np.errstate(all="ignore"):
                product = values[left_idx] * values[right_idx]
                n_sentinels = (values == SENTINEL).sum(axis=0)
                columns = np.vstack(
                    [
                        values,
                        product,
                        n_sentinels,
                        values[flag_idx] > cutoffs,
                        values[encoded_idx] == levels,
                    ]
                )
                columns -= centres
                columns /= spreads
            columns[constant_idx] = columns[len(values), ~np.isfinite(product)] = 0
            return columns.T

        return expand_features
