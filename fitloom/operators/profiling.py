"""Single-scan column statistics for tables of any width.

Columns are first unpivoted into *cells*: (feature_index, level), where the level is the value, or
null if it is missing or non-finite. One grouped aggregation then covers all columns. Map-side
partial aggregation prevents frequent values from causing shuffle skew.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fitloom.functions.arrays import flatten_lists
from fitloom.functions.numeric import finite, integer_divide
from fitloom.functions.sql_text import array_of, string
from fitloom.operators.columns import SENTINEL, to_array_column
from fitloom.operators.ordering import (
    BUCKET_COLUMN,
    estimate_bucket_bounds,
    with_range_buckets,
)
from fitloom.sources.tables import create_dataframe
from fitloom.workspace import materialize

FEATURE_INDEX = "feature_index"
LEVELS_SCHEMA = f"{FEATURE_INDEX} int, level double, n_rows bigint"
# The rank error of an approximate median is at most n / SUMMARY_POINTS.
SUMMARY_POINTS = 2000
# Number of cells a task buffers before summarizing them.
SUMMARY_CELLS = 2**23
# Theta sketches are exact up to 2 ** SKETCH_BITS distinct levels, with about 1.6% error beyond that.
SKETCH_BITS = 12
SKETCH_SALTS = 256


def cells(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot the feature columns into one cell per row and feature."""
    return _explode_features(rows, to_array_column(features))


def _explode_features(rows: DataFrame, values: Column) -> DataFrame:
    exploded_df = rows.select(F.posexplode(values).alias(FEATURE_INDEX, "value"))
    # Adding 0.0 normalizes -0.0 to 0.0.
    return exploded_df.select(
        FEATURE_INDEX, (finite(F.col("value")) + 0.0).alias("level")
    )


def fill_null_levels(levels: DataFrame) -> DataFrame:
    """Replace null levels with the sentinel in cells or level counts."""
    return levels.withColumn("level", F.coalesce("level", F.lit(float(SENTINEL))))


def with_feature_names(profile: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace ``feature_index`` with the ``feature`` name."""
    name = F.get(
        F.expr(array_of(map(string, features), "string")), F.col(FEATURE_INDEX)
    )
    return profile.select(name.alias("feature"), "*").drop(FEATURE_INDEX)


def collect_by_feature(profile: DataFrame, features: Sequence[str]) -> dict[str, Row]:
    """Collect a profile with one row per feature into a dict keyed by feature name."""
    return {
        features[row[FEATURE_INDEX]]: row
        for row in sorted(profile.collect(), key=lambda row: row[FEATURE_INDEX])
    }


def add_missing_features(profile: DataFrame, width: int) -> DataFrame:
    """Add a row with zero counts and null statistics for each feature missing from the profile."""
    all_features = profile.sparkSession.range(width, numPartitions=1).select(
        F.col("id").cast("int").alias(FEATURE_INDEX)
    )
    count_cols = [name for name in profile.columns if name.startswith("n_")]
    return all_features.join(profile, FEATURE_INDEX, "left").fillna(0, count_cols)


def _mean_and_std(mean: Column, std: Column) -> dict[str, Column]:
    """Return mean and standard deviation expressions that avoid rounding error for constant columns."""
    is_constant = F.col("min_value") == F.col("max_value")
    return {
        "mean": F.when(is_constant, F.col("min_value")).otherwise(mean),
        "std": F.when(F.col("n_values") > 1, F.when(is_constant, 0.0).otherwise(std)),
    }


def cell_statistics(feature_cells: DataFrame) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min and max per feature. Supports streaming input."""
    level = F.col("level")
    return (
        feature_cells.groupBy(FEATURE_INDEX)
        .agg(
            F.count(level).alias("n_values"),
            F.count_if(level.isNull()).alias("n_missing"),
            F.count_if(level == SENTINEL).alias("n_sentinels"),
            F.avg(level).alias("mean"),
            F.stddev_samp(level).alias("std"),
            F.min(level).alias("min_value"),
            F.max(level).alias("max_value"),
        )
        .withColumns(_mean_and_std(F.col("mean"), F.col("std")))
    )


def column_statistics(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``cell_statistics`` for the given columns, returning one row per column."""
    return add_missing_features(cell_statistics(cells(rows, features)), len(features))


def level_counts(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return a frequency table of (feature_index, level, n_rows), counting missing values as one null level."""
    return (
        cells(rows, features)
        .groupBy(FEATURE_INDEX, "level")
        .agg(F.count("*").alias("n_rows"))
    )


def _sparse_cells(rows: DataFrame) -> DataFrame:
    """Unpivot the ``features`` array, dropping zeros. Column 0 keeps its zeros to preserve the row count."""
    return _explode_features(rows, F.col("features")).filter(
        ~F.col("level").eqNullSafe(0.0) | (F.col(FEATURE_INDEX) == 0)
    )


def _with_omitted_zeros(profile: DataFrame, width: int) -> DataFrame:
    """Add ``n_zeros``, the number of dropped zeros per column, derived from its sparse cell count ``n_cells``."""
    profile = materialize(add_missing_features(profile, width), "column-counts")
    n_rows = profile.filter(F.col(FEATURE_INDEX) == 0).first()["n_cells"]
    return profile.withColumn("n_zeros", n_rows - F.col("n_cells"))


def wide_level_counts(rows: DataFrame, width: int) -> DataFrame:
    """Compute level counts for a sparse ``features`` array. Zero counts are inferred rather than aggregated."""
    levels = materialize(
        _sparse_cells(rows)
        .groupBy(FEATURE_INDEX, "level")
        .agg(F.count("*").alias("n_rows")),
        "levels",
    )
    counts = _with_omitted_zeros(
        levels.groupBy(FEATURE_INDEX).agg(F.sum("n_rows").alias("n_cells")), width
    )
    zeros = counts.filter("n_zeros > 0").select(
        FEATURE_INDEX, F.lit(0.0).alias("level"), F.col("n_zeros").alias("n_rows")
    )
    return levels.unionByName(zeros)


def approximate_level_counts(rows: DataFrame, width: int) -> DataFrame:
    """Estimate the cardinality (``approx_levels``) of each column in a sparse ``features`` array.

    Missing values count as one level. Only bounded-size sketches are shuffled, regardless of
    cardinality, and each column's sketches are merged in two stages, regardless of the task count.
    """
    estimates = (
        _sparse_cells(rows)
        .groupBy(FEATURE_INDEX, F.spark_partition_id() % SKETCH_SALTS)
        .agg(
            F.count("*").alias("n_cells"),
            F.count("level").alias("n_values"),
            F.theta_sketch_agg("level", SKETCH_BITS).alias("sketch"),
        )
        .groupBy(FEATURE_INDEX)
        .agg(
            F.sum("n_cells").alias("n_cells"),
            F.sum("n_values").alias("n_values"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "n_sketched"
            ),
        )
    )
    n_omitted = (F.col("n_zeros") > 0).cast("int") + (
        F.col("n_cells") > F.col("n_values")
    ).cast("int")
    return _with_omitted_zeros(estimates, width).select(
        FEATURE_INDEX, (F.col("n_sketched") + n_omitted).alias("approx_levels")
    )


def level_range_fractions(
    levels: DataFrame, ranges: Sequence[tuple[str, int, float, float]]
) -> dict[str, float]:
    """Return the fraction of rows in each inclusive (name, feature_index, least, greatest) range, keyed by name."""
    ranges_df = create_dataframe(
        levels.sparkSession,
        ranges,
        f"name string, {FEATURE_INDEX} int, least double, greatest double",
    )
    fraction = F.expr(
        "sum(if(level BETWEEN least AND greatest, n_rows, 0)) / sum(n_rows)"
    )
    return dict(
        levels.join(F.broadcast(ranges_df), FEATURE_INDEX)
        .groupBy("name")
        .agg(fraction)
        .collect()
    )


def level_statistics(levels: DataFrame) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min and max per feature from materialized level counts."""
    level, n_rows = F.col("level"), F.col("n_rows")
    non_null_df = levels.filter(level.isNotNull())
    # Small enough to broadcast: one row per profiled column.
    means = F.broadcast(
        non_null_df.groupBy(FEATURE_INDEX).agg(
            (F.sum(level * n_rows) / F.sum(n_rows)).alias("centre")
        )
    )
    deviation = level - F.col("centre")
    return (
        non_null_df.join(means, FEATURE_INDEX)
        .groupBy(FEATURE_INDEX)
        .agg(
            F.sum(n_rows).alias("n_values"),
            F.sum(F.when(level != 0, n_rows).otherwise(0)).alias("n_nonzero"),
            F.count("*").alias("n_levels"),
            F.first("centre").alias("mean"),
            F.sqrt(
                F.try_divide(F.sum(deviation * deviation * n_rows), F.sum(n_rows) - 1)
            ).alias("std"),
            F.min(level).alias("min_value"),
            F.max(level).alias("max_value"),
        )
        .withColumns(_mean_and_std(F.col("mean"), F.col("std")))
    )


def level_medians(levels: DataFrame, interpolate: bool = True) -> DataFrame:
    """Compute ``n_values`` and the exact ``median`` per feature from materialized level counts.

    For an even count, the median is the average of the two middle values, or the lower one if
    ``interpolate`` is false. Row counts per range bucket identify the buckets containing the middle
    ranks. Only those are sorted, so a high-cardinality column is never shuffled to a single task.
    """
    non_null_df = levels.filter(F.col("level").isNotNull())
    bucketed_df = with_range_buckets(
        non_null_df, "level", estimate_bucket_bounds(non_null_df, "level")
    )
    lower_rank = integer_divide(F.col("n_values") - 1, 2)
    upper_rank = integer_divide(F.col("n_values"), 2)

    def contains_median_rank(offset_col: str, count_col: str) -> Column:
        return (F.col(offset_col) <= upper_rank) & (
            F.col(offset_col) + F.col(count_col) > lower_rank
        )

    feature_window = Window.partitionBy(FEATURE_INDEX)
    median_buckets = (
        bucketed_df.groupBy(FEATURE_INDEX, BUCKET_COLUMN)
        .agg(F.sum("n_rows").alias("in_slice"))
        .withColumn("n_values", F.sum("in_slice").over(feature_window))
        .withColumn(
            "before_slice",
            F.sum("in_slice").over(feature_window.orderBy(BUCKET_COLUMN))
            - F.col("in_slice"),
        )
        .filter(contains_median_rank("before_slice", "in_slice"))
    )
    running_count = F.sum("n_rows").over(
        Window.partitionBy(FEATURE_INDEX, BUCKET_COLUMN).orderBy("level")
    )
    # Small enough to broadcast: at most two buckets per feature.
    return (
        bucketed_df.join(F.broadcast(median_buckets), [FEATURE_INDEX, BUCKET_COLUMN])
        .withColumn(
            "before_level", F.col("before_slice") + running_count - F.col("n_rows")
        )
        .filter(contains_median_rank("before_level", "n_rows"))
        .groupBy(FEATURE_INDEX, "n_values")
        .agg(
            (
                F.min("level") / 2 + F.max("level") / 2
                if interpolate
                else F.min("level")
            ).alias("median")
        )
    )


def exact_medians(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``level_medians`` for the given columns, returning one row per column."""
    return add_missing_features(
        level_medians(materialize(level_counts(rows, features), "levels")),
        len(features),
    )


def _summary_points(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split a column's finite values into equal-frequency bins and return their middle values, weighted by bin size."""
    values = np.sort(column[np.isfinite(column)]) + 0.0
    edges = np.unique(np.linspace(0, len(values), SUMMARY_POINTS + 1).astype(np.int64))
    levels, level_indices = np.unique(
        values[(edges[:-1] + edges[1:]) // 2], return_inverse=True
    )
    return levels, np.bincount(level_indices, np.diff(edges)).astype(np.int64)


def approximate_medians(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``n_values`` and ``approx_median``, an observed value near the middle rank, per feature.

    Each task reduces its rows to a small weighted quantile summary per feature, so high-cardinality
    columns are not shuffled in full. The total rank error is bounded by a fixed fraction of the value count.
    """
    width = len(features)

    def summarize(matrices: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for index in range(width):
            levels, n_rows = _summary_points(
                np.concatenate([matrix[index] for matrix in matrices])
            )
            yield pa.record_batch(
                {
                    FEATURE_INDEX: np.full(len(levels), index, np.int32),
                    "level": levels,
                    "n_rows": n_rows,
                }
            )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            if sum(matrix.size for matrix in buffer) >= SUMMARY_CELLS:
                yield from summarize(buffer)
                buffer = []
            buffer.append(
                flatten_lists(batch["values"]).reshape(batch.num_rows, width).T.copy()
            )
        if buffer:
            yield from summarize(buffer)

    summaries = rows.select(to_array_column(features).alias("values")).mapInArrow(
        summarize_partition, LEVELS_SCHEMA
    )
    levels = materialize(
        summaries.groupBy(FEATURE_INDEX, "level").agg(F.sum("n_rows").alias("n_rows")),
        "levels",
    )
    medians = level_medians(levels, interpolate=False).withColumnRenamed(
        "median", "approx_median"
    )
    return add_missing_features(medians, width)


def level_profile(levels: DataFrame, width: int) -> DataFrame:
    """Join ``level_statistics`` with the medians, returning one row for every feature."""
    return add_missing_features(
        level_statistics(levels).join(
            level_medians(levels).drop("n_values"), FEATURE_INDEX
        ),
        width,
    )
