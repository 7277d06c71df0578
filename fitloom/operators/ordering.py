"""Row numbering and running totals that avoid sorting a whole table or group in a single task.

Rows are split into range *buckets* at approximate quantiles of the sort column. Each bucket is sorted
independently, then offset by the totals of preceding buckets. Bounds affect load balance, never results.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.workspace import shuffle_width

BUCKET_COLUMN = "_slice"
BUCKETS_PER_TASK = 4
SAMPLES_PER_BUCKET = 50
# Up to this many rows, a single-task sort is faster than bucketing.
ONE_TASK_ROWS = 100_000


class IndexedRows(NamedTuple):
    """Rows with a 0-based ``row_idx``, and the total row count including duplicates."""

    rows: DataFrame
    n_rows: int


def bucket_count(rows: DataFrame) -> int:
    """Return the number of buckets needed to balance load across shuffle tasks."""
    return BUCKETS_PER_TASK * shuffle_width(rows.sparkSession)


def sample_fraction(rows: DataFrame, n_rows: int) -> float:
    """Return the fraction of ``n_rows`` rows to sample when estimating bucket bounds."""
    return min(SAMPLES_PER_BUCKET * bucket_count(rows) / max(n_rows, 1), 1.0)


def estimate_bucket_bounds(
    rows: DataFrame, column: str, max_buckets: float = math.inf
) -> list[float]:
    """Return ascending bounds that split a numeric column into at most ``max_buckets`` similarly sized buckets.

    As in Spark's range partitioner, bounds come from a sample whose size scales with the bucket count.
    """
    values = rows.select(F.col(column).cast("double"))
    samples = (
        values.sample(sample_fraction(rows, values.count()), seed=0)
        .toArrow()[0]
        .to_numpy()
    )
    samples = np.sort(samples[np.isfinite(samples)]) + 0.0
    stride = math.ceil(len(samples) / min(bucket_count(rows), max_buckets))
    return np.unique(samples[stride::stride]).tolist() if stride else []


def with_range_buckets(
    rows: DataFrame, column: str, bounds: Sequence[float]
) -> DataFrame:
    """Add a range bucket ID that increases with ``column``."""
    if not bounds:
        return rows.withColumn(BUCKET_COLUMN, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol=column, outputCol=BUCKET_COLUMN
    )
    return bucketizer.transform(rows).withColumn(
        BUCKET_COLUMN, F.coalesce(F.col(BUCKET_COLUMN).cast("int"), F.lit(0))
    )


def running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the cumulative sum of each amount within its group, including the current row.

    Bucketed input is summed per bucket, so groups can be of any size. Without buckets, each group
    is sorted in a single task, which is only suitable when group sizes have been checked.
    """
    is_bucketed = BUCKET_COLUMN in rows.columns
    keys = [*group_cols, BUCKET_COLUMN] if is_bucketed else list(group_cols)
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = rows.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
    )
    if not is_bucketed:
        return cumulative_df

    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy(BUCKET_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        rows.groupBy(*keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            *keys,
            *[
                F.coalesce(F.sum(name).over(preceding), F.lit(0)).alias(
                    f"_before_{name}"
                )
                for name in amounts
            ],
        )
    )
    totals = [(F.col(name) + F.col(f"_before_{name}")).alias(name) for name in amounts]
    return cumulative_df.join(offsets, keys).select(
        *[name for name in rows.columns if name != BUCKET_COLUMN], *totals
    )


def number_rows(
    rows: DataFrame,
    key: str,
    copies: str | None = None,
    source: DataFrame | None = None,
) -> IndexedRows:
    """Number rows consecutively from 0, ordered by a unique numeric key.

    If ``copies`` names a count column, each row reserves that many indices and is assigned the first.
    Bucket bounds and sizes are computed from ``source``, if given: a cheaper DataFrame in which each
    key appears once per reserved index.
    """
    weight = F.col(copies) if copies else F.lit(1)
    keys_df = (
        rows.select(key, weight.alias("places"))
        if source is None
        else source.selectExpr(key, "1 AS places")
    )
    bounds = estimate_bucket_bounds(keys_df, key)
    bucket_sizes = dict(
        with_range_buckets(keys_df, key, bounds)
        .groupBy(BUCKET_COLUMN)
        .sum("places")
        .collect()
    )
    *offsets, n_rows = accumulate(
        (bucket_sizes.get(bucket_id, 0) for bucket_id in range(len(bounds) + 1)),
        initial=0,
    )

    offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"),
        F.col(BUCKET_COLUMN),
    )
    window = (
        Window.partitionBy(BUCKET_COLUMN)
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    row_idx = offset + F.sum(weight).over(window) - weight
    return IndexedRows(
        with_range_buckets(rows, key, bounds)
        .withColumn("row_idx", row_idx)
        .drop(BUCKET_COLUMN),
        n_rows,
    )


def head(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows ordered by a unique numeric key, with a 1-based ``row_no`` as the first column."""
    if n_rows <= ONE_TASK_ROWS:
        row_no = F.row_number().over(Window.orderBy(key)).cast("bigint")
        return rows.orderBy(key).limit(n_rows).select(row_no.alias("row_no"), "*")
    first_rows = number_rows(rows, key).rows.filter(F.col("row_idx") < n_rows)
    return first_rows.select((F.col("row_idx") + 1).alias("row_no"), "*").drop(
        "row_idx"
    )
