"""Evaluation metrics for scored rows. All metrics use map-side partial aggregation before the shuffle."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.hashing import DEFAULT_SEED, random_below
from fitloom.functions.losses import (
    PROBABILITY_FLOOR,
    log_loss,
    probability_loss,
    softmax_loss,
)
from fitloom.functions.numeric import above_threshold, argmax, sigmoid, softmax
from fitloom.operators.ordering import (
    running_totals,
    estimate_bucket_bounds,
    with_range_buckets,
)
from fitloom.workspace import materialize, shuffle_width

RESAMPLING_BUCKET_ROWS = 10_000


def measure(
    scored_df: DataFrame,
    group_cols: Sequence[str | Column],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Aggregate to one row per group, with one named column per metric."""
    return scored_df.groupBy(*group_cols).agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def regression_metrics(prediction: Column, target: Column) -> dict[str, Column]:
    """Return aggregate expressions for the row count, MSE, MAE and RMSE."""
    error = prediction - target
    mse = F.avg(error * error)
    return {
        "n_rows": F.count(error),
        "mse": mse,
        "mae": F.avg(F.abs(error)),
        "rmse": F.sqrt(mse),
    }


def binary_metrics(logit: Column, label: Column) -> dict[str, Column]:
    """Return aggregates for counts, mean probability, mean log loss and accuracy at 0.5, given logits and 0/1 labels."""
    probability = sigmoid(logit)
    return {
        "n_rows": F.count(logit),
        "n_positive": F.count_if(label == 1),
        "mean_probability": F.avg(probability),
        "log_loss": F.avg(log_loss(logit, label)),
        "accuracy": F.avg((above_threshold(probability) == label).cast("double")),
    }


def multiclass_metrics(logits: Column, label: Column) -> dict[str, Column]:
    """Return aggregates for accuracy and cross-entropy losses, given logit arrays and 0-based labels.

    ``twice_softmax_loss`` applies softmax a second time, for comparison with runs that did the
    same. ``clipped_loss`` caps the loss per row, and ``n_clipped`` counts the capped rows.
    """
    n_correct = F.count_if(argmax(logits) == label)
    probabilities = softmax(logits)
    true_probability = F.get(probabilities, label)
    return {
        "n_rows": F.count(logits),
        "n_correct": n_correct,
        "accuracy": F.try_divide(n_correct, F.count(logits)),
        "cross_entropy": F.avg(softmax_loss(logits, label)),
        "total_loss": _sum_or_zero(softmax_loss(logits, label)),
        "twice_softmax_loss": _sum_or_zero(softmax_loss(probabilities, label)),
        "n_clipped": F.count_if(true_probability < PROBABILITY_FLOOR),
        "clipped_loss": _sum_or_zero(
            F.when(logits.isNotNull(), probability_loss(true_probability))
        ),
    }


def evaluate_all_groups(
    scored_df: DataFrame, groups_df: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Compute metrics for every group in ``groups_df``, including groups with no scored rows."""
    return measure(
        scored_df.unionByName(groups_df, allowMissingColumns=True),
        groups_df.columns,
        metrics,
    )


def confusion_matrix(
    scored_df: DataFrame, groups_df: DataFrame, n_classes: int
) -> DataFrame:
    """Return ``n_rows`` and ``label_share`` for every (``label``, ``predicted``) pair in each group of ``groups_df``."""
    key_cols = [*groups_df.columns, "label", "predicted"]
    classes = F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1)))
    zero_counts = (
        groups_df.withColumn("label", classes)
        .withColumn("predicted", classes)
        .withColumn("seen", F.lit(0))
    )
    label_total = F.sum("n_rows").over(Window.partitionBy(*groups_df.columns, "label"))
    return (
        scored_df.select(*key_cols, F.lit(1).alias("seen"))
        .unionByName(zero_counts)
        .groupBy(*key_cols)
        .agg(F.sum("seen").alias("n_rows"))
        .withColumn("label_share", F.try_divide(F.col("n_rows"), label_total))
    )


def threshold_sweep(
    scored_df: DataFrame, groups_df: DataFrame, probability: Column, label: Column
) -> DataFrame:
    """Return confusion counts and accuracy for each group in ``groups_df`` at every ``threshold_pct`` from 1 to 99.

    Rows are first aggregated into a histogram by the highest whole percent they exceed, so only
    the histogram is exploded across thresholds.
    """
    nearest_pct = F.floor(probability * 100 + 0.5)
    exceeded_pct = F.when(probability > nearest_pct / 100.0, nearest_pct).otherwise(
        nearest_pct - 1
    )
    histogram = (
        scored_df.unionByName(groups_df, allowMissingColumns=True)
        .groupBy(
            *groups_df.columns,
            exceeded_pct.alias("exceeded_pct"),
            (label == 1).alias("positive"),
        )
        .agg(F.count(probability).alias("n_rows"))
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(99))))
    )
    predicted_positive = F.col("exceeded_pct") >= F.col("threshold_pct")
    actual_positive = F.col("positive")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_rows")).otherwise(0))

    return measure(
        histogram,
        [*groups_df.columns, "threshold_pct"],
        {
            "true_pos": count_where(predicted_positive & actual_positive),
            "false_pos": count_where(predicted_positive & ~actual_positive),
            "true_neg": count_where(~predicted_positive & ~actual_positive),
            "false_neg": count_where(~predicted_positive & actual_positive),
            "accuracy": F.try_divide(
                count_where(predicted_positive == actual_positive), F.sum("n_rows")
            ),
        },
    )


def ranking_metrics(
    scored_df: DataFrame, groups_df: DataFrame, score: Column, label: Column
) -> DataFrame:
    """Return ``n_positive``, ``n_negative``, exact ``auc`` and ``gini`` per group in ``groups_df``, given 0/1 labels.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counted as half.
    It is null if there are no such pairs. It is computed from counts per distinct score and a range-bucketed
    cumulative sum of negatives, which avoids generating pairs or sorting a whole group in one task.
    """
    class_counts = {
        "positives": F.count_if(label == 1),
        "negatives": F.count_if(label == 0),
    }
    non_nan_score = F.nanvl(score, F.lit(math.inf)).alias("score")
    score_counts = materialize(
        measure(scored_df, [*groups_df.columns, non_nan_score], class_counts), "scores"
    )
    bucketed_df = with_range_buckets(
        score_counts, "score", estimate_bucket_bounds(score_counts, "score")
    )
    ranked_df = running_totals(
        bucketed_df,
        groups_df.columns,
        ["score"],
        {"negatives_so_far": F.col("negatives")},
    )

    n_positive, n_negative = (
        F.coalesce(F.sum(name), F.lit(0)) for name in class_counts
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_so_far") - F.col("negatives") / 2)
    )
    auc = F.try_divide(u_statistic, n_positive.cast("double") * n_negative)
    metrics = {
        "n_positive": n_positive,
        "n_negative": n_negative,
        "auc": auc,
        "gini": 2 * auc - 1,
    }
    return evaluate_all_groups(ranked_df, groups_df, metrics)


def cross_validate_mean(rows: DataFrame, target: str) -> DataFrame:
    """Return the out-of-fold target mean as ``prediction`` and its ``fold_rmse`` for each ``fold``."""
    fold_stats = rows.groupBy("fold").agg(
        F.count(target).alias("n"),
        F.sum(target).cast("double").alias("total"),
        F.var_pop(target).alias("variance"),
    )

    def sum_other_folds(column: str) -> Column:
        # An unpartitioned window is safe here: there is only one row per fold.
        return F.sum(column).over(Window.partitionBy()) - F.col(column)

    prediction = F.try_divide(sum_other_folds("total"), sum_other_folds("n"))
    bias = F.col("total") / F.col("n") - F.col("prediction")
    return fold_stats.withColumn("prediction", prediction).select(
        "fold", "prediction", F.sqrt(F.col("variance") + bias * bias).alias("fold_rmse")
    )


def bootstrap_mean(
    rows: DataFrame,
    key: str,
    value: Column,
    n_rows: int,
    n_resamples: int = 200,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row with ``n_rows``, ``mean``, ``std_error`` and a 95% confidence interval (``lower``, ``upper``).

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight per resample, so all resamples are
    computed in one pass. Duplicate rows, which share a key, are counted first. Keys are then hashed
    into buckets, each with its own seeded generator, so the result does not depend on input
    partitioning or row order. The table's ``n_rows`` determines the number of buckets.
    """

    def resample_bucket(bucket_key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        counts = table["copies"].to_numpy()
        values = table["value"].to_numpy()
        rng = np.random.default_rng([seed, bucket_key[0].as_py()])
        # Resample 0 is the original data.
        weights = np.vstack([counts, rng.poisson(counts, (n_resamples, len(counts)))])
        return pa.table(
            {
                "resample": np.arange(len(weights)),
                "n": weights.sum(axis=1),
                "total": weights @ values,
            }
        )

    n_buckets = max(math.ceil(n_rows / RESAMPLING_BUCKET_ROWS), 2)
    means = (
        rows.groupBy(F.col(key).alias("key"))
        .agg(F.count("*").alias("copies"), F.min(value).alias("value"))
        .withColumn("bucket", random_below(n_buckets, seed, "resampling", "key"))
        .repartition(shuffle_width(rows.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(resample_bucket, "resample bigint, n bigint, total double")
        .groupBy("resample")
        .agg(
            F.sum("n").alias("n"),
            F.try_divide(F.sum("total"), F.sum("n")).alias("mean"),
        )
    )
    is_original = F.col("resample") == 0
    resampled_mean = F.when(~is_original, F.col("mean"))
    return means.agg(
        F.coalesce(F.max(F.when(is_original, F.col("n"))), F.lit(0)).alias("n_rows"),
        F.max(F.when(is_original, F.col("mean"))).alias("mean"),
        F.stddev_samp(resampled_mean).alias("std_error"),
        F.percentile(resampled_mean, 0.025).alias("lower"),
        F.percentile(resampled_mean, 0.975).alias("upper"),
    )
