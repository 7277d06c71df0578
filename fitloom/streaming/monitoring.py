"""Incrementally maintained statistics, vocabularies and run summaries."""

from pyspark.sql import DataFrame

from fitloom.operators.columns import feature_columns
from fitloom.operators.profiling import (
    FEATURE_INDEX,
    cell_statistics,
    cells,
    add_missing_features,
    with_feature_names,
)
from fitloom.operators.run_logs import filter_cost_entries, hourly_cost, run_status
from fitloom.operators.vocabulary import (
    WIDE_CARDINALITY_LIMIT,
    filter_encodable_levels,
    merge_level_counts,
    partial_level_counts,
)
from fitloom.sources.versioned import VersionedTable
from fitloom.streaming.runner import (
    deduplicate_stream,
    for_each_batch,
    upsert_aggregate,
)


def track_column_statistics(rows: DataFrame, output_dir: str) -> DataFrame:
    """Maintain each feature's counts, mean, standard deviation, min and max in the ``statistics`` table."""
    features = feature_columns(rows)
    stats_df = upsert_aggregate(
        cell_statistics(cells(rows, features)),
        [FEATURE_INDEX],
        output_dir,
        "statistics",
    )
    return with_feature_names(add_missing_features(stats_df, len(features)), features)


def track_vocabulary(
    rows: DataFrame, output_dir: str, bound: int = WIDE_CARDINALITY_LIMIT
) -> DataFrame:
    """Maintain the levels of features eligible for one-hot encoding in the ``vocabulary`` table.

    State is capped at ``bound`` levels per feature. A feature that reaches this cardinality is
    permanently dropped from the vocabulary, and its state stops growing.
    """
    spark = rows.sparkSession
    features = feature_columns(rows)
    level_schema = "level double, level_no int, n_rows bigint"
    levels = VersionedTable(
        spark, f"{output_dir}/levels", f"{FEATURE_INDEX} int, {level_schema}"
    )
    vocabulary = VersionedTable(
        spark, f"{output_dir}/vocabulary", f"feature string, {level_schema}"
    )

    def update_vocabulary(batch_df: DataFrame, batch_id: int) -> None:
        partial_counts_df = partial_level_counts(batch_df, features, bound, fill=True)
        merged_df = merge_level_counts(
            partial_counts_df.unionByName(
                levels.read(before=batch_id).drop("level_no")
            ),
            bound,
        )
        vocabulary.replace(
            with_feature_names(
                filter_encodable_levels(levels.replace(merged_df, batch_id), bound),
                features,
            ),
            batch_id,
        )

    for_each_batch(rows, output_dir, update_vocabulary, vocabulary)
    return vocabulary.read()


def track_hourly_cost(log: DataFrame, output_dir: str) -> DataFrame:
    """Maintain each run's hourly cost in the ``hours`` table.

    Late entries are always counted, so there is no watermark and the state grows with the log.
    """
    entries_df = deduplicate_stream(
        filter_cost_entries(log).drop("model", "metric"), "log_id"
    )
    return upsert_aggregate(
        hourly_cost(entries_df), ["run_id", "hour_start"], output_dir, "hours"
    )


def track_run_status(log: DataFrame, output_dir: str) -> DataFrame:
    """Maintain one status row per run in the ``runs`` table. Duplicates do not affect the min/max aggregates."""
    return upsert_aggregate(
        run_status(filter_cost_entries(log)), ["run_id"], output_dir, "runs"
    )
