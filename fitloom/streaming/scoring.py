"""Streaming inference using the latest model checkpoint available when the stream starts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.datasets import claims, digits
from fitloom.functions.numeric import above_threshold, argmax, softmax
from fitloom.models.catalog import CLAIM_NET, DIGIT_NET
from fitloom.models.network_scoring import probability, score_checkpoints
from fitloom.sources.delimited import filter_non_blank, parse_images
from fitloom.sources.lines import OK, accepted, get_rejected_lines
from fitloom.sources.model_store import ModelStore
from fitloom.sources.versioned import VersionedTable
from fitloom.streaming.runner import (
    run_available_now,
    deduplicate_stream,
    for_each_batch,
)
from fitloom.workspace import cached


def score_arriving_policies(
    policies: DataFrame, save_dir: str, output_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Append each policy's claim probability and predicted class to the ``predictions`` table."""
    spark = policies.sparkSession
    path = f"{output_dir}/predictions"
    store = ModelStore(spark, save_dir)
    scored_df = score_checkpoints(
        claims.vectors(policies, claims.ID), store, [store.require(CLAIM_NET)]
    )
    predictions_df = scored_df.select(
        claims.ID,
        probability(),
        above_threshold(probability(), threshold).alias("predicted"),
    )
    run_available_now(
        predictions_df.writeStream.format("parquet").option("path", path), output_dir
    )
    return spark.read.schema(predictions_df.schema).parquet(path)


def classify_arriving_lines(
    lines: DataFrame, save_dir: str, output_dir: str, feed: str = "digits"
) -> DataFrame:
    """Parse and classify a feed's digit CSV lines, writing results to ``predictions`` and rejects to ``quarantine``.

    Deduplication runs after scoring, once the pixel data has been dropped, to avoid shuffling images.
    """
    spark = lines.sparkSession
    store = ModelStore(spark, save_dir)
    parsed_df = parse_images(
        filter_non_blank(lines.filter(F.col("feed") == feed)).select(
            "line_id", "file_id", "line"
        )
    )
    # Score rejected lines as blank images to avoid splitting the stream.
    vectors_df = parsed_df.withColumns(
        {
            "line": F.when(F.col("status") != OK, F.col("line")),
            "features": F.coalesce("pixels", digits.blank_image()),
        }
    ).drop("pixels")
    logits = F.col("outputs")
    scored_df = score_checkpoints(vectors_df, store, [store.require(DIGIT_NET)]).select(
        *vectors_df.columns[:-1],
        argmax(logits).alias("predicted"),
        F.array_max(softmax(logits)).alias("confidence"),
    )

    def select_predictions(df: DataFrame) -> DataFrame:
        return accepted(df).drop("line", "status")

    quarantine = VersionedTable(
        spark, f"{output_dir}/quarantine", get_rejected_lines(scored_df).schema
    )
    predictions = VersionedTable(
        spark, f"{output_dir}/predictions", select_predictions(scored_df).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            quarantine.append(get_rejected_lines(batch_df), batch_id)
            predictions.append(select_predictions(batch_df), batch_id)

    for_each_batch(
        deduplicate_stream(scored_df, "line_id"), output_dir, write_batch, predictions
    )
    return predictions.read()
