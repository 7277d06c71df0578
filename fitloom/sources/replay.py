"""Parquet streaming sources: ingest a landing directory, or replay a stored table as a backfill."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.sources.tables import read_table, table_path
from fitloom.workspace import (
    core_count,
    input_bytes,
    input_file_count,
    create_scratch_dir,
)

REPLAY_BATCHES = 3
MIN_REPLAY_FILE_BYTES = 256 * 2**10


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files in a directory, oldest first, with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def replay_table(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay all rows of a stored table, unchanged, as a stream of about ``n_batches`` micro-batches.

    A file cannot be split across micro-batches. A table with enough files is streamed in place;
    otherwise it is first rewritten as smaller files in a scratch directory.
    """
    df = read_table(spark, data_dir, name)
    path = table_path(data_dir, name)
    if input_file_count(df) < n_batches:
        files_per_batch = min(
            math.ceil(input_bytes(df) / n_batches / MIN_REPLAY_FILE_BYTES),
            core_count(spark),
        )
        rows_per_file = math.ceil(df.count() / (n_batches * max(files_per_batch, 1)))
        path = f"{create_scratch_dir(spark, 'replay')}/{name}"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_parquet_stream(
        spark, path, df.schema, max(math.ceil(input_file_count(df) / n_batches), 1)
    )
