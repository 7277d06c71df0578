"""Run streaming queries over all available input, with exactly-once sinks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fitloom.sources.versioned import VersionedTable


def run_available_now(writer: DataStreamWriter, output_dir: str) -> None:
    """Process all available data, storing the streaming checkpoint under ``output_dir``."""
    writer.option("checkpointLocation", f"{output_dir}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()


def for_each_batch(
    stream_df: DataFrame,
    output_dir: str,
    handler: Callable[[DataFrame, int], object],
    commit_table: VersionedTable,
    output_mode: str = "append",
) -> None:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch not yet committed to ``commit_table``.

    The handler must write ``commit_table`` last.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if commit_table.versions.has(batch_id):
            # Spark commits the streaming state only if the micro-batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            handler(batch_df, batch_id)

    run_available_now(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch_once),
        output_dir,
    )


def upsert_aggregate(
    aggregate_df: DataFrame, keys: Sequence[str], output_dir: str, name: str
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into the table ``name`` after every micro-batch."""
    table = VersionedTable(
        aggregate_df.sparkSession, f"{output_dir}/{name}", aggregate_df.schema, keys
    )
    for_each_batch(aggregate_df, output_dir, table.upsert, table, "update")
    return table.read()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a numeric ``key`` over its full history, without a watermark.

    Spark shuffles all rows with the same key to one task, so each Arrow batch is deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
