"""Cluster utilities: shared scratch directories, lineage truncation, caching and size-checked broadcasts."""

import math
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import unquote

import numpy as np
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fitloom import filesystem

MAX_BROADCAST_BYTES = 512 * 2**20
MIN_SPLIT_BYTES = 4 * 2**20
MAX_CONCURRENT_JOBS = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fitloom-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return filesystem.make_temporary_folder(
        spark, get_checkpoint_dir(spark), f"fitloom-{purpose}"
    )


def temporary_dir(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager that creates an empty shared directory and deletes it on exit."""
    return filesystem.short_lived_folder(
        spark, get_checkpoint_dir(spark), f"fitloom-{purpose}"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, so the result survives executor loss."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, purpose)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the application can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_width(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use, at least one per core."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), core_count(spark))


def input_file_count(rows: DataFrame) -> int:
    """Count the input files of ``rows`` without fetching potentially millions of paths from the JVM."""
    return 0 if rows.isStreaming else len(rows._jdf.inputFiles())


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows``. Intended for inputs known to have few files."""
    return sum(
        filesystem.file_size(rows.sparkSession, unquote(path))
        for path in rows.inputFiles()
    )


def _estimate_split_count(spark: SparkSession, path: str) -> int:
    """Estimate the number of input splits for a file."""
    n_splits = math.ceil(filesystem.file_size(spark, path) / MIN_SPLIT_BYTES)
    if n_splits > 1 and path.endswith(".parquet"):
        return min(n_splits, filesystem.row_group_count(spark, path))
    return n_splits


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the scan would use at most half of them.

    This only applies to inputs with few files and row groups, so large tables are never shuffled.
    """
    spark = rows.sparkSession
    n_cores = core_count(spark)
    if not 0 < input_file_count(rows) <= n_cores / 2:
        return rows
    n_splits = sum(
        _estimate_split_count(spark, unquote(path)) for path in rows.inputFiles()
    )
    return rows if n_splits > n_cores / 2 else rows.repartition(n_cores)


def broadcast_arrays(
    spark: SparkSession, arrays: Mapping[Any, np.ndarray]
) -> Broadcast:
    """Broadcast named arrays after checking their total size against ``MAX_BROADCAST_BYTES``."""
    total_bytes = sum(array.nbytes for array in arrays.values())
    if total_bytes > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{total_bytes:,} bytes of parameters exceed the broadcast limit of {MAX_BROADCAST_BYTES:,}"
        )
    return spark.sparkContext.broadcast(dict(arrays))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
