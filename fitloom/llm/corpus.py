"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.keyed import latest_per_key
from fitloom.operators.metrics import measure
from fitloom.sources.tables import write_table
from fitloom.workspace import materialize, shuffle_width, temporary_dir

MAX_LOOKUP_BYTES = 32 * 2**20

Store = Callable[[DataFrame], DataFrame]


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with Unicode replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text``."""
    return docs_df.select(F.col("doc_id").cast("bigint"), sanitize_text("text"))


def held_out(n_folds: int = 5) -> Column:
    """Flag documents in the holdout fold, which must not be used for training. Null ids are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame to shared storage. The tables are deleted on exit."""
    with temporary_dir(spark, purpose) as temp_dir:
        table_ids = count()
        yield lambda rows: write_table(rows, f"{temp_dir}/{next(table_ids)}")


class WorkerSingleton:
    """An object built lazily, once per Python worker, from size-bounded broadcast data and reused across tasks."""

    def __init__(
        self, spark: SparkSession, data: Any, build: Callable[[Any], Any]
    ) -> None:
        self._shared = spark.sparkContext.broadcast({"data": data})
        self._build = build

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["data"])
        return cache["built"]


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """Broadcast a materialized DataFrame if its size, estimated by row count, fits; else hint a sort-merge join."""
    return (
        F.broadcast(df)
        if df.count() * row_bytes <= MAX_LOOKUP_BYTES
        else df.hint("merge")
    )


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, having: str = "true", **aggs: Column
) -> DataFrame:
    """Add group-level aggregates to each row, keeping the groups that satisfy the SQL condition ``having``.

    Unlike a window, this splits skewed groups: it pre-aggregates before the shuffle and joins back on a salted key.
    """
    salted_df = rows.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(shuffle_width(rows.sparkSession)))
    )
    groups_df = measure(
        salted_df, [key], {**aggs, "salt": F.collect_set("salt")}
    ).filter(having)
    return salted_df.join(
        groups_df.withColumn("salt", F.explode("salt")), [key, "salt"]
    ).drop("salt")


def filter_by_keep_flags(
    docs_df: DataFrame, key: Column, flags_df: DataFrame, key_bytes: int
) -> DataFrame:
    """Filter ``docs_df`` by ``flags_df``, which has one ``(key, kept)`` per input row, preserving the schema.

    Each kept key is deduplicated to exactly one row. Rows with a null key are always retained.
    """
    key_stats_df = flags_df.groupBy("key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_keys_df = materialize(
        key_stats_df.filter("n_rows > 1 OR NOT kept"), "verdicts"
    )
    keyed_df = docs_df.select(key.alias("key"), F.struct("*").alias("row"))
    result_df = keyed_df.join(
        broadcast_if_small(affected_keys_df.select("key"), key_bytes),
        "key",
        "left_anti",
    )
    duplicate_keys_df = affected_keys_df.filter("kept").select("key")
    if not duplicate_keys_df.isEmpty():
        duplicates_df = keyed_df.join(
            broadcast_if_small(duplicate_keys_df, key_bytes), "key", "left_semi"
        )
        hashed_df = duplicates_df.withColumn("content", F.xxhash64(F.to_json("row")))
        result_df = result_df.unionByName(
            latest_per_key(hashed_df, ["key"], ["content"]).drop("content")
        )
    return result_df.select("row.*")
