"""Skew-tolerant exact deduplication, for corpora where one text may account for a large share of the rows.

Duplicates are aggregated in three stages: within each partition, per digest and salt, and across the salts
of a digest. Every stage compares the full text, so the digest is only a partitioning key and hash collisions
never merge different texts. The number of salts for a digest grows with its row count. Digests with a single
salt skip the third stage, so most text is shuffled only once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.corpus import filter_by_keep_flags
from fitloom.workspace import materialize

ROWS_PER_SALT = 32
# Rows per salt scales with table size so that at most this many digests are salted, which bounds the broadcast.
MAX_SALTED_DIGESTS = 100_000


def sha256(text: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the text's UTF-8 bytes, treating null as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _combine_adjacent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Collapse consecutive rows with identical text in each batch into one row with a list of their ids."""
    for batch in batches:
        if batch.num_rows:
            text_changed = pc.not_equal(batch["text"][1:], batch["text"][:-1]).to_numpy(
                zero_copy_only=False
            )
            offsets = np.flatnonzero(np.r_[True, text_changed, True]).astype(np.int32)
            ids = pa.ListArray.from_arrays(offsets, batch["doc_id"])
            yield batch.select(["digest", "text"]).take(offsets[:-1]).append_column(
                "ids", ids
            )


def _compute_salt_counts(df: DataFrame, rows_per_salt: int) -> DataFrame:
    """Return ``n_salts`` for each digest that needs more than one salt."""
    bucket_size = max(rows_per_salt, df.count() / MAX_SALTED_DIGESTS)
    return (
        df.groupBy("digest")
        .agg(F.ceil(F.count("*") / bucket_size).alias("n_salts"))
        .filter("n_salts > 1")
    )


def _merge_within_salts(
    local_groups_df: DataFrame, salt_counts_df: DataFrame
) -> DataFrame:
    """Add ``keep_id`` and ``group_size`` to each partition-local group, aggregated per text within its salt.

    ``variant`` distinguishes texts that share a digest and salt. For salted digests, one row per variant
    retains the text for the comparison across salts.
    """
    salt = F.pmod(F.xxhash64("ids"), F.coalesce("n_salts", F.lit(1)))
    salted_df = local_groups_df.join(
        F.broadcast(salt_counts_df), "digest", "left"
    ).withColumn("salt", salt)
    salt_window = Window.partitionBy("digest", "salt").orderBy("text")
    text_window = salt_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_first_row = F.row_number().over(salt_window) == F.rank().over(salt_window)
    return salted_df.select(
        "digest",
        "salt",
        "ids",
        F.rank().over(salt_window).alias("variant"),
        F.max(F.array_max("ids")).over(text_window).alias("keep_id"),
        F.sum(F.size("ids")).over(text_window).alias("group_size"),
        F.col("n_salts").isNotNull().alias("salted"),
        F.when(is_first_row & F.col("n_salts").isNotNull(), F.col("text")).alias(
            "text"
        ),
    )


def _merge_across_salts(merged_df: DataFrame) -> DataFrame:
    """Replace the per-salt ``keep_id`` and ``group_size`` with aggregates over all salts with the same text."""
    join_keys = ["digest", "salt", "variant"]
    text_window = Window.partitionBy("digest", "text")
    global_groups_df = merged_df.filter(F.col("text").isNotNull()).select(
        *join_keys,
        F.max("keep_id").over(text_window).alias("keep_id"),
        F.sum("group_size").over(text_window).alias("group_size"),
    )
    return (
        merged_df.filter("salted")
        .select(*join_keys, "ids")
        .join(global_groups_df, join_keys)
    )


def find_exact_duplicates(
    docs_df: DataFrame,
    hash_fn: Callable[[Column], Column] = sha256,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest`` for every input row.

    Texts are compared byte for byte, with null treated as empty. The largest id in each duplicate group is kept,
    and null ids rank lowest. Rows with the same id and text are all counted and returned with the same flag.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed_df = docs_df.select(
        F.col("doc_id").cast("bigint"),
        hash_fn(text).alias("digest"),
        text.cast("binary").alias("text"),
    )
    sorted_df = hashed_df.sortWithinPartitions("digest", "text", "doc_id")
    local_groups_df = sorted_df.mapInArrow(
        _combine_adjacent_duplicates, "digest string, text binary, ids array<bigint>"
    )
    merged_df = materialize(
        _merge_within_salts(
            local_groups_df, _compute_salt_counts(hashed_df, rows_per_salt)
        ),
        "copies",
    )

    columns = ["ids", "keep_id", "group_size", "digest"]
    groups_df = (
        merged_df.filter("NOT salted")
        .select(columns)
        .union(_merge_across_salts(merged_df).select(columns))
    )
    keep_flag = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return groups_df.withColumn("doc_id", F.explode("ids")).select(
        "doc_id", "keep_id", "group_size", keep_flag, "digest"
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs_df`` by text, keeping the row with the largest id and preserving all columns."""
    flags_df = find_exact_duplicates(docs_df).select(
        F.struct("doc_id", "digest").alias("key"), "kept"
    )
    join_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sha256(F.col("text")).alias("digest"),
    )
    return filter_by_keep_flags(docs_df, join_key, flags_df, key_bytes=128)
