"""Per-key deduplication and joins that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.workspace import shuffle_width

MAX_LOOKUP_BYTES = 64 * 2**20


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the latest row according to the ``order`` columns.

    Spark also applies the rank limit before the shuffle, so each task emits only one row per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*map(F.desc, order)))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    lookup_bytes: Column,
    n_rows: str,
    salt_by: str
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table that has one row per key and may grow with the data.

    ``lookup_bytes`` estimates the size of a lookup row, and ``n_rows`` names the lookup column holding each
    key's row count. Small lookups are broadcast. Otherwise, keys with more than one partition's share of
    the rows are salted using ``salt_by`` to spread them over as many partitions as needed.
    """
    total_bytes, total_rows = lookup_df.agg(F.sum(lookup_bytes), F.sum(n_rows)).first()
    if (total_bytes or 0) <= MAX_LOOKUP_BYTES:
        return rows.join(F.broadcast(lookup_df.drop(n_rows)), list(keys))

    rows_per_partition = total_rows / shuffle_width(rows.sparkSession)
    lookup_df = lookup_df.withColumn(
        "_salts", F.ceil(F.col(n_rows) / rows_per_partition)
    ).drop(n_rows)
    # Safe to broadcast: there are always fewer hot keys than shuffle partitions.
    hot_keys_df = F.broadcast(lookup_df.filter("_salts > 1").select(*keys, "_salts"))
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("_salts", F.lit(1)))
    salted_df = (
        rows.join(hot_keys_df, list(keys), "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    replicated_lookup_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_salts")
    return salted_df.join(replicated_lookup_df.hint("merge"), [*keys, "_salt"]).drop(
        "_salt"
    )
