"""Split a DataFrame into chunks and batches for scoring and training loops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.hashing import DEFAULT_SEED, random_fraction
from fitloom.functions.numeric import integer_divide
from fitloom.operators.ordering import (
    BUCKET_COLUMN,
    IndexedRows,
    running_totals,
    bucket_count,
)

# Offset from the end of the table at which the batch cursor wraps around, per rule.
WRAP_RULES = {"n": 0, "n_minus_1": 1}


def with_chunks(indexed: IndexedRows, chunk_size: int) -> DataFrame:
    """Add each row's ``chunk_no`` and that chunk's row count, ``chunk_rows``. Chunks are never empty."""
    remaining_rows = indexed.n_rows - F.col("chunk_no") * chunk_size
    return indexed.rows.withColumn(
        "chunk_no", integer_divide(F.col("row_idx"), chunk_size)
    ).withColumn("chunk_rows", F.least(remaining_rows, F.lit(chunk_size)))


def _period(n_rows: int, wrap_rule: str) -> int:
    return max(n_rows - WRAP_RULES[wrap_rule], 1)


def cyclic_batches(
    indexed: IndexedRows,
    batch_size: int,
    n_steps: int,
    wrap_rules: Sequence[str] = ("n",),
) -> DataFrame:
    """Return each row once per batch containing it, with the batch's ``step``, ``start_idx`` and ``wrap_rule``.

    Step k starts at ``k * batch_size`` modulo the rule's period; batches are truncated at the end of the table.
    A row appears at most once per cycle over the table, so its steps can be computed without a join.
    """
    periods = {rule: _period(indexed.n_rows, rule) for rule in wrap_rules}
    rule_structs = [
        F.struct(
            F.lit(rule).alias("wrap_rule"),
            F.lit(period).cast("bigint").alias("_period"),
        )
        for rule, period in periods.items()
    ]
    df = indexed.rows.select("*", F.inline(F.array(*rule_structs)))
    row_idx = F.col("row_idx")
    step = F.col("step")
    period = F.col("_period")

    def explode_sequence(last: int) -> Column:
        return F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.lit(max(last, 0)).cast("bigint"))
        )

    last_cycle = (n_steps - 1) * batch_size // min(periods.values())
    if last_cycle < n_steps:
        cycle_start = F.col("_lap") * period
        df = (
            df.withColumn("_lap", explode_sequence(last_cycle))
            .withColumn("step", integer_divide(row_idx + cycle_start, batch_size))
            .filter((step * batch_size - cycle_start).between(0, period - 1))
        )
    else:
        df = df.withColumn("step", explode_sequence(n_steps - 1))
    return (
        df.withColumn("start_idx", step * batch_size % period)
        .filter(
            (step < n_steps) & (row_idx - F.col("start_idx")).between(0, batch_size - 1)
        )
        .drop("_lap", "_period")
    )


def get_cyclic_batch(
    indexed: IndexedRows, batch_size: int, step: int, wrap_rule: str = "n"
) -> DataFrame:
    """Return the full rows for a single step of ``cyclic_batches``, ordered by ``row_idx``."""
    start = step * batch_size % _period(indexed.n_rows, wrap_rule)
    return indexed.rows.filter(
        F.col("row_idx").between(start, start + batch_size - 1)
    ).orderBy("row_idx")


def shuffled_epochs(
    df: DataFrame,
    key_col: str,
    epochs: Sequence[int],
    batch_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row once per ``epoch``, with its ``row_idx`` and ``batch_no`` in that epoch's random order.

    The order depends only on the seed, the epoch and the unique key.
    """
    bucketed_df = (
        df.withColumn("epoch", F.explode(F.lit(list(epochs))))
        .withColumn("_draw", random_fraction(seed, "epoch order", "epoch", key_col))
        .withColumn(BUCKET_COLUMN, F.floor(F.col("_draw") * bucket_count(df)))
    )
    return (
        running_totals(
            bucketed_df, ["epoch"], ["_draw", key_col], {"row_idx": F.lit(1)}
        )
        .withColumn("row_idx", F.col("row_idx") - 1)
        .withColumn("batch_no", integer_divide(F.col("row_idx"), batch_size))
        .drop("_draw")
    )


def get_shuffled_epoch(
    df: DataFrame, key_col: str, epoch: int, batch_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the full rows for a single epoch of ``shuffled_epochs``, in that epoch's shuffled order."""
    return shuffled_epochs(df, key_col, [epoch], batch_size, seed).orderBy("row_idx")
