"""Deterministic splits, folds and resamples. Duplicate rows share a key, so they get the same split and fold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.hashing import DEFAULT_SEED, random_below, random_fraction
from fitloom.functions.sql_text import quoted
from fitloom.operators.ordering import number_rows
from fitloom.workspace import run_concurrently, shuffle_width

TRAIN = "train"
HOLDOUT = "holdout"
HOLDOUT_FRACTION = 0.25
N_FOLDS = 5
COPIES_PER_PIECE = 10_000


def side(
    key: str, holdout_fraction: float = HOLDOUT_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Assign a random ``holdout_fraction`` of the keys to 'holdout' and the rest to 'train'."""
    return F.when(
        random_fraction(seed, "holdout", key) < holdout_fraction, HOLDOUT
    ).otherwise(TRAIN)


def fold(key: str, n_folds: int = N_FOLDS, seed: int = DEFAULT_SEED) -> Column:
    """Assign each key a random fold from 0 to ``n_folds - 1``."""
    return random_below(n_folds, seed, "fold", key).cast("int")


def bootstrap(rows: DataFrame, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly as many rows as the input has, with replacement, adding ``draw_no`` as the first column.

    Rows with the same numeric ``key`` must be exact duplicates; each duplicate can be drawn separately.
    Duplicates are counted before sorting, so the sample does not depend on input partitioning or row order.
    """
    spark = rows.sparkSession
    non_key_aggs = [
        F.expr(f"first({quoted(name)}) AS {quoted(name)}")
        for name in rows.columns
        if name != key
    ]
    deduplicated_df = rows.groupBy(key).agg(
        F.count("*").alias("_copies"), *non_key_aggs
    )
    (indexed_df, n_rows), max_copies = run_concurrently(
        spark,
        lambda: number_rows(deduplicated_df, key, copies="_copies", source=rows),
        lambda: deduplicated_df.agg(F.max("_copies")).first()[0] or 0,
    )

    row_idx = F.col("row_idx")
    last_idx = F.col("_last")
    population = indexed_df.withColumn("_last", row_idx + F.col("_copies") - 1)
    if max_copies > COPIES_PER_PIECE:
        # Avoid skew: split a hot key's index range into chunks and repartition before exploding it.
        population = (
            population.withColumn(
                "row_idx",
                F.explode(F.sequence(row_idx, last_idx, F.lit(COPIES_PER_PIECE))),
            )
            .withColumn("_last", F.least(last_idx, row_idx + COPIES_PER_PIECE - 1))
            .repartition(shuffle_width(spark), "row_idx")
        )
    population = population.withColumn(
        "row_idx", F.explode(F.sequence(row_idx, last_idx))
    )

    draws = spark.range(n_rows, numPartitions=shuffle_width(spark)).select(
        F.col("id").alias("draw_no"),
        random_below(max(n_rows, 1), seed, "bootstrap", "id").alias("row_idx"),
    )
    return draws.join(population, "row_idx").selectExpr(
        "draw_no", *map(quoted, rows.columns)
    )
