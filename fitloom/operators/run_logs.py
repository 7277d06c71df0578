"""Deduplicate and summarize training logs, whose entries may be late, duplicated or replayed after a restart."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.numeric import finite, is_finite
from fitloom.operators.ordering import (
    BUCKET_COLUMN,
    bucket_count,
    estimate_bucket_bounds,
    with_range_buckets,
)

COST_METRIC = "cost"
METRIC_KEY = ("run_id", "step", "metric")
SMOOTHING_STEPS = 10
# Minimum average number of entries in a run's bucket per lookback point copied into it.
ENTRIES_PER_COPY = 50
SECONDS_PER_HOUR = 3600


def filter_cost_entries(log_df: DataFrame) -> DataFrame:
    """Return the log entries for the cost metric."""
    return log_df.filter(F.col("metric") == COST_METRIC)


def _latest_entry() -> Column:
    return F.max(F.struct("logged_at", "log_id", "reading"))


def deduplicate_metrics(entries: DataFrame) -> DataFrame:
    """Return the latest reading and the entry count per run, step and metric, given distinct log entries."""
    return (
        entries.groupBy(*METRIC_KEY)
        .agg(_latest_entry().alias("latest"), F.count("*").alias("n_entries"))
        .select(
            *METRIC_KEY,
            finite(F.col("latest.reading")).alias("reading"),
            "latest.logged_at",
            "n_entries"
        )
    )


def bucketed_costs(log_df: DataFrame, smoothing_steps: int) -> DataFrame:
    """Return the latest cost per run and step, if finite. Runs long enough to cause skew are range-bucketed by step."""
    entries = filter_cost_entries(log_df)
    min_entries = ENTRIES_PER_COPY * smoothing_steps
    latest_df = entries.groupBy("run_id", "step").agg(
        _latest_entry()["reading"].alias("cost")
    )

    # Safe to collect: there are always fewer long runs than buckets.
    is_long = F.col("count") > max(
        entries.count() / bucket_count(log_df), 2 * min_entries
    )
    lengths = dict(entries.groupBy("run_id").count().filter(is_long).collect())
    in_long_run = F.col("run_id").isin(*lengths)
    bounds = []
    if lengths:
        bounds = estimate_bucket_bounds(
            entries.filter(in_long_run),
            "step",
            sum(lengths.values()) // len(lengths) // min_entries,
        )
    costs = with_range_buckets(
        latest_df.filter(is_finite(F.col("cost"))), "step", bounds
    )
    return costs.withColumn(
        BUCKET_COLUMN, F.when(in_long_run, F.col(BUCKET_COLUMN)).otherwise(0)
    )


def bucket_lookback_points(costs: DataFrame, n_recent: int) -> DataFrame:
    """Return the lowest-cost point and the last ``n_recent`` points that precede each bucket of a run."""
    bucket_window = Window.partitionBy("run_id", BUCKET_COLUMN)
    recent_point = F.when(F.col("from_end") <= n_recent, F.struct("step", "cost"))
    summaries = (
        costs.withColumn(
            "from_end", F.row_number().over(bucket_window.orderBy(F.desc("step")))
        )
        .groupBy("run_id", BUCKET_COLUMN)
        .agg(
            F.collect_list(recent_point).alias("recent"),
            F.min(F.struct("cost", "step")).alias("best"),
        )
    )
    run_window = Window.partitionBy("run_id").orderBy(BUCKET_COLUMN)
    lookback_df = summaries.select(
        "run_id",
        BUCKET_COLUMN,
        F.flatten(
            F.collect_list("recent").over(run_window.rowsBetween(-max(n_recent, 1), -1))
        ).alias("recent"),
        F.min("best")
        .over(run_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("best"),
    ).filter(F.col("best").isNotNull())
    lookback_points = F.array_union(
        F.slice(F.sort_array("recent", asc=False), 1, n_recent),
        F.array(F.struct("best.step", "best.cost")),
    )
    return lookback_df.select("run_id", BUCKET_COLUMN, F.inline(lookback_points))


def cost_curves(log_df: DataFrame, smoothing_steps: int = SMOOTHING_STEPS) -> DataFrame:
    """Return each run's finite cost per step, its moving average, and the running minimum cost with its step.

    Long runs are range-bucketed by step. Each bucket is prefixed with the few lookback points it
    needs, so window functions give exact results without moving a whole run into one task.
    """
    costs = bucketed_costs(log_df, smoothing_steps)
    window = Window.partitionBy("run_id", BUCKET_COLUMN).orderBy("step")
    return (
        costs.withColumn("own", F.lit(True))
        .unionByName(
            bucket_lookback_points(costs, smoothing_steps - 1).withColumn(
                "own", F.lit(False)
            )
        )
        .withColumn(
            "smooth_cost",
            F.avg("cost").over(window.rowsBetween(1 - smoothing_steps, 0)),
        )
        .withColumn(
            "best",
            F.min(F.struct("cost", "step")).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("own")
        .selectExpr(
            "run_id",
            "step",
            "cost",
            "smooth_cost",
            "best.cost AS best_cost",
            "best.step AS best_step",
        )
    )


def hourly_cost(entries: DataFrame) -> DataFrame:
    """Compute counts, max step, and mean and min finite cost per run and UTC hour. Supports streaming input."""
    seconds = F.unix_seconds("logged_at")
    hour_start = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))
    cost = finite(F.col("reading"))
    return entries.groupBy("run_id", hour_start.alias("hour_start")).agg(
        F.count("*").alias("n_entries"),
        F.count_if(cost.isNull()).alias("n_bad"),
        F.max("step").alias("max_step"),
        F.avg(cost).alias("mean_cost"),
        F.min(cost).alias("min_cost"),
    )


def run_status(entries: DataFrame) -> DataFrame:
    """Return each run's latest entry, whether that entry diverged, and the run's best cost. Supports streaming input."""
    last_reading = F.col("last.reading")
    return (
        entries.groupBy("run_id")
        .agg(
            F.max(F.struct("logged_at", "step", "log_id", "reading")).alias("last"),
            F.min(
                F.when(is_finite(F.col("reading")), F.struct("reading", "step"))
            ).alias("best"),
        )
        .select(
            "run_id",
            F.col("last.step").alias("last_step"),
            F.col("last.logged_at").alias("last_logged_at"),
            finite(last_reading).alias("last_cost"),
            (last_reading.isNotNull() & ~is_finite(last_reading)).alias("diverged"),
            F.col("best.reading").alias("best_cost"),
            F.col("best.step").alias("best_step"),
        )
    )
