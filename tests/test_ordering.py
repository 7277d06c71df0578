"""Ranking, batching and joins must give exact results and keep partitions balanced on skewed data."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fitloom.operators import batching, keyed, ordering, run_logs
from fitloom.sources.tables import create_dataframe
from tests.helpers import assert_same_rows


def _make_numbered_rows(spark, n_rows: int) -> ordering.IndexedRows:
    return ordering.IndexedRows(
        spark.range(n_rows).withColumn("row_idx", F.col("id")), n_rows
    )


def test_number_rows_handles_gaps_and_keys_beyond_double_precision(spark):
    keys = [-(2**63), -7, *range(0, 9000, 3), 2**62, 2**62 + 1, 2**63 - 1]
    numbered = ordering.number_rows(
        create_dataframe(spark, zip(keys[::-1]), "key bigint"), "key"
    )

    assert numbered.n_rows == len(keys)
    assert_same_rows(numbered.rows, zip(keys, range(len(keys))))


def test_running_totals_split_skewed_group_into_buckets(spark):
    df = spark.range(6000).selectExpr("if(id % 3 = 0, id % 7 + 1, 0) AS team", "id")
    bucketed = ordering.with_range_buckets(
        df, "id", ordering.estimate_bucket_bounds(df, "id")
    )
    expected = []
    for team in range(8):
        ids = [
            row_id
            for row_id in range(6000)
            if (row_id % 7 + 1 if row_id % 3 == 0 else 0) == team
        ]
        expected += [
            (team, row_id, total) for row_id, total in zip(ids, accumulate(ids))
        ]

    assert_same_rows(
        ordering.running_totals(bucketed, ["team"], ["id"], {"total": F.col("id")}),
        expected,
    )
    assert (
        bucketed.groupBy("team", ordering.BUCKET_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 400
    )


@pytest.mark.parametrize("one_task_rows", [1000, 2])
def test_head_returns_first_rows_by_key(spark, monkeypatch, one_task_rows):
    monkeypatch.setattr(ordering, "ONE_TASK_ROWS", one_task_rows)
    assert_same_rows(
        ordering.head(spark.range(100, 0, -2), "id", 3), [(1, 2), (2, 4), (3, 6)]
    )


@pytest.mark.parametrize(("n_rows", "sizes"), [(8, [4, 4]), (9, [4, 4, 1])])
def test_no_chunk_is_empty(spark, n_rows, sizes):
    chunks = (
        batching.with_chunks(_make_numbered_rows(spark, n_rows), 4)
        .groupBy("chunk_no", "chunk_rows")
        .count()
    )
    assert_same_rows(
        chunks, [(chunk_no, size, size) for chunk_no, size in enumerate(sizes)]
    )


@pytest.mark.parametrize("n_rows", [0, 1, 2, 4, 5, 9, 10, 101])
def test_cyclic_batches_match_cursor_based_reference(spark, n_rows):
    expected = []
    for rule, period in (("n", max(n_rows, 1)), ("n_minus_1", max(n_rows - 1, 1))):
        cursor = 0
        for step in range(13):
            expected += [
                (rule, step, row) for row in range(cursor, min(cursor + 4, n_rows))
            ]
            cursor = (cursor + 4) % period

    numbered = _make_numbered_rows(spark, n_rows)
    batches = batching.cyclic_batches(numbered, 4, 13, list(batching.WRAP_RULES))
    assert_same_rows(batches.select("wrap_rule", "step", "id"), expected)
    actual_ids = [
        row.id
        for row in batching.get_cyclic_batch(numbered, 4, 5, "n_minus_1").collect()
    ]
    assert actual_ids == [
        row for rule, step, row in expected if (rule, step) == ("n_minus_1", 5)
    ]


def test_join_salts_hot_key_when_lookup_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_LOOKUP_BYTES", 0)
    df = spark.range(3000).selectExpr("if(id < 2000, 0, id % 50) AS file", "id")
    lookup = df.groupBy("file").count().withColumn("fact", F.col("file") * 10)
    joined = keyed.join_lookup(
        df, lookup, ["file"], lookup_bytes=F.lit(8), n_rows="count", salt_by="id"
    )

    assert_same_rows(joined, df.withColumn("fact", F.col("file") * 10))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert (
            joined.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 1500
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_cost_curve_windows_span_single_step_buckets(spark):
    # The first run determines the early bucket boundaries, so the second has at most one step in each of those buckets.
    steps = {
        1: range(9000),
        2: [*range(0, 9000, 1500), *range(9000, 11_000)],
        3: range(0, 3000, 150),
    }
    costs = {
        run: [float((step * 37 + 50) % 101) for step in run_steps]
        for run, run_steps in steps.items()
    }
    entries = [
        (run, step, cost) for run in steps for step, cost in zip(steps[run], costs[run])
    ]
    log = create_dataframe(
        spark, entries, "run_id bigint, step bigint, reading double"
    ).selectExpr(
        "*",
        "run_id * 100000 + step AS log_id",
        "'cost' AS metric",
        "timestamp_seconds(0) AS logged_at",
    )
    expected = []
    for run, run_costs in costs.items():
        for i, step in enumerate(steps[run]):
            window = run_costs[max(i - 9, 0) : i + 1]
            best = min(run_costs[: i + 1])
            expected.append(
                (
                    run,
                    step,
                    run_costs[i],
                    sum(window) / len(window),
                    best,
                    steps[run][run_costs.index(best)],
                )
            )

    assert_same_rows(run_logs.cost_curves(log), expected)


@pytest.mark.parametrize("n_partitions", [200, 16_000])
def test_only_long_runs_are_bucketed_and_few_points_are_replicated(
    spark, monkeypatch, n_partitions
):
    monkeypatch.setattr(ordering, "shuffle_width", lambda _: n_partitions)
    log = spark.range(40_000).selectExpr(
        "if(id < 4000, 0, id div 100) AS run_id",
        "if(id < 4000, id, id % 100) AS step",
        "id AS log_id",
        "sin(id) AS reading",
        "'cost' AS metric",
        "timestamp_seconds(0) AS logged_at",
    )
    points = run_logs.bucketed_costs(log, smoothing_steps=10)

    assert run_logs.bucket_lookback_points(points, 9).count() < 400
    assert (
        points.groupBy("run_id", ordering.BUCKET_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 600
    )
