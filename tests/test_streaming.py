"""Streaming jobs must reach the same final state regardless of micro-batch boundaries and restarts."""

import shutil
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fitloom import cli
from fitloom.datasets import claims
from fitloom.models.state import TrainingState
from fitloom.plans import streams_sql
from fitloom.sources.replay import read_parquet_stream
from fitloom.sources.tables import SCHEMAS, arrow_table, table_path
from fitloom.sources.versioned import Versions
from fitloom.streaming import monitoring, scoring
from fitloom.streaming.deliveries import PolicyIngestion, track_policies
from fitloom.streaming.training import train_on_arrivals
from tests import brute_force
from tests.helpers import assert_same_rows, run, run_sql, crash_on_call


def _delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash just before Spark writes its commit log entry, so the last micro-batch is replayed."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            monitoring.track_column_statistics,
            "claims_train",
            streams_sql.COLUMN_PROFILE,
        ),
        (monitoring.track_vocabulary, "claims_train", streams_sql.VOCABULARY),
        (monitoring.track_hourly_cost, "cost_log", streams_sql.HOURLY_COST),
        (scoring.classify_arriving_lines, "csv_lines", streams_sql.CLASSIFIED_LINES),
    ],
    ids=["statistics", "vocabulary", "hours", "digit lines"],
)
def test_restarts_do_not_drop_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job, table, sql
):
    stream = read_parquet_stream(
        spark,
        table_path(awkward_dir, table),
        cli.STREAM_SCHEMAS[job],
        files_per_batch=2,
    )
    job_kwargs = (
        {"save_dir": awkward_dir} if job is scoring.classify_arriving_lines else {}
    )
    run_job = partial(job, stream, output_dir=str(tmp_path), **job_kwargs)

    with crash_on_call(Versions, "commit", call=2), pytest.raises(
        StreamingQueryException, match="stopped at commit"
    ):
        run_job()
    run_job()
    _delete_last_commit(tmp_path)
    assert_same_rows(run_job(), run_sql(awkward_dir, sql))


def test_newly_arrived_policies_are_scored_by_next_run(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()
    for part_file in Path(table_path(awkward_dir, "claims_test")).iterdir():
        shutil.copy(part_file, landing_dir)
        run(
            "score-arriving-policies",
            input_dir=landing_dir,
            save_dir=awkward_dir,
            output_dir=output_dir,
        )
        _delete_last_commit(output_dir)

    assert_same_rows(
        spark.read.parquet(str(output_dir / "predictions")),
        run_sql(awkward_dir, streams_sql.SCORED_POLICIES),
    )


def test_late_arriving_header_applies_to_entire_file(spark, tmp_path):
    columns = list(claims.COLUMN_TYPES)
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()

    def make_line(first: int, second: int) -> str:
        return f"{first},{second}" + ",0" * len(claims.FEATURES)

    def ingest(*lines: tuple[int, str]):
        # Synthetic files: the file ID is line_id // 10, and higher file IDs have later export timestamps.
        rows = [
            (key, key // 10, "claims", datetime(2026, 3, key // 10, tzinfo=UTC), line)
            for key, line in lines
        ]
        pq.write_table(
            arrow_table(rows, SCHEMAS["csv_lines"]),
            landing_dir / f"{lines[0][0]}.parquet",
        )
        policies = track_policies(
            read_parquet_stream(spark, str(landing_dir), SCHEMAS["csv_lines"], 1),
            output_dir,
        )
        quarantine = PolicyIngestion(spark, output_dir).quarantine()
        return dict(policies.select("id", "line_id").collect()), dict(
            quarantine.select("line_id", "status").collect()
        )

    header = ",".join(columns)
    swapped_header = ",".join([columns[1], columns[0], *columns[2:]])
    first_file = [(10, header), (11, make_line(7, 0))]
    second_file = [(21, header), (22, make_line(7, 1)), (23, make_line(8, 1))]
    assert ingest(*first_file, *second_file, (31, make_line(0, 9))) == (
        {7: 22, 8: 23},
        {},
    )
    assert ingest((32, make_line(1, 6))) == ({7: 22, 8: 23}, {32: "bad_header"})
    assert ingest((30, swapped_header)) == ({6: 32, 7: 22, 8: 23, 9: 31}, {})
    _delete_last_commit(Path(output_dir))
    assert ingest((20, "no header")) == (
        {6: 32, 7: 11, 9: 31},
        dict.fromkeys([21, 22, 23], "bad_header"),
    )


def test_streaming_training_applies_each_batch_exactly_once(
    spark, awkward_dir, tmp_path
):
    images = read_parquet_stream(
        spark,
        table_path(awkward_dir, "digit_train"),
        SCHEMAS["digit_train"],
        files_per_batch=2,
    )
    uninterrupted = train_on_arrivals(images, str(tmp_path / "whole"))
    output_dir = tmp_path / "stopped"

    with crash_on_call(TrainingState, "save", call=2), pytest.raises(
        StreamingQueryException, match="stopped at save"
    ):
        train_on_arrivals(images, str(output_dir))
    train_on_arrivals(images, str(output_dir))
    _delete_last_commit(output_dir)
    resumed = train_on_arrivals(images, str(output_dir))

    usable = brute_force.load_labelled_images(awkward_dir).usable
    assert resumed.n_trained == uninterrupted.n_trained == usable.sum()
    assert np.allclose(resumed.vectors, uninterrupted.vectors, atol=1e-6)
    assert pq.read_table(output_dir / "quarantine").num_rows == (~usable).sum()
    assert sorted(pq.read_table(output_dir / "log")["step"].to_pylist()) == list(
        range(resumed.step)
    )
