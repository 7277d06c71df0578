"""End-to-end job tests covering CLI invocation, file inputs and recovery after interruption."""

import re
import shutil
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fitloom import cli
from fitloom.datasets import claims
from fitloom.jobs import bundles, ingest
from fitloom.jobs import claims as claim_jobs
from fitloom.models.catalog import CLAIM_NET
from fitloom.models.state import TrainingState
from fitloom.plans import evaluation, scoring, streams, training
from fitloom.plans.bookkeeping_sql import COST_LOG_MERGE
from fitloom.plans.scans_sql import CSV_HEADER_SCAN
from fitloom.sources.model_store import ModelStore
from fitloom.sources.tables import table_path
from fitloom.sources.versioned import VersionedTable, Versions
from tests.helpers import (
    TABLES,
    Stop,
    assert_same_rows,
    csv_lines,
    collect_sorted_rows,
    run,
    run_sql,
    crash_on_call,
    read_arrow_table,
    written_plans,
)


def write_lines(path: Path, rows) -> Path:
    na_tokens = {"None": "", "nan": "NaN"}
    path.write_text(
        "".join(
            ",".join(na_tokens.get(value, value) for value in map(str, row)) + "\n"
            for row in rows
        )
    )
    return path


def read_sorted_column(path: Path, name: str) -> list:
    return sorted(pq.read_table(path)[name].to_pylist())


def test_every_command_prints_help(capsys):
    for job in (*cli.JOBS, *cli.STREAM_SCHEMAS):
        with pytest.raises(SystemExit, match="0"):
            cli.main([job.__name__.replace("_", "-"), "--help"])
        assert "--output-dir" in capsys.readouterr().out


def test_claim_training_from_csv_resumes_after_crash(spark, tiny_dir, tmp_path):
    tables = {
        name: read_arrow_table(tiny_dir, f"claims_{name}") for name in ("train", "test")
    }
    paths = {
        f"{name}_path": write_lines(
            tmp_path / f"{name}.csv",
            [table.column_names, *collect_sorted_rows(table), ["cut"]],
        )
        for name, table in tables.items()
    }
    dirs = {f"{name}_dir": tmp_path / name for name in ("save", "log", "output")}
    output_dir = dirs["output_dir"]

    with crash_on_call(TrainingState, "save", call=3), pytest.raises(Stop):
        run("train-claim-network", **paths, **dirs, file_format="csv", steps=30)
    assert (
        len(csv_lines(output_dir / "halfway_predictions"))
        == tables["test"].num_rows + 1
    )
    run("train-claim-network", **paths, **dirs, file_format="csv", steps=30)

    steps_by_run = (
        pq.read_table(dirs["log_dir"]).to_pandas().groupby("run_id").step.apply(sorted)
    )
    assert sorted(steps_by_run) == [list(range(30)), list(range(20, 30))]
    assert [
        ckpt.step
        for ckpt in ModelStore(spark, str(dirs["save_dir"])).finished(CLAIM_NET)
    ] == [10, 20, 30]
    assert read_sorted_column(output_dir / "quarantine/test_lines", "line") == ["cut"]
    assert set(read_sorted_column(output_dir / "quarantine/train", "reason")) == {
        "bad_target"
    }

    test_path = table_path(tiny_dir, "claims_test")
    run(
        "submit-claims",
        test_path=test_path,
        save_dir=dirs["save_dir"],
        output_dir=tmp_path / "again",
    )
    lines = csv_lines(output_dir / "predictions")
    assert lines == csv_lines(tmp_path / "again/predictions")
    assert [line.split(",")[0] for line in lines] == [
        "id",
        *map(str, sorted(tables["test"]["id"].to_pylist())),
    ]


def test_rerun_finishes_interrupted_run_and_extends_completed_run(
    spark, tiny_dir, tmp_path
):
    paths = {
        f"{name}_path": table_path(tiny_dir, f"claims_{name}")
        for name in ("train", "test")
    }
    options = (
        paths
        | {f"{name}_dir": tmp_path / name for name in ("save", "log", "output")}
        | {"steps": 20}
    )
    with crash_on_call(claim_jobs, "write_probabilities", call=2), pytest.raises(Stop):
        run("train-claim-network", **options)
    predictions = []
    for flags in ([], [], ["--afresh"]):
        run("train-claim-network", *flags, **options)
        predictions.append(
            [
                float(line.split(",")[1])
                for line in csv_lines(tmp_path / "output/predictions")[1:]
            ]
        )
    resumed, extended, retrained = predictions

    steps_by_run = (
        pq.read_table(tmp_path / "log")
        .to_pandas()
        .groupby("run_id")
        .step.agg(["min", "max"])
    )
    assert sorted(steps_by_run.values.tolist()) == [
        [0, 19],
        [10, 19],
        [20, 39],
        [40, 59],
    ]
    assert ModelStore(spark, str(tmp_path / "save")).current(CLAIM_NET).step == 60
    assert retrained == pytest.approx(resumed, abs=1e-4) != extended


def test_bundle_is_replaced_atomically_and_resolves_raw_columns_by_name(
    spark, tmp_path
):
    df = spark.range(600).selectExpr(
        "id", "int(id % 5 = 2) AS target", "int(id % 5) AS code", "sin(id) AS noise"
    )
    df.write.parquet(str(tmp_path / "train"))
    df.selectExpr("code", "id").where("id < 5").write.parquet(str(tmp_path / "test"))
    options = {
        "train_path": tmp_path / "train",
        "output_dir": tmp_path / "bundle",
        "rate": 0.05,
    }

    def load_parameters() -> np.ndarray:
        return (
            bundles.load_bundle(spark, str(tmp_path / "bundle"))
            .stages[1]
            .fitted.parameters
        )

    run("train-claim-bundle", **options, steps=1)
    original_parameters = load_parameters()
    with crash_on_call(Versions, "commit"), pytest.raises(Stop):
        run("train-claim-bundle", **options, steps=2)
    assert np.array_equal(load_parameters(), original_parameters)

    run("train-claim-bundle", **options, steps=20)
    run(
        "submit-claim-bundle",
        test_path=tmp_path / "test",
        bundle_dir=tmp_path / "bundle",
        output_dir=tmp_path,
    )
    assert [
        round(float(line[2:])) for line in csv_lines(tmp_path / "predictions")[1:]
    ] == [0, 0, 1, 0, 0]
    assert read_sorted_column(tmp_path / "missing_features", "feature") == ["noise"]


def test_numeric_network_infers_input_size_from_csv_and_scores_from_checkpoint(
    spark, tmp_path
):
    (tmp_path / "train").mkdir()
    rows = [[i, i % 10, i % 7, 100 * (i % 10 + 1)] for i in range(400)]
    edge_cases = [
        [1, 3, "1e300", 400],
        [2, 3, "NA", 400],
        [3, "x", 1, 1],
        [4, 1, "1e999", 1],
        [5, 1, 1, None],
        [6],
    ]
    write_lines(
        tmp_path / "train/a.csv", [["key", "x", "noise", "y"], *rows[:200], *edge_cases]
    )
    write_lines(
        tmp_path / "train/b.csv",
        [["y", "noise", "x", "key"], *[row[::-1] for row in rows[200:]]],
    )
    write_lines(tmp_path / "train/c.csv", [["x", "y"]])
    write_lines(tmp_path / "train/d.csv", [["x", "x", "noise", "y"]])
    test_path = write_lines(
        tmp_path / "later.csv", [["noise", "key", "x"], [3, "low", 1], [3, "high", 8]]
    )
    options = {"save_dir": tmp_path / "save", "label_column": "y", "id_column": "key"}
    train_options = {"task": "regression", "hidden": 12, "rate": 0.02}
    run(
        "train-numeric-network",
        input_path=tmp_path / "train",
        output_dir=tmp_path,
        **options,
        **train_options,
    )
    run(
        "apply-numeric-network",
        input_path=test_path,
        output_dir=tmp_path / "later",
        **options,
    )

    assert ModelStore(spark, str(tmp_path / "save")).current("numeric_net").shape == (
        (2, 12, 1),
        "relu",
        "linear",
    )
    assert (
        np.isfinite(read_sorted_column(tmp_path / "predictions", "prediction")).sum()
        == 402
    )
    reasons = [
        "bad_cell",
        "bad_cell",
        "bad_label",
        "bad_width",
        "other_columns",
        "repeated_names",
    ]
    assert read_sorted_column(tmp_path / "quarantine", "status") == reasons
    predictions = pq.read_table(
        tmp_path / "later/predictions", columns=["id", "prediction"]
    )
    assert_same_rows(predictions, [("low", 200.0), ("high", 900.0)], tolerance=0.15)


def test_value_submission_has_one_row_per_account_sorted_by_id(
    spark, tiny_dir, tmp_path
):
    accounts = [
        row
        for row in collect_sorted_rows(read_arrow_table(tiny_dir, "value_test"))
        if len(row[1] or []) == 4991
    ][:5]
    lines = [
        [key, *np.nan_to_num(np.array(features, float), posinf=0, neginf=0)]
        for key, features in accounts
    ]
    path = write_lines(
        tmp_path / "test.csv", [["ID", *range(4991)], *lines[::-1], [-1, 5]]
    )
    run(
        "submit-values",
        test_path=path,
        save_dir=tiny_dir,
        output_dir=tmp_path,
        file_format="csv",
    )
    header, rejected, *scored = csv_lines(tmp_path / "predictions")
    expected = dict(collect_sorted_rows(scoring.value_submission_job(spark, tiny_dir)))

    assert (header, rejected) == ("id,target", "-1,")
    assert [tuple(map(float, line.split(","))) for line in scored] == [
        (key, expected[key]) for key, _ in accounts
    ]
    assert read_sorted_column(tmp_path / "quarantine/test_lines", "status") == [
        "bad_width"
    ]


def test_gradient_descent_with_unit_truncated_init_reduces_loss(
    spark, tiny_dir, tmp_path
):
    paths = {
        f"{name}_path": table_path(tiny_dir, f"claims_{name}")
        for name in ("train", "test")
    }
    dirs = {f"{name}_dir": tmp_path / name for name in ("save", "log", "output")}
    train_options = {
        "rule": "descent",
        "start": "unit_truncated",
        "steps": 100,
        "sync_every": 100,
    }
    run("train-claim-network", "--no-standardize", **paths, **dirs, **train_options)

    losses = pq.read_table(dirs["log_dir"]).sort_by("step")["reading"].to_numpy()
    assert losses[-20:].mean() < 0.7 * losses[:20].mean()


def test_scoring_reports_missing_input_columns(spark, tiny_dir, tmp_path):
    pq.write_table(
        read_arrow_table(tiny_dir, "claims_test").drop_columns("ps_car_13"),
        tmp_path / "test.parquet",
    )
    run(
        "submit-claims",
        test_path=tmp_path / "test.parquet",
        save_dir=tiny_dir,
        output_dir=tmp_path,
    )
    assert read_sorted_column(tmp_path / "missing_inputs", "feature") == ["ps_car_13"]


def test_rescoring_one_checkpoint_preserves_other_snapshots(spark, tiny_dir, tmp_path):
    test = read_arrow_table(tiny_dir, "claims_test")
    pq.write_table(test.slice(0, 5), tmp_path / "few.parquet")
    first_id, *other_ids = [
        ckpt.save_id for ckpt in ModelStore(spark, tiny_dir).finished(CLAIM_NET)
    ]
    claim_jobs.score_claim_saves(
        spark, table_path(tiny_dir, "claims_test"), tiny_dir, str(tmp_path)
    )

    result = claim_jobs.score_claim_saves(
        spark, str(tmp_path / "few.parquet"), tiny_dir, str(tmp_path), (first_id,)
    )
    assert dict(result.groupBy("save_id").count().collect()) == {
        first_id: 5,
        **dict.fromkeys(other_ids, test.num_rows),
    }


def test_digit_training_from_headerless_csv_preserves_row_order(spark, tmp_path):
    # Synthetic images: for digit k, only pixel k is non-zero.
    images = (255 * np.eye(784, dtype=int)).tolist()
    train = write_lines(
        tmp_path / "train.csv",
        [[label, *images[label]] for label in [*range(10)] * 6 + [11]],
    )
    test = write_lines(
        tmp_path / "test.csv", [images[7], ["not", "an", "image"], images[2]]
    )
    run(
        "train-digit-softmax",
        train_path=train,
        test_path=test,
        output_dir=tmp_path,
        file_format="csv",
        steps=10,
    )

    assert csv_lines(tmp_path / "predictions") == ["ImageId,Label", "1,7", "2,", "3,2"]
    assert read_sorted_column(tmp_path / "quarantine/train_lines", "status") == [
        "bad_range"
    ]
    assert read_sorted_column(tmp_path / "log", "step") == list(range(10))


def test_saved_value_network_reproduces_predictions(spark, tiny_dir, tmp_path):
    accounts = [
        row
        for row in collect_sorted_rows(read_arrow_table(tiny_dir, "value_train"))
        if len(row[2] or []) == 4991
    ]
    lines = [
        ["ID", "target", *range(4991)],
        *([key, target, *features] for key, target, features in accounts),
    ]
    path = write_lines(tmp_path / "train.csv", lines)
    run(
        "train-value-network",
        train_path=path,
        output_dir=tmp_path,
        file_format="csv",
        epochs=2,
    )

    shutil.copy(table_path(tiny_dir, "value_train"), tmp_path / "model")
    predictions = pq.read_table(tmp_path / "predictions").drop_columns("target")
    assert_same_rows(
        scoring.score_value_network(spark, str(tmp_path / "model")), predictions
    )
    assert read_sorted_column(tmp_path / "log", "metric") == [
        "cost",
        "cost",
        "mae",
        "mae",
    ]


def test_saved_factorization_machine_reproduces_predictions(
    spark, awkward_dir, tmp_path
):
    path = table_path(awkward_dir, "ffm_lines")
    run(
        "train-factorization",
        train_path=path,
        model_dir=tmp_path / "model",
        output_dir=tmp_path,
        epochs=2,
    )

    shutil.copytree(path, tmp_path / "model/ffm_lines.parquet")
    predictions = pq.read_table(tmp_path / "predictions").drop_columns("label")
    assert_same_rows(scoring.score_ffm(spark, str(tmp_path / "model")), predictions)
    assert read_sorted_column(tmp_path / "log", "step") == [0, 1]
    assert set(read_sorted_column(tmp_path / "quarantine", "status")) == {
        "bad_label",
        "bad_entry",
        "repeated_index",
    }


def test_boosting_from_text_files_quarantines_invalid_lines(spark, tmp_path):
    train = write_lines(
        tmp_path / "train.txt",
        [[f"{int(x > 4)} 0:{x}"] for x in range(1, 9)] + [["2 0:1"], ["1 0:"]],
    )
    test = write_lines(
        tmp_path / "test.txt", [["7 0:4.4"], ["# only a comment"], ["0 0:4.5"]]
    )
    run(
        "train-boosted-trees",
        train_path=train,
        test_path=test,
        output_dir=tmp_path,
        file_format="text",
        rounds=1,
    )

    assert_same_rows(
        pq.read_table(tmp_path / "probabilities"),
        [(0, 0.268941), (2, 0.731059)],
        tolerance=1e-5,
    )
    assert read_sorted_column(tmp_path / "quarantine/train", "status") == [
        "bad_entry",
        "not_binary",
    ]


def test_claims_ingestion_stores_every_line_once(spark, awkward_dir, tmp_path):
    run(
        "ingest-claims",
        input_path=table_path(awkward_dir, "csv_lines"),
        output_dir=tmp_path,
    )
    lines = run_sql(awkward_dir, CSV_HEADER_SCAN)
    valid_df = claims.read(spark, str(tmp_path / "lines/status=ok"))
    is_ok = pc.field("status") == "ok"

    assert valid_df.dtypes == list(claims.COLUMN_TYPES.items())
    assert_same_rows(valid_df.select("id"), lines.filter(is_ok).select(["id"]))
    assert read_sorted_column(tmp_path / "quarantine", "line_id") == sorted(
        lines.filter(~is_ok)["line_id"].to_pylist()
    )


@pytest.mark.parametrize("feed", ["claims", "digits", "amounts"])
def test_csv_directory_ingestion_matches_line_table_ingestion(
    spark, tiny_dir, tmp_path, feed
):
    lines = (
        read_arrow_table(tiny_dir, "csv_lines")
        .to_pandas()
        .query("feed == @feed")
        .drop_duplicates()
        .sort_values("line_id")
    )
    (tmp_path / "files").mkdir()
    for file_id, file_lines in lines.groupby("file_id"):
        (tmp_path / "files" / f"{file_id}.csv").write_bytes(
            "\n".join(file_lines.line.fillna("")).encode()
        )
    with written_plans() as file_plans:
        run(
            f"ingest-{feed}",
            input_path=tmp_path / "files",
            output_dir=tmp_path / "a",
            file_format="csv",
        )
    with written_plans() as table_plans:
        run(
            f"ingest-{feed}",
            input_path=table_path(tiny_dir, "csv_lines"),
            output_dir=tmp_path / "b",
        )

    def read_valid_rows(subdir: str):
        df = spark.read.parquet(str(tmp_path / subdir / "lines/status=ok"))
        return df.drop("line_id", "file_id", "file_pos")

    def count_text_shuffles(plans: list[str]) -> int:
        return len(
            re.findall(
                r"Exchange\nInput .*\bline#.*\nArguments: hashpartitioning",
                "".join(plans),
            )
        )

    assert read_valid_rows("a").count() > 0
    assert_same_rows(read_valid_rows("a"), read_valid_rows("b"))
    assert (count_text_shuffles(file_plans), count_text_shuffles(table_plans)) == (0, 1)


def test_single_value_widens_inferred_column_type(spark, tmp_path):
    rows = [["a", "b", "c", "d"], *[[1, 2, 3, None]] * 50, [1, 2.5, "x", "NA"]]
    run(
        "describe-files",
        input_path=write_lines(tmp_path / "any.csv", rows),
        output_dir=tmp_path,
    )

    inferred_types = pq.read_table(
        tmp_path / "columns", columns=["name", "inferred_type"]
    )
    assert_same_rows(
        inferred_types, zip("abcd", ["bigint", "double", "string", "empty"])
    )


def test_predefined_query_runs_from_cli(spark, tiny_dir, tmp_path):
    run(
        "run-query",
        name="features.label_one_hot",
        data_dir=tiny_dir,
        output_dir=tmp_path,
    )
    assert (
        pq.read_table(tmp_path / "result").num_rows
        == read_arrow_table(tiny_dir, "digit_train").num_rows
    )


def test_merge_claim_deliveries_is_idempotent(spark, tiny_dir, tmp_path):
    args = (
        spark,
        table_path(tiny_dir, "claims_train"),
        table_path(tiny_dir, "csv_lines"),
        str(tmp_path),
    )
    first_df = ingest.merge_claim_deliveries(*args)
    second_df = ingest.merge_claim_deliveries(*args)

    assert_same_rows(first_df.drop(claims.OUTCOME), second_df.drop(claims.OUTCOME))
    assert (
        first_df.where("outcome = 'inserted'").count()
        > 0
        == second_df.where("outcome = 'inserted'").count()
    )


def test_merge_cost_log_handles_overlapping_repeated_and_interrupted_loads(
    spark, awkward_dir, tmp_path
):
    first_path, second_path, third_path = map(
        str, sorted(Path(table_path(awkward_dir, "cost_log")).iterdir())
    )
    ingest.merge_cost_log(spark, first_path, str(tmp_path))
    with crash_on_call(VersionedTable, "upsert"), pytest.raises(Stop):
        ingest.merge_cost_log(spark, second_path, str(tmp_path))
    ingest.merge_cost_log(spark, third_path, str(tmp_path))

    assert_same_rows(
        ingest.merge_cost_log(spark, first_path, str(tmp_path)),
        run_sql(awkward_dir, COST_LOG_MERGE),
    )


def test_saved_recipe_produces_same_columns_on_new_data(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(30).selectExpr("id", "id % 3 / 2 AS share").write.parquet(path)
    run("widen-with-indicators", train_path=path, test_path=path, output_dir=tmp_path)
    run("resample-table", input_path=path, output_dir=tmp_path)
    run(
        "apply-recipe",
        input_path=tmp_path / "sample",
        recipe_dir=tmp_path / "recipe",
        output_dir=tmp_path,
    )

    expected_columns = [
        "id",
        "share",
        "negative_one_vals",
        "share_0.0",
        "share_0.5",
        "share_1.0",
    ]
    assert pq.read_table(tmp_path / "train").column_names == expected_columns
    assert pq.read_table(tmp_path / "widened").column_names == [
        "draw_no",
        *expected_columns,
    ]


def test_queries_return_no_rows_without_completed_checkpoint(spark, tiny_dir, tmp_path):
    for name in TABLES:
        pq.write_table(read_arrow_table(tiny_dir, name), tmp_path / f"{name}.parquet")
    incomplete_checkpoints = read_arrow_table(tiny_dir, "model_saves").filter(
        pc.field("finished_at").is_null()
    )
    pq.write_table(incomplete_checkpoints, tmp_path / "model_saves.parquet")
    queries = [
        *(
            scoring.score_sigmoid_network,
            scoring.score_boosted_trees,
            scoring.score_checkpoint_snapshots,
        ),
        *(
            scoring.claim_submission_job,
            scoring.digit_submission_job,
            streams.stream_claim_scoring,
        ),
        *(
            evaluation.multiclass_accuracy,
            evaluation.digit_confusion_matrix,
            evaluation.binary_accuracy,
        ),
        *(
            evaluation.regression_errors,
            evaluation.bootstrap_loss_interval,
            training.claim_resume_job,
        ),
        *(
            evaluation.claim_ranking_gini,
            evaluation.claim_feature_reliance,
            training.claim_retraining_job,
        ),
        scoring.value_submission_job,
    ]
    assert [
        query.__name__ for query in queries if query(spark, str(tmp_path)).count()
    ] == []
