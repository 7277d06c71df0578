"""Tests for ordering, overwrites and interrupted writes in file I/O, versioned tables and the model store."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from fitloom import filesystem, workspace
from fitloom.sources import model_store, versioned
from fitloom.sources.inputs import read_csv
from fitloom.sources.lines import read_lines
from fitloom.sources.model_store import ModelInput, ModelStore
from fitloom.sources.predictions import write_class_predictions, write_probabilities
from fitloom.sources.tables import create_dataframe, table_path
from fitloom.sources.versioned import VersionedTable
from tests.helpers import Stop, assert_same_rows, csv_lines, crash_on_call


def test_read_lines_preserves_order_across_splits_and_files(spark, tmp_path):
    files = {"a.txt": [f"a{i}" for i in range(2000)], "b.txt": ["", "b\rb", "last"]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines, ranked = read_lines(spark, str(tmp_path)), read_lines(
            spark, str(tmp_path), ranked=True
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = sorted(lines.collect())

    assert [(row.line_id, row.line) for row in rows] == list(
        enumerate(files["a.txt"] + files["b.txt"])
    )
    assert [row.file_id for row in rows] == [0] * 2000 + [2000] * 3
    assert [row.row_no for row in sorted(ranked.collect())] == [*range(1, 2001), 1, 2]


def test_read_csv_preserves_file_order_and_infers_schema(spark, tmp_path):
    (tmp_path / "headed.csv").write_bytes(b"id,x.y\r\n9,NA\r\n3,1.5\r\n5,2\r\n")
    (tmp_path / "bare.csv").write_text("7,0\n2,255\n")
    with_header = read_csv(spark, str(tmp_path / "headed.csv"), header=True, n_rows=2)
    headerless = read_csv(spark, str(tmp_path / "bare.csv"))

    assert with_header.dtypes == [
        ("file_pos", "bigint"),
        ("id", "int"),
        ("x.y", "double"),
    ]
    assert_same_rows(with_header, [(1, 9, None), (2, 3, 1.5)])
    assert headerless.columns == ["file_pos", "0", "1"]
    assert_same_rows(headerless, [(0, 7, 0), (1, 2, 255)])


def test_prediction_files_are_sorted_rounded_half_up_and_overwritten(spark, tmp_path):
    schema = "id bigint, probability double"
    path = str(tmp_path / "predictions")
    write_probabilities(create_dataframe(spark, [(1, 0.5)], schema), path)
    write_probabilities(
        create_dataframe(
            spark, [(10, 1.0), (7, 0.25), (9, 0.015625), (8, 1e-9)], schema
        ),
        path,
    )
    assert csv_lines(path) == [
        "id,target",
        "7,0.25000",
        "8,0.00000",
        "9,0.01563",
        "10,1.00000",
    ]

    write_class_predictions(
        create_dataframe(spark, [(2, None), (1, 4)], "image_id bigint, predicted int"),
        path,
    )
    assert csv_lines(path) == ["ImageId,Label", "1,4", "2,"]


def test_upsert_keeps_latest_row_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 2)
    schema = "key int, time int, note string"
    table = VersionedTable(spark, str(tmp_path), schema, keys=["key"], order=["time"])
    changes = [
        [(1, 5, "a"), (2, 5, "a")],
        [(1, 6, "b")],
        [(1, 4, "late"), (3, 1, "c")],
        [(2, 5, "again")],
    ]
    for version, rows in enumerate(changes):
        table.upsert(create_dataframe(spark, rows, schema), version)
    table.upsert(create_dataframe(spark, [(9, 9, "ignored")], schema), version=3)

    assert table.versions.live() == [2, 3]
    assert_same_rows(table.read(), [(1, 6, "b"), (2, 5, "again"), (3, 1, "c")])


def test_listing_live_versions_needs_few_existence_checks(spark, tmp_path, monkeypatch):
    versions = versioned.Versions(spark, str(tmp_path))
    committed = [*range(20), *range(21, 40)]
    (tmp_path / "version=20").mkdir()
    for version in committed:
        versions.commit(version, whole=version == 3)
    checked_paths, exists = [], filesystem.exists
    monkeypatch.setattr(
        filesystem,
        "exists",
        lambda spark, path: checked_paths.append(path) or exists(spark, path),
    )

    assert versions.live() == committed[3:] and len(checked_paths) < 10
    assert versions.live(before=23) == [*range(3, 20), 21, 22]
    assert versions.live(before=3) == [0, 1, 2]


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2), 0)
    with crash_on_call(versioned.Versions, "commit"), pytest.raises(Stop):
        table.replace(spark.range(5), 1)
    assert table.read().count() == 2

    table.replace(spark.range(3), table.versions.next())
    assert table.read().count() == 3


@pytest.mark.parametrize("max_direct_cells", [1000, 4])
def test_tensors_round_trip_exactly(spark, tmp_path, monkeypatch, max_direct_cells):
    monkeypatch.setattr(model_store, "MAX_DIRECT_CELLS", max_direct_cells)
    store = ModelStore(spark, str(tmp_path))
    tensor = np.triu(np.random.default_rng(0).normal(size=(7, 5)))
    checkpoint = store.save(
        "net", 3, {"w": tensor}, inputs=[ModelInput("a"), ModelInput("a", 0.5)]
    )

    assert store.current("net") == checkpoint
    assert np.array_equal(
        store.load_tensors({checkpoint.save_id: {"w": (7, 5)}})[checkpoint.save_id][
            "w"
        ],
        tensor,
    )


def test_incomplete_checkpoint_is_never_loaded_or_published(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "store"))
    publish_dir = str(tmp_path / "published")
    first_checkpoint = store.save("net", 10, {"w": np.ones((1, 1))})
    with crash_on_call(model_store, "write_small_file", call=2), pytest.raises(Stop):
        store.save("net", 20, {"w": np.full((1, 2), 2.0)})
    assert (
        store.current("net")
        == store.publish(publish_dir).current("net")
        == first_checkpoint
    )

    store.save("net", 20, {"w": np.full((1, 1), 3.0)})
    with crash_on_call(versioned.Versions, "commit"), pytest.raises(Stop):
        store.publish(publish_dir)
    assert ModelStore(spark, publish_dir).current("net") == first_checkpoint
    assert [
        row.weight for row in store.publish(publish_dir).parameters().collect()
    ] == [3.0]


def test_imported_model_store_is_read_only_until_published(spark, tiny_dir, tmp_path):
    for name in ("model_saves", "model_weights"):
        shutil.copy(table_path(tiny_dir, name), tmp_path)
    imported_store = ModelStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match="publish it"):
        imported_store.save("net", 1, {"w": np.ones((1, 1))})

    published_store = imported_store.publish(str(tmp_path / "published"))
    checkpoint = published_store.save("net", 1, {"w": np.ones((1, 1))})
    assert published_store.current_of("net", "claim_net") == [
        checkpoint,
        imported_store.current("claim_net"),
    ]


def test_temporary_dir_is_created_under_checkpoint_dir_and_cleaned_up(spark):
    with workspace.temporary_dir(spark, "trial") as temp_dir:
        assert temp_dir.startswith(workspace.get_checkpoint_dir(spark))
        assert Path(temp_dir.removeprefix("file:")).is_dir()
    assert not Path(temp_dir.removeprefix("file:")).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_broadcast_over_size_limit_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", 64)
    with pytest.raises(ValueError, match="broadcast limit"):
        workspace.broadcast_arrays(spark, {"w": np.zeros(9)})
