"""Builds a copy of the smallest tables with edge-case rows added.

All added rows, including the malformed text lines, are synthetic. To simulate skew, a third of the claims,
CSV and log rows are duplicates of one row. Every table is shuffled and split into several files.
"""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fitloom.datasets import accounts, claims, digits
from tests.helpers import TABLES, read_arrow_table

NAN, INF = math.nan, math.inf
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
START = datetime(2026, 3, 1, tzinfo=UTC)
N_FILES = 3

EDGE_CASE_CELLS = [
    *[
        "",
        "NA",
        "NaN",
        "nan",
        "na",
        "NANA",
        " NA\t",
        "+7",
        "-0",
        "007",
        "1.",
        ".5",
        "-.5e1",
        "1E+2",
        "1e999",
        "1e-999",
    ],
    *[
        "2147483647",
        "2147483648",
        "-2147483649",
        "9223372036854775807",
        "9223372036854775808",
        "0" * 25 + "1",
    ],
    *[
        ".",
        "+",
        "1e",
        "--1",
        "1 2",
        "1_0",
        "0x1F",
        "1d",
        "2f",
        "Infinity",
        "inf",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ],
    *["3\n", "\x0c3", "3\N{NO-BREAK SPACE}", f"{BOM} 3 \r", '"3"'],
]


def _with_hot_row(rows: list[dict], hot_row: dict) -> list[dict]:
    return rows + [hot_row] * (len(rows) // 2)


def with_edge_case_policies(rows: list[dict], training: bool) -> list[dict]:
    def make_policy(policy_id: int, **overrides) -> dict:
        return {**rows[1], "id": policy_id, **overrides}

    rows = rows + [
        make_policy(-5, **dict.fromkeys(claims.FEATURES)),
        make_policy(
            2**62 + 1, ps_reg_01=-0.0, ps_car_13=INF, ps_reg_03=-INF, ps_car_16=800.0
        ),
        make_policy(
            2**62 + 2,
            ps_calc_13=NAN,
            ps_ind_02_cat=-1 if training else 77,
            ps_car_11_cat=None,
        ),
    ]
    if not training:
        return rows + [
            make_policy(
                7, ps_car_13=1e200, ps_reg_03=1e200, ps_car_12=1e25, ps_ind_14=-(2**31)
            )
        ]
    # Make one column constant, one null except for a single row, and one entirely null.
    for row in rows:
        row.update(
            ps_calc_14=0.1, ps_calc_10=4 if row["id"] == -5 else None, ps_calc_12=None
        )
    return rows


def with_edge_case_images(rows: list[dict]) -> list[dict]:
    blank = [0] * digits.N_PIXELS
    edge_cases = [None, [], blank, [255] * digits.N_PIXELS, blank[1:], blank + [0]]
    edge_cases += [[invalid_pixel, *blank[1:]] for invalid_pixel in (None, -1, 256)]
    labels = [3] * len(edge_cases) + [None, -1, 10]
    return rows + [
        {"file_pos": -i, "label": label, "pixels": pixels}
        for i, (label, pixels) in enumerate(zip(labels, edge_cases + [blank] * 3))
    ]


def with_edge_case_accounts(rows: list[dict]) -> list[dict]:
    zeros = [0.0] * accounts.N_FEATURES
    vectors = [
        None,
        [],
        zeros[1:],
        zeros,
        [None, NAN, INF, -0.0, -2.5e-7, 1.25e7, *zeros[6:]],
        [3.0] * accounts.N_FEATURES,
    ]
    new_rows = [
        {"id": f"odd{i}", "target": 1e6 + i, "features": features}
        for i, features in enumerate(vectors)
    ]
    return (
        rows
        + new_rows
        + [
            {"id": f"no{target}", "target": target, "features": vectors[-1]}
            for target in (None, NAN, -INF)
        ]
    )


def _edge_case_csv_files() -> list[tuple[str, list[str | None]]]:
    columns = list(claims.COLUMN_TYPES)

    def policy_line(
        policy_id: object, column_order: list[str] = columns, **cells: str
    ) -> str:
        return ",".join(
            {"id": str(policy_id), **cells}.get(name, "1") for name in column_order
        )

    def image_line(*cells: str) -> str:
        return ",".join([*cells, *["0"] * (digits.N_PIXELS + 1 - len(cells))])

    def account_line(*cells: str) -> str:
        return ",".join([*cells, *["0"] * (accounts.N_FEATURES + 2 - len(cells))])

    header = ",".join(columns)
    reversed_cols = columns[::-1]
    policy_lines = [
        line
        for i, cell in enumerate(EDGE_CASE_CELLS)
        for line in (
            policy_line(cell),
            policy_line(100 + i, target=cell),
            policy_line(200 + i, ps_reg_01=cell),
        )
    ]
    policy_lines += [header, policy_line(1) + ",", "," * 58, ",", policy_line(-5)]
    account_header = ",".join(
        ["ID", " target", *[f"c{i}" for i in range(accounts.N_FEATURES)]]
    )
    return [
        ("claims", [None, " \t", f"{BOM}{header}\r", *policy_lines]),
        (
            "claims",
            [
                " , ".join(reversed_cols),
                policy_line(101, reversed_cols, ps_car_13="2.5"),
                header,
                policy_line(300),
                policy_line(301),
            ],
        ),
        ("claims", [header]),
        ("claims", [header.replace("target", "Target"), policy_line(400)]),
        ("claims", [header.replace("target", "id"), policy_line(401)]),
        ("claims", [policy_line(402), header, policy_line(403)]),
        ("claims", ["", None]),
        ("Claims", [header, policy_line(404)]),
        (
            "digits",
            [
                image_line(*cells)
                for cell in EDGE_CASE_CELLS
                for cells in ([cell], ["1", cell])
            ],
        ),
        (
            "digits",
            ["7", image_line("10"), image_line("9", "256"), image_line("9", "255")],
        ),
        (
            "amounts",
            [
                account_header,
                *[account_line("a", "5", cell) for cell in EDGE_CASE_CELLS],
                account_header,
            ],
        ),
        (
            "amounts",
            [
                account_header,
                *[account_line(cell, cell, "2") for cell in EDGE_CASE_CELLS[:15]],
                "x,1",
            ],
        ),
        (
            "amounts",
            [
                account_header,
                "NaN\N{SNOWMAN}" + "," * (accounts.N_FEATURES + 1),
                account_line("b", "NA", "1"),
            ],
        ),
        (
            "amounts",
            [account_header.replace("target", "value"), account_line("c", "5", "1")],
        ),
        (
            "cells",
            [
                ",".join(f"c{i}" for i in range(len(EDGE_CASE_CELLS))),
                ",".join(EDGE_CASE_CELLS),
            ],
        ),
    ]


def _with_edge_case_csv_lines(rows: list[dict]) -> list[dict]:
    lines = [
        (feed, file_idx, line)
        for file_idx, (feed, lines) in enumerate(_edge_case_csv_files())
        for line in lines
    ]
    # File IDs are not unique across feeds.
    new_rows = [
        dict(
            line_id=i - 50,
            file_id=file_idx % 8,
            feed=feed,
            exported_at=START - timedelta(file_idx % 2),
            line=line,
        )
        for i, (feed, file_idx, line) in enumerate(lines)
    ]
    return _with_hot_row(rows + new_rows, new_rows[4])


def _with_edge_case_sparse_lines(rows: list[dict], field: str) -> list[dict]:
    lines = [
        None,
        "",
        " \t#",
        "# 1 2:3",
        "1",
        "1#",
        f"{BOM}+1\t{field}3:1\r",
        f"0 {field}3:1 # x:y",
        f"0 {field}3:1#2",
    ]
    lines += [
        f"1 {field}3:1 {field}03:2",
        f"1 {field}999999999:1 {field}0:0",
        f"1 {field}1234567890:1",
        "1 :",
        "1 5",
    ]
    lines += [
        f"1 {field}-1:1",
        f"1 {field}1:2:3",
        f"2 {field}4:-1",
        "1 999999999:5:0.5 0:6:1 0:7:2",
        "1 0:5:1 1:5:1",
    ]
    lines += [f"{field}3:x {field}4:1", f"0:99999999999:1 {field}4:1"]
    short_cells = [cell for cell in EDGE_CASE_CELLS if len(cell) < 10]
    lines += [f"{cell} {field}1:1" for cell in short_cells] + [
        f"0 {field}1:{cell}" for cell in short_cells
    ]
    return rows + [
        {"line_id": -2 * line_idx - dataset_idx, "dataset": dataset, "line": line}
        for line_idx, line in enumerate(lines)
        for dataset_idx, dataset in enumerate(
            ["train", "test" if line_idx % 5 else "Test"]
        )
    ]


def _with_edge_case_costs(rows: list[dict]) -> list[dict]:
    rng = np.random.default_rng(0)
    readings = [None, NAN, INF, -INF, -0.5, *np.arange(20) / 4]
    new_rows = [
        {
            "log_id": -i,
            "run_id": 1 if i > 30 else -i // 3,
            "model": None,
            "step": int(rng.integers(-20, 500)),
            "metric": "cost" if i % 17 else "Cost ",
            "reading": readings[rng.integers(len(readings) if i > 30 else 5)],
            "logged_at": START + timedelta(minutes=30 * int(rng.integers(6))),
        }
        for i in range(900)
    ]
    return _with_hot_row(rows + new_rows, new_rows[-1])


def _with_edge_case_models(
    checkpoints: list[dict], weights: list[dict], nodes: list[dict]
) -> dict[str, list[dict]]:
    feature_levels = [
        (None, None),
        ("gone", 0),
        ("negative_one_vals", 2),
        ("ps_ind_14", NAN),
        ("ps_reg_01", -0.0),
        ("id", None),
    ]
    edge_case_inputs = [
        None,
        *({"feature": feature, "level": level} for feature, level in feature_levels),
    ]
    checkpoints = [
        {
            **ckpt,
            "inputs": ckpt["inputs"]
            and ckpt["inputs"][: -len(edge_case_inputs)] + edge_case_inputs,
        }
        for ckpt in checkpoints
    ]
    checkpoints += [
        {"save_id": 1, "model": "digit_net", "step": 0, "finished_at": START},
        {"save_id": 2, "model": "Digit_Net", "step": 10**6, "finished_at": START},
    ]
    for i in range(0, len(weights), 97):
        weights[i]["weight"] = [NAN, INF, 0.0][i % 3]
    invalid_coords = [
        ("w1", -1, 0),
        ("w1", 0, 10**6),
        ("b1", 1, 0),
        ("W1", 0, 0),
        ("w9", 0, 0),
    ]
    invalid_coords += [("w0", 1, 0), ("w", 1, 1), ("v", 1, -2)]
    weights += [
        {
            "save_id": save_id,
            "tensor": tensor,
            "row_no": row_no,
            "col_no": col_no,
            "weight": 9.0,
        }
        for save_id in [999, *(ckpt["save_id"] for ckpt in checkpoints)]
        for tensor, row_no, col_no in invalid_coords
    ]
    overrides = {
        5: {"threshold": NAN, "leaf_value": 0.25},
        6: {"leaf_value": INF},
        7: {"feature_index": None},
    }
    nodes = [
        {**node, **overrides.get(i % 23, {})} for i, node in enumerate(nodes) if i % 29
    ]
    return {"model_saves": checkpoints, "model_weights": weights, "tree_nodes": nodes}


def write_shuffled(
    output_dir: Path, name: str, rows: list[dict], schema: pa.Schema
) -> None:
    """Write rows in random order across several Parquet files."""
    table = pa.Table.from_pylist(rows, schema)
    (output_dir / f"{name}.parquet").mkdir()
    for file_idx, indices in enumerate(
        np.array_split(np.random.default_rng(1).permutation(len(rows)), N_FILES)
    ):
        pq.write_table(
            table.take(indices),
            output_dir / f"{name}.parquet" / f"part-{file_idx}.parquet",
        )


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy the tables in ``source_dir`` to ``output_dir`` with edge cases added."""
    source_tables = {name: read_arrow_table(source_dir, name) for name in TABLES}
    rows = {name: table.to_pylist() for name, table in source_tables.items()}
    policies = with_edge_case_policies(rows["claims_train"], training=True)
    edge_case_tables = {
        "claims_train": _with_hot_row(
            policies, next(row for row in policies if row["target"] == 0)
        ),
        "claims_test": with_edge_case_policies(rows["claims_test"], training=False),
        "digit_train": with_edge_case_images(rows["digit_train"]),
        "digit_test": with_edge_case_images(rows["digit_test"]),
        "value_train": with_edge_case_accounts(rows["value_train"]),
        "value_test": rows["value_test"]
        + [row | {"id": -i} for i, row in enumerate(with_edge_case_accounts([]))],
        "csv_lines": _with_edge_case_csv_lines(rows["csv_lines"]),
        "svm_lines": _with_edge_case_sparse_lines(rows["svm_lines"], ""),
        "ffm_lines": _with_edge_case_sparse_lines(rows["ffm_lines"], "2:"),
        "cost_log": _with_edge_case_costs(rows["cost_log"]),
        **_with_edge_case_models(
            rows["model_saves"], rows["model_weights"], rows["tree_nodes"]
        ),
    }
    for name, table_rows in edge_case_tables.items():
        write_shuffled(output_dir, name, table_rows, source_tables[name].schema)
