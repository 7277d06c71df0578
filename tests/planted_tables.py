"""Small tables with rule-based labels, combined with the edge-case rows from ``awkward_tables``.

All rows are synthetic. The labels for the two test tables are stored in separate tables so that
predictions on them can also be evaluated.
"""

from pathlib import Path

import numpy as np

from fitloom.datasets import accounts, claims, digits
from fitloom.sources.tables import SCHEMAS, arrow_table
from tests import awkward_tables


def _generate_policies(rng: np.random.Generator, ids: range) -> list[dict]:
    """Generate policies where claims are likely for one categorical level or high values of a numeric feature."""
    rows = []
    for policy_id in ids:
        row = dict(
            zip(claims.FEATURES, rng.integers(0, 2, len(claims.FEATURES)).tolist())
        )
        row |= {"ps_ind_01_cat": int(rng.integers(-1, 6)), "ps_car_13": rng.normal()}
        is_risky = row["ps_ind_01_cat"] == 5 or row["ps_car_13"] > 1.2
        rows.append(
            {
                "id": policy_id,
                "target": int(rng.random() < (0.9 if is_risky else 0.02)),
                **row,
            }
        )
    return rows


def _generate_images(
    rng: np.random.Generator, templates: np.ndarray, n_images: int
) -> list[dict]:
    """Generate images from a random subset of each digit's template pixels, plus background noise."""
    labels = rng.integers(0, digits.N_CLASSES, n_images)
    pixel_mask = rng.random((n_images, digits.N_PIXELS)) < np.where(
        templates[labels], 0.7, 0.03
    )
    pixels = (pixel_mask * rng.integers(100, 256, pixel_mask.shape)).tolist()
    return [
        {"file_pos": 3 * row + 1, "label": int(labels[row]), "pixels": pixels[row]}
        for row in range(n_images)
    ]


def _generate_accounts(rng: np.random.Generator, n_accounts: int) -> list[dict]:
    """Generate sparse accounts whose target is a linear combination of two of the few dense features."""
    densities = np.where(np.arange(accounts.N_FEATURES) % 1000 == 7, 0.7, 0.001)
    features = (rng.random((n_accounts, len(densities))) < densities) * rng.uniform(
        1e5, 1e6, (n_accounts, 1)
    )
    targets = 2 * features[:, 7] + features[:, 3007]
    return [
        {"id": f"{row:x}", "target": targets[row], "features": features[row].tolist()}
        for row in range(n_accounts)
    ]


def _generate_libffm_lines(rng: np.random.Generator, n_lines: int) -> list[dict]:
    """Generate lines labelled by a pure two-field interaction that no linear model can learn, plus a noise field."""
    lines = [
        f"{(a - 2.5) * (b - 1.5)} 0:{a}:1 1:{10 + b}:1 2:{20 + noise}:0.5"
        for a, b, noise in rng.integers(0, [6, 4, 30], (n_lines, 3)).tolist()
    ]
    lines += [
        None,
        "# no tokens",
        "0",
        "x 0:1:1",
        "1 0:1",
        "1 0:1:1 1:1:1",
        "0 999999999:999999999:0",
    ]
    return [{"line_id": 2 * i, "line": line} for i, line in enumerate(lines)]


def write_synthetic_tables(data_dir: Path) -> None:
    """Write the synthetic tables to ``data_dir``."""
    rng = np.random.default_rng(0)
    templates = rng.random((digits.N_CLASSES, digits.N_PIXELS)) < 0.1
    train_policies = _generate_policies(rng, range(100, 4100))
    test_policies = _generate_policies(rng, range(5000, 5600))
    for policy, target in zip(train_policies[-3:], [None, -1, 2]):
        policy["target"] = target
    test_images = _generate_images(rng, templates, 100)

    def write_table(name: str, rows: list[dict], schema: str | None = None) -> None:
        awkward_tables.write_shuffled(
            data_dir, name, rows, arrow_table([], schema or SCHEMAS[name]).schema
        )

    train_policies = awkward_tables.with_edge_case_policies(
        train_policies, training=True
    )
    write_table("claims_train", train_policies + train_policies[:20], claims.SCHEMA)
    test_schema = claims.SCHEMA.replace("target int, ", "")
    write_table(
        "claims_test",
        awkward_tables.with_edge_case_policies(test_policies, training=False),
        test_schema,
    )
    write_table("claims_test_labels", test_policies, "id bigint, target int")
    write_table(
        "digit_train",
        awkward_tables.with_edge_case_images(_generate_images(rng, templates, 400)),
    )
    write_table("digit_test", awkward_tables.with_edge_case_images(test_images))
    write_table("digit_test_labels", test_images, "file_pos bigint, label int")
    write_table(
        "value_train",
        awkward_tables.with_edge_case_accounts(_generate_accounts(rng, 240)),
    )
    write_table("ffm_lines", _generate_libffm_lines(rng, 1500))
