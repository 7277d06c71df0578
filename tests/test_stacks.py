"""Networks trained together must share computation and give the same results as when trained separately."""

import re
from dataclasses import dataclass, replace

import numpy as np
import pytest

from fitloom.datasets import claims
from fitloom.jobs.claims import CLAIM_TRIALS, build_settings_grid
from fitloom.models import shards
from fitloom.models.runs import create_run
from fitloom.operators.sampling import fold
from fitloom.sources.tables import create_dataframe, write_table

FAST_SETTINGS = replace(CLAIM_TRIALS, batch_size=32, steps=8, sync_every=4)


@dataclass(frozen=True)
class _LocalShard(shards.Shards):
    """Test double that processes a single block in the current process so that calls can be counted."""

    def total(self, shared, compute):
        return {
            name: np.ravel(array)
            for name, array in compute(0, self.blocks, shared).items()
        }


def _make_grid_runs(architecture, base_settings):
    return [
        create_run(architecture, settings, held_out=fold_id)
        for settings in build_settings_grid(base_settings)
        for fold_id in range(3)
    ]


def test_policy_sharding_codegen_stays_under_jit_method_size_limit(
    spark, tmp_path, capsys
):
    row = [1] * len(claims.COLUMN_TYPES)
    policies = write_table(
        create_dataframe(spark, [row], claims.SCHEMA), str(tmp_path / "policies")
    )
    sharded = shards.assign_shards(
        claims.examples(policies, fold("id", 3, 0).alias("fold")),
        shards.ShardLayout(1, 2, 1),
        seed=0,
    )
    assert [(example.label, example.features) for example in sharded.collect()] == [
        (1, row[2:])
    ]

    sharded.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
