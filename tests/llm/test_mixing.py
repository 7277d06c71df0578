"""Tests for source mixing: hand-computed allocations, min-cost flow against brute force, and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from fitloom.llm import mixing
from fitloom.llm.flow import allocate_capped_budget, solve_min_cost_flow
from fitloom.llm.mixing import Mixer, materialize_mix, word_count
from fitloom.llm.queries import build_standard_mix
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents


def test_excess_budget_is_redistributed_within_caps():
    allocations = allocate_capped_budget(
        100, {"a": 5, "b": 2, "c": 1, "d": 0}, {"a": 10, "b": 50, "c": 99, "d": 99}
    )
    assert allocations == pytest.approx({"a": 10, "b": 50, "c": 40, "d": 0})


def _flow_objective(flows: dict, sizes: dict) -> tuple[int, int]:
    """Return a score that favours higher total flow, breaking ties by lower second-epoch flow."""
    usage = Counter()
    for (pattern, _), amount in flows.items():
        usage[pattern] += amount
    return usage.total(), -sum(
        max(amount - sizes[pattern], 0) for pattern, amount in usage.items()
    )


def _is_feasible(flows: dict, sizes: dict, quotas: dict) -> bool:
    limits = quotas | {pattern: 2 * size for pattern, size in sizes.items()}
    return all(
        sum(amount for arc, amount in flows.items() if node in arc) <= limit
        for node, limit in limits.items()
    )


@pytest.mark.parametrize("seed", range(12))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    sizes = {pattern: rng.randint(1, 2) for pattern in [("a", "b"), ("b", "c"), ("a",)]}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]
    all_flows = (
        dict(zip(arcs, amounts)) for amounts in product(range(5), repeat=len(arcs))
    )
    flows = solve_min_cost_flow(sizes, quotas, max_epochs=2, steps_per_epoch=1)

    assert _is_feasible(flows, sizes, quotas)
    assert _flow_objective(flows, sizes) == max(
        _flow_objective(flow, sizes)
        for flow in all_flows
        if _is_feasible(flow, sizes, quotas)
    )


def test_shared_documents_are_assigned_to_minimize_repetition(spark):
    docs = spark.range(900).selectExpr(
        "id AS doc_id", "array(array('a'), array('b', 'a'), NULL)[id % 3] AS member"
    )
    mixer = Mixer.measure(docs, F.col("member"), F.lit(10))
    counts_df = (
        mixer.select({"a": 3000, "b": 3000}).groupBy("sources", "drawn_for").count()
    )

    assert (mixer.total_size, mixer.source_sizes) == (9000, {"a": 6000, "b": 3000})
    assert_same_rows(
        counts_df, [([], [], 300), (["a"], ["a"], 300), (["a", "b"], ["b"], 300)]
    )


def test_sampled_sizes_are_within_half_a_document_of_targets_for_any_partitioning(
    spark,
):
    rows = [
        (i, "w " * (i % 41), None, "hot" if i % 2 else f"s{i % 10}")
        for i in range(3000)
    ]
    mixer, targets = build_standard_mix(documents(spark, rows))
    selection = mixer.select(targets).collect()
    sampled_sizes = Counter()
    for row in selection:
        sampled_sizes[row.sources[0]] += row.size * len(row.drawn_for)
    repeat_counts = {
        source: {
            len(row.drawn_for)
            for row in selection
            if row.sources == [source] and row.size
        }
        for source in sampled_sizes
    }

    assert sum(targets.values()) == pytest.approx(1.5 * mixer.total_size)
    assert all(
        abs(sampled_sizes[source] - target) <= 21 for source, target in targets.items()
    )
    assert all(
        max(counts) - min(counts) <= 1 and max(counts) <= 2
        for counts in repeat_counts.values()
    )
    assert_same_rows(
        build_standard_mix(documents(spark, rows[::-1], n_partitions=5))[0].select(
            targets
        ),
        selection,
    )
    assert sorted(mixer.select(targets, seed=1).collect()) != sorted(selection)


def test_edge_case_rows_are_measured_and_upsampled_unchanged(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    mixer = Mixer.measure(docs, F.array("source"), word_count(F.col("text")))
    two_epoch_df = mixer.select(
        {source: 2 * size for source, size in mixer.source_sizes.items()}
    )

    assert list(mixer.source_sizes.items()) == [
        ("a", 13),
        ("b", 15),
        ("c", 450_000),
        (None, 1),
    ]
    assert two_epoch_df.count() == len(EDGE_CASE_ROWS)
    assert_same_rows(materialize_mix(docs, two_epoch_df), docs.union(docs))


def test_empty_input_returns_empty_mix(spark):
    mixer, targets = build_standard_mix(documents(spark, []))
    assert (
        targets == {}
        and materialize_mix(documents(spark, []), mixer.select(targets)).count() == 0
    )


def test_raises_when_max_patterns_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_PATTERNS", 3)
    with pytest.raises(ValueError, match="combinations of sources"):
        build_standard_mix(documents(spark, EDGE_CASE_ROWS))
