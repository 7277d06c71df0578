"""Tests for the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

import random
import re
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fitloom.llm import corpus, jaccard_cells
from fitloom.llm.components import find_connected_components
from fitloom.llm.corpus import scratch_tables
from fitloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from fitloom.llm.prefix_tree import PrefixTree
from fitloom.sources.tables import create_dataframe
from tests.helpers import assert_same_rows
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    fail_first_attempt,
    random_text,
    words,
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _shingles(text: str | None, width: int) -> frozenset:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def _similar_pairs(sets: dict[int, frozenset], threshold: float) -> list[tuple]:
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    ]
    return [
        pair
        for pair in pairs
        if pair[2] and Fraction(*pair[2:]) >= Fraction(str(threshold))
    ]


def _connected_components(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    sets = {doc_id: _shingles(text, width) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in sets}
    for a, b, *_ in _similar_pairs(sets, threshold):
        low, high = sorted((component_ids[a], component_ids[b]))
        if low != high:
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets]


def _make_corpus(seed: int) -> list[tuple]:
    """Generate near-duplicates around the threshold, a similarity chain, a skewed group, boilerplate and short texts."""
    rng, texts = random.Random(seed), []
    for cluster in range(25):
        original = words(cluster, rng.choice([8, 30, 100, 400]))
        for _ in range(6):
            variant = original[rng.randrange(len(original) // 6) :]
            for _ in range(rng.randrange(2 + len(variant) // 40)):
                variant[rng.randrange(len(variant))] = f"edit{rng.random()}"
            texts.append(" ".join(variant))
    texts += [
        " ".join(words(100, 400)[start : start + 100]) for start in range(0, 300, 7)
    ]
    texts += [
        f"{random_text(101, 120)} {random_text(200 + i, i % 30)}" for i in range(120)
    ]
    texts += [f"{random_text(102, 60)} {random_text(400 + i, 40)}" for i in range(30)]
    texts += [random_text(500 + i, i % 9, vocabulary=2).upper() for i in range(40)]
    return list(zip(rng.sample(range(-500, 10_000), len(texts)), texts))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1),
    st.integers(1, 10),
    st.booleans(),
)
def test_prefix_tree_finds_all_similar_sets(sets, threshold_tenths, is_self_join):
    n_stored, first_probe = (len(sets), 0) if is_self_join else (len(sets) // 2,) * 2
    tree = PrefixTree([np.array(sorted(tokens)) for tokens in sets], n_stored)
    matches = tree.matches(first_probe, Fraction(threshold_tenths, 10))
    actual = [
        (stored, *match)
        for stored, probes, overlaps in matches
        for match in zip(probes, overlaps)
    ]
    pairs = _similar_pairs(dict(enumerate(sets)), threshold_tenths / 10)

    assert sorted(actual) == [
        pair[:3] for pair in pairs if pair[0] < n_stored and pair[1] >= first_probe
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_weight"),
    [(4, 0.85, 2**18), (5, 0.8, 5000), (1, 0.3, 20_000)],
)
def test_components_match_brute_force(spark, width, threshold, block_weight):
    rows = _make_corpus(width)
    components_df = find_similarity_components(
        documents(spark, rows), width, threshold, block_weight
    )
    assert_same_rows(components_df, _connected_components(rows, width, threshold))


def test_finds_all_pairs_with_broadcast_disabled_and_task_retries(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_LOOKUP_BYTES", 0)
    rows, class_ids = _make_corpus(0), {}
    classes = [
        (doc_id, class_ids.setdefault(_shingles(text, 4) or doc_id, doc_id))
        for doc_id, text in sorted(rows)
    ]
    sets = {
        doc_id: _shingles(text, 4)
        for doc_id, text in rows
        if (doc_id, doc_id) in classes
    }
    pairs_df, duplicates_df = find_similar_pairs(
        fail_first_attempt(documents(spark, rows).select("doc_id", "text")),
        4,
        0.85,
        30_000,
    )

    assert_same_rows(pairs_df, _similar_pairs(sets, 0.85))
    assert_same_rows(
        duplicates_df,
        [(doc_id, class_id) for doc_id, class_id in classes if doc_id != class_id],
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (10 * size + truncate, random_text(size, size * (17 if truncate else 20) // 20))
        for size in (20, 2000)
        for truncate in (0, 1)
    ]
    rows += [(1, random_text(7, 2000)), (2, random_text(7, 1699))]
    components_df = find_similarity_components(
        documents(spark, rows), width=1, threshold=0.85
    )

    assert_same_rows(components_df, _connected_components(rows, 1, 0.85))
    assert components_df.filter("doc_id = 201").first().component_id == 200


def test_large_near_duplicate_group_is_split_without_cross_block_comparisons(
    spark, monkeypatch
):
    tile_stats = {}

    def make_spy(name: str):
        def spy(*args):
            tile_counts_df = (
                original(*args).groupBy("cell", "block", "other_block").count()
            )
            tile_stats[name] = tile_counts_df.agg(
                F.max("count"), F.sum("count")
            ).first()
            return original(*args)

        original = getattr(jaccard_cells, name)
        return spy

    for name in ("seats_within_blocks", "seats_across_blocks"):
        monkeypatch.setattr(jaccard_cells, name, make_spy(name))
    rows = [(i, f"{random_text(0, 80)} variant{i}") for i in range(3000)]
    below_threshold_rows = [
        (i, f"{random_text(0, 70)} {random_text(i, 11)}") for i in range(3000, 3020)
    ]
    components_df = (
        find_similarity_components(documents(spark, rows + below_threshold_rows))
        .select("component_id")
        .distinct()
    )

    assert_same_rows(components_df, zip([0, *range(3000, 3020)]))
    assert (
        tile_stats["seats_within_blocks"][0] < 350
        and tile_stats["seats_within_blocks"][1] < 3100
    )
    assert tile_stats["seats_across_blocks"][1] is None


def test_edge_case_rows_match_only_on_tokens(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (9, "a row without an id"),
            (10, f"other start {LONG_TEXT}"),
            (11, "ÓNE"),
        ],
    )
    duplicates_df = (
        find_similarity_components(docs)
        .filter("NOT doc_id <=> component_id")
        .drop("n_shingles")
    )
    deduplicated_df = drop_near_duplicates(docs)

    assert_same_rows(duplicates_df, [(4, 3), (2**62 + 1, 10)])
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([None, -7, 1, 2, 3, 5, 6, 8, 9, 10, 11])
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_long_shuffled_path_forms_single_component(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges_df = create_dataframe(
        spark,
        [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])],
        "high bigint, low bigint",
    )
    with scratch_tables(spark, "path") as store:
        assert_same_rows(
            find_connected_components(edges_df, store),
            [(node, 0) for node in range(1, 300)],
        )
