"""Tests for exact deduplication against a pure Python reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fitloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates, sha256
from tests.helpers import assert_same_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents, fail_first_attempt

HOT_ROWS = [(100 + i, "hot" if i % 3 else f"text {i % 40}") for i in range(900)]
ROWS = [
    *EDGE_CASE_ROWS,
    *HOT_ROWS,
    (50, LONG_TEXT),
    (51, LONG_TEXT + " "),
    (None, "hot"),
    (3, "the id of another text"),
]


def _expected_dedup_rows(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    keep_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in groups.items()
    }
    return [
        (id_, keep_ids[text], len(ids), id_ == keep_ids[text])
        for text, ids in groups.items()
        for id_ in ids
    ]


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda text: F.length(text).cast("string")],
    ids=["sha256", "colliding"],
)
def test_finds_duplicates_across_partitions_and_salts_with_any_digest(spark, digest):
    result_df = find_exact_duplicates(
        documents(spark, ROWS, n_partitions=7), digest, rows_per_salt=5
    )
    assert_same_rows(result_df.drop("digest"), _expected_dedup_rows(ROWS))


def test_null_text_hashes_as_empty_string(spark):
    result_df = find_exact_duplicates(documents(spark, [(1, None), (2, "é")])).select(
        "doc_id", "digest"
    )
    assert_same_rows(
        result_df,
        [
            (1, hashlib.sha256().hexdigest()),
            (2, hashlib.sha256("é".encode()).hexdigest()),
        ],
    )


def test_keeps_one_row_per_text_with_all_columns(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)

    assert deduped_df.columns == docs_df.columns
    assert sorted(row.text or "" for row in deduped_df.collect()) == sorted(
        {text or "" for _, text, *_ in ROWS}
    )
    assert {row.doc_id for row in deduped_df.collect()} == {
        keep_id for _, keep_id, *_ in _expected_dedup_rows(ROWS)
    }


def test_task_retries_do_not_change_results(spark):
    flaky_df = fail_first_attempt(documents(spark, HOT_ROWS).select("doc_id", "text"))
    assert_same_rows(
        find_exact_duplicates(flaky_df).drop("digest"), _expected_dedup_rows(HOT_ROWS)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_exact_duplicates(documents(spark, [])).count()
        == find_exact_duplicates(documents(spark, [])).count()
        == 0
    )
