"""Tests for the built-in corpus queries and the pipeline on stored tables."""

import os
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fitloom.llm import queries, queries_sql
from fitloom.llm.encoding import DEFAULT_TOKENIZER
from fitloom.sources.tables import arrow_table, read_table, table_path
from fitloom.workspace import materialize
from tests.helpers import assert_same_rows, read_arrow_table
from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _join_held_out_with_truth(spark, query, data_dir: str, truth_table: str):
    """Run a query, validate its output and join its held-out rows to the ground-truth table."""
    result = query(spark, data_dir).toPandas()
    assert (
        len(result) == read_arrow_table(data_dir, "documents").num_rows
        and result.score.between(0, 1).all()
    )
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    return result[result.held_out].merge(
        read_arrow_table(data_dir, truth_table).to_pandas()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
        (queries.similar_documents, queries_sql.SIMILAR_DOCUMENTS),
    ],
    ids=["exact_copies", "similar_documents"],
)
def test_query_matches_reference_sql(spark, tiny_dir, query, sql):
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register(
                "documents", read_arrow_table(tiny_dir, "documents")
            ).sql(sql)
        )
    result_df = query(spark, tiny_dir)

    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_held_out_languages_are_predicted(spark, small_dir):
    rows = _join_held_out_with_truth(
        spark, queries.document_languages, small_dir, "documents"
    )
    assert (rows.lang_pred == rows.lang).mean() >= 0.99


def test_held_out_toxic_documents_are_detected(spark):
    rows = _join_held_out_with_truth(
        spark,
        queries.toxicity_scores,
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"),
        "labels",
    )
    assert (
        rows[rows.toxic == 1].predicted.mean() >= 0.9
        and rows[rows.toxic == 0].predicted.mean() <= 0.01
    )


def test_checksums_match_tokenizer_ids(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    docs = read_arrow_table(tiny_dir, "documents").to_pylist()
    ids = {
        doc["doc_id"]: np.array([*tokenizer.encode(doc["text"]).ids, 2], "<u4")
        for doc in docs
    }
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    totals = queries.token_length_histogram(spark, tiny_dir).first()

    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert (
        sum(row.length for row in pieces)
        == sum(map(len, ids.values()))
        == totals.total_tokens + totals.total_docs
    )


@pytest.mark.parametrize(
    ("query", "table", "columns"),
    [
        (
            queries.page_articles,
            "pages",
            "page_id:bigint,url:string,text:string,n_chars:bigint",
        ),
        (
            queries.source_mix,
            "documents",
            "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
        ),
        (
            queries.document_licenses,
            "documents",
            "doc_id:bigint,digest:string,licenses:array<string>",
        ),
        (
            queries.nearest_embeddings,
            "embeddings",
            "query_id:bigint,rank:int,vec_id:bigint,score:double",
        ),
    ],
    ids=["page_articles", "source_mix", "document_licenses", "nearest_embeddings"],
)
def test_query_returns_expected_schema_and_row_count(
    spark, tiny_dir, query, table, columns
):
    result_df = query(spark, tiny_dir)
    assert result_df.schema.simpleString().startswith(f"struct<{columns}")
    assert result_df.dropna().count() == read_arrow_table(tiny_dir, table).num_rows


def _write_data_dir(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents(spark, rows).write.parquet(table_path(str(data_dir), "documents"))
    pq.write_table(
        arrow_table(labels, "doc_id bigint, toxic int"),
        table_path(str(data_dir), "labels"),
    )
    return str(data_dir)


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    # The insult is an invented word.
    toxic = [(100 + i, f"{random_text(i, 30)} wazzock", "en", "a") for i in range(30)]
    clean = [(200 + i, random_text(50 + i, 80), "en", "ab"[i % 2]) for i in range(200)]
    duplicates = [
        (500, clean[0][1], "en", "a"),
        (501, f"{clean[1][1]} more", "en", "b"),
    ]
    labels = [(row[0], 1) for row in toxic[:20]] + [(row[0], 0) for row in clean[:150]]
    data_dir = _write_data_dir(
        spark, tmp_path, [*EDGE_CASE_ROWS, *toxic, *clean, *duplicates], labels
    )

    docs, counts = read_table(spark, data_dir, "documents"), []
    schema = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
        docs = materialize(stage(spark, docs, data_dir), name)
    raw, non_toxic, exact_deduped, near_deduped, mixed = counts

    assert raw - non_toxic == Counter(row[0] for row in toxic)
    assert non_toxic - exact_deduped == Counter([-7, 6, 200])
    assert exact_deduped - near_deduped == Counter([4, 501])
    assert mixed == {doc_id: 1 if doc_id == 2**62 + 1 else 2 for doc_id in near_deduped}
    assert Counter(row.doc_id for row in docs.where("start = 0").collect()) == mixed


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_data_dir(spark, tmp_path, [], [])).count()
        == 0
    )
