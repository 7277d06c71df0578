"""Tests for encoding, token statistics and sequence packing against per-document tokenizer output."""

import math
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fitloom.llm import encoding, token_counts
from fitloom.llm.encoding import Encoder
from fitloom.llm.packing import (
    ID_TYPE,
    OpenWindows,
    Piece,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from fitloom.llm.token_counts import LengthHistogram, count_tokens
from fitloom.workspace import materialize
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents, fail_first_attempt, random_text

ROWS = EDGE_CASE_ROWS + [(100 + i, random_text(i, i % 37)) for i in range(300)]


def _path(name: str = encoding.DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(_path())
    return [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, *_ in ROWS
    ]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    with open(_path(request.param), encoding="utf-8") as file:
        instance = Encoder(file.read())
    assert instance.wordwise == request.param.startswith("word")
    return instance


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text(" \n\t\x85\xa0\x1c'sSΣσİe\N{COMBINING ACUTE ACCENT}1.,<|>"),
        min_size=1,
    )
)
@example(["a<|endoftext|>. <|ENDOFTEXT|>, It's.,' a\U00010d70b Word, word."])
def test_cached_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected
    assert encoder.lengths(pa.array(texts)).tolist() == list(map(len, expected))


def test_word_cache_stays_within_size_limit(encoder, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 4000)
    for text in (random_text(seed, 500) for seed in (1, 2, 1)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            encoder.tokenizer.encode(text).ids
        ]
    assert encoder.memo.nbytes < 5000


def test_histogram_computes_totals_quantiles_and_truncated_totals(
    spark, encoded, monkeypatch
):
    monkeypatch.setattr(token_counts, "LENGTHS_PER_SLICE", 16)
    histogram = LengthHistogram.of(documents(spark, ROWS))
    lengths = np.sort([len(ids) for _, ids in encoded])
    quantiles = [0, 0.25, 0.5, 0.99, 1]
    limits = [0, 1, 50, 4096, 10**9]

    def build_expected_row(length: int) -> tuple:
        tail_lengths = lengths[lengths >= length]
        stats = (
            (lengths == length).sum(),
            len(tail_lengths),
            tail_lengths.sum(),
            (lengths <= length).mean(),
        )
        return (
            length,
            *stats,
            np.minimum(lengths, length).sum(),
            len(lengths),
            lengths.sum(),
        )

    assert_same_rows(histogram.report(), map(build_expected_row, set(lengths)))
    ranks = [max(math.ceil(quantile * len(lengths)), 1) - 1 for quantile in quantiles]
    assert_same_rows(
        histogram.quantiles(quantiles), zip(map(float, quantiles), lengths[ranks])
    )
    expected_totals = [
        (limit, np.minimum(lengths, limit).sum(), (lengths > limit).sum())
        for limit in limits
    ]
    assert_same_rows(histogram.truncated_totals(limits), expected_totals)


def test_count_tokens_accepts_custom_tokenizer(spark):
    counts_df = count_tokens(
        documents(spark, [(1, "a\n\n b"), (2, None)]), _path("byte_bpe_50k.json")
    )
    assert_same_rows(counts_df, [(1, 3), (2, 0)])


def test_empty_input_has_no_tokens(spark):
    histogram = LengthHistogram.of(documents(spark, []))

    assert (
        histogram.report().count()
        == pack_documents(documents(spark, []), 8, end_id=2).count()
        == 0
    )
    assert_same_rows(histogram.quantiles([0.5]), [(0.5, None)])
    assert_same_rows(histogram.truncated_totals([8]), [(8, 0, 0)])


def test_each_placement_minimizes_sum_of_squares():
    rng, windows = random.Random(0), OpenWindows(12)

    def sum_of_squares(level: int, length: int) -> int:
        counts = windows.counts.copy()
        counts[[level, level + length]] += [-1, 1]
        return np.square(counts[1:-1]).sum()

    for length in rng.choices([3, 5, 7, 8, 10, 12], k=2000):
        candidate_levels = [
            level for level in range(13 - length) if level == 0 or windows.counts[level]
        ]
        level = windows.best_level(length)
        assert level == min(
            reversed(candidate_levels),
            key=lambda candidate: sum_of_squares(candidate, length),
        )
        list(windows.place(Piece(0, 0, length, np.zeros(length)), level))


@pytest.mark.parametrize(
    ("top_up", "max_open"), [(False, 1000), (False, 3), (True, 1000), (True, 1)]
)
def test_short_documents_are_split_only_with_top_up_to_minimize_window_count(
    top_up, max_open
):
    lengths = random.Random(0).choices(range(1, 60), k=3000)
    pieces = (
        Piece(doc_id, 0, length, np.arange(length))
        for doc_id, length in enumerate(lengths)
    )
    windows = list(pack_pieces(pieces, 64, top_up, max_open))
    fill_levels = [sum(len(piece.ids) for piece in window) for window in windows]

    assert sum(fill_levels) == sum(lengths) and max(fill_levels) == 64
    assert (
        len(windows) == math.ceil(sum(lengths) / 64)
        if top_up
        else sum(map(len, windows)) == len(lengths)
    )


def test_padding_ratio_decreases_with_input_size_without_splitting():
    def compute_padding_ratio(n_documents: int) -> float:
        lengths = random.Random(0).choices(range(1, 60), k=n_documents)
        windows = pack_pieces(
            (Piece(0, 0, length, np.zeros(length)) for length in lengths),
            64,
            False,
            1000,
        )
        return 1 - sum(lengths) / (64 * len(list(windows)))

    assert compute_padding_ratio(30_000) < 0.01 < compute_padding_ratio(1000)


def test_packed_sequences_round_trip_all_documents(spark, encoded):
    docs = fail_first_attempt(
        documents(spark, ROWS).select("doc_id", "text", "ids", "length")
    )
    pieces_df = materialize(pack_documents(docs, 256, end_id=2), "pieces")
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 256, pad_id=70_000).collect()
    }
    actual, lengths = Counter(), defaultdict(list)
    for piece in pieces_df.orderBy("offset").collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)[
            piece.offset : piece.offset + piece.length
        ]
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids.tolist(), piece.start)
        )
        lengths[piece.sequence_id].append(piece.length)

    expected = Counter(
        (doc_id, len(ids) + 1, *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate([*ids, 2])
    )
    assert not actual - expected and not expected - actual
    for sequence_id, row in sequences.items():
        assert [*row.offsets, row.n_tokens] == list(
            accumulate(lengths[sequence_id], initial=0)
        )
        assert np.frombuffer(row.ids, ID_TYPE)[row.n_tokens :].tolist() == [70_000] * (
            256 - row.n_tokens
        )
    assert sum(row.n_tokens < 256 for row in sequences.values()) <= 3
