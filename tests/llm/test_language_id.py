"""Tests for language identification on synthetic languages, evaluated on held-out texts."""

import random

import numpy as np
import pytest

from fitloom.llm.language_id import LanguageIdentifier, decode, build_code_matrix
from tests.helpers import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS, documents

SYLLABLES = {
    "aa": "ka lo mi su te ra",
    "bb": "ka lo ne vi do pa",
    "cc": "sch ung ei ter lo ü",
    "dd": "eau oi que mi è ra",
    "ee": "ни ко да ль ст во",
    "ff": "山 川 の は 日 本",
    "gg": "th ing ed ra wh te",
}


def _text(language: str, seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


def _make_rows(ids: range, n_words: int) -> list[tuple]:
    """Generate labelled rows, half of them in the first language."""
    languages = [*SYLLABLES, *["aa"] * 5]
    return [
        (doc_id, _text(languages[doc_id % 12], doc_id, n_words), languages[doc_id % 12])
        for doc_id in ids
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(
        documents(spark, _make_rows(range(360), 60)), max_passages=700
    )


@pytest.mark.parametrize(
    ("n_languages", "n_wrong_bits"), [(2, 0), (4, 1), (5, 3), (30, 7)]
)
def test_decode_corrects_bit_errors(n_languages, n_wrong_bits):
    code = build_code_matrix(n_languages)
    flip_mask = (
        np.random.default_rng(0).random(code.shape).argsort(axis=1) < n_wrong_bits
    )
    scores = decode(3 * np.where(flip_mask, -code, code), code, np.ones(code.shape))
    assert scores.argmax(axis=1).tolist() == list(range(n_languages))


def test_decode_downweights_unreliable_bits():
    code = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    assert decode(margins, code, np.ones((2, 2))).argmax() == 1
    assert decode(margins, code, np.array([[1, 0.5], [1, 0.5]])).argmax() == 0


def test_short_held_out_texts_are_identified(spark, identifier):
    rows = _make_rows(range(1000, 1240), 8)
    predictions = {
        row.doc_id: row for row in identifier.predict(documents(spark, rows)).collect()
    }

    assert (
        np.mean(
            [predictions[doc_id].lang_pred == language for doc_id, _, language in rows]
        )
        >= 0.98
    )
    assert np.mean([row.ambiguous for row in predictions.values()]) <= 0.05


def test_predict_uses_full_text_and_flags_unknown_language(spark, identifier):
    rows = [(1, f"{_text('cc', 0, 2000)} {_text('dd', 0, 20_000)}"), (2, "զզզ")]
    mixed, unknown = sorted(identifier.predict(documents(spark, rows)).collect())
    assert (mixed.lang_pred, mixed.ambiguous, unknown.ambiguous) == ("dd", False, True)


def test_fit_is_invariant_to_partitioning_and_unlabelled_duplicates(spark, identifier):
    rows = _make_rows(range(360), 60)[::-1] + [(1, "no language")] * 2
    refitted = LanguageIdentifier.fit(
        documents(spark, rows, n_partitions=5), max_passages=700
    )
    assert np.array_equal(refitted.weights, identifier.weights)


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    predictions = LanguageIdentifier.fit(docs, max_passages=100).predict(docs).collect()

    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred not in ("en", "fr")} == {
        -7,
        1,
        2,
        8,
    }


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True)), ([(1, "word", "en")], ("en", 1.0, False))],
)
def test_fit_with_zero_or_one_language(spark, rows, expected):
    identifier = LanguageIdentifier.fit(documents(spark, rows))
    predictions_df = identifier.predict(documents(spark, [(1, "text"), (2, "")]))

    assert_same_rows(predictions_df, [(1, *expected), (2, "und", 0.0, True)])
    assert identifier.predict(documents(spark, [])).count() == 0
