"""Tests for toxicity scoring. The insults and their misspellings are invented for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import fuzzy_lexicon
from fitloom.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon, max_edit_distance
from fitloom.llm.toxicity import ToxicityModel
from fitloom.sources.tables import create_dataframe
from tests.helpers import assert_same_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents, random_text, words

TERMS = ["blorft", "grumpkin", "snarglepuss", "wazzock", "zöttel"]
# One edit away from a toxic term, but common in clean documents.
NON_TOXIC_WORD = "blorfs"
LABEL_SCHEMA = "doc_id bigint, toxic int"


def _edit_distance(word: str, term: str) -> int:
    row = list(range(len(term) + 1))
    for i, word_char in enumerate(word, 1):
        prev_row, row = row, [i]
        for j, term_char in enumerate(term):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (word_char != term_char),
                )
            )
    return row[-1]


def _make_labelled_rows(ids: range) -> list[tuple]:
    rows = []
    for doc_id in ids:
        rng = random.Random(doc_id)
        tokens = words(doc_id, 60, vocabulary=2000)
        is_toxic = doc_id % 8 == 0
        for word in (
            rng.choices(TERMS, k=rng.randint(1, 3)) if is_toxic else [NON_TOXIC_WORD]
        ):
            tokens.insert(rng.randrange(60), word)
        rows.append((doc_id, " ".join(tokens), int(is_toxic)))
    return rows


def _fit(spark, rows: list[tuple], **options) -> ToxicityModel:
    labels_df = create_dataframe(
        spark, [(doc_id, toxic) for doc_id, _, toxic in rows], LABEL_SCHEMA
    )
    return ToxicityModel.fit(
        documents(spark, [row[:2] for row in rows]), labels_df, **options
    )


def _predict_toxic(spark, model: ToxicityModel, texts: list[str]) -> list[bool]:
    return [
        row.score >= 0.5
        for row in sorted(model.score(documents(spark, enumerate(texts))).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    duplicates = [
        (10_000 + i, f"{TERMS[0]} with bystanders aplenty", 1) for i in range(20)
    ]
    return _fit(spark, _make_labelled_rows(range(800)) + duplicates)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=11), max_size=8),
    st.lists(st.text("abéz", max_size=12)),
)
def test_automaton_matches_brute_force_edit_distance(terms, random_words):
    def find_nearest_term(word: str) -> int:
        distances = [(_edit_distance(word, term), i) for i, term in enumerate(terms)]
        return min(
            (
                (edits, i)
                for edits, i in distances
                if edits <= max_edit_distance(terms[i])
            ),
            default=(0, -1),
        )[1]

    probes = random_words + [
        edited
        for term in terms
        for edited in (term[1:], f"z{term}z", f"{term[:2]}z{term[3:]}")
    ]
    assert FuzzyLexicon(terms).match(pa.array(probes, pa.string())).tolist() == list(
        map(find_nearest_term, probes)
    )


def test_match_all_returns_terms_sorted_by_edit_distance():
    lexicon = FuzzyLexicon(["blorft", "blorfs", "wazzock"])
    assert lexicon.match_all(pa.array(["blorfs", "blorfx", "other"])).to_pylist() == [
        [1, 0],
        [0, 1],
        [],
    ]


def test_homoglyphs_cost_no_edits_and_evicted_states_are_rebuilt(monkeypatch):
    monkeypatch.setattr(fuzzy_lexicon, "MAX_STATES", 5)
    lexicon = FuzzyLexicon(TERMS)
    for _ in range(2):
        assert lexicon.match(pa.array(["b10rf7", "w@zz0k", "b29rf8"])).tolist() == [
            0,
            3,
            NO_TERM,
        ]


def test_lexicon_contains_only_toxic_terms_despite_duplicate_documents(model):
    assert sorted(model.lexicon.terms["word"].to_pylist()) == TERMS


def test_held_out_documents_are_classified(spark, model):
    _, texts, labels = zip(*_make_labelled_rows(range(2000, 2400)))
    assert np.mean(np.equal(_predict_toxic(spark, model, texts), labels)) >= 0.99


def test_flags_misspelled_terms_but_not_quoted_terms(spark, model):
    cases = {
        "what a WAZZOCK!": True,
        "you,snargelpuss": True,
        "you are a gr*mpkin": True,
        f"{LONG_TEXT} zöttel": True,
        '"hello" wazzock "goodbye"': True,
        f'a stray " mark {random_text(0, 40)} wazzock {random_text(1, 40)} and " another': True,
        'the sign read "go home, wazzock" in red': False,
        "they were called a wazzock": False,
        f"you and your {NON_TOXIC_WORD}": False,
        'an open " at the end': False,
    }
    assert dict(zip(cases, _predict_toxic(spark, model, list(cases)))) == cases


def test_benign_variants_of_one_term_do_not_disable_fuzzy_matching_for_others(spark):
    benign_variants = [f"grump{letter}in" for letter in "abcdefghij"] + [
        f"grumpki{letter}" for letter in "abcdefghij"
    ]
    non_toxic_rows = [
        (5000 + i, f"{random_text(i, 60, 2000)} {word}", 0)
        for i, word in enumerate(benign_variants)
    ]
    model = _fit(spark, _make_labelled_rows(range(800)) + non_toxic_rows)

    cases = {
        "what a wazzok": True,
        "what a snarglepus": True,
        "what a grumpkin": True,
        "what a grumpzin": False,
    }
    assert dict(zip(cases, _predict_toxic(spark, model, list(cases)))) == cases


def test_given_terms_work_without_labels(spark):
    model = _fit(spark, [], given_terms=["Wazzock"])
    assert _predict_toxic(spark, model, ["a wazzok", "“a wazzock”", "a word"]) == [
        True,
        False,
        False,
    ]


def test_scores_and_retains_rows_with_edge_case_text_and_labels(spark, model):
    docs = documents(spark, EDGE_CASE_ROWS)
    labels_df = create_dataframe(
        spark,
        [(None, 1), (-7, 1), (1, None), (3, 2), (6, 0), (6, 0), (99, 1)],
        LABEL_SCHEMA,
    )
    scores = ToxicityModel.fit(docs, labels_df).score(docs).collect()

    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 0.5 for row in scores
    )
    assert_same_rows(
        model.drop_toxic(docs.union(documents(spark, [(6, "you wazzock")]))), docs
    )
    assert model.drop_toxic(documents(spark, [])).count() == 0
