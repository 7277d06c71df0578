"""Lexicon-based toxicity scoring that tolerates misspellings and distinguishes quotation from direct use.

Each word is matched against the lexicon's Levenshtein automaton, and each match is weighted by its term's
confidence and its context window. A document's matches are aggregated into four signals in [0, 1], which are the
features of a logistic regression. The weights are fitted to the labels and regularized toward general-purpose priors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fitloom.functions.arrays import derive_columns
from fitloom.functions.hashing import DEFAULT_SEED, random_bits
from fitloom.llm.corpus import (
    WorkerSingleton,
    sanitize_text,
    scratch_tables,
    select_texts,
)
from fitloom.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon
from fitloom.llm.toxic_terms import Lexicon, learn_lexicon
from fitloom.llm.word_context import WordContext
from fitloom.llm.words import split_batches
from fitloom.workspace import spread

# Prior weight of each signal. Fuzzy and exact matches share the same weights, so fuzzy matches still contribute
# even if the training data contains no misspellings.
#   used        the highest unquoted match score
#   addressed   the highest unquoted match score near a second-person pronoun
#   quoted      the highest quoted or reported match score
#   variety     how much other distinct words add to the highest unquoted match score
PRIOR_WEIGHTS = {"used": 7.0, "addressed": 2.0, "quoted": 1.0, "variety": 4.0}
PRIOR_BIAS = -4.0
PRIOR_VARIANCE = 4.0
NEWTON_STEPS = 200
# Signals are rounded to one decimal for fitting, so labelled rows aggregate to at most 11 ** 4 patterns per label.
SIGNAL_DECIMALS = 1
UNLABELLED = -1


def _max_per_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    maxima = np.zeros(n_groups)
    np.maximum.at(maxima, groups, values)
    return maxima


def _compute_signals(
    lexicon: Lexicon, matcher: FuzzyLexicon, texts: pa.Array, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the signals for each text, using leave-one-out lexicon counts for labelled texts."""
    context = WordContext(texts)
    code_to_term = matcher.match(context.words.vocabulary)
    positions = context.positions(code_to_term != NO_TERM)
    codes = context.words.codes[positions]
    rows = context.words.text_of(positions)
    words = context.words.vocabulary.take(codes)
    term_ids = code_to_term[codes]

    is_exact = pc.equal(words, lexicon.terms["word"].take(term_ids)).to_numpy()
    is_toxic = labels[rows] == 1
    is_clean = labels[rows] == 0
    p_misspelled = (lexicon.clean_uses(words) <= is_clean) * lexicon.misspelling_chance(
        term_ids, is_toxic, is_clean
    )
    confidence = np.where(is_exact, 1, p_misspelled) * lexicon.trust(
        term_ids, is_toxic & is_exact, is_clean & is_exact
    )
    quoted_scores = confidence * context.mention_scores(positions)
    unquoted_scores = confidence - quoted_scores

    pairs, pair_ids = np.unique(rows << 32 | codes, return_inverse=True)
    total_scores = np.bincount(
        pairs >> 32, _max_per_group(pair_ids, unquoted_scores, len(pairs)), len(texts)
    )
    return {
        "used": _max_per_group(rows, unquoted_scores, len(texts)),
        "addressed": _max_per_group(
            rows, unquoted_scores * context.addresses_reader(positions), len(texts)
        ),
        "quoted": _max_per_group(rows, quoted_scores, len(texts)),
        "variety": -np.expm1(
            (_max_per_group(rows, unquoted_scores, len(texts)) - total_scores) / 2
        ),
    }


def _with_signals(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace the ``text`` column with the signal columns. Requires a ``toxic`` label column."""
    evidence = lexicon.evidence
    tables = (lexicon.terms, lexicon.harmless)
    resources = WorkerSingleton(
        docs.sparkSession,
        tables,
        lambda tables: (
            Lexicon(*tables, evidence),
            FuzzyLexicon(tables[0]["word"].to_pylist()),
        ),
    )

    def compute_batch_signals(batch: pa.RecordBatch) -> list[np.ndarray]:
        parts = [
            _compute_signals(*resources.get(), part["text"], part["toxic"].to_numpy())
            for part in split_batches([batch])
        ]
        return [
            np.concatenate([part[name] for part in parts]) for name in PRIOR_WEIGHTS
        ]

    return derive_columns(
        docs,
        ["text"],
        dict.fromkeys(PRIOR_WEIGHTS, DoubleType()),
        compute_batch_signals,
    )


def _fit_weights(patterns: pa.Table) -> np.ndarray:
    """Fit the maximum a posteriori (MAP) bias and weights using Newton's method with a bounded step size."""
    patterns = patterns.sort_by([(name, "ascending") for name in patterns.column_names])
    features = np.column_stack(
        [np.ones(len(patterns)), *(patterns[name].to_numpy() for name in PRIOR_WEIGHTS)]
    )
    labels = patterns["toxic"].to_numpy()
    counts = patterns["count"].to_numpy()
    prior_mean = np.array([PRIOR_BIAS, *PRIOR_WEIGHTS.values()])
    weights = prior_mean.copy()
    for _ in range(NEWTON_STEPS):
        scores = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = (
            features.T @ (counts * (scores - labels))
            + (weights - prior_mean) / PRIOR_VARIANCE
        )
        hessian = (features.T * counts * scores * (1 - scores)) @ features + np.eye(
            len(prior_mean)
        ) / PRIOR_VARIANCE
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).sum(), 1)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier that applies logistic regression to lexicon-based signals."""

    lexicon: Lexicon
    bias: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        given_terms: Sequence[str] = (),
        max_labels: int = 500_000,
        max_words: int = 100_000,
        seed: int = DEFAULT_SEED,
    ) -> ToxicityModel:
        """Fit on the documents that ``labels`` marks ``toxic`` 0 or 1. ``given_terms`` get full confidence.

        Uses a seeded sample of at most ``max_labels`` ids, and keeps at most ``max_words`` each of learned terms and
        benign words. Other label values and null ids are ignored, and an id with conflicting labels is toxic.
        """
        valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        deduplicated_labels = valid_labels.groupBy("doc_id").agg(
            F.max("toxic").cast("int").alias("toxic")
        )
        with scratch_tables(docs.sparkSession, "toxicity") as store:
            sample = store(
                deduplicated_labels.orderBy(
                    random_bits(seed, "labels", "doc_id")
                ).limit(max_labels)
            )
            labelled = spread(select_texts(docs)).join(F.broadcast(sample), "doc_id")
            lexicon = learn_lexicon(labelled, given_terms, max_words, store)
            rounded_signals = [
                F.round(name, SIGNAL_DECIMALS).alias(name) for name in PRIOR_WEIGHTS
            ]
            patterns = (
                _with_signals(labelled, lexicon)
                .groupBy("toxic", *rounded_signals)
                .count()
                .toArrow()
            )
        bias, *weights = _fit_weights(patterns).tolist()
        return cls(lexicon, bias, dict(zip(PRIOR_WEIGHTS, weights)))

    def _scored(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        inputs = spread(
            docs.select(
                passthrough_col, sanitize_text("text"), F.lit(UNLABELLED).alias("toxic")
            )
        )
        log_odds = sum(
            (weight * F.col(name) for name, weight in self.weights.items()),
            F.lit(self.bias),
        )
        return _with_signals(inputs, self.lexicon).withColumn(
            "score", 1 / (1 + F.exp(-log_odds))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` in [0, 1] (higher is more likely toxic) and the signals for each row.

        Text with no lexicon match, including empty or null text, is scored on the bias alone. Ids pass through
        unchanged, including nulls and duplicates.
        """
        return self._scored(docs, F.col("doc_id")).select(
            "doc_id", "score", *self.weights
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows that score below ``threshold``, with all their columns. Each row is scored on its own text."""
        return (
            self._scored(docs, F.struct("*").alias("row"))
            .filter(F.col("score") < threshold)
            .select("row.*")
        )
