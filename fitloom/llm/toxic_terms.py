"""Learn a lexicon of abusive terms from labelled documents.

A word's *evidence* is the log-likelihood ratio of its toxic and clean document counts under two hypotheses: abusive
term versus ordinary word. Duplicates of one toxic document would make all of its words look like terms, so each
toxic document counts in full only for its top-ranked word. For its other words, documents with the same top two
words count as one.

An unseen word that fuzzy-matches a term may be a misspelling or an unrelated word with a similar spelling. The
term's fuzzy matches that were seen only once indicate which is more likely (Good, Biometrika 1953). The estimate is
per term, so a term with many benign neighbours does not lower the misspelling probability of the other terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.corpus import Store
from fitloom.llm.fuzzy_lexicon import NO_TERM, FuzzyLexicon
from fitloom.llm.word_context import WordContext
from fitloom.llm.words import split_batches
from fitloom.sources.tables import arrow_table

MAX_TERM_CHARS = 40
MIN_SUPPORT = 2
MIN_TRUST = 0.2
# Priors: the expected number of terms, and the factor by which a term makes a clean label less likely.
EXPECTED_TERMS = 50
CLEAN_LABEL_RATIO = 20
# A term gets full weight once its ratio of toxic to clean documents reaches this value.
DECISIVE_RATIO = 30
# Capped below 1 because an unseen fuzzy match may be benign even if the term has no known benign neighbours.
MAX_MISSPELLING_PROBABILITY = 0.85

_COUNT_SCHEMA = "word string, n_toxic bigint, n_clean bigint"


@dataclass(frozen=True)
class EvidenceWeights:
    """The evidence that each toxic or clean document contributes to a word, and the prior log odds."""

    per_toxic: float
    per_clean: float
    prior: float

    @classmethod
    def from_counts(cls, counts: DataFrame) -> EvidenceWeights:
        n_words, n_toxic, n_clean = (
            counts.agg(F.count("*"), F.sum("n_toxic"), F.sum("n_clean"))
            .fillna(0)
            .first()
        )
        base_toxic_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
        term_toxic_rate = 1 - (1 - base_toxic_rate) / CLEAN_LABEL_RATIO
        prior = math.log(EXPECTED_TERMS / (n_words + EXPECTED_TERMS))
        return cls(
            math.log(term_toxic_rate / base_toxic_rate),
            -math.log(CLEAN_LABEL_RATIO),
            prior,
        )

    def log_odds(self, n_toxic, n_clean, independence=1):
        """Return the log odds that a word is an abusive term. Accepts arrays or columns.

        ``independence`` is the fraction of toxic documents treated as independent observations. Clean documents
        are discounted less, since they are rarely duplicates of each other.
        """
        return (
            self.prior
            + independence * n_toxic * self.per_toxic
            + independence**0.5 * n_clean * self.per_clean
        )


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms, strongest first, and the benign words within a small edit distance of a term.

    ``terms`` has ``word``, ``n_toxic``, ``n_clean``, ``independence`` and ``given``; ``harmless`` has ``word`` and
    ``n_clean``. The counts are of labelled documents that use the word outside quotation marks. ``terms`` also has
    ``near_toxic`` and ``near_clean``: the number of its fuzzy matches that occur in exactly one document, by label.
    """

    terms: pa.Table
    harmless: pa.Table
    evidence: EvidenceWeights

    def _of(
        self, term_ids: np.ndarray, column: str, excluded: np.ndarray | int = 0
    ) -> np.ndarray:
        return np.maximum(self.terms[column].to_numpy()[term_ids] - excluded, 0)

    def trust(
        self, term_ids: np.ndarray, omit_toxic: np.ndarray, omit_clean: np.ndarray
    ) -> np.ndarray:
        """Return the confidence in [0, 1] that each term is abusive and has no benign use.

        ``omit_toxic`` and ``omit_clean`` are the document counts to leave out of each estimate.
        """
        n_toxic = self._of(term_ids, "n_toxic", omit_toxic)
        n_clean = self._of(term_ids, "n_clean", omit_clean)
        log_odds = self.evidence.log_odds(
            n_toxic, n_clean, self._of(term_ids, "independence")
        )
        weight = np.minimum(
            np.log1p(n_toxic / (n_clean + 1)) / math.log1p(DECISIVE_RATIO), 1
        )
        return np.where(
            self._of(term_ids, "given"), 1, weight * np.exp(-np.logaddexp(0, -log_odds))
        )

    def misspelling_chance(
        self, term_ids: np.ndarray, omit_toxic: np.ndarray, omit_clean: np.ndarray
    ) -> np.ndarray:
        """Return the probability that an unseen fuzzy match of each term is a misspelling of it.

        ``omit_toxic`` and ``omit_clean`` are the document counts to leave out of each estimate.
        """
        n_misspelled = 1 + self._of(term_ids, "near_toxic", omit_toxic)
        return (
            MAX_MISSPELLING_PROBABILITY
            * n_misspelled
            / (n_misspelled + self._of(term_ids, "near_clean", omit_clean))
        )

    def clean_uses(self, words: pa.Array) -> np.ndarray:
        """Return each word's clean document count, or 0 if it is not a known benign word."""
        return (
            self.harmless["n_clean"]
            .take(pc.index_in(words, self.harmless["word"]))
            .fill_null(0)
            .to_numpy()
        )


def _extract_unquoted_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the distinct (text index, word code) pairs for words outside quotation marks."""
    context = WordContext(texts)
    vocabulary, codes, _ = context.words
    is_word = pc.and_(
        pc.utf8_is_alnum(vocabulary),
        pc.less_equal(pc.utf8_length(vocabulary), MAX_TERM_CHARS),
    )
    positions = context.positions(is_word.to_numpy(zero_copy_only=False))
    positions = positions[~context.in_quotes(positions)]
    pairs = np.sort(context.words.text_of(positions) << 32 | codes[positions])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return vocabulary, pairs >> 32, pairs & 0xFFFFFFFF


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        vocabulary, rows, codes = _extract_unquoted_words(batch["text"])
        is_toxic = batch["toxic"].to_numpy()[rows] == 1
        n_toxic, n_clean = (
            np.bincount(codes[mask], minlength=len(vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        counts = pa.record_batch(
            {"word": vocabulary, "n_toxic": n_toxic, "n_clean": n_clean}
        )
        yield counts.filter(n_toxic + n_clean > 0)


def _count_support(toxic_docs: DataFrame, candidates: pa.Array) -> pa.Table:
    """Compute each candidate's deduplicated ``support``, keyed by its index (``number``).

    Support is the number of documents in which the candidate ranks first, plus the number of distinct top-two
    candidate pairs across the other documents that contain it.
    """
    candidates_broadcast = toxic_docs.sparkSession.sparkContext.broadcast(candidates)

    def find_top_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            vocabulary, rows, codes = _extract_unquoted_words(batch["text"])
            ranks = (
                pc.index_in(vocabulary, candidates_broadcast.value)
                .fill_null(NO_TERM)
                .to_numpy()[codes]
            )
            rows = rows[ranks != NO_TERM]
            ranks = ranks[ranks != NO_TERM]
            first, second = np.full(
                (2, batch.num_rows), len(candidates_broadcast.value), np.int32
            )
            np.minimum.at(first, rows, ranks)
            np.minimum.at(second, rows[ranks > first[rows]], ranks[ranks > first[rows]])
            yield pa.record_batch(
                {"number": ranks, "first": first[rows], "second": second[rows]}
            )

    occurrences = toxic_docs.mapInArrow(
        find_top_candidates, "number int, first int, second int"
    )
    occurrence_counts = occurrences.groupBy(occurrences.columns).count()
    support = F.expr("sum(if(number = first, count, 1))")
    return (
        occurrence_counts.groupBy("number")
        .agg(support.alias("support"))
        .toArrow()
        .sort_by("number")
    )


def _find_terms(
    labelled: DataFrame, counts: DataFrame, evidence: EvidenceWeights, max_words: int
) -> pa.Table:
    min_log_odds = math.log(MIN_TRUST / (1 - MIN_TRUST))
    log_odds = evidence.log_odds(F.col("n_toxic"), F.col("n_clean"))
    candidates = counts.filter(
        (F.col("n_toxic") >= MIN_SUPPORT) & (log_odds >= min_log_odds)
    )
    candidates = candidates.orderBy(log_odds.desc(), "word").limit(max_words).toArrow()

    support_counts = _count_support(
        labelled.filter("toxic = 1"), candidates["word"].combine_chunks()
    )
    terms = candidates.take(support_counts["number"])
    support = support_counts["support"].to_numpy()
    independence = support / terms["n_toxic"].to_numpy()
    log_odds = evidence.log_odds(
        terms["n_toxic"].to_numpy(), terms["n_clean"].to_numpy(), independence
    )
    terms = terms.append_column("independence", [independence])
    return terms.filter((support >= MIN_SUPPORT) & (log_odds >= min_log_odds))


def _find_fuzzy_matches(counts: DataFrame, terms: list[str]) -> DataFrame:
    """Filter word counts to words that fuzzy-match a term, adding the matched term indices as ``numbers``."""

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = FuzzyLexicon(terms)
        for batch in batches:
            term_ids = matcher.match_all(batch["word"])
            yield batch.append_column("numbers", term_ids).filter(
                pc.greater(pc.list_value_length(term_ids), 0)
            )

    return counts.mapInArrow(match_terms, f"{_COUNT_SCHEMA}, numbers array<int>")


def _with_neighbourhoods(terms: pa.Table, fuzzy_matches: DataFrame) -> pa.Table:
    seen_once = fuzzy_matches.filter("n_toxic + n_clean = 1").withColumn(
        "number", F.explode("numbers")
    )
    totals = seen_once.groupBy("number").agg(
        F.sum("n_toxic").alias("near_toxic"), F.sum("n_clean").alias("near_clean")
    )
    totals = totals.toArrow()
    row_indices = pc.index_in(pa.array(range(len(terms)), pa.int32()), totals["number"])
    for name in ("near_toxic", "near_clean"):
        terms = terms.append_column(name, totals[name].take(row_indices).fill_null(0))
    return terms


def learn_lexicon(
    labelled: DataFrame, given_terms: Sequence[str], max_words: int, store: Store
) -> Lexicon:
    """Learn a lexicon from word counts over the ``text`` of rows labelled ``toxic`` 0 or 1.

    Keeps at most ``max_words`` learned terms and at most ``max_words`` benign words.
    """
    partial = labelled.mapInArrow(_count_words, _COUNT_SCHEMA)
    counts = store(
        partial.groupBy("word").agg(
            F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean")
        )
    )
    evidence = EvidenceWeights.from_counts(counts)

    learned_terms = _find_terms(labelled, counts, evidence, max_words)
    rows = [(term.lower(), 0, 0, 1.0, True) for term in given_terms]
    rows += [(*term.values(), False) for term in learned_terms.to_pylist()]
    terms = arrow_table(rows, f"{_COUNT_SCHEMA}, independence double, given boolean")

    fuzzy_matches = store(_find_fuzzy_matches(counts, terms["word"].to_pylist()))
    benign = (
        fuzzy_matches.filter("n_clean >= n_toxic")
        .select("word", "n_clean")
        .orderBy(F.desc("n_clean"), "word")
    )
    return Lexicon(
        _with_neighbourhoods(terms, fuzzy_matches),
        benign.limit(max_words).toArrow(),
        evidence,
    )
