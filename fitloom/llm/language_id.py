"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword, and each bit of the code has a binary logistic classifier over hashed byte
n-grams. Prediction uses loss-weighted decoding: it picks the codeword with the lowest loss, weighting each bit by
its classifier's accuracy on that language (Escalera et al., "On the decoding process in ternary error-correcting
output codes", TPAMI 2010). This corrects a few misclassified bits. A text that is about equally close to two
codewords is flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.hashing import DEFAULT_SEED, random_fraction
from fitloom.llm.corpus import sanitize_text, select_texts
from fitloom.llm.words import get_bytes_and_offsets, split_batches, split_words
from fitloom.sources.tables import create_dataframe
from fitloom.workspace import broadcast_arrays, spread

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
PASSAGE_CHARS = 120
HASH_BITS = 17
# For n-grams of 1 to 4 bytes: the mask that extracts them from a 4-byte window, and an odd hash multiplier.
NGRAM_HASHES = (
    (0xFF, 0x9E3779B1),
    (0xFFFF, 0x85EBCA77),
    (0xFFFFFF, 0xC2B2AE3D),
    (0xFFFFFFFF, 0x27D4EB2F),
)

BATCH_PASSAGES = 256
MIN_STEPS = 60
EPOCHS = 2
LEARNING_RATE = 0.3
# A text is ambiguous if its top two language scores differ by less than this.
AMBIGUITY_MARGIN = 0.5


def _min_hamming_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) / 2
    return int(
        distances[np.triu_indices(len(code), 1)].min(initial=max(code.shape[1], 1))
    )


def build_code_matrix(n_languages: int, seed: int = DEFAULT_SEED) -> np.ndarray:
    """Build one +1/-1 codeword per language: an exhaustive code for few languages, else the best random code."""
    n_bits = math.ceil(10 * math.log2(max(n_languages, 1)))
    if n_languages < 2 or 2 ** (n_languages - 1) - 1 <= n_bits:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return 2.0 * ((splits >> np.arange(n_languages)[:, None]) & 1) - 1
    rng = np.random.default_rng(seed)
    balanced_code = np.tile(2.0 * (np.arange(n_languages)[:, None] % 2) - 1, n_bits)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(100)),
        key=_min_hamming_distance,
    )


class _Ngrams:
    """Hashed n-gram counts for a batch of texts, normalized by the square root of each text's length.

    N-grams are extracted once per distinct word, from lowercased runs of letters padded with a space at each end.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_words(pc.utf8_lower(texts))
        letters = pc.utf8_trim(
            pc.replace_substring_regex(self.words.vocabulary, r"[^\pL\pM]+", " "), " "
        )
        content, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(" ", letters.cast(pa.string()), " \0\0", "")
        )
        lengths = np.diff(offsets)
        n_windows = np.where(lengths > 4, lengths - 3, 0)
        self.owners = np.repeat(np.arange(len(n_windows)), n_windows)
        starts = (
            np.arange(len(self.owners))
            + (offsets[:-1] - np.cumsum(n_windows) + n_windows)[self.owners]
        )
        windows = sum(
            content[starts + shift].astype(np.uint32) << 8 * shift for shift in range(4)
        )
        self.buckets = [
            ((windows & mask) * factor >> 32 - HASH_BITS).astype(np.intp)
            for mask, factor in NGRAM_HASHES
        ]
        self.scales = 1 / np.sqrt(np.maximum(self.words.sum_per_text(n_windows), 1))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute the margins, with one row per text and one column per classifier."""
        margins = np.zeros((len(self.scales), len(weights)))
        for bit, row in enumerate(weights):
            word_margins = np.bincount(
                self.owners,
                sum(map(row.take, self.buckets)),
                len(self.words.vocabulary),
            )
            margins[:, bit] = self.words.sum_per_text(word_margins) * self.scales
        return margins

    def gradient(self, margin_grads: np.ndarray) -> np.ndarray:
        """Compute one classifier's weight gradient from the loss gradient with respect to each text's margin."""
        token_grads = np.repeat(margin_grads * self.scales, np.diff(self.words.offsets))
        ngram_grads = np.bincount(
            self.words.codes, token_grads, len(self.words.vocabulary)
        )[self.owners]
        return sum(
            np.bincount(buckets, ngram_grads, 2**HASH_BITS) for buckets in self.buckets
        )


def _sample_passages(docs: DataFrame, max_passages: int, seed: int) -> pa.Table:
    """Sample up to ``max_passages`` distinct labelled passages from anywhere in the texts, balanced by language."""
    labelled = spread(
        docs.filter(F.col("lang").isNotNull()).select(
            sanitize_text("lang"), sanitize_text("text")
        )
    )
    lang_counts = labelled.groupBy("lang").agg(
        F.sum(F.ceil(F.length("text") / PASSAGE_CHARS))
    )
    lang_counts = lang_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    fractions = [
        (lang, max_passages / len(lang_counts) / max(n_passages, 1))
        for lang, n_passages in lang_counts
    ]
    fractions = F.broadcast(
        create_dataframe(docs.sparkSession, fractions, "lang string, share double")
    )

    passage = F.explode(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    ).alias("text")
    passages = labelled.join(fractions, "lang").select("lang", "share", passage)
    candidates = passages.select(
        "lang",
        "text",
        (random_fraction(seed, "passage", "text") / F.col("share")).alias("draw"),
    )
    sample = candidates.filter(
        (F.col("draw") < 1) & F.col("text").rlike(r"\p{L}")
    ).distinct()
    return sample.orderBy("draw", "lang", "text").limit(max_passages).toArrow()


def _train(
    texts: pa.Array, labels: np.ndarray, code: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each bit's classifier with AdaGrad on mini-batches that sample all languages with equal probability.

    Returns the weights and each classifier's accuracy per language. Accuracy is measured over the second half
    of training, on each batch before it is used to update the weights.
    """
    rng = np.random.default_rng(seed)
    inverse_freq = 1 / np.bincount(labels)[labels]
    n_steps = max(MIN_STEPS, EPOCHS * len(labels) // BATCH_PASSAGES)
    weights = np.zeros((code.shape[1], 2**HASH_BITS), np.float32)
    squared_grad_sums = np.full_like(weights, 0.1)
    n_correct = np.ones(code.shape)
    n_seen = np.full((len(code), 1), 2.0)
    for step, indices in enumerate(
        rng.choice(
            len(labels), (n_steps, BATCH_PASSAGES), p=inverse_freq / inverse_freq.sum()
        )
    ):
        ngrams = _Ngrams(texts.take(indices))
        target_bits = code[labels[indices]]
        signed_margins = target_bits * ngrams.margins(weights)
        if 2 * step >= n_steps:
            np.add.at(n_correct, labels[indices], signed_margins > 0)
            np.add.at(n_seen, labels[indices], 1)
        for bit, margin_grads in enumerate(
            (-target_bits * np.exp(-np.logaddexp(0, signed_margins))).T
        ):
            gradient = ngrams.gradient(margin_grads).astype(np.float32)
            squared_grad_sums[bit] += gradient**2
            weights[bit] -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[bit])
    return weights, n_correct / n_seen


def decode(
    margins: np.ndarray, code: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Convert margins to language scores that sum to 1 per text; the lowest weighted loss scores highest."""
    bit_weights = reliability / reliability.sum(axis=1, keepdims=True)
    losses = sum(
        np.logaddexp(0, -sign * margins) @ (bit_weights * (code == sign)).T
        for sign in (1, -1)
    )
    # Scale so that the logit gap between the two closest codewords is the mean margin of their differing bits.
    logits = -losses * code.shape[1] / max(_min_hamming_distance(code), 1)
    scores = np.exp(logits - logits.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted ECOC model: languages, codewords, per-bit classifiers and their per-language accuracy."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, max_passages: int = 30_000, seed: int = DEFAULT_SEED
    ) -> LanguageIdentifier:
        """Train on ``text`` and ``lang``, using at most ``max_passages`` passages of ``PASSAGE_CHARS`` characters.

        Rows with a null language or no letters are ignored, and passages are deduplicated. Allow a few
        thousand passages per language.
        """
        sample = _sample_passages(docs, max_passages, seed)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        code = build_code_matrix(len(languages), seed)
        if len(languages) < 2:
            return cls(
                languages.tolist(),
                code,
                np.zeros((0, 2**HASH_BITS), np.float32),
                np.ones(code.shape),
            )
        return cls(
            languages.tolist(),
            code,
            *_train(sample["text"].combine_chunks(), labels, code, seed),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, a ``score`` from 0 to 1 and an ``ambiguous`` flag for each row.

        If a text has no letters or the model has no languages, the result is ``und`` with score 0, flagged ambiguous.
        Ties go to the language that sorts first. Ids are preserved, including nulls and duplicates.
        """
        broadcast_weights = broadcast_arrays(
            docs.sparkSession, {"weights": self.weights}
        )
        names = np.array([*self.languages, UNDETERMINED], object)
        code = self.code
        reliability = self.reliability

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                scores = np.zeros((batch.num_rows, len(names) + 1))
                if len(code):
                    margins = _Ngrams(batch["text"]).margins(
                        broadcast_weights.value["weights"]
                    )
                    has_letter = pc.match_substring_regex(
                        batch["text"], r"\pL"
                    ).to_numpy(zero_copy_only=False)
                    scores[:, : len(code)] = (
                        decode(margins, code, reliability) * has_letter[:, None]
                    )
                second_score, best_score = np.sort(scores)[:, -2:].T
                language = pa.array(
                    names[np.where(best_score > 0, scores.argmax(axis=1), -1)],
                    pa.string(),
                )
                ambiguous = best_score - second_score < AMBIGUITY_MARGIN
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": language,
                        "score": best_score,
                        "ambiguous": ambiguous,
                    }
                )

        schema = "doc_id bigint, lang_pred string, score double, ambiguous boolean"
        return spread(select_texts(docs)).mapInArrow(predict_batches, schema)
