"""Context-window features that detect whether a word is quoted, reported or directed at the reader."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.words import split_words

QUOTATION_MARKS = tuple('"“”„«»「」')
# Words that introduce reported speech or talk about a word, in English, German, French and Spanish.
REPORTING_WORDS = (
    "called calls insult phrase quote quoted said says slur term word wrote "
    "beleidigung nannte sagte schrieb wort zitat "
    "citation dit écrit insulte mot traité "
    "cita dijo escribió insulto llamó palabra"
).split()
# Words that address the reader, in the same languages.
SECOND_PERSON_WORDS = (
    "you your yours yourself dich dir dein deine toi vous eres usted ustedes".split()
)

# Window sizes in tokens (words and punctuation marks).
QUOTATION_WINDOW = 30
CUE_WINDOW = 4
REPORTED_SCORE = 0.6


class WordContext:
    """A batch of texts tokenized into lowercase words and punctuation. Windows never cross text boundaries."""

    def __init__(self, texts: pa.Array) -> None:
        # Symbols that substitute for letters (@, $, *) stay in their word, except in runs of three or more.
        spaced = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\pL\pM\pN\s@$*]|[@$*]{3,}", r" \0 "
        )
        words = split_words(spaced.cast(pa.string()))
        trimmed = pc.utf8_trim(words.vocabulary, "*").dictionary_encode()
        self.words = words._replace(
            vocabulary=trimmed.dictionary, codes=trimmed.indices.to_numpy()[words.codes]
        )

    def positions(self, vocabulary_mask: np.ndarray) -> np.ndarray:
        """Return the token positions of the words selected by a boolean mask over the vocabulary."""
        return np.flatnonzero(vocabulary_mask[self.words.codes])

    def _count_around(
        self, positions: np.ndarray, cues: Sequence[str], window: int
    ) -> tuple[np.ndarray, ...]:
        """Count cues for each position: since the start of its text, in the left window and in the right window."""
        is_cue = pc.is_in(self.words.vocabulary, pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        count_up_to = self.positions(is_cue).searchsorted
        text_indices = self.words.text_of(positions)
        starts = self.words.offsets[text_indices]
        stops = self.words.offsets[text_indices + 1]
        prefix_counts = count_up_to(positions)
        return (
            prefix_counts - count_up_to(starts),
            prefix_counts - count_up_to(np.maximum(positions - window, starts)),
            count_up_to(np.minimum(positions + window + 1, stops))
            - count_up_to(positions + 1),
        )

    def in_quotes(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each position is inside a quotation that opens and closes within its window."""
        n_since_start, n_before, n_after = self._count_around(
            positions, QUOTATION_MARKS, QUOTATION_WINDOW
        )
        return (n_since_start % 2 == 1) & (n_before > 0) & (n_after > 0)

    def mention_scores(self, positions: np.ndarray) -> np.ndarray:
        """Score each position: 1 if quoted, ``REPORTED_SCORE`` if reported, and 0 if used directly."""
        _, n_reporting_cues, _ = self._count_around(
            positions, REPORTING_WORDS, CUE_WINDOW
        )
        return np.maximum(
            self.in_quotes(positions), REPORTED_SCORE * (n_reporting_cues > 0)
        )

    def addresses_reader(self, positions: np.ndarray) -> np.ndarray:
        """Return whether a second-person pronoun occurs within ``CUE_WINDOW`` tokens of each position."""
        _, n_before, n_after = self._count_around(
            positions, SECOND_PERSON_WORDS, CUE_WINDOW
        )
        return n_before + n_after > 0
