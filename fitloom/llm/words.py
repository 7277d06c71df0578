"""Tokenize Arrow text batches into dictionary-encoded words, so per-word work runs once per distinct word."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 2 * 2**20


class TokenizedTexts(NamedTuple):
    """Texts encoded as vocabulary indices: text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position in ``codes``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per vocabulary word, over the words of each text."""
        is_nonempty = np.diff(self.offsets) > 0
        sums = np.zeros(len(is_nonempty), values.dtype)
        sums[is_nonempty] = np.add.reduceat(
            values[self.codes], self.offsets[:-1][is_nonempty]
        )
        return sums


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds less than ``max_bytes`` of text, not counting its first row."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1
        for start, stop in pairwise([0, *split_points, batch.num_rows]):
            if stop > start:
                yield batch.slice(start, stop - start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts on ASCII whitespace: space and the characters from tab to carriage return."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    blanks = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, blanks),
        offsets - np.searchsorted(blanks, offsets),
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets that delimit each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
