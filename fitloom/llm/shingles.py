"""Hashed word n-gram (shingle) sets and a global frequency ordering that puts rare shingles first."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.words import split_batches, split_words
from fitloom.models.summation import CHUNK_SCHEMA, sum_chunks, to_chunks

COUNTER_BITS = 20
RANK_BITS = 6
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text shorter than ``width`` words produces a single shingle of all its words. A text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    # Zero-pad each text so that a short text's shingle is full width without crossing into the next text.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], width - 1), 0
    )
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
        hashes ^= hashes >> 32

    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + np.arange(len(lengths)) * (width - 1)
    stops = starts + np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    return [
        _deduplicate_sorted(np.sort(hashes[start:stop]))
        for start, stop in zip(starts, stops)
    ]


def _deduplicate_sorted(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 64 - COUNTER_BITS).astype(np.intp)


def compute_frequency_ranks(texts: DataFrame, width: int) -> np.ndarray:
    """Count the corpus's shingles in a fixed number of hash buckets and return each bucket's frequency rank.

    Rank 0 covers counts within the collision noise of rare shingles. Each higher rank roughly doubles the excess
    over the median count.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**COUNTER_BITS, np.float32)
        for batch in split_batches(batches):
            buckets = _counter_index(np.concatenate(shingle_sets(batch["text"], width)))
            counts += np.bincount(buckets, minlength=len(counts))
        if counts.any():
            yield from to_chunks({"counts": counts}, TaskContext.get().partitionId())

    chunks = texts.select("text").mapInArrow(count_shingles, CHUNK_SCHEMA)
    table_bytes = 4 * 2**COUNTER_BITS
    totals = sum_chunks(
        chunks, chunks.rdd.getNumPartitions(), table_bytes, fetch_bytes=table_bytes
    )
    counts = totals.get("counts", np.zeros(2**COUNTER_BITS))
    median_count = np.median(counts)
    return np.log2(
        1 + np.maximum(counts - median_count, 0) / (3 * np.sqrt(median_count + 1))
    ).astype(np.uint8)


def to_ordered_tokens(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Encode shingles as sorted *tokens*, with the frequency rank in the high bits and the hash in the rest."""
    rank_prefixes = ranks[_counter_index(shingles)].astype(np.uint64) << 64 - RANK_BITS
    return np.sort(rank_prefixes | shingles >> RANK_BITS)


def is_rare(token: Column) -> Column:
    """Return whether a token has rank 0, which bounds its document frequency."""
    return F.shiftrightunsigned(token, 64 - RANK_BITS) == 0
