"""Pack tokenized documents into training sequences with sum-of-squares bin packing.

A histogram counts the partially filled windows (bins) at each fill level. Each document is placed at the level
that minimizes the sum of squared counts, which keeps a window available for documents of every length (Csirik
et al., "On the sum-of-squares algorithm for bin packing", JACM 2006). Each partition is packed as a stream and
full windows are emitted immediately, so there is no shuffle and a task keeps only its open windows in memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fitloom.llm.corpus import select_texts
from fitloom.llm.encoding import ENCODING_BATCH_BYTES, broadcast_encoder
from fitloom.llm.words import split_batches

ID_TYPE = np.dtype("<u4")
MAX_OPEN_TOKENS = 2**24
TOKENS_PER_BATCH = 2**20

_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A contiguous slice of token ids, at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """Split into the first ``length`` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class OpenWindows:
    """Partially filled windows, indexed by fill level. Methods that place a piece yield any completed windows."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int32)
        self.by_level: dict[int, list[list[Piece]]] = defaultdict(list)
        self.n_open = 0

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding ``length`` tokens minimizes the sum of squares.

        Level 0 means a new window. Ties go to the highest level.
        """
        levels = np.flatnonzero(self.counts[: self.capacity - length + 1])[::-1]
        new_level_deltas = np.where(
            levels + length < self.capacity, 2 * self.counts[levels + length] + 1, 0
        )
        cost_deltas = new_level_deltas - (2 * self.counts[levels] - 1)
        if len(levels) and cost_deltas.min() <= 2 * self.counts[length] + 1:
            return int(levels[cost_deltas.argmin()])
        return 0

    def take(self, level: int) -> list[Piece]:
        """Remove and return a window at the given fill level, or return a new window for level 0."""
        if not level:
            return []
        self.counts[level] -= 1
        self.n_open -= 1
        return self.by_level[level].pop()

    def place(self, piece: Piece, level: int) -> Iterator[list[Piece]]:
        """Add a piece to a window at the given fill level."""
        window = self.take(level)
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self.counts[level] += 1
            self.n_open += 1
            self.by_level[level].append(window)

    def take_fullest(self) -> list[Piece]:
        """Remove and return the window that needs the least padding."""
        return self.take(int(np.flatnonzero(self.counts)[-1]))

    def dissolve_emptiest(self) -> Iterator[list[Piece]]:
        """Redistribute the emptiest window's tokens to the windows with the most free space, minimizing splits."""
        for piece in self.take(int(np.flatnonzero(self.counts)[0])):
            while len(piece.ids):
                level = int(np.flatnonzero(self.counts)[0]) if self.n_open else 0
                head, piece = piece.cut(self.capacity - level)
                yield from self.place(head, level)


def pack_pieces(
    documents: Iterable[Piece], capacity: int, fill_gaps: bool, max_open: int
) -> Iterator[list[Piece]]:
    """Pack a stream of documents into windows, keeping at most ``max_open`` windows open."""
    windows = OpenWindows(capacity)

    def flush_windows(max_remaining: int) -> Iterator[list[Piece]]:
        while windows.n_open > max_remaining:
            if fill_gaps and windows.n_open > 1:
                yield from windows.dissolve_emptiest()
            else:
                yield windows.take_fullest()

    for piece in documents:
        while len(piece.ids) > capacity:
            head, piece = piece.cut(capacity)
            yield [head]
        # Copy the slice so that a buffered piece does not keep its whole document in memory.
        yield from windows.place(
            piece._replace(ids=piece.ids.copy()), windows.best_level(len(piece.ids))
        )
        yield from flush_windows(max_open)
    yield from flush_windows(0)


def _piece_rows(sequence_id: int, window: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, doc_tokens, ids in window:
        yield doc_id, start, len(ids), doc_tokens, sequence_id, offset, ids.tobytes()
        offset += len(ids)


def pack_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    tokenizer_path: str | None = None,
    fill_gaps: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack the result into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian uint32 values. Each token is in exactly one piece.

    A long document is split into full sequences, and its remainder is packed like a short document. With
    ``fill_gaps``, windows still open at the end of a partition are filled by redistributing the emptiest ones, so
    at most one sequence per partition needs padding. Otherwise they stay partially filled, and documents that fit
    in a sequence are never split.

    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are packed normally.
    The layout depends on partitioning and row order, so materialize the result before shuffling it.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    end_token = np.array([end_id], ID_TYPE)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_batches(batches, max_bytes=ENCODING_BATCH_BYTES):
            encoded = encoder.get().encode(batch["text"])
            ids = encoded.values.to_numpy()
            bounds = pairwise(encoded.offsets.to_pylist())
            for doc_id, (start, stop) in zip(
                batch["doc_id"].to_pylist(), bounds, strict=True
            ):
                yield Piece(
                    doc_id,
                    0,
                    stop - start + 1,
                    np.concatenate([ids[start:stop], end_token], dtype=ID_TYPE),
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_pieces(
            encode_batches(batches),
            capacity,
            fill_gaps,
            max(MAX_OPEN_TOKENS // capacity, 1),
        )
        indexed_windows = enumerate(windows, TaskContext.get().partitionId() << 32)
        for window_batch in batched(
            indexed_windows, max(TOKENS_PER_BATCH // capacity, 1)
        ):
            rows = [
                row
                for sequence_id, window in window_batch
                for row in _piece_rows(sequence_id, window)
            ]
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_SCHEMA)

    return select_texts(docs).mapInArrow(
        pack_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Assemble materialized pieces into one row per sequence.

    Returns ``sequence_id``, ``ids`` padded to ``capacity``, ``n_tokens`` and the piece ``offsets``.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = F.call_function("rpad", ids, F.lit(capacity * ID_TYPE.itemsize), padding)
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )
