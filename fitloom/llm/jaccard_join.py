"""Exact self-join of documents on the Jaccard similarity of their word n-grams, using prefix trees.

Documents with identical sets are deduplicated to the minimum id. Only the remaining documents' prefixes are shuffled,
to find the few candidates (``jaccard_cells``). Candidate texts are partitioned into tiles of bounded size, and each
tile is joined with a trie (``prefix_tree``). Nothing is sampled or capped; shingles are compared by 58-bit hashes.

Texts without words (empty sets) and rows with a null id never match. Rows that share an id are treated as one
document, which can match through any of its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm import jaccard_cells as cells
from fitloom.llm.components import find_connected_components
from fitloom.llm.corpus import (
    Store,
    broadcast_if_small,
    filter_by_keep_flags,
    scratch_tables,
    select_texts,
    with_group_aggregates,
)
from fitloom.llm.prefix_tree import Matches, PrefixTree
from fitloom.llm.shingles import (
    compute_frequency_ranks,
    to_ordered_tokens,
    shingle_sets,
)
from fitloom.llm.words import split_batches
from fitloom.operators.keyed import latest_per_key
from fitloom.workspace import broadcast_arrays, materialize, spread

DEFAULT_WIDTH = 5
DEFAULT_THRESHOLD = 0.8
ROWS_PER_BATCH = 10_000

_TILE_KEYS = ("cell", "stored_block", "probing_block")
# Converts a tile's document ids, set sizes and matches into rows of integers.
_LinkEmitter = Callable[[np.ndarray, np.ndarray, Iterable[Matches]], Iterable[tuple]]


def _spanning_links(
    ids: np.ndarray, sizes: np.ndarray, found: Iterable[Matches]
) -> Iterable[tuple]:
    """Return at most one edge per document, to the minimum id in its connected component within the tile."""
    labels = ids.copy()
    for stored_index, probe_indices, _ in found:
        if (labels[probe_indices] != labels[stored_index]).any():
            labels_to_merge = np.append(labels[probe_indices], labels[stored_index])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return zip(ids[ids > labels], labels[ids > labels])


def _all_links(
    ids: np.ndarray, sizes: np.ndarray, found: Iterable[Matches]
) -> Iterable[tuple]:
    """Yield every similar pair in the tile, with its intersection and union sizes."""
    for stored_index, probe_indices, overlaps in found:
        low_ids = np.minimum(ids[stored_index], ids[probe_indices])
        high_ids = np.maximum(ids[stored_index], ids[probe_indices])
        yield from zip(
            low_ids,
            high_ids,
            overlaps,
            sizes[stored_index] + sizes[probe_indices] - overlaps,
        )


@dataclass(frozen=True)
class _PartitionTasks:
    """The per-partition steps of one join."""

    width: int
    threshold: Fraction
    order: Broadcast

    def ordered_sets(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            to_ordered_tokens(shingles, self.order.value["ranks"])
            for shingles in shingle_sets(texts, self.width)
        ]

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each row's signature: its set size, set digest and prefix."""
        for batch in split_batches(batches):
            token_sets = self.ordered_sets(batch["text"])
            prefixes = [
                tokens[: cells.prefix_length(len(tokens), self.threshold)].view(
                    np.int64
                )
                for tokens in token_sets
            ]
            columns = [
                batch["doc_id"],
                list(map(len, token_sets)),
                list(map(xxhash.xxh3_128_digest, token_sets)),
                prefixes,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "n_shingles", "digest", "prefix"]
            )

    def _seats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches):
            *tile_keys, block_ids, ids = (
                batch[name].to_pylist() for name in (*_TILE_KEYS, "block", "doc_id")
            )
            yield from zip(
                zip(*tile_keys), block_ids, ids, self.ordered_sets(batch["text"])
            )

    def compare(
        self, batches: Iterator[pa.RecordBatch], emit_links: _LinkEmitter
    ) -> Iterator[tuple]:
        """Run the similarity join on each tile in a partition. The input must be sorted by tile and block."""
        non_empty_rows = (row for row in self._seats(batches) if len(row[-1]))
        for (_, stored_block, probing_block), tile_rows in groupby(
            non_empty_rows, itemgetter(0)
        ):
            _, block_ids, ids, token_sets = zip(*tile_rows)
            tree = PrefixTree(token_sets, n_stored=block_ids.count(stored_block))
            matches = tree.matches(
                len(block_ids) - block_ids.count(probing_block), self.threshold
            )
            yield from emit_links(np.array(ids), tree.sizes, matches)


class _SimilarityJoin:
    """Intermediate tables for one join: signatures, exact duplicates, cell members and their texts."""

    def __init__(
        self,
        docs_df: DataFrame,
        width: int,
        threshold: float,
        block_weight: int,
        store: Store,
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        texts_df = spread(select_texts(docs_df))
        ranks_broadcast = broadcast_arrays(
            docs_df.sparkSession, {"ranks": compute_frequency_ranks(texts_df, width)}
        )
        self.tasks = _PartitionTasks(width, self.threshold, ranks_broadcast)

        schema = "doc_id bigint, n_shingles bigint, digest binary, prefix array<bigint>"
        self.signed = store(texts_df.mapInArrow(self.tasks.sign, schema))
        valid_df = self.signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        digests_df = valid_df.select("doc_id", "digest").distinct()
        duplicate_groups_df = with_group_aggregates(
            digests_df,
            "digest",
            "doc_id",
            "size > 1",
            class_id=F.min("doc_id"),
            size=F.count("*"),
        )
        self.copies = store(
            duplicate_groups_df.filter("class_id < doc_id").select(
                "doc_id", "digest", "class_id"
            )
        )

        duplicates_df = broadcast_if_small(self.copies.drop("class_id"), row_bytes=64)
        members_df = store(
            cells.assign_cells(
                valid_df.join(duplicates_df, duplicates_df.columns, "left_anti"),
                self.threshold,
            )
        )
        self.members = store(
            cells.with_cell_sizes(members_df, self.threshold, block_weight)
        )
        candidates_df = texts_df.join(
            broadcast_if_small(self.members.select("doc_id"), row_bytes=32),
            "doc_id",
            "left_semi",
        )
        versions_df = candidates_df.withColumn("version", F.xxhash64("text"))
        self.texts = store(
            latest_per_key(versions_df, ["doc_id", "version"], ["text"]).drop("version")
        )

    def compare(
        self, assignments_df: DataFrame, emit_links: _LinkEmitter, columns: list[str]
    ) -> DataFrame:
        """Shuffle the texts to their tiles, join each tile, and convert the matches to rows with ``emit_links``."""
        block_cols = ("block", "other_block")
        tiles_df = assignments_df.withColumns(
            {
                "stored_block": F.least(*block_cols),
                "probing_block": F.greatest(*block_cols),
            }
        )
        tile_texts_df = tiles_df.drop("other_block").join(self.texts, "doc_id")
        tasks = self.tasks

        def compare_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batched(tasks.compare(batches, emit_links), ROWS_PER_BATCH):
                yield pa.record_batch(list(np.array(rows, np.int64).T), names=columns)

        sorted_df = tile_texts_df.repartition(*_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, "block", "doc_id"
        )
        return sorted_df.mapInArrow(
            compare_partition, ", ".join(f"{name} bigint" for name in columns)
        )


def _with_components(
    df: DataFrame, components_df: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    labels_df = components_df.select(F.col("high").alias(node_col), "low")
    return (
        df.join(labels_df, node_col, "left")
        .withColumn(output_col, F.coalesce("low", node_col))
        .drop("low")
    )


def find_similarity_components(
    docs_df: DataFrame,
    width: int = DEFAULT_WIDTH,
    threshold: float = DEFAULT_THRESHOLD,
    block_weight: int = cells.BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Each block is self-joined first. Pairs of blocks in a cell are then compared only for documents not yet connected
    to the cell's hub, so the cost of a large group of near-duplicates is linear in its size.
    """
    with scratch_tables(docs_df.sparkSession, "jaccard") as store:
        join = _SimilarityJoin(docs_df, width, threshold, block_weight, store)
        edges_df = join.compare(
            cells.seats_within_blocks(join.members), _spanning_links, ["high", "low"]
        )
        components_df = find_connected_components(
            edges_df.union(join.copies.select("doc_id", "class_id")), store
        )

        multi_block_df = join.members.filter("n_blocks > 1")
        if multi_block_df.count():
            labeled_df = _with_components(
                _with_components(multi_block_df, components_df, "doc_id", "own"),
                components_df,
                "hub",
                "of_hub",
            )
            is_disconnected = F.col("own") != F.col("of_hub")
            assignments_df = cells.seats_across_blocks(
                store(labeled_df), is_disconnected, join.threshold, block_weight
            )
            components_df = find_connected_components(
                components_df.union(
                    join.compare(assignments_df, _spanning_links, ["high", "low"])
                ),
                store,
            )

        doc_sizes_df = join.signed.select("doc_id", "n_shingles")
        return materialize(
            _with_components(doc_sizes_df, components_df, "doc_id", "component_id"),
            "components",
        )


def find_similar_pairs(
    docs_df: DataFrame,
    width: int = DEFAULT_WIDTH,
    threshold: float = DEFAULT_THRESHOLD,
    block_weight: int = cells.BLOCK_WEIGHT,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and a mapping of exact duplicates to their representatives.

    Pairs are ``(doc_a, doc_b, n_common, n_union)`` with ``doc_a < doc_b``. Duplicates are ``(doc_id, class_id)``, where
    ``class_id`` is the minimum document id with the same set. Large groups of near-duplicates produce very many pairs,
    so prefer ``find_similarity_components`` unless you need the pairs themselves.
    """
    with scratch_tables(docs_df.sparkSession, "jaccard") as store:
        join = _SimilarityJoin(docs_df, width, threshold, block_weight, store)
        assignments_df = cells.seats_across_blocks(
            join.members, F.lit(True), join.threshold, block_weight
        )
        pairs_df = join.compare(
            assignments_df, _all_links, ["doc_a", "doc_b", "n_common", "n_union"]
        ).filter("doc_a < doc_b")
        return materialize(pairs_df.distinct(), "links"), materialize(
            join.copies.drop("digest").distinct(), "classes"
        )


def drop_near_duplicates(
    docs_df: DataFrame, width: int = DEFAULT_WIDTH, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep one row per connected component, the one with the minimum id, preserving all columns of ``docs_df``."""
    components_df = find_similarity_components(docs_df, width, threshold)
    keep_flags_df = components_df.select(
        F.col("doc_id").alias("key"), F.expr("doc_id <=> component_id").alias("kept")
    )
    return filter_by_keep_flags(docs_df, F.col("doc_id"), keep_flags_df, key_bytes=32)
