"""Approximate nearest neighbour search by inner product, using hash-prefix forests.

Rows are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. Queries are
replicated to every shard in blocks. Each task indexes its whole shard, scores each query's candidates exactly and
returns the best; a partial top-k merges the shards. The search effort (how far up the trees to search) is
calibrated against a brute-force search beforehand.

Inputs have columns ``vec_id`` and ``embedding``. A row is skipped if its id is null, or its vector is null, zero
or contains a null or non-finite component. Only vectors of the same dimension are compared. Rows with the same
id are treated as one item, using their highest score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fitloom.functions.arrays import to_matrix
from fitloom.functions.hashing import DEFAULT_SEED, random_below, random_bits
from fitloom.llm.hash_forest import MAX_TREES, HashForest
from fitloom.operators.keyed import latest_per_key
from fitloom.workspace import materialize, shuffle_width

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4096
N_TREES = 128
SAMPLE_QUERIES = 200

_NEIGHBOUR_TYPE = pa.struct(
    [("vec_id", pa.int64()), ("score", pa.float64()), ("effort", pa.float64())]
)
_TILE_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("found", pa.list_(_NEIGHBOUR_TYPE))]
)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return (
        vectors.where(is_valid)
        .select(F.col("vec_id").cast("bigint"), "embedding")
        .distinct()
    )


def _ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    matrix = to_matrix(rows["embedding"].combine_chunks(), rows["width"][0].as_py())
    return rows["vec_id"].to_numpy(), matrix.astype(np.float64)


def _top_k_indices(
    ids: np.ndarray, scores: np.ndarray, k: int, n_duplicates: int
) -> np.ndarray:
    """Return the indices of the top ``k`` distinct ids by score, breaking ties by the smaller id.

    ``n_duplicates`` is an upper bound on the number of duplicates in ``ids``.
    """
    n_top = min(k + n_duplicates, len(scores))
    indices = (
        np.flatnonzero(scores >= np.partition(scores, -n_top)[-n_top])
        if n_top
        else np.arange(0)
    )
    indices = indices[np.lexsort((ids[indices], -scores[indices]))]
    return indices[np.sort(np.unique(ids[indices], return_index=True)[1])[:k]]


@dataclass(frozen=True)
class _TileSearch:
    """Top-k search over a tile: one shard paired with one block of queries."""

    k: int
    n_trees: int
    seed: int
    effort: float | None

    def _candidates(
        self, forest: HashForest, queries: np.ndarray, n_duplicates: int
    ) -> Iterator[np.ndarray]:
        if self.effort is None:
            return (np.arange(forest.n_rows) for _ in queries)
        return forest.candidates(
            queries, self.effort, at_least=self.k + 1 + n_duplicates
        )

    def search(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        """Return each query's top-k neighbours in the shard.

        If ``effort`` is None, search by brute force and report the effort needed to reach each neighbour.
        """
        if not (shard.num_rows and block.num_rows):
            return _TILE_SCHEMA.empty_table()
        (ids, vectors), (query_ids, queries) = _ids_and_matrix(shard), _ids_and_matrix(
            block
        )
        forest = HashForest(vectors, self.n_trees, self.seed)
        n_duplicates = np.count_nonzero(np.diff(ids) == 0)
        neighbours = []
        for query_id, query, candidates in zip(
            query_ids, queries, self._candidates(forest, queries, n_duplicates)
        ):
            candidates = candidates[ids[candidates] != query_id]
            # Unlike a matrix product, einsum gives identical vectors identical scores regardless of row position.
            scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
            scores[np.isnan(scores)] = -np.inf
            top_k = _top_k_indices(ids[candidates], scores, self.k, n_duplicates)
            efforts = (
                forest.effort_to_reach(query, candidates[top_k])
                if self.effort is None
                else np.zeros(len(top_k))
            )
            neighbours.append((ids[candidates[top_k]], scores[top_k], efforts))
        offsets = np.cumsum(
            [0, *(len(scores) for _, scores, _ in neighbours)], dtype=np.int32
        )
        structs = pa.StructArray.from_arrays(
            list(map(np.concatenate, zip(*neighbours))), fields=list(_NEIGHBOUR_TYPE)
        )
        return pa.table(
            [query_ids, pa.ListArray.from_arrays(offsets, structs)], schema=_TILE_SCHEMA
        )


@dataclass(frozen=True)
class ForestIndex:
    """A table's valid vectors, materialized, with the parameters for building each shard's forest."""

    rows: DataFrame
    n_shards: int
    n_trees: int
    seed: int

    @classmethod
    def over(
        cls,
        vectors: DataFrame,
        n_trees: int = N_TREES,
        shard_rows: int = SHARD_ROWS,
        seed: int = DEFAULT_SEED,
    ) -> ForestIndex:
        """Create an index over all valid rows. Tasks rebuild the forests deterministically from the rows and seed."""
        if not 0 < n_trees <= MAX_TREES:
            raise ValueError(f"a forest has 1 to {MAX_TREES} trees")
        rows = materialize(_filter_valid_vectors(vectors), "vectors")
        return cls(rows, max(math.ceil(rows.count() / shard_rows), 1), n_trees, seed)

    def _nearest(self, queries: DataFrame, k: int, effort: float | None) -> DataFrame:
        """Return each query's top ``k`` neighbours across all shards. Queries must be valid and materialized."""
        n_queries, n_ids = queries.agg(F.count("*"), F.count_distinct("vec_id")).first()
        counts = {
            "shard": self.n_shards,
            "block": max(math.ceil(n_queries / BLOCK_QUERIES), 1),
        }
        n_tasks = min(math.prod(counts.values()), shuffle_width(queries.sparkSession))

        def group_by_tile(
            rows: DataFrame, hash_col: str, replica_col: str
        ) -> GroupedData:
            bucketed = rows.withColumn(
                hash_col,
                random_below(counts[hash_col], self.seed, hash_col, "vec_id").cast(
                    "int"
                ),
            )
            replicated = bucketed.withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.lit(counts[replica_col] - 1))),
            )
            # Tiles are small but compute-heavy, so assign them to tasks round-robin rather than by data size.
            task = F.expr(f"int((shard * {counts['block']}L + block) % {n_tasks})")
            tiles = replicated.withColumns({"task": task, "width": F.size("embedding")})
            return tiles.repartitionById(n_tasks, "task").groupBy(
                "task", *counts, "width"
            )

        tiles = group_by_tile(self.rows, "shard", "block").cogroup(
            group_by_tile(queries, "block", "shard")
        )
        search = _TileSearch(k, self.n_trees, self.seed, effort).search
        neighbours = tiles.applyInArrow(
            lambda shard, block: search(shard, block), from_arrow_schema(_TILE_SCHEMA)
        )
        neighbours = neighbours.select("query_id", F.inline("found"))
        if n_ids < n_queries:
            neighbours = latest_per_key(neighbours, ["query_id", "vec_id"], ["score"])
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return neighbours.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "effort"
        ).where(F.col("rank") <= k)

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force search, equivalent to ``search`` with every row as a candidate."""
        return self._nearest(
            materialize(_filter_valid_vectors(queries), "queries"), k, effort=None
        ).drop("effort")

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.96,
        sample_queries: int = SAMPLE_QUERIES,
    ) -> DataFrame:
        """Find each query's approximate ``k`` nearest neighbours.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Rows with the query's own id
        are excluded. Ties go to the smaller id, and if there are fewer than ``k`` candidates, all are returned.
        Up to ``sample_queries`` queries are first searched by brute force to find the minimum effort that
        achieves the target ``recall`` on that sample.
        """
        queries = materialize(_filter_valid_vectors(queries), "queries")
        sample = queries.orderBy(
            random_bits(self.seed, "sample", "vec_id", "embedding")
        ).limit(sample_queries)
        efforts = (
            self._nearest(sample, k, effort=None)
            .select("effort")
            .toArrow()[0]
            .to_numpy()
        )
        effort = np.quantile(efforts, recall, method="higher") if len(efforts) else 0
        return self._nearest(queries, k, float(effort)).drop("effort")
