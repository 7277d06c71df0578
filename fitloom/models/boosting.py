"""Second-order gradient boosting with exact splits (Chen and Guestrin 2016), using DataFrame aggregations.

Trees are grown level-wise. One pass sums the gradients ``g`` and Hessians ``h`` by node, feature and
non-zero value. Cumulative sums over this histogram give the gain of every candidate split, and only
each node's top candidates are collected. Zeros are skipped: positive and negative values are accumulated
separately towards zero, and the other side of a split is derived by subtracting from the node totals.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fitloom.functions.numeric import sigmoid
from fitloom.functions.sql_text import number
from fitloom.models.trees import (
    Node,
    Tree,
    margin_sql,
    tree_traversal_sql,
    value_column,
    with_margin,
    with_split_values,
)
from fitloom.operators.columns import layout_columns
from fitloom.operators.ordering import (
    running_totals,
    sample_fraction,
    estimate_bucket_bounds,
    with_range_buckets,
)
from fitloom.sources.tables import write_table
from fitloom.workspace import cached, temporary_dir

OBJECTIVES = ("logistic", "squared")
# Relative tolerance for treating gains as equal. Ties are broken by lowest feature index, then lowest threshold.
TIE_TOLERANCE = 1e-9
# Number of top candidates collected per node for tie-breaking.
SHORTLIST_SIZE = 16
MAX_DEPTH = 12
# Up to this many training rows, one task can compute a feature's cumulative sums without range bucketing.
MAX_UNSLICED_ROWS = 200_000
TREES_PER_STORED_MARGIN = 8


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for training ``rounds`` trees of at most ``depth`` levels.

    Each leaf adds ``-rate * G / (H + l2)`` to the margin. A split requires a gain above ``min_gain``
    and a Hessian sum of at least ``min_child_weight`` in each child.
    """

    rounds: int = 2
    depth: int = 2
    rate: float = 1.0
    objective: str = "logistic"
    l2: float = 1.0
    min_child_weight: float = 1.0
    min_gain: float = 1e-6

    def __post_init__(self):
        if self.objective not in OBJECTIVES:
            raise ValueError(f"objective must be one of {', '.join(OBJECTIVES)}")
        if (
            self.rounds < 1
            or not 0 <= self.depth <= MAX_DEPTH
            or self.min_child_weight <= 0
        ):
            raise ValueError(
                f"rounds and min_child_weight must be positive, and depth at most {MAX_DEPTH}"
            )


class _GradientStats(NamedTuple):
    g: float
    h: float


class _Split(NamedTuple):
    node: Node
    left: _GradientStats
    right: _GradientStats


def fit_trees(
    examples: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> list[Tree]:
    """Train boosted trees on dense or sparse rows with finite feature values and a ``label`` column.

    The base margin is 0 for the logistic objective. For regression it is the mean label, which is
    included in the leaf values of the first tree.
    """
    with temporary_dir(examples.sparkSession, "examples") as tmp_dir:
        # Assembled rows are much larger than their source. Unlike caching, writing files repartitions them by that size.
        rows = write_table(
            examples.select(F.col("label").cast("double"), *layout_columns(examples)),
            f"{tmp_dir}/rows",
        )
        is_invalid = (
            ~F.col("label").isin(0, 1)
            if settings.objective == "logistic"
            else F.lit(False)
        )
        n_rows, mean, n_invalid = rows.agg(
            F.count("*"), F.avg("label"), F.count_if(is_invalid | F.isnull("label"))
        ).first()
        if n_invalid:
            raise ValueError(
                f"{n_invalid:,} labels do not suit the {settings.objective} objective"
            )
        base = mean if settings.objective == "squared" and n_rows else 0.0
        cuts = None
        if n_rows > MAX_UNSLICED_ROWS:
            sample_df = _explode_nonzero_entries(
                rows.sample(sample_fraction(rows, n_rows), seed=0), []
            ).distinct()
            cuts = estimate_bucket_bounds(
                sample_df.withColumn("inward", -F.abs("value")), "inward"
            )

        return _centre_thresholds(rows, _grow_all(rows, base, cuts, settings))


def _grow_all(
    rows: DataFrame, base: float, cuts: list[float] | None, settings: BoostingSettings
) -> list[Tree]:
    """Grow trees sequentially, checkpointing the margin periodically to keep the cost per round bounded."""
    rows = rows.withColumn("earlier", F.lit(0.0))
    trees = []
    pending_trees = []
    with ExitStack() as stack:
        for _ in range(settings.rounds):
            if len(pending_trees) == TREES_PER_STORED_MARGIN:
                margin_df = (
                    with_margin(rows, pending_trees)
                    .withColumn("earlier", F.expr("earlier + margin"))
                    .drop("margin")
                )
                with stack.pop_all():
                    tmp_dir = stack.enter_context(
                        temporary_dir(rows.sparkSession, "margins")
                    )
                    rows, pending_trees = write_table(margin_df, f"{tmp_dir}/rows"), []
            pending_trees.append(
                _grow_tree(rows, pending_trees, 0.0 if trees else base, cuts, settings)
            )
            trees.append(pending_trees[-1])
    return trees


def _explode_nonzero_entries(
    rows: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode features into one row per non-zero entry, with ``index`` and ``value`` columns."""
    if "features" in rows.columns:
        entries = F.posexplode("features")
    else:
        entries = F.inline(F.arrays_zip("indexes", "values"))
    return rows.select(*passthrough_cols, entries.alias("index", "value")).filter(
        F.col("value") != 0
    )


def _with_gradients(
    rows: DataFrame,
    trees: Sequence[Tree],
    current_tree: Tree,
    base: float,
    objective: str,
) -> DataFrame:
    """Add each row's ``node`` in the current tree, and ``g`` and ``h`` at the margin ``base + earlier`` plus ``trees``."""
    node = f"{tree_traversal_sql(current_tree, str)} AS node"
    margin = f"{number(base)} + earlier + {margin_sql(trees)} AS margin"
    scored_df = with_split_values(rows, [*trees, current_tree]).selectExpr(
        "label", *layout_columns(rows), node, margin
    )
    if objective == "squared":
        return scored_df.withColumns(
            {"g": F.col("margin") - F.col("label"), "h": F.lit(1.0)}
        )
    p = F.col("p")
    return scored_df.withColumn("p", sigmoid(F.col("margin"))).withColumns(
        {"g": p - F.col("label"), "h": p * (1 - p)}
    )


def _grow_tree(
    rows: DataFrame,
    trees: Sequence[Tree],
    base: float,
    cuts: list[float] | None,
    settings: BoostingSettings,
) -> Tree:
    def make_leaf(stats: _GradientStats) -> Node:
        return Node(
            leaf_value=(
                base - settings.rate * stats.g / (stats.h + settings.l2)
                if stats.h
                else base
            )
        )

    root_stats = (
        _with_gradients(rows, trees, {}, base, settings.objective)
        .agg(F.sum("g"), F.sum("h"))
        .first()
    )
    frontier = {0: _GradientStats(root_stats[0] or 0.0, root_stats[1] or 0.0)}
    tree = {0: make_leaf(frontier[0])}
    for _ in range(settings.depth):
        gradients_df = _with_gradients(rows, trees, tree, base, settings.objective)
        with _gradient_histogram(
            gradients_df.filter(F.col("node").isin(*frontier)), cuts
        ) as histogram:
            splits, frontier = _find_best_splits(histogram, frontier, settings), {}
        for node_id, split in splits.items():
            tree[node_id] = split.node
            frontier |= {2 * node_id + 1: split.left, 2 * node_id + 2: split.right}
        tree |= {node_id: make_leaf(stats) for node_id, stats in frontier.items()}
        if not frontier:
            break
    return tree


def _gradient_histogram(
    gradients_df: DataFrame, cuts: list[float] | None
) -> AbstractContextManager[DataFrame]:
    """Sum ``g`` and ``h`` by node, index and value. A range-bucketed histogram is cached because it is read twice."""
    histogram = (
        _explode_nonzero_entries(gradients_df, ["node", "g", "h"])
        .groupBy("node", "index", "value")
        .agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
        .withColumns({"positive": F.col("value") > 0, "inward": -F.abs("value")})
    )
    return (
        nullcontext(histogram)
        if cuts is None
        else cached(with_range_buckets(histogram, "inward", cuts))
    )


def _find_best_splits(
    histogram: DataFrame,
    frontier: Mapping[int, _GradientStats],
    settings: BoostingSettings,
) -> dict[int, _Split]:
    """Return each frontier node's best split, if any, with the threshold at the edge of the side farther from zero."""
    cumulative_df = running_totals(
        histogram,
        ["node", "index", "positive"],
        ["inward"],
        {"outer_g": F.col("g"), "outer_h": F.col("h")},
    )

    def lookup_node_total(stat_name: str) -> Column:
        # A map literal keeps the totals out of the generated code, so every tree level can reuse that code.
        pairs = ", ".join(
            f"{node_id}, {number(getattr(stats, stat_name))}"
            for node_id, stats in frontier.items()
        )
        return F.expr(f"map({pairs})[node]")

    def score(g: Column, h: Column) -> Column:
        return F.try_divide(g * g, h + settings.l2)

    node_g = lookup_node_total("g")
    node_h = lookup_node_total("h")
    outer_g = F.col("outer_g")
    outer_h = F.col("outer_h")
    candidates_df = (
        cumulative_df.filter(
            F.least(outer_h, node_h - outer_h)
            >= settings.min_child_weight * (1 - TIE_TOLERANCE)
        )
        .withColumn(
            "gain",
            score(outer_g, outer_h)
            + score(node_g - outer_g, node_h - outer_h)
            - score(node_g, node_h),
        )
        .filter(F.col("gain") > settings.min_gain)
    )

    splits = {}
    for node_id, (index, value, g, h) in _select_best_candidates(candidates_df).items():
        outer_stats = _GradientStats(g, h)
        inner_stats = _GradientStats(frontier[node_id].g - g, frontier[node_id].h - h)
        if value > 0:
            splits[node_id] = _Split(Node(index, value), inner_stats, outer_stats)
        else:
            splits[node_id] = _Split(
                Node(index, math.nextafter(value, 0.0)), outer_stats, inner_stats
            )
    return splits


def _select_best_candidates(candidates_df: DataFrame) -> dict[int, Row]:
    """Return the highest-gain candidate per node, breaking ties by the lowest (index, value, outer_g, outer_h)."""
    split_struct = F.struct("index", "value", "outer_g", "outer_h")
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("gain")))
    top_df = candidates_df.select(
        "node", "gain", split_struct, rank.alias("rank")
    ).filter(F.col("rank") <= SHORTLIST_SIZE)
    shortlists = defaultdict(list)
    for node_id, gain, candidate, _ in top_df.collect():
        shortlists[node_id].append((gain, candidate))

    best_by_node = {}
    for node_id, shortlist in shortlists.items():
        min_tied_gain = max(shortlist)[0] * (1 - TIE_TOLERANCE)
        tied = [candidate for gain, candidate in shortlist if gain >= min_tied_gain]
        if len(tied) == SHORTLIST_SIZE:
            # Ties may extend beyond the shortlist, so break them in Spark across all candidates.
            tied_df = candidates_df.filter(
                (F.col("node") == node_id) & (F.col("gain") >= min_tied_gain)
            )
            tied += tied_df.agg(F.min(split_struct)).first()
        best_by_node[node_id] = min(tied)
    return best_by_node


def _centre_thresholds(rows: DataFrame, trees: Sequence[Tree]) -> list[Tree]:
    """Move every threshold to the midpoint of the nearest training values on either side, in one pass."""

    def build_path_sql(tree_id: int, leaf_id: int) -> str:
        split_structs, child = [], leaf_id
        while child:
            parent = (child - 1) // 2
            value_col = value_column(trees[tree_id][parent].feature_index)
            split_structs.append(
                f"struct({tree_id} AS tree_no, {child} AS child, {value_col} AS value)"
            )
            child = parent
        return f"array({', '.join(split_structs)})"

    path_exprs = [
        tree_traversal_sql(
            tree, lambda leaf_id, tree_id=tree_id: build_path_sql(tree_id, leaf_id)
        )
        for tree_id, tree in enumerate(trees)
        if tree[0].is_split
    ]
    centred_trees = [dict(tree) for tree in trees]
    if not path_exprs:
        return centred_trees
    bounds_df = (
        with_split_values(rows, trees)
        .selectExpr(f"inline(concat({', '.join(path_exprs)}))")
        .groupBy("tree_no", "child")
        .agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
    )
    bounds_by_child = {(row.tree_no, row.child): row for row in bounds_df.collect()}
    for tree_id, tree in enumerate(centred_trees):
        for node_id, node in tree.items():
            left, right = (
                bounds_by_child.get((tree_id, 2 * node_id + offset))
                for offset in (1, 2)
            )
            if left and right:
                midpoint = left.greatest / 2 + right.least / 2
                tree[node_id] = node._replace(
                    threshold=midpoint if midpoint > left.greatest else right.least
                )
    return centred_trees
