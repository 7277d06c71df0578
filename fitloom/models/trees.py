"""Save, load and score tree ensembles, using one SQL expression per tree."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql_text import with_split_codegen, number, quoted
from fitloom.models.catalog import TREES
from fitloom.sources.model_store import NODES, ModelInput, ModelStore, ModelCheckpoint
from fitloom.sources.tables import arrow_table

NODE_SCHEMA = (
    "tree_no int, node_no int, feature_index int, threshold double, leaf_value double"
)
MAX_NODES = 200_000
# Approximate node count above which an ensemble's generated code no longer fits in one compiled method.
LARGE_ENSEMBLE_NODES = 150


class Node(NamedTuple):
    """A split or leaf node. At a split, values below the threshold go to the left child."""

    feature_index: int | None = None
    threshold: float | None = None
    leaf_value: float | None = None

    @property
    def is_split(self) -> bool:
        """Whether the node has a feature index and a finite threshold."""
        return (
            self.feature_index is not None
            and self.threshold is not None
            and math.isfinite(self.threshold)
        )


# Nodes keyed by node number. The root is 0, and node k has children 2k + 1 and 2k + 2.
Tree = Mapping[int, Node]


def save_trees(
    store: ModelStore, trees: Sequence[Tree], features: Sequence[str] | None = None
) -> ModelCheckpoint:
    """Save an ensemble, including the feature name for each index if it was trained on named columns."""
    rows = [
        (tree_no, node_no, *node)
        for tree_no, tree in enumerate(trees)
        for node_no, node in tree.items()
    ]
    inputs = features and [ModelInput(name) for name in features]
    return store.save(
        TREES, len(trees), nodes=arrow_table(rows, NODE_SCHEMA), inputs=inputs
    )


def load_trees(store: ModelStore, checkpoint: ModelCheckpoint) -> list[Tree]:
    """Load an ensemble from a checkpoint, raising ``ValueError`` if it exceeds ``MAX_NODES``."""
    node_rows = (
        store.table(NODES)
        .filter(F.col("save_id") == checkpoint.save_id)
        .take(MAX_NODES + 1)
    )
    if len(node_rows) > MAX_NODES:
        raise ValueError(
            f"save {checkpoint.save_id} has more than {MAX_NODES:,} tree nodes"
        )
    trees = defaultdict(dict)
    for row in node_rows:
        trees[row.tree_no][row.node_no] = Node(
            row.feature_index, row.threshold, row.leaf_value
        )
    return [trees[tree_no] for tree_no in sorted(trees)]


def value_column(feature_index: int) -> str:
    """Return the name of the column that ``with_split_values`` adds for a feature."""
    return f"_value_{feature_index}".replace("-", "minus_")


def with_split_values(
    df: DataFrame, trees: Sequence[Tree], features: Sequence[str] | None = None
) -> DataFrame:
    """Add a column for each split feature so it is looked up only once. Missing values default to 0.

    The input uses the dense or sparse layout unless ``features`` gives a column name for each index,
    in which case only the columns used by the trees are read.
    """

    def build_feature_sql(index: int) -> str:
        if features is not None:
            return quoted(features[index])
        if "features" in df.columns:
            return f"get(features, {index})"
        return f"get(values, int(array_position(indexes, {index})) - 1)"

    split_indexes = sorted(
        {
            node.feature_index
            for tree in trees
            for node in tree.values()
            if node.is_split
        }
    )
    return df.selectExpr(
        "*",
        *[
            f"coalesce({build_feature_sql(index)}, 0D) AS {value_column(index)}"
            for index in split_indexes
        ],
    )


def tree_traversal_sql(
    tree: Tree, build_leaf_sql: Callable[[int], str], node_no: int = 0
) -> str:
    """Build SQL that traverses a tree and evaluates the ``build_leaf_sql`` expression for the leaf reached."""
    node = tree.get(node_no, Node())
    if not node.is_split:
        return build_leaf_sql(node_no)
    left, right = (
        tree_traversal_sql(tree, build_leaf_sql, 2 * node_no + offset)
        for offset in (1, 2)
    )
    return f"if({value_column(node.feature_index)} < {number(node.threshold)}, {left}, {right})"


def margin_sql(trees: Sequence[Tree]) -> str:
    """Build SQL that sums a row's leaf values across all trees. Missing and non-finite leaves count as 0."""
    if len(trees) > 1:
        # Split in half recursively to keep the expression tree shallow for large ensembles.
        return f"({margin_sql(trees[: len(trees) // 2])} + {margin_sql(trees[len(trees) // 2 :])})"
    tree = trees[0] if trees else {}

    def build_leaf_sql(node_no: int) -> str:
        value = tree.get(node_no, Node()).leaf_value
        return number(value if value is not None and math.isfinite(value) else 0.0)

    return tree_traversal_sql(tree, build_leaf_sql)


def with_margin(
    df: DataFrame, trees: Sequence[Tree], features: Sequence[str] | None = None
) -> DataFrame:
    """Add the ensemble's summed leaf values as ``margin``. See ``with_split_values`` for supported layouts."""
    split_values_df = with_split_values(df, trees, features)
    margin_expr = margin_sql(trees)
    if sum(map(len, trees)) > LARGE_ENSEMBLE_NODES:
        margin_expr = with_split_codegen(margin_expr)
    return split_values_df.withColumn("margin", F.expr(margin_expr)).drop(
        *split_values_df.columns[len(df.columns) :]
    )
