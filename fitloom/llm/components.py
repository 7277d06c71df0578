"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected components in MapReduce and beyond", SoCC 2014. Neighbourhoods are reduced by
partial aggregation and joined back on a salted key, so a high-degree node's edges never all land in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.corpus import Store, with_group_aggregates


def _explode_endpoints(edges_df: DataFrame) -> DataFrame:
    return edges_df.withColumn("node", F.explode(F.array("high", "low")))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _explode_endpoints(edges_df)
        .groupBy("node")
        .agg(F.min("low").alias("least"), F.count("*").alias("degree"))
    )
    return not nodes_df.filter("least < node AND degree > 1").count()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    endpoints_df = _explode_endpoints(edges_df).withColumn(
        "link", F.struct("high", "low")
    )
    neighbours_df = with_group_aggregates(
        endpoints_df, "node", "link", least=F.min("low")
    )
    return neighbours_df.filter("node = low").selectExpr("high", "least AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    neighbours_df = with_group_aggregates(edges_df, "high", "low", least=F.min("low"))
    return neighbours_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def find_connected_components(edges_df: DataFrame, checkpoint: Store) -> DataFrame:
    """Reduce edges ``(high, low)``, where ``high > low``, to one edge from each node to its component's minimum.

    The minimum node of a component has no outgoing edge. Each iteration is checkpointed to truncate lineage.
    """
    edges_df = checkpoint(edges_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)))
    return edges_df
