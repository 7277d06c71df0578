"""Partition documents for a Jaccard join so that no similar pair is missed.

Similar sets share several tokens of their *prefixes*, their rarest tokens (Wang et al., "Can we beat the prefix
filtering?", SIGMOD 2012). A token's *cell* is the minimum id of the documents with that token in their prefix, so the
many tokens shared by a group of near-duplicates map to the same few cells. A cell is split into *blocks* of bounded
size. A *tile*, one block or a pair, is the unit of comparison in a task. A *seat* assigns a document to a tile.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.corpus import with_group_aggregates
from fitloom.llm.shingles import is_rare

# Prefixes exceed the minimum length by two tokens, plus one token per this many shingles.
SHINGLES_PER_EXTRA_TOKEN = 20
MIN_COMMON_TOKENS = 3
# Fixed overhead added to each set's size, so that a block's weight also bounds its number of sets.
SET_WEIGHT = 1024
BLOCK_WEIGHT = 2**18

# Flags stored in the low two bits of a block id, shared by all documents in the block.
_MAY_BE_SMALLER, _LOOSE = 1, 2
_N_KINDS = 4


def prefix_length(size: int, threshold: Fraction) -> int:
    """Return the number of leading tokens in the prefix of a set of the given size."""
    max_missing = (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    return max_missing + MIN_COMMON_TOKENS + size // SHINGLES_PER_EXTRA_TOKEN


def _min_prefix_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of prefix tokens a set must share with any similar set."""
    min_overlap_sql = f"((n_shingles * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator})"
    return F.expr(
        f"least({min_overlap_sql}, {MIN_COMMON_TOKENS} + {min_overlap_sql} DIV {SHINGLES_PER_EXTRA_TOKEN})"
    )


def _shared_postings(prefixes_df: DataFrame) -> DataFrame:
    """Return one row, with its ``cell``, for each prefix token of a set that also occurs in another prefix.

    Nearly all tokens are known to be rare and need only one shuffle. The rest may occur in any number of sets.
    """
    postings_df = prefixes_df.select(
        "doc_id", "n_shingles", F.posexplode("prefix").alias("place", "token")
    )
    aggregates = {"cell": F.min("doc_id"), "last": F.max("doc_id")}
    token_window = Window.partitionBy("token")
    rare_df = postings_df.filter(is_rare(F.col("token")))
    frequent_df = postings_df.filter(~is_rare(F.col("token")))
    rare_df = rare_df.withColumns(
        {name: agg.over(token_window) for name, agg in aggregates.items()}
    ).filter("cell < last")
    return rare_df.unionByName(
        with_group_aggregates(
            frequent_df, "token", "doc_id", "cell < last", **aggregates
        )
    )


def assign_cells(prefixes_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign ``(doc_id, n_shingles, prefix)`` rows to cells so that any two similar sets share a cell.

    Sets with too few shared tokens get no cell. The rest are pruned from the cells where they have the fewest tokens,
    discarding less than half of the required overlap. This removes most false-positive candidates.
    ``n_own`` counts the tokens before a set's first shared token, which cannot occur in any similar set.
    """
    by_cell = _shared_postings(prefixes_df).groupBy("doc_id", "n_shingles", "cell")
    token_counts_df = by_cell.agg(
        F.count("*").alias("n_tokens"), F.min("place").alias("place")
    )

    running_window = Window.partitionBy("doc_id", "n_shingles").orderBy(
        "n_tokens", F.desc("cell")
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    min_overlap = _min_prefix_overlap(threshold)
    is_needed = (F.sum("n_tokens").over(full_window) >= min_overlap) & (
        2 * F.sum("n_tokens").over(running_window) >= min_overlap
    )
    members_df = token_counts_df.withColumns(
        {"n_own": F.min("place").over(full_window), "needed": is_needed}
    )
    return members_df.filter("needed").select("cell", "doc_id", "n_shingles", "n_own")


def _passes_size_filter(other_size_col: str, threshold: Fraction) -> Column:
    """Check whether a set, given its unshared tokens, can reach the threshold with a set of size ``other_size_col``."""
    max_overlap = F.col("n_shingles") - F.col("n_own")
    min_union = F.col(other_size_col) + F.col("n_own")
    return max_overlap * threshold.denominator >= min_union * threshold.numerator


def _may_be_smaller(threshold: Fraction) -> Column:
    """Check whether a set can be the smaller of a similar pair."""
    return _passes_size_filter("n_shingles", threshold)


def _block_count(size: Column, block_weight: int) -> Column:
    return F.least(F.ceil(F.sum(size + SET_WEIGHT) / block_weight), F.count(size))


def _block_id() -> Column:
    return F.pmod(F.xxhash64("cell", "doc_id"), F.col("n_blocks"))


def with_cell_sizes(
    members_df: DataFrame, threshold: Fraction, block_weight: int
) -> DataFrame:
    """Keep the members that can match within their cell, adding its ``n_blocks`` and ``hub`` (a central member)."""
    aggregates = {
        "n_blocks": _block_count(F.col("n_shingles"), block_weight),
        "hub": F.min(F.struct(F.expr("n_own / n_shingles"), "doc_id"))["doc_id"],
        "least_size": F.when(
            F.count("*") > 1,
            F.min(F.when(_may_be_smaller(threshold), F.col("n_shingles"))),
        ),
    }
    with_stats_df = with_group_aggregates(
        members_df, "cell", "doc_id", "least_size IS NOT NULL", **aggregates
    )
    return with_stats_df.filter(_passes_size_filter("least_size", threshold)).drop(
        "least_size"
    )


def seats_within_blocks(members_df: DataFrame) -> DataFrame:
    """Build one tile per block. The hub is replicated across its cell's blocks to connect large near-duplicate groups."""
    hub_blocks = F.when(
        F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), F.col("n_blocks") - 1)
    )
    assignments_df = members_df.withColumn(
        "block", F.explode(hub_blocks.otherwise(F.array(_block_id())))
    )
    return assignments_df.select(
        "cell", "doc_id", "block", F.col("block").alias("other_block")
    )


def seats_across_blocks(
    members_df: DataFrame,
    is_disconnected: Column,
    threshold: Fraction,
    block_weight: int,
) -> DataFrame:
    """Build tiles covering every pair in a cell where one member ``is_disconnected`` and one may be the smaller set."""
    flags = _MAY_BE_SMALLER * _may_be_smaller(threshold).cast(
        "int"
    ) + _LOOSE * is_disconnected.cast("int")
    classified_df = members_df.select(
        "cell", "doc_id", "n_shingles", flags.alias("kind")
    )
    block_counts = [
        _block_count(F.expr(f"if(kind = {kind}, n_shingles, NULL)"), block_weight)
        for kind in range(_N_KINDS)
    ]

    def get_candidate_blocks(other_kind: int) -> Column:
        n_blocks = F.col("counts")[other_kind]
        should_compare = (n_blocks > 0) & (
            F.col("kind").bitwiseOR(other_kind) == _MAY_BE_SMALLER | _LOOSE
        )
        block_ids = F.sequence(
            F.lit(other_kind), _N_KINDS * n_blocks - 1, F.lit(_N_KINDS)
        )
        return F.when(should_compare, block_ids).otherwise(F.array())

    return (
        with_group_aggregates(
            classified_df, "cell", "doc_id", counts=F.array(*block_counts)
        )
        .withColumn("n_blocks", F.col("counts")[F.col("kind")])
        .select(
            "cell",
            "doc_id",
            (_N_KINDS * _block_id() + F.col("kind")).alias("block"),
            F.explode(F.concat(*map(get_candidate_blocks, range(_N_KINDS)))).alias(
                "other_block"
            ),
        )
    )
