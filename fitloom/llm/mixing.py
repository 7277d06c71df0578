"""Mix sources according to target weights, where a document may belong to several sources.

Documents are aggregated by *pattern*, the set of sources they belong to. A min-cost flow allocates each pattern
to the source quotas, so that shared documents are counted once and repeated as little as possible. A pattern's
documents then get cumulative offsets in a seeded order, repeated once per epoch, and each source gets a
contiguous offset range. A document is assigned to the range containing its midpoint, so it is never split.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.hashing import DEFAULT_SEED, random_bits, random_fraction
from fitloom.llm.corpus import broadcast_if_small
from fitloom.llm.flow import Pattern, allocate_capped_budget, solve_min_cost_flow
from fitloom.operators.ordering import BUCKET_COLUMN, running_totals, bucket_count
from fitloom.sources.tables import create_dataframe
from fitloom.workspace import materialize

MAX_PATTERNS = 200_000
STEPS_PER_EPOCH = 16

_PLAN_SCHEMA = (
    "sources array<string>, pattern_size bigint, n_slices int, "
    "stretches array<struct<source: string, start: bigint, stop: bigint>>"
)


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def source_order(source: str | None) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, nulls last."""
    return source is None, source or ""


@dataclass(frozen=True)
class Mixer:
    """Materialized document sizes for a corpus, with the total size and row count of each pattern."""

    sized: DataFrame
    pattern_sizes: dict[Pattern, int]
    pattern_rows: dict[Pattern, int]
    max_epochs: int

    @classmethod
    def measure(
        cls, docs: DataFrame, sources: Column, size: Column, max_epochs: int = 2
    ) -> Mixer:
        """Compute row sizes in one pass and return a mixer that samples each row at most ``max_epochs`` times.

        ``sources`` is an array column. A null element is treated as a regular source, and a null array means no
        source. A null or negative size counts as 0. Collects one row per pattern to the driver, and raises
        ``ValueError`` if there are more than ``MAX_PATTERNS``.
        """
        pattern = F.array_sort(
            F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
        )
        size = F.greatest(size.cast("bigint"), F.lit(0))
        doc_sizes = materialize(
            docs.select("doc_id", pattern.alias("sources"), size.alias("size")), "sizes"
        )
        totals = (
            doc_sizes.groupBy("sources")
            .agg(F.sum("size"), F.count("*"))
            .limit(MAX_PATTERNS + 1)
            .collect()
        )
        if len(totals) > MAX_PATTERNS:
            raise ValueError(
                f"more than {MAX_PATTERNS:,} combinations of sources; group the sources more coarsely"
            )
        totals.sort(key=lambda row: list(map(source_order, row.sources)))
        sizes = {tuple(pattern): size for pattern, size, _ in totals}
        return cls(
            doc_sizes,
            sizes,
            {tuple(pattern): n_rows for pattern, _, n_rows in totals},
            max_epochs,
        )

    @property
    def total_size(self) -> int:
        """The total corpus size, counting each document once."""
        return sum(self.pattern_sizes.values())

    @property
    def source_sizes(self) -> dict[str | None, int]:
        """The size of each source, sorted by ``source_order``."""
        sizes = Counter()
        for pattern, size in self.pattern_sizes.items():
            for source in pattern:
                sizes[source] += size
        return {source: sizes[source] for source in sorted(sizes, key=source_order)}

    def targets(
        self, weights: Mapping[str | None, float], budget: float
    ) -> dict[str | None, float]:
        """Allocate a budget by weight, capping each source at ``max_epochs`` times its size."""
        sizes = self.source_sizes
        return allocate_capped_budget(
            budget,
            weights,
            {source: self.max_epochs * sizes.get(source, 0) for source in weights},
        )

    def flows(
        self, targets: Mapping[str | None, float]
    ) -> dict[tuple[Pattern, str | None], int]:
        """Compute the flow from each pattern to each source. Heavily overlapping sources may miss their targets."""
        quotas = {source: round(target) for source, target in targets.items()}
        return solve_min_cost_flow(
            self.pattern_sizes, quotas, self.max_epochs, STEPS_PER_EPOCH
        )

    def _plan(self, targets: Mapping[str | None, float]) -> DataFrame:
        """Build one row per pattern, with its sources' offset ranges and its bucket count for running totals."""
        flows = self.flows(targets)
        buckets_per_row = bucket_count(self.sized) / max(
            sum(self.pattern_rows.values()), 1
        )
        rows = []
        for pattern, size in self.pattern_sizes.items():
            bounds = list(
                accumulate(
                    (flows.get((pattern, source), 0) for source in pattern), initial=0
                )
            )
            n_buckets = math.ceil(self.pattern_rows[pattern] * buckets_per_row)
            rows.append(
                (list(pattern), size, n_buckets, list(zip(pattern, bounds, bounds[1:])))
            )
        return create_dataframe(self.sized.sparkSession, rows, _PLAN_SCHEMA)

    def select(
        self, targets: Mapping[str | None, float], seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Return ``doc_id``, ``sources``, ``size`` and ``drawn_for`` (the source of each sampled copy) per row.

        Each range boundary is off by at most half a document. The result depends only on the rows and the
        seed. Duplicate rows and rows with a null id are treated as regular documents.
        """
        with_plan = self.sized.join(F.broadcast(self._plan(targets)), "sources")
        with_sort_key = with_plan.withColumn(
            "draw", random_fraction(seed, "mix", "doc_id", "size")
        )
        bucketed = with_sort_key.withColumn(
            BUCKET_COLUMN, F.floor(F.col("draw") * F.col("n_slices"))
        )
        with_offsets = running_totals(
            bucketed, ["sources"], ["draw", "doc_id", "size"], {"end": F.col("size")}
        )
        midpoint = F.expr("least(end - size + size DIV 2, pattern_size - 1)")

        def assign_sources(epoch: int) -> Column:
            offset = midpoint + epoch * F.col("pattern_size")
            return F.filter(
                "stretches", lambda span: (span.start <= offset) & (offset < span.stop)
            )["source"]

        return with_offsets.select(
            *self.sized.columns,
            F.concat(*map(assign_sources, range(self.max_epochs))).alias("drawn_for"),
        )


def materialize_mix(
    docs: DataFrame, selection: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build the mix by emitting each row of ``docs``, with all columns, once per copy sampled by ``Mixer.select``.

    Rows are returned in a seeded random order, which interleaves the sources and separates copies of a document.
    Rows with the same id (including null) are each repeated by the rounded mean of their sample counts.
    """
    join_key = F.struct("doc_id").alias("key")
    counts = selection.groupBy(join_key).agg(
        F.round(F.avg(F.size("drawn_for"))).cast("int").alias("n_copies")
    )
    lookup = broadcast_if_small(
        materialize(counts.filter("n_copies > 0"), "draws"), row_bytes=64
    )
    selected = docs.select(join_key, F.struct("*").alias("row")).join(lookup, "key")
    copies = selected.withColumn("copy_no", F.explode(F.sequence(F.lit(1), "n_copies")))
    with_sort_key = copies.select(
        "row",
        random_bits(seed, "order", "row.doc_id", "row.text", "copy_no").alias("place"),
    )
    return (
        with_sort_key.repartition("place").sortWithinPartitions("place").select("row.*")
    )
