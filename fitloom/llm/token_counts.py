"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Suffix sums over those rows then give totals,
quantiles and post-truncation token counts for any context limit, without rescanning the texts. A corpus
of ``T`` tokens has at most ``sqrt(2 T) + 1`` distinct lengths.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.corpus import select_texts
from fitloom.llm.encoding import ENCODING_BATCH_BYTES, broadcast_encoder
from fitloom.llm.words import split_batches
from fitloom.operators.ordering import BUCKET_COLUMN, running_totals
from fitloom.workspace import materialize, spread

LENGTHS_PER_SLICE = 4096


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row, without adding special tokens. Null text has zero tokens."""
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, max_bytes=ENCODING_BATCH_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": encoder.get().lengths(batch["text"]),
                }
            )

    return spread(select_texts(docs)).mapInArrow(
        count_partition_tokens, "doc_id bigint, n_tokens bigint"
    )


@dataclass(frozen=True)
class LengthHistogram:
    """A histogram of document lengths in tokens.

    ``rows`` has one row per distinct ``length``, with its ``n_docs`` and two suffix sums: ``docs_at_least`` counts
    the documents of at least that length, and ``tokens_at_least`` counts their tokens.
    """

    rows: DataFrame
    total_docs: int
    total_tokens: int

    @classmethod
    def of(cls, docs: DataFrame, tokenizer_path: str | None = None) -> LengthHistogram:
        """Build the histogram by tokenizing each text in full. Duplicate rows and rows with null ids are included."""
        by_length = count_tokens(docs, tokenizer_path).groupBy(
            F.col("n_tokens").alias("length")
        )
        counts = materialize(by_length.agg(F.count("*").alias("n_docs")), "lengths")
        measures = {
            "docs_at_least": F.col("n_docs"),
            "tokens_at_least": F.col("n_docs") * F.col("length"),
        }
        totals = counts.agg(
            *(F.coalesce(F.sum(measure), F.lit(0)) for measure in measures.values())
        ).first()
        bucketed = counts.withColumns(
            {
                "falling": -F.col("length"),
                BUCKET_COLUMN: F.expr(f"-length DIV {LENGTHS_PER_SLICE}"),
            }
        )
        return cls(
            running_totals(bucketed, [], ["falling"], measures).drop("falling"), *totals
        )

    def _kept(
        self, limit: Column, docs_at_least: Column, tokens_at_least: Column
    ) -> Column:
        return self.total_tokens - tokens_at_least + limit * docs_at_least

    def _docs_at_most(self) -> Column:
        return self.total_docs - F.col("docs_at_least") + F.col("n_docs")

    def report(self) -> DataFrame:
        """Return the histogram with totals, each length's ``quantile``, and the ``truncated_tokens`` at that limit.

        A limit ``d`` below a length, but above the previous length, retains ``d * docs_at_least`` fewer tokens.
        """
        retained = self._kept(
            F.col("length"), F.col("docs_at_least"), F.col("tokens_at_least")
        )
        return self.rows.select(
            "length",
            "n_docs",
            "docs_at_least",
            "tokens_at_least",
            (self._docs_at_most() / self.total_docs).alias("quantile"),
            retained.alias("truncated_tokens"),
            F.lit(self.total_docs).cast("bigint").alias("total_docs"),
            F.lit(self.total_tokens).cast("bigint").alias("total_tokens"),
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return the minimum ``length`` that covers each ``share`` of the documents, or null for an empty corpus."""

        def quantile(probability: float) -> Column:
            reaches_quantile = self._docs_at_most() >= F.lit(
                Decimal(str(probability)) * self.total_docs
            )
            length = F.min(F.when(reaches_quantile, F.col("length")))
            return F.struct(
                F.lit(float(probability)).alias("share"), length.alias("length")
            )

        return self.rows.agg(
            F.array(*map(quantile, probabilities)).alias("answers")
        ).select(F.inline("answers"))

    def truncated_totals(self, limits: Sequence[int]) -> DataFrame:
        """Count tokens retained (``truncated_tokens``) and documents truncated (``docs_cut``) per ``context_limit``."""

        def truncation_stats(limit: int) -> Column:
            limit = F.lit(limit).cast("bigint")
            n_docs, n_tokens = (
                F.coalesce(
                    F.max(F.when(F.col("length") > limit, F.col(name))), F.lit(0)
                )
                for name in ("docs_at_least", "tokens_at_least")
            )
            retained = self._kept(limit, n_docs, n_tokens)
            return F.struct(
                limit.alias("context_limit"),
                retained.alias("truncated_tokens"),
                n_docs.alias("docs_cut"),
            )

        return self.rows.agg(
            F.array(*map(truncation_stats, limits)).alias("answers")
        ).select(F.inline("answers"))
