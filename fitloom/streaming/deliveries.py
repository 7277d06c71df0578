"""Maintain the latest version of each policy from claims CSV lines that arrive out of order.

A file's header is its first line by ``line_id``, and that line may arrive last. Each micro-batch is
therefore parsed using the earliest line seen so far as the header. When an even earlier line arrives
and replaces it, all lines of that file are reparsed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.datasets import claims
from fitloom.operators.keyed import latest_per_key
from fitloom.sources.delimited import (
    resolve_header_layouts,
    join_file_metadata,
    filter_non_blank,
    parse_with_layouts,
)
from fitloom.sources.lines import OK, accepted, get_rejected_lines
from fitloom.sources.versioned import VersionedTable
from fitloom.streaming.runner import for_each_batch
from fitloom.workspace import cached

_LINE_SCHEMA = "line_id bigint, file_id bigint, exported_at timestamp, line string"
_HEADER_SCHEMA = (
    "file_id bigint, header_id bigint, n_lines bigint, places array<int>, "
    "first_batch bigint, last_batch bigint, displaced boolean, revokes boolean"
)
_STATUS_SCHEMA = "line_id bigint, file_id bigint, status string, line string"
_POLICY_SCHEMA = f"{claims.SCHEMA}, exported_at timestamp, line_id bigint"


class PolicyIngestion:
    """Maintains the raw ``lines``, ``headers``, ``quarantine`` and ``policies`` tables under an output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.lines = VersionedTable(spark, f"{output_dir}/lines", _LINE_SCHEMA)
        self.headers = VersionedTable(
            spark, f"{output_dir}/headers", _HEADER_SCHEMA, keys=["file_id"]
        )
        self.statuses = VersionedTable(
            spark, f"{output_dir}/quarantine", _STATUS_SCHEMA, keys=["line_id"]
        )
        self.policies = VersionedTable(
            spark,
            f"{output_dir}/policies",
            _POLICY_SCHEMA,
            [claims.ID],
            claims.RECENCY_COLUMNS,
        )

    def quarantine(self) -> DataFrame:
        """Return the lines that are rejected under their file's current header."""
        return get_rejected_lines(self.statuses.read())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Cost scales with its size and that of the files whose header it replaces."""
        new_lines_df = self.lines.append(batch_df, batch_id)
        self.headers.upsert(self._updated_headers(new_lines_df, batch_id), batch_id)
        batch_headers_df = self.headers.read(since=batch_id).filter(
            F.col("last_batch") == batch_id
        )
        changed_headers_df = batch_headers_df.filter("displaced")
        reparse_from, needs_rebuild = changed_headers_df.agg(
            F.min("first_batch"), F.bool_or("revokes")
        ).first()

        lines = new_lines_df.withColumn("again", F.lit(False))
        if reparse_from is not None:
            reparse_df = join_file_metadata(
                self.lines.read(reparse_from, before=batch_id),
                changed_headers_df.select("file_id", "n_lines"),
            )
            lines = lines.unionByName(reparse_df.withColumn("again", F.lit(True)))
        lines = lines.groupBy(*new_lines_df.columns).agg(
            F.bool_or("again").alias("again")
        )
        layouts_df = batch_headers_df.select(
            "file_id", "header_id", "n_lines", "places"
        )

        with cached(
            parse_with_layouts(lines, layouts_df, claims.COLUMN_TYPES)
        ) as parsed_df:
            # Upsert the status of reparsed lines even if they are now valid, to release them from quarantine.
            is_rejected = F.col("status") != OK
            statuses_df = parsed_df.filter(F.col("again") | is_rejected).withColumn(
                "line", F.when(is_rejected, F.col("line"))
            )
            self.statuses.upsert(
                statuses_df.select(*self.statuses.schema.names), batch_id
            )
            if needs_rebuild:
                self.policies.replace(self._latest(self._parse_all()), batch_id)
            else:
                self.policies.upsert(self._latest(parsed_df), batch_id)

    def _updated_headers(self, new_lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the updated header rows for the files in this micro-batch.

        ``revokes`` flags the rare case where the replaced header was valid and had a different layout.
        """
        previous_headers_df = self.headers.read(before=batch_id).select(
            "file_id", F.struct("*").alias("known")
        )
        return (
            resolve_header_layouts(new_lines_df, list(claims.COLUMN_TYPES))
            .join(previous_headers_df, "file_id", "left")
            .withColumn("leads", F.expr("known IS NULL OR header_id < known.header_id"))
            .selectExpr(
                "file_id",
                "if(leads, header_id, known.header_id) AS header_id",
                "n_lines + coalesce(known.n_lines, 0) AS n_lines",
                "if(leads, places, known.places) AS places",
                f"coalesce(known.first_batch, {batch_id}L) AS first_batch",
                f"{batch_id}L AS last_batch",
                "leads AND known IS NOT NULL AS displaced",
                "leads AND known.places IS NOT NULL AND NOT places <=> known.places AS revokes",
            )
        )

    def _parse_all(self) -> DataFrame:
        """Reparse all lines, so that policies fall back to older versions when accepted lines are invalidated."""
        layouts_df = self.headers.read().select(
            "file_id", "header_id", "n_lines", "places"
        )
        return parse_with_layouts(
            self.lines.read().distinct(), layouts_df, claims.COLUMN_TYPES
        )

    def _latest(self, parsed_df: DataFrame) -> DataFrame:
        return latest_per_key(
            accepted(parsed_df).selectExpr(*self.policies.schema.names),
            [claims.ID],
            claims.RECENCY_COLUMNS,
        )


def track_policies(
    lines: DataFrame, output_dir: str, feed: str = "claims"
) -> DataFrame:
    """Upsert policies from a feed's streaming CSV lines. Late-arriving older records never overwrite newer ones."""
    ingestion = PolicyIngestion(lines.sparkSession, output_dir)
    stream_df = filter_non_blank(lines.filter(F.col("feed") == feed)).select(
        *ingestion.lines.schema.names
    )
    for_each_batch(stream_df, output_dir, ingestion.apply, ingestion.policies)
    return ingestion.policies.read()
