"""Jobs that ingest raw text files and logs into tables.

Parsed lines are written once, to a ``lines`` table partitioned by status: ``lines/status=ok`` is the typed
table of valid rows that downstream jobs read. Rejected lines are also written to ``quarantine`` with their raw text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.datasets import accounts, claims
from fitloom.operators.features import nullify_non_finite
from fitloom.operators.keyed import latest_per_key
from fitloom.operators.run_logs import METRIC_KEY, deduplicate_metrics
from fitloom.sources.delimited import (
    explode_account_cells,
    get_first_lines,
    infer_columns,
    parse_accounts,
    parse_headed,
    parse_images,
    with_row_numbers,
)
from fitloom.sources.inputs import PARQUET, is_table_format, load_lines, stage_parsed
from fitloom.sources.lines import accepted, read_lines
from fitloom.sources.sparse_text import format_libffm_line, parse_sparse, with_fields
from fitloom.sources.tables import SCHEMAS, quarantine, write_table
from fitloom.sources.versioned import VersionedTable
from fitloom.workspace import run_concurrently, materialize, spread


def _ingest(parsed: DataFrame, output_dir: str) -> DataFrame:
    return stage_parsed(parsed, f"{output_dir}/quarantine", f"{output_dir}/lines")


def ingest_claims(
    spark: SparkSession, input_path: str, output_dir: str, file_format: str = PARQUET
) -> DataFrame:
    """Read claims CSV files into a typed table, matching columns by each file's header."""
    lines = load_lines(spark, input_path, file_format, feed="claims").select(
        "line_id", "file_id", "line"
    )
    return _ingest(parse_headed(lines, claims.COLUMN_TYPES), output_dir)


def ingest_digits(
    spark: SparkSession, input_path: str, output_dir: str, file_format: str = PARQUET
) -> DataFrame:
    """Read headerless digit CSV files into a typed table, matching columns by position and preserving file order."""
    if is_table_format(file_format):
        lines = with_row_numbers(
            load_lines(spark, input_path, file_format, feed="digits")
        )
    else:
        lines = read_lines(spark, input_path, ranked=True)
    lines = lines.selectExpr(
        "line_id", "file_id", "line", "row_no", "line_id AS file_pos"
    )
    return _ingest(parse_images(lines), output_dir)


def ingest_amounts(
    spark: SparkSession, input_path: str, output_dir: str, file_format: str = PARQUET
) -> DataFrame:
    """Read account CSV files with 4,993 columns into a typed table and return their non-zero cells."""
    lines = load_lines(spark, input_path, file_format, feed="amounts").select(
        "line_id", "file_id", "line"
    )
    headers = materialize(get_first_lines(lines), "headers")
    return explode_account_cells(
        accepted(_ingest(parse_accounts(lines, headers), output_dir)), headers
    )


def ingest_sparse(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    field_aware: bool = False,
    file_format: str = PARQUET,
) -> DataFrame:
    """Parse sparse text, optionally field-aware, into a ``lines`` table of labels and entries."""
    parsed = parse_sparse(
        spread(load_lines(spark, input_path, file_format)), field_aware
    )
    return _ingest(parsed, output_dir)


def describe_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    header: bool = True,
    file_format: str = "csv",
) -> DataFrame:
    """Infer each CSV file's schema from all of its lines and write the result to the ``columns`` table."""
    lines = load_lines(spark, input_path, file_format)
    return write_table(
        infer_columns(lines, ["file_id"], F.lit(header)), f"{output_dir}/columns"
    )


def merge_claim_deliveries(
    spark: SparkSession,
    table_path: str,
    input_path: str,
    output_dir: str,
    file_format: str = PARQUET,
) -> DataFrame:
    """Upsert new and corrected policies from incoming CSV files into the claims table.

    For each id, the most recently exported valid line replaces the whole row. Every run writes a new version
    under ``claims``, based on the latest version there or on ``table_path`` if there is none, so an interrupted run
    leaves the previous version readable. ``outcome`` records the merge action for each policy. Rows keep their
    source ``exported_at`` and ``line_id``, so a late-arriving older file cannot overwrite newer data.
    """
    columns = [*claims.COLUMN_TYPES, *claims.RECENCY_COLUMNS]
    lines = load_lines(spark, input_path, file_format, feed="claims").drop("feed")
    incoming = accepted(
        stage_parsed(
            parse_headed(lines, claims.COLUMN_TYPES), f"{output_dir}/quarantine"
        )
    )

    schema = f"{claims.SCHEMA}, exported_at timestamp, line_id bigint, {claims.OUTCOME} string"
    table = VersionedTable(spark, f"{output_dir}/claims", schema)
    version = table.versions.next()
    existing = nullify_non_finite(
        table.read() if version else spark.read.parquet(table_path), claims.FEATURES
    )

    existing_ids = (
        existing.select(claims.ID)
        .distinct()
        .withColumn(claims.OUTCOME, F.lit("updated"))
    )
    changes = (
        latest_per_key(incoming.select(columns), [claims.ID], claims.RECENCY_COLUMNS)
        .join(existing_ids, claims.ID, "left")
        .fillna({claims.OUTCOME: "inserted"})
    )
    # Rows from the initial table have no export time, so any incoming row replaces them. Ties go to the incoming row.
    unchanged = existing.selectExpr(
        *[name for name in columns if name in existing.columns],
        f"'kept' AS {claims.OUTCOME}",
    )
    candidates = changes.unionByName(unchanged, allowMissingColumns=True).withColumn(
        "new", F.col(claims.OUTCOME) != "kept"
    )
    merged = latest_per_key(
        candidates, [claims.ID], [*claims.RECENCY_COLUMNS, "new"]
    ).drop("new")
    return table.replace(merged, version).drop(*claims.RECENCY_COLUMNS)


def export_field_file(
    spark: SparkSession, input_path: str, output_dir: str, columns_per_field: int = 100
) -> DataFrame:
    """Export the account table as LIBFFM text under ``lines``, then read it back and return the parsed rows."""
    df = spark.read.parquet(input_path)
    libffm_lines = with_fields(spread(accounts.examples(df)), columns_per_field).select(
        format_libffm_line(F.col("label"))
    )
    run_concurrently(
        spark,
        lambda: libffm_lines.write.mode("overwrite").text(f"{output_dir}/lines"),
        lambda: quarantine(df, accounts.rejection_reason(), f"{output_dir}/quarantine"),
    )
    return parse_sparse(
        spark.read.text(f"{output_dir}/lines").toDF("line"), field_aware=True
    )


def merge_cost_log(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Upsert log entries into the ``metrics`` table, which has one value per run, step and metric.

    Incoming entries are deduplicated against the ``entries`` archive, so loads are idempotent.
    Only the metrics affected by new entries are recomputed.
    """
    columns = ["log_id", *METRIC_KEY, "reading", "logged_at"]
    incoming = (
        spark.read.schema(SCHEMAS["cost_log"]).parquet(input_path).select(*columns)
    )
    archive = VersionedTable(spark, f"{output_dir}/entries", incoming.schema)
    metrics = VersionedTable(
        spark,
        f"{output_dir}/metrics",
        deduplicate_metrics(incoming).schema,
        keys=METRIC_KEY,
    )

    # The tables share version numbers, so this run can recover a load that was interrupted between the two writes.
    first_pending_version = metrics.versions.next()
    version = archive.versions.next()
    archive.append(
        incoming.distinct().join(archive.read(), "log_id", "left_anti"), version
    )
    pending_entries = archive.read(since=first_pending_version)
    affected_entries = archive.read(before=first_pending_version).join(
        pending_entries, list(METRIC_KEY), "left_semi"
    )
    metrics.upsert(
        deduplicate_metrics(pending_entries.unionByName(affected_entries)), version
    )
    return metrics.read()
