"""Queries that parse incoming text files, upsert them into tables, or export tables as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.datasets import claims
from fitloom.jobs import ingest
from fitloom.operators.columns import to_array_column
from fitloom.sources.delimited import infer_columns
from fitloom.sources.lines import OK
from fitloom.sources.sparse_text import explode_entries
from fitloom.sources.tables import read_table, table_path
from fitloom.workspace import create_scratch_dir


def csv_header_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the claims CSV files, returning each data line's status and, if valid, its id, target and features."""
    parsed = ingest.ingest_claims(
        spark,
        table_path(data_dir, "csv_lines"),
        create_scratch_dir(spark, "claims-scan"),
    )
    features = F.when(F.col("status") == OK, to_array_column(claims.FEATURES))
    return parsed.select(
        "line_id", "file_id", "status", "id", "target", features.alias("features")
    )


def csv_headerless_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the digit CSV files, returning each line's per-file row number, status and, if valid, label and pixels."""
    parsed = ingest.ingest_digits(
        spark,
        table_path(data_dir, "csv_lines"),
        create_scratch_dir(spark, "digits-scan"),
    )
    return parsed.select("line_id", "file_id", "row_no", "status", "label", "pixels")


def csv_wide_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and non-zero values of valid account lines, with feature names from each file's header."""
    return ingest.ingest_amounts(
        spark,
        table_path(data_dir, "csv_lines"),
        create_scratch_dir(spark, "amounts-scan"),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the name and narrowest type of every column in each CSV file. Digit files have no header."""
    return infer_columns(
        read_table(spark, data_dir, "csv_lines"),
        ["feed", "file_id"],
        F.col("feed") != "digits",
    )


def claims_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims training table after upserting all deliveries, with each policy's merge outcome."""
    paths = table_path(data_dir, "claims_train"), table_path(data_dir, "csv_lines")
    return ingest.merge_claim_deliveries(
        spark, *paths, create_scratch_dir(spark, "deliveries")
    )


def libsvm_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``label index:value`` lines into one row per entry, or one error row per malformed line."""
    output_dir = create_scratch_dir(spark, "sparse-scan")
    return explode_entries(
        ingest.ingest_sparse(spark, table_path(data_dir, "svm_lines"), output_dir)
    )


def ffm_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``label field:index:value`` lines into one row per entry, or one error row per malformed line."""
    output_dir = create_scratch_dir(spark, "field-scan")
    return explode_entries(
        ingest.ingest_sparse(
            spark, table_path(data_dir, "ffm_lines"), output_dir, field_aware=True
        )
    )


def ffm_training_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the account table in FFM text format and read it back as one row per entry."""
    lines = ingest.export_field_file(
        spark,
        table_path(data_dir, "value_train"),
        create_scratch_dir(spark, "field-export"),
    )
    return explode_entries(
        lines.drop("status").withColumn("n_entries", F.size("indexes"))
    )
