"""Loaders for job inputs, which are either Parquet tables or raw text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.datasets import claims
from fitloom.functions.sql_text import quoted
from fitloom.functions.text import to_integer, trim_fields
from fitloom.operators.ordering import head
from fitloom.sources.delimited import (
    get_first_lines,
    join_file_metadata,
    filter_non_blank,
    parse_accounts,
    parse_headed,
    parse_images,
)
from fitloom.sources.lines import OK, accepted, read_lines, get_rejected_lines
from fitloom.sources.tables import write_table
from fitloom.workspace import materialize, create_scratch_dir

PARQUET = "parquet"
TEXT_FORMATS = ("csv", "text")


def is_table_format(file_format: str) -> bool:
    """Return True for Parquet and False for text formats; raise ``ValueError`` for any other format."""
    if file_format != PARQUET and file_format not in TEXT_FORMATS:
        raise ValueError(
            f"unknown file format {file_format!r}; use one of {(PARQUET, *TEXT_FORMATS)}"
        )
    return file_format == PARQUET


def read_csv(
    spark: SparkSession, path: str, header: bool = False, n_rows: int | None = None
) -> DataFrame:
    """Read CSV files that share a layout, inferring the schema and prepending a ``file_pos`` increasing in file order.

    Without a header the columns are named by position. ``n_rows`` limits the result to the first rows.
    """
    schema = spark.read.csv(
        path, header=header, inferSchema=True, enforceSchema=not header, nullValue="NA"
    ).schema
    lines_df = filter_non_blank(read_lines(spark, path))
    if header:
        headers_df = materialize(get_first_lines(lines_df).drop("header"), "headers")
        lines_df = join_file_metadata(lines_df, headers_df).filter(
            "line_id > header_id"
        )
    if n_rows is not None:
        lines_df = head(lines_df, "line_id", n_rows)
    parsed_row = F.from_csv(
        F.rtrim("line", F.lit("\r")), schema.toDDL(), {"nullValue": "NA"}
    )
    column_names = schema.names if header else map(str, range(len(schema)))
    return (
        lines_df.withColumn("row", parsed_row)
        .select("line_id", "row.*")
        .toDF("file_pos", *column_names)
    )


def load_lines(
    spark: SparkSession, path: str, file_format: str, **filters: str
) -> DataFrame:
    """Load lines from text files or a table. ``filters`` apply to existing columns; the rest are added as literals."""
    if not is_table_format(file_format):
        return read_lines(spark, path).withColumns(
            {name: F.lit(value) for name, value in filters.items()}
        )
    lines_df = spark.read.parquet(path).withMetadata("line_id", {})
    for name, value in filters.items():
        lines_df = (
            lines_df.filter(F.col(name) == value)
            if name in lines_df.columns
            else lines_df.withColumn(name, F.lit(value))
        )
    return lines_df


def stage_parsed(
    parsed_df: DataFrame, quarantine_path: str, staging_path: str | None = None
) -> DataFrame:
    """Stage parsed rows in ``staging_path`` or scratch space so parsing runs once, and quarantine rejected lines.

    The table is partitioned by status, so ``status=ok`` serves as the table of accepted rows and only rejected
    rows are copied. Returns all parsed rows without their raw text.
    """
    spark = parsed_df.sparkSession
    staging_path = (
        staging_path or f"{create_scratch_dir(parsed_df.sparkSession, 'parsed')}/rows"
    )
    output_df = parsed_df.withColumn(
        "line", F.when(F.col("status") != OK, F.col("line"))
    )
    output_df.write.partitionBy("status").option(
        "partitionOverwriteMode", "static"
    ).parquet(staging_path, mode="overwrite")
    staged_df = (
        spark.read.schema(output_df.schema)
        .parquet(staging_path)
        .selectExpr(*map(quoted, output_df.columns))
    )
    write_table(get_rejected_lines(staged_df), quarantine_path)
    return staged_df.drop("line")


def load_claims(
    spark: SparkSession, path: str, file_format: str, quarantine_path: str
) -> DataFrame:
    """Load policies from a table or from CSV files, where the first file's header defines the columns.

    Columns of the standard claims table keep their types; any other is read as a double.
    """
    if is_table_format(file_format):
        return claims.read(spark, path)
    lines_df = read_lines(spark, path)
    first_file = get_first_lines(lines_df).orderBy("header_id").first()
    if first_file is None or claims.ID not in first_file.header:
        raise ValueError(
            f"{path} does not start with a header that names the column {claims.ID!r}"
        )
    column_types = {
        name: claims.COLUMN_TYPES.get(name, "double")
        for name in [claims.ID, *first_file.header]
    }
    parsed_df = stage_parsed(parse_headed(lines_df, column_types), quarantine_path)
    return accepted(parsed_df).drop(*lines_df.columns, "status")


def load_digits(
    spark: SparkSession,
    path: str,
    file_format: str,
    quarantine_path: str,
    labelled: bool,
) -> DataFrame:
    """Load images from a table or from headerless CSV files. Rejected lines are kept with null pixels."""
    if is_table_format(file_format):
        return spark.read.parquet(path)
    parsed_df = stage_parsed(
        parse_images(filter_non_blank(read_lines(spark, path)), labelled),
        quarantine_path,
    )
    return parsed_df.select(
        F.col("line_id").alias("file_pos"), *(["label"] if labelled else []), "pixels"
    )


def load_accounts(
    spark: SparkSession,
    path: str,
    file_format: str,
    quarantine_path: str,
    labelled: bool = True,
) -> DataFrame:
    """Load accounts from a table or from CSV files with a header: id, target if ``labelled``, and the features.

    Unlabelled accounts have integer ids. A rejected line that starts with such an id is kept with null features.
    """
    if is_table_format(file_format):
        return spark.read.parquet(path)
    lines_df = read_lines(spark, path)
    parsed_df = parse_accounts(
        lines_df, materialize(get_first_lines(lines_df), "headers"), labelled=labelled
    )
    if labelled:
        return accepted(stage_parsed(parsed_df, quarantine_path)).select(
            "id", "target", "features"
        )
    parsed_df = parsed_df.withColumn(
        "id", to_integer(trim_fields(F.substring_index("line", ",", 1)))
    )
    parsed_df = parsed_df.withColumn(
        "status", F.expr(f"if(status = '{OK}' AND id IS NULL, 'no_id', status)")
    )
    return (
        stage_parsed(parsed_df, quarantine_path)
        .filter("id IS NOT NULL")
        .select("id", "features")
    )
