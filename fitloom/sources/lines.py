"""Read text files into a table of lines, numbered in file order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fitloom.functions.text import has_content
from fitloom.operators.keyed import join_lookup
from fitloom.workspace import materialize

OK = "ok"
_UNIQUE_IDS_KEY = "numbered_here"
# monotonically_increasing_id() stores the row offset in this many low bits, and the partition id above them.
_ROW_OFFSET_BITS = 33


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin a scan's partitioning so it is the same on every evaluation, even if the cluster scales up in between."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def _compute_split_offsets(raw_df: DataFrame) -> DataFrame:
    """Compute per-split offsets that convert monotonic ids to line ids and, for non-blank lines, row numbers."""
    counts_df = raw_df.groupBy("task", "split", "path", "split_start").agg(
        F.count("*").alias("n_lines"),
        F.count_if(has_content(F.col("line"))).alias("n_filled"),
        F.min("serial").alias("first_serial"),
    )

    def sum_preceding(column_name: str, window: WindowSpec) -> Column:
        return F.sum(column_name).over(window) - F.col(column_name)

    # The windows hold one row per file split, so they are no larger than Spark's own listing of the input.
    global_offset = sum_preceding("n_lines", Window.orderBy("path", "split_start"))
    file_window = Window.partitionBy("path").orderBy("split_start")
    task_window = Window.partitionBy("task").orderBy("first_serial")
    return counts_df.select(
        "task",
        "split",
        "n_lines",
        (global_offset - sum_preceding("n_lines", file_window)).alias("file_id"),
        (global_offset - F.col("first_serial")).alias("id_offset"),
        (
            sum_preceding("n_filled", file_window)
            - sum_preceding("n_filled", task_window)
            + 1
        ).alias("rank_offset"),
    )


def read_lines(spark: SparkSession, path: str, ranked: bool = False) -> DataFrame:
    """Read a text file or a directory of text files as (line_id, file_id, exported_at, line).

    Lines are numbered from 0 across the files in name order, and a file's id is the id of its first
    line. Large files are read in parallel splits. One pass counts each split's lines; a line's id is
    then its offset in its split plus the line counts of preceding splits, so the text is never copied.

    If ``ranked``, blank lines are dropped and the rest get a 1-based ``row_no`` within their file.
    """
    scan_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    raw_df = _with_fixed_splits(scan_df).withColumns(
        {
            "task": F.shiftright("serial", _ROW_OFFSET_BITS),
            "split": F.xxhash64("path", "split_start"),
        }
    )
    offsets_df = materialize(_compute_split_offsets(raw_df), "splits")
    row_number_columns = []
    if ranked:
        raw_df = raw_df.filter(has_content(F.col("line"))).withColumn(
            "place", F.monotonically_increasing_id()
        )
        row_number_columns = [
            (F.col("place") % 2**_ROW_OFFSET_BITS + F.col("rank_offset")).alias(
                "row_no"
            )
        ]
    joined_df = join_lookup(
        raw_df,
        offsets_df,
        ["task", "split"],
        lookup_bytes=F.lit(48),
        n_rows="n_lines",
        salt_by="serial",
    )
    line_id = (F.col("serial") + F.col("id_offset")).alias(
        "line_id", metadata={_UNIQUE_IDS_KEY: True}
    )
    return joined_df.select(
        line_id, "file_id", "exported_at", "line", *row_number_columns
    )


def has_unique_ids(lines_df: DataFrame) -> bool:
    """Check whether the line ids were assigned by ``read_lines``. Stored tables may contain duplicate ids."""
    return _UNIQUE_IDS_KEY in lines_df.schema["line_id"].metadata


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed_df.filter(F.col("status") == OK)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source identifiers, raw text and rejection reason (``status``)."""
    source_columns = [
        name for name in ("line_id", "file_id", "dataset") if name in parsed_df.columns
    ]
    return parsed_df.filter(F.col("status") != OK).select(
        *source_columns, "status", "line"
    )
