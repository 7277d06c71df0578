"""Parquet I/O for the standard input tables, job outputs and small auxiliary tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom import filesystem

# The claims tables are intentionally omitted: their feature columns are inferred from the files.
SCHEMAS = {
    "digit_train": "file_pos bigint, label int, pixels array<int>",
    "digit_test": "file_pos bigint, pixels array<int>",
    "value_train": "id string, target double, features array<double>",
    "value_test": "id bigint, features array<double>",
    "csv_lines": "line_id bigint, file_id bigint, feed string, exported_at timestamp, line string",
    "svm_lines": "line_id bigint, dataset string, line string",
    "ffm_lines": "line_id bigint, line string",
    "cost_log": (
        "log_id bigint, run_id bigint, model string, step bigint, metric string, reading double, logged_at timestamp"
    ),
    "model_saves": (
        "save_id bigint, model string, step bigint, finished_at timestamp, "
        "inputs array<struct<feature: string, level: double>>"
    ),
    "model_weights": "save_id bigint, tensor string, row_no int, col_no int, weight double",
    "tree_nodes": "save_id bigint, tree_no int, node_no int, feature_index int, threshold double, leaf_value double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def quarantine(rows: DataFrame, reason: Column, path: str) -> DataFrame:
    """Write rows with a non-null ``reason`` to a quarantine table, with all their columns plus the reason."""
    return write_table(
        rows.withColumn("reason", reason).where(F.col("reason").isNotNull()), path
    )


def union_labelled(label: str, **named_dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and storing each one's keyword in the column ``label``."""
    result_df, *remaining_dfs = [
        df.select(F.lit(name).alias(label), "*") for name, df in named_dfs.items()
    ]
    for other_df in remaining_dfs:
        result_df = result_df.unionByName(other_df, allowMissingColumns=True)
    return result_df


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from in-memory rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, such as one row per training step."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_small_file(spark: SparkSession, table: pa.Table, path: str) -> None:
    """Write an Arrow table as a single Parquet file, avoiding the overhead of a Spark job."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    filesystem.create_file_atomically(spark, path, buffer.getvalue().to_pybytes())
