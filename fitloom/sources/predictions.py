"""Write predictions as CSV with a header, sorted by id, overwriting any previous output.

Each output is a directory of part files. Every part has a header, and reading the parts by name preserves id order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.workspace import cached


def _write_sorted(df: DataFrame, path: str) -> DataFrame:
    # A global sort scans its input twice, first to sample ids for range partitioning. Cache to avoid scoring twice.
    with cached(df):
        df.orderBy(df.columns[0]).write.csv(path, mode="overwrite", header=True)
    return df.sparkSession.read.csv(
        path, schema=df.schema, header=True, enforceSchema=False
    )


def write_probabilities(scored_df: DataFrame, path: str) -> DataFrame:
    """Write ``id,target`` with ``probability`` rounded half up to five decimals, and read the output back."""
    formatted = F.col("probability").cast("decimal(6, 5)").cast("string")
    return _write_sorted(scored_df.select("id", formatted.alias("target")), path)


def write_regression_predictions(scored_df: DataFrame, path: str) -> DataFrame:
    """Write ``id,target`` with ``prediction`` at full precision (empty if null), and read the output back."""
    return _write_sorted(
        scored_df.select("id", F.col("prediction").alias("target")), path
    )


def write_class_predictions(scored_df: DataFrame, path: str) -> DataFrame:
    """Write ``ImageId,Label`` from ``image_id`` and ``predicted``, and read the file back."""
    return _write_sorted(
        scored_df.select(
            F.col("image_id").alias("ImageId"), F.col("predicted").alias("Label")
        ),
        path,
    )
