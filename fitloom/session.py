"""The Spark session used by the command line and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def create_spark_session(
    master: str | None = None, spark_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC, leaving unspecified settings to ``spark-submit``."""
    builder = SparkSession.builder.appName("fitloom")
    if master:
        builder = builder.master(master)
    defaults = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    return builder.config(map={**defaults, **(spark_conf or {})}).getOrCreate()
