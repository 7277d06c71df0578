"""The training log: a Parquet table with one row per run, step and metric."""

import secrets
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom import filesystem
from fitloom.sources.tables import (
    SCHEMAS,
    arrow_table,
    create_dataframe,
    write_small_file,
)

# step -> metric name -> value
MetricsByStep = Mapping[int, Mapping[str, float]]


class RunLog:
    """Appends one training run's metrics to a log directory that multiple runs can share."""

    def __init__(
        self, spark: SparkSession, log_dir: str, model: str, run_id: int | None = None
    ):
        self.spark = spark
        self.folder = log_dir
        self.model = model
        self.run_id = secrets.randbits(62) if run_id is None else run_id

    @classmethod
    def continued(cls, spark: SparkSession, log_dir: str, model: str) -> "RunLog":
        """Open a log that keeps its run id across restarts. The directory must not be shared with other runs."""
        run_ids = [
            int(name.split("-")[1])
            for name in filesystem.list_child_names(spark, log_dir)
            if name.startswith("run-")
        ]
        return cls(spark, log_dir, model, min(run_ids, default=None))

    def write(self, metrics_by_step: MetricsByStep) -> None:
        """Write the metrics as one file. Idempotent if a restarted run repeats the same step range."""
        if not metrics_by_step:
            return
        path = f"{self.folder}/run-{self.run_id}-steps-{min(metrics_by_step)}-{max(metrics_by_step)}.parquet"
        if filesystem.exists(self.spark, path):
            return
        now = datetime.now(UTC)
        rows = [
            (secrets.randbits(62), self.run_id, self.model, step, metric, value, now)
            for step, metrics in metrics_by_step.items()
            for metric, value in metrics.items()
        ]
        write_small_file(self.spark, arrow_table(rows, SCHEMAS["cost_log"]), path)

    def read(self) -> DataFrame:
        """Return the log entries for this run."""
        if not filesystem.exists(self.spark, self.folder):
            return create_dataframe(self.spark, [], SCHEMAS["cost_log"])
        return (
            self.spark.read.schema(SCHEMAS["cost_log"])
            .parquet(self.folder)
            .filter(F.col("run_id") == self.run_id)
        )
