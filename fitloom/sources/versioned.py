"""Versioned Parquet tables, where each update adds an immutable, numbered version.

A version is committed only once its marker file exists. A job that fails midway therefore leaves the
previous state readable, and a retry rewrites the same version. Each marker also records the start of
its contiguous range of committed versions, so readers need not check every version directory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom import filesystem
from fitloom.operators.keyed import latest_per_key
from fitloom.sources.tables import write_table

VERSION = "version"
_COMPLETE = "_COMPLETE"
_WHOLE = "_WHOLE"
# After this many change sets the table is compacted into a full snapshot to keep reads fast.
MAX_CHANGE_SETS = 16


@dataclass(frozen=True)
class Versions:
    """Tracks the numbered versions and their commit markers under one directory."""

    spark: SparkSession
    folder: str

    def path(self, version: int) -> str:
        """Return the directory of a version."""
        return f"{self.folder}/{VERSION}={version}"

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return self.is_whole(version) or filesystem.exists(
            self.spark, f"{self.path(version)}/{_COMPLETE}"
        )

    def is_whole(self, version: int) -> bool:
        """Return whether a version is a committed full snapshot, which supersedes all earlier versions."""
        return filesystem.exists(self.spark, f"{self.path(version)}/{_WHOLE}")

    def _run_up_to(self, version: int) -> range:
        """Return the contiguous range of live versions ending at ``version``; empty if it is uncommitted."""
        marker_path = f"{self.path(version)}/{_COMPLETE}"
        if filesystem.exists(self.spark, marker_path):
            return range(
                int(filesystem.read_file(self.spark, marker_path) or version),
                version + 1,
            )
        return range(version, version + 1) if self.is_whole(version) else range(0)

    def commit(self, version: int, whole: bool) -> None:
        """Make a fully written version visible to readers, as a full snapshot if ``whole`` is set."""
        start = version if whole else version - len(self._run_up_to(version - 1))
        filesystem.create_file_atomically(
            self.spark,
            f"{self.path(version)}/{_WHOLE if whole else _COMPLETE}",
            b"%d" % start,
        )

    def live(self, before: int | None = None) -> list[int]:
        """Return the committed versions from the latest full snapshot onwards, in ascending order."""
        live_versions = []
        for version in reversed(
            filesystem.list_partition_values(self.spark, self.folder, VERSION)
        ):
            if (before is None or version < before) and (
                version_range := self._run_up_to(version)
            ):
                live_versions[:0], before = version_range, version_range.start
                if self.is_whole(before):
                    break
        return live_versions

    def next(self) -> int:
        """Return the version number after the latest committed one."""
        return max(self.live(), default=-1) + 1


class VersionedTable:
    """A table that supports append, upsert and replace. Writes are idempotent per version.

    An upsert stores only the changed rows, which are merged on read: rows are deduplicated on ``keys``,
    keeping the one with the highest ``order`` values and breaking ties by latest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.versions = Versions(spark, folder)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = keys
        self.order = order

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the table, optionally limited to the versions in ``[since, before)``."""
        return self._merge(
            [version for version in self.versions.live(before) if version >= since]
        )

    def append(self, rows: DataFrame, version: int) -> DataFrame:
        """Append ``rows`` unchanged and read them back."""
        return self._write(rows, version, whole=False)

    def replace(self, rows: DataFrame, version: int) -> DataFrame:
        """Replace the table's contents with ``rows`` and read them back."""
        return self._write(rows, version, whole=True)

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Insert or update rows. ``changes_df`` must have at most one row per key."""
        previous_versions = self.versions.live(before=version)
        if len(previous_versions) < MAX_CHANGE_SETS:
            self.append(changes_df, version)
        else:
            versioned_df = changes_df.selectExpr("*", f"{version} AS {VERSION}")
            self.replace(
                self._latest(self._scan(previous_versions).unionByName(versioned_df)),
                version,
            )

    def _write(self, rows: DataFrame, version: int, whole: bool) -> DataFrame:
        if not self.versions.has(version):
            write_table(rows, self.versions.path(version))
            self.versions.commit(version, whole)
        return self._merge([version])

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.versions.folder
        )
        return reader.parquet(*map(self.versions.path, versions))

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        return latest_per_key(versioned_df, self.keys, [*self.order, VERSION]).drop(
            VERSION
        )

    def _merge(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], self.schema).limit(0)
        versioned_df = self._scan(versions)
        return (
            self._latest(versioned_df)
            if self.keys and len(versions) > 1
            else versioned_df.drop(VERSION)
        )
