"""One-hot encoding: select low-cardinality features and build an indicator column for each level."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fitloom.functions.arrays import flatten_lists
from fitloom.functions.sql_text import (
    array_of,
    with_split_codegen,
    number,
    quoted,
    string,
)
from fitloom.operators.columns import SENTINEL, add_columns, to_array_column
from fitloom.operators.profiling import (
    FEATURE_INDEX,
    LEVELS_SCHEMA,
    cells,
    fill_null_levels,
    with_feature_names,
)
from fitloom.sources.tables import arrow_table, create_dataframe, write_table

# Exclusive upper bounds: a feature is encoded if 2 < cardinality < limit.
WIDE_CARDINALITY_LIMIT = 20
NARROW_CARDINALITY_LIMIT = 7


def is_encodable(n_levels: Column, bound: int) -> Column:
    """Return whether a feature's cardinality is greater than 2 and less than ``bound``."""
    return (n_levels > 2) & (n_levels < bound)


def partial_level_counts(
    rows: DataFrame, features: Sequence[str], bound: int, fill: bool
) -> DataFrame:
    """Count rows per level within each partition, emitting at most ``bound`` levels per feature.

    A feature with ``bound`` levels in any partition is already too high-cardinality to encode, so
    only its lowest ``bound`` levels are kept. This avoids shuffling near-unique columns.
    Missing values count as the sentinel if ``fill`` is set, and as a single null level otherwise.
    """
    n_features = len(features)
    schema = arrow_table([], LEVELS_SCHEMA).schema
    fill_value = float(SENTINEL) if fill else np.inf

    def count_partition_levels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = [{} for _ in range(n_features)]
        for batch in batches:
            matrix = flatten_lists(batch["values"]).reshape(batch.num_rows, n_features)
            for index, column in enumerate(
                np.where(np.isfinite(matrix), matrix + 0.0, fill_value).T
            ):
                level_counts = counts[index]
                candidates = (
                    column[column <= max(level_counts)]
                    if len(level_counts) == bound
                    else column
                )
                levels, batch_counts = np.unique(candidates, return_counts=True)
                for level, n_rows in zip(
                    levels[:bound].tolist(), batch_counts[:bound].tolist()
                ):
                    level_counts[level] = level_counts.get(level, 0) + n_rows
                counts[index] = dict(sorted(level_counts.items())[:bound])
        levels = [
            {
                FEATURE_INDEX: index,
                "level": None if level == np.inf else level,
                "n_rows": n_rows,
            }
            for index, level_counts in enumerate(counts)
            for level, n_rows in level_counts.items()
        ]
        yield pa.RecordBatch.from_pylist(levels, schema)

    return rows.select(to_array_column(features).alias("values")).mapInArrow(
        count_partition_levels, LEVELS_SCHEMA
    )


def merge_level_counts(partial_counts: DataFrame, bound: int) -> DataFrame:
    """Sum partial level counts and assign a 0-based ``level_no`` in ascending level order.

    Features with fewer than ``bound`` levels keep all of them with exact counts. The rest are truncated
    to ``bound`` levels, which is enough to fail the cardinality check after this or any later merge.
    """
    return (
        partial_counts.groupBy(FEATURE_INDEX, "level")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn(
            "level_no",
            F.row_number().over(Window.partitionBy(FEATURE_INDEX).orderBy("level")),
        )
        .filter(F.col("level_no") <= bound)
        .select(
            FEATURE_INDEX, "level", (F.col("level_no") - 1).alias("level_no"), "n_rows"
        )
    )


def filter_encodable_levels(merged_counts: DataFrame, bound: int) -> DataFrame:
    """Filter merged level counts to the features that pass the cardinality check."""
    n_levels = F.count("*").over(Window.partitionBy(FEATURE_INDEX))
    return (
        merged_counts.withColumn("passes", is_encodable(n_levels, bound))
        .filter("passes")
        .drop("passes")
    )


class Indicator(NamedTuple):
    """A 0/1 indicator column for one level of a feature."""

    feature: str
    level: float
    name: str


@dataclass(frozen=True)
class Vocabulary:
    """One-hot indicators ordered by feature, then ascending level, with fewer than ``bound`` per feature."""

    indicators: tuple[Indicator, ...]

    SCHEMA = "place int, feature string, level double, name string"

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        bound: int = WIDE_CARDINALITY_LIMIT,
        infix: str = "_",
        fill: bool = True,
    ) -> "Vocabulary":
        """Fit the vocabulary in one scan. Unfilled missing values count as a level but get no indicator."""
        return cls.from_levels(
            partial_level_counts(rows, features, bound, fill),
            rows,
            features,
            bound,
            infix,
        )

    @classmethod
    def from_levels(
        cls,
        level_counts: DataFrame,
        rows: DataFrame,
        features: Sequence[str],
        bound: int,
        infix: str,
    ) -> "Vocabulary":
        """Build the vocabulary from precomputed level counts for ``rows``."""
        integer_cols = {
            field.name
            for field in rows.schema
            if isinstance(field.dataType, IntegralType)
        }
        encodable_df = filter_encodable_levels(
            merge_level_counts(level_counts, bound), bound
        ).filter(F.col("level").isNotNull())
        indicators = []
        for index, level in sorted(
            encodable_df.select(FEATURE_INDEX, "level").collect()
        ):
            feature = features[index]
            level_str = (
                str(int(level))
                if feature in integer_cols
                else np.format_float_positional(level, trim="0")
            )
            indicators.append(Indicator(feature, level, f"{feature}{infix}{level_str}"))
        return cls(tuple(indicators))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a saved vocabulary so that new data is encoded with the same columns."""
        rows = sorted(spark.read.schema(cls.SCHEMA).parquet(path).collect())
        return cls(
            tuple(Indicator(row.feature, row.level, row["name"]) for row in rows)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the vocabulary as a table with one row per indicator."""
        rows = [
            (position, *indicator) for position, indicator in enumerate(self.indicators)
        ]
        write_table(create_dataframe(spark, rows, self.SCHEMA).coalesce(1), path)

    @property
    def names(self) -> list[str]:
        """The indicator column names, in order."""
        return [indicator.name for indicator in self.indicators]

    def encode(self, rows: DataFrame, data_type: str = "tinyint") -> DataFrame:
        """Append the indicator columns. Missing and unseen values are encoded as all zeros."""
        return add_columns(
            rows,
            [
                (name, f"CAST({quoted(feature)} <=> {number(level)} AS {data_type})")
                for feature, level, name in self.indicators
            ],
        )

    def _by_feature(self) -> dict[str, list[Indicator]]:
        return {
            feature: list(group)
            for feature, group in groupby(
                self.indicators, lambda indicator: indicator.feature
            )
        }

    def matching_names(self) -> Column:
        """Return the comma-separated names of the indicators that match a row's feature values."""
        return _concat_names(
            f"map({', '.join(f'{number(level)}, {string(name)}' for _, level, name in group)})[double({quoted(feature)})]"
            for feature, group in self._by_feature().items()
        )

    def positive_names(self) -> Column:
        """Return the comma-separated names of an encoded row's positive indicators. Also works after scaling."""
        return _concat_names(
            f"if({quoted(name)} > 0, {string(name)}, NULL)" for name in self.names
        )

    def unseen_levels(self, rows: DataFrame) -> DataFrame:
        """Return (feature, level, n_rows) for unseen levels of encoded features, after filling missing values."""
        by_feature = self._by_feature()
        known_levels_sql = array_of(
            (
                array_of(number(level) for _, level, _ in group)
                for group in by_feature.values()
            ),
            "array<double>",
        )
        counts = (
            fill_null_levels(cells(rows, list(by_feature)))
            .filter(
                f"NOT array_contains(get({known_levels_sql}, {FEATURE_INDEX}), level)"
            )
            .groupBy(FEATURE_INDEX, "level")
            .agg(F.count("*").alias("n_rows"))
        )
        return with_feature_names(counts, list(by_feature))


def _concat_names(name_exprs: Iterable[str]) -> Column:
    return F.expr(
        with_split_codegen(f"concat_ws({', '.join([string(','), *name_exprs])})")
    )
