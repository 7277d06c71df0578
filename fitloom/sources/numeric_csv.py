"""Parse numeric CSV files with any number of columns, inferring the columns from the files.

Columns are matched by name, or by position in files without a header. Features are ordered by name, so aligning a
file's columns only requires sorting its header once.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.text import NUMBER_OR_EMPTY, to_number
from fitloom.operators.columns import SENTINEL, add_columns_with_barrier
from fitloom.sources.delimited import (
    all_cells_match,
    deduplicate_lines,
    get_first_lines,
    join_file_metadata,
    split_cells,
)
from fitloom.sources.lines import OK
from fitloom.workspace import materialize


@dataclass(frozen=True)
class ColumnRoles:
    """CSV options: whether files have a header, and the names of the label and id columns.

    Without a header, columns are named by their 0-based position. The id column is optional.
    """

    header: bool = True
    label_column: str = "target"
    id_column: str = "id"

    def inputs_among(self, names: Sequence[str]) -> list[str]:
        """Return the feature column names, excluding the label and id columns."""
        return [
            name for name in names if name not in (self.label_column, self.id_column)
        ]


def _has_duplicate_names() -> Column:
    return F.size(F.array_distinct("names")) < F.size("names")


def _names_equal(names: Column, expected: Sequence[str]) -> Column:
    """Check that ``names`` equals ``expected``. Comparing joined strings is safe because no name contains a comma."""
    return (F.size(names) == len(expected)) & (
        F.array_join(names, ",") == ",".join(expected)
    )


class NumericFiles:
    """Raw CSV lines together with the column names of each source file.

    Parsing adds a ``status`` to every data line, plus ``id``, ``label`` and ``features`` if it is 'ok'. The status is
    the first failed check: 'repeated_names' or 'other_columns' (both file-level), 'bad_width', 'bad_label', then
    'bad_cell' if a feature is neither numeric nor empty. Empty features are filled with the sentinel value.
    """

    def __init__(self, lines: DataFrame, roles: ColumnRoles):
        self.lines = lines.select("line_id", "file_id", "line")
        self.roles = roles
        names = (
            F.col("header")
            if roles.header
            else F.transform("header", lambda _, pos: pos.cast("string"))
        )
        sorted_cols = F.sort_array(
            F.transform(
                "names", lambda name, pos: F.struct(name.alias("name"), pos.alias("at"))
            )
        )
        feature_cols = F.filter(
            sorted_cols,
            lambda column: ~column["name"].isin(roles.label_column, roles.id_column),
        )
        files_df = (
            get_first_lines(self.lines)
            .withColumn("names", names)
            .withColumn("inputs", feature_cols)
        )
        self.files = materialize(files_df.drop("header"), "headers")

    def commonest_names(self) -> list[str]:
        """Return the most common sorted column set among files without duplicate names; break ties by lowest file id."""
        grouped = self.files.filter(~_has_duplicate_names()).groupBy(
            F.sort_array("names").alias("names")
        )
        counts_df = grouped.agg(
            F.count("*").alias("n_files"), F.min("file_id").alias("first_file")
        )
        most_common = counts_df.orderBy(F.desc("n_files"), "first_file").first()
        return most_common.names if most_common else []

    def parse_labelled(
        self, names: Sequence[str], is_valid_label: Callable[[Column], Column]
    ) -> DataFrame:
        """Parse files whose sorted columns equal ``names``. Labels must be numeric and satisfy ``is_valid_label``."""
        return self._parse(
            _names_equal(F.sort_array("names"), names), is_valid_label(F.col("label"))
        )

    def parse_inputs(self, feature_names: Sequence[str]) -> DataFrame:
        """Parse files whose sorted feature columns equal ``feature_names``. Labels are optional."""
        return self._parse(
            _names_equal(F.col("inputs.name"), feature_names), F.lit(True)
        )

    def _parse(self, schema_matches: Column, is_valid_label: Column) -> DataFrame:
        layouts_df = self.files.select(
            "file_id",
            "header_id",
            "n_lines",
            F.size("names").alias("width"),
            F.col("inputs.at").alias("places"),
            (F.array_position("names", self.roles.label_column) - 1)
            .cast("int")
            .alias("label_place"),
            (F.array_position("names", self.roles.id_column) - 1)
            .cast("int")
            .alias("id_place"),
            F.when(_has_duplicate_names(), "repeated_names")
            .when(~schema_matches, "other_columns")
            .alias("fault"),
        )
        # Keep the header line of a rejected file so that it is reported as rejected too.
        is_data = (
            (F.col("line_id") > F.col("header_id"))
            | F.col("fault").isNotNull()
            | F.lit(not self.roles.header)
        )
        data_df = join_file_metadata(deduplicate_lines(self.lines), layouts_df).filter(
            is_data
        )

        raw_features = F.transform("places", lambda pos: F.get("cells", pos))
        # Replace missing values (empty, NA, NaN) with the sentinel so that a single cast converts the whole line.
        filled = F.regexp_replace(
            "text", "(?<![^,])(?:NaN|NA)?+(?![^,])", str(SENTINEL)
        )
        numbers = F.when(
            all_cells_match(F.col("text"), NUMBER_OR_EMPTY),
            F.split(filled, ",").cast("array<double>"),
        )
        df = add_columns_with_barrier(data_df, cells=split_cells(F.col("line")))
        df = add_columns_with_barrier(
            df,
            text=F.array_join(raw_features, ","),
            label=to_number(F.get("cells", "label_place")),
        )
        df = add_columns_with_barrier(
            df, features=F.slice(numbers, 1, F.size("places"))
        )

        has_overflow = F.array_contains("features", math.inf) | F.array_contains(
            "features", -math.inf
        )
        status = (
            F.when(F.col("fault").isNotNull(), F.col("fault"))
            .when(F.size("cells") != F.col("width"), "bad_width")
            .when(~is_valid_label.eqNullSafe(True), "bad_label")
            .when(F.col("features").isNull() | has_overflow, "bad_cell")
            .otherwise(OK)
        )
        values = {
            "id": F.get("cells", "id_place"),
            "label": F.col("label"),
            "features": F.col("features"),
        }
        output_cols = [
            F.when(F.col("status") == OK, value).alias(name)
            for name, value in values.items()
        ]
        return add_columns_with_barrier(df, status=status).select(
            *self.lines.columns, "status", *output_cols
        )
