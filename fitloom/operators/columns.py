"""Select feature columns and assemble them into model inputs.

Models accept two layouts. *Dense* rows have a ``features`` array. *Sparse* rows have
``indexes`` and ``values`` arrays, and omitted indexes are treated as 0.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, NumericType

from fitloom.functions.arrays import SLICE_BYTES, derive_columns, to_matrix
from fitloom.functions.sql_text import array_of, finite_or, with_split_codegen, quoted

SENTINEL = -1
NON_FEATURE_COLUMNS = ("id", "target")
BINARY_MARKER = "_bin"
FEATURE_NAMES_KEY = "feature_names"
# Approximate number of computed columns at which a projection no longer fits in one compiled method.
WIDE_PROJECTION_THRESHOLD = 48


def feature_columns(
    df: DataFrame, roles: Sequence[str | int] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return all columns except those listed in ``roles`` by name or position. The returned columns must be numeric."""
    excluded_cols = {
        df.columns[role] if isinstance(role, int) else role for role in roles
    }
    fields = [field for field in df.schema if field.name not in excluded_cols]
    non_numeric_cols = [
        field.name for field in fields if not isinstance(field.dataType, NumericType)
    ]
    if non_numeric_cols:
        raise TypeError(
            f"feature columns must be numeric: {', '.join(non_numeric_cols)}"
        )
    return [field.name for field in fields]


def shared_features(train_df: DataFrame, test_df: DataFrame) -> list[str]:
    """Return the training feature columns, validating that the test data has exactly the same set."""
    features = feature_columns(train_df)
    unmatched_cols = set(features) ^ set(feature_columns(test_df))
    if unmatched_cols:
        raise ValueError(
            f"features found in only one table: {', '.join(sorted(unmatched_cols))}"
        )
    return features


def non_binary_features(features: Sequence[str]) -> list[str]:
    """Return the features whose names do not mark them as binary flags."""
    return [name for name in features if BINARY_MARKER not in name]


def _alias_expressions(expressions: Sequence[tuple[str, str]]) -> dict[str, str]:
    if len(expressions) >= WIDE_PROJECTION_THRESHOLD:
        (name, expression), *rest = expressions
        expressions = [(name, with_split_codegen(expression)), *rest]
    return {name: f"{expression} AS {quoted(name)}" for name, expression in expressions}


def add_columns(df: DataFrame, expressions: Sequence[tuple[str, str]]) -> DataFrame:
    """Append columns from (name, SQL) pairs in one projection, raising ``ValueError`` on a name collision."""
    existing_names = {name.lower() for name in df.columns}
    for name, _ in expressions:
        if name.lower() in existing_names:
            raise ValueError(f"derived column {name} collides with another column")
        existing_names.add(name.lower())
    return df.selectExpr("*", *_alias_expressions(expressions).values())


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in one projection, preserving column order."""
    missing_cols = set(expressions) - set(df.columns)
    if missing_cols:
        raise ValueError(
            f"the table lacks the columns {', '.join(sorted(missing_cols))}"
        )
    replacements = _alias_expressions(
        [
            (name, expression)
            for name, expression in expressions.items()
            if expression != quoted(name)
        ]
    )
    return df.selectExpr(*[replacements.get(name, quoted(name)) for name in df.columns])


def add_columns_with_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Append expensive columns behind an optimizer barrier so downstream filters do not recompute them.

    Predicate pushdown inlines a projected expression into every filter on it, but never inlines generator output.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def to_array_column(
    column_names: Sequence[str], element_type: str = "double"
) -> Column:
    """Combine the named columns into one array column, preserving nulls."""
    return F.expr(array_of(map(quoted, column_names), element_type))


def feature_vector(df: DataFrame, features: Sequence[str]) -> Column:
    """Build the dense ``features`` column with feature names in its metadata. Missing values become the sentinel."""
    dtypes = dict(df.dtypes)
    # Casting before filling missing values generates less code than casting afterwards.
    vector = F.expr(
        array_of(
            finite_or(f"double({quoted(name)})", str(SENTINEL), dtypes[name])
            for name in features
        )
    )
    return vector.alias("features", metadata={FEATURE_NAMES_KEY: list(features)})


def feature_names(df: DataFrame) -> list[str] | None:
    """Return the source column names from the ``features`` column metadata, or None if unavailable."""
    return (
        df.schema["features"].metadata.get(FEATURE_NAMES_KEY)
        if "features" in df.columns
        else None
    )


def to_sparse(df: DataFrame, width: int) -> DataFrame:
    """Convert dense rows of the given width to the sparse layout, keeping only finite, non-zero values."""

    def sparsify_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        flat_values = to_matrix(batch["features"], width).ravel()
        nonzero_idx = np.flatnonzero(flat_values != 0)
        offsets = np.searchsorted(
            nonzero_idx, np.arange(batch.num_rows + 1) * width
        ).astype(np.int32)
        indexes = (nonzero_idx % width).astype(np.int32)
        values = flat_values[nonzero_idx].astype(np.float64)
        return [
            pa.ListArray.from_arrays(offsets, elements)
            for elements in (indexes, values)
        ]

    output_types = {
        "indexes": ArrayType(IntegerType()),
        "values": ArrayType(DoubleType()),
    }
    return derive_columns(df, ["features"], output_types, sparsify_batch, SLICE_BYTES)


def layout_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns that hold the DataFrame's dense or sparse features."""
    return ["features"] if "features" in df.columns else ["indexes", "values"]
