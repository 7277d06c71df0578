"""The LIBSVM (``label index:value ...``) and LIBFFM (``label field:index:value ...``) sparse text formats.

Indexes are 0-based and need not be sorted. The first ``#`` on a line starts a comment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numeric import is_finite
from fitloom.functions.text import NUMBER, WHITE_SPACE, matches, to_number
from fitloom.operators.columns import add_columns_with_barrier
from fitloom.sources.lines import OK

# Nine digits always fit a 32-bit integer.
_INDEX_PATTERN = "[0-9]{1,9}+"
# Maps each array column to its column name after exploding.
_ENTRY_COLUMNS = {
    "fields": "field_no",
    "indexes": "feature_index",
    "values": "feature_value",
}


def parse_sparse(lines_df: DataFrame, field_aware: bool = False) -> DataFrame:
    """Add ``status``, ``label`` and the arrays ``indexes``, ``values`` and, if ``field_aware``, ``fields``.

    Blank and comment-only lines are dropped. The status is the first failed check ('bad_label', 'bad_entry',
    'repeated_index'), otherwise 'ok'. The other new columns are null unless the status is 'ok'.
    """

    def extract_array(pattern: str, element_type: str) -> Column:
        return F.regexp_extract_all("_checked", F.lit(pattern)).cast(
            f"array<{element_type}>"
        )

    array_cols = {"fields": extract_array(" ([0-9]++):", "int")} if field_aware else {}
    array_cols["indexes"] = extract_array(
        ":([0-9]++):" if field_aware else " ([0-9]++):", "int"
    )
    array_cols["values"] = extract_array(":([^ :]++)(?!:)", "double")

    entry_pattern = ":".join([_INDEX_PATTERN] * (len(array_cols) - 1) + [NUMBER])
    tokens = F.trim(
        F.regexp_replace(F.substring_index("line", "#", 1), f"[{WHITE_SPACE}]++", " ")
    )
    all_finite = (F.size("values") == 0) | (
        is_finite(F.array_min("values")) & is_finite(F.array_max("values"))
    )
    status = (
        F.when(F.col("label").isNull(), "bad_label")
        .when(F.col("values").isNull() | ~all_finite, "bad_entry")
        .when(F.size(F.array_distinct("indexes")) < F.size("indexes"), "repeated_index")
        .otherwise(OK)
    )
    parsed_df = (
        lines_df.filter(F.col("line").rlike(rf"\A[{WHITE_SPACE}]*+[^#]"))
        .withColumn("_tokens", tokens)
        .withColumn(
            "_checked",
            F.when(
                matches(F.col("_tokens"), f"{NUMBER}(?: {entry_pattern})*+"),
                F.col("_tokens"),
            ),
        )
        .withColumns(
            {"label": to_number(F.substring_index("_tokens", " ", 1)), **array_cols}
        )
    )
    output_cols = [
        F.when(F.col("status") == OK, F.col(name)).alias(name)
        for name in ("label", *array_cols)
    ]
    return add_columns_with_barrier(parsed_df, status=status).select(
        *lines_df.columns, "status", *output_cols
    )


def explode_entries(parsed_df: DataFrame) -> DataFrame:
    """Explode to one row per entry with a 1-based ``entry_no``. A line without entries yields one row numbered 0."""
    array_cols = [name for name in _ENTRY_COLUMNS if name in parsed_df.columns]
    passthrough_cols = [
        name for name in parsed_df.columns if name not in (*array_cols, "line")
    ]
    return parsed_df.select(
        *passthrough_cols,
        F.posexplode_outer(F.arrays_zip(*array_cols)).alias("place", "entry"),
    ).select(
        *passthrough_cols,
        F.coalesce(F.col("place") + 1, F.lit(0)).alias("entry_no"),
        *[F.col("entry")[name].alias(_ENTRY_COLUMNS[name]) for name in array_cols],
    )


def with_fields(sparse_df: DataFrame, columns_per_field: int) -> DataFrame:
    """Add ``fields`` by bucketing every ``columns_per_field`` consecutive indexes into one field."""
    return sparse_df.withColumn(
        "fields",
        F.expr(f"transform(indexes, index -> int(index div {columns_per_field}))"),
    )


def format_libffm_line(label: Column) -> Column:
    """Format ``fields``, ``indexes`` and ``values`` as a LIBFFM line whose doubles round-trip exactly."""
    entries = F.transform(
        F.arrays_zip("fields", "indexes", "values"),
        lambda entry: F.concat_ws(
            ":", entry["fields"], entry["indexes"], entry["values"]
        ),
    )
    return F.concat_ws(" ", label.cast("string"), entries)
