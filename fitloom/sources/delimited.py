"""Parsers for raw CSV lines.

The input is a table of lines: (line_id, file_id, line), plus any extra columns, which pass through.
Quoting is not supported. Unlike Spark's CSV reader, these parsers match columns by each file's own header
and report why a line was rejected: every line gets a ``status``, and parsed values only if it is 'ok'.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.datasets import accounts, digits
from fitloom.functions.numeric import has_null
from fitloom.functions.sql_text import FLOATING_TYPES, array_of, quoted, string
from fitloom.functions.text import (
    NULL_MARKERS,
    INTEGER,
    NUMBER_OR_EMPTY,
    has_content,
    matches,
    to_integer,
    to_number,
    trim_fields,
)
from fitloom.operators.columns import add_columns_with_barrier
from fitloom.operators.keyed import join_lookup, latest_per_key
from fitloom.operators.ordering import (
    running_totals,
    estimate_bucket_bounds,
    with_range_buckets,
)
from fitloom.sources.lines import OK, has_unique_ids
from fitloom.workspace import materialize, spread

# Column types from narrowest to widest; a column gets the widest that any of its cells needs.
INFERRED_TYPES = ("empty", "bigint", "double", "string")


def filter_non_blank(lines_df: DataFrame) -> DataFrame:
    """Drop empty and whitespace-only lines."""
    return lines_df.filter(has_content(F.col("line")))


def split_cells(line: Column) -> Column:
    """Split a line into trimmed cells."""
    return F.split(trim_fields(line), ",")


def _cell_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","))) + 1


def all_cells_match(text: Column, pattern: str) -> Column:
    """Check whether every cell of a trimmed line matches ``pattern``."""
    return matches(text, f"{pattern}(?:,{pattern})*+")


def _if_ok(value: Column) -> Column:
    return F.when(F.col("status") == OK, value)


def get_first_lines(
    lines_df: DataFrame, file_key: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return each file's ``n_lines`` and the id (``header_id``) and cells (``header``) of its first non-blank line."""
    return (
        filter_non_blank(lines_df)
        .groupBy(*file_key)
        .agg(
            F.min("line_id").alias("header_id"),
            split_cells(F.min_by("line", "line_id")).alias("header"),
            F.count("*").alias("n_lines"),
        )
    )


def join_file_metadata(
    df: DataFrame, file_metadata_df: DataFrame, file_key: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Join materialized per-file metadata, handling both large file counts and skewed file sizes."""
    return join_lookup(
        df,
        file_metadata_df,
        file_key,
        # In memory a row takes up to four times the length of its JSON form.
        lookup_bytes=4 * F.octet_length(F.to_json(F.struct("*"))),
        n_rows="n_lines",
        salt_by="line_id",
    )


def deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Drop blank and duplicate lines and repartition for parsing. Lines from ``read_lines`` skip the shuffle."""
    return (
        filter_non_blank(lines_df)
        if has_unique_ids(lines_df)
        else spread(filter_non_blank(lines_df).distinct())
    )


def resolve_header_layouts(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's ``header_id``, ``n_lines`` and the header positions (``places``) of ``columns``.

    ``places`` is null unless the header contains exactly those columns, each once, in any order.
    """
    names = F.expr(array_of(map(string, columns), "string"))
    positions = F.transform(
        names, lambda name: (F.array_position("header", name) - 1).cast("int")
    )
    is_valid_header = (F.size("header") == len(columns)) & (F.array_min(positions) >= 0)
    return (
        get_first_lines(lines_df)
        .withColumn("places", F.when(is_valid_header, positions))
        .drop("header")
    )


def parse_with_layouts(
    lines_df: DataFrame, layouts_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Parse deduplicated lines using the materialized output of ``resolve_header_layouts``; see ``parse_headed``."""
    schema = ", ".join(
        [
            *(
                f"{quoted(name)} {data_type}"
                for name, data_type in column_types.items()
            ),
            "_misfit string",
        ]
    )
    abs_exprs = [
        f"abs(_row.{quoted(name)})"
        for name, data_type in column_types.items()
        if data_type in FLOATING_TYPES
    ]
    has_overflow = F.expr(f"array_contains({array_of(abs_exprs)}, double('inf'))")
    key = F.col("_row")[next(iter(column_types))]
    status = (
        F.when(F.col("places").isNull(), "bad_header")
        .when(_cell_count(F.col("_text")) != len(column_types), "bad_width")
        .when(
            key.isNull() | F.col("_row._misfit").isNotNull() | has_overflow, "bad_cell"
        )
        .otherwise(OK)
    )

    # Validate the cells as plain numbers and put them in schema order, then let Spark's CSV parser cast them.
    without_null_markers = F.replace(F.replace("_text", F.lit("NaN")), F.lit("NA"))
    is_in_order = F.col("places") == F.sequence(F.lit(0), F.lit(len(column_types) - 1))
    reordered_text = F.array_join(
        F.transform("places", lambda position: F.get("_cells", position)), ","
    )
    csv_text = F.when(F.col("_cells").isNull(), F.col("_numeric")).otherwise(
        reordered_text
    )
    parsed_df = (
        join_file_metadata(lines_df, layouts_df)
        .filter(F.col("line_id") > F.col("header_id"))
        .withColumn("_text", trim_fields(F.col("line")))
        .withColumn(
            "_numeric",
            F.when(
                all_cells_match(F.col("_text"), NUMBER_OR_EMPTY), without_null_markers
            ),
        )
        .withColumn("_cells", F.when(~is_in_order, F.split("_numeric", ",")))
        .withColumn(
            "_row",
            F.from_csv(csv_text, schema, {"columnNameOfCorruptRecord": "_misfit"}),
        )
    )
    validated_df = add_columns_with_barrier(parsed_df, status=status).withColumn(
        "_row", _if_ok(F.col("_row"))
    )
    return validated_df.select(*lines_df.columns, "status", "_row.*").drop("_misfit")


def parse_headed(lines_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Parse each line after its file's header into a ``status`` and typed numeric columns.

    The first failing check sets the status: 'bad_header' if the header does not contain exactly these
    columns, 'bad_width', then 'bad_cell' if a cell is invalid for its type or the first column is empty.
    """
    layouts_df = materialize(
        resolve_header_layouts(lines_df, list(column_types)), "headers"
    )
    return parse_with_layouts(deduplicate_lines(lines_df), layouts_df, column_types)


def with_row_numbers(lines_df: DataFrame) -> DataFrame:
    """Deduplicate the non-blank lines and add a 1-based ``row_no`` within each file.

    Row numbers are computed from the ids alone. The text is shuffled once, for both deduplication and the join.
    """
    ids_df = with_range_buckets(
        filter_non_blank(lines_df).select("file_id", "line_id").distinct(),
        "line_id",
        estimate_bucket_bounds(lines_df, "line_id"),
    )
    row_numbers_df = running_totals(
        ids_df, ["file_id"], ["line_id"], {"row_no": F.lit(1)}
    ).drop("file_id")
    return latest_per_key(filter_non_blank(lines_df), ["line_id"], ["file_id"]).join(
        row_numbers_df.hint("merge"), "line_id"
    )


def parse_images(lines_df: DataFrame, labelled: bool = True) -> DataFrame:
    """Add ``status``, ``label`` and ``pixels`` to headerless digit lines. Supports streaming DataFrames.

    The first failing check sets the status: 'bad_width', 'bad_cell' unless all cells are integers,
    then 'bad_range' for an out-of-range label or pixel value. Test files have no label cell.
    """
    first_pixel_position = 2 if labelled else 1
    label = F.get("_numbers", 0) if labelled else F.lit(None)
    pixels = F.slice("_numbers", first_pixel_position, digits.N_PIXELS)
    is_out_of_range = (F.array_min("_numbers") < 0) | (
        F.array_max("_numbers") > digits.MAX_PIXEL_VALUE
    )
    status = (
        F.when(
            F.size("_cells") != digits.N_PIXELS + first_pixel_position - 1, "bad_width"
        )
        .when(F.col("_numbers").isNull() | has_null(F.col("_numbers")), "bad_cell")
        .when(is_out_of_range | (label >= digits.N_CLASSES), "bad_range")
        .otherwise(OK)
    )
    numbers = F.when(
        all_cells_match(F.col("_text"), INTEGER),
        F.col("_cells").try_cast("array<bigint>"),
    )
    parsed_df = (
        lines_df.withColumn("_text", trim_fields(F.col("line")))
        .withColumn("_cells", F.split("_text", ","))
        .withColumn("_numbers", numbers)
    )
    return add_columns_with_barrier(parsed_df, status=status).select(
        *lines_df.columns,
        "status",
        _if_ok(label.cast("int")).alias("label"),
        _if_ok(pixels.cast("array<int>")).alias("pixels"),
    )


def parse_accounts(
    lines_df: DataFrame,
    headers_df: DataFrame,
    n_features: int = accounts.N_FEATURES,
    labelled: bool = True,
) -> DataFrame:
    """Add ``status``, ``id``, ``target`` and ``features`` to wide account lines, given ``get_first_lines`` output.

    Valid header lines are dropped. If a header has the wrong column count, or 'target' is not its second
    column, every line of the file is 'bad_header'. Other rejection reasons are 'bad_width', 'no_id' and 'bad_cell'.
    Empty cells become null. Unless ``labelled``, files have no target column and the target is null.
    """
    n_numeric_columns = n_features + labelled
    is_valid_header = (F.size("header") == n_numeric_columns + 1) & (
        F.get("header", 1).eqNullSafe(accounts.TARGET) == labelled
    )
    file_metadata_df = headers_df.withColumn("good_header", is_valid_header).drop(
        "header"
    )

    text_after_id = F.substring("_text", F.length("id") + 1, F.length("_text"))
    # Normalize all null markers to NaN so that a single cast converts the whole line.
    normalized_text = F.regexp_replace(text_after_id, ",(?:NA)?+(?![^,])", ",NaN")
    numbers = F.slice(F.split(normalized_text, ","), 2, n_numeric_columns).cast(
        "array<double>"
    )
    has_overflow = F.array_contains("_numbers", math.inf) | F.array_contains(
        "_numbers", -math.inf
    )
    status = (
        F.when(~F.col("good_header"), "bad_header")
        .when(_cell_count(F.col("_text")) != n_numeric_columns + 1, "bad_width")
        .when(F.col("id").isin(*NULL_MARKERS), "no_id")
        .when(F.col("_numbers").isNull() | has_overflow, "bad_cell")
        .otherwise(OK)
    )
    parsed_df = (
        join_file_metadata(deduplicate_lines(lines_df), file_metadata_df)
        .filter((F.col("line_id") > F.col("header_id")) | ~F.col("good_header"))
        .withColumn("_text", trim_fields(F.col("line")))
        .withColumn("id", F.substring_index("_text", ",", 1))
        .withColumn(
            "_numbers",
            F.when(matches(F.col("_text"), f"[^,]*+(?:,{NUMBER_OR_EMPTY})*+"), numbers),
        )
    )
    numbers_with_nulls = F.when(
        F.array_contains("_numbers", math.nan),
        F.transform("_numbers", lambda cell: F.nanvl(cell, F.lit(None))),
    ).otherwise(F.col("_numbers"))
    return (
        add_columns_with_barrier(parsed_df, status=status)
        .withColumn("_numbers", _if_ok(numbers_with_nulls))
        .select(
            *lines_df.columns,
            "status",
            _if_ok(F.col("id")).alias("id"),
            F.when(F.lit(labelled), F.get("_numbers", 0)).alias("target"),
            F.slice("_numbers", 1 + labelled, n_features).alias("features"),
        )
    )


def explode_account_cells(parsed_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Explode parsed accounts to one row per null or non-zero feature, named from the file's header."""
    return (
        join_file_metadata(parsed_df, headers_df)
        .select(
            "line_id",
            "id",
            "target",
            "header",
            F.posexplode("features").alias("feature_index", "amount"),
        )
        .filter(~F.col("amount").eqNullSafe(0.0))
        .selectExpr(
            "line_id",
            "id",
            "target",
            "feature_index",
            "get(header, feature_index + 2) AS feature",
            "amount",
        )
    )


def infer_columns(
    lines_df: DataFrame, file_key: Sequence[str], has_header: Column
) -> DataFrame:
    """Infer each file's schema from all lines: ``name``, ``inferred_type``, ``n_rows`` and ``n_empty`` per ``col_no``.

    A file's first line sets its column count, and lines with a different count are ignored. ``has_header`` is an
    expression over the file key; without a header the columns are named by position.
    """
    headers_df = materialize(get_first_lines(lines_df, file_key), "headers")
    widths_df = headers_df.withColumn("width", F.size("header")).drop("header")
    data_lines_df = join_file_metadata(
        deduplicate_lines(lines_df.select("line_id", *file_key, "line")),
        widths_df,
        file_key,
    ).filter((F.col("line_id") > F.col("header_id")) | ~has_header)

    cell = F.col("cell")
    empty_rank, integer_rank, double_rank, string_rank = range(len(INFERRED_TYPES))
    type_rank = (
        F.when(cell == "0", integer_rank)
        .when(cell.isin(*NULL_MARKERS), empty_rank)
        .when(to_integer(cell).isNotNull(), integer_rank)
        .when(to_number(cell).isNotNull(), double_rank)
        .otherwise(string_rank)
    )
    column_stats_df = (
        add_columns_with_barrier(data_lines_df, cells=split_cells(F.col("line")))
        .filter(F.size("cells") == F.col("width"))
        .select("header_id", F.posexplode("cells").alias("col_no", "cell"))
        .withColumn("type_rank", type_rank)
        .groupBy("header_id", "col_no")
        .agg(
            F.max("type_rank").alias("type_rank"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("type_rank") == empty_rank).alias("n_empty"),
        )
    )
    return (
        headers_df.select(
            *file_key, "header_id", F.posexplode("header").alias("col_no", "name")
        )
        .join(column_stats_df, ["header_id", "col_no"], "left")
        .fillna(0, ["type_rank", "n_rows", "n_empty"])
        .select(
            *file_key,
            "col_no",
            F.when(has_header, F.col("name"))
            .otherwise(F.col("col_no").cast("string"))
            .alias("name"),
            F.get(F.lit(list(INFERRED_TYPES)), "type_rank").alias("inferred_type"),
            "n_rows",
            "n_empty",
        )
    )
