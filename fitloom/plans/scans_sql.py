"""DuckDB reference SQL for the queries in ``scans``."""

from fitloom.datasets.claims import COLUMN_TYPES, FEATURES

_WHITESPACE = "(' ' || chr(9) || chr(13) || chr(65279))"
_NUMBER_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_NULL_TOKENS = "('', 'NA', 'NaN')"


def _is_number(expr: str) -> str:
    return f"coalesce(regexp_full_match({expr}, {_NUMBER_PATTERN}) AND isfinite(TRY_CAST({expr} AS DOUBLE)), false)"


def _is_integer(expr: str, data_type: str = "bigint") -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND TRY_CAST({expr} AS {data_type}) IS NOT NULL)"


def _matches_type(expr: str, data_type: str) -> str:
    return _is_number(expr) if data_type == "double" else _is_integer(expr, data_type)


def _any_cell(cells: str, condition: str) -> str:
    return f"len(list_filter({cells}, lambda cell: {condition})) > 0"


def _file_lines_cte(condition: str) -> str:
    return f"""
lines AS (
    SELECT *, row_number() OVER (PARTITION BY feed, file_id ORDER BY line_id) AS row_no,
        list_transform(string_split(line, ','), lambda cell: trim(cell, {_WHITESPACE})) AS cells
    FROM (SELECT DISTINCT * FROM csv_lines WHERE {condition} AND trim(line, {_WHITESPACE}) <> '')
),
headers AS (SELECT feed, file_id, cells AS header FROM lines WHERE row_no = 1)"""


FEATURE_LIST = f"[{', '.join(FEATURES)}]::DOUBLE[]"

PARSED_CLAIM_LINES = f"""{_file_lines_cte("feed = 'claims'")},
named AS (
    SELECT line_id, file_id, exported_at, len(cells) AS width,
        list_sort(header) = list_sort({list(COLUMN_TYPES)}) AS good_header,
        {", ".join(f"cells[list_position(header, '{name}')] AS {name}" for name in COLUMN_TYPES)}
    FROM lines JOIN headers USING (feed, file_id) WHERE row_no > 1
),
checked AS (
    SELECT *, CASE
        WHEN NOT good_header THEN 'bad_header'
        WHEN width <> {len(COLUMN_TYPES)} THEN 'bad_width'
        WHEN id NOT IN {_NULL_TOKENS}
            AND {" AND ".join(f"({name} IN {_NULL_TOKENS} OR {_matches_type(name, data_type)})" for name, data_type in COLUMN_TYPES.items())}
            THEN 'ok'
        ELSE 'bad_cell' END AS status
    FROM named
),
parsed AS (
    SELECT line_id, file_id, exported_at, status, {
    ", ".join(
        f"CASE WHEN status = 'ok' AND {name} NOT IN {_NULL_TOKENS} THEN TRY_CAST({name} AS {data_type}) END AS {name}"
        for name, data_type in COLUMN_TYPES.items()
    )
}
    FROM checked
),
delivered AS (
    SELECT * FROM parsed WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, line_id DESC) = 1
)"""

CSV_HEADER_SCAN = f"""
WITH {PARSED_CLAIM_LINES}
SELECT line_id, file_id, status, id, target, CASE WHEN status = 'ok' THEN {FEATURE_LIST} END AS features FROM parsed
"""

CLAIMS_DELIVERY_UPSERT = f"""
WITH {PARSED_CLAIM_LINES}
SELECT {", ".join(COLUMN_TYPES)}, if(id IN (SELECT id FROM claims_train), 'updated', 'inserted') AS outcome
FROM delivered
UNION ALL
SELECT DISTINCT {", ".join(f"if(isfinite({name}::DOUBLE), {name}, NULL)" for name in COLUMN_TYPES)}, 'kept'
FROM claims_train WHERE id NOT IN (SELECT id FROM delivered)
"""

CSV_HEADERLESS_SCAN = f"""
WITH {_file_lines_cte("feed = 'digits'")},
checked AS (
    SELECT *, list_transform(cells, lambda cell: TRY_CAST(cell AS BIGINT)) AS numbers, CASE
        WHEN len(cells) <> 785 THEN 'bad_width'
        WHEN {_any_cell("cells", f"NOT {_is_integer('cell')}")} THEN 'bad_cell'
        WHEN numbers[1] > 9 OR list_min(numbers) < 0 OR list_max(numbers) > 255 THEN 'bad_range'
        ELSE 'ok' END AS status
    FROM lines
)
SELECT line_id, file_id, row_no, status, if(status = 'ok', numbers[1], NULL)::INT AS label,
    if(status = 'ok', numbers[2:], NULL)::INT[] AS pixels
FROM checked
"""

CSV_WIDE_SCAN = f"""
WITH {_file_lines_cte("feed = 'amounts'")},
names AS (
    SELECT file_id, unnest(range(4991))::INT AS feature_index, unnest(header[3:]) AS feature
    FROM headers WHERE len(header) = 4993 AND header[2] = 'target'
),
amounts AS (
    SELECT line_id, file_id, cells[1] AS id, if(cells[2] IN {_NULL_TOKENS}, NULL, TRY_CAST(cells[2] AS DOUBLE)) AS target,
        unnest(range(4991))::INT AS feature_index, unnest(cells[3:]) AS amount
    FROM lines
    WHERE row_no > 1 AND len(cells) = 4993 AND cells[1] NOT IN {_NULL_TOKENS}
        AND NOT {_any_cell("cells[2:]", f"cell NOT IN {_NULL_TOKENS} AND NOT {_is_number('cell')}")}
)
SELECT line_id, id, target, feature_index, feature, if(amount IN {_NULL_TOKENS}, NULL, TRY_CAST(amount AS DOUBLE)) AS amount
FROM amounts JOIN names USING (file_id, feature_index)
WHERE amounts.amount IN {_NULL_TOKENS} OR TRY_CAST(amounts.amount AS DOUBLE) <> 0
"""

CSV_SCHEMA_INFERENCE = f"""
WITH {_file_lines_cte("true")},
names AS (SELECT feed, file_id, unnest(range(len(header)))::INT AS col_no, unnest(header) AS name FROM headers),
body AS (
    SELECT feed, file_id, unnest(range(len(cells)))::INT AS col_no, unnest(cells) AS cell
    FROM lines JOIN headers USING (feed, file_id)
    WHERE len(cells) = len(header) AND (row_no > 1 OR feed = 'digits')
)
SELECT feed, file_id, col_no, if(feed = 'digits', col_no::VARCHAR, any_value(name)) AS name,
    CASE
        WHEN count(*) FILTER (cell NOT IN {_NULL_TOKENS}) = 0 THEN 'empty'
        WHEN bool_and(cell IN {_NULL_TOKENS} OR {_is_integer("cell")}) THEN 'bigint'
        WHEN bool_and(cell IN {_NULL_TOKENS} OR {_is_number("cell")}) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(cell) AS n_rows, count(*) FILTER (cell IN {_NULL_TOKENS}) AS n_empty
FROM names LEFT JOIN body USING (feed, file_id, col_no)
GROUP BY feed, file_id, col_no
"""


def _sparse_entries(table: str, passthrough_cols: str, index_cols: list[str]) -> str:
    index_exprs = [
        f"TRY_CAST(split_part(token, ':', {position}) AS INT) AS {name}"
        for position, name in enumerate(index_cols, 1)
    ]
    return f"""
WITH tokenized AS (
    SELECT {passthrough_cols}, list_filter(
        regexp_split_to_array(split_part(line, '#', 1), '[' || {_WHITESPACE} || ']+'), lambda token: token <> ''
    ) AS tokens
    FROM {table}
),
tokens AS (SELECT line_id, unnest(range(1, len(tokens)))::INT AS entry_no, unnest(tokens[2:]) AS token FROM tokenized),
entries AS (
    SELECT line_id, entry_no, {", ".join(index_exprs)},
        TRY_CAST(split_part(token, ':', -1) AS DOUBLE) AS feature_value,
        regexp_full_match(token, '{"[0-9]{1,9}:" * len(index_cols)}[^:]*')
            AND {_is_number("split_part(token, ':', -1)")} AS good
    FROM tokens
),
checked AS (
    SELECT {passthrough_cols}, tokens[1] AS label, CASE
        WHEN NOT {_is_number("tokens[1]")} THEN 'bad_label'
        WHEN line_id IN (SELECT line_id FROM entries WHERE NOT good) THEN 'bad_entry'
        WHEN line_id IN (SELECT line_id FROM entries GROUP BY line_id, feature_index HAVING count(*) > 1)
            THEN 'repeated_index'
        ELSE 'ok' END AS status
    FROM tokenized WHERE len(tokens) > 0
)
SELECT {passthrough_cols}, status, if(status = 'ok', TRY_CAST(label AS DOUBLE), NULL) AS label,
    coalesce(entry_no, 0) AS entry_no, {", ".join(index_cols)}, feature_value
FROM checked LEFT JOIN (SELECT *, 'ok' AS status FROM entries) USING (line_id, status)
"""


LIBSVM_SCAN = _sparse_entries("svm_lines", "line_id, dataset", ["feature_index"])

FFM_SCAN = _sparse_entries("ffm_lines", "line_id", ["field_no", "feature_index"])

FFM_TRAINING_FILE_EXPORT = """
WITH usable AS (SELECT * FROM value_train WHERE len(features) = 4991 AND isfinite(target)),
cells AS (SELECT id, unnest(range(4991))::INT AS feature_index, unnest(features) AS feature_value FROM usable)
SELECT target AS label, (count(feature_index) OVER (PARTITION BY id))::INT AS n_entries,
    (count(feature_index) OVER (PARTITION BY id ORDER BY feature_index))::INT AS entry_no,
    feature_index // 100 AS field_no, feature_index, feature_value
FROM usable LEFT JOIN (SELECT * FROM cells WHERE isfinite(feature_value) AND feature_value <> 0) USING (id)
"""
