"""DuckDB reference SQL for the exact queries in ``profiles``."""

from fitloom.datasets.claims import FEATURES, FEATURE_TYPES
from fitloom.plans.scans_sql import FEATURE_LIST

VALID_IMAGE = "(len(pixels) = 784 AND len(list_filter(pixels, lambda pixel: pixel BETWEEN 0 AND 255)) = 784)"


def unpivot_claims(table: str) -> str:
    """Build SQL to unpivot features: ``place`` is the 1-based index, ``value`` is finite or null, ``filled`` imputes -1."""
    return f"""(
    SELECT * EXCLUDE (raw), if(isfinite(raw), if(raw = 0, 0, raw), NULL) AS value, coalesce(value, -1) AS filled
    FROM (
        SELECT id, unnest({list(FEATURES)}) AS feature, unnest({list(FEATURE_TYPES.values())}) AS kind,
            unnest(range(1, {len(FEATURES) + 1})) AS place, unnest({FEATURE_LIST}) AS raw
        FROM {table}
    )
)"""


def _shape_report_sql(
    table: str, id_col: str, array_col: str | None, valid_condition: str
) -> str:
    lengths_sql = f"SELECT len({array_col}) AS n FROM {table} WHERE {array_col} IS NOT NULL GROUP BY n ORDER BY count(*) DESC, n"
    return f"""
SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT {id_col}) AS n_ids,
    ({f"{lengths_sql} LIMIT 1" if array_col else len(FEATURES)})::INT AS n_features, count(*) FILTER ({valid_condition}) AS n_usable
FROM {table}
"""


INPUT_SHAPE_REPORT = "UNION ALL".join(
    [
        _shape_report_sql("claims_train", "id", None, "target IN (0, 1)"),
        _shape_report_sql("claims_test", "id", None, "true"),
        _shape_report_sql(
            "digit_train",
            "file_pos",
            "pixels",
            f"{VALID_IMAGE} AND label BETWEEN 0 AND 9",
        ),
        _shape_report_sql("digit_test", "file_pos", "pixels", VALID_IMAGE),
        _shape_report_sql(
            "value_train", "id", "features", "len(features) = 4991 AND isfinite(target)"
        ),
    ]
)

DISTINCT_VALUES = f"SELECT feature, value AS level, count(*) AS n_rows FROM {unpivot_claims('claims_train')} GROUP BY ALL"

CARDINALITY_GATE = f"""
SELECT feature, count(*) AS n_levels, n_levels BETWEEN 3 AND 19 AS passes_20, n_levels BETWEEN 3 AND 6 AS passes_7
FROM ({DISTINCT_VALUES}) GROUP BY feature
"""

TRAINING_STATISTICS = f"""
SELECT feature, count(value) AS n_values, count(*) - count(value) AS n_missing,
    count(*) FILTER (value = -1) AS n_sentinels,
    if(min(value) = max(value), min(value), avg(value)) AS mean,
    if(min(value) = max(value) AND count(value) > 1, 0, stddev_samp(value)) AS std,
    median(value) AS median, min(value) AS min_value, max(value) AS max_value
FROM {unpivot_claims("claims_train")} GROUP BY feature
"""

COLUMN_MEAN_STD = f"SELECT feature, n_values, mean, std FROM ({TRAINING_STATISTICS})"

COLUMN_MEDIAN = f"SELECT feature, n_values, median FROM ({TRAINING_STATISTICS})"

COLUMN_RANGE = "UNION ALL".join(f"""
SELECT '{dataset}' AS dataset, feature, min(value) AS min_value, max(value) AS max_value,
    max_value - min_value AS value_range
FROM {unpivot_claims(f"claims_{dataset}")} GROUP BY feature
""" for dataset in ("train", "test"))

TRAINING_VOCABULARY = f"""
SELECT feature, filled AS level, (row_number() OVER (PARTITION BY feature ORDER BY filled) - 1)::INT AS level_no,
    count(*) AS n_rows
FROM {unpivot_claims("claims_train")} GROUP BY feature, filled
QUALIFY count(*) OVER (PARTITION BY feature) BETWEEN 3 AND 19
"""

UNSEEN_LEVELS = f"""
WITH vocabulary AS ({TRAINING_VOCABULARY})
SELECT feature, level, count(*) AS n_rows
FROM (SELECT feature, filled AS level FROM {unpivot_claims("claims_test")}) ANTI JOIN vocabulary USING (feature, level)
WHERE feature IN (SELECT feature FROM vocabulary)
GROUP BY ALL
"""

WIDE_COLUMN_PROFILE = """
WITH raw AS (
    SELECT unnest(range(4991))::INT AS feature_index, unnest(features) AS raw
    FROM value_train WHERE len(features) = 4991
),
cells AS (SELECT feature_index, if(isfinite(raw), if(raw = 0, 0, raw), NULL) AS value FROM raw)
SELECT feature_index, count(value) AS n_values, count(*) FILTER (value <> 0) AS n_nonzero,
    count(DISTINCT value) AS n_levels, avg(value) AS mean,
    if(n_levels = 1 AND n_values > 1, 0, stddev_samp(value)) AS std,
    median(value) AS median, min(value) AS min_value, max(value) AS max_value
FROM cells GROUP BY feature_index
"""
