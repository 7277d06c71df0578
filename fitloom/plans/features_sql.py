"""DuckDB reference SQL for the queries in ``features``."""

from collections.abc import Sequence

from fitloom.datasets.claims import FEATURES
from fitloom.plans.profiles_sql import (
    TRAINING_STATISTICS,
    TRAINING_VOCABULARY,
    VALID_IMAGE,
    unpivot_claims,
)
from fitloom.plans.scans_sql import FEATURE_LIST

_NON_BINARY = [name for name in FEATURES if "_bin" not in name]
_LEVEL_AS_STRING = "if(kind = 'int', level::BIGINT::VARCHAR, level::VARCHAR)"

FILLED_FEATURES = f"list_transform({FEATURE_LIST}, lambda x: if(isfinite(x), x, -1))"

FEATURE_RECIPE_A = f"""
WITH vocabulary AS ({TRAINING_VOCABULARY}),
cells AS (
    SELECT 'train' AS dataset, * FROM {unpivot_claims("(SELECT DISTINCT * FROM claims_train)")}
    UNION ALL SELECT 'test', * FROM {unpivot_claims("claims_test")}
),
active AS (
    SELECT dataset, id, string_agg(cells.feature || '_' || {_LEVEL_AS_STRING}, ',' ORDER BY place) AS indicators
    FROM cells JOIN vocabulary ON cells.feature = vocabulary.feature AND filled = level GROUP BY ALL
),
policies AS (
    SELECT 'train' AS dataset, id, target, {FILLED_FEATURES} AS features FROM claims_train
    UNION ALL SELECT 'test', id, NULL, {FILLED_FEATURES} FROM claims_test
)
SELECT policies.*, len(list_filter(features, lambda x: x = -1))::INT AS negative_one_vals,
    (SELECT count(*) FROM vocabulary)::INT AS n_indicators, coalesce(indicators, '') AS indicators
FROM policies LEFT JOIN active USING (dataset, id)
"""

FEATURE_RECIPE_B = f"""
WITH cells AS (
    SELECT true AS training, * FROM {unpivot_claims("(SELECT * REPLACE (row_number() OVER () AS id) FROM claims_train)")}
    UNION ALL SELECT false, * FROM {unpivot_claims("claims_test")}
),
vocabulary AS (
    SELECT feature, filled AS level FROM cells WHERE training GROUP BY feature, filled
    QUALIFY count(*) OVER (PARTITION BY feature) BETWEEN 3 AND 6
),
compared AS (SELECT * FROM cells JOIN ({TRAINING_STATISTICS}) USING (feature) WHERE NOT contains(feature, '_bin')),
widened AS (
    SELECT training, id, 'feature' AS part, place, feature AS name, filled AS x FROM cells
    UNION ALL SELECT training, id, 'product', 0, '', if(isfinite(product(filled)), product(filled), NULL)
        FROM cells WHERE feature IN ('ps_car_13', 'ps_reg_03') GROUP BY training, id
    UNION ALL SELECT training, id, 'count', 0, '', count(*) FILTER (filled = -1) FROM cells GROUP BY training, id
    UNION ALL SELECT training, id, 'median', place, feature, (filled > median IS TRUE)::INT FROM compared
    UNION ALL SELECT training, id, 'mean', place, feature, (filled > mean IS TRUE)::INT FROM compared
    UNION ALL SELECT training, id, 'indicator', place, feature || '_oh_' || {_LEVEL_AS_STRING}, (filled = level)::INT
        FROM cells JOIN vocabulary USING (feature)
),
scales AS (
    SELECT part, name, avg(x) AS centre, nullif(max(x) - min(x), 0) AS spread FROM widened WHERE training GROUP BY ALL
),
scaled AS (SELECT *, (x - centre) / spread AS y FROM widened JOIN scales USING (part, name) WHERE NOT training)
SELECT id, list(y ORDER BY place) FILTER (part = 'feature') AS features,
    max(y) FILTER (part = 'product') AS ps_car_13_x_ps_reg_03, max(y) FILTER (part = 'count') AS negative_one_vals,
    list(y ORDER BY place) FILTER (part = 'median') AS median_range,
    list(y ORDER BY place) FILTER (part = 'mean') AS mean_range,
    coalesce(string_agg(name, ',' ORDER BY place) FILTER (part = 'indicator' AND x = 1), '') AS indicators,
    coalesce(sum(y) FILTER (part = 'indicator' AND x = 1), 0) AS indicator_sum
FROM scaled GROUP BY id
"""

ASSEMBLE_FEATURES = f"""
SELECT id, target AS label, {FILLED_FEATURES} AS features FROM claims_train WHERE target IN (0, 1)
"""

FILL_MISSING = f"""
SELECT id, {", ".join(f"if(isfinite({name}::DOUBLE), {name}, -1) AS {name}" for name in FEATURES)},
    len(list_filter(raw, lambda x: x = -1))::INT AS n_sentinels,
    len(list_filter(raw, lambda x: isfinite(x) IS NOT TRUE))::INT AS n_filled
FROM (SELECT *, {FEATURE_LIST} AS raw FROM claims_test)
"""

ONE_HOT_SELF_VOCAB = f"""
WITH cells AS {unpivot_claims("claims_test")},
vocabulary AS (
    SELECT feature, value AS level FROM cells GROUP BY feature, value
    QUALIFY count(*) OVER (PARTITION BY feature) BETWEEN 3 AND 6
)
SELECT id, (SELECT count(level) FROM vocabulary)::INT AS n_indicators,
    coalesce(string_agg(cells.feature || '_oh_' || {_LEVEL_AS_STRING}, ',' ORDER BY place), '') AS indicators
FROM cells LEFT JOIN vocabulary ON cells.feature = vocabulary.feature AND value = level
GROUP BY id
"""

INTERACTION_PRODUCT = """
SELECT id, if(isfinite(a), a, NULL) AS ps_car_13, if(isfinite(b), b, NULL) AS ps_reg_03,
    if(isfinite(a * b), a * b, NULL) AS ps_car_13_x_ps_reg_03
FROM (SELECT id, ps_car_13 AS a, ps_reg_03 AS b FROM claims_test)
"""


def _transform_test_features_sql(
    expr: str, features: Sequence[str], suffix: str = ""
) -> str:
    columns = ", ".join(
        f"results[{FEATURES.index(name) + 1}] AS {name}{suffix}" for name in features
    )
    return f"""
SELECT id, {columns} FROM (
    SELECT id, list({expr} ORDER BY place) AS results
    FROM {unpivot_claims("claims_test")} JOIN ({TRAINING_STATISTICS}) USING (feature) GROUP BY id
)
"""


ABOVE_MEDIAN_FLAGS = _transform_test_features_sql(
    "if(value > median, 1, 0)", _NON_BINARY, "_median_range"
)

ABOVE_MEAN_FLAGS = _transform_test_features_sql(
    "if(value > mean, 1, 0)", _NON_BINARY, "_mean_range"
)

ZSCORE_NORMALIZE = _transform_test_features_sql(
    "(value - mean) / nullif(std, 0)", FEATURES
)

MEAN_RANGE_NORMALIZE = _transform_test_features_sql(
    "(value - mean) / nullif(max_value - min_value, 0)", FEATURES
)

SQUARE_LOG_EXP_FEATURES = f"""
SELECT id,
    list_transform(raw, lambda x: if(isfinite(x * x), TRY_CAST(x * x AS FLOAT), NULL)) AS squares,
    list_transform(raw, lambda x: if(isfinite(x), ln(abs(x) + 1), NULL)) AS logs,
    list_transform(raw, lambda x: if(isfinite(x) AND isfinite(exp(x)), exp(x) - 1, NULL)) AS exps
FROM (SELECT id, [{", ".join(_NON_BINARY)}]::DOUBLE[] AS raw FROM claims_test)
"""

LABEL_ONE_HOT = f"""
SELECT file_pos, {", ".join(f"if(label = {digit}, 1, 0)::DOUBLE AS y{digit}" for digit in range(10))} FROM digit_train
"""


def _convolution_sql(kernel_no: int, kernel: list[list[int]]) -> str:
    centre = (len(kernel) - 1) // 2
    terms = [
        f"if({y} BETWEEN 0 AND 27 AND {x} BETWEEN 0 AND 27, {weight} * pixels[{y} * 28 + {x} + 1], 0)"
        for row_idx, weights in enumerate(kernel)
        for col_idx, weight in enumerate(weights)
        for y, x in [
            (f"(i // 28 + {row_idx - centre})", f"(i % 28 + {col_idx - centre})")
        ]
    ]
    return f"""
SELECT file_pos, {kernel_no} AS kernel_no, list_transform(range(784), lambda i: {" + ".join(terms)}) AS response
FROM digit_train WHERE {VALID_IMAGE}
"""


IMAGE_CONV2D = "UNION ALL".join(
    [
        _convolution_sql(0, [[-1, 0, 1], [-2, 0, 2], [-1, 0, 1]]),
        _convolution_sql(1, [[-1, -2, -1], [0, 0, 0], [1, 2, 1]]),
        _convolution_sql(2, [[1, 0], [0, -1]]),
    ]
)

IMAGE_MAX_POOL = f"""
WITH images AS (SELECT file_pos, pixels, unnest([1, 2, 3]) AS pool_no FROM digit_train WHERE {VALID_IMAGE}),
blocks AS (
    SELECT file_pos, pool_no, (i // 28) >> pool_no AS y, (i % 28) >> pool_no AS x, max(pixel) AS greatest
    FROM (SELECT file_pos, pool_no, unnest(range(784)) AS i, unnest(pixels) AS pixel FROM images) GROUP BY ALL
)
SELECT file_pos, pool_no, (max(x) + 1)::INT AS side, list(greatest ORDER BY y, x) AS pooled FROM blocks GROUP BY ALL
"""
