"""DuckDB reference SQL for the queries in ``scoring``."""

from collections.abc import Sequence

from fitloom.datasets.claims import FEATURES
from fitloom.plans.features_sql import FILLED_FEATURES
from fitloom.plans.profiles_sql import VALID_IMAGE
from fitloom.plans.scans_sql import FFM_SCAN, LIBSVM_SCAN

FINISHED_CHECKPOINTS = "(SELECT * FROM model_saves WHERE finished_at IS NOT NULL)"

LATEST_CHECKPOINTS = f"""(
    SELECT * FROM {FINISHED_CHECKPOINTS} QUALIFY row_number() OVER (PARTITION BY model ORDER BY step DESC, save_id DESC) = 1
)"""

_RELU = "greatest(z, 0)"
_SIGMOID = "1 / (1 + exp(-z))"


def _dense_layer_sql(
    layer_no: int, n_inputs: int | str, n_outputs: int, activation: str
) -> str:
    """Build CTEs that apply a dense layer to the previous layer's (save_id, key, x) rows."""
    return f"""
places{layer_no} AS (
    SELECT save_id, col_no, unnest(range({n_inputs})) AS row_no
    FROM (SELECT *, unnest(range({n_outputs})) AS col_no FROM saves)
),
units{layer_no} AS (
    SELECT save_id, col_no, list(coalesce(weight, 0) ORDER BY row_no) AS w
    FROM places{layer_no} LEFT JOIN (SELECT * FROM weights WHERE tensor = 'w{layer_no}') USING (save_id, row_no, col_no)
    GROUP BY ALL
),
layer{layer_no} AS (
    SELECT save_id, key, list({activation} ORDER BY col_no) AS x FROM (
        SELECT save_id, key, col_no, coalesce(weight, 0) + list_dot_product(x, w) AS z
        FROM layer{layer_no - 1} JOIN units{layer_no} USING (save_id)
        LEFT JOIN (SELECT * FROM weights WHERE tensor = 'b{layer_no}' AND row_no = 0) USING (save_id, col_no)
    ) GROUP BY ALL
)"""


def _forward_pass_sql(
    checkpoints: str,
    model: str,
    source_sql: str,
    input_expr: str,
    layer_sizes: Sequence[int | str],
    activation: str,
) -> str:
    """Build forward pass SQL mapping (key, raw) rows to (save_id, model, step, key, z) for each model checkpoint."""
    n_layers = len(layer_sizes) - 1
    layers = [
        _dense_layer_sql(
            k, layer_sizes[k - 1], layer_sizes[k], "z" if k == n_layers else activation
        )
        for k in range(1, n_layers + 1)
    ]
    return f"""(
WITH saves AS (SELECT * FROM {checkpoints} WHERE model = '{model}'),
weights AS (SELECT * FROM model_weights WHERE isfinite(weight)),
layer0 AS (
    SELECT save_id, key, ({input_expr})::DOUBLE[] AS x
    FROM (SELECT *, unnest((SELECT list(save_id) FROM saves)) AS save_id FROM ({source_sql})) JOIN saves USING (save_id)
), {",".join(layers)}
SELECT save_id, model, step, key, x AS z FROM layer{n_layers} JOIN saves USING (save_id)
)"""


def claim_logits(checkpoints: str, table: str) -> str:
    """Build SQL returning (save_id, step, id, logit, probability) for each distinct policy."""
    source_sql = f"""
    SELECT key, list_append(filled, len(list_filter(filled, lambda x: x = -1))) AS raw
    FROM (SELECT DISTINCT id AS key, {FILLED_FEATURES} AS filled FROM {table})"""
    value_expr = (
        f"raw[list_position({[*FEATURES, 'negative_one_vals']}, input.feature)]"
    )
    encoded_expr = (
        f"if(input.level IS NULL, {value_expr}, ({value_expr} = input.level)::INT)"
    )
    input_expr = f"list_transform(inputs, lambda input: coalesce({encoded_expr}, 0))"
    output_sql = _forward_pass_sql(
        checkpoints,
        "claim_net",
        source_sql,
        input_expr,
        ["len(inputs)", 50, 50, 1],
        _RELU,
    )
    return f"(SELECT save_id, step, key AS id, z[1] AS logit, 1 / (1 + exp(-z[1])) AS probability FROM {output_sql})"


def digit_logits(checkpoints: str, model: str, table: str) -> str:
    """Build SQL returning (save_id, model, file_pos, z, p, predicted) for each valid image."""
    layer_sizes = [784, 10] if model == "digit_softmax" else [784, 100, 30, 10]
    source_sql = (
        f"SELECT file_pos AS key, pixels AS raw FROM {table} WHERE {VALID_IMAGE}"
    )
    return f"""(
    SELECT save_id, model, key AS file_pos, z, list_transform(e, lambda x: x / list_sum(e)) AS p,
        (list_position(z, list_max(z)) - 1)::INT AS predicted
    FROM (
        SELECT *, list_transform(z, lambda x: exp(x - list_max(z))) AS e
        FROM {_forward_pass_sql(checkpoints, model, source_sql, "raw", layer_sizes, _SIGMOID)}
    )
)"""


def _class_probabilities(model: str) -> str:
    columns = ", ".join(f"p[{digit + 1}] AS p{digit}" for digit in range(10))
    return f"SELECT file_pos, predicted, {columns} FROM {digit_logits(LATEST_CHECKPOINTS, model, 'digit_test')}"


SCORE_SOFTMAX_LINEAR = _class_probabilities("digit_softmax")

SCORE_SIGMOID_NETWORK = _class_probabilities("digit_net")


def _account_predictions(table: str) -> str:
    source_sql = (
        f"SELECT id AS key, features AS raw FROM {table} WHERE len(features) = 4991"
    )
    input_expr = "list_transform(raw, lambda x: if(isfinite(x), x, 0))"
    output_sql = _forward_pass_sql(
        LATEST_CHECKPOINTS,
        "value_net",
        source_sql,
        input_expr,
        [4991, 512, 128, 1],
        _RELU,
    )
    return f"SELECT key AS id, z[1] AS prediction FROM {output_sql}"


SCORE_VALUE_NETWORK = _account_predictions("value_train")

VALUE_SUBMISSION = f"""
SELECT id, if(isfinite(prediction), prediction, NULL) AS target
FROM value_test LEFT JOIN ({_account_predictions("value_test")}) USING (id)
WHERE EXISTS (SELECT * FROM {FINISHED_CHECKPOINTS} WHERE model = 'value_net')
"""

SCORE_BOOSTED_TREES = f"""
WITH RECURSIVE entries AS (SELECT * FROM ({LIBSVM_SCAN}) WHERE status = 'ok'),
saves AS (SELECT save_id FROM {LATEST_CHECKPOINTS} WHERE model = 'trees'),
nodes AS (
    SELECT *, (feature_index IS NOT NULL AND isfinite(threshold)) IS TRUE AS is_split
    FROM tree_nodes JOIN saves USING (save_id)
),
lines AS (SELECT DISTINCT line_id, dataset FROM entries WHERE EXISTS (SELECT * FROM saves)),
walk AS (
    SELECT line_id, unnest((SELECT list(DISTINCT tree_no) FROM nodes)) AS tree_no, 0::BIGINT AS node_no FROM lines
    UNION ALL
    SELECT line_id, tree_no, 2 * node_no + if(coalesce(feature_value, 0) < threshold, 1, 2)
    FROM walk JOIN nodes USING (tree_no, node_no) LEFT JOIN entries USING (line_id, feature_index) WHERE is_split
),
margins AS (
    SELECT line_id, sum(leaf_value) AS margin FROM walk JOIN nodes USING (tree_no, node_no)
    WHERE NOT is_split AND isfinite(leaf_value) GROUP BY line_id
)
SELECT line_id, dataset, 1 / (1 + exp(-coalesce(margin, 0))) AS probability FROM lines LEFT JOIN margins USING (line_id)
"""

FFM_PREDICTIONS = f"""
WITH entries AS (SELECT * FROM ({FFM_SCAN}) WHERE status = 'ok'),
saves AS (SELECT save_id FROM {LATEST_CHECKPOINTS} WHERE model = 'ffm'),
weights AS (SELECT * FROM model_weights JOIN saves USING (save_id) WHERE isfinite(weight)),
factors AS (
    SELECT line_id, entry_no, field_no, col_no // 4 AS for_field, col_no % 4 AS k, feature_value * weight AS scaled
    FROM entries JOIN weights ON tensor = 'v' AND row_no = feature_index AND col_no >= 0
),
pairs AS (
    SELECT a.line_id, sum(a.scaled * b.scaled) AS total
    FROM factors a JOIN factors b ON a.line_id = b.line_id AND a.entry_no < b.entry_no AND a.k = b.k
        AND a.for_field = b.field_no AND b.for_field = a.field_no
    GROUP BY ALL
),
singles AS (
    SELECT line_id, label, sum(feature_value * weight) AS total
    FROM entries LEFT JOIN weights ON tensor = 'w' AND row_no = feature_index AND col_no = 0 GROUP BY ALL
)
SELECT line_id, label, coalesce((SELECT weight FROM weights WHERE tensor = 'w0' AND row_no = 0 AND col_no = 0), 0)
    + coalesce(singles.total, 0) + coalesce(pairs.total, 0) AS prediction
FROM singles LEFT JOIN pairs USING (line_id) WHERE EXISTS (SELECT * FROM saves)
"""

SCORE_FFM = f"SELECT line_id, prediction FROM ({FFM_PREDICTIONS})"

SCORE_CHECKPOINT_SNAPSHOTS = f"SELECT save_id, step, id, probability FROM {claim_logits(FINISHED_CHECKPOINTS, 'claims_test')}"

THRESHOLD_PREDICTION = f"""
SELECT id, probability, (probability > 0.5)::INT AS predicted FROM {claim_logits(LATEST_CHECKPOINTS, "claims_test")}
"""

CLAIM_SUBMISSION = f"""
SELECT id, printf('%.5f', floor(probability * 1e5 + 0.5) / 1e5) AS target
FROM {claim_logits(LATEST_CHECKPOINTS, "claims_test")}
"""

DIGIT_SUBMISSION = f"""
SELECT row_number() OVER (ORDER BY file_pos) AS image_id, predicted AS label
FROM digit_test LEFT JOIN {digit_logits(LATEST_CHECKPOINTS, "digit_net", "digit_test")} USING (file_pos)
WHERE EXISTS (SELECT * FROM {FINISHED_CHECKPOINTS} WHERE model = 'digit_net')
"""
