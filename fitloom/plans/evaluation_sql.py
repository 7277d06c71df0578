"""DuckDB reference SQL for the queries in ``evaluation`` that have exact results."""

from fitloom.plans.scoring_sql import (
    LATEST_CHECKPOINTS,
    FFM_PREDICTIONS,
    FINISHED_CHECKPOINTS,
    SCORE_VALUE_NETWORK,
    claim_logits,
    digit_logits,
)

_DIGIT_MODELS = ("digit_softmax", "digit_net")
_LOG_LOSS = "if(logit > 40, logit, ln(1 + exp(logit))) - logit * target"


def _scored_images(checkpoints_sql: str) -> str:
    logits_sql = " UNION ALL ".join(
        digit_logits(checkpoints_sql, model, "digit_train") for model in _DIGIT_MODELS
    )
    labels_sql = "SELECT file_pos, label FROM digit_train WHERE label BETWEEN 0 AND 9"
    return f"(SELECT * FROM ({logits_sql}) JOIN ({labels_sql}) USING (file_pos))"


def _scored_policies(checkpoints_sql: str) -> str:
    return f"(SELECT * FROM claims_train JOIN {claim_logits(checkpoints_sql, 'claims_train')} USING (id) WHERE target IN (0, 1))"


def _digit_checkpoint_metrics_sql(metric_exprs: str) -> str:
    return f"""
SELECT save_id, model, count(file_pos) AS n_images, {metric_exprs}
FROM {FINISHED_CHECKPOINTS} LEFT JOIN {_scored_images(FINISHED_CHECKPOINTS)} USING (save_id, model)
WHERE model IN {_DIGIT_MODELS} GROUP BY save_id, model
"""


MULTICLASS_ACCURACY = _digit_checkpoint_metrics_sql(
    "count(*) FILTER (predicted = label) AS n_correct, n_correct / nullif(n_images, 0) AS accuracy"
)

SOFTMAX_CROSS_ENTROPY = _digit_checkpoint_metrics_sql(
    """coalesce(sum(list_max(z) - ln(list_max(p)) - z[label + 1]), 0) AS total_loss,
    coalesce(sum(ln(list_sum(list_transform(p, lambda x: exp(x)))) - p[label + 1]), 0) AS twice_softmax_loss"""
)

CLIPPED_CROSS_ENTROPY = _digit_checkpoint_metrics_sql(
    """count(*) FILTER (p[label + 1] < 1e-10) AS n_clipped,
    coalesce(sum(-ln(if(p[label + 1] < 1e-10, 1e-10, p[label + 1]))), 0) AS clipped_loss"""
)

DIGIT_CONFUSION_MATRIX = f"""
WITH grid AS (
    SELECT *, unnest(range(10))::INT AS predicted
    FROM (SELECT model, unnest(range(10))::INT AS label FROM {LATEST_CHECKPOINTS} WHERE model IN {_DIGIT_MODELS})
)
SELECT model, label, predicted, count(file_pos) AS n_images,
    n_images / nullif(sum(n_images) OVER (PARTITION BY model, label), 0) AS label_share
FROM grid LEFT JOIN {_scored_images(LATEST_CHECKPOINTS)} USING (model, label, predicted) GROUP BY model, label, predicted
"""

BINARY_ACCURACY = f"""
SELECT threshold_pct,
    count(*) FILTER (flagged AND target = 1) AS true_pos, count(*) FILTER (flagged AND target = 0) AS false_pos,
    count(*) FILTER (NOT flagged AND target = 0) AS true_neg, count(*) FILTER (NOT flagged AND target = 1) AS false_neg,
    (true_pos + true_neg) / count(*) AS accuracy
FROM (
    SELECT *, probability > threshold_pct / 100 AS flagged
    FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM {_scored_policies(LATEST_CHECKPOINTS)})
) GROUP BY threshold_pct
"""

CHECKPOINT_LOG_LOSS = f"""
SELECT *, log_loss IS NOT NULL AND row_number() OVER (ORDER BY log_loss NULLS LAST, save_id DESC) = 1 AS is_best
FROM (
    SELECT save_id, step, count(id) AS n_rows, avg({_LOG_LOSS}) AS log_loss
    FROM {FINISHED_CHECKPOINTS} LEFT JOIN {_scored_policies(FINISHED_CHECKPOINTS)} USING (save_id, step)
    WHERE model = 'claim_net' GROUP BY ALL
)
"""

CLAIM_RANKING_GINI = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY save_id ORDER BY logit)
        + (count(*) OVER (PARTITION BY save_id, logit) - 1) / 2 AS mid_rank
    FROM {_scored_policies(FINISHED_CHECKPOINTS)}
)
SELECT save_id, step, count(*) FILTER (target = 1) AS n_claims, count(*) FILTER (target = 0) AS n_others,
    (sum(mid_rank * target) - n_claims * (n_claims + 1) / 2) / nullif(n_claims * n_others, 0) AS auc,
    2 * auc - 1 AS gini
FROM {FINISHED_CHECKPOINTS} LEFT JOIN ranked USING (save_id, step) WHERE model = 'claim_net' GROUP BY save_id, step
"""

CLAIM_METRICS_BY_VEHICLE = f"""
SELECT coalesce(ps_car_11_cat, -1) AS vehicle, count(*) AS n_rows, count(*) FILTER (target = 1) AS n_claims,
    avg(probability) AS mean_probability, avg({_LOG_LOSS}) AS log_loss,
    avg(((probability > 0.5) = (target = 1))::INT) AS accuracy
FROM {_scored_policies(LATEST_CHECKPOINTS)} GROUP BY vehicle
"""

REGRESSION_ERRORS = f"""
WITH errors AS (
    SELECT 'value_net' AS model, prediction - target AS error
    FROM ({SCORE_VALUE_NETWORK}) JOIN value_train USING (id) WHERE isfinite(target)
    UNION ALL SELECT 'ffm', prediction - label FROM ({FFM_PREDICTIONS})
)
SELECT model, count(error) AS n_rows, avg(error * error) AS mse, avg(abs(error)) AS mae, sqrt(mse) AS rmse
FROM {LATEST_CHECKPOINTS} LEFT JOIN errors USING (model) WHERE model IN ('value_net', 'ffm') GROUP BY model
"""
