"""DuckDB reference SQL for the queries in ``bookkeeping``."""

from fitloom.plans.profiles_sql import TRAINING_VOCABULARY
from fitloom.plans.scoring_sql import LATEST_CHECKPOINTS, FINISHED_CHECKPOINTS

MODEL_STORE_ROUNDTRIP = f"""
WITH numbers AS (
    SELECT save_id, tensor, row_no, col_no, weight FROM model_weights WHERE weight <> 0
    UNION ALL SELECT save_id, 'feature_index', tree_no, node_no, feature_index FROM tree_nodes
    UNION ALL SELECT save_id, 'threshold', tree_no, node_no, threshold FROM tree_nodes
    UNION ALL SELECT save_id, 'leaf_value', tree_no, node_no, leaf_value FROM tree_nodes
)
SELECT model, save_id, step, tensor, row_no, col_no, weight
FROM numbers JOIN {LATEST_CHECKPOINTS} USING (save_id) WHERE isfinite(weight)
"""

SAVED_INPUT_COVERAGE = f"""
WITH saves AS (SELECT * FROM {FINISHED_CHECKPOINTS} WHERE model = 'claim_net'),
listed AS (
    SELECT DISTINCT save_id, input.feature, input.level, true AS is_listed
    FROM (SELECT save_id, unnest(inputs) AS input FROM saves)
),
wanted AS (SELECT *, unnest((SELECT list(save_id) FROM saves)) AS save_id FROM ({TRAINING_VOCABULARY}))
SELECT save_id, step, count(*) AS n_levels, count(*) - count(is_listed) AS n_unlisted_levels,
    sum(if(is_listed, 0, n_rows))::BIGINT AS n_unlisted_cells
FROM wanted JOIN saves USING (save_id) LEFT JOIN listed USING (save_id, feature, level) GROUP BY save_id, step
"""

COST_LOG_MERGE = """
SELECT run_id, step, metric, if(isfinite(reading), reading, NULL) AS reading, logged_at,
    count(*) OVER (PARTITION BY run_id, step, metric) AS n_entries
FROM (SELECT DISTINCT * FROM cost_log)
QUALIFY row_number() OVER (PARTITION BY run_id, step, metric ORDER BY logged_at DESC, log_id DESC) = 1
"""

COST_CURVES = f"""
WITH curves AS (
    SELECT run_id, step, reading AS cost,
        avg(reading) OVER (PARTITION BY run_id ORDER BY step ROWS 9 PRECEDING) AS smooth_cost,
        min(reading) OVER (PARTITION BY run_id ORDER BY step) AS best_cost
    FROM ({COST_LOG_MERGE}) WHERE metric = 'cost' AND reading IS NOT NULL
)
SELECT *, min(step) OVER (PARTITION BY run_id, best_cost) AS best_step FROM curves
"""
