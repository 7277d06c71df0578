"""DuckDB reference SQL for the output of the exact queries in ``streams`` after all input is processed."""

from fitloom.plans.profiles_sql import TRAINING_STATISTICS, TRAINING_VOCABULARY
from fitloom.plans.scans_sql import (
    CSV_HEADERLESS_SCAN,
    FEATURE_LIST,
    PARSED_CLAIM_LINES,
)
from fitloom.plans.scoring_sql import (
    LATEST_CHECKPOINTS,
    THRESHOLD_PREDICTION,
    digit_logits,
)

SCORED_POLICIES = THRESHOLD_PREDICTION

CLASSIFIED_LINES = f"""
WITH images AS (SELECT *, line_id AS file_pos FROM ({CSV_HEADERLESS_SCAN}) WHERE status = 'ok')
SELECT line_id, file_id, label, predicted, list_max(p) AS confidence
FROM images JOIN {digit_logits(LATEST_CHECKPOINTS, "digit_net", "images")} USING (file_pos)
"""

LATEST_POLICIES = f"""
WITH {PARSED_CLAIM_LINES}
SELECT id, target, {FEATURE_LIST} AS features, line_id, exported_at FROM delivered
"""

COLUMN_PROFILE = f"SELECT * EXCLUDE (median) FROM ({TRAINING_STATISTICS})"

VOCABULARY = TRAINING_VOCABULARY

HOURLY_COST = """
SELECT run_id, to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start, count(*) AS n_entries,
    count(*) - count(cost) AS n_bad, max(step) AS max_step, avg(cost) AS mean_cost, min(cost) AS min_cost
FROM (SELECT DISTINCT *, if(isfinite(reading), reading, NULL) AS cost FROM cost_log WHERE metric = 'cost')
GROUP BY run_id, hour_start
"""

RUN_STATUS = """
WITH entries AS (SELECT * FROM cost_log WHERE metric = 'cost'),
latest AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, step DESC, log_id DESC) = 1
),
best AS (
    SELECT run_id, reading AS best_cost, step AS best_step FROM entries WHERE isfinite(reading)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY reading, step) = 1
)
SELECT run_id, step AS last_step, logged_at AS last_logged_at, if(isfinite(reading), reading, NULL) AS last_cost,
    isfinite(reading) IS FALSE AS diverged, best_cost, best_step
FROM latest LEFT JOIN best USING (run_id)
"""
