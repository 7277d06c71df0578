"""DuckDB reference SQL for the queries in ``batches`` that do not involve random sampling."""

from fitloom.datasets.claims import FEATURES

HEAD_LIMIT = f"""
SELECT row_number() OVER (ORDER BY id) AS row_no, id,
    {", ".join(f"if(isfinite({name}::DOUBLE), {name}, NULL) AS {name}" for name in FEATURES)}
FROM claims_test ORDER BY id LIMIT 1000
"""

ROW_INDEX_CHUNKS = """
SELECT id, row_idx, row_idx // 50000 AS chunk_no, count(*) OVER (PARTITION BY row_idx // 50000) AS chunk_rows
FROM (SELECT id, row_number() OVER (ORDER BY id) - 1 AS row_idx FROM claims_test)
"""

CYCLIC_MINIBATCHES = """
WITH numbered AS (SELECT file_pos, label, row_number() OVER (ORDER BY file_pos) - 1 AS row_idx FROM digit_train),
rules AS (
    SELECT unnest(['n', 'n_minus_1']) AS wrap_rule, unnest([n, greatest(n - 1, 1)]) AS m, n
    FROM (SELECT count(*) AS n FROM numbered)
),
steps AS (SELECT wrap_rule, m, unnest(range(greatest(4000, (n + 199) // 200))) AS step FROM rules),
served AS (SELECT wrap_rule, step, 200 * step % m AS start_idx, start_idx + unnest(range(200)) AS row_idx FROM steps)
SELECT wrap_rule, step, start_idx, count(*) AS n_rows, min(file_pos) AS first_pos, max(file_pos) AS last_pos,
    coalesce(sum(label), 0)::BIGINT AS label_sum
FROM served JOIN numbered USING (row_idx) GROUP BY ALL
"""
