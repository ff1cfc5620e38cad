"""DuckDB reference SQL for the augmentation job."""

from flowsieve.plans.shared_sql import TRAIN_ROWS

AUGMENT_TRAINING_ROWS = f"""
WITH taken AS (
    SELECT *, row_number() OVER (ORDER BY round_id DESC, sample_id) AS place FROM synthetic_attacks
    QUALIFY place <= (SELECT greatest(4, 3 * count(*) // 4) FROM {TRAIN_ROWS} WHERE label_binary = 1)
)
SELECT 'real' AS origin, row_id AS source_id, row_number() OVER (ORDER BY row_id) - 1 AS row_no,
    label_id, label_binary, features
FROM {TRAIN_ROWS}
UNION ALL
SELECT 'synthetic', sample_id, (SELECT count(*) FROM {TRAIN_ROWS}) + place - 1, label_id, 1, features FROM taken
"""
