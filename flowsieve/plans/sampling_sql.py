"""DuckDB reference query for the nearest neighbour search."""

from flowsieve.plans.shared_sql import TRAIN_ROWS

ATTACK_NEAREST_NEIGHBOURS = f"""
WITH attacks AS (SELECT row_id, label_id, features::DOUBLE[] AS features FROM {TRAIN_ROWS} WHERE label_binary = 1),
pairs AS (
    SELECT a.row_id, label_id, b.row_id AS neighbour_row_id, list_distance(a.features, b.features) AS distance
    FROM attacks a JOIN attacks b USING (label_id) WHERE a.row_id <> b.row_id
)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_row_id)::INT AS neighbour_rank,
    label_id, neighbour_row_id, distance
FROM pairs QUALIFY neighbour_rank <= 5
"""
