"""DuckDB SQL equivalents of the window jobs."""

from flowsieve.plans.shared_sql import (
    COMPLETE_FLOWS,
    TRAIN_ROWS,
    elements,
    trailing_window_list,
)

SPLIT_WINDOWS = f"""
SELECT split_name, row_number() OVER (PARTITION BY split_name ORDER BY row_id) - 10 AS window_no,
    row_id AS last_row_id, label_id, label_binary, {trailing_window_list("features", 10, "split_name", "row_id")} AS steps
FROM training_rows QUALIFY window_no >= 0
"""

STRIDED_HOST_WINDOWS = f"""
WITH {COMPLETE_FLOWS},
windows AS (
    SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY started_at, flow_id) - 10 AS first_place,
        {trailing_window_list("flow_id", 10, "host_id", "started_at, flow_id")} AS flow_ids,
        {trailing_window_list("features::FLOAT[]", 10, "host_id", "started_at, flow_id")} AS steps
    FROM complete WHERE host_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT host_id, first_place // 5 AS window_no, started_at AS ended_at, (label <> 'BENIGN')::INT AS label_binary,
    flow_ids, steps
FROM windows WHERE first_place >= 0 AND first_place % 5 = 0
"""

CLASS_WINDOWS = f"""
WITH cells AS {elements(TRAIN_ROWS, "row_id, label_binary")},
extremes AS (SELECT feature_no, min(x) AS low, max(x) AS high FROM cells GROUP BY feature_no),
scaled AS (
    SELECT row_id, label_binary, list(if(low < high, (x - low) / (high - low), 0)::FLOAT ORDER BY feature_no) AS vector
    FROM cells JOIN extremes USING (feature_no) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY row_id) - 20 AS window_no, row_id AS last_row_id, label_binary,
    if(label_binary = 1, 'attack', 'benign') AS kind, {trailing_window_list("vector", 20, "true", "row_id")} AS steps
FROM scaled QUALIFY window_no BETWEEN 0 AND count(*) OVER () - 21
"""
