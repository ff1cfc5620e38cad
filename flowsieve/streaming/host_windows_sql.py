"""DuckDB reference query for the final output of the host window stream."""

from flowsieve.plans.shared_sql import SCALED_FLOWS, trailing_window_list, probability

STREAM_HOST_WINDOWS = f"""
WITH {SCALED_FLOWS},
windows AS (
    SELECT flow_id, host_id, row_number() OVER arrivals - 1 AS window_end_row,
        lag(flow_id, 9) OVER arrivals AS first_flow_id,
        flatten({trailing_window_list("features", 10, "host_id", "received_at, flow_id")}) AS joined
    FROM scaled WHERE host_id IS NOT NULL
    WINDOW arrivals AS (PARTITION BY host_id ORDER BY received_at, flow_id)
)
SELECT flow_id, host_id, window_end_row, first_flow_id,
    round(p, 6) AS attack_probability, (p >= 0.5)::INT AS predicted_binary_label
FROM (SELECT *, {probability("joined", "robust", "window")} AS p FROM windows WHERE window_end_row >= 9)
"""
