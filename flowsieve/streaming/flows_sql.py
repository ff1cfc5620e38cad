"""DuckDB reference queries for the final output of the flow streams."""

from flowsieve.plans.shared_sql import COMPLETE_FLOWS, SCALED_FLOWS, probability

STREAM_CLEAN_FLOWS = f"""
WITH {COMPLETE_FLOWS}
SELECT flow_id, received_at, label, (label <> 'BENIGN')::INT AS label_binary, features::FLOAT[] AS features
FROM complete QUALIFY row_number() OVER (PARTITION BY label, complete.features ORDER BY received_at, flow_id) = 1
"""

STREAM_ALERT_COUNTS = f"""
WITH {SCALED_FLOWS}, scored AS (SELECT *, {probability("features", "robust")} AS p FROM scaled)
SELECT host_id, to_timestamp(floor(epoch(started_at) / 600) * 600) AS window_start, count(*) AS flow_count,
    count(*) FILTER (p >= 0.5) AS alerts, round(max(p), 6) AS max_probability
FROM scored WHERE host_id IS NOT NULL AND received_at <= started_at + INTERVAL 10 MINUTE GROUP BY ALL
"""
