"""DuckDB reference queries for the final output of the request and synthetic attack streams."""

from flowsieve.plans.requests_sql import REQUEST_ROWS
from flowsieve.plans.shared_sql import SAMPLE_SHIFTS, expand_template, probability
from flowsieve.schema import STAGES

STREAM_SCORE_REQUESTS = f"""
WITH {REQUEST_ROWS}
SELECT request_id, row_no, client_id, round(p, 6) AS attack_probability,
    coalesce(p >= 0.5, false)::INT AS predicted_binary_label
FROM (SELECT *, {probability("features", "robust")} AS p FROM numbered)
"""

STREAM_EVASION_SHIFTS = f"""
WITH {SAMPLE_SHIFTS},
explained AS (
    SELECT sample_id, list(feature ORDER BY shift_rank) AS top_features,
        list(counter_measure ORDER BY shift_rank)[:4] AS counter_measures
    FROM shifts GROUP BY sample_id
)
SELECT sample_id, {expand_template(probability("features", "@") + " < 0.5 AS evades_@", STAGES)}, top_features, counter_measures
FROM explained JOIN synthetic_attacks USING (sample_id)
"""
