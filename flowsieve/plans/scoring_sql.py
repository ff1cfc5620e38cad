"""DuckDB reference queries for the scoring jobs."""

from flowsieve.plans.shared_sql import (
    ATTACK_WEIGHT,
    SCALED_FLOWS,
    THREAT_LEVEL,
    expand_template,
    trailing_window_list,
    probability,
    string_list_literal,
)
from flowsieve.schema import SPLITS, STAGES

SCORE_RAW_FLOWS = f"""
WITH {SCALED_FLOWS}, scored AS (SELECT flow_id, {expand_template(probability("features", "@") + " AS @", STAGES)} FROM scaled)
SELECT flow_id, robust IS NOT NULL AS scorable, {expand_template("round(@, 6) AS @_probability", STAGES)},
    (robust >= 0.5)::INT AS predicted_binary_label
FROM flows LEFT JOIN scored USING (flow_id)
"""

HOURLY_THREAT_LEVEL = f"""
WITH {SCALED_FLOWS}, scored AS (SELECT *, {probability("features", "robust")} >= 0.5 AS alarm FROM scaled)
SELECT to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS hour_start, count(*) AS flow_count,
    count(*) FILTER (alarm) AS flagged, count(DISTINCT host_id) FILTER (alarm) AS flagged_hosts,
    100 * flagged / flow_count AS attack_percent, {THREAT_LEVEL} AS threat_level
FROM scored WHERE started_at IS NOT NULL GROUP BY hour_start
"""

DETECTION_BY_CLASS = f"""
WITH scored AS (SELECT *, {expand_template(probability("features", "@") + " AS @", STAGES)} FROM training_rows)
SELECT split_name, label_id, label, count(*) AS class_rows, {expand_template("count(*) FILTER (@ >= 0.5) AS @_flagged", STAGES)},
    {expand_template("@_flagged / class_rows AS @_rate", STAGES)}
FROM scored LEFT JOIN label_names USING (label_id)
WHERE split_name IN ('validation', 'test') GROUP BY split_name, label_id, label
"""

WEIGHTED_LOG_LOSS = f"""
WITH inputs AS (
    SELECT *, unnest((SELECT list(stage) FROM detectors)) AS stage
    FROM (SELECT *, flatten({trailing_window_list("features", 10, "split_name", "row_id")}) AS joined FROM training_rows)
),
logits AS (
    UNPIVOT (
        SELECT stage, split_name, label_binary, row_bias + list_dot_product(features::DOUBLE[], row_weights) AS tabular,
            window_bias + list_dot_product(joined::DOUBLE[], window_weights) AS "sequence"
        FROM inputs JOIN detectors USING (stage)
    ) ON tabular, "sequence" INTO NAME head VALUE z
),
costs AS (
    SELECT *, if(label_binary = 1, {ATTACK_WEIGHT}, 1) AS weight, if(label_binary = 1, -z, z) AS wrong FROM logits
),
heads AS (SELECT stage, unnest(['tabular', 'sequence']) AS head FROM detectors),
sets AS (SELECT *, unnest({string_list_literal(SPLITS)}) AS split_name FROM heads)
SELECT stage, head, split_name, count(z) AS examples, {ATTACK_WEIGHT} AS attack_weight,
    coalesce(avg(weight * if(wrong > 40, wrong, ln(1 + exp(wrong)))), 0) AS loss
FROM sets LEFT JOIN costs USING (stage, head, split_name) GROUP BY stage, head, split_name
"""
