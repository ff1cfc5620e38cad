"""DuckDB reference queries for the feature jobs."""

from flowsieve.plans.shared_sql import (
    COMPLETE_FLOWS,
    TRAIN_ROWS,
    elements,
    string_list_literal,
)
from flowsieve.schema import FEATURE_COLUMNS

FLOW_MOMENTS = f"""
    {COMPLETE_FLOWS},
    cells AS {elements("complete", "flow_id")},
    moments AS (
        SELECT feature_no, {string_list_literal(FEATURE_COLUMNS)}[feature_no + 1] AS feature, count(*) AS n, avg(x) AS mean,
            min(x) AS low, max(x) AS high, min(x) < max(x) AS varies, if(min(x) < max(x), var_pop(x), 0) AS variance
        FROM cells GROUP BY feature_no
    )"""

VARIANCE_FILTER = f"""
WITH {FLOW_MOMENTS}
SELECT feature, moments.feature_no::INT AS column_no, variance, varies AS kept,
    if(varies, count(*) FILTER (varies) OVER (ORDER BY moments.feature_no) - 1, NULL)::INT AS feature_no
FROM moments
"""

CORRELATION_FILTER = f"""
WITH {FLOW_MOMENTS},
varying AS (SELECT flow_id, feature_no, feature, x FROM cells JOIN moments USING (feature_no) WHERE varies),
pairs AS (
    SELECT a.feature, b.feature AS partner, b.feature_no AS partner_no, abs(corr(a.x, b.x)) AS strength
    FROM varying a JOIN varying b USING (flow_id) WHERE b.feature_no < a.feature_no GROUP BY ALL
)
SELECT feature, max(strength) AS max_correlation, coalesce(max(strength) > 0.98, false) AS dropped,
    arg_min(partner, partner_no) FILTER (strength > 0.98) AS first_match
FROM moments LEFT JOIN pairs USING (feature) WHERE varies GROUP BY feature
"""

STANDARD_SCALE_FLOWS = f"""
WITH {FLOW_MOMENTS}
SELECT flow_id, list(if(varies, (x - mean) / sqrt(variance), 0)::FLOAT ORDER BY feature_no) AS features
FROM cells JOIN moments USING (feature_no) GROUP BY flow_id
"""

MINMAX_SCALE_FLOWS = f"""
WITH {FLOW_MOMENTS}
SELECT flow_id, list(if(varies, (x - low) / (high - low), 0)::FLOAT ORDER BY feature_no) AS features
FROM cells JOIN moments USING (feature_no) GROUP BY flow_id
"""

CHECK_TRAIN_FITTED_SCALING = f"""
WITH cells AS {elements("training_rows", "split_name")},
fitted AS (
    SELECT feature_no, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS low, max(x) AS high
    FROM cells WHERE split_name = 'train' GROUP BY feature_no
),
scaled AS (
    SELECT split_name, header_name AS feature, x NOT BETWEEN low AND high AS outside,
        (x - mean) / if(low < high, deviation, 1) AS standard, (x - low) / if(low < high, high - low, 1) AS minmax
    FROM cells JOIN fitted USING (feature_no) JOIN model_features USING (feature_no)
)
SELECT split_name, feature, round(avg(standard), 6) AS scaled_mean, round(stddev_pop(standard), 6) AS scaled_std,
    round(min(minmax), 6) AS minmax_low, round(max(minmax), 6) AS minmax_high, count(*) FILTER (outside) AS outside_rows
FROM scaled GROUP BY split_name, feature
"""

UNSCALE_SYNTHETIC_ATTACKS = f"""
SELECT sample_id, label, 1 AS label_binary, list(x * spread + center ORDER BY feature_no) AS raw_features
FROM {elements("synthetic_attacks", "sample_id, label_id")}
JOIN model_features USING (feature_no) LEFT JOIN label_names USING (label_id)
GROUP BY sample_id, label
"""

CENTROIDS = f"""
    train AS {elements(TRAIN_ROWS, "label_id, label_binary")},
    benign AS (SELECT feature_no, avg(x) AS benign_mean FROM train WHERE label_binary = 0 GROUP BY feature_no),
    centroids AS (SELECT label_id, label_binary, feature_no, count(*) AS n, avg(x) AS mean FROM train GROUP BY ALL)"""

CLASS_CENTROIDS = f"""
WITH {CENTROIDS}
SELECT label_id, label_binary, n AS class_rows, list(mean ORDER BY feature_no) AS centroid,
    avg((mean - benign_mean) ** 2) AS benign_gap
FROM centroids LEFT JOIN benign USING (feature_no) GROUP BY ALL
"""
