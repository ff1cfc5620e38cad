"""DuckDB reference queries for the synthetic attack jobs."""

from flowsieve.plans.features_sql import CENTROIDS
from flowsieve.plans.shared_sql import (
    SAMPLE_SHIFTS,
    expand_template,
    elements,
    probability,
)
from flowsieve.schema import STAGES

DETECTION_BY_ROUND = f"""
WITH scored AS (
    SELECT unnest([round_id, 0]) AS round_id, {expand_template(probability("features", "@") + " AS @", STAGES)}
    FROM synthetic_attacks
)
SELECT round_id, count(*) AS samples, {expand_template("count(*) FILTER (@ >= 0.5) AS @_detected", STAGES)},
    {expand_template("100 * @_detected / samples AS @_percent", STAGES)}, 100 - baseline_percent AS fooling_percent,
    100 * (robust_detected - baseline_detected) / nullif(baseline_detected, 0) AS improvement_percent,
    100 * (robust_detected - baseline_detected) / nullif(samples - baseline_detected, 0) AS miss_reduction_percent
FROM scored GROUP BY round_id
"""

SYNTHETIC_ATTACK_WINDOWS = f"""
WITH placed AS (
    SELECT *, (row_number() OVER (PARTITION BY round_id ORDER BY sample_id) - 1) // 10 AS window_no
    FROM synthetic_attacks
),
windows AS (
    SELECT round_id, window_no, min(sample_id) AS first_sample_id, 1 AS label_binary,
        list(features ORDER BY sample_id) AS steps
    FROM placed GROUP BY round_id, window_no HAVING count(*) = 10
)
SELECT *, {expand_template(f"round({probability('flatten(steps)', '@', 'window')}, 6) AS @_probability", STAGES)} FROM windows
"""

SYNTHETIC_DRIFT = f"""
WITH {CENTROIDS},
cells AS {elements("synthetic_attacks", "round_id, sample_id, label_id")},
to_class AS (
    SELECT round_id, count(DISTINCT sample_id) AS samples, count(DISTINCT sample_id) FILTER (n > 0) AS "matched",
        avg((x - mean) ** 2) AS class_error
    FROM cells LEFT JOIN centroids USING (label_id, feature_no) GROUP BY round_id
),
to_benign AS (
    SELECT round_id, coalesce(avg((mean - benign_mean) ** 2), 0) AS benign_error
    FROM (SELECT round_id, feature_no, avg(x) AS mean FROM cells GROUP BY ALL) LEFT JOIN benign USING (feature_no)
    GROUP BY round_id
)
SELECT *, 0.15 * class_error + 0.05 * benign_error AS penalty FROM to_class JOIN to_benign USING (round_id)
"""

TOP_FEATURE_SHIFTS = f"WITH {SAMPLE_SHIFTS} SELECT sample_id, shift_rank, feature, original, morphed, shift FROM shifts"

COUNTER_MEASURES_BY_CLASS = f"""
WITH {SAMPLE_SHIFTS},
calls AS (
    SELECT *, count(*) OVER (PARTITION BY label_id, feature_no) AS feature_calls
    FROM shifts JOIN synthetic_attacks USING (sample_id) WHERE shift_rank <= 4
)
SELECT label_id, counter_measure, count(*) AS mentions, count(DISTINCT sample_id) AS samples,
    first(feature ORDER BY feature_calls DESC, feature_no) AS top_feature
FROM calls GROUP BY label_id, counter_measure
"""
