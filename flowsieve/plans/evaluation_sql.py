"""DuckDB reference SQL for the evaluation jobs."""

from flowsieve.plans.captures_sql import MERGE_CAPTURE_FILES
from flowsieve.plans.shared_sql import trailing_window_list, string_list_literal
from flowsieve.schema import FEATURE_HEADERS

CONFUSION_COUNTS = """
    usable AS (
        SELECT DISTINCT run_id, stage, eval_set, example_id, scored_at, label_binary AS actual,
            attack_probability AS p, (attack_probability >= 0.5)::INT AS predicted
        FROM predictions
        WHERE label_binary IN (0, 1) AND attack_probability BETWEEN 0 AND 1 AND NOT isnan(attack_probability)
    ),
    counts AS (
        SELECT run_id, stage, eval_set,
            count(*) FILTER (actual = 0 AND predicted = 0) AS tn, count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
            count(*) FILTER (actual = 1 AND predicted = 0) AS fn, count(*) FILTER (actual = 1 AND predicted = 1) AS tp,
            avg((actual = predicted)::INT) AS accuracy
        FROM usable GROUP BY ALL
    )"""

_RATES = """tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, roc_auc,
    fp / greatest(fp + tn, 1) AS false_positive_rate, fn / greatest(fn + tp, 1) AS false_negative_rate"""

EVALUATE_PREDICTIONS = f"""
WITH {CONFUSION_COUNTS},
areas AS (
    SELECT run_id, stage, eval_set, avg((sign(attack.p - benign.p) + 1) / 2) AS roc_auc
    FROM usable attack JOIN usable benign USING (run_id, stage, eval_set)
    WHERE attack.actual = 1 AND benign.actual = 0 GROUP BY ALL
)
SELECT counts.*, {_RATES}
FROM counts LEFT JOIN areas USING (run_id, stage, eval_set)
"""

CONFUSION_MATRICES = f"""
WITH {CONFUSION_COUNTS},
cells AS (
    SELECT run_id, stage, eval_set, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
        unnest([tn, fp, fn, tp]) AS examples
    FROM counts
)
SELECT *, examples / greatest(1, max(examples) OVER (PARTITION BY run_id, stage, eval_set, actual)) AS intensity
FROM cells
"""

CLASSIFICATION_REPORTS = f"""
WITH {CONFUSION_COUNTS},
tallies AS (
    SELECT run_id, stage, eval_set, class, count(*) FILTER (actual = class) AS support,
        count(*) FILTER (predicted = class) AS calls, count(*) FILTER (actual = class AND predicted = class) AS hits
    FROM (SELECT *, unnest([0, 1]) AS class FROM usable) GROUP BY ALL HAVING support + calls > 0
),
classes AS (
    SELECT run_id, stage, eval_set, class::VARCHAR AS entry, hits / greatest(calls, 1) AS "precision",
        hits / greatest(support, 1) AS recall, if(hits = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1,
        support
    FROM tallies
),
weighted AS (
    SELECT *, unnest(['macro avg', 'weighted avg']) AS average, unnest([1, support]) AS weight FROM classes
),
entries AS (
    FROM classes
    UNION ALL
    SELECT run_id, stage, eval_set, average, sum(weight * "precision") / sum(weight),
        sum(weight * recall) / sum(weight), sum(weight * f1) / sum(weight), sum(support)::BIGINT
    FROM weighted GROUP BY ALL
)
SELECT entries.*, accuracy FROM entries JOIN counts USING (run_id, stage, eval_set)
"""

STAGE_VERDICT_CHANGES = f"""
WITH {CONFUSION_COUNTS},
pairs AS (
    SELECT run_id, eval_set, baseline.actual = baseline.predicted AS was_right,
        robust.actual = robust.predicted AS is_right
    FROM (FROM usable WHERE stage = 'baseline') baseline
    FULL JOIN (FROM usable WHERE stage = 'robust') robust USING (run_id, eval_set, example_id)
)
SELECT run_id, eval_set, count(*) FILTER (was_right AND is_right) AS both_right,
    count(*) FILTER (NOT was_right AND NOT is_right) AS both_wrong,
    count(*) FILTER (NOT was_right AND is_right) AS repaired, count(*) FILTER (was_right AND NOT is_right) AS broken,
    count(*) FILTER (is_right IS NULL) AS baseline_only, count(*) FILTER (was_right IS NULL) AS robust_only,
    avg(is_right::INT - was_right::INT) AS accuracy_gain
FROM pairs GROUP BY run_id, eval_set
"""

EVALUATE_ON_CAPTURES = f"""
WITH cells AS (
    SELECT file_path, line_no, (label <> 'BENIGN')::INT AS actual,
        unnest(features) AS x, unnest({string_list_literal(FEATURE_HEADERS)}) AS header_name
    FROM ({MERGE_CAPTURE_FILES}) WHERE label <> 'nan'
),
scaled AS (
    SELECT file_path, line_no, actual, list((x - center) / spread ORDER BY feature_no) AS features
    FROM cells JOIN model_features USING (header_name)
    WHERE isfinite(x) GROUP BY ALL HAVING count(*) = (SELECT count(*) FROM model_features)
),
windowed AS (SELECT *, flatten({trailing_window_list("features", 10, "file_path", "line_no")}) AS joined FROM scaled),
logits AS (
    SELECT file_path, stage, actual, unnest(['tabular', 'sequence']) AS head, unnest([
        row_bias + list_dot_product(features, row_weights), window_bias + list_dot_product(joined, window_weights)
    ]) AS logit
    FROM windowed, detectors
),
scores AS (
    SELECT unnest([file_path, 'all']) AS file_path, stage, head, actual, 1 / (1 + exp(-logit)) AS p
    FROM logits WHERE logit IS NOT NULL
),
counts AS (
    SELECT file_path, stage, head,
        count(*) FILTER (actual = 0 AND p < 0.5) AS tn, count(*) FILTER (actual = 0 AND p >= 0.5) AS fp,
        count(*) FILTER (actual = 1 AND p < 0.5) AS fn, count(*) FILTER (actual = 1 AND p >= 0.5) AS tp,
        avg((actual = (p >= 0.5)::INT)::INT) AS accuracy
    FROM scores GROUP BY ALL
),
areas AS (
    SELECT file_path, stage, head, avg((sign(round(attack.p, 6) - round(benign.p, 6)) + 1) / 2) AS roc_auc
    FROM scores attack JOIN scores benign USING (file_path, stage, head)
    WHERE attack.actual = 1 AND benign.actual = 0 GROUP BY ALL
)
SELECT counts.*, {_RATES} FROM counts LEFT JOIN areas USING (file_path, stage, head)
"""
