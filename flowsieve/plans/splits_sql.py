"""DuckDB SQL equivalents of the split jobs."""

from flowsieve.plans.shared_sql import ATTACK_WEIGHT, expand_template
from flowsieve.schema import SPLITS

SPLIT_CLASS_COUNTS = """
WITH splits AS (SELECT split_name, count(*) AS split_rows FROM training_rows GROUP BY split_name),
classes AS (SELECT label_id, count(*) AS all_rows FROM training_rows GROUP BY label_id),
grid AS (SELECT *, unnest((SELECT list(label_id) FROM classes)) AS label_id FROM splits)
SELECT split_name, label_id, label, count(row_id) AS class_rows, split_rows,
    class_rows / split_rows AS share_of_split, class_rows / all_rows AS share_of_class
FROM grid JOIN classes USING (label_id)
LEFT JOIN label_names USING (label_id) LEFT JOIN training_rows USING (split_name, label_id)
GROUP BY split_name, label_id, label, split_rows, all_rows
"""

WRITE_SPLIT_FILES = """
SELECT split_name, row_number() OVER (PARTITION BY split_name ORDER BY row_id) - 1 AS row_no,
    label_id, label_binary, features
FROM training_rows
"""

TRAINING_MANIFEST = f"""
SELECT (SELECT count(*) FROM model_features)::INT AS feature_count,
    (SELECT list(label ORDER BY label_id) FROM label_names) AS label_names,
    {expand_template("count(*) FILTER (split_name = '@') AS @_rows", SPLITS)},
    {expand_template("greatest(0, @_rows - 9) AS sequence_@_rows", SPLITS)},
    count(*) FILTER (split_name = 'train' AND label_binary = 1) AS attack_rows,
    count(*) FILTER (split_name = 'train' AND label_binary = 1 AND row_no >= 9) AS attack_windows,
    {ATTACK_WEIGHT} AS attack_weight,
    greatest(4, 3 * attack_rows // 4) AS synthetic_rows, greatest(2, 3 * attack_windows // 4) AS synthetic_windows
FROM ({WRITE_SPLIT_FILES})
"""
