"""DuckDB reference queries for the final output of the metric streams."""

from flowsieve.plans.evaluation_sql import CONFUSION_COUNTS
from flowsieve.plans.run_reports_sql import LATEST_FILES, METRIC_MEMBERS

STREAM_RUNNING_METRICS = f"""
WITH {CONFUSION_COUNTS},
times AS (SELECT run_id, stage, eval_set, max(scored_at) AS last_scored_at FROM usable GROUP BY ALL)
SELECT counts.*, fp / greatest(fp + tn, 1) AS false_positive_rate, fn / greatest(fn + tp, 1) AS false_negative_rate,
    last_scored_at
FROM counts JOIN times USING (run_id, stage, eval_set)
"""

STREAM_UPSERT_RUN_METRICS = f"""
WITH {LATEST_FILES}
SELECT run_id, file_name, written_at, versions, members IS NOT NULL AS readable, {METRIC_MEMBERS}
FROM latest WHERE ends_with(file_name, '_metrics.json')
"""
