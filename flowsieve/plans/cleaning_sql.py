"""DuckDB reference SQL for the cleaning jobs."""

from flowsieve.plans.shared_sql import CLEAN_LABEL, COMPLETE_FLOWS

CLEAN_FLOWS = f"""
WITH {COMPLETE_FLOWS}
SELECT min(flow_id) AS flow_id, row_number() OVER (ORDER BY min(flow_id)) - 1 AS row_no,
    label, features::FLOAT[] AS features
FROM complete GROUP BY label, complete.features
"""

CLEANING_AUDIT = f"""
WITH {COMPLETE_FLOWS},
raw AS (
    SELECT label, count(*) AS raw_rows,
        count(*) FILTER (len(list_filter(features, lambda x: x IS NULL OR isnan(x))) > 0) AS missing_rows
    FROM labelled GROUP BY label
),
contents AS (SELECT label, features, count(*) AS copies FROM complete GROUP BY ALL)
SELECT label, raw_rows, missing_rows,
    (raw_rows - missing_rows - coalesce(sum(copies), 0))::BIGINT AS infinite_rows,
    coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows, count(copies) AS clean_rows,
    count(copies) - count(DISTINCT features::FLOAT[]) AS narrowed_duplicates, coalesce(max(copies), 0) AS largest_group
FROM raw LEFT JOIN contents USING (label) GROUP BY label, raw_rows, missing_rows
"""

ENCODE_LABELS = f"""
SELECT flow_id, label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_id,
    (label <> 'BENIGN')::INT AS label_binary
FROM (SELECT flow_id, {CLEAN_LABEL} AS label FROM flows)
"""
