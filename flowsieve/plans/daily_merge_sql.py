"""DuckDB reference SQL for the daily merge job."""

from flowsieve.plans.shared_sql import COMPLETE_FLOWS

MERGE_DAILY_FLOWS = f"""
WITH {COMPLETE_FLOWS},
dated AS (SELECT flow_id, make_timestamp(epoch_us(received_at))::DATE AS load_day FROM flows),
fates AS (
    SELECT flow_id, CASE WHEN row_number() OVER same = 1 THEN 'inserted'
        WHEN first(load_day) OVER same < load_day THEN 'known' ELSE 'repeated' END AS fate
    FROM complete JOIN dated USING (flow_id)
    WINDOW same AS (PARTITION BY label, features ORDER BY load_day, flow_id)
),
days AS (
    SELECT load_day, count(*) AS received, count(*) FILTER (fate IS NULL) AS rejected,
        count(*) FILTER (fate = 'known') AS known, count(*) FILTER (fate = 'repeated') AS repeated,
        count(*) FILTER (fate = 'inserted') AS inserted
    FROM dated LEFT JOIN fates USING (flow_id) GROUP BY load_day
)
SELECT *, (sum(inserted) OVER (ORDER BY load_day))::BIGINT AS table_rows FROM days
"""
