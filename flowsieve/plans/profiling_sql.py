"""DuckDB reference queries for the profiling jobs."""

from flowsieve.plans.cleaning_sql import CLEAN_FLOWS
from flowsieve.plans.features_sql import FLOW_MOMENTS
from flowsieve.plans.shared_sql import (
    CLEAN_LABEL,
    COMPLETE_FLOWS,
    TRAIN_ROWS,
    elements,
    string_list_literal,
)
from flowsieve.schema import FEATURE_COLUMNS

PROFILE_CLEAN_FLOWS = f"""
WITH clean AS ({CLEAN_FLOWS})
SELECT {string_list_literal(FEATURE_COLUMNS)}[feature_no + 1] AS feature, count(*) AS clean_rows,
    count(*) - (SELECT count(DISTINCT (label, features)) FROM clean) AS duplicate_rows,
    avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM {elements("clean", "flow_id")} GROUP BY feature_no
"""

MISSING_VALUES = f"""
WITH {COMPLETE_FLOWS},
names AS (SELECT unnest({string_list_literal(FEATURE_COLUMNS)}) AS column_name, unnest(range({len(FEATURE_COLUMNS)})) AS feature_no),
counts AS (
    SELECT column_name, feature_no, count(flow_id) FILTER (x IS NULL OR isnan(x)) AS null_count,
        count(*) FILTER (isinf(x)) AS infinite_count
    FROM names LEFT JOIN {elements("labelled", "flow_id")} USING (feature_no) GROUP BY ALL
    UNION ALL
    SELECT 'label', {len(FEATURE_COLUMNS)}, count(*) FILTER (label IS NULL), 0 FROM flows
)
SELECT column_name, null_count, infinite_count,
    row_number() OVER (ORDER BY null_count DESC, feature_no)::INT AS missing_rank,
    missing_rank <= 20 AND (null_count > 0 OR max(null_count) OVER () = 0) AS in_top,
    (SELECT count(*) FROM flows) AS total_rows
FROM counts
"""

LABEL_SHARES = f"""
WITH ranked AS (
    SELECT label, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, label) AS place
    FROM (SELECT {CLEAN_LABEL} AS label FROM flows) GROUP BY label
)
SELECT least(place, 9)::INT AS label_rank, if(place <= 8, ranked.label, NULL) AS label, count(*)::INT AS classes,
    sum(n)::BIGINT AS flow_count, floor(1000 * sum(n) / (SELECT count(*) FROM flows) + 0.5) / 10 AS percent,
    sum(if(ranked.label = 'BENIGN', 0, n))::BIGINT AS attack_flows
FROM ranked GROUP BY 1, 2
"""

_TOP_VARIANCE_CTES = f"""
    {FLOW_MOMENTS},
    levels AS (
        SELECT *,
            (SELECT max(near.variance) FROM moments near WHERE near.variance <= own.variance * (1 + 1e-9)) AS level
        FROM moments own WHERE n > 1
    ),
    widest AS (
        SELECT row_number() OVER (ORDER BY level DESC, feature_no)::INT AS spread_rank, feature_no, feature, varies,
            variance * n / (n - 1) AS variance
        FROM levels QUALIFY spread_rank <= 15
    )"""

TOP_SPREAD_FEATURES = f"WITH {_TOP_VARIANCE_CTES} SELECT spread_rank, feature, variance, sqrt(variance) AS std FROM widest"

TOP_FEATURE_CORRELATIONS = f"""
WITH {_TOP_VARIANCE_CTES}, chosen AS (FROM cells JOIN widest USING (feature_no))
SELECT a.feature AS feature_a, b.feature AS feature_b, a.spread_rank AS rank_a, b.spread_rank AS rank_b,
    corr(a.x, b.x) FILTER (a.varies AND b.varies) AS correlation
FROM chosen a JOIN chosen b USING (flow_id) GROUP BY ALL
"""

LABEL_CORRELATIONS = f"""
WITH cells AS {elements(TRAIN_ROWS, "row_id, label_binary")},
scores AS (
    SELECT feature_no, corr(x, label_binary) AS r FROM cells GROUP BY feature_no
    HAVING min(x) < max(x) AND min(label_binary) < max(label_binary)
),
levels AS (
    SELECT *, (SELECT max(abs(near.r)) FROM scores near WHERE abs(near.r) <= abs(own.r) + 1e-9) AS level FROM scores own
),
best AS (SELECT *, row_number() OVER (ORDER BY level DESC, feature_no)::INT AS place FROM levels QUALIFY place <= 20),
chosen AS (FROM cells JOIN best USING (feature_no)),
pairs AS (
    SELECT a.place, a.feature_no, a.r, b.place AS other, corr(a.x, b.x) AS correlation
    FROM chosen a JOIN chosen b USING (row_id) GROUP BY ALL
)
SELECT place AS feature_rank, header_name AS feature, r AS label_correlation,
    list(correlation ORDER BY other) AS correlations
FROM pairs JOIN model_features USING (feature_no) GROUP BY ALL
"""
