"""DuckDB reference queries for the request jobs."""

from flowsieve.plans.shared_sql import (
    NUMBER_PATTERN,
    parse_number,
    largest_shifts_cte,
    scored_series_ctes,
)

REQUEST_ROWS = f"""
    requests AS (
        SELECT request_id, client_id, if(json_valid(body), body, NULL)::JSON AS body, count(*) AS deliveries
        FROM score_requests GROUP BY ALL
    ),
    listed AS (SELECT *, if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), [body]) AS items FROM requests),
    checked AS (
        SELECT *, CASE WHEN body IS NULL THEN 'unreadable'
            WHEN list_bool_and(list_transform(items, lambda item: coalesce(json_type(item), '') = 'OBJECT')) THEN 'ok'
            ELSE 'wrong_shape' END AS status
        FROM listed
    ),
    objects AS (
        SELECT request_id, client_id, (generate_subscripts(items, 1) - 1)::INT AS row_no, unnest(items) AS item
        FROM checked WHERE status = 'ok'
    ),
    members AS (
        SELECT request_id, row_no, unnest(json_keys(item)) AS header_name,
            unnest(json_extract_string(item, '$.*')) AS content, generate_subscripts(json_keys(item), 1) AS place
        FROM objects
    ),
    last_members AS (FROM members QUALIFY place = max(place) OVER (PARTITION BY request_id, row_no, header_name)),
    numbered AS (
        SELECT request_id, client_id, row_no,
            list(coalesce({parse_number("content", NUMBER_PATTERN)}, 0)::FLOAT ORDER BY feature_no) AS features
        FROM (SELECT *, unnest((SELECT list(header_name) FROM model_features)) AS header_name FROM objects)
        JOIN model_features USING (header_name) LEFT JOIN last_members USING (request_id, row_no, header_name)
        GROUP BY request_id, client_id, row_no
    )"""

VALIDATE_SCORE_REQUESTS = f"""
WITH {REQUEST_ROWS},
findings AS (
    SELECT request_id, count(DISTINCT row_no)::INT AS input_rows,
        input_rows * (SELECT count(*) FROM model_features) - count(feature_no) AS missing_values,
        list_sort(list_distinct(list(if(feature_no IS NULL, header_name, NULL)))) AS unknown_names,
        greatest(0, input_rows - 9) AS windows
    FROM objects LEFT JOIN last_members USING (request_id, row_no) LEFT JOIN model_features USING (header_name)
    GROUP BY request_id
)
SELECT request_id, deliveries, status, input_rows, missing_values, unknown_names, windows
FROM checked LEFT JOIN findings USING (request_id)
"""

ANSWER_SCORE_REQUESTS = (
    f"WITH {REQUEST_ROWS}, {scored_series_ctes('request_id')} SELECT * FROM scored"
)

EXPLAIN_EVASION_REQUESTS = f"""
WITH {REQUEST_ROWS},
pairs AS (
    SELECT request_id, features AS originals,
        (SELECT features FROM synthetic_attacks ORDER BY label_id, round_id DESC, sample_id LIMIT 1) AS morpheds
    FROM numbered WHERE row_no = 0
),
{largest_shifts_cte("request_id")}
SELECT request_id, shift_rank, feature, original, morphed, shift,
    if(shift_rank <= 4, counter_measure, NULL) AS counter_measure
FROM shifts
"""
