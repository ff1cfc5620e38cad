"""DuckDB SQL equivalents of the upload jobs."""

from flowsieve.plans.shared_sql import (
    NUMBER_PATTERN,
    THREAT_LEVEL,
    csv_ctes,
    parse_number,
    probability,
    scored_series_ctes,
)


def _feature_alignment_ctes(value_expr: str, predicate: str) -> str:
    return f"""
    places AS (SELECT file_path, name AS header_name, max(at_cell) AS at_cell FROM header_names GROUP BY ALL),
    wanted AS (
        SELECT *, unnest((SELECT list(header_name) FROM model_features)) AS header_name FROM data_lines WHERE {predicate}
    ),
    parsed AS (
        SELECT file_path, line_no, feature_no, at_cell, {value_expr} AS x
        FROM wanted JOIN model_features USING (header_name) LEFT JOIN places USING (file_path, header_name)
    ),
    aligned AS (
        SELECT file_path, line_no, list(coalesce(x, 0)::FLOAT ORDER BY feature_no) AS features,
            (count(*) - count(at_cell))::INT AS absent_features, (count(at_cell) - count(x))::INT AS defaulted_cells
        FROM parsed GROUP BY file_path, line_no
    ),
    numbered AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1 AS row_no FROM aligned)"""


_UPLOAD_FOLDER_CTES = f"""
    {csv_ctes("upload_lines WHERE file_path LIKE '%.csv'", strip_names=False, rename_repeats=True)},
    {_feature_alignment_ctes(parse_number("cells[at_cell]", NUMBER_PATTERN), "surplus <= 0")}"""
_SELECTED_FILES_CTES = f"""
    {csv_ctes("upload_lines", strip_names=True, rename_repeats=False)},
    {_feature_alignment_ctes(parse_number("cells[at_cell]"), "surplus = 0")}"""

ALIGN_UPLOAD_FEATURES = f"WITH {_UPLOAD_FOLDER_CTES} SELECT * FROM aligned"

SCORE_UPLOAD_FOLDER = f"WITH {_UPLOAD_FOLDER_CTES}, {scored_series_ctes('file_path')} SELECT * FROM scored"

EXPORT_UPLOAD_VERDICTS = f"""
WITH {_SELECTED_FILES_CTES}
SELECT file_path, row_no + 1 AS row_no, if(p >= 0.5, 'ATTACK', 'BENIGN') AS prediction,
    printf('%.2f%%', 100 * if(p >= 0.5, p, 1 - p)) AS confidence, lower(prediction) AS status
FROM (SELECT *, {probability("features", "robust")} AS p FROM numbered)
"""

UPLOAD_THREAT_SUMMARY = f"""
WITH {_SELECTED_FILES_CTES}, {scored_series_ctes("file_path")}
SELECT file_path, count(*) FILTER (predicted_binary_label = 0) AS benign_rows,
    count(*) FILTER (predicted_binary_label = 1) AS attack_rows, greatest(0, count(*) - 9) AS windows,
    count(*) FILTER (window_label = 1) AS flagged_windows, 100 * attack_rows / count(*) AS attack_percent,
    {THREAT_LEVEL} AS threat_level
FROM scored GROUP BY file_path
"""
