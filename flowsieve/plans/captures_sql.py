"""DuckDB reference SQL for the capture jobs."""

from flowsieve.plans.shared_sql import (
    NUMBER_PATTERN,
    csv_ctes,
    parse_number,
    stripped,
    string_list_literal,
)
from flowsieve.schema import FEATURE_HEADERS

_FEATURES = string_list_literal(FEATURE_HEADERS)
_CAPTURES = f"""
    {csv_ctes("capture_lines WHERE lower(file_path) LIKE '%.csv'", strip_names=True, rename_repeats=True)},
    named AS (SELECT file_path, list(name ORDER BY at_cell) AS names FROM header_names GROUP BY file_path)"""

INVENTORY_CAPTURE_FILES = f"""
WITH {_CAPTURES},
files AS (
    SELECT file_path, blank_lines, coalesce(names, []) AS names
    FROM (SELECT file_path, count(*) FILTER (blank) AS blank_lines FROM lines GROUP BY file_path)
    LEFT JOIN named USING (file_path)
)
SELECT file_path, len(names)::INT AS header_cells, count(surplus) AS data_lines,
    count(*) FILTER (surplus < 0) AS short_lines, count(*) FILTER (surplus > 0) AS long_lines, blank_lines,
    list_contains(names, 'Label') AS has_label,
    list_filter({_FEATURES}, lambda name: NOT list_contains(names, name)) AS missing_features,
    list_filter(names, lambda name: name <> 'Label' AND NOT list_contains({_FEATURES}, name)) AS extra_columns
FROM files LEFT JOIN data_lines USING (file_path)
GROUP BY file_path, names, blank_lines
"""

FIND_NUMERIC_COLUMNS = f"""
WITH {_CAPTURES},
seen AS (
    SELECT file_path, at_cell, {stripped("cell")} AS column_name,
        CASE WHEN line_no IS NOT NULL THEN {stripped("coalesce(cells[at_cell], '')")} END AS content
    FROM header_names LEFT JOIN (FROM data_lines WHERE surplus <= 0 AND NOT is_header) USING (file_path)
)
SELECT file_path, (at_cell - 1)::INT AS cell_no, column_name,
    count(*) FILTER (regexp_full_match(content, '{NUMBER_PATTERN}')) AS numeric_cells,
    count(*) FILTER (content IN ('', 'NaN')) AS missing_cells,
    count(content) - numeric_cells - missing_cells AS text_cells,
    text_cells = 0 AND column_name <> 'Label' AS is_numeric
FROM seen GROUP BY file_path, at_cell, column_name
"""

MERGE_CAPTURE_FILES = f"""
WITH {_CAPTURES},
picked AS (
    SELECT file_path, line_no, cells[list_position(names, 'Label')] AS label_cell,
        list_transform({_FEATURES}, lambda name: cells[list_position(names, name)]) AS wanted
    FROM data_lines JOIN named USING (file_path) WHERE surplus <= 0
)
SELECT file_path, line_no, list_transform(wanted, lambda cell: {parse_number("cell", NUMBER_PATTERN)}) AS features,
    coalesce(nullif({stripped("label_cell")}, ''), 'nan') AS label
FROM picked
"""

LOAD_CAPTURE_FLOWS = f"""
SELECT row_number() OVER (ORDER BY file_path, line_no) - 1 AS flow_id, file_path, line_no, label
FROM ({MERGE_CAPTURE_FILES})
"""

DISCOVER_FEATURE_MATRIX = f"""
WITH {_CAPTURES},
usable AS (FROM data_lines WHERE surplus <= 0 AND NOT is_header),
contents AS (
    SELECT name, {stripped("coalesce(cells[at_cell], '')")} AS content
    FROM header_names JOIN usable USING (file_path) WHERE name <> 'Label'
),
kept AS (
    SELECT list(name ORDER BY name) AS wanted FROM (
        SELECT name FROM contents WHERE content NOT IN ('', 'NaN')
        GROUP BY name HAVING avg(regexp_full_match(content, '{NUMBER_PATTERN}')::INT) > 0.5
    )
),
picked AS (
    SELECT file_path, line_no, names, wanted, cells[list_position(names, 'Label')] AS label_cell,
        list_transform(wanted, lambda name: cells[list_position(names, name)]) AS found
    FROM usable JOIN named USING (file_path), kept
),
parsed AS (
    SELECT *, coalesce(nullif({stripped("label_cell")}, ''), 'nan') AS label,
        list_transform(found, lambda cell: {parse_number("cell")} + 0.0) AS numbers
    FROM picked
)
SELECT file_path, line_no, label, numbers::FLOAT[] AS features,
    list_filter(names, lambda name: name <> 'Label' AND NOT list_contains(wanted, name)) AS dropped_columns
FROM parsed WHERE len(list_filter(numbers, lambda x: isfinite(x))) = len(list_intersect(wanted, names))
QUALIFY row_number() OVER (PARTITION BY label, numbers ORDER BY file_path, line_no) = 1
"""
