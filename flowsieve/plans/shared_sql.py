"""DuckDB SQL fragments shared by the reference queries of several jobs.

The queries define each job's expected output and are written for clarity rather than scalability.
"""

from collections.abc import Iterable

from flowsieve.schema import FEATURE_COLUMNS

_SPACE = r"[\s\x0B\x{85}\p{Z}]"
_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
NUMBER_PATTERN = rf"{_DECIMAL}|[+-]?(?i:inf|infinity)"


def expand_template(template: str, names: Iterable[str]) -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with commas."""
    return ", ".join(template.replace("@", name) for name in names)


def string_list_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL list literal."""
    return "[" + expand_template("'@'", values) + "]"


def stripped(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace from ``text``."""
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def parse_number(text: str, pattern: str = _DECIMAL) -> str:
    """Return SQL that casts trimmed ``text`` to a double, or yields null if it does not match ``pattern``."""
    return f"CASE WHEN regexp_full_match({stripped(text)}, '{pattern}') THEN TRY_CAST({stripped(text)} AS DOUBLE) END"


def cells(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted fields."""
    return rf"""list_transform(
        regexp_extract_all(',' || {line}, ',((?:[^,"]|"[^"]*")*)', 1),
        lambda raw: if(regexp_full_match(raw, '\s*".*"\s*'), replace(regexp_extract(raw, '"(.*)"', 1), '""', '"'), raw)
    )"""


def probability(features: str, stage: str, head: str = "row") -> str:
    """Return SQL for a saved detector's predicted probability, which is null if any feature is not finite."""
    bias, weights = (
        f"(SELECT {head}_{param} FROM detectors WHERE stage = '{stage}')"
        for param in ("bias", "weights")
    )
    logit = f"({bias} + list_dot_product({features}::DOUBLE[], {weights}))"
    return f"CASE WHEN isfinite({logit}) THEN 1 / (1 + exp(-{logit})) END"


def trailing_window_list(
    value: str, window_size: int, partition_by: str, order_by: str
) -> str:
    """Return SQL that collects ``value`` over a window ending at the current row; null for incomplete windows."""
    window_spec = f"(PARTITION BY {partition_by} ORDER BY {order_by} ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count(*) OVER {window_spec} = {window_size} THEN list({value}) OVER {window_spec} END"


def scored_series_ctes(partition_by: str) -> str:
    """Build CTEs that score ``numbered`` (partition_by, row_no, features) with the robust row and window detectors."""
    return f"""
    windowed AS (SELECT *, flatten({trailing_window_list("features", 10, partition_by, "row_no")}) AS joined FROM numbered),
    chances AS (
        SELECT *, {probability("features", "robust")} AS p, {probability("joined", "robust", "window")} AS q
        FROM windowed
    ),
    scored AS (
        SELECT {partition_by}, row_no,
            round(p, 6) AS attack_probability, coalesce(p >= 0.5, false)::INT AS predicted_binary_label,
            round(q, 6) AS window_probability, if(row_no >= 9, coalesce(q >= 0.5, false)::INT, NULL) AS window_label
        FROM chances
    )"""


def csv_ctes(lines_table: str, strip_names: bool, rename_repeats: bool) -> str:
    """Build the ``headers``, ``header_names`` and ``data_lines`` CTEs from a table of CSV lines."""
    name = stripped("cell") if strip_names else "cell"
    duplicate_index = (
        f"(row_number() OVER (PARTITION BY file_path, {name} ORDER BY at_cell) - 1)"
    )
    suffix = (
        f"if({duplicate_index} = 0, '', '.' || {duplicate_index})"
        if rename_repeats
        else "''"
    )
    return f"""
    lines AS (SELECT *, {stripped("line_text")} = '' AS blank FROM {lines_table}),
    filled AS (
        SELECT *, {cells("line_text")} AS cells, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS place
        FROM lines WHERE NOT blank
    ),
    headers AS (SELECT file_path, line_text AS header_text, cells AS header FROM filled WHERE place = 1),
    header_names AS (
        SELECT file_path, at_cell, cell, {name} || {suffix} AS name
        FROM (SELECT file_path, unnest(header) AS cell, generate_subscripts(header, 1) AS at_cell FROM headers)
    ),
    data_lines AS (
        SELECT file_path, line_no, cells, len(cells) - len(header) AS surplus, line_text = header_text AS is_header
        FROM filled JOIN headers USING (file_path) WHERE place > 1
    )"""


def elements(table: str, columns: str) -> str:
    """Build a subquery that selects ``columns`` and explodes ``features`` into (feature_no, x) rows."""
    exploded_cols = "generate_subscripts(features, 1) - 1 AS feature_no, unnest(features)::DOUBLE AS x"
    return f"(SELECT {columns}, {exploded_cols} FROM {table})"


def largest_shifts_cte(key: str) -> str:
    """Build the ``shifts`` CTE: the top five feature shifts per ``key`` in ``pairs`` (key, originals, morpheds)."""
    return f"""
    compared AS (
        SELECT {key}, generate_subscripts(originals, 1) - 1 AS feature_no,
            unnest(originals) AS original, unnest(morpheds) AS morphed
        FROM pairs
    ),
    shifts AS (
        SELECT {key}, feature_no,
            row_number() OVER (
                PARTITION BY {key} ORDER BY abs(morphed::DOUBLE - original::DOUBLE) DESC, feature_no DESC
            )::INT AS shift_rank,
            header_name AS feature, original, morphed, if(morphed > original, 'increased', 'decreased') AS shift,
            CASE WHEN lower(header_name) LIKE '%port%' THEN 'rate_limit'
                WHEN regexp_matches(lower(header_name), 'length|size') THEN 'inspect_payload'
                WHEN lower(header_name) LIKE '%flag%' THEN 'firewall_flags'
                WHEN regexp_matches(lower(header_name), 'duration|time') THEN 'timeout'
                ELSE 'update_signature' END AS counter_measure
        FROM compared JOIN model_features USING (feature_no) QUALIFY shift_rank <= 5
    )"""


CLEAN_LABEL = f"coalesce({stripped('label')}, 'nan')"
ALL_FINITE = "len(list_filter(features, lambda x: isfinite(x))) = len(features)"
TRAIN_ROWS = "(SELECT * FROM training_rows WHERE split_name = 'train')"
ATTACK_WEIGHT = f"""(
    SELECT greatest(1, count(*) FILTER (label_binary = 0) / greatest(count(*) FILTER (label_binary = 1), 1))
    FROM {TRAIN_ROWS}
)"""
THREAT_LEVEL = """CASE WHEN attack_percent < 30 THEN 'LOW' WHEN attack_percent < 60 THEN 'MODERATE'
    WHEN attack_percent < 80 THEN 'HIGH' ELSE 'CRITICAL' END"""

COMPLETE_FLOWS = f"""
    labelled AS (
        SELECT flow_id, host_id, started_at, received_at, {CLEAN_LABEL} AS label,
            [{expand_template("@ + 0.0", FEATURE_COLUMNS)}] AS features
        FROM flows
    ),
    complete AS (SELECT * FROM labelled WHERE {ALL_FINITE})"""

SCALED_FLOWS = f"""
    scaled AS (
        SELECT flow_id, host_id, started_at, received_at, list((x - center) / spread ORDER BY feature_no) AS features
        FROM (UNPIVOT flows ON {", ".join(FEATURE_COLUMNS)} INTO NAME column_name VALUE x)
        JOIN model_features USING (column_name)
        WHERE isfinite(x) GROUP BY ALL HAVING count(*) = (SELECT count(*) FROM model_features)
    )"""

SAMPLE_SHIFTS = f"""
    pairs AS (
        SELECT sample_id, real_row.features AS originals, attack.features AS morpheds
        FROM synthetic_attacks attack JOIN training_rows real_row USING (row_id)
    ),
    {largest_shifts_cte("sample_id")}"""
