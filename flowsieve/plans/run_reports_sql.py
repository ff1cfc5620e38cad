"""DuckDB reference queries for the run reports."""

from flowsieve.plans.shared_sql import (
    cells,
    parse_number,
    expand_template,
    stripped,
    string_list_literal,
)
from flowsieve.schema import LOSSES, METRICS, STAGES


def _cell(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _json_number(name: str) -> str:
    value = f"TRY_CAST(members ->> '{name}' AS DOUBLE)"
    return f"if(json_type(members, '{name}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite({value}), {value}, NULL)"


def _json_text(name: str) -> str:
    return (
        f"if(json_type(members, '{name}') = 'VARCHAR', members ->> '{name}', 'unknown')"
    )


METRIC_MEMBERS = expand_template(_json_number("@") + ' AS "@"', METRICS)

LATEST_FILES = f"""
    latest AS (
        SELECT *, count(*) OVER (PARTITION BY run_id, file_name) AS versions,
            if(json_valid(file_text), file_text, NULL)::JSON AS parsed,
            if(json_type(parsed) = 'OBJECT', parsed, NULL) AS members
        FROM run_files QUALIFY written_at = max(written_at) OVER (PARTITION BY run_id, file_name)
    ),
    split_files AS (
        SELECT run_id, file_name,
            list_filter(regexp_split_to_array(file_text, '\\r?\\n'), lambda line: {stripped("line")} <> '') AS lines
        FROM latest WHERE file_name LIKE '%.csv'
    ),
    data_lines AS (
        SELECT run_id, file_name, line_no::INT AS line_no, {cells("header_line")} AS header, {cells("line")} AS cells
        FROM (
            SELECT run_id, file_name, lines[1] AS header_line, unnest(lines[2:]) AS line,
                generate_subscripts(lines[2:], 1) AS line_no
            FROM split_files
        )
    )"""

COLLECT_RUN_METRICS = f"""
WITH {LATEST_FILES}
SELECT run_id, file_name AS source_file, {_json_text("stage")} AS stage, {_json_text("split")} AS eval_set,
    {METRIC_MEMBERS}
FROM latest WHERE ends_with(file_name, '_metrics.json') AND members IS NOT NULL
"""

COLLECT_METRIC_SUMMARIES = f"""
WITH {LATEST_FILES}
SELECT run_id, line_no, nullif({_cell("stage")}, '') AS stage, nullif({_cell("split")}, '') AS eval_set,
    {expand_template(parse_number(_cell("@")) + ' AS "@"', METRICS)}
FROM data_lines WHERE file_name = 'metrics_summary.csv'
"""

COLLECT_LOSS_HISTORIES = f"""
WITH {LATEST_FILES}
SELECT run_id, left(file_name, -length('_training_history.csv')) AS stage, line_no AS epoch,
    {expand_template(parse_number(_cell("@")) + " AS @", LOSSES)}
FROM data_lines WHERE ends_with(file_name, '_training_history.csv')
"""

COLLECT_CONFUSION_FILES = f"""
WITH {LATEST_FILES},
placed AS (
    SELECT *, left(file_name, -length('_confusion_matrix.csv')) AS matrix_name, unnest(range(1, len(header))) AS place
    FROM data_lines WHERE ends_with(file_name, '_confusion_matrix.csv')
),
counted AS (
    SELECT run_id, matrix_name, line_no - 1 AS actual_no, (place - 1)::INT AS predicted_no,
        CASE WHEN starts_with(matrix_name, 'baseline_') THEN 'baseline'
            WHEN starts_with(matrix_name, 'robust_') THEN 'robust' END AS stage,
        cells[1] AS actual, header[place + 1] AS predicted,
        ({parse_number("cells[place + 1]", "[0-9]+")})::BIGINT AS examples
    FROM placed
)
SELECT *, examples / greatest(1, max(examples) OVER (PARTITION BY run_id, matrix_name, actual_no)) AS intensity
FROM counted
"""

STEALTH_WEIGHT_SCHEDULE = f"""
WITH RECURSIVE {LATEST_FILES},
rates AS (
    SELECT run_id, line_no, {parse_number(_cell("detection_rate"))} AS rate
    FROM data_lines WHERE file_name = 'attacker_feedback.csv'
),
steps(run_id, step_no, detection_rate, stealth_weight) AS (
    SELECT DISTINCT run_id, 0, NULL::DOUBLE, 0.35::DOUBLE FROM rates
    UNION ALL
    SELECT steps.run_id, line_no, rate,
        if(rate > 0.80, least(1.2, stealth_weight + 0.08), greatest(0.10, stealth_weight - 0.03))
    FROM steps JOIN rates ON rates.run_id = steps.run_id AND line_no = step_no + 1
)
SELECT * FROM steps WHERE step_no > 0
"""

REPORT_ATTACKER_RUNS = f"""
WITH {LATEST_FILES},
losses AS (
    SELECT run_id, line_no AS step_no, {parse_number(_cell("attacker_loss"))} AS loss
    FROM data_lines WHERE file_name = 'attacker_feedback.csv'
)
SELECT run_id, count(*)::INT AS rounds, list(detection_rate ORDER BY step_no) AS detection_rates,
    list(loss ORDER BY step_no) AS attacker_losses, detection_rates[-1] AS final_detection_rate,
    attacker_losses[-1] AS final_loss, max_by(stealth_weight, step_no) AS stealth_weight
FROM ({STEALTH_WEIGHT_SCHEDULE}) JOIN losses USING (run_id, step_no) GROUP BY run_id
"""

ALIGN_LOSS_CURVES = f"""
WITH histories AS ({COLLECT_LOSS_HISTORIES})
SELECT run_id, epoch, {expand_template("coalesce(@.tabular_validation_loss, 0) AS @_loss", STAGES)},
    baseline.stage IS NOT NULL AND robust.stage IS NOT NULL AS in_both
FROM (FROM histories WHERE stage = 'baseline') baseline
FULL JOIN (FROM histories WHERE stage = 'robust') robust USING (run_id, epoch)
"""

FINAL_LOSS_IMPROVEMENT = f"""
WITH histories AS ({COLLECT_LOSS_HISTORIES}),
finals AS (
    SELECT run_id, {expand_template("(count(*) FILTER (stage = '@'))::INT AS @_epochs", STAGES)},
        {expand_template("if(@_epochs = 0, 0, last(tabular_train_loss ORDER BY epoch) FILTER (stage = '@')) AS @_loss", STAGES)}
    FROM (SELECT DISTINCT run_id FROM run_files) LEFT JOIN histories USING (run_id) GROUP BY run_id
)
SELECT *, CASE WHEN baseline_epochs > 0 AND robust_epochs > 0 AND baseline_loss > 0 AND robust_loss < baseline_loss
    THEN 100 * (baseline_loss - robust_loss) / baseline_loss END AS improvement_percent
FROM finals
"""

_FIRST_SUMMARY_LINES = f"""(
    FROM ({COLLECT_METRIC_SUMMARIES}) QUALIFY line_no = min(line_no) OVER (PARTITION BY run_id, stage, eval_set)
)"""

COMPARE_STAGE_METRICS = f"""
WITH grid AS (
    SELECT DISTINCT run_id, unnest({string_list_literal(METRICS)}) AS metric FROM run_files WHERE file_name = 'metrics_summary.csv'
),
found AS (
    SELECT run_id, stage, unnest({string_list_literal(METRICS)}) AS metric, unnest([{expand_template('"@"', METRICS)}]) AS x
    FROM {_FIRST_SUMMARY_LINES} WHERE eval_set = 'test_tabular'
),
pairs AS (
    SELECT run_id, metric, {expand_template("coalesce(max(x) FILTER (stage = '@'), 0) AS @", STAGES)}
    FROM grid LEFT JOIN found USING (run_id, metric) GROUP BY run_id, metric
)
SELECT *, if(baseline > 0, 100 * (robust - baseline) / baseline, NULL) AS change_percent,
    CASE WHEN coalesce(change_percent, 0) = 0 THEN 'same'
        WHEN (change_percent > 0) <> starts_with(metric, 'false_') THEN 'better' ELSE 'worse' END AS verdict
FROM pairs
"""

RUN_DASHBOARD_FIGURES = f"""
WITH {LATEST_FILES},
manifests AS (
    SELECT run_id, {" + ".join(map(_json_number, ("train_rows", "validation_rows", "test_rows")))} AS samples,
        {_json_number("feature_count")} AS features,
        if(json_type(members, 'label_names') = 'ARRAY', json_array_length(members, 'label_names')::INT, NULL) AS labels
    FROM latest WHERE file_name = 'training_manifest.json'
)
SELECT run_id, coalesce(max(samples), 0)::BIGINT AS total_samples, coalesce(max(features), 0)::INT AS feature_count,
    coalesce(max(labels) - 1, 0) AS attack_classes,
    {expand_template("coalesce(max(accuracy) FILTER (stage = '@' AND eval_set = 'test_tabular'), 0) AS @_accuracy", STAGES)},
    coalesce(max(accuracy) FILTER (stage = 'robust' AND eval_set = 'test_adversarial_tabular'), 0)
        AS adversarial_detection
FROM (SELECT DISTINCT run_id FROM run_files)
LEFT JOIN manifests USING (run_id) LEFT JOIN {_FIRST_SUMMARY_LINES} USING (run_id) GROUP BY run_id
"""
