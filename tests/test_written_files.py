"""The files that jobs write, opened and compared with values worked out by hand. All input is made up."""

import math

import pytest

from flowsieve.plans.cleaning import clean_flows
from flowsieve.plans.features import (
    check_train_fitted_scaling,
    unscale_synthetic_attacks,
)
from flowsieve.plans.profiling import label_shares, missing_values, profile_clean_flows
from flowsieve.plans.requests import explain_evasion_requests
from flowsieve.plans.run_reports import compare_stage_metrics, report_attacker_runs
from flowsieve.plans.uploads import (
    export_upload_verdicts,
    score_upload_folder,
    upload_threat_summary,
)
from flowsieve.schema import STAGES
from tests.made_up import START, flow, make_line_rows, make_single_feature_model
from tests.support import (
    read_csv_parts,
    read_json_lines,
    read_part_lines,
    read_pandas_table,
    write_tables,
)

FLOWS = [
    flow(1, 1, flow_duration=0.0),
    flow(2, 1, flow_duration=0.0),
    flow(3, 1, flow_duration=1000.0),
    flow(4, 1, "Sweep", flow_duration=2000.0),
    flow(5, 1, "Sweep", flow_duration=None, idle_min=math.inf),
]


@pytest.fixture
def written(spark, tmp_path):
    """Run a job on some tables and the one-feature model, and return the folder that it wrote."""

    def run(job, **tables):
        job(
            spark,
            write_tables(tmp_path, **make_single_feature_model() | tables),
            f"{tmp_path}/{job.__name__}",
        )
        return tmp_path / job.__name__ / "v0001"

    return run


def test_ten_uploaded_rows_give_a_scored_file_and_one_window(written):
    files = {
        "ten.csv": ["Flow Duration", *map(str, range(-7, 3))],
        "nine.csv": ["Flow Duration", *["1"] * 9],
    }
    folder = written(score_upload_folder, upload_lines=make_line_rows(files))
    assert read_csv_parts(folder / "scored_rows.csv" / "file_path=ten.csv").to_dict(
        "list"
    ) == {
        "Flow Duration": list(range(-7, 3)),
        "predicted_binary_label": [0] * 7 + [1] * 3,
        "attack_probability": [
            round(1 / (1 + math.exp(-value)), 6) for value in range(-7, 3)
        ],
    }
    assert [
        path.name for path in (folder / "scored_windows.csv").glob("file_path=*")
    ] == ["file_path=ten.csv"]
    assert read_part_lines(folder / "scored_windows.csv" / "file_path=ten.csv") == [
        ["window_end_row,predicted_binary_label,attack_probability", "9,1,0.880797"]
    ]


def test_long_uploads_keep_their_order_and_set_overlong_lines_aside(written):
    values = [number * 37 % 1000 for number in range(1000)]
    lines = ["Flow Duration", *map(str, values[:500]), "1,2", *map(str, values[500:])]
    folder = written(
        score_upload_folder,
        upload_lines=make_line_rows({"a.csv": lines, "b.csv": lines}),
    )
    for name in ("file_path=a.csv", "file_path=b.csv"):
        assert (
            read_csv_parts(folder / "scored_rows.csv" / name)["Flow Duration"].tolist()
            == values
        )
        assert read_csv_parts(
            folder / "scored_windows.csv" / name
        ).window_end_row.tolist() == list(range(9, 1000))
    assert sorted(read_pandas_table(folder, "quarantine").to_numpy().tolist()) == [
        ["a.csv", 501, "1,2"],
        ["b.csv", 501, "1,2"],
    ]


def test_summary_and_export_agree_on_overflowing_cells(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        model_features=[(0, "a", "a", 0.0, 1.0), (1, "b", "b", 0.0, 1.0)],
        detectors=[
            (stage, 0.0, [1.0, -1.0], 0.0, [1.0, -1.0] * 10) for stage in STAGES
        ],
        upload_lines=make_line_rows(
            {
                "x": ["a,b", "1e39,0", "0,1e39", "1e39,1e39"],
                "y": ["a,b", "1e39,0", *["0,9"] * 9],
            }
        ),
    )
    verdicts = (
        export_upload_verdicts(spark, data_dir, data_dir)
        .where("file_path = 'x'")
        .orderBy("row_no")
    )
    assert [row[2:4] for row in verdicts.collect()] == [
        ("ATTACK", "100.00%"),
        ("BENIGN", "100.00%"),
        ("BENIGN", None),
    ]
    assert read_csv_parts(
        tmp_path / "v0001" / "undecided_rows.csv"
    ).to_numpy().tolist() == [["x", 3]]
    assert sorted(map(tuple, upload_threat_summary(spark, data_dir).collect())) == [
        ("x", 2, 1, 0, 0, 100 / 3, "MODERATE"),
        ("y", 9, 1, 1, 1, 10.0, "LOW"),
    ]


def test_explanations(written):
    folder = written(
        explain_evasion_requests,
        score_requests=[(5, None, START, '[{"Flow Duration": 0.25}, {}]')],
        synthetic_attacks=[(1, 1, 1, None, [-0.5])],
    )
    shift = {
        "feature": "Flow Duration",
        "original": 0.25,
        "morphed": -0.5,
        "shift": "decreased",
    }
    assert read_json_lines(folder / "explanations.json") == [
        {
            "request_id": 5,
            "shifts": [{"shift_rank": 1, **shift, "counter_measure": "timeout"}],
            "counter_measures": ["timeout"],
        }
    ]


def test_cleaning_report(written):
    report = read_json_lines(written(clean_flows, flows=FLOWS) / "cleaning_report.json")
    assert report == [{"raw_rows": 5, "clean_rows": 3, "removed_rows": 2}]


def test_profile_of_clean_flows(written):
    folder = written(profile_clean_flows, flows=FLOWS)
    assert read_part_lines(folder / "label_distribution.csv") == [
        ["label,row_count", "BENIGN,2", "Sweep,1"]
    ]
    nulls = read_csv_parts(folder / "null_counts.csv")
    assert list(nulls.null_count) == [0] * 79 and nulls.column_name.iloc[-1] == "label"
    summary = (
        read_csv_parts(folder / "numeric_summary.csv")
        .set_index("feature")
        .loc["flow_duration"]
    )
    assert list(summary) == pytest.approx([3, 0, 1000, 1000, 0, 500, 1000, 1500, 2000])
    (overview,) = read_json_lines(folder / "overview.json")
    assert overview.pop("widest_features")[0] == {
        "feature": "flow_duration",
        "std": pytest.approx(1000),
    }
    assert overview == {
        "rows": 3,
        "columns": 79,
        "duplicate_rows": 0,
        "null_values": 0,
        "columns_with_nulls": 0,
    }


def test_reports_on_raw_flows(written):
    nulls = read_csv_parts(
        written(missing_values, flows=FLOWS) / "null_counts.csv"
    ).set_index("column_name")
    assert (
        nulls.index[0] == "flow_duration" and list(nulls.null_count) == [1] + [0] * 78
    )
    assert nulls.infinite_count["idle_min"] == nulls.infinite_count.sum() == 1
    shares = read_part_lines(
        written(label_shares, flows=FLOWS) / "label_distribution.csv"
    )
    assert shares == [["label,row_count", "BENIGN,3", "Sweep,2"]]


def test_raw_attacks(written):
    folder = written(
        unscale_synthetic_attacks, synthetic_attacks=[(1, 1, 1, None, [-0.5])]
    )
    (row,) = read_csv_parts(folder / "raw_attacks.csv").to_dict("records")
    assert (row["Flow Duration"], row["label"]) == (9.0, "Sweep")


def test_scalers_see_train_only(written):
    rows = [
        (1, "train", 0, 0, [2.0]),
        (2, "train", 1, 1, [6.0]),
        (3, "test", 0, 0, [100.0]),
    ]
    folder = written(check_train_fitted_scaling, training_rows=rows)
    for name, expected in (
        ("minmax_scaler", [2.0, 4.0]),
        ("standard_scaler", [4.0, 2.0]),
    ):
        assert read_pandas_table(folder, name)[
            ["center", "spread"]
        ].to_numpy().tolist() == [expected]


def test_stage_comparison(written):
    summary = "stage,split,accuracy,false_positive_rate\nbaseline,test_tabular,0.5,0.25\nrobust,test_tabular,0.75,0.5"
    folder = written(
        compare_stage_metrics, run_files=[(3, "metrics_summary.csv", START, summary)]
    )
    table = read_csv_parts(folder / "stage_comparison.csv").set_index("metric")
    assert list(table.loc["accuracy"]) == [3, 0.5, 0.75, 50.0, "better"]
    assert list(table.loc["false_positive_rate"]) == [3, 0.25, 0.5, 100.0, "worse"]


def test_attacker_reports(written):
    files = [
        (
            1,
            "attacker_feedback.csv",
            START,
            "attacker_loss,detection_rate\n0.5,0.9\nnan,0.25",
        ),
        (
            1,
            "attacker_state.json",
            START,
            '{"noise_size": 32, "epochs": 40, "learning_rate": 2.0E-4}',
        ),
        (2, "attacker_feedback.csv", START, "attacker_loss,detection_rate\n"),
        (3, "metrics_summary.csv", START, ""),
    ]
    folder = written(report_attacker_runs, run_files=files)
    (report,) = read_json_lines(folder / "attacker_report.json" / "run_id=1")
    assert report.pop("feedback_history") == [
        {
            "detection_rate": 0.9,
            "attacker_loss": 0.5,
            "stealth_weight": pytest.approx(0.43),
        },
        {
            "detection_rate": 0.25,
            "attacker_loss": None,
            "stealth_weight": pytest.approx(0.40),
        },
    ]
    final = {
        "rounds": 2,
        "final_detection_rate": 0.25,
        "final_loss": None,
        "stealth_weight": pytest.approx(0.40),
    }
    assert report == {**final, "noise_size": 32, "epochs": 40, "learning_rate": 0.0002}
    assert sorted(read_csv_parts(folder / "runs_without_attacker.csv").run_id) == [2, 3]
