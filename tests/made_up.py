"""Builders for small test tables. All traffic, requests and malformed files are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta

import numpy as np

from flowsieve.schema import FEATURE_COLUMNS, FEATURE_HEADERS, STAGES

START = datetime(2026, 3, 2, tzinfo=UTC)
# The test model uses six features, including one per countermeasure and one with a dot in its name.
MODEL_POSITIONS = (0, 1, 14, 34, 44, 55)
HEADERS = [FEATURE_HEADERS[position] for position in MODEL_POSITIONS]
NUM_FEATURES = len(HEADERS)
CAPTURE_HEADER = [*(header.removesuffix(".1") for header in FEATURE_HEADERS), "Label"]


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START``, or None if ``seconds`` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def content(seed: int) -> list[float]:
    """Generate a feature vector from ``seed``. Two columns are identical, and the last eight are constant."""
    values = (
        np.random.default_rng(seed).integers(-3, 40, len(FEATURE_COLUMNS)).astype(float)
    )
    values[55], values[-8:] = values[34], 0.1
    return values.tolist()


def flow(
    flow_id: int,
    seed: int | None = None,
    label: str | None = "BENIGN",
    host: int | None = 1,
    started: float | None = 0,
    received: float = 0,
    **overrides: float | None,
) -> tuple:
    """Build a ``flows`` row with features generated from ``seed`` (default: ``flow_id``) and ``overrides`` applied."""
    features = (
        dict(
            zip(
                FEATURE_COLUMNS, content(flow_id if seed is None else seed), strict=True
            )
        )
        | overrides
    )
    return flow_id, host, at(started), at(received), *features.values(), label


def make_capture_line(seed: int, label: str, *leading_fields: str) -> str:
    """Build a CSV line matching ``CAPTURE_HEADER``, with ``leading_fields`` overriding the first values."""
    return ",".join(
        [*leading_fields, *map(str, content(seed)[len(leading_fields) :]), label]
    )


def make_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Flatten files into (path, line number, line) rows."""
    return [
        (path, line_number, line)
        for path, lines in files.items()
        for line_number, line in enumerate(lines)
    ]


def make_model_tables() -> dict[str, list[tuple]]:
    """Build the model tables that a training run persists."""
    rng = np.random.default_rng(1)
    return {
        "model_features": [
            (
                index,
                HEADERS[index],
                FEATURE_COLUMNS[position],
                18.0 + index,
                12.0 - index,
            )
            for index, position in reversed(list(enumerate(MODEL_POSITIONS)))
        ],
        "detectors": [
            (
                stage,
                0.0,
                rng.normal(size=NUM_FEATURES),
                -0.2,
                rng.normal(size=10 * NUM_FEATURES) / 3,
            )
            for stage in STAGES
        ],
        "label_names": [(2, "Sweep"), (0, "Amplifier"), (1, "BENIGN")],
    }


def make_single_feature_model() -> dict[str, list[tuple]]:
    """Build a model that can be checked by hand: every logit is the last row's scaled duration, (raw - 10) / 2."""
    return {
        "model_features": [(0, "Flow Duration", "flow_duration", 10.0, 2.0)],
        "detectors": [(stage, 0.0, [1.0], 0.0, [0.0] * 9 + [1.0]) for stage in STAGES],
        "label_names": [(0, "BENIGN"), (1, "Sweep")],
    }


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build a small version of every table, populated with edge-case rows."""
    return {
        **make_model_tables(),
        "flows": _make_flows(),
        "capture_lines": _make_captures(),
        "upload_lines": _make_uploads(),
        "training_rows": _make_training_rows(),
        "synthetic_attacks": _make_samples(),
        "score_requests": _make_requests(),
        "predictions": _make_predictions(),
        "run_files": _make_run_files(),
    }


def _make_flows() -> list[tuple]:
    day_seconds = 86_400
    labels = [
        "BENIGN",
        "\tBENIGN\xa0",
        "Benign",
        None,
        "nan",
        "  ",
        "Amplifier",
        "É",
        "�",
        "\U0001f41b",
    ]
    skewed_host_flows = [
        flow(
            10**12 - 70_001 * n,
            n,
            (labels + ["a", "b", "c"])[n % 13],
            7,
            3000 * (n // 2),
            3000 * (n // 2) + 5,
        )
        for n in range(70)
    ]
    return [
        *skewed_host_flows,
        flow(-5, 0, received=2 * day_seconds),
        flow(1, 200, received=day_seconds - 1),
        flow(2, 200, received=day_seconds),
        flow(3, 200, "Amplifier", received=day_seconds),
        flow(4, 201, flow_duration=0.0, received=day_seconds),
        flow(5, 201, flow_duration=-0.0, received=day_seconds),
        flow(6, 202, flow_duration=1.0),
        flow(7, 202, flow_duration=1.0 + 1e-12),
        flow(8, flow_duration=None, flow_bytes_s=math.inf),
        flow(9, label="only broken", flow_bytes_s=math.nan, received=5 * day_seconds),
        flow(10, flow_bytes_s=-math.inf),
        flow(11, idle_min=math.inf),
        flow(12, host=None),
        flow(13, started=None),
        flow(14, started=599.999999, received=1199),
        flow(15, started=600, received=1200),
        flow(16, started=599.999999, received=1200),
        flow(17, started=4 * day_seconds, received=10),
        flow(18, started=4 * day_seconds + 1, received=4 * day_seconds + 2),
        flow(
            19, started=2 * day_seconds, received=2 * day_seconds, destination_port=1e30
        ),
    ]


def _make_captures() -> list[tuple]:
    header = ",".join(CAPTURE_HEADER)
    reordered_header = ",".join(["Label", *CAPTURE_HEADER[1:-1], CAPTURE_HEADER[0]])
    return make_line_rows(
        {
            "a/plain.csv": [
                " \t",
                header,
                make_capture_line(1, "BENIGN"),
                make_capture_line(1, "BENIGN"),
                "",
                header,
                make_capture_line(
                    2, "", "1.0d", "NaN", "nan", "-Infinity", "+INF", "0x1p3", "1e", "١"
                ),
                make_capture_line(
                    3,
                    '" Form ""x"", y"',
                    '"12"',
                    " 2.5E2\xa0",
                    "+.5",
                    "5.",
                    "-0",
                    '" 7 "',
                    '"1,"',
                ),
                make_capture_line(4, "BENIGN") + ",",
                "1,2,3",
                ",",
            ],
            "a/b c/UPPER.CSV": [
                reordered_header.replace(",", ", "),
                make_capture_line(5, "80", "Sweep"),
            ],
            "few.csv": [
                "Note,Flow Duration, Note ,label,Label,Label,Note",
                '"a, b",3,x,y,Sweep,other,z',
            ],
            "unlabelled.csv": ["Flow Duration", "4"],
            "only header.csv": [header],
            "blank.csv": ["", "\xa0"],
            "old.csv.bak": [header, make_capture_line(6, "BENIGN")],
        }
    )


def _make_uploads() -> list[tuple]:
    header = ",".join(HEADERS)
    rows = [
        ",".join(map(str, values))
        for values in np.random.default_rng(2).normal(size=(30, NUM_FEATURES)).round(3)
    ]
    return make_line_rows(
        {
            "long one.csv": [
                header,
                *rows[:12],
                "",
                "1,inf,1,1,1,1",
                rows[0] + ",9",
                header,
                "1,2",
                *rows[12:],
            ],
            "repeats.csv": [
                header.replace(".1", "") + ",Flow Duration",
                "1,2,3,4,5,6,7",
                '"1",x,,NaN, 5 ,-inf,1.0d',
            ],
            "padded.csv": [
                " Flow Duration,destination port,SYN Flag Count",
                "1,2,3",
                "0,0,0",
            ],
            "exactly ten.txt": [header, *rows[:10]],
            "nine.CSV": [header, *rows[:9]],
            "nothing usable.csv": [header, rows[0] + ",1"],
        }
    )


def _make_training_rows() -> list[tuple]:
    rng = np.random.default_rng(3)
    rows = []
    for index in range(90):
        label_id = 9 if index == 4 else index % 3
        features = (
            np.full(NUM_FEATURES, 0.5)
            if index % 6 == 0
            else rng.normal(label_id, size=NUM_FEATURES).round(1)
        )
        split = "test" if index >= 82 else "train"
        features[4], features[5] = (2.0 if split == "train" else index), features[3]
        rows.append(
            (index * 10**11 - 7, split, label_id, int(label_id != 1), features.tolist())
        )
    return [*rows, (3, "test", 5, 1, [1e6, -1e6, 0.0, 0.0, 0.0, 0.0])]


def _make_samples() -> list[tuple]:
    rng = np.random.default_rng(4)
    row_ids = [-7, -7, None, 12345, 3, 10**11 - 7]
    return [
        (
            1000 - 3 * n,
            1 + (n > 22) + (n > 40),
            5 if n > 40 else n % 2 * 2,
            row_ids[n % 6],
            features.tolist(),
        )
        for n, features in enumerate(
            rng.choice([-1.0, 0.0, 0.5, 1.0], (46, NUM_FEATURES))
        )
    ]


def _make_requests() -> list[tuple]:
    records = [
        dict(zip(HEADERS, row, strict=True))
        for row in np.random.default_rng(5).normal(size=(23, NUM_FEATURES))
    ]
    records[11]["Flow Duration"] = "-Infinity"
    bodies = [
        json.dumps(records),
        "\n " + json.dumps(records[0], indent=1),
        '{"Flow Duration": 1, "Flow Duration": " 2.5 ", "flow duration": 3, "é": 1, "Z": {"inner": 1}}',
        '{"Destination Port": null, "Flow Duration": true, "Flow Bytes/s": [1], "SYN Flag Count": {"a": 1}}',
        '[{"Destination Port": "inf", "Fwd Header Length.1": "1.0d"}, {"Z": 1}, {"Z": 2}]',
        *(
            "{}",
            "[{}]",
            "[]",
            "[{}, 1]",
            "[{}, null]",
            "[[{}]]",
            "null",
            "42",
            '"text"',
        ),
        *(None, "", '{"Flow Duration": 1', "{} {}", "{}, {}", "[{}] x", "{'a': 1}"),
    ]
    requests = [
        (request_id, request_id % 3 or None, at(100 * request_id), body)
        for request_id, body in enumerate(bodies)
    ]
    return [*requests, requests[0], requests[0], requests[7]]


def _make_predictions() -> list[tuple]:
    scores = [
        0.0,
        0.5,
        1.0,
        0.5,
        0.25,
        1e-300,
        1 - 1e-16,
        0.75,
        None,
        math.nan,
        1.5,
        -0.1,
        -0.0,
    ]
    mixed_rows = [
        (
            1,
            stage,
            "test_tabular",
            n,
            [0, 1, 1, 0, 1, None, 2][n % 7],
            scores[(n + offset) % 13],
            at(n),
        )
        for offset, stage in enumerate(STAGES)
        for n in range(offset * 5, 60)
    ]
    return [
        *mixed_rows,
        *mixed_rows[:9],
        *[
            (1, "robust", "test_adversarial_tabular", n, 1, 0.9, at(5))
            for n in range(4)
        ],
        *[(2, "baseline", "test_sequence", n, 0, n / 4, at(-n)) for n in range(4)],
        *[(2, "robust", "validation_tabular", n, n % 2, 0.1, at(7)) for n in range(4)],
        (3, "baseline", "test_tabular", 1, None, 0.5, at(0)),
    ]


def _make_run_files() -> list[tuple]:
    summary_csv = (
        "stage,note,split,recall,accuracy,false_positive_rate,f1\n"
        "baseline,,test_tabular,0.5,0.8,0.2,0\n\n"
        'robust,"a, b",test_tabular,nan,0.9,0.1,0.5\n'
        "robust,,test_tabular,1,1,1,1\n"
        "robust,,test_adversarial_tabular,inf, 7e-1 \n"
        ",,\n"
    )
    history_header = "tabular_validation_loss,x,tabular_train_loss\n"
    manifest = {
        "train_rows": 2**31,
        "validation_rows": 3,
        "test_rows": 4,
        "label_names": ["a", "b"],
    }
    files = [
        (
            1,
            "a_metrics.json",
            1,
            '{"stage": "robust", "split": "test_tabular", "accuracy": 0.5}',
        ),
        (
            1,
            "a_metrics.json",
            9,
            '{"stage": 3, "accuracy": 1, "recall": "0.5", "f1": NaN, "roc_auc": -Infinity}',
        ),
        (1, "b_metrics.json", 1, '{"accuracy": 0.5}'),
        (1, "b_metrics.json", 5, '{"accuracy": 0.'),
        (
            1,
            "c_metrics.json",
            1,
            '{\n "split": "",\n "precision": 2.5e-1, "f1": true, "recall": [1], "x": {}\n}\n',
        ),
        *[
            (1, f"{n}_metrics.json", n, text)
            for n, text in enumerate([None, "", "[{}]", "{} x", "null", "{}"])
        ],
        (1, "a_METRICS.json", 1, "{}"),
        (1, "metrics_summary.csv", 1, summary_csv),
        (1, "training_manifest.json", 1, json.dumps(manifest)),
        (
            1,
            "baseline_training_history.csv",
            1,
            history_header + "0.9,,0.8\n0.9,,0.8\nnan,,0.5\n",
        ),
        (1, "robust_training_history.csv", 1, history_header + "0.7,,0.25"),
        (
            1,
            "attacker_feedback.csv",
            1,
            "x,detection_rate\n" + "1,1.0\n" * 13 + "1,0.80\n1,\n" + "1,0\n" * 40,
        ),
        (
            1,
            "robust_x_confusion_matrix.csv",
            1,
            ",pred_0,pred_1\nactual_0,0,0\nactual_1,3,12\nodd,1.5\n,-1,4,9\n",
        ),
        (1, "robustness_confusion_matrix.csv", 1, ",a\nb,7\n"),
        (2, "metrics_summary.csv", 1, summary_csv),
        (2, "metrics_summary.csv", 2, None),
        (2, "training_manifest.json", 1, '{"train_rows": 5, "feature_count": 3}'),
        (2, "baseline_training_history.csv", 1, history_header + "0.1,,0.2\n0.3\n"),
        (2, "other_training_history.csv", 1, "sequence_train_loss\n1\n"),
        (2, "baseline_x_confusion_matrix.csv", 1, ""),
        (3, "training_manifest.json", 1, '{"train_rows": 5'),
        (3, "robust_training_history.csv", 1, history_header),
        (4, "stray.txt", 1, "hello"),
    ]
    return [(run_id, name, at(seconds), text) for run_id, name, seconds, text in files]
