"""Column names, constants and table schemas shared by all jobs."""

import re

# Capture file headers of the 78 flow features, in column order.
FEATURE_HEADERS = (
    "Destination Port",
    "Flow Duration",
    "Total Fwd Packets",
    "Total Backward Packets",
    "Total Length of Fwd Packets",
    "Total Length of Bwd Packets",
    "Fwd Packet Length Max",
    "Fwd Packet Length Min",
    "Fwd Packet Length Mean",
    "Fwd Packet Length Std",
    "Bwd Packet Length Max",
    "Bwd Packet Length Min",
    "Bwd Packet Length Mean",
    "Bwd Packet Length Std",
    "Flow Bytes/s",
    "Flow Packets/s",
    "Flow IAT Mean",
    "Flow IAT Std",
    "Flow IAT Max",
    "Flow IAT Min",
    "Fwd IAT Total",
    "Fwd IAT Mean",
    "Fwd IAT Std",
    "Fwd IAT Max",
    "Fwd IAT Min",
    "Bwd IAT Total",
    "Bwd IAT Mean",
    "Bwd IAT Std",
    "Bwd IAT Max",
    "Bwd IAT Min",
    "Fwd PSH Flags",
    "Bwd PSH Flags",
    "Fwd URG Flags",
    "Bwd URG Flags",
    "Fwd Header Length",
    "Bwd Header Length",
    "Fwd Packets/s",
    "Bwd Packets/s",
    "Min Packet Length",
    "Max Packet Length",
    "Packet Length Mean",
    "Packet Length Std",
    "Packet Length Variance",
    "FIN Flag Count",
    "SYN Flag Count",
    "RST Flag Count",
    "PSH Flag Count",
    "ACK Flag Count",
    "URG Flag Count",
    "CWE Flag Count",
    "ECE Flag Count",
    "Down/Up Ratio",
    "Average Packet Size",
    "Avg Fwd Segment Size",
    "Avg Bwd Segment Size",
    "Fwd Header Length.1",
    "Fwd Avg Bytes/Bulk",
    "Fwd Avg Packets/Bulk",
    "Fwd Avg Bulk Rate",
    "Bwd Avg Bytes/Bulk",
    "Bwd Avg Packets/Bulk",
    "Bwd Avg Bulk Rate",
    "Subflow Fwd Packets",
    "Subflow Fwd Bytes",
    "Subflow Bwd Packets",
    "Subflow Bwd Bytes",
    "Init_Win_bytes_forward",
    "Init_Win_bytes_backward",
    "act_data_pkt_fwd",
    "min_seg_size_forward",
    "Active Mean",
    "Active Std",
    "Active Max",
    "Active Min",
    "Idle Mean",
    "Idle Std",
    "Idle Max",
    "Idle Min",
)


def column_name(header: str) -> str:
    """Normalize a file header to a column name, e.g. ``Flow Bytes/s`` to ``flow_bytes_s``."""
    return re.sub(r"[^a-z0-9]+", "_", header.lower())


FEATURE_COLUMNS = tuple(map(column_name, FEATURE_HEADERS))

LABEL_HEADER = "Label"
BENIGN = "BENIGN"
MISSING_LABEL = "nan"

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
BASELINE, ROBUST = STAGES = ("baseline", "robust")
TABULAR, SEQUENCE = HEADS = ("tabular", "sequence")

ERROR_RATES = ("false_positive_rate", "false_negative_rate")
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", *ERROR_RATES)
LOSSES = (
    "tabular_train_loss",
    "sequence_train_loss",
    "tabular_validation_loss",
    "sequence_validation_loss",
)

_LINE_COLUMNS = {"file_path": "string", "line_no": "bigint", "line_text": "string"}
_NETWORK_UNIT_COLUMNS = {
    "unit_no": "bigint",
    "layer_no": "int",
    "weights": "array<double>",
    "bias": "double",
    "norm_gain": "double",
    "norm_offset": "double",
}

TABLES = {
    "flows": {
        "flow_id": "bigint",
        "host_id": "bigint",
        "started_at": "timestamp",
        "received_at": "timestamp",
        **dict.fromkeys(FEATURE_COLUMNS, "double"),
        "label": "string",
    },
    "capture_lines": _LINE_COLUMNS,
    "upload_lines": _LINE_COLUMNS,
    "training_rows": {
        "row_id": "bigint",
        "split_name": "string",
        "label_id": "bigint",
        "label_binary": "int",
        "features": "array<float>",
    },
    "synthetic_attacks": {
        "sample_id": "bigint",
        "round_id": "int",
        "label_id": "bigint",
        "row_id": "bigint",
        "features": "array<float>",
    },
    "score_requests": {
        "request_id": "bigint",
        "client_id": "bigint",
        "received_at": "timestamp",
        "body": "string",
    },
    "predictions": {
        "run_id": "bigint",
        "stage": "string",
        "eval_set": "string",
        "example_id": "bigint",
        "label_binary": "int",
        "attack_probability": "double",
        "scored_at": "timestamp",
    },
    "run_files": {
        "run_id": "bigint",
        "file_name": "string",
        "written_at": "timestamp",
        "file_text": "string",
    },
    "model_features": {
        "feature_no": "bigint",
        "header_name": "string",
        "column_name": "string",
        "center": "double",
        "spread": "double",
    },
    "detectors": {
        "stage": "string",
        "row_bias": "double",
        "row_weights": "array<double>",
        "window_bias": "double",
        "window_weights": "array<double>",
    },
    "linear_head": {
        "feature_order": "array<int>",
        "window_length": "int",
        "attack_weight": "double",
        "bias": "double",
        "weights": "array<double>",
    },
    "network_units": _NETWORK_UNIT_COLUMNS,
    "detector_networks": {"stage": "string", "head": "string", **_NETWORK_UNIT_COLUMNS},
    "label_names": {"label_id": "bigint", "label": "string"},
}


def table_schema(name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in TABLES[name].items()
    )
