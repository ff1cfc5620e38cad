"""Load and save a run's model artifacts: the feature list, scaler, detectors and label names."""

from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from flowsieve.frames import collect_bounded, create_local_dataframe
from flowsieve.models.detectors import Detector
from flowsieve.models.heads import Head, LinearHead, NetworkHead
from flowsieve.models.network import Network
from flowsieve.operators.scaling import Scaler
from flowsieve.schema import HEADS, ROBUST, table_schema
from flowsieve.settings import MAX_MODEL_ROWS
from flowsieve.sinks.outputs import Output
from flowsieve.sources.tables import resolve_table_path
from flowsieve.storage import exists


def load_serving_model(spark: SparkSession, model_dir: str) -> tuple[Scaler, Detector]:
    """Load the scaler and robust detector used to score new traffic."""
    return (
        load_scaler(spark, model_dir),
        load_detectors(spark, model_dir, ROBUST)[ROBUST],
    )


def load_scaler(spark: SparkSession, model_dir: str) -> Scaler:
    """Load the ordered feature list and its scaling parameters. Raises if the list is missing or empty."""
    features = sorted(
        _collect_model_rows(spark, model_dir, "model_features"),
        key=lambda row: row.feature_no,
    )
    if not features:
        raise ValueError(f"The feature list in {model_dir} is empty.")
    return Scaler(
        headers=[row.header_name for row in features],
        columns=[row.column_name for row in features],
        center=np.array([row.center for row in features]),
        spread=np.array([row.spread for row in features]),
    )


def load_label_names(spark: SparkSession, model_dir: str) -> dict[int, str]:
    """Load the mapping from label id to name, sorted by id."""
    rows = _collect_model_rows(spark, model_dir, "label_names")
    return dict(sorted((row.label_id, row.label) for row in rows))


def load_network(
    spark: SparkSession, model_dir: str, table_name: str = "network_units"
) -> Network:
    """Load a network from the units stored in ``table_name``."""
    return Network.from_units(
        _collect_model_rows(spark, model_dir, "network_units", table_name)
    )


def load_detectors(
    spark: SparkSession, model_dir: str, *stages: str
) -> dict[str, Detector]:
    """Load the detectors for ``stages`` (all stages by default). Raises if a stage is missing."""
    is_neural = exists(spark, resolve_table_path(spark, model_dir, "detector_networks"))
    detectors = (
        _load_network_detectors(spark, model_dir)
        if is_neural
        else _load_linear_detectors(spark, model_dir)
    )
    missing_stages = [stage for stage in stages if stage not in detectors]
    if missing_stages or not detectors:
        raise ValueError(
            f"{model_dir} holds no {' or '.join(missing_stages) or 'saved'} detector."
        )
    return {stage: detectors[stage] for stage in stages or sorted(detectors)}


def save_detectors(
    output: Output, detectors: Mapping[str, Detector], prefix: str = ""
) -> None:
    """Save detectors by stage, to the ``detectors`` table if linear or ``detector_networks`` if neural."""
    if all(isinstance(detector.row, LinearHead) for detector in detectors.values()):
        rows = [
            (
                stage,
                model.row.bias,
                model.row.weights.ravel(),
                model.window.bias,
                model.window.weights.ravel(),
            )
            for stage, model in detectors.items()
        ]
        output.state(
            create_local_dataframe(output.spark, rows, table_schema("detectors")),
            f"{prefix}detectors",
        )
        return
    head_dfs = [
        head.network.to_frame(output.spark).withColumns(
            {"stage": lit(stage), "head": lit(name)}
        )
        for stage, detector in detectors.items()
        for name, head in detector.heads.items()
    ]
    output.state(reduce(DataFrame.union, head_dfs), f"{prefix}detector_networks")


def load_head(spark: SparkSession, model_dir: str) -> Head:
    """Load the model written by ``save_head``."""
    if not exists(spark, resolve_table_path(spark, model_dir, "linear_head")):
        return NetworkHead(load_network(spark, model_dir))
    (row,) = _collect_model_rows(spark, model_dir, "linear_head")
    return LinearHead(row.bias, np.reshape(row.weights, (row.window_length, -1)))


def save_head(output: Output, head: Head, attack_weight: float) -> None:
    """Save a neural head to ``network_units``, or a linear head and its metadata to ``linear_head``."""
    if isinstance(head, NetworkHead):
        output.state(head.network.to_frame(output.spark), "network_units")
        return
    row = (
        range(head.weights.shape[1]),
        head.length,
        attack_weight,
        head.bias,
        head.weights.ravel(),
    )
    output.state(
        create_local_dataframe(output.spark, [row], table_schema("linear_head")),
        "linear_head",
    )


def _load_linear_detectors(spark: SparkSession, model_dir: str) -> dict[str, Detector]:
    def build_detector(row: Row) -> Detector:
        shape = (-1, len(row.row_weights))
        return Detector(
            LinearHead(row.row_bias, np.reshape(row.row_weights, shape)),
            LinearHead(row.window_bias, np.reshape(row.window_weights, shape)),
        )

    return {
        row.stage: build_detector(row)
        for row in _collect_model_rows(spark, model_dir, "detectors")
    }


def _load_network_detectors(spark: SparkSession, model_dir: str) -> dict[str, Detector]:
    units = _collect_model_rows(spark, model_dir, "detector_networks")

    def build_head(stage: str, name: str) -> NetworkHead:
        return NetworkHead(
            Network.from_units(
                [unit for unit in units if (unit.stage, unit.head) == (stage, name)]
            )
        )

    return {
        stage: Detector(*[build_head(stage, name) for name in HEADS])
        for stage in {unit.stage for unit in units}
    }


def _collect_model_rows(
    spark: SparkSession, model_dir: str, schema_name: str, table_name: str | None = None
) -> list[Row]:
    """Collect a model table to the driver. Its size does not grow with the input data."""
    path = resolve_table_path(spark, model_dir, table_name or schema_name)
    model_df = spark.read.schema(table_schema(schema_name)).parquet(path)
    rows = collect_bounded(model_df.coalesce(1), MAX_MODEL_ROWS, f"rows in {path}")
    if any(value is None for row in rows for value in row):
        raise ValueError(f"{path} lacks a column or a value.")
    return rows
