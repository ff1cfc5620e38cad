"""Streaming jobs that score requests and explain synthetic attacks arriving in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col

from flowsieve.frames import cached
from flowsieve.functions.verdicts import is_flagged, predicted_label, shown
from flowsieve.models.saved import load_detectors, load_scaler, load_serving_model
from flowsieve.operators.shifts import pair_with_originals, with_largest_shifts
from flowsieve.schema import STAGES
from flowsieve.sinks.buckets import BucketedRows
from flowsieve.sources.requests import (
    parse_requests,
    rejected_requests,
    explode_requests,
)
from flowsieve.sources.tables import read_table
from flowsieve.streaming.runner import Sink, Stream, StreamOptions, deduplicate_stream

_SCORE_SCHEMA = "request_id bigint, row_no int, client_id bigint, attack_probability double, predicted_binary_label int"
_EXPLANATION_SCHEMA = (
    "sample_id bigint, evades_baseline boolean, evades_robust boolean, "
    "top_features array<string>, counter_measures array<string>"
)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Deduplicate incoming requests and score their records with the robust row detector.

    Scores are appended to ``request_scores``, and invalid requests to ``rejected_requests`` with a rejection reason.
    """
    scaler, detector = load_serving_model(spark, model_dir or data_dir)
    stream = Stream(spark, data_dir, output_dir, options)
    scores_table = stream.append_table("request_scores", _SCORE_SCHEMA)
    rejected_table = stream.append_table(
        "rejected_requests", "request_id bigint, reason string"
    )

    def write_batch(parsed_df: DataFrame, batch_id: int) -> None:
        scored_df = explode_requests(parsed_df).withColumn(
            "chance", detector.row.probability("features")
        )
        score_cols = {
            "attack_probability": shown("chance"),
            "predicted_binary_label": predicted_label(col("chance")),
        }
        with cached(parsed_df):
            rejected_table.write(rejected_requests(parsed_df), batch_id)
            scores_table.write(scored_df.withColumns(score_cols), batch_id)

    def build_sinks(requests_df: DataFrame) -> list[Sink]:
        parsed_df = parse_requests(
            deduplicate_stream(requests_df, ["request_id"]), scaler.headers
        )
        return [Sink(scores_table, parsed_df, store=write_batch)]

    stream.run("score_requests", "received_at", build_sinks)
    return scores_table.read()


def stream_evasion_shifts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Report the evaded detectors, largest feature shifts and countermeasures for incoming synthetic attacks.

    Each attack is compared with the training row it references. The first run stores those rows in ``real_rows``,
    bucketed by ID, so each batch reads only the buckets it needs. Results are appended to ``explanations``.
    """
    headers = load_scaler(spark, model_dir or data_dir).headers
    detectors = load_detectors(spark, model_dir or data_dir, *STAGES)
    stream = Stream(spark, data_dir, output_dir, options)
    real_rows = BucketedRows(
        read_table(spark, data_dir, "training_rows"), f"{stream.folder}/real_rows"
    )
    explanations_table = stream.append_table("explanations", _EXPLANATION_SCHEMA)
    explanation_cols = {
        **{
            f"evades_{stage}": ~is_flagged(model.row.probability("morphed"))
            for stage, model in detectors.items()
        },
        "top_features": col("shifts.feature"),
        "counter_measures": array_compact("shifts.counter_measure"),
    }

    def write_batch(samples_df: DataFrame, batch_id: int) -> None:
        with cached(samples_df):
            shifts_df = with_largest_shifts(
                pair_with_originals(samples_df, real_rows.around(samples_df)), headers
            )
            explanations_table.write(shifts_df.withColumns(explanation_cols), batch_id)

    stream.run(
        "synthetic_attacks",
        "sample_id",
        lambda df: [Sink(explanations_table, df, store=write_batch)],
    )
    return explanations_table.read()
