"""Jobs that validate, score and explain logged JSON requests. Requests are deduplicated first."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_except,
    array_size,
    col,
    desc,
    flatten,
    get,
    inline_outer,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from flowsieve.functions.arrays import with_pushdown_barrier, array_literal
from flowsieve.functions.json_text import member_names
from flowsieve.functions.verdicts import predicted_label, probability, shown
from flowsieve.models.detectors import SCORE_COLUMNS
from flowsieve.models.saved import load_scaler, load_serving_model
from flowsieve.operators.shifts import with_largest_shifts
from flowsieve.schema import SEQUENCE, TABULAR
from flowsieve.settings import WINDOW_LENGTH
from flowsieve.sinks.outputs import publish
from flowsieve.sources.requests import (
    STATUS_OK,
    deduplicate_requests,
    parse_requests,
    rejected_requests,
    explode_requests,
    request_status,
)
from flowsieve.sources.tables import read_table
from flowsieve.storage import materialize


def validate_score_requests(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Validate each request body and assign a status: ``ok``, ``wrong_shape`` or ``unreadable``.

    For valid requests, also counts the input rows, windows and missing features, and lists unknown field names.
    """
    headers = array_literal(load_scaler(spark, model_dir or data_dir).headers, "string")
    requests = deduplicate_requests(read_table(spark, data_dir, "score_requests"))
    input_rows = array_size("names")
    missing_count = aggregate(
        "names",
        lit(0).cast("bigint"),
        lambda total, names: total + size(array_except(headers, names)),
    )
    return requests.withColumn(
        "names", with_pushdown_barrier(member_names(col("body")))
    ).select(
        "request_id",
        "deliveries",
        request_status(col("body"), col("names")).alias("status"),
        input_rows.alias("input_rows"),
        missing_count.alias("missing_values"),
        sort_array(array_except(flatten("names"), headers)).alias("unknown_names"),
        (input_rows - least(input_rows, lit(WINDOW_LENGTH - 1))).alias("windows"),
    )


def answer_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each row of the valid requests, and the window ending at that row, with the robust detectors.

    Writes one JSON line per valid request to ``responses``, and invalid requests to ``rejected_requests``.
    """
    scaler, detector = load_serving_model(spark, model_dir or data_dir)
    requests = deduplicate_requests(read_table(spark, data_dir, "score_requests"))
    parsed_df = materialize(parse_requests(requests, scaler.headers))
    # Each request is a single DataFrame row, so its windows and response are computed within that row.
    responses = materialize(
        parsed_df.filter(col("status") == STATUS_OK)
        .withColumns(
            {
                name: head.series_logits("vectors")
                for name, head in detector.heads.items()
            }
        )
        .select(
            "request_id",
            size("vectors").alias("input_rows"),
            _logits_to_predictions(TABULAR, "row_no", 0).alias("row_predictions"),
            _logits_to_predictions(
                SEQUENCE, "window_end_row", detector.window.length - 1
            ).alias("window_predictions"),
        )
    )
    with publish(spark, output_dir) as output:
        output.export(rejected_requests(parsed_df), "rejected_requests.json")
        output.export(responses, "responses.json")

    def add_window_prediction(row: Column) -> Column:
        window = get("window_predictions", row.row_no - (detector.window.length - 1))
        scores = [
            pred[name]
            for pred in (row, window)
            for name in ("attack_probability", "predicted_binary_label")
        ]
        score_fields = [
            score.alias(name) for score, name in zip(scores, SCORE_COLUMNS, strict=True)
        ]
        return struct(row.row_no.alias("row_no"), *score_fields)

    return responses.select(
        "request_id", inline_outer(transform("row_predictions", add_window_prediction))
    )


def _logits_to_predictions(
    logits_col: str, index_field: str, start_index: int
) -> Column:
    def build_prediction(logit: Column, index: Column) -> Column:
        return struct(
            (start_index + index).alias(index_field),
            predicted_label(probability(logit)).alias("predicted_binary_label"),
            shown(probability(logit)).alias("attack_probability"),
        )

    return transform(logits_col, build_prediction)


def explain_evasion_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the five features in which an evasive attack differs most from each request's first row.

    The attack is the first sample of the first class's latest feedback round. The four largest shifts
    include a countermeasure. Writes ``explanations`` and ``rejected_requests`` as JSON.
    """
    samples = read_table(spark, model_dir or data_dir, "synthetic_attacks")
    attack = samples.orderBy("label_id", desc("round_id"), "sample_id").first()
    if attack is None:
        raise ValueError("There is no synthetic attack to compare requests with.")
    headers = load_scaler(spark, model_dir or data_dir).headers
    requests = deduplicate_requests(read_table(spark, data_dir, "score_requests"))
    parsed_df = materialize(parse_requests(requests, headers, first_only=True))
    original_df = explode_requests(parsed_df).withColumnRenamed("features", "original")
    pairs = original_df.withColumn("morphed", array_literal(attack.features, "float"))
    explanations = with_largest_shifts(pairs, headers).select("request_id", "shifts")
    counter_measures = array_distinct(array_compact("shifts.counter_measure"))
    with publish(spark, output_dir) as output:
        output.export(rejected_requests(parsed_df), "rejected_requests.json")
        output.export(
            explanations.withColumn("counter_measures", counter_measures),
            "explanations.json",
        )
    return explanations.select("request_id", inline_outer("shifts"))
