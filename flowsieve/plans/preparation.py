"""Jobs that prepare detector training datasets from raw traffic.

Both jobs publish a directory with the tables ``training_rows``, ``model_features`` and ``label_names``,
so their output can be used as the data directory for the training jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from flowsieve.frames import run_concurrently
from flowsieve.functions.arrays import array_literal, to_float32
from flowsieve.operators.balancing import oversample, rebalance_binary
from flowsieve.operators.cleaning import (
    clean_rows,
    complete_flows,
    deduplicate_by_content,
)
from flowsieve.operators.labels import Classes, encode, build_label_lookup
from flowsieve.operators.ordering import number_at_random, shuffle_rows
from flowsieve.operators.sampling import build_undersampler
from flowsieve.operators.scaling import (
    Scaler,
    select_features,
    find_features_above_variance,
)
from flowsieve.operators.splitting import split_train_validation_test
from flowsieve.operators.statistics import (
    Moments,
    label_correlation_ranking,
    variance_ranking,
)
from flowsieve.plans.profiling import write_profile
from flowsieve.plans.windows import windows_by_split, write_class_windows
from flowsieve.schema import FEATURE_HEADERS, SPLITS, TRAIN, table_schema
from flowsieve.settings import (
    KEEP_ALL,
    MINMAX,
    SCALERS,
    STANDARD,
    UNDERSAMPLE,
    PrepareOptions,
)
from flowsieve.sinks.datasets import write_names, write_splits
from flowsieve.sinks.outputs import Output, StageResult, publish, run_once
from flowsieve.sources.captures import discover_columns, read_captures
from flowsieve.sources.tables import read_table, resolve_table_path
from flowsieve.storage import materialize

_LINE_KEY = ("file_path", "line_no")
# A synthetic row inherits its source row's line key, so ``sample_no`` distinguishes them.
_ROW_KEY = (*_LINE_KEY, "sample_no")
_TOP_CORRELATION_COUNT = 20
_TOP_VARIANCE_COUNT = 25


def prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capture_dir: str | None = None,
    options: PrepareOptions = PrepareOptions(),
    rerun: bool = False,
) -> DataFrame:
    """Build a cleaned, balanced, scaled, split and shuffled training set from capture files.

    Every row retains its source file and line number. Also writes feature and label files, windows,
    the feature names, the profile of the clean rows and the quarantined lines. A complete result in
    ``output_dir`` is reused unless ``rerun`` is set.
    """
    result = run_preparation_stage(
        spark, data_dir, output_dir, capture_dir, options, rerun
    )
    schema = f"{table_schema('training_rows')}, row_no bigint, file_path string, line_no bigint, label string"
    return (
        spark.read.schema(schema)
        .parquet(resolve_table_path(spark, result.path, "training_rows"))
        .select(
            "split_name",
            "row_no",
            *_LINE_KEY,
            "label",
            col("label_id").cast("int"),
            "label_binary",
            "features",
        )
    )


def run_preparation_stage(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    capture_dir: str | None,
    options: PrepareOptions,
    rerun: bool = False,
) -> StageResult:
    """Run or skip capture preparation and return the stage result."""

    def prepare(output: Output) -> None:
        prepare_captures(
            read_table(spark, source_dir, "capture_lines", capture_dir), output, options
        )

    return run_once(spark, output_dir, prepare, rerun)


def prepare_captures(lines: DataFrame, output: Output, options: PrepareOptions) -> None:
    """Build and write the training set from capture file lines."""
    spark, headers = output.spark, options.feature_headers
    if not headers:
        headers, dropped_columns = discover_columns(lines)
        write_names(output, dropped_columns, "dropped_columns.txt")
    parsed_df, quarantined_df = read_captures(lines, headers)
    output.export(quarantined_df, "quarantine.parquet")
    clean_df = output.table(clean_rows(parsed_df, *_LINE_KEY), "clean_rows")
    output.alongside(lambda: write_profile(output, clean_df, headers))
    classes = Classes.of(clean_df)
    label_lookup = build_label_lookup(classes)
    output.export(label_lookup.table, "label_names.parquet")

    balanced_df, classes = _balance(
        encode(clean_df, _LINE_KEY, label_lookup), classes, options
    )
    split_df = split_train_validation_test(
        balanced_df, _ROW_KEY, classes, options
    ).assign(balanced_df)
    moments = Moments.of(
        split_df.filter(col("split_name") == TRAIN)
        if options.fit_on_train
        else balanced_df
    )
    selected_indices = find_features_above_variance(moments, options.variance_threshold)
    scaler = Scaler.fit(options.scaler, moments, headers, selected_indices)
    output.state(scaler.to_frame(spark), "model_features")
    write_names(output, scaler.headers)

    scaled_df = split_df.withColumn(
        "features",
        to_float32(scaler.scale(select_features("features", selected_indices))),
    )
    split_index = array_position(array_literal(SPLITS, "string"), col("split_name")) - 1
    shuffled_df = number_at_random(scaled_df, ["split_name"], _ROW_KEY, options.seed)
    prepared_df = output.table(
        shuffled_df.withColumn("row_id", col("row_no") * len(SPLITS) + split_index),
        "training_rows",
        ["split_name"],
    )
    write_splits(output, prepared_df, scaler.headers)
    output.export(
        windows_by_split(prepared_df, options.window), "windows.parquet", ["split_name"]
    )


def _balance(
    df: DataFrame, classes: Classes, options: PrepareOptions
) -> tuple[DataFrame, Classes]:
    """Apply the balancing strategy and return the rows, with ``sample_no`` added, and the updated class counts."""
    original_df = df.withColumn("sample_no", lit(0).cast("bigint"))
    if options.balance == KEEP_ALL:
        return original_df, classes
    if options.balance == UNDERSAMPLE:
        sampled_df = build_undersampler(df, _LINE_KEY, classes, options.seed).winners(
            original_df
        )
        return materialize(sampled_df), classes.resized(classes.smallest)
    indexed_df = materialize(
        shuffle_rows(df, _LINE_KEY, options.seed).withColumnRenamed("row_no", "row_id")
    )
    return materialize(oversample(indexed_df, options.seed)), classes.resized(
        classes.largest
    )


def prepare_train_fitted_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: PrepareOptions = PrepareOptions(),
) -> DataFrame:
    """Prepare all labelled flows without balancing, splitting first so held-out rows do not leak into the scalers.

    Returns standardised and min-max scaled features for every clean flow. Writes the dataset, both scalers, a
    binary-balanced training set, generator windows, and the train split's top label correlations and variances.
    """
    labelled_df = read_table(spark, data_dir, "flows").filter(col("label").isNotNull())
    clean_df = materialize(
        deduplicate_by_content(complete_flows(labelled_df), "flow_id")
    )
    classes = Classes.of(clean_df)
    label_lookup = build_label_lookup(classes)
    split_df = split_train_validation_test(
        clean_df, ["flow_id"], classes, options
    ).assign(encode(clean_df, ["flow_id"], label_lookup))
    is_train = col("split_name") == TRAIN
    overall_moments, train_moments = run_concurrently(
        spark,
        lambda: Moments.of(clean_df),
        lambda: Moments.of(split_df.filter(is_train)),
    )
    if overall_moments.rows and not train_moments.rows:
        raise ValueError("The train split holds no row to fit the scalers on.")
    selected_indices = find_features_above_variance(
        overall_moments, options.variance_threshold
    )
    scalers = {
        scaler_type: Scaler.fit(
            scaler_type, train_moments, FEATURE_HEADERS, selected_indices
        )
        for scaler_type in SCALERS
    }
    headers = scalers[STANDARD].headers

    scaled_df = split_df.withColumn(
        "kept", select_features("features", selected_indices)
    ).select(
        "flow_id",
        "split_name",
        "label_id",
        "label_binary",
        *[
            scaler.scale("kept").alias(f"{scaler_type}_features")
            for scaler_type, scaler in scalers.items()
        ],
    )
    with publish(spark, output_dir) as output:
        output.export(label_lookup.table, "label_names.parquet")
        output.state(scalers[STANDARD].to_frame(spark), "model_features")
        output.state(scalers[MINMAX].to_frame(spark), "minmax_scaler")
        write_names(output, headers)
        variances = variance_ranking(
            spark, train_moments, FEATURE_HEADERS, _TOP_VARIANCE_COUNT
        )
        output.report(variances, "top_variances.csv", ["spread_rank"])

        saved_df = output.table(scaled_df, "scaled_flows", ["split_name"])
        standard_df, minmax_df = (
            _as_training_rows(saved_df, f"{scaler_type}_features")
            for scaler_type in SCALERS
        )
        train_df = standard_df.filter(is_train)
        output.export(standard_df, "training_rows.parquet", ["split_name"])
        output.alongside(
            lambda: write_class_windows(
                output, minmax_df.filter(is_train), train_moments.rows
            )
        )
        output.alongside(
            lambda: output.table(
                rebalance_binary(train_df, options.seed), "balanced_train"
            )
        )
        correlations = label_correlation_ranking(
            train_df, headers, _TOP_CORRELATION_COUNT
        )
        output.report(correlations, "label_correlations.json", ["feature_rank"])
    return saved_df.withColumn("label_id", col("label_id").cast("int"))


def _as_training_rows(scaled_flows: DataFrame, features_col: str) -> DataFrame:
    return scaled_flows.select(
        col("flow_id").alias("row_id"),
        "split_name",
        "label_id",
        "label_binary",
        to_float32(features_col).alias("features"),
    )
