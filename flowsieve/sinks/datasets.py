"""Write prepared rows, generated samples and fitted state in the layouts that downstream jobs read."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    from_csv,
    lit,
    posexplode_outer,
    raise_error,
    rtrim,
    substring_index,
    when,
)

from flowsieve.frames import create_local_dataframe, get_shuffle_partitions
from flowsieve.functions.arrays import (
    as_columns,
    with_pushdown_barrier,
    array_literal,
    quoted,
)
from flowsieve.functions.text import split_cells
from flowsieve.operators.census import Census
from flowsieve.schema import SPLITS, TEST, TRAIN
from flowsieve.settings import TrainOptions
from flowsieve.sinks.outputs import Output
from flowsieve.sources.run_files import MANIFEST_FILE

_FEATURE_FILES = "features.csv"
_LABEL_FILES = "labels.csv"
_LABEL_COLUMNS = {"label_id": "bigint", "label_binary": "int"}
_BLOCK_ROWS = 32_768
_TEMPLATE_ROWS = 5


def write_names(
    output: Output, names: Sequence[str], file_name: str = "feature_names.txt"
) -> None:
    """Write one name per line, in order."""
    names_df = create_local_dataframe(
        output.spark, [("\n".join(names),)] if names else [], "value string"
    )
    output.export(names_df, file_name)


def write_splits(
    output: Output, numbered_df: DataFrame, headers: Sequence[str]
) -> None:
    """Write features and labels as separate CSV files per split, and a few test rows as an upload template.

    Each split is partitioned into blocks of consecutive rows, with one sorted file per ``split_name=NAME/block=N``,
    so ``row_no`` can be reconstructed from the block number and line offset.
    """
    partition_cols = ["split_name", "block"]
    blocks_df = numbered_df.withColumn("block", expr(f"row_no div {_BLOCK_ROWS}"))
    partitioned_df = blocks_df.repartition(
        get_shuffle_partitions(output.spark), *partition_cols
    ).sortWithinPartitions(*partition_cols, "row_no")
    output.export(
        partitioned_df.select(*partition_cols, *as_columns("features", headers)),
        _FEATURE_FILES,
        partition_cols,
    )
    output.export(
        partitioned_df.select(*partition_cols, *_LABEL_COLUMNS),
        _LABEL_FILES,
        partition_cols,
    )
    template_df = numbered_df.filter(
        (col("split_name") == TEST) & (col("row_no") < _TEMPLATE_ROWS)
    )
    sorted_template_df = template_df.repartition(1).sortWithinPartitions("row_no")
    output.export(
        sorted_template_df.select(*as_columns("features", headers)),
        "upload_template.csv",
    )


def read_written_splits(
    spark: SparkSession, folder: str, headers: Sequence[str]
) -> DataFrame:
    """Read the rows written by ``write_splits``. Filters on ``split_name`` benefit from partition pruning."""

    def read_data_lines(file_name: str, column_names: Sequence[str]) -> DataFrame:
        reader = spark.read.schema("value string, split_name string, block bigint")
        files_df = reader.text(f"{folder}/{file_name}", wholetext=True)
        header_matches = split_cells(
            substring_index("value", "\n", 1)
        ) == array_literal(column_names, "string")
        lines = F.slice(F.split(rtrim("value", lit("\n")), "\n"), 2, _BLOCK_ROWS)
        validated_lines = when(header_matches, lines).otherwise(
            raise_error(f"{file_name} has another header than declared.")
        )
        return files_df.select(
            "split_name", "block", validated_lines.alias(file_name.removesuffix(".csv"))
        )

    def parse_line(line_col: str, column_types: Mapping[str, str]) -> Column:
        schema = ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
        )
        return with_pushdown_barrier(from_csv(line_col, schema, {"mode": "FAILFAST"}))

    blocks_df = read_data_lines(_FEATURE_FILES, headers).join(
        read_data_lines(_LABEL_FILES, _LABEL_COLUMNS), ["split_name", "block"]
    )
    return (
        blocks_df.select(
            "split_name",
            "block",
            posexplode_outer(arrays_zip("features", "labels")).alias("line", "of"),
        )
        .withColumn("labels", parse_line("of.labels", _LABEL_COLUMNS))
        .withColumn("cells", parse_line("of.features", dict.fromkeys(headers, "float")))
        .selectExpr(
            "split_name",
            f"block * {_BLOCK_ROWS} + line AS row_no",
            "labels.*",
            f"array({', '.join(f'cells.{quoted(header)}' for header in headers)}) AS features",
        )
    )


def write_samples(
    output: Output,
    samples_df: DataFrame,
    name: str,
    headers: Sequence[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write samples as CSV, with one column per feature followed by the remaining columns."""
    other_cols = [column for column in samples_df.columns if column != "features"]
    output.export(
        samples_df.select(*as_columns("features", headers), *other_cols),
        f"{name}.csv",
        partition_by,
    )


def write_manifest(
    output: Output,
    census: Census,
    feature_count: int,
    label_names: Mapping[int, str],
    options: TrainOptions,
) -> DataFrame:
    """Write a training run's dataset statistics and settings as JSON, and return the statistics as one row."""
    train_counts = census.rows[TRAIN]
    stats = {
        "feature_count int": feature_count,
        "label_names array<string>": list(label_names.values()),
        **{f"{split}_rows bigint": census.rows[split].total for split in SPLITS},
        **{
            f"sequence_{split}_rows bigint": census.windows[split].total
            for split in SPLITS
        },
        "attack_rows bigint": train_counts.attacks,
        "attack_windows bigint": census.windows[TRAIN].attacks,
        "attack_weight double": train_counts.attack_weight,
        "synthetic_rows bigint": train_counts.synthetic_rows(options.synthetic_ratio),
        "synthetic_windows bigint": census.windows[TRAIN].synthetic_windows(
            options.synthetic_ratio
        ),
    }
    manifest_df = create_local_dataframe(
        output.spark, [tuple(stats.values())], ", ".join(stats)
    )
    settings = {
        "ids_epochs": options.epochs,
        "attacker": options.attacker,
        "seed": options.seed,
    }
    output.export(
        manifest_df.withColumns({name: lit(value) for name, value in settings.items()}),
        MANIFEST_FILE,
    )
    return manifest_df
