"""Read directories of raw files into the table schemas that the jobs expect."""

import io
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    replace,
    substr,
    url_decode,
)

from flowsieve.frames import create_local_dataframe
from flowsieve.operators.ordering import number_presorted_rows
from flowsieve.schema import table_schema
from flowsieve.sinks.outputs import iter_published_versions
from flowsieve.storage import resolve_arrow_path, list_files, qualify_uri

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Metadata that Hadoop output committers write alongside the data.
_METADATA_NAMES = {"_SUCCESS", "_temporary"}
_LINES_PER_BATCH = 10_000


def read_line_folder(
    spark: SparkSession, folder: str, recursive: bool = True
) -> DataFrame:
    """Read a directory's text files as (file_path, line_no, line_text), with relative paths.

    Large files are read in splits. Lines keep their order within a split and splits are ordered by
    byte offset, so lines can be numbered without shuffling a whole file into one partition.

    Spark's readers skip names that begin with ``_`` or ``.``, so each hidden CSV file is streamed by a single task.
    An empty file produces one row with a null ``line_text``.
    """
    lines_df = spark.read.text(folder, recursiveFileLookup=recursive).select(
        _relative_path(spark, folder).alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        ltrim("value", lit(_BYTE_ORDER_MARK)).alias("line_text"),
    )
    numbered_df = number_presorted_rows(lines_df, ["file_path"], col("split_start"))
    result_df = numbered_df.select(
        "file_path", col("row_no").alias("line_no"), "line_text"
    )

    empty_files = []
    hidden_files = []
    schema = table_schema("capture_lines")
    for path, size in list_files(spark, folder, recursive):
        is_hidden = any(name.startswith(("_", ".")) for name in path.split("/"))
        if _METADATA_NAMES.intersection(path.split("/")) or (
            is_hidden and not path.lower().endswith(".csv")
        ):
            continue
        if not size:
            empty_files.append((path, 0, None))
        elif is_hidden:
            hidden_files.append((path,))
    if empty_files:
        result_df = result_df.union(create_local_dataframe(spark, empty_files, schema))
    if hidden_files:
        paths_df = create_local_dataframe(spark, hidden_files, "file_path string").join(
            result_df, "file_path", "anti"
        )
        read_partition = partial(_stream_lines, qualify_uri(spark, folder))
        result_df = result_df.union(
            paths_df.repartition(len(hidden_files), "file_path").mapInArrow(
                read_partition, schema
            )
        )
    return result_df


def read_request_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read request bodies from ``REQUEST_ID.json`` files into the request log schema."""
    files_df = _read_whole_files(spark, folder, [folder])
    return files_df.select(
        regexp_extract("file_path", r"(?:^|/)(\d+)\.json$", 1)
        .try_cast("bigint")
        .alias("request_id"),
        lit(None).cast("bigint").alias("client_id"),
        col("written_at").alias("received_at"),
        col("file_text").alias("body"),
    ).dropna(subset="request_id")


def read_run_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read result files stored as ``RUN_ID/FILE_NAME`` into the ``run_files`` schema.

    The training job's output directory is also supported. Each committed version is treated as a run,
    ``NAME/part-...`` maps to file name ``NAME``, and ``NAME/result=R/part-...`` maps to ``R_NAME``. In evaluation
    output, ``NAME/run_id=N/...`` belongs to run N, and only the latest committed version is used.
    """
    versions = list(iter_published_versions(spark, folder))
    path_pattern = rf"^{'v' if versions else ''}(\d+)/([^/]+)(?:/run_id=(-?\d+))?(?:/result=([^/]+))?(?:/part-[^/]+)?$"
    top_level_id, base_name, partition_run_id, result_name = (
        nullif(regexp_extract("file_path", path_pattern, group), lit(""))
        for group in (1, 2, 3, 4)
    )
    is_latest_version = col("file_path").startswith(
        f"{versions[0].rpartition('/')[2]}/" if versions else ""
    )
    return (
        _read_whole_files(spark, folder, versions or [folder])
        .filter(partition_run_id.isNull() | is_latest_version)
        .select(
            coalesce(partition_run_id, top_level_id).try_cast("bigint").alias("run_id"),
            concat_ws("_", result_name, base_name).alias("file_name"),
            "written_at",
            "file_text",
        )
        .dropna(subset="run_id")
    )


def _stream_lines(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve_arrow_path(folder_uri)
    for path in (path for batch in batches for path in batch["file_path"].to_pylist()):
        with io.TextIOWrapper(
            file_system.open_input_stream(f"{folder}/{path}"), "utf-8-sig", "replace"
        ) as file:
            for lines in batched(enumerate(file), _LINES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "file_path": path,
                            "line_no": line_no,
                            "line_text": line.rstrip("\n"),
                        }
                        for line_no, line in lines
                    ]
                )


def _read_whole_files(spark: SparkSession, folder: str, paths: list[str]) -> DataFrame:
    files_df = spark.read.text(
        paths, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.{csv,json}"
    )
    return files_df.select(
        _relative_path(spark, folder).alias("file_path"),
        col("_metadata.file_modification_time").alias("written_at"),
        col("value").alias("file_text"),
    )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    root = qualify_uri(spark, folder).rstrip("/") + "/"
    encoded_path = substr(col("_metadata.file_path"), lit(len(root) + 1))
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))
