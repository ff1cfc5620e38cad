"""Helpers for collecting and creating small DataFrames, partitioning, caching and running concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from flowsieve.storage import file_size, is_local

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_TARGET_TASK_BYTES = 32 << 20


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small. Raise ``ValueError`` if it has more than ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, with NaN as null. Uses Arrow so reading it needs no Python workers."""
    spark_schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = to_arrow_schema(spark_schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, fields, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=fields), spark_schema)


def spread(frame: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition input read from a few small files so that expensive per-row work uses every task slot."""
    spark = frame.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = frame.inputFiles()
    if (
        0 < len(files) < parallelism
        and file_size(spark, files[0]) * len(files) < parallelism * _TARGET_TASK_BYTES
    ):
        return frame.repartition(parallelism, *partition_cols)
    return frame


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. If unset in local mode, use one per core instead of 200."""
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None and is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
