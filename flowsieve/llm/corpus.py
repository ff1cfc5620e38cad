"""Shared helpers for corpus operators: applying kernels to full texts, skew joins, and dropping documents.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise,
operators read only these two, so other columns may have any name.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from flowsieve.frames import get_shuffle_partitions, spread
from flowsieve.llm.buffers import SLICE_BYTES, bounded_slices
from flowsieve.storage import materialize

Kernel = Callable[[pa.Array], Sequence]

BROADCAST_KEYS = 500_000

_HOT_KEYS_PER_PARTITION = 4
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text(name: str = "text") -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def doc_id() -> Column:
    """Return the document id cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text_key() -> Column:
    """Return a hash of the text, used to distinguish rows with duplicate or null ids."""
    return xxhash64(col("text").cast("string")).alias("text_key")


def select_texts(
    docs: DataFrame, *passthrough_cols: Column, name: str = "text"
) -> DataFrame:
    """Select ``passthrough_cols`` followed by the full text, with enough partitions to use every core."""
    rows = docs.select(*passthrough_cols, sanitized_text(name))
    return spread(rows, *(rows.columns if passthrough_cols else ()))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures it.

    The default is 64 MB, and both the JVM and the Python worker hold off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each slice's last column holds about ``slice_bytes`` bytes."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch.columns[-1]), slice_bytes
        ):
            yield batch[row_slice]


def map_slices(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's text slices. It must yield lists of columns matching ``schema``."""
    spark_schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in partition_fn(text_slices(batches, slice_bytes)):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused across tasks, so release memory retained by the Arrow and system allocators.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, spark_schema)


def apply_text_kernel(
    rows: DataFrame,
    make_kernel: Callable[[], Kernel],
    output_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the last column with the ``output_schema`` columns a kernel computes from it, using one kernel per task."""

    def apply_kernel(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        kernel = None
        for batch in slices:
            kernel = kernel or make_kernel()
            yield [*batch.columns[:-1], *kernel(batch.columns[-1])]

    return map_slices(
        rows,
        apply_kernel,
        StructType([*rows.schema.fields[:-1], *DataType.fromDDL(output_schema)]),
        slice_bytes,
    )


def skew_join_groups(
    rows: DataFrame, groups_df: DataFrame, join_keys: list[str], total_rows: int
) -> DataFrame:
    """Left join ``rows`` to ``groups_df``, which is unique on ``join_keys`` and has row counts in ``group_size``.

    Hot keys, which would fill over a quarter of a partition, use a broadcast join to avoid a shuffle. Since group
    sizes sum to at most ``total_rows``, there are at most four hot keys per partition.
    """
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    hot_keys_df = broadcast(
        groups_df.where(col("group_size") > total_rows // max_hot_keys)
    )
    return rows.join(hot_keys_df, join_keys).unionByName(
        rows.join(hot_keys_df, join_keys, "left_anti").join(
            groups_df, join_keys, "left"
        )
    )


def drop_documents(docs: DataFrame, dropped_df: DataFrame) -> DataFrame:
    """Remove rows of ``docs`` whose ``doc_id`` and ``text_key`` appear in ``dropped_df``, preserving all columns."""
    return _filter_by_keys(
        docs,
        materialize(dropped_df.select("doc_id", "text_key").distinct()),
        "left_anti",
    )


def drop_duplicates(docs: DataFrame, dedup_results_df: DataFrame) -> DataFrame:
    """Remove rows of ``docs`` that deduplication did not mark as ``kept``.

    A ``repeats_kept`` row has the same id and text as the kept row, so all copies are removed and one is added back.
    """
    dropped_df = materialize(
        dedup_results_df.where(~col("kept"))
        .select("doc_id", "text_key", "repeats_kept")
        .distinct()
    )
    remaining_df = _filter_by_keys(docs, dropped_df, "left_anti")
    repeated_keys_df = dropped_df.where("repeats_kept")
    if repeated_keys_df.isEmpty():
        return remaining_df
    duplicates_df = _filter_by_keys(docs, repeated_keys_df, "left_semi").select(
        doc_id(), text_key(), struct("*").alias("row")
    )
    return remaining_df.union(
        duplicates_df.dropDuplicates(["doc_id", "text_key"]).select("row.*")
    )


def _filter_by_keys(docs: DataFrame, stored: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` by the materialized keys in ``stored``. Small key sets are broadcast to avoid shuffling texts."""
    keys_df = stored.select(
        col("doc_id").alias("listed_id"), col("text_key").alias("listed_key")
    )
    join_condition = doc_id().eqNullSafe(keys_df.listed_id) & (
        text_key() == keys_df.listed_key
    )
    return docs.join(
        keys_df.hint(
            "broadcast" if stored.count() <= BROADCAST_KEYS else "shuffle_hash"
        ),
        join_condition,
        how,
    )
