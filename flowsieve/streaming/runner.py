"""Utilities for running checkpointed streaming queries over file sources."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from flowsieve.frames import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions, spread
from flowsieve.schema import table_schema
from flowsieve.session import default_settings
from flowsieve.sinks.batches import AppendTable, UpsertTable
from flowsieve.sources.tables import read_table
from flowsieve.storage import new_unique_path

_POLL_SECONDS = 1
_QUERY_SETTINGS = {
    # The streams keep state for every emitted key; RocksDB stores that state off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output depends on a watermark, so a micro-batch without new files has nothing to write.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Source and trigger options for a streaming job.

    With ``trigger_seconds``, the job keeps polling ``inbox``; otherwise it processes the available files and exits.
    Files are read oldest first, at most ``files_per_batch`` per batch. Without an inbox, the stored table is
    replayed in ``replay_batches`` batches.
    """

    inbox: str | None = None
    trigger_seconds: int | None = None
    files_per_batch: int | None = None
    replay_batches: int = 3


@dataclass(frozen=True)
class Sink:
    """A streaming DataFrame and its target table.

    ``store`` is an optional custom writer for batches that need further processing; it must write ``table`` last.
    """

    table: AppendTable
    rows: DataFrame
    mode: str = "append"
    store: Callable[[DataFrame, int], object] | None = None

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently. An already committed batch is still evaluated to advance Spark's state."""
        if self.table.has(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            (self.store or self.table.write)(batch_df, batch_id)


class Stream:
    """A streaming job whose tables and checkpoints share one output directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        options: StreamOptions,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.options = options
        self.folder = output_dir or new_unique_path(spark, "stream")

    def append_table(self, name: str, schema: str) -> AppendTable:
        """Return the job's append-only table ``name``."""
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)

    def upsert_table(
        self, name: str, schema: str, key_cols: Sequence[str]
    ) -> UpsertTable:
        """Return the job's table ``name``, which upserts rows by ``key_cols``."""
        return UpsertTable(self.spark, f"{self.folder}/{name}", schema, key_cols)

    def run(
        self,
        table_name: str,
        arrival_col: str,
        build_sinks: Callable[[DataFrame], Sequence[Sink]],
    ) -> None:
        """Build and run sinks for the source stream. A replay reads ``table_name`` in ``arrival_col`` order."""
        reader = self.spark.readStream.schema(table_schema(table_name)).option(
            "recursiveFileLookup", True
        )
        if self.options.inbox:
            if self.options.files_per_batch:
                reader = reader.option(
                    "maxFilesPerTrigger", self.options.files_per_batch
                )
            self._process(
                build_sinks(reader.parquet(self.options.inbox)),
                self.options.trigger_seconds,
            )
            return
        inbox = self.append_table("replayed", table_schema(table_name))
        source_df = read_table(self.spark, self.data_dir, table_name)
        sinks = ()
        for batch_id, batch_df in enumerate(
            _split_into_batches(source_df, arrival_col, self.options.replay_batches)
        ):
            inbox.write(spread(batch_df), batch_id)
            sinks = sinks or build_sinks(reader.parquet(inbox.path))
            self._process(sinks)

    def _process(
        self, sinks: Sequence[Sink], trigger_seconds: int | None = None
    ) -> None:
        trigger = (
            {"processingTime": f"{trigger_seconds} seconds"}
            if trigger_seconds
            else {"availableNow": True}
        )
        settings = {
            **_QUERY_SETTINGS,
            SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(self.spark)),
        }
        queries: list[StreamingQuery] = []
        try:
            for sink in sinks:
                writer = sink.rows.writeStream.outputMode(sink.mode).foreachBatch(
                    sink.take
                )
                with default_settings(self.spark, settings):
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=f"{sink.table.path}.checkpoint"
                        )
                    )
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()


def _split_into_batches(
    df: DataFrame, arrival_col: str, num_batches: int
) -> Iterator[DataFrame]:
    """Split ``df`` into ``num_batches`` equal-width ranges of an ID or timestamp column, in ascending order."""
    low, high = df.agg(
        F.min(col(arrival_col).cast("bigint")), F.max(col(arrival_col).cast("bigint"))
    ).first()
    if low is None:
        return
    data_type = df.schema[arrival_col].dataType
    for i in range(num_batches):
        start, end = (
            lit(low + (high + 1 - low) * bound // num_batches).cast(data_type)
            for bound in (i, i + 1)
        )
        yield df.filter((col(arrival_col) >= start) & (col(arrival_col) < end))


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key_cols``, regardless of how far apart duplicates arrive.

    Spark's streaming deduplication shuffles every duplicate, so each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_cols)).append_column(
                "place", pa.array(np.arange(batch.num_rows))
            )
            first_idx = indexed_keys.group_by(key_cols, use_threads=False).aggregate(
                [("place", "min")]
            )["place_min"]
            yield batch.take(first_idx.combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_cols)
    )
