"""Parquet tables written incrementally in numbered batches, with exactly-once semantics.

Each write attempt uses its own directory and is committed only once Spark writes the ``_SUCCESS``
marker. Replaying a batch after a restart is therefore idempotent, partial output from failed attempts
is never read, and existing files are never overwritten.
"""

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import DataType

from flowsieve.frames import create_local_dataframe
from flowsieve.storage import glob_paths

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_SNAPSHOT_INTERVAL = 16


class AppendTable:
    """An append-only table of batches. Assumes one writer at a time and monotonically increasing batch IDs.

    Every 100 completed batches are compacted into one directory under ``_merged``, then every 100 of those,
    and so on. Readers open at most a few hundred directories, and the originals may be expired after compaction.
    """

    # Batches per directory at each compaction level: powers of ten, in descending order.
    merge_spans: Sequence[int] = (1_000_000, 10_000, 100)

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = DataType.fromDDL(schema)
        self._folders: dict[int, str] = {}
        self._merged = 0
        for span in self.merge_spans:
            while compacted_dirs := self._finished(
                _compacted_dir_name(self._merged, self._merged + span)
            ):
                self._folders[self._merged] = compacted_dirs[-1]
                self._merged += span
        # Compaction runs before the next batch is written, so all uncompacted batch IDs share a prefix.
        id_prefix = (
            f"{self._merged:08d}"[: 1 - len(str(self.merge_spans[-1]))]
            if self._merged
            else ""
        )
        for batch_dir in self._finished(f"batch-{id_prefix}*"):
            self._folders[int(re.search(r"(\d+)/[^/]+$", batch_dir)[1])] = batch_dir

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return 0 <= batch_id < self._merged or batch_id in self._folders

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as a batch unless already committed. Return its stored rows, or no rows once compacted."""
        if not self.has(batch_id):
            self._merge_before(batch_id)
            self._folders[batch_id] = self._store(df, f"batch-{batch_id:08d}")
        return self._scan([batch_id] if batch_id >= self._merged else [])

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._scan(self._folders)

    def _merge_before(self, batch_id: int) -> None:
        while (
            self.merge_spans
            and (stop_id := self._merged + self.merge_spans[-1]) <= batch_id
        ):
            start_id = stop_id - next(
                span for span in self.merge_spans if stop_id % span == 0
            )
            part_ids = [
                part_id for part_id in self._folders if start_id <= part_id < stop_id
            ]
            compacted_dir = self._store(
                self._scan(part_ids), _compacted_dir_name(start_id, stop_id)
            )
            self._folders = {
                part_id: path
                for part_id, path in self._folders.items()
                if part_id not in part_ids
            }
            self._folders[start_id], self._merged = compacted_dir, stop_id

    def _store(self, df: DataFrame, dir_name: str) -> str:
        attempt_dir = f"{self.path}/{dir_name}/{uuid.uuid4().hex}"
        df.select(*self.schema.names).write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            attempt_dir
        )
        return attempt_dir

    def _finished(self, pattern: str) -> list[str]:
        markers = glob_paths(self.spark, self.path, f"{pattern}/*/_SUCCESS")
        return [marker.removesuffix("/_SUCCESS") for marker in markers]

    def _scan(self, start_ids: Iterable[int]) -> DataFrame:
        paths = [self._folders[batch_id] for batch_id in start_ids]
        if not paths:
            return create_local_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class UpsertTable(AppendTable):
    """A merge-on-read table with the latest row per ``key``. Batch IDs are consecutive, starting at 0.

    Each batch stores only the changed rows, except for periodic full snapshots. Readers therefore merge
    only a few batches, and directories older than the latest snapshot may be expired.
    """

    merge_spans = ()

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, f"{schema}, batch_id bigint")
        self.key = key

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert ``df``, which must contain at most one row per key."""
        batch_df = df.withColumn("batch_id", lit(batch_id).cast("bigint")).select(
            *self.schema.names
        )
        if batch_id and batch_id % _SNAPSHOT_INTERVAL == 0:
            batch_df = self._latest(
                self._since_snapshot(batch_id - 1).unionByName(batch_df)
            )
        return super().write(batch_df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally considering only batch IDs less than ``before``."""
        last_id = max(self._folders, default=-1) if before is None else before - 1
        return self._latest(self._since_snapshot(last_id)).drop("batch_id")

    def _since_snapshot(self, last_id: int) -> DataFrame:
        return self._scan(
            filter(self.has, range(last_id - last_id % _SNAPSHOT_INTERVAL, last_id + 1))
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.schema.names), "batch_id").alias("newest")
        return versions.groupBy(*self.key).agg(latest_row).select("newest.*")


def _compacted_dir_name(start_id: int, stop_id: int) -> str:
    return f"_merged/{start_id:08d}-{stop_id - 1:08d}"
