"""Atomic, versioned job outputs.

Each job run writes to a new numbered version in its output directory and commits it by writing a
completion marker last. Readers use the latest committed version. A rerun therefore supersedes
earlier results atomically, an interrupted run is never treated as complete, and existing data
is never overwritten or deleted.
"""

import logging
import re
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from flowsieve import storage
from flowsieve.frames import get_shuffle_partitions
from flowsieve.sinks.keyed_files import write_keyed_files

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {
    "csv": _CSV_OPTIONS,
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
    "text": {},
}
_COMPLETION_MARKER = "_COMPLETE"
_MARKER_TERMINATOR = "."
_CONCURRENT_EXPORTS = 6


class Output:
    """Writer for a single in-progress version of a job's output."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        version: int,
        pool: ThreadPoolExecutor,
    ) -> None:
        self.spark = spark
        self.version = version
        self.path = _version_path(output_dir, version)
        self._pool = pool
        self._names: list[str] = []
        self._exports: list[Future] = []

    def table(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the Parquet table ``name`` synchronously and read it back."""
        return storage.write_and_read(df, self.claim(f"{name}.parquet"), partition_by)

    def export(
        self,
        df: DataFrame,
        file_name: str,
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Write ``df`` asynchronously, inferring the format from the extension of ``file_name``."""
        file_format = _infer_format(file_name)
        default_options = (
            storage.parquet_options(df)
            if file_format == "parquet"
            else _FORMAT_OPTIONS[file_format]
        )
        writer = (
            df.write.format(file_format)
            .options(**default_options | options)
            .partitionBy(*partition_by)
        )
        self.alongside(partial(writer.save, self.claim(file_name)))

    def report(
        self,
        df: DataFrame,
        file_name: str,
        order_by: Sequence[Column | str] = (),
        per: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Export a small table (a row per feature, class or epoch) as one sorted file, or one for each ``per`` key."""
        partitioned_df = df.repartition(
            get_shuffle_partitions(self.spark) if per else 1, *per
        )
        sorted_df = (
            partitioned_df.sortWithinPartitions(*per, *order_by)
            if per or order_by
            else partitioned_df
        )
        if per:
            file_format = _infer_format(file_name)
            path = self.claim(file_name)
            self.alongside(
                partial(
                    write_keyed_files,
                    sorted_df,
                    path,
                    file_format,
                    per,
                    _FORMAT_OPTIONS[file_format] | options,
                )
            )
        else:
            self.export(sorted_df, file_name, **options)

    def state(self, df: DataFrame, name: str) -> None:
        """Export a table of saved state, such as a scaler or a model, as a single Parquet file."""
        self.export(df.coalesce(1), f"{name}.parquet")

    def alongside(self, task: Callable[[], object]) -> None:
        """Run ``task`` in a background thread. The task may write additional outputs."""
        self._exports.append(
            self._pool.submit(inheritable_thread_target(self.spark)(task))
        )

    def wait(self) -> None:
        """Block until all submitted exports finish, raising if any failed."""
        for future in self._exports:
            future.result()

    def complete(self) -> None:
        """Wait for pending exports, then commit this version by writing its completion marker."""
        self.wait()
        storage.write_text_file(
            self.spark,
            f"{self.path}/{_COMPLETION_MARKER}",
            "\n".join([*self._names, _MARKER_TERMINATOR]),
        )

    def claim(self, file_name: str) -> str:
        """Register ``file_name`` as a required output of this version and return its path."""
        self._names.append(file_name)
        return f"{self.path}/{file_name}"


@contextmanager
def publish(spark: SparkSession, output_dir: str | None) -> Iterator[Output]:
    """Publish a new version to ``output_dir``, which defaults to a unique path under the shared directory."""
    output_dir = output_dir or storage.new_unique_path(spark, "output")
    version = max(_list_version_numbers(spark, output_dir), default=0) + 1
    with ThreadPoolExecutor(_CONCURRENT_EXPORTS) as pool:
        output = Output(spark, output_dir, version, pool)
        yield output
        output.complete()
    log.info("Published %s", output.path)


def iter_published_versions(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield the paths of committed versions, newest first."""
    for version in sorted(_list_version_numbers(spark, output_dir), reverse=True):
        path = _version_path(output_dir, version)
        if _read_marker_outputs(spark, path) is not None:
            yield path


def get_latest_published_path(spark: SparkSession, output_dir: str) -> str | None:
    """Return the path of the latest committed version, or None if there is none or it is missing an output."""
    path = next(iter_published_versions(spark, output_dir), None)
    has_all_outputs = path and all(
        storage.has_content(spark, f"{path}/{name}")
        for name in _read_marker_outputs(spark, path)
    )
    return path if has_all_outputs else None


def publish_table(
    df: DataFrame, output_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a version containing only the table ``name``, and return the written table."""
    with publish(df.sparkSession, output_dir) as output:
        return output.table(df, name, partition_by)


class StageResult(NamedTuple):
    """A stage's committed output path, and whether the stage was skipped because that output already existed."""

    path: str
    skipped: bool


def run_once(
    spark: SparkSession,
    output_dir: str | None,
    stage_fn: Callable[[Output], object],
    rerun: bool = False,
) -> StageResult:
    """Run ``stage_fn`` and publish its output, unless the latest committed version is intact and ``rerun`` is False."""
    path = (
        get_latest_published_path(spark, output_dir)
        if output_dir and not rerun
        else None
    )
    if path:
        log.info("Skipping: %s is complete", path)
        return StageResult(path, skipped=True)
    with storage.scratch_scope(spark), publish(spark, output_dir) as output:
        stage_fn(output)
    return StageResult(output.path, skipped=False)


def _infer_format(file_name: str) -> str:
    return file_name.rpartition(".")[2].replace("txt", "text")


def _read_marker_outputs(spark: SparkSession, path: str) -> list[str] | None:
    marker_path = f"{path}/{_COMPLETION_MARKER}"
    lines = (
        storage.read_text_file(spark, marker_path).splitlines()
        if storage.exists(spark, marker_path)
        else []
    )
    return lines[:-1] if lines[-1:] == [_MARKER_TERMINATOR] else None


def _list_version_numbers(spark: SparkSession, output_dir: str) -> list[int]:
    matches = (
        re.search(r"/v(\d+)$", path)
        for path in storage.glob_paths(spark, output_dir, "v*")
    )
    return [int(match[1]) for match in matches if match]


def _version_path(output_dir: str, version: int) -> str:
    return f"{output_dir}/v{version:04d}"
