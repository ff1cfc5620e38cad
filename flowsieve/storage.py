"""Shared cluster storage and file system utilities."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from flowsieve.functions.arrays import quoted

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE_PROPERTY = "flowsieve.scratch"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    directory = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if directory:
        return directory.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowsieve-"))
    return sc.getCheckpointDir()


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/flowsieve/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Create a scratch directory that is deleted when its ``scratch_scope`` or the application exits."""
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    path = (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else new_unique_path(spark, "scratch")
    )
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store intermediate data created inside the block in a new directory, and delete it on exit."""
    sc = spark.sparkContext
    scope_dir = new_scratch_path(spark)
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
        fs, hadoop_path = _resolve_hadoop_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared directory.

    The result survives executor loss, has no lineage, and supports column pruning in later reads.
    """
    return write_and_read(
        frame, f"{new_scratch_path(frame.sparkSession)}/rows", partition_by
    )


def write_and_read(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` as a new Parquet table and read it back."""
    frame.write.options(**parquet_options(frame)).partitionBy(*partition_by).parquet(
        path
    )
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*map(quoted, frame.columns))
    )


def parquet_options(frame: DataFrame) -> dict[str, str]:
    """Return writer options that compress feature vectors and windows well, or no options for other tables.

    Overlapping windows repeat whole vectors. Zstandard compresses each repeat to a few bytes, unless bit-packed
    dictionary encoding obscures it. A codec configured on the session takes precedence.
    """
    options = {}
    for field in frame.schema:
        data_type, leaf_path = field.dataType, field.name
        while isinstance(data_type, ArrayType):
            data_type = data_type.elementType
            leaf_path = f"{leaf_path}.list.element"
        if leaf_path != field.name and isinstance(data_type, FloatType | DoubleType):
            options[f"parquet.enable.dictionary#{leaf_path}"] = "false"
            options["compression"] = (
                frame.sparkSession.conf.get(_CODEC_SETTING, None) or "zstd"
            )
    return options


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, encoded URI, as reported by file scans."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        _resolve_hadoop_path(spark, fs.makeQualified(hadoop_path).toString())[1]
        .toUri()
        .toString()
    )


def has_content(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` exists and is not empty."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)) > 0


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``directory`` that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_files(
    spark: SparkSession, directory: str, recursive: bool
) -> Iterator[tuple[str, int]]:
    """Yield the relative path and size of every file in ``directory``, including hidden and empty files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    root = fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
    files = fs.listFiles(hadoop_path, recursive)
    while files.hasNext():
        status = files.next()
        yield status.getPath().toString().removeprefix(root), status.getLen()


def resolve_arrow_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a URI from ``qualify_uri`` to a PyArrow file system and path that a task can open."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its encoded URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
