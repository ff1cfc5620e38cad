"""Write many small CSV or JSON files, one per key, in the layout of a partitioned Spark table.

On a mounted file system, Spark's writer spawns a process to set the permissions of each file and directory, and
then moves them into place one by one. To avoid that overhead, each task writes directly to the partition directory.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct, to_csv, to_json, when

from flowsieve.functions.arrays import quoted
from flowsieve.storage import resolve_arrow_path, qualify_uri, write_text_file

# Match Spark's encoding of values in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_keyed_files(
    ordered: DataFrame,
    path: str,
    kind: str,
    per: Sequence[str],
    options: Mapping[str, str],
) -> None:
    """Write one file per key to a new directory. ``ordered`` must already be partitioned and sorted by ``per``."""
    uri = qualify_uri(ordered.sparkSession, path)
    if kind not in ("csv", "json") or not uri.startswith("file:"):
        ordered.write.format(kind).options(**options).partitionBy(*per).save(path)
        return
    root = resolve_arrow_path(uri)[1]
    data_cols = [name for name in ordered.columns if name not in per]
    serialize = to_csv if kind == "csv" else to_json
    has_header = kind == "csv" and options.get("header") == "true"
    lines_df = ordered.select(
        array(*[col(quoted(name)).cast("string") for name in per]).alias("key"),
        when(
            lit(has_header), serialize(struct(*map(lit, data_cols)), dict(options))
        ).alias("header"),
        serialize(struct(*map(quoted, data_cols)), dict(options)).alias("line"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (key, header), group_rows in groupby(
            rows, lambda row: (row["key"], row["header"])
        ):
            partition_dir = Path(root, *map(_partition_dir_name, per, key))
            partition_dir.mkdir(parents=True, exist_ok=True)
            # Rename atomically to a fixed name so task retries leave no duplicate or partial data files.
            temp_path = partition_dir / f".{uuid.uuid4().hex}"
            with temp_path.open("w", encoding="utf-8", newline="") as file:
                file.write(f"{header}\n" if has_header else "")
                file.writelines(f"{row['line']}\n" for row in group_rows)
            temp_path.replace(partition_dir / f"part-00000.{kind}")
        yield from ()

    lines_df.mapInArrow(write_partition, "unused int").collect()
    write_text_file(ordered.sparkSession, f"{path}/_SUCCESS", "")


def _partition_dir_name(column: str, value: str | None) -> str:
    return "=".join(
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
        for text in (column, value or _HIVE_DEFAULT_PARTITION)
    )
