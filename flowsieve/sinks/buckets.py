"""Hash-bucketed storage of prepared rows, for lookups without a full table scan."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, pmod, xxhash64

from flowsieve.frames import collect_bounded
from flowsieve.functions.arrays import array_literal
from flowsieve.sinks.outputs import Output, run_once

_BUCKET_ROWS = 250_000
_SCHEMA = "row_id bigint, features array<float>, bucket bigint"


class BucketedRows:
    """An immutable table of ``row_id`` and ``features``, written once to ``output_dir`` with one file per bucket."""

    def __init__(self, rows: DataFrame, output_dir: str) -> None:
        def write_buckets(output: Output) -> None:
            bucketed_df = rows.select(
                "row_id", "features", _bucket(_bucket_count(rows))
            )
            output.table(bucketed_df.repartition("bucket"), "rows", ["bucket"])

        spark = rows.sparkSession
        self._stored = spark.read.schema(_SCHEMA).parquet(
            f"{run_once(spark, output_dir, write_buckets).path}/rows.parquet"
        )
        self._buckets = _bucket_count(self._stored)

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the ``row_id`` values of ``keys_df`` hash to."""
        buckets = collect_bounded(
            keys_df.select(_bucket(self._buckets)).distinct(), self._buckets, "buckets"
        )
        return self._stored.filter(
            array_contains(
                array_literal((row.bucket for row in buckets), "bigint"), col("bucket")
            )
        )


def _bucket_count(rows: DataFrame) -> int:
    return max(1, math.ceil(rows.count() / _BUCKET_ROWS))


def _bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("row_id"), num_buckets).alias("bucket")
