"""Tree aggregation of a DataFrame into a small NumPy summary, such as a covariance matrix or a model update."""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

FAN_IN = 32
_PARTIAL_SCHEMA = "slot bigint, summary binary"


def tree_aggregate_partitions[Summary](
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch], int], Summary | None],
    merge_fn: Callable[[Summary, Summary], Summary],
    num_partitions: int | None = None,
) -> Summary | None:
    """Call ``partition_fn`` with each partition's batches and id, then tree-reduce the results with ``merge_fn``.

    Each task and the driver receive at most ``FAN_IN`` partial results. These are always merged in partition
    order, so identical partitions give bitwise-identical output. Partial results that are None are skipped.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        summary = partition_fn(
            (batch for batch in batches if batch.num_rows), partition_id
        )
        if summary is not None:
            yield pa.record_batch(
                {"slot": [partition_id], "summary": [cloudpickle.dumps(summary)]}
            )

    def merge_partials(partials: list[tuple[int, bytes]]) -> Summary:
        return reduce(
            merge_fn, (pickle.loads(summary) for _, summary in sorted(partials))
        )

    def merge_branch(group: pa.Table) -> pa.Table:
        partials = list(
            zip(group["slot"].to_pylist(), group["summary"].to_pylist(), strict=True)
        )
        parent_id = partials[0][0] // FAN_IN
        return pa.table(
            {
                "slot": [parent_id],
                "summary": [cloudpickle.dumps(merge_partials(partials))],
            }
        )

    num_partials = num_partitions or df.rdd.getNumPartitions()
    partials_df = df.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA)
    while num_partials > FAN_IN:
        branches = partials_df.withColumn("branch", expr(f"slot div {FAN_IN}")).groupBy(
            "branch"
        )
        partials_df = branches.applyInArrow(merge_branch, _PARTIAL_SCHEMA)
        num_partials = math.ceil(num_partials / FAN_IN)
    partials = partials_df.collect()
    return merge_partials(partials) if partials else None
