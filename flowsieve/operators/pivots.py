"""Exact k-nearest neighbours using a pivot-partitioned join (Lu et al., VLDB 2012).

1. Partition each class into Voronoi cells around sampled pivots, and split oversized cells into tiles.
   Each tile is serialised as one row.
2. Search each query row's own tile to get an upper bound on its search radius.
3. From each tile, send each cell a block of the query rows whose radius reaches that cell's boundary, if any.
4. Stream the query blocks against each tile and keep the nearest candidates.

Pivots affect only how much work is pruned, never the result. Candidates are sent once, and a task holds one
tile and one query block at a time. If a class has no cluster structure, pruning is ineffective and nearly
all pairs of tiles are compared.
"""

import io
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from flowsieve.frames import collect_bounded, get_shuffle_partitions
from flowsieve.functions.arrays import array_literal, map_literal
from flowsieve.functions.distances import (
    DISTANCE_TOLERANCE,
    find_nearest_neighbors,
    squared_distances,
)
from flowsieve.functions.draws import below, uniform
from flowsieve.functions.matrices import to_matrix
from flowsieve.operators.labels import collect_class_counts
from flowsieve.operators.neighbours import CANDIDATE_SCHEMA, select_nearest_candidates
from flowsieve.settings import SEED
from flowsieve.storage import materialize

TILE_ROWS = 32_768

_PIVOT_BUDGET = 50_000
_BLOCK_SCHEMA = "group bigint, cell bigint, tile bigint, is_visit boolean, block binary"


def exact_search(
    points: DataFrame, count: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find each query row's exact ``count`` nearest neighbours. Implements ``Search`` for ``nearest_neighbours``."""
    cells = Cells.around_sample(points)
    assigned_df = materialize(points.withColumn("cell", cells.home()))
    tile_counts = np.zeros(cells.total, np.int64)
    for cell, row_count in collect_bounded(
        assigned_df.groupBy("cell").count(), cells.total, "cells"
    ):
        tile_counts[cell] = math.ceil(row_count / tile_rows)

    def build_tile_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _build_search_blocks(
            cells, tile_counts, count, pa.Table.from_batches(batches)
        )

    # The search is CPU-intensive, so base the partition count on the number of tiles rather than shuffle size.
    num_partitions = int(
        np.clip(tile_counts.sum(), 1, get_shuffle_partitions(points.sparkSession))
    )
    candidates_df = (
        assigned_df.withColumn(
            "tile",
            below(
                array_literal(tile_counts, "bigint")[col("cell")],
                SEED,
                "tile",
                "row_id",
            ),
        )
        .repartition(num_partitions, "cell", "tile")
        .groupBy("cell", "tile")
        .applyInArrow(build_tile_blocks, _BLOCK_SCHEMA)
        .repartition(num_partitions, "cell", "tile")
        .sortWithinPartitions("cell", "tile", "is_visit")
        .mapInArrow(partial(_search_blocks, count), CANDIDATE_SCHEMA)
    )
    return select_nearest_candidates(candidates_df, count)


def _build_search_blocks(
    cells: "Cells", tile_counts: np.ndarray, count: int, tile_table: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield this tile's reference block, then a query block for each tile within its queries' search radii."""
    group, source_cell, source_tile = (
        tile_table[name][0].as_py() for name in ("group", "cell", "tile")
    )

    def serialise_block(
        cell: int, tile: int, is_query: bool, *arrays: np.ndarray
    ) -> pa.RecordBatch:
        np.savez(buffer := io.BytesIO(), *arrays)
        record = {
            "group": group,
            "cell": cell,
            "tile": tile,
            "is_visit": is_query,
            "block": buffer.getvalue(),
        }
        return pa.RecordBatch.from_pylist([record])

    points = to_matrix(tile_table["features"], np.float32)
    point_ids = tile_table["row_id"].to_numpy()
    yield serialise_block(source_cell, source_tile, False, points, point_ids)
    if not (query_mask := tile_table["wanted"].to_numpy()).any():
        return
    queries = points[query_mask].astype(float)
    query_ids = point_ids[query_mask]
    radius = np.full(query_mask.sum(), np.inf)
    neighbours = find_nearest_neighbors(
        queries, query_ids, points.astype(float), point_ids, count, radius
    )
    is_kth = neighbours.rank == count - 1
    radius[neighbours.seeker[is_kth]] = neighbours.distance[is_kth]
    for cell, in_range in cells.within_reach(group, source_cell, queries, radius):
        for tile in range(tile_counts[cell]):
            yield serialise_block(
                cell,
                tile,
                True,
                queries[in_range].astype(np.float32),
                query_ids[in_range],
                radius[in_range],
            )


def _search_blocks(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_tile, points, point_ids = None, None, None
    for record in (record for batch in batches for record in batch.to_pylist()):
        vectors, ids, *radius = np.load(io.BytesIO(record["block"])).values()
        if not record["is_visit"]:
            current_tile = (record["cell"], record["tile"])
            points = vectors.astype(float)
            point_ids = ids
        elif (record["cell"], record["tile"]) == current_tile:
            neighbours = find_nearest_neighbors(
                vectors.astype(float), ids, points, point_ids, count, *radius
            )
            id_arrays = [
                ids[neighbours.seeker],
                np.full(len(neighbours.seeker), record["group"]),
                point_ids[neighbours.point],
            ]
            yield pa.record_batch(
                [*id_arrays, neighbours.distance],
                ["row_id", "group", "neighbour_row_id", "distance"],
            )


@dataclass(frozen=True)
class Cells:
    """The Voronoi cells of all groups, numbered consecutively. A group without pivots has a single cell."""

    numbers: Mapping[int, range]
    pivots: Mapping[int, np.ndarray]

    @classmethod
    def around_sample(cls, points: DataFrame) -> "Cells":
        """Build cells by sampling about sqrt(n) / 8 pivots per ``group`` of n rows, within an overall budget."""
        group_sizes = collect_class_counts(points, "group")
        sampling_factor = min(
            1 / 8, _PIVOT_BUDGET / max(1.0, sum(map(math.sqrt, group_sizes.values())))
        )
        sampling_rates = map_literal(
            {
                group: sampling_factor / math.sqrt(size)
                for group, size in group_sizes.items()
            },
            "bigint",
            "double",
        )
        sample_df = points.filter(
            uniform(SEED, "pivot", "row_id") < sampling_rates[col("group")]
        )
        vectors_by_group: dict[int, list] = {}
        for group, features in collect_bounded(
            sample_df.select("group", "features"), 2 * _PIVOT_BUDGET, "pivots"
        ):
            vectors_by_group.setdefault(group, []).append(features)
        pivots = {
            group: np.unique(np.array(vectors), axis=0)
            for group, vectors in vectors_by_group.items()
        }
        cell_ranges, first_cell = {}, 0
        for group in group_sizes:
            cell_ranges[group] = range(
                first_cell, first_cell + (len(pivots[group]) if group in pivots else 1)
            )
            first_cell = cell_ranges[group].stop
        return cls(cell_ranges, pivots)

    @property
    def total(self) -> int:
        """The number of cells in all groups."""
        return sum(map(len, self.numbers.values()))

    def home(self) -> Column:
        """Return the cell id of each row's nearest pivot within its group."""

        @arrow_udf("bigint")
        def assign_cells(groups: pa.Array, features: pa.Array) -> pa.Array:
            group_ids = groups.to_numpy()
            vectors = to_matrix(features)
            cell_ids = np.zeros(len(vectors), np.int64)
            for group in np.unique(group_ids):
                row_indices = np.flatnonzero(group_ids == group)
                cell_ids[row_indices] = self.numbers[group].start
                if group in self.pivots:
                    for chunk, sq_dists in squared_distances(
                        vectors[row_indices], self.pivots[group]
                    ):
                        cell_ids[row_indices[chunk]] += sq_dists.argmin(axis=1)
            return pa.array(cell_ids)

        return assign_cells("group", "features")

    def within_reach(
        self, group: int, source_cell: int, queries: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (cell id, query mask) for each cell that may lie within the radius of a query in ``source_cell``.

        Pruning is safe because every point in another cell lies beyond the hyperplane that bisects its pivot
        and the source cell's pivot.
        """
        first_cell = self.numbers[group].start
        pivots = self.pivots.get(group, queries[:1])
        pivot_dists = np.linalg.norm(
            pivots - pivots[source_cell - first_cell], axis=1, keepdims=True
        )
        sq_norms, source_sq_dists = (
            np.square(offsets).sum(axis=1)
            for offsets in (queries, queries - pivots[source_cell - first_cell])
        )
        for chunk, sq_dists in squared_distances(pivots, queries):
            threshold = (
                np.where(pivot_dists[chunk] > 0, radius, 0) * 2 * pivot_dists[chunk]
            )
            in_range = (
                sq_dists - source_sq_dists - DISTANCE_TOLERANCE * (sq_dists + sq_norms)
                <= threshold
            )
            for cell in np.flatnonzero(in_range.any(axis=1)).tolist():
                yield first_cell + chunk.start + cell, in_range[cell]
