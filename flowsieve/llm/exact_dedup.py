"""Exact deduplication using a tree merge of sorted digest runs.

Each partition is a node that sorts its entries by a 64-bit digest. In each round, nodes whose ids differ in
one digit exchange runs: a node receives the slice of each peer's run whose digests match its own digit, and
merges those slices. Each digest is thus routed up a binomial tree to the node identified by its leading bits,
which keeps the load balanced across nodes.

A merge deduplicates entries with the same digest only after verifying that their SHA-256 and length match, and
retains the top-ranked row for each text. Hot keys cause no skew: even a text that makes up a third of the corpus
takes only one entry per run. The texts themselves are never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    shiftleft,
    unhex,
    when,
    xxhash64,
)

from flowsieve.llm.buffers import cut, flat_bytes
from flowsieve.llm.corpus import (
    doc_id,
    drop_duplicates,
    skew_join_groups,
    text_key,
    select_texts,
)
from flowsieve.storage import materialize

_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "<u8"),
        ("sha256", "S32"),
        ("n_bytes", "<i4"),
        ("n_chars", "<i4"),
        ("no_id", "?"),
        ("doc_id", "<i8"),
        ("text_key", "<i8"),
        ("row", "<i8"),
        ("group_size", "<i8"),
    ]
)
_RUNS_SCHEMA = "node int, run binary"
_GROUPS_SCHEMA = "sha256 binary, n_bytes int, keep_id long, keep_key long, keep_row long, group_size long"
_GROUPS_PER_BATCH = 1 << 16


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 8, digest_bits: int = 64
) -> DataFrame:
    """Return one row per row of ``docs``, identifying the row to keep from its duplicate group.

    Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as empty. The row
    with the most code points is kept, with ties broken by smallest id (nulls last). If several rows share that
    id and text, exactly one is marked ``kept`` and the others are marked ``repeats_kept``. Empty input returns
    no rows, and other columns are ignored.

    ``fan_in`` is the number of runs per merge and must be a power of two. ``digest_bits`` is the width of the
    sort key. Neither affects the result.

    Columns: doc_id, keep_id, group_size, kept, text_sha256, text_key, repeats_kept.
    """
    if fan_in < 2 or fan_in.bit_count() != 1 or not 1 <= digest_bits <= 64:
        raise ValueError(
            "fan_in must be a power of two from 2, and digest_bits lie from 1 to 64."
        )
    entries = materialize(_hash_documents(docs, digest_bits))
    groups = materialize(_tree_merge_groups(entries, fan_in.bit_length() - 1))
    is_unique = col("group_size").isNull()
    is_kept = is_unique | (col("row") == col("keep_row"))
    matches_kept_row = col("doc_id").eqNullSafe(col("keep_id")) & (
        col("text_key") == col("keep_key")
    )
    return skew_join_groups(
        entries, groups, ["sha256", "n_bytes"], entries.count()
    ).select(
        "doc_id",
        when(is_unique, col("doc_id")).otherwise(col("keep_id")).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        is_kept.alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
        "text_key",
        (~is_kept & matches_kept_row).alias("repeats_kept"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using ``find_exact_duplicates``, preserving all columns."""
    return drop_duplicates(docs, find_exact_duplicates(docs))


def _hash_documents(docs: DataFrame, digest_bits: int) -> DataFrame:
    # Spaces are by far the most common whitespace, and a literal replace removes them faster than the regex would.
    normalized_text = regexp_replace(replace("text", lit(" ")), r"[\x09-\x0D]+", "")
    return (
        select_texts(docs, doc_id(), text_key())
        .withColumn("bare", normalized_text)
        .select(
            shiftleft(xxhash64("bare"), 64 - digest_bits).alias("digest"),
            unhex(sha2("bare", 256)).alias("sha256"),
            octet_length("bare").alias("n_bytes"),
            length("text").alias("n_chars"),
            "doc_id",
            "text_key",
            monotonically_increasing_id().alias("row"),
        )
    )


def _tree_merge_groups(entries: DataFrame, digit_bits: int) -> DataFrame:
    """Return the top-ranked row and the size of every group with more than one row."""
    node_bits = max(1, (entries.rdd.getNumPartitions() - 1).bit_length())
    first_prefix_bits, *later_prefix_bits = [
        min(prefix_bits, node_bits)
        for prefix_bits in range(digit_bits, node_bits + digit_bits, digit_bits)
    ]
    runs = entries.mapInArrow(
        partial(_build_initial_runs, node_bits, first_prefix_bits), _RUNS_SCHEMA
    )
    for prefix_bits in later_prefix_bits:
        runs = runs.repartitionById(1 << node_bits, "node").mapInArrow(
            partial(_merge_and_partition_runs, node_bits, prefix_bits), _RUNS_SCHEMA
        )
    return runs.repartitionById(1 << node_bits, "node").mapInArrow(
        _emit_duplicate_groups, _GROUPS_SCHEMA
    )


def _build_initial_runs(
    node_bits: int, settled: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if runs := [_merge_runs(_batch_to_entries(batch)) for batch in batches]:
        yield _partition_run(
            _merge_runs(np.concatenate(runs)),
            TaskContext.get().partitionId(),
            node_bits,
            settled,
        )


def _merge_and_partition_runs(
    node_bits: int, settled: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if received := list(batches):
        yield _partition_run(
            _merge_received(received),
            received[0]["node"][0].as_py(),
            node_bits,
            settled,
        )


def _emit_duplicate_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if not (received := list(batches)):
        return
    run = _merge_received(received)
    run = run[run["group_size"] > 1]
    for start in range(0, len(run), _GROUPS_PER_BATCH):
        groups = run[start : start + _GROUPS_PER_BATCH]
        fields = {
            name: np.ascontiguousarray(groups[name]) for name in _ENTRY_DTYPE.names
        }
        yield pa.record_batch(
            {
                "sha256": cut(fields["sha256"], np.arange(len(groups) + 1)).cast(
                    pa.binary()
                ),
                "n_bytes": fields["n_bytes"],
                "keep_id": pa.array(fields["doc_id"], mask=fields["no_id"]),
                "keep_key": fields["text_key"],
                "keep_row": fields["row"],
                "group_size": fields["group_size"],
            }
        )


def _batch_to_entries(batch: pa.RecordBatch) -> np.ndarray:
    entries = np.empty(len(batch), _ENTRY_DTYPE)
    for name in ("digest", "n_bytes", "n_chars", "doc_id", "text_key", "row"):
        entries[name] = batch[name].fill_null(0).to_numpy()
    entries["sha256"] = flat_bytes(batch["sha256"])[0].view("S32")
    entries["no_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    entries["group_size"] = 1
    return entries


def _merge_received(batches: list[pa.RecordBatch]) -> np.ndarray:
    return _merge_runs(
        np.concatenate([flat_bytes(batch["run"])[0] for batch in batches]).view(
            _ENTRY_DTYPE
        )
    )


def _merge_runs(runs: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into one sorted run, keeping the top-ranked entry for each text."""
    # NumPy's stable sort detects presorted runs in its input and merges them.
    merged = runs[np.argsort(runs["digest"], kind="stable")]
    matches_previous = merged["digest"][1:] == merged["digest"][:-1]
    tied_indices = np.flatnonzero(
        np.append(matches_previous, False) | np.append(False, matches_previous)
    )
    candidates = merged[tied_indices]
    group_keys = [candidates["digest"], candidates["sha256"], candidates["n_bytes"]]
    ranking_keys = [
        -candidates["n_chars"],
        candidates["no_id"],
        candidates["doc_id"],
        candidates["text_key"],
        candidates["row"],
    ]
    merged[tied_indices] = candidates[np.lexsort([*group_keys, *ranking_keys][::-1])]

    for field in ("sha256", "n_bytes"):
        matches_previous &= merged[field][1:] == merged[field][:-1]
    group_starts = np.flatnonzero(np.append(True, ~matches_previous))
    deduplicated = merged[group_starts]
    deduplicated["group_size"] = np.add.reduceat(merged["group_size"], group_starts)
    return deduplicated


def _partition_run(
    run: np.ndarray, node: int, node_bits: int, settled: int
) -> pa.RecordBatch:
    """Split a run by target node id: the leading ``settled`` bits come from the digest, the rest from ``node``."""
    suffix_bits = node_bits - settled
    prefixes, starts = np.unique(run["digest"] >> (64 - settled), return_index=True)
    target_nodes = prefixes.astype(np.int32) << suffix_bits | node & (
        (1 << suffix_bits) - 1
    )
    run_slices = cut(
        run.view(np.uint8), np.append(starts, len(run)) * _ENTRY_DTYPE.itemsize
    )
    return pa.record_batch({"node": target_nodes, "run": run_slices.cast(pa.binary())})
