"""Near-duplicate clustering with SimHash fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated first, so exact copies add no search
cost. ``gray_index`` finds edges between distinct fingerprints, and ``components`` computes the connected components.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from flowsieve.llm.components import connected_components
from flowsieve.llm.corpus import (
    doc_id,
    drop_duplicates,
    skew_join_groups,
    apply_text_kernel,
    text_key,
    select_texts,
)
from flowsieve.llm.gray_index import PAGE_SIZE, find_near_duplicate_edges
from flowsieve.storage import materialize

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in more than half of the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. Fewer than ``shingle_words`` words form one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the fingerprint and near-duplicate cluster of each row in ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    id in the connected component. Null, empty and blank texts have fingerprint zero and are clustered normally.
    Null ids sort last. Exactly one canonical row per cluster is flagged ``kept``; other rows with the same id and
    text are flagged ``repeats_kept``. An empty corpus returns no rows, and other columns are ignored.

    Columns: doc_id, fingerprint (signed 64-bit integer), component_id, component_size, kept,
    text_key, repeats_kept.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "A shingle needs a word, and max_distance must lie from 0 to 63."
        )
    kernel = partial(_compute_fingerprints, shingle_words)
    hashed_docs = apply_text_kernel(
        select_texts(docs, doc_id(), text_key()), lambda: kernel, "fingerprint long"
    )
    hashed_docs = materialize(
        hashed_docs.withColumn("row", monotonically_increasing_id())
    )
    sort_key = struct(
        col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "row"
    )
    fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            count("*").alias("copies"), F.min(sort_key).alias("first")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, page_size)
    )

    total_rows = hashed_docs.count()
    canonical = coalesce("leader", sort_key)
    is_canonical = canonical.row == col("row")
    matches_canonical = canonical.doc_id.eqNullSafe(col("doc_id")) & (
        canonical.text_key == col("text_key")
    )
    return skew_join_groups(
        hashed_docs,
        _summarize_clusters(fingerprints, components, total_rows),
        ["fingerprint"],
        total_rows,
    ).select(
        "doc_id",
        "fingerprint",
        canonical.doc_id.alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
        is_canonical.alias("kept"),
        "text_key",
        (~is_canonical & matches_canonical).alias("repeats_kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs`` to the canonical row of each ``find_near_duplicates`` cluster, preserving all columns."""
    return drop_duplicates(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    fingerprints = [
        fingerprint(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return [np.array(fingerprints, np.uint64).view(np.int64)]


def _summarize_clusters(
    fingerprints: DataFrame, components: DataFrame, total_rows: int
) -> DataFrame:
    """Return the canonical row and cluster size for each distinct fingerprint, excluding single-row clusters."""
    members = materialize(
        fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter((col("copies") > 1) | col("root").isNotNull())
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    cluster_stats = members.groupBy("root").agg(
        F.min("first").alias("leader"),
        F.sum("copies").alias("component_size"),
        count("*").alias("group_size"),
    )
    clusters = skew_join_groups(members, cluster_stats, ["root"], total_rows)
    return materialize(
        clusters.select(
            "fingerprint", "leader", "component_size", col("copies").alias("group_size")
        )
    )
