"""Byte-level BPE encoding and decoding, with a cache for content-defined chunks shared across documents.

A rolling hash picks chunk boundaries from the content, so a passage is split the same way wherever it appears.
Spark counts chunks across the corpus, encodes the repeated ones once and broadcasts them. Each document is
assembled from its chunks' token ids. Because a boundary may fall inside a token, the text around it is then
re-encoded over an expanding window until both ends of the window match the per-chunk encoding.

Only chunk hashes and one copy per task of each shared chunk are shuffled, never the documents.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    pmod,
)

from flowsieve.llm.buffers import (
    bounded_slices,
    cut,
    lengths_to_offsets,
    find_sorted,
    flat_bytes,
    interleave,
    segment_ids_at,
    concat_segments,
)
from flowsieve.llm.corpus import (
    Kernel,
    doc_id,
    map_slices,
    apply_text_kernel,
    select_texts,
)
from flowsieve.llm.pieces import (
    PACKED_ID,
    SLICE_BYTES,
    Vocabulary,
    load_byte_level_vocabulary,
    token_bytes,
)
from flowsieve.storage import materialize

CHUNK_BYTES = 512
DICTIONARY_BYTES = 16 << 20

# Set on the first id of every pre-tokenizer piece, which is where encodings can be compared and spliced.
_PIECE_START_FLAG = 1 << 31
_HASH_WINDOW = 16
# A piece boundary depends on at most three characters (up to four bytes each) on either side.
_PIECE_CONTEXT_BYTES = 12
_TIERS_PER_DOUBLING = 1024


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = CHUNK_BYTES,
    dictionary_bytes: int = DICTIONARY_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Encode each row of ``docs`` as (doc_id, reused_bytes, ids); ``ids`` are little-endian 32-bit integers.

    The ids match the tokenizers library's output without added special tokens. Null and empty texts produce no
    ids, and long texts are never truncated. Null document ids and duplicate rows are preserved, an empty corpus
    returns no rows, and other columns are ignored.

    ``chunk_bytes`` is the average chunk size. The most frequent chunks, up to ``dictionary_bytes`` of text, are
    encoded once and cached, and ``reused_bytes`` reports how much of each text was served from that cache. Other
    chunks are encoded by the tasks that read them. Neither option affects the token ids.

    ``decode`` adds the same ``text`` column as ``decode_documents``, without a second Python worker per task.
    """
    vocabulary = load_byte_level_vocabulary(tokenizer_path)
    texts = select_texts(docs, doc_id())
    token_table = _build_token_table(vocabulary)
    chunk_cache = _encode_shared_chunks(
        texts, vocabulary, chunk_bytes, dictionary_bytes
    )

    def make_kernel() -> Kernel:
        encode = _make_encoding_kernel(
            vocabulary, token_table, chunk_cache, chunk_bytes
        )

        def encode_and_decode(batch: pa.Array) -> list:
            reused_bytes, ids = encode(batch)
            return [reused_bytes, ids, _decode(token_table, ids)]

        return encode_and_decode if decode else encode

    output_schema = "reused_bytes long, ids binary" + (
        ", text string" if decode else ""
    )
    return apply_text_kernel(texts, make_kernel, output_schema, SLICE_BYTES)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the packed ``ids`` into the ``text`` column, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    token_table = _build_token_table(load_byte_level_vocabulary(tokenizer_path))

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed_ids in batches:
            for row_slice in bounded_slices(pc.binary_length(packed_ids), SLICE_BYTES):
                yield _decode(token_table, packed_ids[row_slice])

    return encoded_df.withColumn("text", decode(coalesce("ids", lit(b""))))


def content_defined_chunks(
    texts: pa.Array, chunk_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on character boundaries using a Gear hash. Return the chunks and per-text offsets into them."""
    data, text_offsets = flat_bytes(texts)
    gear_table = np.array(
        [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
    )
    # Each step doubles the window by adding earlier hashes, shifted by their distance, until it spans all 16 bits.
    rolling_hash = gear_table.take(data)
    for distance in (1, 2, 4, 8):
        rolling_hash[distance:] += rolling_hash[:-distance] << distance
    cut_points = np.flatnonzero(rolling_hash < max(1, (1 << 16) // chunk_bytes))
    cut_points = cut_points[
        (data[cut_points] & 0xC0 != 0x80)
        & (
            cut_points - text_offsets[segment_ids_at(text_offsets, cut_points)]
            >= _HASH_WINDOW
        )
    ]
    cut_points = cut_points[np.diff(cut_points, prepend=0) > chunk_bytes // 16]
    chunk_offsets = np.union1d(cut_points, text_offsets)
    return cut(data, chunk_offsets), np.searchsorted(chunk_offsets, text_offsets)


def _build_token_table(vocabulary: Vocabulary) -> pa.Array:
    """Build an id-to-bytes lookup table with a trailing empty entry for unknown ids."""
    return pa.array([*token_bytes(vocabulary), b""], pa.large_binary())


def _unpack_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(packed_ids)
    return data.view(PACKED_ID), offsets // PACKED_ID.itemsize


def _clear_flags(packed_ids: pa.Array) -> pa.Array:
    ids, offsets = _unpack_ids(packed_ids)
    return cut(ids & (_PIECE_START_FLAG - 1), offsets)


def _ids_to_bytes(token_table: pa.Array, packed_ids: pa.Array) -> pa.Array:
    ids, offsets = _unpack_ids(packed_ids)
    return concat_segments(
        token_table.take(np.minimum(ids, len(token_table) - 1)), offsets
    )


def _decode(token_table: pa.Array, packed_ids: pa.Array) -> pa.Array:
    return pa.array(
        [
            text.decode(errors="replace")
            for text in _ids_to_bytes(token_table, packed_ids).to_pylist()
        ],
        pa.string(),
    )


def _chunk_keys(chunks: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunks.to_pylist()), np.uint64
    ).view(np.int64)


def _encode_shared_chunks(
    texts: DataFrame, vocabulary: Vocabulary, chunk_bytes: int, max_bytes: int
) -> Broadcast:
    """Broadcast a (key, ids) table, sorted by key, for chunks whose measured sizes total at most ``max_bytes``."""
    sc = texts.sparkSession.sparkContext
    frequent_keys = sc.broadcast(_most_frequent_keys(texts, chunk_bytes, max_bytes))

    def extract_frequent_chunks(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        is_unseen = np.ones(len(frequent_keys.value), bool)
        for batch in slices:
            chunks = content_defined_chunks(batch["text"], chunk_bytes)[0].unique()
            chunk_indices, key_indices = find_sorted(
                frequent_keys.value, _chunk_keys(chunks)
            )
            is_first = is_unseen[key_indices]
            is_unseen[key_indices] = False
            yield [
                frequent_keys.value[key_indices[is_first]],
                chunks.take(chunk_indices[is_first]),
            ]

    def make_kernel() -> Kernel:
        encode = vocabulary.encoder(_PIECE_START_FLAG)
        return lambda chunks: [encode(chunks)]

    chunks_df = map_slices(
        texts if len(frequent_keys.value) else texts.limit(0),
        extract_frequent_chunks,
        "key long, chunk binary",
    )
    cache_table = apply_text_kernel(
        chunks_df.dropDuplicates(["key"]), make_kernel, "ids binary", SLICE_BYTES
    ).toArrow()
    return sc.broadcast(cache_table.sort_by("key"))


def _most_frequent_keys(
    texts: DataFrame, chunk_bytes: int, max_bytes: int
) -> np.ndarray:
    """Return the sorted keys of the most frequent chunks that fit in ``max_bytes``, including key overhead."""

    def emit_keys_and_sizes(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slices:
            chunks, _ = content_defined_chunks(batch["text"], chunk_bytes)
            yield [_chunk_keys(chunks), pc.binary_length(chunks)]

    # Bucket chunks into frequency tiers. There are at most 64 * 1024 tiers regardless of corpus size.
    tier = floor(log2("copies")) * _TIERS_PER_DOUBLING + pmod(
        "key", _TIERS_PER_DOUBLING
    )
    repeated_df = materialize(
        map_slices(texts, emit_keys_and_sizes, "key long, size int")
        .groupBy("key")
        .agg(count("*").alias("copies"), F.max("size").alias("size"))
        .filter("copies > 1")
        .select("key", (col("size") + 8).alias("size"), tier.alias("tier"))
    )
    tier_sizes = (
        repeated_df.groupBy("tier")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by([("tier", "descending")])
    )
    selected_tiers = tier_sizes["tier"].to_numpy()[
        np.cumsum(tier_sizes["size"].to_numpy()) <= max_bytes
    ]
    if not len(selected_tiers):
        return np.empty(0, np.int64)
    return np.sort(
        repeated_df.filter(col("tier") >= int(selected_tiers[-1]))
        .select("key")
        .toArrow()["key"]
        .to_numpy()
    )


def _make_encoding_kernel(
    vocabulary: Vocabulary,
    token_table: pa.Array,
    chunk_cache: Broadcast,
    chunk_bytes: int,
) -> Kernel:
    encode = vocabulary.encoder(_PIECE_START_FLAG)
    cache_keys = chunk_cache.value["key"].to_numpy()
    cache_ids = chunk_cache.value["ids"]
    token_sizes = pc.binary_length(token_table).to_numpy()
    min_radius = _PIECE_CONTEXT_BYTES + max(
        (len(special.encode()) for special in vocabulary.split.specials), default=0
    )

    def kernel(texts: pa.Array) -> list:
        chunks, text_offsets = content_defined_chunks(texts, chunk_bytes)
        dict_encoded = chunks.dictionary_encode()
        unique_chunks = dict_encoded.dictionary
        chunk_indices = dict_encoded.indices.to_numpy()
        hit_indices, cache_indices = find_sorted(cache_keys, _chunk_keys(unique_chunks))
        candidate_ids = (
            cache_ids.take(cache_indices).combine_chunks().cast(pa.large_binary())
        )
        # Guard against hash collisions: use cached ids only if they decode back to the chunk.
        is_match = pc.equal(
            _ids_to_bytes(token_table, _clear_flags(candidate_ids)),
            unique_chunks.take(hit_indices),
        )
        is_cache_miss = np.ones(len(unique_chunks), bool)
        is_cache_miss[hit_indices] = ~is_match.to_numpy(zero_copy_only=False)
        encodings = interleave(
            is_cache_miss,
            encode(unique_chunks.filter(is_cache_miss)),
            candidate_ids.filter(is_match),
        )

        ids, _ = _unpack_ids(encodings.take(chunk_indices))
        chunk_offsets = flat_bytes(chunks)[1]
        reused_bytes = np.diff(
            lengths_to_offsets(np.diff(chunk_offsets) * ~is_cache_miss[chunk_indices])[
                text_offsets
            ]
        )
        return [
            reused_bytes,
            _clear_flags(
                _repair_chunk_boundaries(
                    texts, chunk_offsets, ids, token_sizes, encode, min_radius
                )
            ),
        ]

    return kernel


def _piece_offsets(
    ids: np.ndarray, token_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece offsets into the flagged ids and into their decoded bytes."""
    id_offsets = np.append(np.flatnonzero(ids >= _PIECE_START_FLAG), len(ids))
    return (
        id_offsets,
        lengths_to_offsets(token_sizes.take(ids & (_PIECE_START_FLAG - 1)))[id_offsets],
    )


def _repair_chunk_boundaries(
    texts: pa.Array,
    chunk_offsets: np.ndarray,
    ids: np.ndarray,
    token_sizes: np.ndarray,
    encode: Callable[[pa.Array], pa.Array],
    min_radius: int,
) -> pa.Array:
    """Return the exact ids of each text, given the ``ids`` of its chunks and their byte offsets.

    Each window covers the pieces within a radius of a chunk boundary, plus one guard piece on each side. If
    re-encoding reproduces both guard pieces, the window aligns with the surrounding ids. Otherwise its radius doubles.
    """
    data, text_offsets = flat_bytes(texts)
    id_offsets, piece_offsets = _piece_offsets(ids, token_sizes)
    text_piece_offsets = np.searchsorted(piece_offsets, text_offsets)
    boundaries = np.setdiff1d(chunk_offsets, text_offsets)
    if not len(boundaries):
        return cut(ids, id_offsets[text_piece_offsets])
    text_indices = segment_ids_at(text_offsets, boundaries)
    min_start = text_piece_offsets[text_indices]
    max_stop = text_piece_offsets[text_indices + 1]

    radius = np.full(len(boundaries), min_radius)
    while True:
        start = np.maximum(
            segment_ids_at(piece_offsets, boundaries - radius) - 1, min_start
        )
        stop = np.minimum(
            np.searchsorted(piece_offsets, boundaries + radius) + 1, max_stop
        )
        start = np.minimum.accumulate(start[::-1])[::-1]
        stop = np.maximum.accumulate(stop)
        is_window_start = np.append(True, start[1:] >= stop[:-1])
        start = start[is_window_start]
        stop = stop[np.roll(is_window_start, -1)]
        # Odd-indexed segments are the windows; even-indexed segments are the gaps between them.
        bounds = np.concatenate(
            [[0], np.column_stack([start, stop]).ravel(), text_piece_offsets[-1:]]
        )
        windows = cut(data, piece_offsets[bounds])[1::2]
        reencoded = encode(windows)

        new_offsets = _piece_offsets(_unpack_ids(reencoded)[0], token_sizes)[1]
        window_piece_offsets = np.searchsorted(new_offsets, flat_bytes(windows)[1])
        old_sizes = np.diff(piece_offsets)
        new_sizes = np.diff(new_offsets)
        is_aligned = (start == min_start[is_window_start]) | (
            new_sizes[window_piece_offsets[:-1]] == old_sizes[start]
        )
        is_aligned &= (stop == max_stop[is_window_start]) | (
            new_sizes[window_piece_offsets[1:] - 1] == old_sizes[stop - 1]
        )
        if is_aligned.all():
            break
        radius[~is_aligned[np.cumsum(is_window_start) - 1]] *= 2

    order = np.arange(len(bounds) - 1)
    order[1::2] = len(order) + np.arange(len(reencoded))
    repaired_ids, _ = _unpack_ids(
        pa.concat_arrays([cut(ids, id_offsets[bounds]), reencoded]).take(order)
    )
    id_offsets, piece_offsets = _piece_offsets(repaired_ids, token_sizes)
    return cut(repaired_ids, id_offsets[np.searchsorted(piece_offsets, text_offsets)])
