"""A compressed, seekable file format for the token ids of a corpus.

Token ids from all documents, ordered by ``doc_id``, are split into fixed-size blocks. Each block is transposed
into byte or bit planes, which hold the same byte or bit of every id. High-order planes are far more regular than
low-order ones, so each plane is compressed as a separate zstandard frame. A store is a directory containing:

``shards/*.planes``
    The concatenated frames of consecutive blocks. Only the last block of a shard may be partial.
``index``
    A Parquet table with one row per block: its shard, file and offset, the size of each frame, the position of its
    first id in the corpus, and the ids and lengths of the documents that end in it.

Each task attempt writes to a uniquely named file. The index is written last and references only files from
successful attempts, so a lost executor may leave an orphaned file but cannot corrupt the store.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from flowsieve.frames import collect_bounded, get_shuffle_partitions
from flowsieve.functions.arrays import array_literal
from flowsieve.llm.buffers import cut, lengths_to_offsets, flat_bytes
from flowsieve.llm.corpus import doc_id, map_slices, text_key, sanitized_text
from flowsieve.llm.pieces import PACKED_ID, SLICE_BYTES, Encoder, make_encoder_factory
from flowsieve.storage import resolve_arrow_path, has_content, materialize, qualify_uri

_INDEX_SCHEMA = (
    "shard int, file string, offset long, plane_bits int, frame_sizes array<int>, start long, n_ids int, "
    "doc_ids array<long>, doc_lengths array<long>"
)


@dataclass(frozen=True)
class BlockFormat:
    """Block encoding settings: ids per block, plane width in bits (1 or 8), and zstandard compression level."""

    block_ids: int = 1 << 18
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self) -> None:
        if self.block_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError(
                "A block needs at least one id, and a plane holds 1 or 8 bits of each."
            )


def to_planes(ids: np.ndarray, plane_bits: int) -> list[bytes]:
    """Split a block into planes, least significant first, omitting trailing all-zero planes."""
    shifts = range(0, int(ids.max()).bit_length(), plane_bits)
    planes = ((ids >> shift).astype(np.uint8) for shift in shifts)
    return [
        (plane if plane_bits == 8 else np.packbits(plane & 1)).tobytes()
        for plane in planes
    ]


def from_planes(planes: Iterable[bytes], plane_bits: int, n_ids: int) -> np.ndarray:
    """Reconstruct a block of token ids from the output of ``to_planes``."""
    ids = np.zeros(n_ids, PACKED_ID)
    for plane_index, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        values = values if plane_bits == 8 else np.unpackbits(values, count=n_ids)
        ids |= values.astype(PACKED_ID) << plane_index * plane_bits
    return ids


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_format: BlockFormat | None = None,
) -> None:
    """Tokenize ``docs`` and write the ids to a new store at ``path``, with one shard per shuffle partition.

    Each row is one document terminated by ``end_id``; a null or empty text is stored as ``end_id`` alone. Long
    texts are never truncated. Rows are sorted by ``doc_id`` with nulls last and ties broken by a hash of the text.
    Duplicate rows are preserved, an empty corpus produces an empty store, and other columns are ignored.
    Executors must be able to open ``path`` with PyArrow.
    """
    spark = docs.sparkSession
    make_encoder = make_encoder_factory(tokenizer_path)
    if has_content(spark, path):
        raise FileExistsError(f"{path} is not empty.")
    n_shards = get_shuffle_partitions(spark)
    # Break ties by input partition id so that duplicate rows do not all land in one shard and cause skew.
    sort_keys = [col("doc_id").asc_nulls_last(), "text_key", "origin"]
    sorted_docs = (
        docs.select(
            doc_id(), text_key(), spark_partition_id().alias("origin"), sanitized_text()
        )
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    write = partial(
        _write_shard,
        _shard_folder(spark, path),
        make_encoder,
        end_id,
        block_format or BlockFormat(),
    )
    blocks = materialize(map_slices(sorted_docs, write, _INDEX_SCHEMA, SLICE_BYTES))

    sizes = dict(
        collect_bounded(blocks.groupBy("shard").sum("n_ids"), n_shards, "shards")
    )
    shard_starts = array_literal(
        accumulate((sizes.get(shard, 0) for shard in range(n_shards)), initial=0),
        "bigint",
    )
    blocks.withColumn("start", col("start") + shard_starts[col("shard")]).write.parquet(
        f"{path}/index"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the block index of a token store."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store as one row (doc_id, start, ids) per document.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian 32-bit integers.
    """
    index = (
        read_index(spark, path)
        .repartitionById(get_shuffle_partitions(spark), "shard")
        .sortWithinPartitions("start")
    )
    return index.mapInArrow(
        partial(_read_documents, _shard_folder(spark, path)),
        "doc_id long, start long, ids binary",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the ids at positions ``[start, stop)``, one row (start, ids) per block. Reads only overlapping blocks."""
    folder = _shard_folder(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry, ids in _read_blocks(folder, batches):
            offset = max(0, start - entry["start"])
            ids_in_range = ids[offset : stop - entry["start"]]
            yield pa.record_batch(
                {"start": [entry["start"] + offset], "ids": [ids_in_range.tobytes()]}
            )

    overlaps = (col("start") < stop) & (col("start") + col("n_ids") > start)
    return (
        read_index(spark, path)
        .filter(overlaps)
        .mapInArrow(read_partition, "start long, ids binary")
    )


def _shard_folder(spark: SparkSession, path: str) -> str:
    return qualify_uri(spark, f"{path}/shards")


def _encode_into_blocks(
    slices: Iterable[pa.RecordBatch], encode: Encoder, end_id: int, block_size: int
) -> Iterator[tuple[np.ndarray, list, list]]:
    """Yield blocks of token ids, each with the ids and lengths of the documents that end in it."""
    ids = np.empty(0, PACKED_ID)
    ends = np.empty(0, np.int64)
    doc_ids = []
    lengths = []
    for batch in slices:
        data, offsets = flat_bytes(encode(batch["text"]))
        offsets = offsets // PACKED_ID.itemsize
        ends = np.append(ends, len(ids) + np.cumsum(np.diff(offsets) + 1))
        ids = np.append(ids, np.insert(data.view(PACKED_ID), offsets[1:], end_id))
        doc_ids += batch["doc_id"].to_pylist()
        lengths += (np.diff(offsets) + 1).tolist()
        while len(ids) >= block_size:
            n_docs = np.searchsorted(ends, block_size, "right")
            yield ids[:block_size], doc_ids[:n_docs], lengths[:n_docs]
            ids = ids[block_size:]
            ends = ends[n_docs:] - block_size
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
    if len(ids):
        yield ids, doc_ids, lengths


def _write_shard(
    folder: str,
    make_encoder: Callable[[], Encoder],
    end_id: int,
    block_format: BlockFormat,
    slices: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    if (first := next(slices, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"{shard:06d}-{uuid.uuid4().hex}.planes"
    compressor = zstandard.ZstdCompressor(block_format.level, write_checksum=True)
    file_system, location = resolve_arrow_path(folder)
    file_system.create_dir(location)
    blocks = _encode_into_blocks(
        chain([first], slices), make_encoder(), end_id, block_format.block_ids
    )
    start = 0
    with file_system.open_output_stream(f"{location}/{file_name}") as file:
        for ids, doc_ids, lengths in blocks:
            offset = file.tell()
            frame_sizes = [
                file.write(compressor.compress(plane))
                for plane in to_planes(ids, block_format.plane_bits)
            ]
            entry = (
                shard,
                file_name,
                offset,
                block_format.plane_bits,
                frame_sizes,
                start,
                len(ids),
                doc_ids,
                lengths,
            )
            yield [[value] for value in entry]
            start += len(ids)


def _read_blocks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each index entry with the decompressed token ids of its block."""
    file_system, location = resolve_arrow_path(folder)
    decompress = zstandard.ZstdDecompressor().decompress
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        frame_offsets = lengths_to_offsets(entry["frame_sizes"]).tolist()
        with file_system.open_input_file(f"{location}/{entry['file']}") as file:
            frames = file.read_at(frame_offsets[-1], entry["offset"])
        planes = (
            decompress(frames[start:stop]) for start, stop in pairwise(frame_offsets)
        )
        yield entry, from_planes(planes, entry["plane_bits"], entry["n_ids"])


def _read_documents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partial_doc = np.empty(0, PACKED_ID)
    for entry, block in _read_blocks(folder, batches):
        ids = np.append(partial_doc, block)
        doc_offsets = lengths_to_offsets(entry["doc_lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(entry["doc_ids"], pa.int64()),
                "start": entry["start"] - len(partial_doc) + doc_offsets[:-1],
                "ids": cut(ids, doc_offsets).cast(pa.binary()),
            }
        )
        partial_doc = ids[doc_offsets[-1] :]
