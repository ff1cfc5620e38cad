"""Tests for token counts, chunked encoding and the token store, using the tokenizers library as the reference."""

import json
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from flowsieve.llm import chunk_encoding
from flowsieve.llm.buffers import all_characters
from flowsieve.llm.chunk_encoding import (
    content_defined_chunks,
    decode_documents,
    encode_documents,
)
from flowsieve.llm.pieces import (
    PieceCache,
    make_encoder_factory,
    load_byte_level_vocabulary,
    tokenizer_file,
)
from flowsieve.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from flowsieve.llm.token_counts import count_tokens, build_token_counter
from flowsieve.llm.token_store import (
    BlockFormat,
    from_planes,
    read_index,
    read_token_range,
    read_token_store,
    to_planes,
    write_token_store,
)
from tests.llm.brute_force import library, packed, token_ids
from tests.llm.made_up import (
    make_corpus,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    edge_case_texts,
)

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_byte_level_vocabulary(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def counter(vocabulary):
    return build_token_counter(vocabulary)


@pytest.fixture(scope="module")
def encoders():
    return {
        name: make_encoder_factory(tokenizer_file(name))()
        for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
    }


@pytest.fixture(scope="module")
def chunked_encoders(vocabulary):
    empty_broadcast = SimpleNamespace(
        value=pa.schema({"key": pa.int64(), "ids": pa.binary()}).empty_table()
    )
    token_table = chunk_encoding._build_token_table(vocabulary)
    return [
        chunk_encoding._make_encoding_kernel(
            vocabulary, token_table, empty_broadcast, chunk_size
        )
        for chunk_size in (4, 70)
    ]


@hypothesis_settings
@given(texts=st.lists(edge_case_texts, max_size=5))
def test_encoders_and_counter_match_reference_tokenizer(
    vocabulary, counter, encoders, chunked_encoders, texts
):
    text_array = pa.array(texts, pa.string())
    for name, encode in encoders.items():
        assert encode(text_array).to_pylist() == [
            packed(token_ids(name, text)) for text in texts
        ]
    expected = [token_ids(BYTE_TOKENIZER, text) for text in texts]
    for encode in chunked_encoders:
        assert encode(text_array)[1].to_pylist() == list(map(packed, expected))
    assert sum(map(counter.count, vocabulary.split(text_array)[0].to_pylist())) == sum(
        map(len, expected)
    )


def test_unicode_character_classes_match_reference_tokenizer(encoders):
    text = "".join(
        f"a{character}1{character} "
        for character in all_characters()[::211] + all_characters(0x600)
    )
    for name, encode in encoders.items():
        assert encode(pa.array([text])).to_pylist() == [packed(token_ids(name, text))]


def test_piece_cache_returns_correct_values_after_eviction():
    cache_misses = []

    def compute_lengths(pieces):
        cache_misses.extend(pieces.to_pylist())
        return pa.array([len(piece) for piece in pieces.to_pylist()], pa.int32())

    cache = PieceCache(compute_lengths, capacity=200)
    for size in range(2, 40):
        assert cache(pa.array(["a", "b" * size, "a"])).to_pylist() == [1, size, 1]
    assert cache_misses.count(b"a") == 1


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    expected = Tokenizer.from_file(str(path)).encode("two  words").ids
    assert make_encoder_factory(str(path))()(pa.array(["two  words"])).to_pylist() == [
        packed(expected)
    ]
    with pytest.raises(ValueError, match="byte-level"):
        load_byte_level_vocabulary(str(path))


def test_count_tokens_handles_edge_case_rows(spark):
    counts_df = count_tokens(
        make_corpus(spark, make_edge_case_rows()), tokenizer_file(BYTE_TOKENIZER)
    )
    expected = [
        (doc_id, len((text or "").encode()), len(token_ids(BYTE_TOKENIZER, text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


def test_content_defined_chunks_are_shift_resistant():
    passage = generate_text("passage", 2000)
    chunks, offsets = content_defined_chunks(
        pa.array([passage, f"{generate_text('other', 37)} {passage}"]), 128
    )
    original_chunks = set(chunks[: offsets[1]].to_pylist())
    shifted_chunks = set(chunks[offsets[1] :].to_pylist())
    assert len(original_chunks) > 50 and len(original_chunks - shifted_chunks) <= 2


@pytest.mark.parametrize("dictionary_bytes", [1500, 1 << 20])
def test_encoding_reuses_shared_chunks_and_round_trips_edge_case_rows(
    spark, dictionary_bytes
):
    passage = generate_text("passage", 600)
    rows = make_edge_case_rows() + [
        (100 + n, f"{generate_text(n, 20 + n)} {passage} {generate_text(-n, 30)}")
        for n in range(6)
    ]
    tokenizer_path = tokenizer_file(BYTE_TOKENIZER)
    result = decode_documents(
        encode_documents(
            make_corpus(spark, rows), tokenizer_path, 64, dictionary_bytes
        ),
        tokenizer_path,
    ).collect()
    expected = [
        (doc_id, packed(token_ids(BYTE_TOKENIZER, text)), text or "")
        for doc_id, text in rows
    ]
    assert sort_rows((row.doc_id, row.ids, row.text) for row in result) == sort_rows(
        expected
    )
    reused_bytes = next(row.reused_bytes for row in result if row.doc_id == 103)
    assert 0.5 * min(len(passage), dictionary_bytes) < reused_bytes <= dictionary_bytes


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    sequences = [
        [],
        [50256, 13],
        [158],
        [158, 224],
        [70_000, 262],
        *np.random.default_rng(0).integers(0, 400, (50, 9)),
    ]
    encoded_df = make_corpus(
        spark,
        [*enumerate(map(packed, sequences)), (-1, None)],
        "doc_id long, ids binary",
    )
    texts = dict(
        decode_documents(encoded_df, tokenizer_file(BYTE_TOKENIZER))
        .select("doc_id", "text")
        .collect()
    )
    decode = library(BYTE_TOKENIZER).decode
    assert texts == {-1: ""} | {
        doc_id: decode(list(ids), skip_special_tokens=False)
        for doc_id, ids in enumerate(sequences)
    }


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("ids", [[0], [1, 0, 1], [49_407, 2, 256] * 5, [2**32 - 1, 7]])
def test_plane_encoding_round_trips(ids, plane_bits):
    assert (
        from_planes(
            to_planes(np.array(ids, np.uint32), plane_bits), plane_bits, len(ids)
        ).tolist()
        == ids
    )


def test_to_planes_splits_ids_into_byte_or_bit_planes():
    assert to_planes(np.array([0x0102, 0x0304], np.uint32), 8) == [
        b"\x02\x04",
        b"\x01\x03",
    ]
    assert to_planes(np.array([1, 2, 3], np.uint32), 1) == [
        bytes([0b10100000]),
        bytes([0b01100000]),
    ]


@pytest.mark.parametrize(
    "block_format", [BlockFormat(), BlockFormat(block_ids=97, plane_bits=1)]
)
def test_token_store_round_trips_edge_case_rows_in_order(spark, tmp_path, block_format):
    store_path = str(tmp_path / "a store")
    write_token_store(
        make_corpus(spark, make_edge_case_rows()),
        store_path,
        tokenizer_file(WORD_TOKENIZER),
        2,
        block_format,
    )
    stored_rows = sorted(
        read_token_store(spark, store_path).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, packed([*token_ids(WORD_TOKENIZER, text), 2]))
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows((row.doc_id, row.ids) for row in stored_rows) == sort_rows(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [
        -(2**63),
        1,
        2,
        3,
        4,
        4,
        4,
        5,
        6,
        2**63 - 1,
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((len(row.ids) // 4 for row in stored_rows[:-1]), initial=0)
    )
    range_bytes = b"".join(
        row.ids
        for row in sorted(read_token_range(spark, store_path, 90, 700).collect())
    )
    assert range_bytes == b"".join(row.ids for row in stored_rows)[4 * 90 : 4 * 700]


def test_token_store_writes_plain_zstandard_frames_and_detects_corruption(
    spark, tmp_path
):
    docs_df = make_corpus(spark, [(1, generate_text("one", 300))])
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    write_token_store(docs_df, str(tmp_path), tokenizer_path, 2)
    index_entry = read_index(spark, str(tmp_path)).first()
    shard_bytes = (shard_path := tmp_path / "shards" / index_entry.file).read_bytes()
    low_bytes = bytes(
        token_id & 255
        for token_id in [*token_ids(WORD_TOKENIZER, generate_text("one", 300)), 2]
    )
    assert zstandard.decompress(shard_bytes[: index_entry.frame_sizes[0]]) == low_bytes

    (tmp_path / "shards" / "000000-left-by-a-lost-executor.planes").write_bytes(
        shard_bytes[:10]
    )
    assert read_token_store(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), tokenizer_path, 2)
    shard_path.write_bytes(shard_bytes[:-1] + bytes([shard_bytes[-1] ^ 1]))
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, str(tmp_path)).collect()
