"""Conversions between batches of strings and flat NumPy arrays.

An array of n + 1 *offsets* splits a flat array into n segments: segment i is ``flat[offsets[i]:offsets[i + 1]]``.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

SLICE_BYTES = 1 << 18
SPACE_CODE = ord(" ")


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the offsets of consecutive segments with the given lengths."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths, np.int64))])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions) -> np.ndarray:
    """Return the indices of the segments that contain ``positions``."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, stop) into one array."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, with their offsets."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a flat array at ``offsets`` into an Arrow binary array without copying the data."""
    bounds = np.asarray(offsets, np.int64) * flat.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(flat)],
    )


def concat_segments(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values in each segment into a single value."""
    data, byte_offsets = flat_bytes(values)
    return cut(data, byte_offsets[offsets])


def interleave(is_first, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays in order, taking from ``first`` where ``is_first`` is true and from ``second`` elsewhere."""
    is_first = np.asarray(is_first)
    indices = (
        np.where(is_first, np.cumsum(is_first), len(first) + np.cumsum(~is_first)) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 strings into a flat array of code points and its offsets."""
    codes = np.frombuffer(str(flat_bytes(texts)[0], "utf-8").encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets(
        pc.utf8_length(texts.cast(pa.large_string(), safe=False))
    )


def extract_words(
    texts: pa.Array, is_word_character: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the code points of space-terminated words, per-text offsets, and positions in the source texts."""
    codes, offsets = code_points(texts)
    codes = np.insert(codes, offsets[1:], SPACE_CODE)
    offsets = offsets + np.arange(len(offsets))
    in_word = is_word_character.take(codes)
    idx = np.flatnonzero(in_word | np.roll(in_word, 1))
    out_offsets = np.searchsorted(idx, offsets)
    return (
        np.where(in_word, codes, SPACE_CODE)[idx],
        out_offsets,
        idx - np.repeat(offsets[:-1], np.diff(out_offsets)),
    )


def code_points_to_string(codes: np.ndarray) -> str:
    """Convert an array of code points to a string."""
    return str(codes.astype("<u4", copy=False), "utf-32-le")


def all_characters(stop: int = sys.maxunicode + 1) -> str:
    """Return a string of all characters below ``stop``, indexed by code point. Surrogates become U+FFFD."""
    codes = np.arange(stop)
    codes[0xD800:0xE000] = 0xFFFD
    return code_points_to_string(codes)


def build_character_class_table(*patterns: str) -> np.ndarray:
    """Build a lookup table from code point to the 1-based index of its last matching character class, or 0 if none."""
    characters = all_characters()
    table = np.zeros(len(characters), np.uint8)
    for class_id, pattern in enumerate(patterns, 1):
        for match in regex.finditer(f"{pattern}+", characters):
            table[match.start() : match.end()] = class_id
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted ``keys`` and return the indices of the matches in ``queries`` and in ``keys``."""
    key_idx = np.searchsorted(keys, queries)
    query_idx = np.flatnonzero(key_idx < len(keys))
    query_idx = query_idx[keys[key_idx[query_idx]] == queries[query_idx]]
    return query_idx, key_idx[query_idx]


def bounded_slices(sizes, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding each slice's last element, is below ``limit``."""
    offsets = lengths_to_offsets(sizes)[:-1]
    slice_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(offsets)])
    )
