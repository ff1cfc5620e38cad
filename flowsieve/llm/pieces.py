"""Pre-tokenization of texts into independently encoded pieces, with caching to avoid re-encoding them.

Token ids are passed as *packed* binary values: contiguous little-endian unsigned 32-bit integers.
"""

import codecs
import json
import os
import sys
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import cache, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from flowsieve.llm.buffers import (
    SPACE_CODE,
    all_characters,
    code_points_to_string,
    code_points,
    cut,
    lengths_to_offsets,
    flat_bytes,
    interleave,
    concat_segments,
)

PACKED_ID = np.dtype("<u4")
SLICE_BYTES = 1 << 20

Encoder = Callable[[pa.Array], pa.Array]

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One sample character per class: other, letter, number. Whitespace is the last class and has no sample.
_CLASS_EXAMPLES = "!a1"
_WHITE_SPACE_CLASS = len(_CLASS_EXAMPLES)
# Unicode has no letters, numbers or whitespace at or above this code point.
_UPPER_PLANES_START = 0x40000
# In token strings, printable bytes map to themselves and the rest map to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == SPACE_CODE
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)
# Printable Latin, Greek and Cyrillic, whose character classes are the same in all regex engines and Unicode versions.
_PLAIN_WORD = "^[!-~\u00a1-\u052f]+$"
_WORDS_PER_CALL = 256
_CACHE_BYTES = 24 << 20


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class PieceCache:
    """Memory-bounded cache of per-piece results that only computes values for cache misses."""

    def __init__(self, compute: Encoder, capacity: int = _CACHE_BYTES) -> None:
        self._compute, self._capacity = compute, capacity
        self._pieces = pa.array([], pa.large_binary())
        self._values = compute(self._pieces)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._values.nbytes > self._capacity
        ):
            # Evict the newer half, since frequent pieces tend to be cached early.
            half = len(self._pieces) // 2
            self._pieces, self._values = self._pieces[:half], self._values[:half]
        dict_encoded = pieces.cast(pa.large_binary()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._values = pa.concat_arrays([self._values, self._compute(cache_misses)])
        return self._values.take(cache_indices).take(dict_encoded.indices)


@dataclass(frozen=True)
class ByteLevelSplitter:
    """Vectorized pre-tokenizer for byte-level BPE.

    A piece is a special token, an English contraction, whitespace, or a run of one character class (letters,
    numbers or other) with an optional leading space.
    """

    classes: np.ndarray
    specials: tuple[str, ...]

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the pieces of all texts, and each text's offsets into that array."""
        codes, text_offsets = code_points(texts)
        special_spans = self._special_spans(codes, text_offsets)
        is_hard_boundary = np.zeros(len(codes) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[special_spans.ravel()] = True

        char_classes = self.classes.take(codes)
        is_class_change = char_classes[1:] != char_classes[:-1]
        is_piece_start = is_hard_boundary.copy()
        is_piece_start[1:-1] |= is_class_change & (codes[:-1] != SPACE_CODE)
        # Split off the last character of a whitespace run when non-whitespace follows it.
        is_piece_start[:-2] |= (
            is_class_change
            & (char_classes[:-1] == _WHITE_SPACE_CLASS)
            & ~is_hard_boundary[1:-1]
        )
        apostrophes = np.flatnonzero(is_piece_start[:-1] & (codes == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[~is_hard_boundary[positions + offset]]
                positions = positions[codes[positions + offset] == ord(letter)]
            (
                is_piece_start[positions + 1],
                is_piece_start[positions + 1 + len(suffix)],
            ) = (False, True)
        for start, stop in special_spans:
            is_piece_start[start + 1 : stop] = False

        data, byte_offsets = flat_bytes(texts)
        is_start_byte = np.append(data & 0xC0 != 0x80, True)
        is_start_byte[is_start_byte] = is_piece_start
        piece_offsets = np.flatnonzero(is_start_byte)
        return cut(data, piece_offsets), np.searchsorted(piece_offsets, byte_offsets)

    def _special_spans(self, codes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        joined_text = code_points_to_string(codes)
        spans = []
        if any(token in joined_text for token in self.specials):
            pattern = regex.compile(
                "|".join(
                    map(regex.escape, sorted(self.specials, key=len, reverse=True))
                )
            )
            for start, stop in zip(
                text_offsets[:-1].tolist(), text_offsets[1:].tolist(), strict=True
            ):
                spans += [
                    match.span() for match in pattern.finditer(joined_text, start, stop)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer definition and its pre-tokenizer, serialized to executors with each task."""

    definition: str = field(repr=False)
    split: ByteLevelSplitter

    def encoder(self, first_flag: int = 0) -> Encoder:
        """Return a function that encodes texts as packed ids, setting ``first_flag`` on the first id of each piece."""
        tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        specials = {
            token.encode(): [tokenizer.token_to_id(token)]
            for token in self.split.specials
        }
        piece_cache = PieceCache(
            partial(_encode_pieces, tokenizer.model, specials, first_flag)
        )

        def encode(texts: pa.Array) -> pa.Array:
            pieces, text_offsets = self.split(texts)
            return concat_segments(piece_cache(pieces), text_offsets)

        return encode


def load_byte_level_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE tokenizer from a ``tokenizers`` JSON file. Raise ValueError for any other type."""
    definition = Path(path).read_text("utf-8")
    config = json.loads(definition)
    if not _is_plain_byte_level(config):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer without normalisation."
        )
    specials = tuple(token["content"] for token in config["added_tokens"])
    return Vocabulary(definition, ByteLevelSplitter(_byte_level_classes(), specials))


def make_encoder_factory(path: str) -> Callable[[], Encoder]:
    """Return a factory that each task calls to build an encoder from texts to packed ids.

    Accepts any ``tokenizers`` JSON file. Texts are only split into pieces for tokenizer types known to support it.
    """
    definition = Path(path).read_text("utf-8")
    config = json.loads(definition)
    if _is_plain_byte_level(config):
        return load_byte_level_vocabulary(path).encoder
    if (pattern := _word_pattern(config)) and _ignores_white_space(definition):
        return partial(_make_word_encoder, definition, pattern)
    return lambda: partial(_encode_full_texts, _load_tokenizer(definition))


def token_bytes(vocabulary: Vocabulary) -> list[bytes]:
    """Return the raw bytes of each token, indexed by token id."""
    config = json.loads(vocabulary.definition)
    unicode_to_byte = {ord(char): byte for byte, char in enumerate(_BYTE_TO_UNICODE)}
    tokens = {
        token_id: token.translate(unicode_to_byte).encode("latin-1")
        for token, token_id in config["model"]["vocab"].items()
    }
    tokens |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]


def _load_tokenizer(definition: str) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pack_ids(encodings: Iterable[list[int]], first_flag: int = 0) -> pa.Array:
    ids, end_offsets = [], []
    for encoding in encodings:
        ids += encoding
        end_offsets.append(len(ids))
    packed = np.array(ids, PACKED_ID)
    offsets = np.array([0, *end_offsets])
    packed[offsets[offsets < len(packed)]] |= first_flag
    return cut(packed, offsets)


def _encode_full_texts(tokenizer: tokenizers.Tokenizer, texts: pa.Array) -> pa.Array:
    return _pack_ids(
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in _as_strings(texts).to_pylist()
    )


def _encode_pieces(
    model: tokenizers.models.Model,
    specials: dict[bytes, list[int]],
    first_flag: int,
    pieces: pa.Array,
) -> pa.Array:
    """Encode pre-tokenized pieces directly with the model, which is much cheaper than the full tokenizer pipeline."""
    tokenize = model.tokenize
    encodings = (
        specials.get(piece)
        or [
            token.id
            for token in tokenize(
                codecs.charmap_decode(piece, "strict", _BYTE_TO_UNICODE)[0]
            )
        ]
        for piece in pieces.to_pylist()
    )
    return _pack_ids(encodings, first_flag)


def _make_word_encoder(definition: str, pattern: str) -> Encoder:
    """Build an encoder that caches ids per word. Plain words bypass the library's pre-tokenizer, its slowest step."""
    tokenizer = _load_tokenizer(definition)
    find_pieces = regex.compile(pattern).findall
    encode_pieces = PieceCache(partial(_encode_pieces, tokenizer.model, {}, 0))

    def encode_uncached_words(words: pa.Array) -> pa.Array:
        words = _as_strings(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        for added_token in tokenizer.get_added_tokens_decoder().values():
            is_plain = pc.and_not(
                is_plain, pc.match_substring(words, added_token.content)
            )
        batches = map(
            " ".join, batched(words.filter(is_plain).to_pylist(), _WORDS_PER_CALL)
        )
        normalized_words = (
            word
            for batch in batches
            for word in tokenizer.normalizer.normalize_str(batch).split(" ")
        )
        pieces, end_offsets = [], []
        for word in normalized_words:
            pieces += find_pieces(word)
            end_offsets.append(len(pieces))
        plain_ids = concat_segments(
            encode_pieces(pa.array(pieces, pa.large_string())),
            np.array([0, *end_offsets]),
        )
        return interleave(
            is_plain,
            plain_ids,
            _encode_full_texts(tokenizer, words.filter(pc.invert(is_plain))),
        )

    encode_words = PieceCache(encode_uncached_words)

    def encode(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        return concat_segments(
            encode_words(words.flatten()),
            lengths_to_offsets(pc.list_value_length(words)),
        )

    return encode


def _as_strings(values: pa.Array) -> pa.Array:
    return values.cast(pa.large_string(), safe=False)


def _has_plain_model(config: dict) -> bool:
    """Return whether the tokenizer uses BPE without dropout and matches its special tokens literally."""
    options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(("normalized",) if config["normalizer"] else ()),
    )
    is_literal = not any(
        token[option] for token in config["added_tokens"] for option in options
    )
    return (
        config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and is_literal
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    return (
        _has_plain_model(config)
        and config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(config["model"].get(option) for option in model_options)
    )


def _word_pattern(config: dict) -> str | None:
    """Return the regex whose matches in the normalized text are the tokenizer's byte-level pieces, if there is one."""
    match config["pre_tokenizer"]:
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if config["normalizer"] and _has_plain_model(config):
            return pattern
    return None


def _ignores_white_space(definition: str) -> bool:
    """Return whether ids are independent of the whitespace between words and normalization never splits plain words."""
    tokenizer = _load_tokenizer(definition)
    encode = partial(tokenizer.encode, add_special_tokens=False)
    sample = " One of the\tU.S. 's\n\n12 34 ,\r\ne \u0301\x0b(x)\x0c-  - "
    plain_chars = [
        char for char in all_characters(0x1000) if regex.match(_PLAIN_WORD, char)
    ]
    preserves_words = len(
        tokenizer.normalizer.normalize_str(" ".join(plain_chars)).split(" ")
    ) == len(plain_chars)
    return preserves_words and encode(sample).ids == [
        token_id for word in sample.split() for token_id in encode(word).ids
    ]


@cache
def _byte_level_classes() -> np.ndarray:
    """Return the character class of each code point, probed from ``tokenizers`` because Unicode versions differ."""
    pre_tokenize = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    ).pre_tokenize_str
    characters = all_characters(_UPPER_PLANES_START)
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for _, (start, stop) in pre_tokenize(characters):
        class_matches = [
            len(pre_tokenize(example + characters[stop - 1])) == 1
            for example in _CLASS_EXAMPLES
        ]
        classes[start:stop] = [*class_matches, True].index(True)
    classes[SPACE_CODE] = _WHITE_SPACE_CLASS
    return classes
