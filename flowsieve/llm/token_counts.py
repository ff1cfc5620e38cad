"""Byte-level BPE token counting that does not materialize token ids.

Each piece (pre-token) starts as a doubly linked list with one symbol per byte. A min-heap orders adjacent pairs
by merge rank, and pairs are popped and merged until it is empty. The token count is the number of bytes minus
the number of merges. Each task caches counts by piece, and no shuffle is needed.
"""

import json
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowsieve.llm.buffers import lengths_to_offsets
from flowsieve.llm.corpus import Kernel, doc_id, apply_text_kernel, select_texts
from flowsieve.llm.pieces import (
    SLICE_BYTES,
    ByteLevelSplitter,
    PieceCache,
    Vocabulary,
    load_byte_level_vocabulary,
    token_bytes,
)

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class BpeTokenCounter:
    """Counts the tokens in individual pieces using a tokenizer's BPE merge rules."""

    def __init__(
        self,
        byte_symbols: list[int],
        rules: list[tuple[int, int, int]],
        special_tokens: set[bytes],
    ) -> None:
        self._byte_symbols = byte_symbols
        self._rules = rules
        self._specials = special_tokens
        # Sentinel symbol that never merges. It terminates both ends of the list and marks removed positions.
        self._nothing = max(byte_symbols + [merged for _, _, merged in rules]) + 1
        pair_ranks: dict[int, dict[int, int]] = {}
        for rank, (left, right, _) in enumerate(rules):
            pair_ranks.setdefault(left, {})[right] = rank << _POSITION_BITS
        empty_ranks: dict[int, int] = {}
        self._ranks = [
            pair_ranks.get(symbol, empty_ranks) for symbol in range(self._nothing + 1)
        ]

    def count(self, piece: bytes) -> int:
        """Return the number of tokens in a piece."""
        if piece in self._specials:
            return 1
        ranks = self._ranks
        rules = self._rules
        sentinel = self._nothing
        symbols = [*map(self._byte_symbols.__getitem__, piece), sentinel]
        prev_links = list(range(-1, len(piece)))
        next_links = list(range(1, len(piece) + 1))
        # Each heap entry packs rank and position into one integer, so equal ranks merge from left to right.
        heap = [
            ranks[left][right] | pos
            for pos, (left, right) in enumerate(pairwise(symbols))
            if right in ranks[left]
        ]
        heapify(heap)
        n_merges = 0
        while heap:
            entry = heappop(heap)
            pos = entry & _POSITION_MASK
            left, right, merged = rules[entry >> _POSITION_BITS]
            if symbols[pos] != left or symbols[right_pos := next_links[pos]] != right:
                continue
            n_merges += 1
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            symbols[pos], symbols[right_pos] = merged, sentinel
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := ranks[symbols[prev_pos]].get(merged)) is not None:
                heappush(heap, rank | prev_pos)
            if (rank := ranks[merged].get(symbols[next_pos])) is not None:
                heappush(heap, rank | pos)
        return len(piece) - n_merges


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each row of ``docs``, using a byte-level BPE tokenizer file.

    Counts match the tokenizers library: no tokens are added, and a special token that appears in the text
    counts as one. Null and empty texts have 0 tokens, and long texts are never truncated. Null ids and duplicate
    rows are preserved, an empty corpus returns no rows, and other columns are ignored.
    """
    vocabulary = load_byte_level_vocabulary(tokenizer_path)
    make_kernel = partial(
        _make_counting_kernel, vocabulary.split, build_token_counter(vocabulary)
    )
    return apply_text_kernel(
        select_texts(docs, doc_id()),
        make_kernel,
        "n_bytes long, n_tokens long",
        SLICE_BYTES,
    )


def build_token_counter(vocabulary: Vocabulary) -> BpeTokenCounter:
    """Build a token counter from a byte-level vocabulary."""
    model = json.loads(vocabulary.definition)["model"]
    token_to_id = model["vocab"]
    merge_pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    bytes_to_id = {
        token: token_id for token_id, token in enumerate(token_bytes(vocabulary))
    }
    return BpeTokenCounter(
        [bytes_to_id[bytes([byte])] for byte in range(256)],
        [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in merge_pairs
        ],
        {special.encode() for special in vocabulary.split.specials},
    )


def _make_counting_kernel(split: ByteLevelSplitter, counter: BpeTokenCounter) -> Kernel:
    cache = PieceCache(
        lambda pieces: pa.array([*map(counter.count, pieces.to_pylist())], pa.int32())
    )

    def count_batch(texts: pa.Array) -> list:
        pieces, offsets = split(texts)
        return [
            pc.binary_length(texts),
            np.diff(lengths_to_offsets(cache(pieces))[offsets]),
        ]

    return count_batch
