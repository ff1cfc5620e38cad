"""Detect exact, edited and loosely paraphrased copies of benchmark items in training documents.

An item's *seeds* are its rare word n-grams. Rarity is based on corpus-wide word frequencies rather than the
frequency of the n-gram itself, so that an item that leaked a million times is not treated as too common to
search for. Seeds are joined to the documents' n-grams, and the passage around the hits is scored against the
item with word-level Smith-Waterman alignment. One full-length seed hit triggers alignment. Seeds one word
shorter tolerate heavier editing but also match by chance, so a passage needs two of them.

The benchmark is broadcast in size-bounded blocks, each matched against the full corpus. Texts are never
shuffled, so a passage shared by many documents does not become a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from flowsieve.frames import create_local_dataframe
from flowsieve.llm.alignment import GAP, MATCH, Alignment, align
from flowsieve.llm.buffers import (
    build_character_class_table,
    code_points,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    mix64,
)
from flowsieve.llm.corpus import (
    doc_id,
    drop_documents,
    map_slices,
    text_key,
    select_texts,
    sanitized_text,
)
from flowsieve.storage import materialize

BLOCK_BYTES = 8 << 20

_WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
# In scripts written without spaces, each character is treated as a word.
_UNSEGMENTED_SCRIPT_CHARACTERS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}]"
)
_HASH_BASE = 0x9E3779B97F4A7C15
_MIN_SHORT_SEEDS = 2
_LEAK_SCHEMA = "item_id long, score double, start long, stop long"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for selecting seed n-grams and classifying alignments as leaks.

    An n-gram of ``seed_words`` words, or one fewer, is a seed if its words carry at least ``seed_bits`` of
    information or it is in the rarer half of its item's n-grams. An alignment is a leak if it scores at least as
    high as an exact copy of ``min_share`` of the item. That threshold is clamped to between ``min_words`` and
    ``sure_words`` matching words, and never exceeds the item's length.
    """

    seed_words: int = 3
    seed_bits: float = 26.0
    min_share: float = 0.4
    min_words: int = 8
    sure_words: int = 13

    @property
    def seed_weights(self) -> dict[int, int]:
        """Map each seed length to the weight of one hit, where a short seed has weight 1."""
        weights = {self.seed_words: _MIN_SHORT_SEEDS, self.seed_words - 1: 1}
        return {length: weight for length, weight in weights.items() if length}

    def min_score(self, item_length: int) -> float:
        """Return the minimum alignment score that counts as a leak for an item of ``item_length`` words."""
        return MATCH * min(
            item_length,
            max(self.min_words, min(self.sure_words, self.min_share * item_length)),
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row for each pair of a ``docs`` row and a ``benchmark`` item (item_id, text) that leaked into it.

    ``score`` is the best alignment score, normalized by that of an exact copy of the item; ``start`` and ``stop``
    give its span in code points. Matching ignores case and punctuation. Items are deduplicated by text, keeping
    the smallest id. Null and empty texts, and items shorter than a full-length seed, never match.
    Long texts are never truncated. Null ids and duplicate rows are preserved, the result is empty if either
    input is, and other columns are ignored. ``block_bytes`` does not affect the result.

    Columns: doc_id, text_key, item_id, score, start, stop.
    """
    texts = select_texts(docs, doc_id(), text_key())
    classes = build_character_class_table(
        _WORD_CHARACTERS, _UNSEGMENTED_SCRIPT_CHARACTERS
    )
    items_df = benchmark.groupBy(sanitized_text()).agg(
        F.min(col("item_id").cast("long")).alias("item_id")
    )
    leak_dfs = [
        create_local_dataframe(
            docs.sparkSession, [], f"doc_id long, text_key long, {_LEAK_SCHEMA}"
        )
    ]
    for block in _split_into_blocks(
        materialize(items_df).toLocalIterator(), block_bytes
    ):
        index_broadcast = docs.sparkSession.sparkContext.broadcast(
            _build_seed_index(block, texts, classes, rule or LeakRule())
        )
        leak_dfs.append(
            materialize(
                map_slices(
                    texts,
                    partial(_search_partition, classes, index_broadcast),
                    leak_dfs[0].schema,
                )
            )
        )
        index_broadcast.destroy()
    return reduce(DataFrame.union, leak_dfs)


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule | None = None
) -> DataFrame:
    """Return one row per row of ``docs``, with a ``contaminated`` flag and the best match from ``find_leaks``.

    Clean documents have a null item and span, and a score of 0. Ties are broken by the smallest item id.

    Columns: doc_id, contaminated, n_items, item_id, score, start, stop.
    """
    leaks_df = find_leaks(docs, benchmark, rule).distinct()
    best_match = min_by(
        struct("item_id", "score", "start", "stop"),
        struct(-col("score"), "item_id", "start"),
    )
    leak_summary_df = leaks_df.groupBy(
        col("doc_id").alias("leaked_id"), col("text_key").alias("leaked_key")
    ).agg(count("*").alias("n_items"), best_match.alias("best"))
    join_condition = col("doc_id").eqNullSafe(col("leaked_id")) & (
        col("text_key") == col("leaked_key")
    )
    return (
        docs.select(doc_id(), text_key())
        .join(leak_summary_df, join_condition, "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            coalesce("best.score", lit(0.0)).alias("score"),
            "best.start",
            "best.stop",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule | None = None
) -> DataFrame:
    """Remove rows of ``docs`` in which ``find_leaks`` detects a leak, preserving all columns."""
    return drop_documents(docs, find_leaks(docs, benchmark, rule))


class _TokenizedTexts(NamedTuple):
    """A batch of tokenized texts: word hashes, word spans within each text, and per-text offsets into the words."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    edges: np.ndarray


def _words(classes: np.ndarray, texts: pa.Array) -> _TokenizedTexts:
    codes, text_offsets = code_points(pc.utf8_lower(texts))
    char_classes = classes.take(codes)
    is_continuation = np.zeros(len(codes) + 1, bool)
    is_continuation[1:-1] = (char_classes[1:] == 1) & (char_classes[:-1] == 1)
    is_continuation[text_offsets] = False
    starts = np.flatnonzero((char_classes > 0) & ~is_continuation[:-1])
    stops = np.flatnonzero((char_classes > 0) & ~is_continuation[1:]) + 1
    # Hash each word by summing the hashes of its (position in word, code point) pairs.
    char_offsets = lengths_to_offsets(stops - starts)
    char_positions = np.arange(char_offsets[-1]) - np.repeat(
        char_offsets[:-1], stops - starts
    )
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(mix64(char_positions << 32 | codes[char_classes > 0]))
    )
    word_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1], np.diff(word_offsets))
    return _TokenizedTexts(
        np.diff(prefix_sums[char_offsets]),
        starts - text_starts,
        stops - text_starts,
        word_offsets,
    )


def _hash_ngrams(words: _TokenizedTexts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and start positions of all word n-grams that do not cross a text boundary."""
    ngram_starts = concat_ranges(
        words.edges[:-1], np.maximum(words.edges[:-1], words.edges[1:] - length + 1)
    )
    hashes = np.zeros(len(ngram_starts), np.uint64)
    for offset in range(length):
        hashes = hashes * np.uint64(_HASH_BASE) + words.hashes[ngram_starts + offset]
    return hashes, ngram_starts


def _split_into_blocks(items: Iterator[Row], block_bytes: int) -> Iterator[list[Row]]:
    """Group items into blocks, flushing each block once its text size reaches or exceeds ``block_bytes``."""
    block, size = [], 0
    for item in items:
        block.append(item)
        if (size := size + len(item.text.encode())) >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _word_information_bits(
    texts: DataFrame, classes: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    """Compute each vocabulary word's self-information, in bits, from its corpus frequency."""
    vocab_broadcast = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count_words(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
        # Index 0 counts all out-of-vocabulary words.
        vocab_lookup = pd.Index(vocab_broadcast.value)
        counts = np.zeros(len(vocab_broadcast.value) + 1, np.int64)
        for batch in slices:
            np.add.at(
                counts,
                vocab_lookup.get_indexer(_words(classes, batch["text"]).hashes) + 1,
                1,
            )
        yield [np.flatnonzero(counts), counts[counts > 0]]

    word_counts_df = (
        map_slices(texts.select("text"), count_words, "word int, n long")
        .groupBy("word")
        .sum("n")
    )
    word_ids, counts = (
        column.to_numpy() for column in word_counts_df.toArrow().columns
    )
    vocab_broadcast.destroy()
    smoothed_counts = 1 + np.bincount(word_ids, counts, len(vocabulary) + 1)
    return np.log2(smoothed_counts.sum() / smoothed_counts[1:])


def _select_rare_ngrams(
    words: _TokenizedTexts, word_bits: np.ndarray, length: int, rule: LeakRule
) -> np.ndarray:
    """Return the seed n-grams of the given length as (gram, item, weight) records."""
    ngram_hashes, ngram_starts = _hash_ngrams(words, length)
    ngram_bits = sum(word_bits[ngram_starts + offset] for offset in range(length))
    item_indices = segment_ids(words.edges)[ngram_starts]
    is_seed = ngram_bits >= rule.seed_bits
    for start, stop in pairwise(np.unique(np.searchsorted(ngram_starts, words.edges))):
        is_seed[start:stop] |= ngram_bits[start:stop] >= np.median(
            ngram_bits[start:stop]
        )
    is_seed &= np.diff(words.edges)[item_indices] >= rule.seed_words
    weights = np.full(len(ngram_hashes), rule.seed_weights[length], np.int8)
    return np.rec.fromarrays(
        [ngram_hashes, item_indices, weights], names=["gram", "item", "weight"]
    )[is_seed]


def _build_seed_index(
    block: list[Row], texts: DataFrame, classes: np.ndarray, rule: LeakRule
) -> dict:
    """Build a block's inverted index from seeds to items, plus per-item alignment data, as plain arrays."""
    words = _words(classes, pa.array([item.text for item in block]))
    vocabulary, word_ids = np.unique(words.hashes, return_inverse=True)
    word_bits = _word_information_bits(texts, classes, vocabulary)[word_ids]
    item_lengths = np.diff(words.edges)
    postings = np.unique(
        np.concatenate(
            [
                _select_rare_ngrams(words, word_bits, length, rule)
                for length in rule.seed_weights
            ]
        )
    )
    seeds, seed_starts = np.unique(postings["gram"], return_index=True)
    return {
        "seed_lengths": list(rule.seed_weights),
        "seeds": seeds,
        "seed_weights": postings["weight"][seed_starts],
        "seed_edges": np.append(seed_starts, len(postings)),
        "seed_items": np.array(postings["item"]),
        "item_ids": [item.item_id for item in block],
        "item_words": words.hashes,
        "item_edges": words.edges,
        # Upper bound on the length of a positive-scoring alignment, so this search radius cannot miss one.
        "item_reaches": item_lengths * (1 + MATCH // -GAP),
        "min_scores": [rule.min_score(length) for length in item_lengths.tolist()],
    }


def _find_seed_hits(
    words: _TokenizedTexts, seed_lookup: pd.Index, lengths: list[int]
) -> np.ndarray:
    """Return a (2, num_hits) array of start positions and seed ids, sorted by position."""
    hits_by_length = []
    for length in lengths:
        ngram_hashes, ngram_starts = _hash_ngrams(words, length)
        seed_ids = seed_lookup.get_indexer(ngram_hashes)
        hits_by_length.append([ngram_starts[seed_ids >= 0], seed_ids[seed_ids >= 0]])
    hits = np.hstack(hits_by_length)
    return hits[:, np.argsort(hits[0], kind="stable")]


def _search_partition(
    classes: np.ndarray, shared: Broadcast, slices: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    seed_index = shared.value
    seed_lookup = pd.Index(seed_index["seeds"])
    for batch in slices:
        words = _words(classes, batch["text"])
        positions, seed_ids = _find_seed_hits(
            words, seed_lookup, seed_index["seed_lengths"]
        )
        hit_offsets = np.searchsorted(positions, words.edges)
        leaks = []
        for row_idx in np.flatnonzero(
            np.diff(
                lengths_to_offsets(seed_index["seed_weights"][seed_ids])[hit_offsets]
            )
            >= _MIN_SHORT_SEEDS
        ):
            hit_slice = slice(*hit_offsets[row_idx : row_idx + 2])
            word_slice = slice(*words.edges[row_idx : row_idx + 2])
            passages = _find_candidate_passages(
                seed_index, positions[hit_slice] - word_slice.start, seed_ids[hit_slice]
            )
            for item_idx, score, alignment in _align_passages(
                seed_index, words.hashes[word_slice], passages
            ):
                span = (
                    words.starts[word_slice][alignment.start],
                    words.stops[word_slice][alignment.stop - 1],
                )
                leaks.append((row_idx, seed_index["item_ids"][item_idx], score, *span))
        if leaks:
            row_indices, *columns = map(list, zip(*leaks, strict=True))
            yield [
                batch["doc_id"].take(row_indices),
                batch["text_key"].take(row_indices),
                *columns,
            ]


def _find_candidate_passages(
    seed_index: dict, positions: np.ndarray, seed_ids: np.ndarray
) -> np.ndarray:
    """Return an (item, start, stop) row for each span of a text with enough seed hits for that item."""
    starts = seed_index["seed_edges"][seed_ids]
    stops = seed_index["seed_edges"][seed_ids + 1]
    item_indices = seed_index["seed_items"][concat_ranges(starts, stops)]
    order = np.argsort(item_indices, kind="stable")
    hit_indices = segment_ids(lengths_to_offsets(stops - starts))[order]
    item_indices = item_indices[order]
    positions = positions[hit_indices]
    weights = seed_index["seed_weights"][seed_ids[hit_indices]]
    radii = seed_index["item_reaches"][item_indices]
    is_passage_start = (np.diff(item_indices, prepend=-1) > 0) | (
        np.diff(positions, prepend=0) > 2 * radii
    )
    passages = [
        item_indices[is_passage_start],
        np.maximum(positions - radii, 0)[is_passage_start],
        (positions + radii)[np.roll(is_passage_start, -1)],
    ]
    return np.column_stack(passages)[
        np.bincount(np.cumsum(is_passage_start) - 1, weights) >= _MIN_SHORT_SEEDS
    ]


def _align_passages(
    seed_index: dict, doc_words: np.ndarray, passages: np.ndarray
) -> Iterator[tuple[int, float, Alignment]]:
    """Yield (item index, normalized score, best alignment) for each item that leaked into a document."""
    for item_idx, item_passages in groupby(passages.tolist(), itemgetter(0)):
        item_words = seed_index["item_words"][
            slice(*seed_index["item_edges"][item_idx : item_idx + 2])
        ]
        best = None
        for _, start, stop in item_passages:
            min_score = best.score + 1 if best else seed_index["min_scores"][item_idx]
            if alignment := align(item_words, doc_words[start:stop], min_score):
                best = Alignment(
                    alignment.score, start + alignment.start, start + alignment.stop
                )
        if best:
            yield item_idx, best.score / (MATCH * len(item_words)), best
