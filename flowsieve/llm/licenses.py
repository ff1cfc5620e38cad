"""Fuzzy matching of short license notices.

A notice that allows k edits is split into k + 1 seeds. By the pigeonhole principle, every occurrence contains
at least one intact seed, so a single exact search for all seeds has no false negatives. Only the few words around
each seed hit are verified with the regex library's fuzzy matching, which counts the edits. No shuffle is needed.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from flowsieve.llm.buffers import (
    SPACE_CODE,
    code_points_to_string,
    segment_ids_at,
    extract_words,
)
from flowsieve.llm.corpus import doc_id, apply_text_kernel, select_texts


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, with the maximum edit distance allowed for a match."""

    label: str
    phrase: str
    max_edits: int = 0


# Standard names of common licenses. Abbreviations that differ by one letter must match exactly.
LICENSE_NOTICES = (
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("gpl", "general public license", 3),
    LicenseNotice("lgpl", "lesser general public license", 3),
    LicenseNotice("agpl", "affero general public license", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("bsd", "bsd license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by", "cc by 4.0"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 4),
    LicenseNotice("cc-by-nc", "cc by-nc"),
    LicenseNotice("cc-by-nd", "cc by-nd"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 4),
    LicenseNotice("cc-by-sa", "cc by-sa"),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("proprietary", "all rights reserved", 2),
)

_RESULT_SCHEMA = (
    "n_words long, matches array<struct<start: long, stop: long, word: long, label: string, phrase: string, "
    "edits: int, similarity: double, is_nested: boolean>>"
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Scan ``docs`` for license notices and return one row (doc_id, n_words, matches) per input row.

    Words are runs of ASCII alphanumeric or non-ASCII characters. Matching ignores ASCII case and word separators,
    and always covers whole words. Each match has ``start`` and ``stop`` offsets in code points of the text,
    the index of its first ``word``, the notice's label and phrase, the number of ``edits``, a ``similarity``
    from 0 to 1, and an ``is_nested`` flag set if a longer match contains it. All exact matches are returned.
    Overlapping fuzzy matches are resolved by lowest edit distance, then earliest position.

    Null and empty texts have no words or matches, and long texts are never truncated. Null ids and duplicate
    rows are preserved, an empty corpus returns no rows, and other columns are ignored.
    """
    phrases = [
        _normalize_texts(pa.array([notice.phrase]))[0].rstrip(" ") for notice in notices
    ]
    if not notices or any(
        not 0 <= n.max_edits < len(phrase)
        for n, phrase in zip(notices, phrases, strict=True)
    ):
        raise ValueError(
            "There must be a notice, and each must have more characters than edits."
        )
    return apply_text_kernel(
        select_texts(docs, doc_id()),
        partial(_LicenseScanner, tuple(notices), phrases),
        _RESULT_SCHEMA,
    )


def _build_word_character_table() -> np.ndarray:
    table = np.ones(sys.maxunicode + 1, bool)
    table[:128] = [chr(code).isalnum() for code in range(128)]
    return table


def _normalize_texts(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """Return the space-separated words of all texts, text offsets, word offsets and source character positions."""
    codes, text_offsets, source_positions = extract_words(
        pc.ascii_lower(texts), _build_word_character_table()
    )
    return (
        code_points_to_string(codes),
        text_offsets,
        np.append(0, np.flatnonzero(codes == SPACE_CODE) + 1),
        source_positions,
    )


class _Span(NamedTuple):
    edits: int
    start: int
    stop: int


class _LicenseScanner:
    def __init__(
        self, notices: Sequence[LicenseNotice], phrases: Sequence[str]
    ) -> None:
        self._notices, self._phrases = notices, phrases
        self._patterns = []
        seeds = defaultdict(list)
        for notice_idx, (notice, phrase) in enumerate(
            zip(notices, phrases, strict=True)
        ):
            self._patterns.append(
                regex.compile(
                    f"(?b)(?:{regex.escape(phrase)}){{e<={notice.max_edits}}}"
                )
            )
            num_seeds = notice.max_edits + 1
            for start, stop in pairwise(
                len(phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seeds[phrase[start:stop]].append((notice_idx, stop))
        self._seeds = ahocorasick.Automaton()
        for seed, occurrences in seeds.items():
            self._seeds.add_word(seed, occurrences)
        self._seeds.make_automaton()

    def __call__(self, texts: pa.Array) -> list:
        normalized_text, text_offsets, word_offsets, source_positions = (
            _normalize_texts(texts)
        )
        candidates = defaultdict(set)
        for end_idx, occurrences in self._seeds.iter(normalized_text):
            text_idx = int(segment_ids_at(text_offsets, end_idx))
            for notice_idx, seed_stop in occurrences:
                candidates[text_idx, notice_idx].add(end_idx + 1 - seed_stop)

        text_word_bounds = np.searchsorted(word_offsets, text_offsets)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, notice_idx), candidate_starts in candidates.items():
            text_word_offsets = word_offsets[
                text_word_bounds[text_idx] : text_word_bounds[text_idx + 1] + 1
            ]
            for span in _remove_overlaps(
                self._verify(
                    notice_idx, normalized_text, text_word_offsets, candidate_starts
                )
            ):
                match = {
                    "start": source_positions[span.start],
                    "stop": source_positions[span.stop],
                    "word": segment_ids_at(text_word_offsets, span.start),
                    "label": self._notices[notice_idx].label,
                    "phrase": self._phrases[notice_idx],
                    "edits": span.edits,
                    "similarity": 1 - span.edits / len(self._phrases[notice_idx]),
                }
                matches[text_idx].append(match)
        return [
            np.diff(text_word_bounds),
            [_mark_nested(text_matches) for text_matches in matches],
        ]

    def _verify(
        self,
        notice_idx: int,
        text: str,
        word_offsets: np.ndarray,
        candidate_starts: set[int],
    ) -> Iterator[_Span]:
        """Yield word-aligned spans that begin near a candidate start and match the notice within its edit limit."""
        max_edits = self._notices[notice_idx].max_edits
        phrase_length = len(self._phrases[notice_idx])

        def find_nearby_offsets(position: int) -> list[int]:
            lo, hi = word_offsets.searchsorted(
                [position - max_edits, position + max_edits + 1]
            )
            return word_offsets[lo:hi].tolist()

        for start in {
            start
            for position in candidate_starts
            for start in find_nearby_offsets(position)
        }:
            for next_word_start in find_nearby_offsets(start + phrase_length + 1):
                if match := self._patterns[notice_idx].fullmatch(
                    text[start : next_word_start - 1]
                ):
                    yield _Span(sum(match.fuzzy_counts), start, next_word_start - 1)


def _remove_overlaps(spans: Iterator[_Span]) -> Iterator[_Span]:
    covered_positions: set[int] = set()
    for span in sorted(spans):
        if span.edits == 0 or covered_positions.isdisjoint(
            range(span.start, span.stop)
        ):
            covered_positions.update(range(span.start, span.stop))
            yield span


def _mark_nested(matches: list[dict]) -> list[dict]:
    matches.sort(
        key=lambda match: (
            match["start"],
            -match["stop"],
            match["edits"],
            match["phrase"],
        )
    )
    max_stop = 0
    for match in matches:
        match["is_nested"] = bool(match["stop"] <= max_stop)
        max_stop = max(max_stop, match["stop"])
    return matches
