"""Smith-Waterman local alignment of two sequences of integers."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """An alignment score and the span [start, stop) it covers in the passage."""

    score: int
    start: int
    stop: int


def align(
    query: np.ndarray, passage: np.ndarray, min_score: float = 1
) -> Alignment | None:
    """Return the best local alignment, or None if it scores below ``min_score``. Memory is linear in passage length."""
    score, query_stop, stop = _find_best_cell(query, passage)
    if score < min_score:
        return None
    # Align backwards from the end to find the start without storing a traceback matrix.
    _, _, length = _find_best_cell(query[:query_stop][::-1], passage[:stop][::-1])
    return Alignment(score, stop - length, stop)


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the scoring matrix's maximum with its row and column. Ties go to the first cell."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_penalties)
    best = (0, 0, 0)
    for row_idx, token in enumerate(query, 1):
        diagonal = row[:-1] + np.where(passage == token, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # A cumulative maximum scores all horizontal gaps in one vectorized pass.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[col_idx := int(row.argmax())] > best[0]:
            best = (int(row[col_idx]), row_idx, col_idx)
    return best
