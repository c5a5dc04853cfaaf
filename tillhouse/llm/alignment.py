"""Smith-Waterman local alignment of two word sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs its score into the high bits and its alignment start into these low bits, so
# taking the maximum of two cells propagates the start and no traceback matrix is needed.
_START_BITS = 32


class Alignment(NamedTuple):
    """The best-matching span `passage[start:end]` and its score."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment, keeping only one row of the score matrix in memory.

    Each row is vectorized. The gap penalty is linear, so the best gap ending in each cell is a
    running maximum along the row.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP << _START_BITS)
    row, best = initial_row, Alignment(0, 0, 0)
    for word in query:
        match_scores = np.where(
            passage == word, MATCH << _START_BITS, MISMATCH << _START_BITS
        )
        cells = np.maximum(initial_row, row + (GAP << _START_BITS))
        np.maximum(cells[1:], row[:-1] + match_scores, out=cells[1:])
        row = np.maximum.accumulate(cells - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), 1 << _START_BITS)
        if score > best.score:
            best = Alignment(score, start, end)
    return best
