"""Smith-Waterman local alignment of two word sequences."""

from typing import NamedTuple

import numpy as np

# Per-word match score, mismatch penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

# Each matrix cell packs its score into the high 32 bits and its alignment's start index into the low 32 bits.
_SCORE_SCALE = 1 << 32


class Alignment(NamedTuple):
    """The best local alignment, with its score (``points``) and matched span ``passage[start:end]``."""

    points: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Compute the best local alignment row by row in O(len(passage)) memory. On ties, return the first found."""
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP * _SCORE_SCALE)
    row, best = initial_row, Alignment(0, 0, 0)
    for word in query:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * _SCORE_SCALE, -MISMATCH * _SCORE_SCALE
        )
        row = np.maximum(initial_row, row - GAP * _SCORE_SCALE)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        end = int((row // _SCORE_SCALE).argmax())
        score, start = divmod(int(row[end]), _SCORE_SCALE)
        if score > best.points:
            best = Alignment(score, start, end)
    return best
