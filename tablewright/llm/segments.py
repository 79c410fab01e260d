"""Find maximal-scoring segments of a score sequence and estimate their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A half-open range of positions ``[start, end)`` and its total score."""

    start: int
    end: int
    score: float


class _CandidateSegment(NamedTuple):
    start: int
    end: int
    before: float
    after: float
    lower: int


def maximal_segments(
    positive_steps: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, ISMB 1999).

    ``positive_steps`` gives, for each positive score in order, its position and the cumulative sum
    before and after it. Two segments are not merged if their union would only tie with one of them.
    """
    stack: list[_CandidateSegment] = []
    for position, sum_before, sum_after in positive_steps:
        start, lower_idx = position, len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].before >= sum_before:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].after >= sum_after:
                break
            predecessor = stack[lower_idx]
            del stack[lower_idx:]
            start = predecessor.start
            sum_before = predecessor.before
            lower_idx = predecessor.lower
        stack.append(
            _CandidateSegment(start, position + 1, sum_before, sum_after, lower_idx)
        )
    return [
        Segment(segment.start, segment.end, segment.after - segment.before)
        for segment in stack
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """The Gumbel distribution of segment scores from Karlin and Altschul (PNAS 1990).

    In ``n`` background tokens, the expected number of segments scoring at least ``s`` (the E-value)
    is ``k * n * exp(-s)``. The decay rate is 1 when the scores are natural log-odds.
    """

    k: float = 1.0

    @classmethod
    def of_log_odds(
        cls, scores: np.ndarray, background: np.ndarray
    ) -> "ExtremeValueLaw":
        """Estimate the distribution from token log-odds scores and background probabilities.

        ``k`` assumes a random walk with steady negative drift and rare jumps: the squared drift
        per token divided by the expected gain per token inside a passage.
        """
        mean_loss = -background @ scores
        mean_gain = (background * np.exp(scores)) @ scores
        return (
            cls(float(min(mean_loss**2 / mean_gain, 1)))
            if mean_loss > 0 and mean_gain > 0
            else cls()
        )

    def surprise(self, score: float, n_tokens: int) -> float:
        """Return the negative log E-value of a segment with this score in ``n_tokens`` tokens."""
        return score - math.log(self.k * n_tokens)
