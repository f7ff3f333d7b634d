"""Find where a long unbroken run of text can be split without changing its tokenisation.

The substring between two piece boundaries encodes the same in isolation as in context. Splitting at these boundaries
keeps each lattice small, regardless of the run's length.
"""

from array import array
from heapq import heappop, heappush
from math import inf

import numpy as np

_START_BITS, _LENGTH_BITS = 32, 10


def merged_borders(ranks: dict[str, int], run: str) -> np.ndarray:
    """Return the start offset of each piece after applying BPE merges in rank order, leftmost first on ties."""
    is_boundary = bytearray([1]) * (len(run) + 1)
    merge_heap = []

    def push_candidate(start: int, stop: int) -> None:
        if 0 <= start < stop and (rank := ranks.get(run[start:stop])) is not None:
            # A bit-packed integer uses a third of the memory of a tuple.
            heappush(
                merge_heap, (rank << _START_BITS | start) << _LENGTH_BITS | stop - start
            )

    for start in range(len(run) - 1):
        push_candidate(start, start + 2)
    while merge_heap:
        rank_and_start, length = divmod(heappop(merge_heap), 1 << _LENGTH_BITS)
        start = rank_and_start % (1 << _START_BITS)
        stop = start + length
        if (
            is_boundary[start]
            and is_boundary[stop]
            and is_boundary.count(1, start + 1, stop) == 1
        ):
            is_boundary[is_boundary.find(1, start + 1)] = 0
            push_candidate(is_boundary.rfind(1, 0, start), stop)
            push_candidate(start, is_boundary.find(1, stop + 1))
    return np.flatnonzero(is_boundary[:-1])


def best_borders(gains: dict[str, float], longest: int, run: str) -> np.ndarray:
    """Return the start offset of each piece on the Viterbi path, which maximises the gain over single characters."""
    scores = array("d", [0])
    backpointers = array("q", [0])
    for stop in range(1, len(run) + 1):
        candidates = (
            (scores[i] + gains.get(run[i:stop], -inf), i)
            for i in range(max(stop - longest, 0), stop - 1)
        )
        gain, start = max([(scores[-1], stop - 1), *candidates])
        scores.append(gain)
        backpointers.append(start)
    boundaries = array("q", [backpointers[-1]])
    while boundaries[-1]:
        boundaries.append(backpointers[boundaries[-1]])
    return np.array(boundaries)[::-1]
