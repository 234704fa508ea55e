"""Suffix arrays and longest-previous-factor arrays (Crochemore and Ilie, 2008) in numpy."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from mailscope.llm import arrays

_GROUP_BYTES = 4
_BYTES_PER_PASS = 28


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes and return ``(order, lcp)``.

    Suffixes are sorted within runs of equal ``buckets`` and must have at least ``depth`` bytes.
    ``lcp[i]`` is the length of the longest common prefix of the suffix at rank ``i`` and the
    previous one in its bucket. Each pass sorts the groups that are still tied by their next bytes.
    """
    order = np.arange(len(starts))
    lcp = np.zeros(len(starts), np.int32)
    tied = np.arange(len(starts))
    is_group_start = arrays.is_run_start(buckets)
    for offset in range(0, depth, _BYTES_PER_PASS):
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[is_tied]
        is_group_start = is_group_start[is_tied]
        if not len(tied):
            break
        width = min(_BYTES_PER_PASS, depth - offset)
        keys = np.empty((len(tied), _GROUP_BYTES + width), np.uint8)
        keys[:, :_GROUP_BYTES] = (
            is_group_start.cumsum().astype(">u4")[:, None].view(np.uint8)
        )
        keys[:, _GROUP_BYTES:] = sliding_window_view(data, width)[
            starts[order[tied]] + offset
        ]
        permutation = keys.view(f"S{keys.shape[1]}").ravel().argsort(kind="stable")
        order[tied], keys = order[tied[permutation]], keys.take(permutation, axis=0)

        # Keys in a group share their leading bytes, so an argmax of 0 means the keys are equal.
        first_difference = (keys[1:] != keys[:-1]).argmax(axis=1)
        prefix_lengths = np.where(
            first_difference == 0, width, first_difference - _GROUP_BYTES
        )
        is_same_group = ~is_group_start[1:]
        lcp[tied[1:][is_same_group]] = offset + prefix_lengths[is_same_group]
        is_group_start[1:] |= prefix_lengths < width
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each sorted suffix's longest match that starts at a smaller position.

    That match is with the nearest previous or next suffix that has a smaller position.
    Matches shorter than ``min_length`` count as 0, which lets both searches stop early.
    """
    lcp = np.where(lcp >= min_length, lcp, 0)
    previous_lcp = _match_with_previous_smaller(positions, lcp)
    next_lcp = _match_with_previous_smaller(positions[::-1], np.roll(lcp[::-1], 1))[
        ::-1
    ]
    return np.maximum(previous_lcp, next_lcp)


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Compute the LCP with the nearest previous suffix at a smaller position, by pointer jumping."""
    pointer = np.arange(len(lcp)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths)
    while len(active := active[positions[pointer[active]] > positions[active]]):
        skipped = pointer[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointer[active] = pointer[skipped]
        active = active[match_lengths[active] > 0]
    return match_lengths
