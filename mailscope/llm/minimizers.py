"""Bucket text suffixes by minimizer, so that suffixes with a common prefix share a bucket.

A suffix's bucket is the minimum hash over all substrings of ``anchor_length`` bytes within its
first ``prefix_length`` bytes. The minimizing substring is its anchor. Adjacent suffixes usually
share a bucket, so they are shuffled together as one fragment.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mailscope.llm import arrays

# Suffixes are hashed in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**14
_MAX_SUFFIXES = 2**12


class Fragments(NamedTuple):
    """Runs of suffixes that share a bucket. ``n_anchors`` counts the run's anchor occurrences."""

    row: np.ndarray
    start: np.ndarray
    n_suffixes: np.ndarray
    n_anchors: np.ndarray
    bucket: np.ndarray


def split_into_fragments(
    texts: pa.Array, prefix_length: int, anchor_length: int
) -> Fragments:
    """Assign each suffix of ``texts`` with at least ``prefix_length`` bytes to one fragment.

    Identical texts are split identically, regardless of their position in the batch.
    """
    data, offsets = arrays.utf8_bytes(texts)
    ends = np.maximum(offsets[1:] - prefix_length + 1, offsets[:-1])
    starts, anchor_positions, bucket = _anchor_runs(
        data, np.union1d(offsets, ends), prefix_length, anchor_length
    )
    sizes = np.diff(starts, append=len(data) - prefix_length + 1)
    row = offsets.searchsorted(starts, "right") - 1
    in_bounds = starts < ends[row]
    row, starts, sizes, anchor_positions, bucket = (
        column[in_bounds] for column in (row, starts, sizes, anchor_positions, bucket)
    )

    # Periodic text repeats the same anchor, so merge adjacent runs that share a bucket.
    starts -= offsets[row]
    run_starts = np.flatnonzero(arrays.is_run_start(row, bucket))
    n_anchors = np.add.reduceat(
        arrays.is_run_start(row, anchor_positions).astype(np.int64), run_starts
    )
    sizes = np.add.reduceat(sizes, run_starts)
    n_fragments = -(-sizes // _MAX_SUFFIXES)
    run = run_starts.repeat(n_fragments)
    run_offset = arrays.concat_ranges(0, n_fragments) * _MAX_SUFFIXES
    n_suffixes = np.minimum(sizes.repeat(n_fragments) - run_offset, _MAX_SUFFIXES)
    return Fragments(
        row[run],
        starts[run] + run_offset,
        n_suffixes,
        n_anchors.repeat(n_fragments),
        bucket[run],
    )


def _anchor_runs(
    data: np.ndarray, boundaries: np.ndarray, prefix_length: int, anchor_length: int
) -> np.ndarray:
    """Return a (3, runs) array with each suffix run's start, anchor position and anchor hash."""
    chunk_runs = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(data) - prefix_length + 1, _CHUNK_SIZE):
        hashes = _string_hashes(
            data[offset : offset + _CHUNK_SIZE + prefix_length - 1], anchor_length
        )
        positions = _sliding_argmin(hashes, prefix_length - anchor_length + 1)
        is_start = arrays.is_run_start(positions)
        is_start[
            boundaries[(boundaries >= offset) & (boundaries < offset + len(positions))]
            - offset
        ] = True
        starts = np.flatnonzero(is_start)
        positions = positions[is_start]
        chunk_runs.append(
            np.stack(
                [offset + starts, offset + positions, hashes[positions].view(np.int64)]
            )
        )
    return np.concatenate(chunk_runs, axis=1)


def _string_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = arrays.mix_hashes(data + np.uint64(1))
    for shift in _doubling_shifts(width):
        hashes = arrays.mix_hashes(hashes[:-shift]) + hashes[shift:]
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the first argmin of each window of ``width`` hashes, comparing the upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    keys = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(width):
        keys = np.minimum(keys[:-shift], keys[shift:])
    return (keys & index_mask).view(np.int64)


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a window from size 1 to ``width`` by repeated doubling."""
    return [
        min(2**power, width - 2**power) for power in range((width - 1).bit_length())
    ]
