"""Cached tokenization that avoids re-encoding text segments repeated across the corpus."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailscope.llm import arrays

_CAPACITY = 2**19
_MAX_CACHED_SEGMENT_BYTES = 48


class SegmentEncoder:
    """Encodes texts by splitting at boundaries no token can cross and caching each segment's ids.

    ``boundary_fn`` returns a mask of the bytes at which a segment may start, and
    ``encode_segments`` returns the token ids for cache misses. When the cache is full, the least
    frequently used segments are evicted.
    """

    def __init__(
        self,
        boundary_fn: Callable[[np.ndarray], np.ndarray],
        encode_segments: Callable[[list[str]], pa.ListArray],
    ) -> None:
        self._may_cut = boundary_fn
        self._encode_segments = encode_segments
        self._segments = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = arrays.utf8_bytes(texts)
        is_boundary = np.append(self._may_cut(data), True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(arrays.byte_strings(data, bounds))
        ids = self._look_up(segments.dictionary).take(segments.indices)
        return arrays.lists(
            ids.flatten(), arrays.list_offsets(ids)[bounds.searchsorted(offsets)]
        )

    def last_cut(self, text: str) -> int:
        """Return the character offset at which the last segment of ``text`` starts."""
        data = text.encode()
        bounds = np.flatnonzero(self._may_cut(np.frombuffer(data, np.uint8)))
        return len(data[: bounds.max(initial=0)].decode())

    def _look_up(self, segments: pa.BinaryArray) -> pa.ListArray:
        matches = pc.index_in(self._segments, segments).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(segments), -1)
        cache_indices[matches[hits]] = hits
        self._uses[hits] += 1

        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(len(misses))
        is_cacheable = pc.binary_length(misses).to_numpy() <= _MAX_CACHED_SEGMENT_BYTES
        texts = misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        self._ids = pa.concat_arrays([self._ids, self._encode_segments(texts)])
        self._segments = pa.concat_arrays([self._segments, misses])
        self._uses = np.concatenate([self._uses, is_cacheable])

        ids = self._ids.take(cache_indices)
        if len(self._uses) > _CAPACITY:
            self._keep(np.argsort(-self._uses, kind="stable")[: _CAPACITY * 3 // 4])
        if not self._uses.all():
            self._keep(np.flatnonzero(self._uses))
        return ids

    def _keep(self, places: np.ndarray) -> None:
        self._segments, self._ids = self._segments.take(places), self._ids.take(places)
        self._uses = self._uses[places]
