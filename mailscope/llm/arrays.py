"""Task-local ragged arrays, stored as flat NumPy arrays with row start offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2**64 divided by the golden ratio: an odd multiplier that spreads its input over the high bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Dictionary-encoded words: text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the non-empty words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    empty_indices = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
    encoded = pc.dictionary_encode(
        words.filter(pc.not_equal(words, "")) if len(empty_indices) else words
    )
    offsets = list_offsets(word_lists)
    offsets -= empty_indices.searchsorted(offsets)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text offsets, splitting words as in ``split_words``."""
    data, offsets = utf8_bytes(pc.binary_join_element_wise(texts, "", " "))
    is_space = np.append(True, (data == ord(" ")) | (data - np.uint8(ord("\t")) <= 4))
    starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    return _span_hashes(data, starts, ends), starts.searchsorted(offsets)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes, and the offset of each text."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array whose row ``i`` is the bytes of ``data[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_offsets(list_array: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in ``list_array.flatten()``, plus the final end offset."""
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def text_hashes(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text."""
    values = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix, so that ``mix_hashes(a) + b`` hashes an ordered pair."""
    return (hashes ^ (hashes >> np.uint64(29))) * _MULTIPLIER


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a signed 64-bit hash per byte span. Spans up to 16 bytes are read as two uint64s."""
    padded = np.append(data, np.zeros(16, np.uint8))
    lengths = ends - starts
    uint64_windows = np.ndarray(len(data) + 9, "<u8", padded, strides=1)
    low = uint64_windows[starts] & _BYTE_MASKS.take(lengths, mode="clip")
    high = uint64_windows[starts + 8] & _BYTE_MASKS.take(lengths - 8, mode="clip")
    hashes = mix_hashes(mix_hashes(mix_hashes(high) + lengths.view(np.uint64)) + low)
    long_indices = np.flatnonzero(lengths > 16)
    view = memoryview(padded)
    spans = (
        view[start:end]
        for start, end in zip(
            starts[long_indices].tolist(), ends[long_indices].tolist()
        )
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(long_indices)
    )
    return hashes.view(np.int64)
