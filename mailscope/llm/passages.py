"""Split texts into passages and extract a fixed-length feature vector for each."""

import string

import numpy as np
import pyarrow as pa

from mailscope.llm import arrays

PASSAGE_WORDS = 64

_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#*$%&|<>=_~^{}[]/\\@+",
]
_WORD_BUCKETS = 64
# Surface-form features come first, each on its own scale. The rest are hashed word counts.
N_FORM_FEATURES = len(_CHARACTER_CLASSES) + 7
N_FEATURES = N_FORM_FEATURES + _WORD_BUCKETS


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage offsets of each text.

    Each text is split evenly into passages of up to ``PASSAGE_WORDS`` words, with every word in
    exactly one passage. A text without words has a single passage with all-zero features.
    """
    words = arrays.split_words(texts)
    n_words = np.diff(words.offsets)
    text_idx = arrays.offsets_to_row_indices(words.offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    offsets = arrays.lengths_to_offsets(n_passages)
    passage_idx = (
        offsets[text_idx]
        + arrays.concat_ranges(0, n_words) * n_passages[text_idx] // n_words[text_idx]
    )

    def sum_by_passage(per_word: np.ndarray | None) -> np.ndarray:
        return np.bincount(passage_idx, per_word, offsets[-1])

    word_bytes, byte_offsets = arrays.utf8_bytes(words.distinct)
    word_lengths = np.diff(byte_offsets)[words.codes]
    byte_to_word = arrays.offsets_to_row_indices(byte_offsets)
    passage_size = np.maximum(sum_by_passage(None), 1)
    n_bytes = np.maximum(sum_by_passage(word_lengths), 1)
    form_features = []
    for char_class in _CHARACTER_CLASSES:
        in_class = np.isin(word_bytes, list(char_class.encode()))
        per_word = np.bincount(byte_to_word[in_class], minlength=len(words.distinct))
        form_features.append(sum_by_passage(per_word[words.codes]) / n_bytes)

    hashes = arrays.text_hashes(words.distinct)[words.codes]
    prev_hashes = _lag_within_group(hashes, text_idx)
    trigram_hashes = (
        arrays.mix_hashes(
            arrays.mix_hashes(_lag_within_group(prev_hashes, text_idx)) + prev_hashes
        )
        + hashes
    )
    form_features += [
        np.log(passage_size),
        np.log(n_bytes / passage_size),
        sum_by_passage(word_lengths <= 3) / passage_size,
        sum_by_passage(hashes == prev_hashes) / passage_size,
        sum_by_passage(1 / _count_within_group(hashes, passage_idx)) / passage_size,
        sum_by_passage(1 / _count_within_group(trigram_hashes, text_idx))
        / passage_size,
        sum_by_passage(_count_within_group(trigram_hashes, passage_idx) > 1)
        / passage_size,
    ]
    bins = passage_idx * _WORD_BUCKETS + (hashes % _WORD_BUCKETS).astype(np.int64)
    counts = np.bincount(bins, minlength=offsets[-1] * _WORD_BUCKETS).reshape(
        -1, _WORD_BUCKETS
    )
    return (
        np.column_stack([*form_features, counts / PASSAGE_WORDS]).astype(np.float32),
        offsets,
    )


def _lag_within_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the previous value within each group, or zero for a group's first element."""
    return np.where(arrays.is_run_start(groups), np.uint64(0), np.roll(values, 1))


def _count_within_group(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Count the occurrences of each element's hash within its group."""
    codes = (
        pa.array(arrays.mix_hashes(hashes) + groups.astype(np.uint64))
        .dictionary_encode()
        .indices
    )
    return np.bincount(codes.to_numpy())[codes.to_numpy()]
