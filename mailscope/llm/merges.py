"""Vectorized byte-pair encoding (BPE) merges, applied to all new words in a batch at once."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from mailscope.llm import arrays


class MergeTable:
    """A tokenizer's BPE merge rules as id pairs, ordered from lowest to highest priority."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = {
            vocab[a] << 32 | vocab[b]: vocab[a + b]
            for a, b in reversed(model["merges"])
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array(list(merges.values()), np.int64)
        alphabet = [
            token for token in vocab if len(token) == 1 and token + suffix in vocab
        ]
        self._letters = pd.Index(list(map(ord, alphabet)), np.uint32)
        self._inner = np.array([vocab[char] for char in alphabet], np.int64)
        self._final = np.array([vocab[char + suffix] for char in alphabet], np.int64)

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "MergeTable | None":
        """Build the tokenizer's merge table, or return None if its model is not plain BPE."""
        model = json.loads(tokenizer.to_str())["model"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        return (
            cls(model)
            if model["type"] == "BPE" and not any(map(model.get, unsupported))
            else None
        )

    def split(self, words: list[str]) -> pa.ListArray | None:
        """Encode short, non-empty words as subword ids. Return None if any character is unknown."""
        offsets = arrays.lengths_to_offsets(list(map(len, words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        char_indices = self._letters.get_indexer(code_points)
        if (char_indices < 0).any():
            return None
        ids = self._inner[char_indices]
        last_positions = offsets[1:] - 1
        ids[last_positions] = self._final[char_indices[last_positions]]
        merged = self._merge(ids, offsets)
        valid_indices = np.flatnonzero(merged >= 0)
        return arrays.lists(merged[valid_indices], valid_indices.searchsorted(offsets))

    def _merge(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each word's fully merged ids, padded with -1 to its original length.

        Words of equal length form a matrix. Each row merges its highest-priority pair, leftmost
        first on ties, and then moves to the matrix of words that are one token shorter.
        """
        lengths = np.diff(offsets)
        result = np.full(len(ids), -1, np.int32)
        starts, rows = offsets[:0], np.zeros((0, lengths.max(initial=0)), np.int64)
        for length in range(rows.shape[1], 0, -1):
            new_starts = offsets[:-1][lengths == length]
            columns = np.arange(length)
            starts = np.concatenate([starts, new_starts])
            rows = np.concatenate([rows, ids[new_starts[:, None] + columns]])
            pairs = rows << 32 | np.roll(rows, -1)
            priorities = self._pairs.get_indexer(pairs.ravel()).reshape(rows.shape)
            priorities[:, -1] = -1
            positions = priorities.argmax(axis=1)
            best = priorities[np.arange(len(rows)), positions]
            result[starts[best < 0, None] + columns] = rows[best < 0]
            starts, rows, positions, best = (
                x[best >= 0] for x in (starts, rows, positions, best)
            )
            rows = np.where(
                columns[:-1] < positions[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(rows)), positions] = self._merged[best]
        return result
