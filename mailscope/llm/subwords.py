"""Subword encoding from a ``tokenizers`` file, matching the library's ids for whole texts."""

import os
import re
from collections.abc import Iterable
from functools import lru_cache, partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from mailscope.llm import arrays
from mailscope.llm.merges import MergeTable
from mailscope.llm.segments import SegmentEncoder

_SEGMENTS_PER_CALL = 512
_LATIN_CODE_POINT_END = 0x250
_MAX_PLAIN_WORD_LENGTH = 48
# Covers every type of segment boundary, to check whether splitting is safe for a tokenizer.
_PROBE_TEXT = (
    "It's one of the  cafés, e.g. in New York...\n\n  At 3.5 km,\tor é so.\r\nEnd "
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of vocabulary file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the bytes of a fixed-size vocabulary file so executors need no local copy."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@lru_cache(maxsize=1)
def load_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer from JSON with truncation, padding and post-processing disabled."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    return tokenizer


@lru_cache(maxsize=1)
def load_encoder(content: bytes, in_bulk: bool = False) -> SegmentEncoder:
    """Load an encoder from tokenizer JSON, cached per worker.

    Texts are split into words only if the tokenizer splits at the same boundaries. A tokenizer that
    adds a prefix, merges across spaces or has special tokens containing spaces gets whole texts.
    With ``in_bulk``, plain words are tokenized by a ``MergeTable`` instead of one by one in the
    library.
    """
    tokenizer = load_tokenizer(content)
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = _PROBE_TEXT + "".join(f"a {token} b" for token in special_tokens)
    merges = MergeTable.of(tokenizer) if in_bulk else None
    word_encoder = SegmentEncoder(_word_ends, _WordEncoder(tokenizer, merges))
    if word_encoder.encode(pa.array([probe])).to_pylist() == [
        tokenizer.encode(probe).ids
    ]:
        return word_encoder
    return SegmentEncoder(
        lambda data: np.zeros(len(data), bool), partial(_encode, tokenizer)
    )


class _WordEncoder:
    """Encodes segments, with a fast path that passes plain words directly to the subword model.

    The library spends most of its time on normalization and pre-tokenization. For Latin letters
    with an optional leading space, these reduce to a character mapping derived from the tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer, merges: MergeTable | None) -> None:
        self._tokenizer, self._merges = tokenizer, merges
        letters = filter(str.isalpha, map(chr, range(_LATIN_CODE_POINT_END)))
        letter_map = self._spellings("a", letters)
        prefix_map = self._spellings("", " \n")
        char_map = letter_map | prefix_map
        self._table = [
            char_map.get(chr(code), chr(code)) for code in range(_LATIN_CODE_POINT_END)
        ]
        word_pattern = f"(?:{'|'.join(prefix_map)})?[a{''.join(letter_map)}]{{1,{_MAX_PLAIN_WORD_LENGTH}}}"
        self._is_plain = re.compile(word_pattern).fullmatch

    def __call__(self, segments: list[str]) -> pa.ListArray:
        is_plain = np.fromiter(
            map(bool, map(self._is_plain, segments)), bool, len(segments)
        )
        joined = "\0".join([*compress(segments, is_plain.tolist()), ""])
        plain_ids = self._split(joined.translate(self._table).split("\0")[:-1])
        fallback_ids = _encode(
            self._tokenizer, list(compress(segments, (~is_plain).tolist()))
        )
        return pa.concat_arrays([fallback_ids, plain_ids]).take(
            is_plain.argsort(kind="stable").argsort()
        )

    def _split(self, words: list[str]) -> pa.ListArray:
        if self._merges and (merged := self._merges.split(words)) is not None:
            return merged
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        return arrays.lists(np.array(ids, np.int32), np.array(offsets))

    def _spellings(self, prefix: str, characters: Iterable[str]) -> dict[str, str]:
        """Map each character that does not split a word to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = {}
        for character in characters:
            text = f"{prefix}{character}a"
            text = normalizer.normalize_str(text) if normalizer else text
            words = (
                [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )
            if len(words) == 1:
                char_map[character] = words[0][len(prefix) : -1]
        return char_map


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag spaces or newlines after a visible character, and periods or commas after a letter."""
    previous, current = data[:-1], data[1:]
    after_visible = (previous > ord(" ")) & (previous <= ord("~"))
    # Two-byte characters from U+00C0 onward are never whitespace.
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    # Lowercase Latin-1 letters, excluding the division sign in the same range.
    after_letter[1:] |= (
        (data[:-2] == 0xC3) & (previous[1:] >= 0x9F) & (previous[1:] != 0xB7)
    )
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = after_visible & ((current == ord(" ")) | (current == ord("\n")))
    is_boundary[1:] |= after_letter & ((current == ord(".")) | (current == ord(",")))
    return is_boundary


def _encode(tokenizer: Tokenizer, segments: list[str]) -> pa.ListArray:
    ids, lengths = [], []
    for start in range(0, len(segments), _SEGMENTS_PER_CALL):
        batch = segments[start : start + _SEGMENTS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        lengths += np.bincount(
            np.array(encoding.word_ids, int), minlength=len(batch)
        ).tolist()
    return arrays.lists(np.array(ids, np.int32), arrays.lengths_to_offsets(lengths))
