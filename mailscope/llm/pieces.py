"""Encode text to token ids with a SentencePiece model, and decode ids back to text.

The ``sentencepiece`` library is used only to load the model and normalize text. ``lattice`` handles
segmentation for both unigram and BPE models. Rows are independent, so no shuffle is needed.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from mailscope.llm import arrays
from mailscope.llm.corpus import select_keyed_texts
from mailscope.llm.execution import map_batches, map_values
from mailscope.llm.lattice import Lattice
from mailscope.llm.segments import SegmentEncoder
from mailscope.llm.subwords import broadcast_vocabulary

# SentencePiece's marker for a space within a piece, and its decoded text for an unknown piece.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "
# Protobuf field numbers for trainer_spec.model_type, followed by the model_type enum values.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BPE = 1, 2


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids, round_trip)`` per row, including duplicates and null ids.

    No BOS or EOS token is added, so null or empty text has no ids. ``round_trip`` is true if
    decoding the ids reproduces the text. It is false if the model's normalization changes the
    text, or if the text itself contains ``SPACE_MARK``.
    """
    broadcast_model = broadcast_vocabulary(docs.sparkSession, model_path)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        codec = load_codec(broadcast_model.value)
        ids = codec.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids": ids,
            "round_trip": pc.equal(codec.decode(ids), batch["text"]),
        }

    schema = "doc_id long, n_tokens long, ids array<int>, round_trip boolean"
    return map_batches(
        select_keyed_texts(docs).select("doc_id", "text"), encode_batch, schema
    )


def decode_ids(ids: Column, model_path: str) -> Column:
    """Decode token id arrays to text.

    Null arrays and null elements decode to empty text. Invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_model = broadcast_vocabulary(SparkSession.active(), model_path)
    return map_values(
        ids, lambda batch: load_codec(broadcast_model.value).decode(batch), "string"
    )


class Codec:
    """Converts between Arrow arrays of texts and of token id lists."""

    def __init__(self, model: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        trainer_spec = dict(
            _iter_protobuf_fields(
                dict(_iter_protobuf_fields(model)).get(_TRAINER_SPEC, b"")
            )
        )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models are supported")

        self._ids, self._byte_ids, surfaces = {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
                self._ids[piece] = piece_id
        self._surfaces = pa.array(surfaces, pa.binary())
        self._adds_space = processor.normalize("a").startswith(SPACE_MARK)
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._lattice = Lattice(scores, merges=model_type == _BPE)

        # It is safe to split between two characters that are never adjacent in any piece. Without
        # byte fallback, a run of unknown characters maps to one id, so splitting is disabled.
        self._separable = np.full((256, 256), bool(self._byte_ids))
        self._separable[:, 0x80:0xC0] = False
        for piece in self._ids:
            piece_bytes = list(piece.encode())
            self._separable[piece_bytes[:-1], piece_bytes[1:]] = False
        self._segments = SegmentEncoder(self._may_cut, self._encode_segments)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalized = [self._processor.normalize(text) for text in texts.to_pylist()]
        return self._segments.encode(pa.array(normalized, pa.string()))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        data, offsets = arrays.utf8_bytes(self._surfaces.take(ids.flatten()))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        raw_texts = arrays.byte_strings(
            data, offsets[arrays.lengths_to_offsets(lengths)]
        ).to_pylist()
        dummy_prefix = b" " if self._adds_space else b""
        texts = [
            raw.removeprefix(dummy_prefix).decode(errors="replace") for raw in raw_texts
        ]
        return pa.array(texts, pa.string())

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        split_mask = np.zeros(len(data), bool)
        split_mask[1:] = self._separable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return split_mask

    def _encode_segments(self, segments: list[str]) -> pa.ListArray:
        encoded = []
        for segment in segments:
            ids = []
            for piece in self._lattice.best_pieces(segment):
                if piece in self._ids:
                    ids.append(self._ids[piece])
                elif self._byte_ids:
                    ids += [self._byte_ids[byte] for byte in piece.encode()]
                elif ids[-1:] != [self._processor.unk_id()]:
                    ids.append(self._processor.unk_id())
            encoded.append(ids)
        return pa.array(encoded, pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def load_codec(model: bytes) -> Codec:
    """Return the codec for a serialized model, cached per worker."""
    return Codec(model)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
