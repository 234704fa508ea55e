"""Exact token counts, with large documents tokenized in parallel as overlapping chunks.

A tokenizer splits text into words from left to right and encodes each word independently.
Truncation can affect only the last few characters of a chunk, so a word boundary in the left chunk
that is a safe margin from its end is also a word boundary in the full text. If the right chunk has
a boundary at the same position, it is aligned and its tokens are correct from there on. The two
chunks are merged at that point. If any overlap has no shared boundary, the document is re-chunked
with wider overlaps.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding

from mailscope.llm.corpus import KEY, select_keyed_texts
from mailscope.llm.execution import map_batches, map_texts
from mailscope.llm.subwords import load_encoder, load_tokenizer, broadcast_vocabulary
from mailscope.workspace import materialize

_WIDENING_FACTOR = 8
# Maximum lookahead of a tokenizer's split rules, excluding special tokens.
_LOOKAHEAD_CHARS = 8
_DOCUMENT_COLUMNS = [*KEY, "doc_id", "n_bytes"]
_CHUNK_SCHEMA = (
    "id long, version long, doc_id long, n_bytes long, start long, text string"
)
_WORD_STARTS_SCHEMA = "struct<places: array<int>, tokens_before: array<int>>"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, n_chunks)`` per row, including duplicates and null ids.

    The count matches the ``tokenizers`` library's for the full text, without added special tokens.
    A null or empty text has zero bytes and zero tokens. Chunks start every ``chunk_chars``
    characters and overlap by ``overlap_chars``; neither setting affects the count.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("overlap_chars must lie between 1 and chunk_chars")
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    sized_docs = select_keyed_texts(docs).withColumn(
        "n_bytes", F.octet_length("text").cast("long")
    )
    needs_chunking = F.col("n_bytes") > chunk_chars + overlap_chars

    def count_unchunked(texts: pa.Array) -> pa.Array:
        return (
            load_encoder(vocabulary.value)
            .encode(texts)
            .value_lengths()
            .cast(pa.int64())
        )

    counts = sized_docs.filter(~needs_chunking).select(
        "doc_id",
        "n_bytes",
        map_texts("text", count_unchunked, "long").alias("n_tokens"),
        F.lit(1).cast("long").alias("n_chunks"),
    )
    pending = large_docs = sized_docs.filter(needs_chunking)
    while True:
        merged = materialize(
            _merge_chunk_counts(
                _build_encoded_chunks(pending, vocabulary, chunk_chars, overlap_chars)
            )
        )
        with_duplicates = merged.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "n_copies"))
        )
        counts = counts.unionByName(
            with_duplicates.filter("aligned").select(*counts.columns)
        )
        unaligned = merged.filter(~F.col("aligned"))
        if unaligned.isEmpty():
            return counts
        pending = large_docs.join(unaligned, KEY, "left_semi")
        overlap_chars *= _WIDENING_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)


def _build_encoded_chunks(
    docs: DataFrame, vocabulary: Broadcast, step: int, overlap: int
) -> DataFrame:
    """Split ``docs`` into deduplicated chunks, shuffle them across tasks and encode them."""
    chunks = (
        map_batches(
            docs.select(*_DOCUMENT_COLUMNS, "text"),
            partial(_split_into_chunks, step, overlap),
            _CHUNK_SCHEMA,
        )
        .groupBy(*_DOCUMENT_COLUMNS, "start", "text")
        .agg(F.count("*").alias("n_copies"))
    )

    def encode(texts: pa.Array) -> pa.Array:
        int_list_type = pa.list_(pa.int32())
        starts_type = pa.struct(
            {"places": int_list_type, "tokens_before": int_list_type}
        )
        result_type = pa.struct(
            {"n_tokens": pa.int32(), "head": starts_type, "tail": starts_type}
        )
        return pa.array(
            list(_encode_chunks(vocabulary.value, texts, step, overlap)), result_type
        )

    schema = f"n_tokens int, head {_WORD_STARTS_SCHEMA}, tail {_WORD_STARTS_SCHEMA}"
    encoded = chunks.withColumn("encoded", map_texts("text", encode, schema))
    return encoded.select(*_DOCUMENT_COLUMNS, "n_copies", "start", "encoded.*")


def _split_into_chunks(step: int, overlap: int, batch: pa.RecordBatch) -> dict:
    row_indices, starts, chunks = [], [], []
    for row_index, text in enumerate(batch["text"].to_pylist()):
        for start in range(0, max(len(text) - overlap, 1), step):
            row_indices.append(row_index)
            starts.append(start)
            chunks.append(text[start : start + step + overlap])
    return {
        **{name: batch[name].take(row_indices) for name in _DOCUMENT_COLUMNS},
        "start": starts,
        "text": chunks,
    }


def _encode_chunks(
    vocabulary_bytes: bytes, texts: pa.Array, step: int, overlap: int
) -> Iterator[dict]:
    """Yield each chunk's token count and the word starts in its head and tail overlaps.

    Offsets are several times as expensive as ids, so they are computed only for the overlaps.
    """
    tokenizer = load_tokenizer(vocabulary_bytes)
    encoder = load_encoder(vocabulary_bytes)
    special_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = _LOOKAHEAD_CHARS + max(
        (len(token.content) for token in special_tokens), default=0
    )

    def find_word_starts(
        encoding: Encoding, char_offset: int, token_offset: int
    ) -> dict:
        spans = np.array(encoding.offsets, np.int32).reshape(-1, 2) - char_offset
        # A character expanded by normalization may span two words; that is not a valid boundary.
        is_boundary = (np.diff(encoding.word_ids) > 0) & (spans[:-1, 1] <= spans[1:, 0])
        # Skip the last word: it may be truncated, so its start position is unreliable.
        indices = np.flatnonzero(is_boundary)[:-1] + 1
        indices = indices[
            (spans[indices, 0] >= margin) & (spans[indices, 0] <= overlap - margin)
        ]
        return {
            "places": spans[indices, 0],
            "tokens_before": (token_offset + indices).tolist(),
        }

    for text, n_tokens in zip(
        texts.to_pylist(), encoder.encode(texts).value_lengths().to_pylist()
    ):
        tail_start = encoder.last_cut(text[:step])
        head = tokenizer.encode(text[:overlap])
        tail = tokenizer.encode(text[tail_start:])
        yield {
            "n_tokens": n_tokens,
            "head": find_word_starts(head, 0, 0),
            "tail": find_word_starts(tail, step - tail_start, n_tokens - len(tail)),
        }


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum each document's token counts between merge points and flag whether all chunks align."""
    next_head = F.lead("head").over(Window.partitionBy(*KEY).orderBy("start"))
    merge_point = F.array_min(F.array_intersect("tail.places", "next.places"))
    left_count, right_count = (
        F.try_element_at(
            F.map_from_arrays(f"{side}.places", f"{side}.tokens_before"), merge_point
        )
        for side in ("tail", "next")
    )
    net_tokens = F.when(F.col("next").isNull(), F.col("n_tokens")).otherwise(
        left_count - right_count
    )
    return (
        chunks.withColumn("next", next_head)
        .withColumn("share", net_tokens)
        .groupBy(*_DOCUMENT_COLUMNS, "n_copies")
        .agg(
            F.sum("share").alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            F.every(F.col("share").isNotNull()).alias("aligned"),
        )
    )
