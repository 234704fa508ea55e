"""Tests for token counts and token files, checked against the tokenizers library on full texts."""

import io
import json
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mailscope.llm import segments, subwords
from mailscope.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from mailscope.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from mailscope.llm.subwords import vocabulary_path
from mailscope.llm.token_counts import count_tokens
from mailscope.llm.token_files import read_tokens, write_tokens
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, in_order, generate_text
from tests.support import collect_sorted_rows

VOCABULARIES = [WORD_VOCABULARY, BYTE_VOCABULARY]
TEXT_FRAGMENTS = [
    *"ab Z.,'\n\t\r1éß×÷ªǅΣİ漢😀 \u0085́ \x1c",
    "  ",
    "'s",
    "'re",
    "<|endoftext|>",
]


@pytest.mark.parametrize("in_bulk", [False, True])
@pytest.mark.parametrize("name", VOCABULARIES)
def test_segment_encoding_matches_reference_tokenizer(name, in_bulk):
    tokenizer_json = Path(vocabulary_path(name)).read_bytes()
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    encoder = subwords.load_encoder(tokenizer_json, in_bulk)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def assert_same_token_ids(texts):
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            tokenizer.encode(t).ids for t in texts
        ]

    assert_same_token_ids()


@pytest.mark.parametrize("name", VOCABULARIES)
def test_bulk_merge_matches_reference_tokenizer(name, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")["text"]
        .drop_null()
        .to_pylist()[::5]
    )
    # Repeated letters or syllables produce overlapping pairs with the same merge rank.
    texts += [
        " ".join(unit * n for n in range(1, 60))
        for unit in ("a", "o", "é", "ha", "sss")
    ]
    tokenizer_json = Path(vocabulary_path(name)).read_bytes()
    actual = (
        subwords.load_encoder(tokenizer_json, in_bulk=True)
        .encode(pa.array(texts))
        .to_pylist()
    )
    assert actual == [
        subwords.load_tokenizer(tokenizer_json).encode(text).ids for text in texts
    ]


def test_full_segment_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(segments, "_CAPACITY", 40)
    tokenizer_json = Path(vocabulary_path(BYTE_VOCABULARY)).read_bytes()
    tokenizer = subwords.load_tokenizer(tokenizer_json)
    encoder = subwords.load_encoder(tokenizer_json)
    for text in (generate_text(seed % 3, 200) for seed in range(7)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text).ids
        ]


def test_tokenizer_with_prefix_space_encodes_unsegmented_text():
    config = json.loads(Path(vocabulary_path(BYTE_VOCABULARY)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config).encode()
    text = generate_text(1, 200)
    actual = subwords.load_encoder(tokenizer_json).encode(pa.array([text])).to_pylist()
    assert actual == [subwords.load_tokenizer(tokenizer_json).encode(text).ids]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_chunked_token_counts_match_full_text_counts(spark, name):
    rng = np.random.default_rng(1)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choice(TEXT_FRAGMENTS, 900))) for n in range(30)
    ]
    rows += [
        (31, generate_text(1, 50) + filler * 700 + generate_text(2, 50))
        for filler in (" ", "x", "<|endoftext|>")
    ]
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    actual = collect_sorted_rows(
        count_tokens(make_documents_df(spark, rows), vocabulary_path(name), 150, 70)
    )
    assert [row[:3] for row in actual] == in_order(expected)
    n_chunks = {row[0]: row[3] for row in actual}
    assert n_chunks[9006] > 100 and n_chunks[-(2**63)] == 1


def test_token_files_round_trip_in_id_order(spark, tmp_path):
    rows = [(n * 7 % 40, generate_text(n, 5 * n)) for n in range(40)] + EDGE_CASE_ROWS
    vocab_path = vocabulary_path(BYTE_VOCABULARY)
    write_tokens(
        make_documents_df(spark, rows),
        str(tmp_path),
        vocab_path,
        end_id=0,
        shard_tokens=900,
    )
    tokenizer = Tokenizer.from_file(vocab_path)
    sorted_rows = in_order(rows)
    token_ids = [tokenizer.encode(text or "").ids + [0] for _, text in sorted_rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(sorted_rows, offsets, token_ids)
    ]
    assert collect_sorted_rows(read_tokens(spark, str(tmp_path))) == expected

    shards = sorted(tmp_path.glob("*.zst"))
    stream = io.BytesIO(b"".join(shard.read_bytes() for shard in shards))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .readall()
    )
    assert len(shards) > 8 and np.frombuffer(decompressed, "<u2").tolist() == sum(
        token_ids, []
    )

    # Reads tolerate orphan files from a lost executor and corruption in unrequested frames.
    (tmp_path / "tokens-000000-0000-lost.zst").write_bytes(b"cut short")
    shards[0].write_bytes(b"\xff" + shards[0].read_bytes()[1:])
    requested_ids = [-(2**63), 3, 4, 9007, 777]
    actual = collect_sorted_rows(read_tokens(spark, str(tmp_path), requested_ids))
    assert actual == [row for row in expected if row[0] in requested_ids]


def test_frame_reader_detects_corruption():
    stream = io.BytesIO()
    payloads = [b"first frame", b"second frame"]
    writer = FrameWriter(stream, level=1)
    for payload in payloads:
        writer.add(payload)
    writer.finish(b"about")
    valid_bytes = stream.getvalue()

    reader = FrameReader(io.BytesIO(valid_bytes.replace(b"second", b"sekond")))
    assert (
        reader.metadata == b"about"
        and next(reader.frames(np.array([0])))[1] == payloads[:1]
    )
    with pytest.raises(CorruptFileError, match="frame 1"):
        list(reader.frames(np.array([1])))
    for corrupt_bytes in (
        valid_bytes[:-1],
        valid_bytes[:3],
        valid_bytes.replace(b"about", b"abort"),
    ):
        with pytest.raises(CorruptFileError):
            FrameReader(io.BytesIO(corrupt_bytes))


def test_empty_tables(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    vocab_path = vocabulary_path(BYTE_VOCABULARY)
    assert count_tokens(empty_df, vocab_path).isEmpty()
    write_tokens(empty_df, str(tmp_path), vocab_path, end_id=0)
    assert read_tokens(spark, str(tmp_path)).isEmpty()
