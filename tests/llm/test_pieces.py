"""Test the Viterbi encoder against the SentencePiece library and a brute-force search."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mailscope.llm import queries
from mailscope.llm.lattice import Lattice
from mailscope.llm.pieces import Codec, decode_ids, encode_documents
from mailscope.llm.subwords import vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, in_order, generate_text
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"aaeinst .-=\n\r1é漢😀\x00́",
    "  ",
    "the",
    "ing",
    "<s>",
    "\U0010ffff",
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return vocabulary_path(queries.PIECE_MODEL)


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-9, -1)),
    st.text("ab", max_size=10),
)
def test_viterbi_path_maximizes_score(multi_char_scores, text):
    scores = {"a": -4, "b": -5} | multi_char_scores

    def find_best_score(suffix: str) -> int:
        path_scores = [
            scores[p] + find_best_score(suffix[len(p) :])
            for p in scores
            if suffix.startswith(p)
        ]
        return max(path_scores, default=0)

    path = Lattice(scores, merges=False).best_pieces(text)
    assert "".join(path) == text and sum(map(scores.get, path)) == find_best_score(text)


def test_bpe_ids_match_sentencepiece(model_path):
    tokenizer = SentencePieceProcessor(model_path)
    codec = Codec(Path(model_path).read_bytes())

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
            min_size=1,
        )
    )
    def check_encode_and_decode(texts):
        ids = codec.encode(pa.array(texts))
        assert ids.to_pylist() == [tokenizer.encode(text) for text in texts]
        assert codec.decode(ids).to_pylist() == texts

    check_encode_and_decode()


def test_unigram_ids_match_sentencepiece(model_path):
    # Appended protobuf fields override earlier ones: use the unigram model with no dummy prefix.
    model_proto = (
        Path(model_path).read_bytes() + b"\x12\x02\x18\x01" + b"\x1a\x02\x18\x00"
    )
    tokenizer = SentencePieceProcessor(model_proto=model_proto)
    texts = generate_text(1, 500).split() + ["x😀\n漢"]
    assert Codec(model_proto).encode(pa.array(texts)).to_pylist() == list(
        map(tokenizer.encode, texts)
    )


def test_encodes_and_decodes_sample_and_edge_case_rows(spark, sample_dir, model_path):
    rows = (
        collect_sorted_rows(queries.read(spark, sample_dir), "doc_id", "text")
        + EDGE_CASE_ROWS
        + [(-1, "a▁b")]
    )
    tokenizer = SentencePieceProcessor(model_path)
    encoded_df = encode_documents(make_documents_df(spark, rows), model_path)
    decoded_df = encoded_df.withColumn("decoded", decode_ids(F.col("ids"), model_path))
    expected = [
        (doc_id, len(ids), ids, doc_id != -1, tokenizer.decode(ids))
        for doc_id, ids in (
            (doc_id, tokenizer.encode(text or "")) for doc_id, text in rows
        )
    ]
    assert collect_sorted_rows(decoded_df) == in_order(expected)


def test_handles_edge_case_ids_and_empty_tables(spark, model_path):
    rows = [(0, None), (1, []), (2, [1, 264, None, 2]), (3, [3 + 0xC3])]
    ids_df = spark.createDataFrame(rows, "n int, ids array<int>").coalesce(1)
    actual = collect_sorted_rows(
        ids_df.select("n", decode_ids(ids_df.ids, model_path).alias("text"))
    )
    assert [text for _, text in actual] == ["", "", "a", "�"]
    assert encode_documents(make_documents_df(spark, []), model_path).isEmpty()
