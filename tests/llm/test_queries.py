"""Test the jobs' output columns and checksums on the sample corpus against Python references."""

import re
from hashlib import sha256
from itertools import accumulate
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from mailscope.llm import queries
from mailscope.llm.subwords import vocabulary_path
from tests.llm import test_repeats, test_similarity_join
from tests.llm.test_personal_data import REFERENCE_RULES, find_reference_spans
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def rows(spark, data_dir) -> list[tuple]:
    return collect_sorted_rows(
        queries.read(spark, data_dir).fillna(""), "doc_id", "text"
    )


def test_personal_data_spans(spark, data_dir, rows):
    actual = collect_sorted_rows(queries.personal_data_spans(spark, data_dir))
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in find_reference_spans(text)
        )
        counts = map(serialized_spans.count, REFERENCE_RULES)
        assert row[:6] == (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        assert set(re.findall("[^,]+", serialized_spans)) <= set(row[6].split(","))


def test_similar_documents(spark, data_dir, rows):
    actual = collect_sorted_rows(queries.similar_documents(spark, data_dir))
    assert actual == test_similarity_join.brute_force_similarity_join(
        rows, width=3, percent=90
    )


def test_document_token_counts(spark, data_dir, rows):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_VOCABULARY))
    expected_counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in rows
    ]
    actual = collect_sorted_rows(
        queries.document_token_counts(spark, data_dir).drop("n_chunks")
    )
    assert actual == [(*row, row[-1] > 2_048) for row in expected_counts]


def test_token_file_index(spark, data_dir, rows):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.BYTE_VOCABULARY))
    sequences = [np.array(tokenizer.encode(text).ids + [0], "<u4") for _, text in rows]
    offsets = accumulate(map(len, sequences), initial=0)
    assert collect_sorted_rows(queries.token_file_index(spark, data_dir)) == [
        (row[0], offset, len(ids), crc32(ids))
        for row, offset, ids in zip(rows, offsets, sequences)
    ]


def test_repeated_passages(spark, data_dir, rows):
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped_bytes),
            len(spans),
            sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped_bytes in test_repeats.brute_force_repeats(
            rows, 200, keep_first=False
        )
    ]
