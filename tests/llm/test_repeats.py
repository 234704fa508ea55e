"""Test suffix sorting, longest previous factors and substring deduplication against brute force."""

from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailscope.llm import minimizers
from mailscope.llm.repeats import remove_repeats
from mailscope.llm.suffix_array import longest_previous_factors, sort_suffixes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    in_order,
    generate_text,
)
from tests.support import collect_sorted_rows


def brute_force_repeats(
    rows: list[tuple], length: int, keep_first: bool
) -> list[tuple]:
    def extract_ngrams(content: bytes) -> list[bytes]:
        return [content[pos : pos + length] for pos in range(len(content) - length + 1)]

    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0]))
    counts = Counter(
        ngram for _, text in distinct_rows for ngram in extract_ngrams(text)
    )
    seen = set()
    results = {}
    for doc_id, content in distinct_rows:
        repeat_mask = np.zeros(len(content), bool)
        for pos, ngram in enumerate(extract_ngrams(content)):
            if ngram in seen if keep_first else counts[ngram] > 1:
                repeat_mask[pos : pos + length] = True
            seen.add(ngram)
        runs = (
            list(run)
            for is_repeat, run in groupby(range(len(repeat_mask)), repeat_mask.item)
            if is_repeat
        )
        deduped_bytes = np.frombuffer(content, np.uint8)[~repeat_mask].tobytes()
        results[doc_id, content] = (
            doc_id,
            len(content),
            [(r[0], r[-1] + 1) for r in runs],
            deduped_bytes,
        )
    return in_order([results[row] for row in rows])


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 20]), min_size=1, max_size=14
    )
)
def test_longest_previous_factors(parts):
    depth, n = 60, len(b"".join(parts))
    text = b"".join(parts) + bytes(range(1, depth))
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(n), np.zeros(n), depth
    )
    suffixes = [text[pos : pos + depth] for pos in range(n)]
    assert [suffixes[pos] for pos in suffix_array] == sorted(suffixes)
    assert longest_previous_factors(suffix_array, lcp).tolist() == [
        max(
            (
                len(commonprefix([suffixes[pos], other]))
                for other in set(suffixes[:pos])
            ),
            default=0,
        )
        for pos in suffix_array
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1), st.integers(1, 9))
def test_suffixes_are_assigned_once_and_equal_suffixes_share_a_bucket(
    texts, minimizer_length
):
    length, assigned_positions, buckets = 9, [], {}
    for row, start, n, _, bucket in zip(
        *minimizers.split_into_fragments(pa.array(texts), length, minimizer_length)
    ):
        for pos in range(start, start + n):
            assigned_positions.append((row, pos))
            assert buckets.setdefault(texts[row][pos : pos + length], bucket) == bucket
    assert assigned_positions == [
        (i, pos) for i, t in enumerate(texts) for pos in range(len(t) - length + 1)
    ]


@pytest.mark.parametrize(
    "keep_first, bucket_suffixes", [(True, 300), (False, 300), (False, 2**19)]
)
def test_removes_repeated_passages(spark, keep_first, bucket_suffixes):
    passage = generate_text(1, 90)
    min_repeat = "".join(f"{n:04}" for n in range(50))
    texts = [
        f"{generate_text(seed, seed)} {passage} {generate_text(99 + seed, 30)}"
        for seed in range(2, 30)
    ]
    texts += [
        apply_random_edits(generate_text(50, 500), seed, seed) for seed in range(6)
    ]
    texts += [
        f"<{min_repeat}>",
        f"[{min_repeat}]",
        f"({min_repeat[1:]})",
        min_repeat[:120],
        min_repeat[120:],
    ]
    texts += [
        f"é{min_repeat[::-1]}é",
        f"ĩ{min_repeat[::-1]}è",
        "xy" * 101,
        "z" * 200,
        generate_text(51, 70) * 3,
    ]
    rows = (
        [(n * 37 % 101, text) for n, text in enumerate(texts)]
        + EDGE_CASE_ROWS
        + [(None, passage)]
    )
    deduped_df = remove_repeats(
        make_documents_df(spark, rows), 200, keep_first, bucket_suffixes
    )
    assert collect_sorted_rows(deduped_df) == brute_force_repeats(rows, 200, keep_first)


def test_merges_adjacent_spans(spark):
    rows = [(1, "abc-def"), (2, "abcdef"), (3, "def+abc")]
    assert collect_sorted_rows(
        remove_repeats(make_documents_df(spark, rows), length=3)
    ) == [
        (1, 7, [], b"abc-def"),
        (2, 6, [(0, 6)], b""),
        (3, 7, [(0, 3), (4, 7)], b"+"),
    ]


def test_empty_table(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()
