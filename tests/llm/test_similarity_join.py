"""Test the prefix-tree similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailscope.llm import similarity_join
from mailscope.llm.prefix_tree import build_tree, find_similar_sets
from mailscope.llm.similarity_join import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    in_order,
    generate_text,
)
from tests.support import collect_sorted_rows

SETS_STRATEGY = st.lists(
    st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12
)


def is_similar(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_similarity_join(
    rows: list[tuple], width: int, percent: int
) -> list[tuple]:
    words_per_text = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        set(zip(*(w[i:] for i in range(min(width, len(w)))))) for w in words_per_text
    ]
    neighbors = [
        {
            j
            for j, other in enumerate(shingle_sets)
            if j != i and is_similar(shingles, other, percent)
        }
        for i, shingles in enumerate(shingle_sets)
    ]
    result = []
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while frontier := set().union(*(neighbors[j] for j in component)) - component:
            component |= frontier
        member_ids = [rows[j][0] for j in component if rows[j][0] is not None]
        result.append(
            (
                doc_id,
                len(shingle_sets[i]),
                min(member_ids, default=None),
                len(neighbors[i]),
            )
        )
    return in_order(result)


@settings(max_examples=300, deadline=None)
@given(SETS_STRATEGY, SETS_STRATEGY, st.sampled_from([30, 50, 80, 100]))
def test_prefix_tree_search_matches_brute_force(indexed_sets, probe_sets, percent):
    def to_arrays(sets):
        return [np.array(sorted(elements)) for elements in sets], np.array(
            list(map(len, sets))
        )

    sets, sizes = to_arrays(indexed_sets)
    actual = find_similar_sets(
        build_tree(sets, sizes), sizes, *to_arrays(probe_sets), percent
    )
    assert sorted((i, j) for i, matches in actual for j in matches) == [
        (i, j)
        for i, indexed_set in enumerate(indexed_sets)
        for j, probe_set in enumerate(probe_sets)
        if is_similar(indexed_set, probe_set, percent)
    ]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_groups_and_neighbor_counts_match_brute_force(
    spark, as_if_large, monkeypatch, width, percent
):
    monkeypatch.setattr(similarity_join, "_BLOCK_SHINGLES", 2_000)
    texts = [
        apply_random_edits(generate_text(1, 120), seed % 5, seed) for seed in range(70)
    ]
    texts += [
        generate_text(2, 80) + " " + generate_text(seed, seed) for seed in range(25)
    ]
    texts += [
        generate_text(3, 100),
        generate_text(3, 100).upper(),
        "WORD",
        "word word",
        "two Words",
        "Two words",
    ]
    words = generate_text(4, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 120, 4)]
    # Boundary cases: exactly at the similarity threshold, and one shingle below it.
    texts += [
        " ".join(map(str, range(n + width - 1))) for n in (100, percent, percent - 1)
    ]
    rows = (
        [(n * 37 % 211, text) for n, text in enumerate(texts)]
        + EDGE_CASE_ROWS
        + [(None, texts[0])]
    )
    groups_df = near_duplicate_groups(make_documents_df(spark, rows), width, percent)
    assert collect_sorted_rows(groups_df) == brute_force_similarity_join(
        rows, width, percent
    )


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 2, 1)),
        (None, text),
        (1, generate_text(2, 200)),
    ] + EDGE_CASE_ROWS
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == in_order(
        {*rows} - {(3, text), (None, text)}
    )


def test_large_groups_include_transitive_matches(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(similarity_join, "_BLOCK_SHINGLES", 1_000)
    words = generate_text(4, 400).split()
    sliding_windows = [
        " ".join(words[start : start + 120]) for start in range(0, 80, 8)
    ]
    cluster_centers = (
        sliding_windows[0],
        sliding_windows[2],
        sliding_windows[-1],
        generate_text(5, 120),
    )
    texts = sliding_windows + [
        apply_random_edits(text, seed % 6, seed)
        for text in cluster_centers
        for seed in range(60)
    ]
    rows = [(n * 37 % 503, text) for n, text in enumerate(texts)]
    representative_ids = {
        (component,) for _, _, component, _ in brute_force_similarity_join(rows, 5, 80)
    }
    assert collect_sorted_rows(
        drop_near_duplicates(make_documents_df(spark, rows)), "doc_id"
    ) == in_order(representative_ids)


@pytest.fixture
def n_joined(monkeypatch) -> list[int]:
    """Record the number of sets passed to each block join, using blocks of about ten sets."""
    original_join_pairs = similarity_join._join_pairs
    input_counts = []

    def spy_join_pairs(sets_df, percent):
        input_counts.append(sets_df.count())
        return original_join_pairs(sets_df, percent)

    monkeypatch.setattr(similarity_join, "_BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr(similarity_join, "_join_pairs", spy_join_pairs)
    return input_counts


def test_deduplicating_a_large_group_takes_linear_work(spark, n_joined):
    rows = [
        (seed, apply_random_edits(generate_text(1, 200), 1, seed))
        for seed in range(600)
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(make_documents_df(spark, rows)), "doc_id"
    ) == [(0,)]
    assert 0 < sum(n_joined) < 2 * len(rows)


def test_equivalent_sets_are_joined_once_and_keep_neighbor_counts(spark, n_joined):
    texts = [
        f"{generate_text(1, 100)} serial-{n} {generate_text(2, 100)}"
        for n in range(300)
    ]
    # Within each batch, texts differ only in their unique shingles but fall below the similarity
    # threshold. The first five match another document; the other five do not.
    for seed in (3, 4):
        unique_suffixes = (
            " ".join(f"own-{seed}-{n}-{word}" for word in range(8)) for n in range(5)
        )
        texts += [f"{generate_text(seed, 100)} {suffix}" for suffix in unique_suffixes]
    texts += [
        generate_text(3, 100),
        f"{generate_text(1, 100)} {generate_text(2, 100)}",
        texts[7],
        texts[302],
        texts[307],
    ]
    rows = list(enumerate(texts))
    assert collect_sorted_rows(
        near_duplicate_groups(make_documents_df(spark, rows), 3, 90)
    ) == brute_force_similarity_join(rows, 3, 90)
    assert 0 < sum(n_joined) < 10


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
