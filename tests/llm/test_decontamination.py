"""Test the containment search against a brute-force comparison of all item-document pairs."""

import regex

from mailscope.llm import decontamination
from mailscope.llm.decontamination import drop_contaminated, find_leaks
from mailscope.scaling.joins import lookup
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    in_order,
    generate_text,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def extract_shingles(text: str | None) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return set(zip(*(words[i:] for i in range(min(5, len(words))))))


def test_find_leaks_matches_brute_force(spark, as_if_large):
    sizes = [5, 9, 14, 30, 70, 300]
    items = [(n, generate_text(500 + n, size)) for n, size in enumerate(sizes)]
    leaked_texts = [
        apply_random_edits(text, seed % 5, seed)
        for _, text in items
        for seed in range(15)
    ]
    leaked_texts += [
        items[3][1].upper(),
        *(" ".join(items[2][1].split()[:n]) for n in (12, 11)),
    ]
    rows = [
        (n, f"{generate_text(n, 9 * n)} {text} {generate_text(n + 200, 20)}")
        for n, text in enumerate(leaked_texts)
    ]
    rows += [*EDGE_CASE_ROWS, rows[0], (None, items[4][1])]
    items += [
        items[1],
        (None, generate_text(9006, 12_000)[-300:]),
        (7, None),
        (8, "?"),
        (9, "word"),
    ]

    shingled_items = [(item_id, extract_shingles(text)) for item_id, text in set(items)]
    expected = [
        (
            doc_id,
            item_id,
            len(item_set),
            len(item_set & doc_set),
            len(item_set & doc_set) / len(item_set),
        )
        for doc_id, doc_set in (
            (doc_id, extract_shingles(text)) for doc_id, text in set(rows)
        )
        for item_id, item_set in shingled_items
        if item_set and 5 * len(item_set & doc_set) >= 4 * len(item_set)
    ]
    actual = collect_sorted_rows(
        find_leaks(
            make_documents_df(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
        )
    )
    assert actual == in_order(expected)
    assert (91, 2, 10, 8, 0.8) in actual and all(row[0] != 92 for row in actual)


def test_shared_template_does_not_cause_join_explosion(spark, monkeypatch):
    template = generate_text(1, 30)
    join_row_counts = []
    items = [(n, f"{template} {generate_text(1_000 + n, 20)}") for n in range(200)] + [
        (200, template)
    ]
    rows = [(n, f"{generate_text(2_000 + n, 40)} {template}") for n in range(200)] + [
        (200, items[7][1])
    ]

    def spy_lookup(*args, **kwargs):
        joined_df = lookup(*args, **kwargs)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(decontamination, "lookup", spy_lookup)
    leaks_df = find_leaks(
        make_documents_df(spark, rows), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    expected = [(200, 7), *((doc_id, 200) for doc_id, _ in rows)]
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == sorted(expected)
    assert max(join_row_counts) < len(rows) * len(items) / 4


def test_drops_only_contaminated_rows(spark):
    item = generate_text(1, 25)
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{generate_text(2, 900)} {item}"),
            (1, "clean"),
            (None, item),
            *EDGE_CASE_ROWS,
        ],
    )
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame([(0, item)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == in_order(
        [(1, "clean"), *EDGE_CASE_ROWS]
    )


def test_empty_tables(spark):
    assert find_leaks(
        make_documents_df(spark, EDGE_CASE_ROWS),
        spark.createDataFrame([], ITEMS_SCHEMA),
    ).isEmpty()
    assert find_leaks(
        make_documents_df(spark, []), spark.createDataFrame([(0, "a b")], ITEMS_SCHEMA)
    ).isEmpty()
