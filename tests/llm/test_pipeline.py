"""End-to-end tests for the corpus pipeline. All personal data is synthetic."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from mailscope.llm.queries import PIECE_MODEL
from mailscope.llm.subwords import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    in_order,
    generate_text,
)
from tests.support import collect_sorted_rows


def run(spark, data_dir, rows, labels, benchmark_items) -> list[tuple]:
    tables = {
        "documents": make_documents_df(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for table_name, df in tables.items():
        df.write.parquet(f"{data_dir}/{table_name}.parquet")
    tokenizer = SentencePieceProcessor(vocabulary_path(PIECE_MODEL))
    encoded_rows = collect_sorted_rows(
        corpus_pipeline.run(spark, str(data_dir)), "doc_id", "ids"
    )
    return in_order(
        [(doc_id, tokenizer.decode(ids) if ids else "") for doc_id, ids in encoded_rows]
    )


def test_applies_all_stages_and_keeps_clean_rows(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 150)) for n in range(40)] + EDGE_CASE_ROWS
    benchmark_text = generate_text(99, 30)
    low_quality_rows = [
        (100 + n, generate_text(n + 100, 150).upper().replace(" ", "!! "))
        for n in range(20)
    ]
    duplicate_rows = [
        (200, clean_rows[3][1]),
        (201, apply_random_edits(clean_rows[4][1], 2, 1)),
    ]
    contaminated_row = (
        202,
        f"{generate_text(202, 200)} {benchmark_text} {generate_text(203, 50)}",
    )
    pii_row = (204, f"{generate_text(204, 200)} someone@mail.example")
    labels = [(n, 1) for n, _ in clean_rows[10:]] + [
        (n, 0) for n, _ in low_quality_rows[5:]
    ]
    actual = run(
        spark,
        tmp_path,
        [*clean_rows, *low_quality_rows, *duplicate_rows, contaminated_row, pii_row],
        labels,
        [(0, benchmark_text)],
    )
    expected_clean_rows = [(doc_id, text or "") for doc_id, text in set(clean_rows)]
    assert actual == in_order(
        [*expected_clean_rows, (204, f"{generate_text(204, 200)} [EMAIL]")]
    )


def test_empty_tables(spark, tmp_path):
    assert run(spark, tmp_path, [], [], []) == []
