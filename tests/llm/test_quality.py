"""Test the quality classifier on held-out labels and the adaptive rules on low-quality text."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailscope.llm import quality_rules, queries
from mailscope.llm.passages import N_FEATURES
from mailscope.llm.quality_classifier import (
    GatedAttention,
    fit_quality_model,
    init_weights,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    in_order,
    generate_text,
    run_sql,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(0, 0.3, v.shape) for name, v in init_weights(rng).items()
    }
    features = rng.normal(size=(9, N_FEATURES))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 0.5])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        p = GatedAttention(
            weights | {name: weights[name] + delta}, features, offsets
        ).probability
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in (
        GatedAttention(weights, features, offsets).gradients(labels).items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


def test_predicts_held_out_labels(spark, sample_dir):
    labels_df = queries.read(spark, sample_dir, "labels")
    predictions_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.2


def test_attention_focuses_on_low_quality_passage(spark):
    def make_text(n: int) -> str:
        return (
            generate_text(n, 576)
            + " "
            + ("BUY!! NOW!! " * 32 if n % 2 else generate_text(999 + n, 64))
        )

    docs_df = make_documents_df(spark, [(n, make_text(n)) for n in range(120)])
    labels_df = spark.createDataFrame(
        [(n, 1 - n % 2) for n in range(100)], LABELS_SCHEMA
    )
    model = fit_quality_model(docs_df, labels_df, max_documents=90, max_passages=800)
    held_out_df = docs_df.filter("doc_id >= 100")
    scored_df = held_out_df.select(
        "doc_id", model.score("text"), model.attention("text")
    )
    for doc_id, score, attention_weights in scored_df.collect():
        assert (score < 0.5) == doc_id % 2 and sum(attention_weights) == pytest.approx(
            1, abs=1e-5
        )
        assert not doc_id % 2 or attention_weights[-1] > 0.5


@pytest.mark.parametrize(
    "rows, labels",
    [
        (
            EDGE_CASE_ROWS,
            [
                (9001, 0),
                (9006, 1),
                (9007, 1),
                (9007, 0),
                (None, 1),
                (9004, None),
                (5, 1),
            ],
        ),
        (EDGE_CASE_ROWS, []),
        ([], [(1, 1)]),
    ],
    ids=["odd", "unlabelled", "empty"],
)
def test_every_row_gets_a_probability(spark, rows, labels):
    docs_df = make_documents_df(spark, rows)
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    scores = [row[0] for row in docs_df.select(model.score("text")).collect()]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert labels or set(scores) == {0.5}


def test_text_counts_match_reference_sql(spark, sample_dir):
    rows = (
        collect_sorted_rows(queries.read(spark, sample_dir), "doc_id", "text")
        + EDGE_CASE_ROWS[:6]
    )
    rows += [
        (-1, "a " * 9),
        (-2, "x #\n \n \nx #\nx #\r\n"),
        (-3, "1 2 3 4 5 6 7 8 - " * 2 + "9"),
    ]
    docs_df = make_documents_df(spark, rows)
    actual = collect_sorted_rows(
        quality_rules.evaluate_quality_rules(docs_df), "doc_id", *COUNT_COLUMNS
    )
    assert actual == run_sql(quality_rules.TEXT_COUNTS_SQL, docs_df)
    assert [row[1:6] for row in actual[:3]] == [
        (19, 19, 0, 0, 18),
        (6, 6, 3, 1, 0),
        (9, 9, 0, 0, 9),
    ]


def test_thresholds_are_per_group_with_language_fallback(spark):
    def make_tabular_text(seed: int) -> str:
        return generate_text(seed, 100).replace(" ", " | ", 30)

    rows = [(n, generate_text(n, 100), "en", "news") for n in range(60)]
    rows += [(100 + n, make_tabular_text(n), None, "tables") for n in range(12)]
    rows += [
        (200, make_tabular_text(20), "en", "news"),
        (201, make_tabular_text(21), "en", None),
    ]
    rows += [
        (202, make_tabular_text(22), None, "rare"),
        (203, make_tabular_text(23), "xx", "tables"),
    ]
    rule_results_df = quality_rules.evaluate_quality_rules(
        make_documents_df(spark, rows), min_group=10
    )
    assert collect_sorted_rows(
        rule_results_df.filter("NOT kept"), "doc_id", "failed"
    ) == [(n, ["symbols"]) for n in (200, 201, 203)]


def test_rules_handle_edge_case_rows_and_empty_tables(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    filtered_df = quality_rules.filter_documents(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == in_order(
        EDGE_CASE_ROWS[5:11]
    )
    assert quality_rules.evaluate_quality_rules(make_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(
        quality_rules.evaluate_quality_rules(make_documents_df(spark, [(1, None)])),
        "kept",
    ) == [(False,)]
