"""Test the attention model's numerics, its fit on held-out text, and the unigram baseline."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mailscope.llm import arrays, attention, language_model, queries
from mailscope.llm.attention import OVERLAP, STRIDE, WINDOW
from mailscope.llm.corpus import KEY, select_keyed_texts
from mailscope.llm.language_model import (
    BORDER,
    N_IDS,
    fit_language_model,
    tokenize_documents,
)
from mailscope.llm.subwords import vocabulary_path
from mailscope.llm.unigrams import UNIGRAM_SCORES_SQL, unigram_scores
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text, run_sql
from tests.support import collect_sorted_rows


def make_random_weights(n_inputs: int, n_classes: int) -> dict[str, np.ndarray]:
    weights = attention.init_weights(n_inputs, np.ones(n_classes), size=4)
    return {name: 6 * value for name, value in weights.items()}


def test_gradients_match_finite_differences(monkeypatch):
    def exact_exponential(bits: np.ndarray, _: float) -> np.ndarray:
        return np.exp((bits - attention.BITS_OF_ONE) / attention.BITS_PER_UNIT)

    monkeypatch.setattr(attention, "exponential", exact_exponential)
    rng = np.random.default_rng(1)
    weights = {
        name: value.astype(float) for name, value in make_random_weights(7, 5).items()
    }
    inputs = rng.integers(7, size=(3, WINDOW))
    classes = rng.integers(5, size=3 * STRIDE)
    loss_weights = rng.random(len(classes))

    def compute_loss(name: str, delta: np.ndarray) -> float:
        forward_pass = attention.ForwardPass(
            weights | {name: weights[name] + delta}, inputs
        )
        return -loss_weights @ np.log(forward_pass.probabilities(classes))

    for name, gradient in (
        attention.ForwardPass(weights, inputs).gradients(classes, loss_weights).items()
    ):
        delta = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


def test_predictions_sum_to_one_and_are_causal():
    weights = make_random_weights(7, 5)
    inputs = np.arange(WINDOW)[None] % 7
    perturbed_inputs = inputs.copy()
    perturbed_inputs[0, OVERLAP + 10] = 0

    def predict(window: np.ndarray) -> np.ndarray:
        forward_pass = attention.ForwardPass(weights, window)
        return np.array(
            [forward_pass.probabilities(np.full(STRIDE, c)) for c in range(5)]
        ).T

    before = predict(inputs)
    after = predict(perturbed_inputs)
    assert before.sum(axis=1) == pytest.approx(1, abs=1e-5)
    assert (before[:10] == after[:10]).all() and (before[10:] != after[10:]).any(
        axis=1
    ).all()


def test_each_token_is_scored_once_in_its_window():
    ids = np.arange(N_IDS)
    lexicon = language_model.Lexicon(ids % 7, ids % 5, -(ids % 3.0))
    model = language_model.LanguageModel(lexicon, make_random_weights(7, 5))

    def score_token_by_token(tokens: list[int]) -> float:
        padded_tokens = [BORDER] * (OVERLAP + 1) + tokens
        log_prob = 0.0
        for pos, target in enumerate([*tokens, BORDER]):
            context = padded_tokens[pos - pos % STRIDE : pos + OVERLAP + 1]
            window = np.pad(lexicon.rows[context], (0, WINDOW - len(context)))[None]
            classes = np.full(STRIDE, lexicon.classes[target])
            class_prob = attention.ForwardPass(model.weights, window).probabilities(
                classes
            )[pos % STRIDE]
            log_prob += np.log10(class_prob) + lexicon.log_shares[target]
        return log_prob

    sequences = [
        list(range(n, 2 * n))
        for n in (0, 1, STRIDE - 1, STRIDE, STRIDE + 1, 150 * STRIDE)
    ]
    actual = model.log_probabilities(
        pa.array([np.array(seq, "<u2").tobytes() for seq in sequences])
    )
    assert actual == pytest.approx(list(map(score_token_by_token, sequences)), rel=1e-4)


def test_context_improves_held_out_likelihood(spark, sample_dir):
    tokenized_df = tokenize_documents(
        queries.read(spark, sample_dir), vocabulary_path(queries.WORD_VOCABULARY)
    )
    model = fit_language_model(tokenized_df.filter(~queries.in_fold(7, 2)))
    held_out = (
        tokenized_df.filter(queries.in_fold(7, 2))
        .toArrow()["subwords"]
        .combine_chunks()
    )
    sequences = [
        np.frombuffer(packed_ids, "<u2") for packed_ids in held_out.to_pylist()
    ]
    counts = np.unique_counts(np.concatenate(sequences)).counts
    best_unigram_score = counts @ np.log10(counts / counts.sum())
    shuffled = pa.array(
        [np.random.default_rng(0).permutation(seq).tobytes() for seq in sequences]
    )
    scores = model.log_probabilities(held_out)
    assert scores.sum() > 0.9 * best_unigram_score
    assert (scores > model.log_probabilities(shuffled)).mean() > 0.95


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"ab\0é \t\r\x0e", "a" * 7])).map("".join), min_size=1
    )
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    hashes, offsets = arrays.word_hashes(pa.array(texts))
    words_per_text = [text.encode().split() for text in texts]
    all_words = sum(words_per_text, [])
    assert np.diff(offsets).tolist() == list(map(len, words_per_text))
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_unigram_scores_match_reference_sql(spark):
    rows = [(n, generate_text(n, n).upper()) for n in range(80)] + EDGE_CASE_ROWS[:6]
    docs_df = make_documents_df(spark, rows).withColumn(
        "held_out", queries.in_fold(7, 2)
    )
    scores_df = unigram_scores(
        docs_df, docs_df.filter(~F.col("held_out")), n_frequent=50
    )
    actual = collect_sorted_rows(
        select_keyed_texts(docs_df).join(scores_df, KEY).drop(*KEY, "text")
    )
    assert np.array(actual) == pytest.approx(
        np.array(run_sql(UNIGRAM_SCORES_SQL, docs_df)), rel=1e-9
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_row_gets_a_score(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    scored_rows = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert len(scored_rows) == len(rows)
    assert all(-np.inf < row.score < 0 and row.base_score < 0 for row in scored_rows)
    assert all(
        (r.n_tokens, r.n_subwords) == (1, 0)
        for r in scored_rows
        if r.doc_id in (9001, 9002)
    )
