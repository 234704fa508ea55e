"""Test model scores, clusters and themes against held-out labels and synthetic patterns."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailscope.models import anomalies, scoring, themes
from mailscope.models.sender_clusters import METRIC_COLUMNS, cluster_senders
from mailscope.operators.mail import get_latest_labels as latest_labels
from mailscope.plans.learning import jobs
from mailscope.schemas import MAIL_KEY
from mailscope.sources.inputs import read_tables
from tests.builders import (
    make_input_df,
    make_landing_rows,
    make_message,
    make_formatted_mail,
    make_verdict,
)
from tests.support import assert_same_rows, collect_sorted_rows, run_reference_sql


def compute_held_out_auc(scores_df):
    """Return the held-out ROC AUC: the probability that a positive row outscores a negative one."""
    held_out_pdf = scores_df.where("held_out").toPandas()
    is_positive = held_out_pdf.label.astype(bool)
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    assert min(n_positive, n_negative) >= 100
    rank_sum = held_out_pdf.score.rank()[is_positive].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


@pytest.mark.parametrize(
    "job", [jobs.phishing_mail_scores, jobs.lure_text_scores, jobs.host_name_scores]
)
def test_held_out_auc_meets_threshold(spark, data_root, job):
    assert compute_held_out_auc(job(spark, f"{data_root}/sf0.1")) >= 0.9


@pytest.mark.parametrize(
    ("job", "labels"),
    [
        (jobs.phishing_mail_scores, "stored_mail_labels"),
        (jobs.lure_text_scores, "message_labels"),
        (jobs.host_name_scores, "host_labels"),
    ],
)
def test_every_row_has_expected_label_and_valid_score(spark, any_dir, job, labels):
    scores = job(spark, any_dir).toArrow()
    assert_same_rows(scores.drop_columns("score"), run_reference_sql(labels, any_dir))
    assert all(0 <= score <= 1 for score in scores["score"].to_pylist())


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir):
    mail_df, verdicts_df = read_tables(
        spark, sample_dir, "formatted_mail", "mail_verdicts"
    )
    is_held_out = F.col("reviewed_at") >= "2024-03-08"
    flipped_df = verdicts_df.withColumn(
        "is_phishing", F.col("is_phishing") != is_held_out
    )
    scores = [
        collect_sorted_rows(scoring.score_mail(mail_df, labels_df, "2024-03-08"))
        for labels_df in (verdicts_df, flipped_df)
    ]
    assert [row[2] for row in scores[0]] != [row[2] for row in scores[1]]
    assert [row[4] for row in scores[0]] == pytest.approx(
        [row[4] for row in scores[1]], abs=1e-9
    )


def test_single_class_training_set_gives_neutral_scores(spark):
    mail_df = make_input_df(
        spark,
        "formatted_mail",
        [make_formatted_mail("a", "x.example"), make_formatted_mail("b")],
    )
    verdicts_df = make_input_df(
        spark,
        "mail_verdicts",
        [make_verdict("a", True), make_verdict("b", False, 9_000)],
    )
    assert collect_sorted_rows(
        scoring.score_mail(mail_df, verdicts_df, "2024-03-11"), "score"
    ) == [(0.5,), (0.5,)]


def test_sender_counts_match_reference_sql(spark, any_dir):
    clusters = jobs.sender_clusters(spark, any_dir).toArrow()
    assert_same_rows(
        clusters.drop_columns("cluster_no"),
        run_reference_sql("sender_profiles", any_dir),
    )
    assert set(clusters["cluster_no"].to_pylist()) <= set(range(5))


def test_sender_clusters_are_compact_converged_and_ordered(spark, sample_dir):
    senders_pdf = jobs.sender_clusters(spark, sample_dir).toPandas()
    points = np.log1p(senders_pdf[METRIC_COLUMNS].to_numpy())
    cluster_ids = senders_pdf.cluster_no.to_numpy()
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    nearest_ids = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.35 * len(
        points
    ) * points.var(axis=0).sum()
    assert (nearest_ids == cluster_ids).mean() >= 0.95
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


def test_senders_with_identical_features_share_a_cluster(spark):
    mail_df = make_input_df(
        spark,
        "formatted_mail",
        [make_formatted_mail(name, sender=f"{name}@x.test") for name in "abc"],
    )
    assert collect_sorted_rows(cluster_senders(mail_df), "cluster_no") == [(0,)] * 3


def test_each_unusual_feature_increases_anomaly_score(spark):
    night_timestamp = "2024-04-01 23:00:00"
    history = [make_formatted_mail(f"old-{n}", "shop.example") for n in range(20)]
    history += [
        make_formatted_mail(f"far-{n}", "club.example", source_mail="other")
        for n in range(20)
    ]
    landing_rows = make_landing_rows(
        make_formatted_mail("old-1", "redelivered.example"),
        make_formatted_mail("1 usual", "SHOP.example."),
        make_formatted_mail("2 host known elsewhere", "shop.example", "club.example"),
        make_formatted_mail("3 unknown host", "odd.example"),
        make_formatted_mail("4 and sender", "odd.example", sender="eve@odd.example"),
        make_formatted_mail(
            "5 and hour",
            "odd.example",
            sender="eve@odd.example",
            email_received_on=night_timestamp,
        ),
        {"id": "0 says nothing", "source_mail": "newcomer"},
        "not json",
    )
    scored_df = anomalies.score_new_mail(
        make_input_df(spark, "formatted_mail", history * 2),
        make_input_df(spark, "landing_records", landing_rows),
    )
    rows = scored_df.orderBy("id").collect()
    scores = [row.anomaly_score for row in rows]
    assert scores == sorted(set(scores)) and scores[0] == 0
    assert [row.n_new_hosts for row in rows] == [0, 0, 1, 1, 1, 1]
    assert [row.is_new_sender for row in rows] == [False] * 4 + [True] * 2
    assert rows[3].host_surprise == pytest.approx(
        -math.log2((0 + 10 * 1 / 41) / (20 + 10))
    )


def test_anomaly_score_correlates_with_phishing(spark, data_root):
    (verdicts_df,) = read_tables(spark, f"{data_root}/sf0.1", "landed_verdicts")
    scored_df = jobs.mailbox_anomalies(spark, f"{data_root}/sf0.1")
    labeled_df = scored_df.join(latest_labels(verdicts_df), MAIL_KEY).withColumn(
        "held_out", F.lit(True)
    )
    assert (
        compute_held_out_auc(labeled_df.withColumnRenamed("anomaly_score", "score"))
        > 0.6
    )


@pytest.mark.parametrize("job", [jobs.mailbox_anomalies, jobs.lure_themes])
def test_output_has_unique_mail_keys_and_no_nulls(spark, any_dir, job):
    rows = job(spark, any_dir).collect()
    assert len({(row.source_mail, row.id) for row in rows}) == len(rows)
    assert all(value is not None for row in rows for value in row)


def test_recovers_synthetic_themes_mixed_with_benign_text(spark):
    # The phishing lures are synthetic test data.
    rng = random.Random(2)
    benign_texts = [
        "The agenda is ready.",
        "Lunch is at noon.",
        "See the photos.",
        "Call me later.",
    ]
    lures = {
        "parcel": "Your parcel waits, act now.",
        "refund": "Your refund waits, act now.",
        "password": "Your password waits, act now.",
        "other": "",
        "harmless": "",
    }
    id_topic_pairs = [(f"{topic} {n}", topic) for topic in lures for n in range(40)]
    messages = [
        make_message(mail_id, f"{rng.choice(benign_texts)} {lures[topic]}")
        for mail_id, topic in id_topic_pairs
    ]
    verdicts = [
        make_verdict(mail_id, topic != "harmless") for mail_id, topic in id_topic_pairs
    ]
    themes_df = themes.cluster_phishing_themes(
        make_input_df(spark, "mail_messages", messages),
        make_input_df(spark, "mail_verdicts", verdicts),
        n_themes=3,
    )
    assert collect_sorted_rows(themes_df, "id", "theme") == sorted(
        pair for pair in id_topic_pairs if pair[1] != "harmless"
    )


def test_recovers_theme_despite_thousands_of_more_frequent_terms(spark):
    # The phishing lures are synthetic test data.
    padding = " ".join(
        "x" + "".join(letters) for letters in product("abcdefghijklmn", repeat=3)
    )
    texts = [padding] * 12 + ["parcel customs"] * 10 + ["The agenda is ready."] * 10
    messages = [make_message(f"{n:02}", text) for n, text in enumerate(texts)]
    verdicts = [make_verdict(f"{n:02}", n < 22) for n in range(len(texts))]
    themes_df = themes.cluster_phishing_themes(
        make_input_df(spark, "mail_messages", messages),
        make_input_df(spark, "mail_verdicts", verdicts),
        n_themes=2,
    )
    assert [
        theme for _, theme in collect_sorted_rows(themes_df, "id", "theme")[12:]
    ] == ["customs, parcel"] * 10
