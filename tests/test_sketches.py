"""Test that approximate jobs stay within their error bounds relative to exact counts."""

import bisect
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from mailscope.operators import sketches
from mailscope.plans.detection.jobs import screen_hosts
from mailscope.plans.traffic import jobs
from mailscope.sources.parquet import replace_table
from tests.support import matches_indicator, load_indicator_domains, run_reference_sql


def load_stored_mail(data_dir):
    return run_reference_sql("stored_mail", data_dir).to_pylist()


def drop_nulls(items):
    return [item for item in items or [] if item is not None]


def get_dir_size_bytes(directory):
    return sum(file.stat().st_size for file in directory.rglob("*") if file.is_file())


def test_approx_host_reach_is_within_error_bounds(spark, any_dir):
    mailboxes_by_host = defaultdict(set)
    senders_by_host = defaultdict(set)
    for row in load_stored_mail(any_dir):
        for host in drop_nulls(row["list_url_domains"]):
            mailboxes_by_host[host].add(row["source_mail"])
            senders_by_host[host].update(drop_nulls([row["sender"]]))

    estimates = jobs.approx_host_reach(spark, any_dir).collect()
    assert sorted(row.host for row in estimates) == sorted(mailboxes_by_host)
    for host, est_mailboxes, est_senders in estimates:
        assert est_mailboxes == pytest.approx(
            len(mailboxes_by_host[host]), rel=0.05, abs=2
        )
        assert est_senders == pytest.approx(len(senders_by_host[host]), rel=0.05, abs=2)


def test_approx_weekly_urls_is_within_error_bounds(spark, any_dir):
    urls_by_day = defaultdict(set)
    for row in load_stored_mail(any_dir):
        if row["received"]:
            urls_by_day[row["received"].date()].update(drop_nulls(row["list_urls"]))

    estimates = jobs.approx_weekly_urls(spark, any_dir).collect()
    assert sorted(row.received_day for row in estimates) == sorted(urls_by_day)
    for day, est_day_urls, est_week_urls in estimates:
        week_urls = set().union(
            *(urls_by_day.get(day - timedelta(offset), ()) for offset in range(7))
        )
        assert est_day_urls == pytest.approx(len(urls_by_day[day]), rel=0.06, abs=2)
        assert est_week_urls == pytest.approx(len(week_urls), rel=0.06, abs=2)


def test_daily_sketch_has_bounded_size_and_handles_days_without_urls(spark):
    has_urls = F.col("id") > 0
    mail_df = spark.range(300_001).select(
        F.when(has_urls, "2024-01-01 10:00:00").otherwise("2024-02-01 10:00:00"),
        F.when(has_urls, F.array(F.col("id").cast("string"))),
    )
    daily_sketches_df = sketches.build_daily_url_sketches(
        mail_df.toDF("email_received_on", "list_urls")
    )
    assert all(len(row.sketch) < 9_000 for row in daily_sketches_df.collect())
    populated_day, empty_day = sorted(
        sketches.estimate_weekly_urls(daily_sketches_df).collect()
    )
    assert populated_day[1:] == pytest.approx((300_000, 300_000), rel=0.06)
    assert empty_day[1:] == (0, 0)


def assert_frequent_urls(estimates, exact_counts):
    total = exact_counts.total()
    assert {url for url, count in exact_counts.items() if count * 1000 >= total} <= {
        r.url for r in estimates
    }
    for url, est_count, n_total in estimates:
        assert n_total == total
        assert (
            exact_counts[url] * 2000
            >= total
            >= abs(est_count - exact_counts[url]) * 2000
        )


def test_approx_frequent_urls_is_within_error_bounds(spark, any_dir):
    exact_counts = Counter(
        url for row in load_stored_mail(any_dir) for url in drop_nulls(row["list_urls"])
    )
    assert_frequent_urls(
        jobs.approx_frequent_urls(spark, any_dir).collect(), exact_counts
    )


def test_finds_frequent_urls_when_cardinality_exceeds_sketch_capacity(spark):
    frequent_url = F.floor(F.pow(1e4, F.pmod(F.hash("id"), F.lit(9973)) / 9973)).cast(
        "string"
    )
    unique_url = F.concat(F.lit("once-"), "id")
    mail_df = spark.range(0, 300_000, 1, 8).select(
        F.array(frequent_url, unique_url).alias("list_urls")
    )
    exact_counts = Counter(
        mail_df.toArrow()["list_urls"].combine_chunks().flatten().to_pylist()
    )
    estimates = sketches.find_frequent_urls(mail_df).collect()
    assert len(estimates) > 40
    assert_frequent_urls(estimates, exact_counts)


def test_approx_ingest_lag_is_within_rank_error_bounds(spark, any_dir):
    records = run_reference_sql("landed_records", any_dir).select(
        ["id", "seq", "loaded_at", "received"]
    )
    first_record_by_id = {
        row["id"]: row for row in records.sort_by([("seq", "descending")]).to_pylist()
    }
    lags_by_day = defaultdict(list)
    for row in first_record_by_id.values():
        if row["received"]:
            lag = row["loaded_at"] - row["received"] + timedelta(hours=5.5)
            bisect.insort(
                lags_by_day[row["loaded_at"].date()], lag // timedelta(seconds=1)
            )

    estimates = jobs.approx_ingest_lag(spark, any_dir).collect()
    assert sorted(row.load_day for row in estimates) == sorted(lags_by_day)
    for day, n_mails, *percentiles in estimates:
        assert n_mails == len(lags_by_day[day])
        rank_tolerance = n_mails / 200 + 1
        for quantile, lag in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = lags_by_day[day].index(lag) + 1
            max_rank = bisect.bisect_right(lags_by_day[day], lag)
            assert (
                min_rank - rank_tolerance
                <= quantile * n_mails
                <= max_rank + rank_tolerance
            )


def test_host_screening_has_no_false_negatives(spark, any_dir, tmp_path):
    indicators = load_indicator_domains(any_dir)
    hosts = {
        host
        for row in load_stored_mail(any_dir)
        for host in drop_nulls(row["list_url_domains"])
    }
    listed = {host for host in hosts if matches_indicator(host, indicators)}

    screened = screen_hosts(spark, any_dir, str(tmp_path)).collect()
    flagged = {row.host for row in screened if row.maybe_listed}
    assert sorted(row.host for row in screened) == sorted(hosts)
    assert listed <= flagged and len(flagged - listed) <= len(hosts - listed) / 100
    assert get_dir_size_bytes(tmp_path) <= 4 * len(indicators) + 4096


def test_membership_filter_for_large_feed_is_compact_with_few_false_positives(
    spark, tmp_path
):
    def make_domains_df(start, stop, prefix=""):
        return spark.range(start, stop).select(
            F.format_string(f"{prefix}site%d.example", "id")
        )

    filter_df = sketches.build_membership_filter(
        make_domains_df(0, 200_000).toDF("indicator")
    )
    stored_filter_df = replace_table(filter_df, str(tmp_path))
    hosts_df = make_domains_df(199_000, 299_000, "www.").toDF("host")
    assert (
        1_000
        <= sketches.screen_hosts(hosts_df, stored_filter_df)
        .filter("maybe_listed")
        .count()
        < 1_020
    )
    assert get_dir_size_bytes(tmp_path) <= 4 * 200_000
