"""Approximate reports built on mergeable sketches, for when exact aggregation is too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions import times
from mailscope.functions.domains import canonical_host
from mailscope.functions.senders import sender_key
from mailscope.operators import mail
from mailscope.operators.landing import parse_records
from mailscope.operators.matching import explode_parent_domains
from mailscope.scaling.heavy_hitters import find_frequent_items
from mailscope.scaling.joins import lookup

# HyperLogLog with 2**13 registers: a standard error near 1.1% in at most about 4 KB.
HLL_PRECISION = 13

LAG_PERCENTILES = (50, 90, 99)
_PERCENTILE_ACCURACY = 2_000

# 64 three-byte fingerprints per bucket give a false positive rate of about 1 in 90,000.
_FINGERPRINT_BYTES = 3
_FINGERPRINTS_PER_BUCKET = 64
_BUCKETS_PER_FILE = 500_000


def estimate_host_reach(formatted: DataFrame) -> DataFrame:
    """Estimate the number of distinct mailboxes and senders for each link host."""

    def approx_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_PRECISION))

    mail_hosts = mail.explode_hosts(
        formatted.withColumn("sender", sender_key(F.col("email_address")))
    )
    return mail_hosts.groupBy("host").agg(
        approx_distinct("source_mail").alias("est_mailboxes"),
        approx_distinct("sender").alias("est_senders"),
    )


def build_daily_url_sketches(formatted: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the distinct URLs for each day that has mail."""
    day = times.parse_day(F.col("email_received_on")).alias("received_day")
    return (
        formatted.select(day, "list_urls")
        .dropna(subset="received_day")
        .select("received_day", F.explode_outer("list_urls").alias("url"))
        .groupBy("received_day")
        .agg(F.hll_sketch_agg("url", HLL_PRECISION).alias("sketch"))
    )


def estimate_weekly_urls(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing-week distinct URLs from ``build_daily_url_sketches`` output."""
    day = F.col("day")
    week_end = F.col("received_day")
    return (
        sketches.withColumnRenamed("received_day", "day")
        .withColumn("received_day", F.explode(times.trailing_week_ends(day)))
        .groupBy(week_end)
        .agg(
            F.max(F.when(day == week_end, F.hll_sketch_estimate("sketch"))).alias(
                "est_day_urls"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_week_urls"),
        )
        .dropna(subset="est_day_urls")
    )


def find_frequent_urls(formatted: DataFrame, one_in: int = 1_000) -> DataFrame:
    """Return all URLs with a frequency of at least ``1 / one_in``, and none below half of that."""
    counts = find_frequent_items(mail.explode_urls(formatted), F.col("url"), 2 * one_in)
    return counts.filter(
        F.col("est_count") * one_in >= F.col("n_total")
    ).withColumnRenamed("item", "url")


def estimate_ingest_lag(landing: DataFrame) -> DataFrame:
    """Estimate percentiles of the lag from receipt to first load, in seconds, per load day."""
    received_at = times.to_utc(times.parse_time(F.col("email_received_on")))
    first_loads = (
        parse_records(landing, ["email_received_on"])
        .withColumn("lag", times.seconds_between(received_at, F.col("loaded_at")))
        .groupBy("id")
        .agg(
            F.min_by("loaded_at", "seq").cast("date").alias("load_day"),
            F.min_by("lag", "seq").alias("lag"),
        )
    )
    quantiles = [percent / 100 for percent in LAG_PERCENTILES]
    lags = F.percentile_approx("lag", quantiles, _PERCENTILE_ACCURACY)
    percentiles = (
        lags[i].alias(f"p{percent}_seconds")
        for i, percent in enumerate(LAG_PERCENTILES)
    )
    return (
        first_loads.dropna(subset="lag")
        .groupBy("load_day")
        .agg(F.count("*").alias("n_mails"), *percentiles)
    )


def build_membership_filter(indicators: DataFrame) -> DataFrame:
    """Build an approximate membership filter that uses just over three bytes per indicator.

    Indicators are hashed into buckets, with one row of concatenated fingerprints per bucket. The
    filter is a table, so it is built in parallel and can still be joined if too large to broadcast.
    """
    n_buckets = indicators.count() // _FINGERPRINTS_PER_BUCKET + 1
    return (
        indicators.select(_bucket(n_buckets), _fingerprint())
        .groupBy("bucket")
        .agg(
            F.unhex(F.concat_ws("", F.collect_set("fingerprint"))).alias("fingerprints")
        )
        .withColumn("n_buckets", F.lit(n_buckets).cast("long"))
        .repartition(n_buckets // _BUCKETS_PER_FILE + 1, "bucket")
    )


def screen_hosts(hosts: DataFrame, membership_filter: DataFrame) -> DataFrame:
    """Return ``(host, maybe_listed)``, with no false negatives and rare false positives."""
    first_row = membership_filter.select("n_buckets").first()
    probes = explode_parent_domains(
        hosts.withColumn("name", canonical_host(F.col("host"))), "name"
    )
    probes = probes.select(
        "host", _bucket(first_row[0] if first_row else 1), _fingerprint()
    )
    is_present = F.contains("fingerprints", F.unhex("fingerprint"))
    return (
        lookup(
            probes, membership_filter.drop("n_buckets"), ["bucket"], "left", costly=True
        )
        .groupBy("host")
        .agg((F.count_if(is_present) > 0).alias("maybe_listed"))
    )


def _bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("indicator"), F.lit(n_buckets)).alias("bucket")


def _fingerprint() -> Column:
    return F.left(F.md5("indicator"), F.lit(2 * _FINGERPRINT_BYTES)).alias(
        "fingerprint"
    )
