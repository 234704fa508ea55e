"""Jobs that compute exact, streaming and sketch-based mail traffic metrics."""

from pyspark.sql import DataFrame, SparkSession

from mailscope.operators import bursts, profiles, sketches
from mailscope.sources.batch_log import CompactingBatchLog
from mailscope.sources.inputs import read_table
from mailscope.sources.keyed_table import KeyedTable
from mailscope.sources.parquet import replace_table
from mailscope.streaming import detection, traffic
from mailscope.streaming.backfill import Backfill
from mailscope.workspace import resolve_work_dir


def first_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each sender first emailed each mailbox and whether that message had links."""
    return profiles.find_first_contacts(read_table(spark, data_dir, "formatted_mail"))


def top_hosts_per_mailbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently linked hosts per mailbox as its baseline profile."""
    return profiles.get_top_hosts(read_table(spark, data_dir, "formatted_mail"))


def host_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in message volume per link host, an early sign of a campaign."""
    return profiles.detect_host_spikes(read_table(spark, data_dir, "formatted_mail"))


def approx_host_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct mailboxes and senders per link host."""
    return sketches.estimate_host_reach(read_table(spark, data_dir, "formatted_mail"))


def approx_weekly_urls(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store daily URL sketches and use them to estimate the distinct URL count per week."""
    path = (
        f"{resolve_work_dir(spark, 'approx_weekly_urls', work_dir)}/daily_url_sketches"
    )
    daily_sketches_df = sketches.build_daily_url_sketches(
        read_table(spark, data_dir, "formatted_mail")
    )
    return sketches.estimate_weekly_urls(replace_table(daily_sketches_df, path))


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mass-mailed URLs without keeping a count for every distinct URL."""
    return sketches.find_frequent_urls(read_table(spark, data_dir, "formatted_mail"))


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between a message's receipt and first ingestion."""
    return sketches.estimate_ingest_lag(read_table(spark, data_dir, "landing_records"))


def stream_hourly_hosts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain hourly message counts per link host from the landing stream and return them."""
    output_dir = resolve_work_dir(spark, "stream_hourly_hosts", work_dir)
    counts_table = KeyedTable(
        spark, f"{output_dir}/hourly_hosts", traffic.HOURLY_HOSTS, traffic.HOURLY_KEY
    )
    backfill = Backfill(spark, data_dir, output_dir)
    landing_stream = backfill.in_any_order("landing_records")
    backfill.run(traffic.start_counting_hosts, landing_stream, counts_table)
    return counts_table.read()


def stream_first_seen_hosts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Log and return the first streamed occurrence of each link host absent from stored mail."""
    output_dir = resolve_work_dir(spark, "stream_first_seen_hosts", work_dir)
    mail_df = read_table(spark, data_dir, "formatted_mail")
    new_hosts_log = CompactingBatchLog(
        spark, f"{output_dir}/new_hosts", detection.NEW_HOSTS_SCHEMA
    )
    backfill = Backfill(spark, data_dir, output_dir)
    landing_stream = backfill.in_order("landing_records")
    backfill.run(
        detection.start_announcing_hosts, landing_stream, mail_df, new_hosts_log
    )
    return new_hosts_log.read()


def stream_sender_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain and return a table of bursts in which one sender emailed several mailboxes."""
    output_dir = resolve_work_dir(spark, "stream_sender_bursts", work_dir)
    send_events_log = CompactingBatchLog(
        spark, f"{output_dir}/sendings", bursts.SEND_EVENTS_SCHEMA, sort_by=["day"]
    )
    bursts_table = KeyedTable(
        spark, f"{output_dir}/bursts", bursts.BURSTS_SCHEMA, bursts.SLOT_KEY
    )
    backfill = Backfill(spark, data_dir, output_dir)
    landing_stream = backfill.in_any_order("landing_records")
    backfill.run(
        traffic.start_finding_bursts, landing_stream, send_events_log, bursts_table
    )
    return bursts_table.read().drop("slot")
