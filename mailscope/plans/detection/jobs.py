"""Jobs that match mail against the threat feed, raise alerts, and report on both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.operators import (
    attachments,
    feed,
    mail,
    matching,
    precise_matching,
    reports,
    sketches,
)
from mailscope.plans.chain import MailPipeline
from mailscope.plans.inputs import (
    make_indicator_reader,
    read_mail_and_indicators,
    read_indicators,
    make_table_reader,
)
from mailscope.schemas import MAIL_KEY
from mailscope.sources import exports
from mailscope.sources.batch_log import CompactingBatchLog
from mailscope.sources.inputs import read_table, read_tables
from mailscope.sources.parquet import replace_table
from mailscope.streaming import detection
from mailscope.streaming.backfill import Backfill
from mailscope.workspace import resolve_work_dir


def inbox_to_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline once, end to end, and return the new alerts.

    The stages are: poll and publish, ingest, upsert into the formatted and flattened tables, match
    and alert. A run interrupted at any stage is safe to retry and produces no duplicate alerts.
    """
    return MailPipeline(
        spark, data_dir, resolve_work_dir(spark, "inbox_to_alerts", work_dir)
    ).run_once()


def resolve_and_alert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline, resolving new short links first so that their targets are matched too.

    Links are resolved from recorded responses, and the results are persisted for later runs.
    """
    pipeline = MailPipeline(
        spark, data_dir, resolve_work_dir(spark, "resolve_and_alert", work_dir)
    )
    return pipeline.run_once(resolve_links=True)


def stream_inbox_to_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the pipeline on mail and feed streams, alerting once regardless of arrival order.

    Returns all alerts, each with one indicator. ``continuous.watch_exports`` runs the same streams
    continuously, with a default trigger interval of one minute.
    """
    job_dir = resolve_work_dir(spark, "stream_inbox_to_alerts", work_dir)
    pipeline = MailPipeline(spark, data_dir, job_dir)
    backfill = Backfill(spark, data_dir, job_dir)
    message_stream = backfill.in_order("mail_messages")
    feed_stream = backfill.in_order("threat_feed")

    def read_known_indicators() -> DataFrame:
        return feed.get_indicators(backfill.arrived("threat_feed"))

    for _ in backfill.steps():
        pipeline.start_streams(
            "backfill", message_stream, feed_stream, read_known_indicators
        )
    indicator = F.array_min("indicators").alias("indicator")
    return pipeline.alerts.read().select(*MAIL_KEY, "email_received_on", indicator)


def load_indicators(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the indicator table with the feed's phishing domains and return it."""
    path = f"{resolve_work_dir(spark, 'load_indicators', work_dir)}/indicators"
    return replace_table(
        feed.build_indicator_table(read_table(spark, data_dir, "threat_feed")), path
    )


def match_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link hosts and sender domains in stored mail that fall under a phishing domain."""
    return matching.find_matches(*read_mail_and_indicators(spark, data_dir))


def raise_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Log and return one alert for each matching message that has no existing alert."""
    pipeline = MailPipeline(
        spark, data_dir, resolve_work_dir(spark, "raise_alerts", work_dir)
    )
    return pipeline.raise_alerts(*read_mail_and_indicators(spark, data_dir))


def screen_raw_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw inbox messages that reference a phishing domain, along with their owners."""
    tables = read_tables(spark, data_dir, "mail_messages", "mailboxes", "redirects")
    return matching.screen_messages(*tables, read_indicators(spark, data_dir))


def exact_url_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links to the exact pages in the feed, for when a host-level match is too broad."""
    tables = read_tables(spark, data_dir, "formatted_mail", "threat_feed")
    return precise_matching.find_page_matches(*tables)


def ip_range_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links to literal IP addresses that match an address or range in the feed."""
    tables = read_tables(spark, data_dir, "formatted_mail", "threat_feed")
    return precise_matching.find_ip_matches(*tables)


def sender_address_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mail from addresses listed in the feed, such as accounts at a free mail provider."""
    tables = read_tables(spark, data_dir, "formatted_mail", "threat_feed")
    return precise_matching.find_sender_matches(*tables)


def attachment_hash_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mail with an attachment, at any nesting depth, whose SHA-256 is in either feed."""
    raw, lines = read_tables(spark, data_dir, "mail_messages", "export_lines")
    imported = exports.get_valid_messages(exports.parse_lines(lines))
    messages = imported.unionByName(raw, allowMissingColumns=True)
    return attachments.match_file_hashes(
        messages, _read_combined_feeds(spark, data_dir)
    )


def repaired_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored mail that matches only after normalizing defanged and domain|ip feed entries."""
    formatted = read_table(spark, data_dir, "formatted_mail")
    return feed.find_refanged_only_matches(
        formatted, _read_combined_feeds(spark, data_dir)
    )


def screen_hosts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a membership filter for the feed, and screen all link hosts using only that filter."""
    path = f"{resolve_work_dir(spark, 'screen_hosts', work_dir)}/indicator_summary"
    formatted, indicators = read_mail_and_indicators(spark, data_dir)
    membership_filter = replace_table(
        sketches.build_membership_filter(indicators), path
    )
    return sketches.screen_hosts(mail.get_distinct_hosts(formatted), membership_filter)


def feed_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed entry as unusable, malformed, overly broad, redundant or valid."""
    return feed.audit_entries(
        *read_tables(spark, data_dir, "threat_feed", "suffix_rules")
    )


def feed_provider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the phishing domains shared by each pair of providers, and who listed them first."""
    return feed.compute_provider_overlap(read_table(spark, data_dir, "threat_feed"))


def alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sent alerts with current matches to find missed, duplicate and unmatched alerts."""
    sent_alerts = read_table(spark, data_dir, "sent_alerts")
    return reports.alert_audit(*read_mail_and_indicators(spark, data_dir), sent_alerts)


def retro_hunt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phishing mail received before its domains were listed, with the detection delay."""
    return reports.retro_hunt(*read_mail_and_indicators(spark, data_dir))


def indicator_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how widely and when each phishing domain was seen, to report back to the feed."""
    return reports.summarize_indicator_sightings(
        *read_mail_and_indicators(spark, data_dir)
    )


def mailbox_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the monitored mailboxes by how much phishing mail they receive."""
    mailboxes = read_table(spark, data_dir, "mailboxes")
    return reports.compute_mailbox_exposure(
        *read_mail_and_indicators(spark, data_dir), mailboxes
    )


def daily_phishing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mail and phishing counts, with the trailing-week phishing rate."""
    return reports.compute_daily_trend(*read_mail_and_indicators(spark, data_dir))


def sender_domain_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender domain's reach and how often its mail links to phishing domains."""
    return reports.compute_sender_domain_reputation(
        *read_mail_and_indicators(spark, data_dir)
    )


def detection_vs_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate feed-based phishing detection against analyst verdicts."""
    verdicts = read_table(spark, data_dir, "mail_verdicts")
    return reports.evaluate_detection(
        *read_mail_and_indicators(spark, data_dir), verdicts
    )


def noisy_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delisting candidates: indicators that mostly match mail analysts labeled benign."""
    verdicts = read_table(spark, data_dir, "mail_verdicts")
    return reports.noisy_indicators(
        *read_mail_and_indicators(spark, data_dir), verdicts
    )


def stream_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Alert once per phishing message as its records are ingested, and return all alerts."""
    job_dir = resolve_work_dir(spark, "stream_alerts", work_dir)
    indicator_reader = make_indicator_reader(spark, data_dir)
    sent_alerts_reader = make_table_reader(spark, data_dir, "sent_alerts")
    alerts = CompactingBatchLog(
        spark, f"{job_dir}/landed_alerts", detection.LANDED_ALERTS_SCHEMA
    )
    backfill = Backfill(spark, data_dir, job_dir)
    landing_stream = backfill.in_order("landing_records")
    backfill.run(
        detection.start_alerting,
        landing_stream,
        indicator_reader,
        sent_alerts_reader,
        alerts,
    )
    return alerts.read()


def stream_feed_sweep(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rescan stored mail as feed entries arrive, and return each matching message once."""
    job_dir = resolve_work_dir(spark, "stream_feed_sweep", work_dir)
    mail_reader = make_table_reader(spark, data_dir, "formatted_mail")
    match_log = CompactingBatchLog(
        spark, f"{job_dir}/swept_mail", detection.SWEPT_MAIL_SCHEMA
    )
    backfill = Backfill(spark, data_dir, job_dir)
    feed_stream = backfill.in_order("threat_feed")
    backfill.run(detection.start_sweeping, feed_stream, mail_reader, match_log)
    return match_log.read()


def stream_mail_feed_matches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match the mail and feed streams regardless of arrival order, and return all matches."""
    job_dir = resolve_work_dir(spark, "stream_mail_feed_matches", work_dir)
    backfill = Backfill(spark, data_dir, job_dir)
    landing_stream = backfill.in_any_order("landing_records")
    feed_stream = backfill.in_any_order("threat_feed")
    path = f"{job_dir}/live_matches"
    backfill.run(detection.start_live_matching, landing_stream, feed_stream, path)
    return spark.read.schema(detection.LIVE_MATCHES_SCHEMA).parquet(path)


def _read_combined_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFrame.unionByName(
        *read_tables(spark, data_dir, "threat_feed", "partner_feed")
    )
