"""Jobs that process inbox listings and raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions import wire
from mailscope.operators import (
    landing,
    links,
    listing,
    messages,
    reconciliation,
    records,
)
from mailscope.plans.chain import MailPipeline
from mailscope.plans.inputs import make_table_reader
from mailscope.schemas import MAIL_KEY
from mailscope.sources import exports
from mailscope.sources.inputs import read_suffixes, read_table, read_tables
from mailscope.sources.parquet import replace_table
from mailscope.streaming.backfill import Backfill
from mailscope.streaming.ingest import start_publishing
from mailscope.workspace import materialize, scratch_scope, resolve_work_dir


def inbox_to_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Poll the monitored inboxes once, then publish and return the records."""
    pipeline = MailPipeline(
        spark, data_dir, resolve_work_dir(spark, "inbox_to_topic", work_dir)
    )
    with scratch_scope(spark):
        published = pipeline.topic.publish(pipeline.poll())
    return _parse_published_values(pipeline.topic.read(published))


def stream_inbox_to_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish inbox mail as it is fetched, each row exactly once, and return all records."""
    job_dir = resolve_work_dir(spark, "stream_inbox_to_topic", work_dir)
    pipeline = MailPipeline(spark, data_dir, job_dir)
    backfill = Backfill(spark, data_dir, job_dir)
    mailbox_reader = make_table_reader(spark, data_dir, "mailboxes")
    lookups = (mailbox_reader, pipeline.redirects, read_suffixes(spark, data_dir))
    message_stream = backfill.in_any_order("mail_messages")
    backfill.run(
        start_publishing, message_stream, *lookups, pipeline.topic, pipeline.quarantine
    )
    return _parse_published_values(pipeline.topic.read())


def scan_mailbox_exports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the messages as JSON files, and list the monitored inbox mail in those files."""
    path = f"{resolve_work_dir(spark, 'scan_mailbox_exports', work_dir)}/exports"
    raw, mailboxes = read_tables(spark, data_dir, "mail_messages", "mailboxes")
    exports.write_exports(raw, path)
    return messages.build_inbox_inventory(
        exports.read_written_exports(spark, path), mailboxes
    )


def import_service_exports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Import the mail service's native export lines, and return the outcome for each line.

    Valid messages are written to ``imported_messages``, which can be used like ``mail_messages`` to
    build records. Rejected lines are written in full to ``unreadable_lines``, with a reason.
    """
    job_dir = resolve_work_dir(spark, "import_service_exports", work_dir)
    with scratch_scope(spark):
        parsed = materialize(
            exports.parse_lines(read_table(spark, data_dir, "export_lines"))
        )
        imported = replace_table(
            exports.get_valid_messages(parsed), f"{job_dir}/imported_messages"
        )
        rejected = replace_table(
            exports.get_rejected_lines(parsed), f"{job_dir}/unreadable_lines"
        )
    imported_summary = imported.select(
        "line_id",
        *MAIL_KEY,
        "label_ids",
        "internal_date",
        F.zeroifnull(F.array_size("payload.headers")).alias("n_headers"),
        "n_parts",
        messages.decode_message_body()["body"].alias("body"),
    )
    rejected_summary = rejected.select("line_id", "source_mail", "reason")
    return rejected_summary.unionByName(imported_summary, allowMissingColumns=True)


def reconcile_inboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pipeline stage each listed message reaches, to find mail that is never screened."""
    mailboxes, pages, raw, redirects = read_tables(
        spark, data_dir, "mailboxes", "listing_pages", "mail_messages", "redirects"
    )
    ids = materialize(
        listing.get_listed_ids(
            listing.filter_monitored_mailboxes(pages, mailboxes)
        ).select(*MAIL_KEY)
    )
    fetched = listing.fetch_messages(ids, records.parse_messages(raw))
    extracted = records.extract_records(
        fetched, redirects, read_suffixes(spark, data_dir)
    )
    return reconciliation.compute_outcomes(
        ids, raw, materialize(extracted.drop("original"))
    )


def list_message_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message ids to fetch from all listing pages, with their listing times."""
    return listing.get_listed_ids(read_table(spark, data_dir, "listing_pages"))


def inbox_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's estimated and listed inbox size, and whether its listing completed."""
    return listing.summarize_polls(read_table(spark, data_dir, "listing_pages"))


def inbox_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect inbox additions and removals between polls, to support incremental fetching."""
    return listing.detect_inbox_changes(read_table(spark, data_dir, "listing_pages"))


def failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed messages that could not be fetched and need a retry."""
    pages, raw = read_tables(spark, data_dir, "listing_pages", "mail_messages")
    return listing.failed_fetches(listing.get_listed_ids(pages), raw)


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sender name, address, user, domain and local receive time for each From header."""
    return messages.extract_envelopes(read_table(spark, data_dir, "mail_messages"))


def clean_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's sender for detection, tolerating bare addresses and bad headers."""
    return messages.extract_senders_tolerant(
        read_table(spark, data_dir, "mail_messages")
    )


def decode_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's text parts into searchable text, or report why decoding failed."""
    return messages.extract_bodies(read_table(spark, data_dir, "mail_messages"))


def extract_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's distinct links in order of appearance, with occurrence counts."""
    return links.count_link_occurrences(read_table(spark, data_dir, "mail_messages"))


def resolve_short_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's links and hosts, resolving short links to their recorded targets."""
    return links.extract_resolved_links(
        *read_tables(spark, data_dir, "mail_messages", "redirects")
    )


def clean_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's links for detection, handling nested parts and malformed mail."""
    return links.extract_links_tolerant(
        *read_tables(spark, data_dir, "mail_messages", "redirects")
    )


def host_base_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link host with its public suffix, base domain and message count."""
    return links.summarize_link_hosts(
        resolve_short_urls(spark, data_dir), read_suffixes(spark, data_dir)
    )


def build_mail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build formatted rows for all raw messages, listed or not, to bulk load without the topic."""
    raw, redirects = read_tables(spark, data_dir, "mail_messages", "redirects")
    return records.build_records_strict(raw, redirects, read_suffixes(spark, data_dir))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one formatted row per message with tolerant parsing, so that none is quarantined."""
    raw, redirects = read_tables(spark, data_dir, "mail_messages", "redirects")
    return records.build_records_tolerant(
        raw, redirects, read_suffixes(spark, data_dir)
    )


def rejected_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that cannot be parsed into records, and return each with its reason."""
    job_dir = resolve_work_dir(spark, "rejected_messages", work_dir)
    raw, redirects = read_tables(spark, data_dir, "mail_messages", "redirects")
    with scratch_scope(spark):
        invalid = materialize(
            records.find_invalid_messages(records.parse_messages(raw), redirects)
        )
        rejected = records.rejected_messages(invalid, raw)
        quarantined = replace_table(rejected, f"{job_dir}/rejected_messages")
    return quarantined.select(*MAIL_KEY, "reason")


def _parse_published_values(values: DataFrame) -> DataFrame:
    return landing.parse_records(values).select(*wire.wire_columns())
