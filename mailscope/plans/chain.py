"""The message-to-alert pipeline, in polling or streaming mode, over one shared set of tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailscope.functions import times
from mailscope.operators import listing, matching, records, redirects
from mailscope.plans.inputs import read_indicators, make_table_reader
from mailscope.scaling.joins import except_keys, filter_unseen_keys
from mailscope.schemas import (
    ALERTS_SCHEMA,
    FLATTENED_MAIL_SCHEMA,
    FORMATTED_MAIL_SCHEMA,
    LONG,
    MAIL_KEY,
    QUARANTINED_MESSAGES_SCHEMA,
    REDIRECTS_SCHEMA,
    STRING,
    struct_of,
)
from mailscope.sources.batch_log import CompactingBatchLog
from mailscope.sources.inputs import read_suffixes, read_table
from mailscope.sources.keyed_table import KeyedTable
from mailscope.sources.parquet import ParquetTable, replace_table
from mailscope.sources.topics import FolderTopic, Topic
from mailscope.streaming import detection, ingest
from mailscope.streaming.runtime import TableReader
from mailscope.workspace import materialize, scratch_scope

_PUBLISHED_SCHEMA = struct_of(id=STRING, digest=LONG, poll=LONG)
_SCREENED_SCHEMA = struct_of(indicator=STRING)


class MailPipeline:
    """Manages the tables in ``work_dir`` and the stages that populate them from ``data_dir``.

    Polling and streaming runs can alternate in one work directory. They share all tables, so no
    alert is duplicated. If ``interval`` is None, each stream processes the available data and stops
    before the next one starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        work_dir: str,
        interval: str | None = None,
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._folder = work_dir
        self._interval = interval
        self._read = partial(read_table, spark, data_dir)
        self.topic = FolderTopic(spark, f"{work_dir}/topic")
        self.quarantine = CompactingBatchLog(
            spark, f"{work_dir}/quarantine", QUARANTINED_MESSAGES_SCHEMA
        )
        self.formatted = KeyedTable(
            spark, f"{work_dir}/formatted", FORMATTED_MAIL_SCHEMA
        )
        self.flattened = KeyedTable(
            spark, f"{work_dir}/flattened", FLATTENED_MAIL_SCHEMA
        )
        self.alerts = CompactingBatchLog(spark, f"{work_dir}/alerts", ALERTS_SCHEMA)
        self._checks = ParquetTable(spark, f"{work_dir}/redirects", REDIRECTS_SCHEMA)
        self._published = CompactingBatchLog(
            spark, f"{work_dir}/published", _PUBLISHED_SCHEMA
        )
        self._screened = CompactingBatchLog(
            spark, f"{work_dir}/screened", _SCREENED_SCHEMA
        )
        self._mail_hosts = CompactingBatchLog(
            spark, f"{work_dir}/mail_hosts", detection.MAIL_HOSTS_SCHEMA
        )

    def run_once(self, resolve_links: bool = False) -> DataFrame:
        """Poll, publish changes, ingest, upsert and match, then return the new alerts.

        An interrupted run is safe to retry from any stage. If the input is unchanged, no record
        is rewritten and no mail is matched again.
        """
        with scratch_scope(self._spark):
            self._publish_changes(self.poll(resolve_links))
            self._start_tables(self.topic)
            return self._alert_on_changes()

    def poll(self, resolve_links: bool = False) -> DataFrame:
        """Return the records for all listed messages in the monitored mailboxes.

        A bad message does not block the others. In the work directory, per-poll counts go to
        ``inbox_counts``, ids without a message to ``failed_fetches``, and each unparsable message
        once to ``quarantine``. If ``resolve_links`` is set, unchecked short links are first
        resolved from the recorded responses.
        """
        raw = self._read("mail_messages")
        pages = listing.filter_monitored_mailboxes(
            self._read("listing_pages"), self._read("mailboxes")
        )
        replace_table(listing.summarize_polls(pages), f"{self._folder}/inbox_counts")
        ids = materialize(listing.get_listed_ids(pages))
        replace_table(
            listing.failed_fetches(ids, raw), f"{self._folder}/failed_fetches"
        )

        fetched = listing.fetch_messages(ids, records.parse_messages(raw))
        if resolve_links:
            fetched = materialize(fetched)
            links = materialize(
                redirects.find_unchecked_links(fetched, self.redirects())
            )
            if not links.isEmpty():
                self.log_checks(
                    redirects.resolve_recorded(links, self._read("http_hops"))
                )
        suffixes = read_suffixes(self._spark, self._data_dir)
        extracted = materialize(
            records.extract_records(fetched, self.redirects(), suffixes)
        )
        newly_rejected = filter_unseen_keys(
            extracted.dropna(subset="reason"), self.quarantine.read(), MAIL_KEY
        )
        self.quarantine.append(records.rejected_messages(newly_rejected, raw))
        return records.get_accepted_records(extracted)

    def redirects(self) -> DataFrame:
        """Return the input redirect checks plus those logged in the work directory."""
        input_checks = self._read("redirects")
        return (
            input_checks.unionByName(self._checks.read())
            if self._checks.exists()
            else input_checks
        )

    def log_checks(self, results: DataFrame) -> DataFrame:
        """Append ``(url, final_url)`` rows to the working copy of ``redirects`` and return them."""
        new_checks = materialize(results)
        self._checks.create_if_absent(self._read("redirects"))
        now = times.from_instant(F.current_timestamp())
        self._checks.append(new_checks.withColumn("checked_at", now))
        return new_checks

    def raise_alerts(self, formatted: DataFrame, indicators: DataFrame) -> DataFrame:
        """Log and return an alert for each matching message that has no sent or logged alert."""
        sent = self._read("sent_alerts")
        logged = self.alerts.read()
        alerted_keys = sent.select(*MAIL_KEY).unionByName(logged.select(*MAIL_KEY))
        with scratch_scope(self._spark):
            alert_batch = self.alerts.append(
                matching.build_new_alerts(formatted, indicators, alerted_keys)
            )
        return self.alerts.read([alert_batch])

    def start_streams(
        self,
        source_name: str,
        messages: DataFrame,
        feed: DataFrame,
        indicator_reader: TableReader,
        topic: Topic | None = None,
    ) -> list[StreamingQuery]:
        """Start the publish, landing, upsert and alert queries on raw ``messages`` and ``feed``.

        ``indicator_reader`` returns all indicators known so far. Each micro-batch rereads the
        mailboxes, redirects and sent alerts. ``source_name`` namespaces this source's checkpoints.
        """
        topic = topic or self.topic
        mailbox_reader, sent_alerts_reader = (
            make_table_reader(self._spark, self._data_dir, name)
            for name in ("mailboxes", "sent_alerts")
        )
        lookups = (
            mailbox_reader,
            self.redirects,
            read_suffixes(self._spark, self._data_dir),
        )
        publishing_args = (messages, *lookups, topic, self.quarantine)
        queries = [
            self.start(
                f"{source_name}/topic", ingest.start_publishing, *publishing_args
            )
        ]
        queries += self._start_tables(topic)
        screening_args = (
            self._landed(),
            feed,
            indicator_reader,
            sent_alerts_reader,
            self._mail_hosts,
            self.alerts,
        )
        return [
            *queries,
            self.start(
                f"{source_name}/alerts", detection.start_screening, *screening_args
            ),
        ]

    def start(
        self, stage: str, start_query: Callable[..., StreamingQuery], *args: object
    ) -> StreamingQuery:
        """Start or resume one stage, checkpointing to the work directory."""
        query = start_query(
            *args, f"{self._folder}/checkpoints/{stage}", self._interval
        )
        if self._interval is None:
            query.awaitTermination()
        return query

    def _start_tables(self, topic: Topic) -> list[StreamingQuery]:
        tables = (self.formatted, self.flattened)
        return [
            self.start(
                "landing",
                ingest.start_landing,
                topic.stream(),
                f"{self._folder}/landing",
            ),
            self.start("tables", ingest.start_refreshing, self._landed(), *tables),
        ]

    def _landed(self) -> DataFrame:
        return ingest.stream_landing(self._spark, f"{self._folder}/landing")

    def _publish_changes(self, polled: DataFrame) -> None:
        """Publish all records for each id whose content changed since it was last published."""
        poll_number = (
            max((batch.number for batch in self._published.batches()), default=0) + 1
        )
        changed_ids = materialize(
            records.find_changed_ids(polled, self._published.read())
        )
        if (
            content_hash := changed_ids.agg(F.hex(F.bit_xor("digest"))).first()[0]
        ) is None:
            return
        # A retry after a failure between the two writes reuses the tag, unless the mail changed.
        self.topic.publish(
            polled.join(changed_ids, "id", "left_semi"),
            f"poll-{poll_number}-{content_hash}",
        )
        self._published.append(
            changed_ids.withColumn("poll", F.lit(poll_number).cast(LONG))
        )

    def _alert_on_changes(self) -> DataFrame:
        """Match the mail upserted since the last run, or all mail if there are new indicators.

        Each run logs its new indicators, tagged with the last ``seq`` seen as a high-water mark.
        """
        indicators = materialize(
            read_indicators(self._spark, self._data_dir).select("indicator")
        )
        new_indicators = except_keys(indicators, self._screened.read(), ["indicator"])
        runs = self._screened.batches()
        high_water_marks = [int(run.tag) for run in runs if run.tag.isdigit()]
        after_seq = (
            high_water_marks[-1]
            if high_water_marks and new_indicators.isEmpty()
            else None
        )
        new_alerts = self.raise_alerts(self.formatted.read(after_seq), indicators)
        last_seq = max((batch.number for batch in self.topic.batches()), default=0)
        self._screened.append(new_indicators, str(last_seq))
        return new_alerts
