"""Streaming ingestion from inboxes to the topic, the landing table and the mail tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailscope.functions.domains import PublicSuffixes
from mailscope.operators import records
from mailscope.operators.landing import (
    detect_changed_deliveries,
    content_digest,
    parse_records,
)
from mailscope.operators.listing import filter_monitored_mailboxes
from mailscope.operators.messages import filter_inbox
from mailscope.operators.upkeep import refresh_tables
from mailscope.schemas import LANDING_TABLE_SCHEMA
from mailscope.sources.batch_log import BatchLog
from mailscope.sources.exports import PARSED_LINES_SCHEMA
from mailscope.sources.keyed_table import KeyedTable
from mailscope.sources.topics import Topic
from mailscope.streaming.runtime import (
    DEFAULT_INTERVAL,
    TableReader,
    get_batch_tag,
    get_previous_rows,
    start,
    start_foreach_batch,
    state_on_disk,
)
from mailscope.workspace import materialize


def start_importing(
    parsed: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write parsed export lines to Parquet exactly once, including malformed lines."""
    return start(
        parsed.writeStream.format("parquet").option("path", path), checkpoint, interval
    )


def stream_imported(spark: SparkSession, path: str) -> DataFrame:
    """Stream the rows written by ``start_importing`` as they are committed."""
    return spark.readStream.schema(PARSED_LINES_SCHEMA).parquet(path)


def start_publishing(
    messages: DataFrame,
    mailboxes: TableReader,
    redirects: TableReader,
    suffixes: PublicSuffixes,
    topic: Topic,
    quarantine: BatchLog,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Publish records for every inbox message fetched from a monitored mailbox.

    Each row of ``messages`` is processed once, so a message fetched twice is published twice.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = get_batch_tag(batch_df, batch_id)
        parsed = records.parse_messages(filter_inbox(batch_df), keep_copies=True)
        monitored_df = filter_monitored_mailboxes(parsed, mailboxes(), costly=True)
        extracted_df = materialize(
            records.extract_records(monitored_df, redirects(), suffixes)
        )
        if not quarantine.find(tag):
            quarantine.append(records.rejected_messages(extracted_df, batch_df), tag)
        topic.publish(records.get_accepted_records(extracted_df), tag)

    return start_foreach_batch(messages, publish_batch, checkpoint, interval)


def start_landing(
    values: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append a topic's raw values exactly once to a landing table partitioned by ``load_day``."""
    landing_df = values.withColumn("load_day", F.col("loaded_at").cast("date"))
    writer = (
        landing_df.writeStream.format("parquet")
        .partitionBy("load_day")
        .option("path", path)
    )
    return start(writer, checkpoint, interval)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read the committed rows of the landing table written by ``start_landing``."""
    return spark.read.schema(LANDING_TABLE_SCHEMA).parquet(path)


def stream_landing(spark: SparkSession, path: str) -> DataFrame:
    """Stream the landing table's rows as they are committed."""
    return spark.readStream.schema(LANDING_TABLE_SCHEMA).parquet(path)


def start_refreshing(
    landing: DataFrame,
    formatted: KeyedTable,
    flattened: KeyedTable | None,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Upsert landing records into the formatted table, then into the flattened table if given."""
    for table in filter(None, (formatted, flattened)):
        table.create_if_absent()
    return start_foreach_batch(
        landing,
        lambda batch_df, _: refresh_tables(batch_df, formatted, flattened),
        checkpoint,
        interval,
    )


def start_dropping_repeats(
    landing: DataFrame,
    passed: BatchLog,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append new or changed records to ``passed``, dropping consecutive duplicates for each id.

    ``landing`` must arrive in ``seq`` order. The digest of each id's latest record is kept in
    streaming state, so ``passed`` is never scanned.
    """
    deliveries_df = parse_records(landing).select(
        "seq", "id", "record_content", "loaded_at", content_digest().alias("digest")
    )
    previous_df = get_previous_rows(deliveries_df.select("id", "seq", "digest"), ["id"])
    is_previous = F.col("record_content").isNull()

    def append_changes(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if it is already logged, so that its state is committed.
        tag = get_batch_tag(batch_df, batch_id)
        df = materialize(batch_df)
        if not passed.find(tag):
            passed.append(
                detect_changed_deliveries(
                    df.filter(~is_previous), df.filter(is_previous)
                ),
                tag,
            )

    combined_df = deliveries_df.unionByName(previous_df, allowMissingColumns=True)
    with state_on_disk(landing.sparkSession):
        return start_foreach_batch(combined_df, append_changes, checkpoint, interval)
