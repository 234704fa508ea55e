"""Jobs for the landing, formatted and flattened tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.operators import flattening, landing, merging, upkeep
from mailscope.schemas import (
    COMPACTED_LANDING_SCHEMA,
    FLATTENED_MAIL_SCHEMA,
    FORMATTED_MAIL_SCHEMA,
    INPUT_TABLE_SCHEMAS,
    LONG,
    PASSED_RECORDS_SCHEMA,
    STRING,
)
from mailscope.sources import catalog
from mailscope.sources.batch_log import CompactingBatchLog
from mailscope.sources.inputs import read_suffixes, read_table, read_tables
from mailscope.sources.keyed_table import KeyedTable
from mailscope.sources.parquet import ParquetTable, replace_table
from mailscope.sources.topics import FolderTopic
from mailscope.streaming import ingest
from mailscope.streaming.backfill import Backfill
from mailscope.workspace import materialize, resolve_work_dir

TABLES_WITH_MAILBOXES = (
    "formatted_mail",
    "mail_messages",
    "listing_pages",
    "sent_alerts",
)


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landing JSON into typed columns, deduplicating and counting re-polled records."""
    return landing.distinct_records(read_table(spark, data_dir, "landing_records"))


def rejected_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine landing records that cannot be merged and return them with rejection reasons."""
    output_dir = resolve_work_dir(spark, "rejected_records", work_dir)
    rejected_df = landing.get_rejected_values(
        read_table(spark, data_dir, "landing_records")
    )
    return replace_table(rejected_df, f"{output_dir}/rejected_records")


def record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record version and its validity period, including those a merge overwrites."""
    return landing.build_version_history(read_table(spark, data_dir, "landing_records"))


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which ids a merge would insert, update or leave as is, and the changed columns."""
    mail_df = read_table(spark, data_dir, "formatted_mail")
    return merging.build_change_log(
        mail_df, materialize(_read_latest_landed_records(spark, data_dir))
    )


def merge_formatted(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the landing records into the formatted table by id and return the full table.

    The table is initialized from ``formatted_mail``. Invalid records are quarantined.
    """
    output_dir = resolve_work_dir(spark, "merge_formatted", work_dir)
    formatted_table = KeyedTable(
        spark, f"{output_dir}/formatted", FORMATTED_MAIL_SCHEMA
    )
    formatted_table.create_if_absent(read_table(spark, data_dir, "formatted_mail"))
    rejected_records(spark, data_dir, output_dir)
    upkeep.refresh_tables(
        read_table(spark, data_dir, "landing_records"), formatted_table
    )
    return formatted_table.read()


def rebuild_flattened(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the flattened table as the cross product of each message's URLs, hosts and domains."""
    output_dir = resolve_work_dir(spark, "rebuild_flattened", work_dir)
    flattened_table = KeyedTable(
        spark, f"{output_dir}/flattened", FLATTENED_MAIL_SCHEMA
    )
    flattened_table.replace(
        flattening.flatten(read_table(spark, data_dir, "formatted_mail"))
    )
    return flattened_table.read()


def merge_flattened(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replace the flattened rows only for ids in the landing table and return the full table."""
    output_dir = resolve_work_dir(spark, "merge_flattened", work_dir)
    flattened_table = KeyedTable(
        spark, f"{output_dir}/flattened", FLATTENED_MAIL_SCHEMA
    )
    if not flattened_table.exists():
        rebuild_flattened(spark, data_dir, output_dir)
    upkeep.refresh_flattened(
        materialize(_read_latest_landed_records(spark, data_dir)), flattened_table
    )
    return flattened_table.read()


def flatten_aligned_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per message and link, with that link's host and base domain."""
    mail_df = read_table(spark, data_dir, "formatted_mail")
    return flattening.explode_aligned_links(mail_df, read_suffixes(spark, data_dir))


def create_mail_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Create the two mail tables in the catalog, load the formatted one, and describe both.

    The tables are named ``mailscope_formatted`` and ``mailscope_flattened``.
    """
    output_dir = resolve_work_dir(spark, "create_mail_tables", work_dir)
    schemas = {"formatted": FORMATTED_MAIL_SCHEMA, "flattened": FLATTENED_MAIL_SCHEMA}
    for name, schema in schemas.items():
        catalog.create_table(
            spark, f"mailscope_{name}", schema, f"{output_dir}/catalog/{name}"
        )
    catalog.load_table(
        read_table(spark, data_dir, "formatted_mail"), "mailscope_formatted"
    )
    return _union_table_stats(
        {name: catalog.describe_table(spark, f"mailscope_{name}") for name in schemas}
    )


def query_merged_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Register both mail tables as SQL views and profile the views before and after a merge.

    Both tables are rebuilt from ``formatted_mail``. The ``mail_formatted`` and ``mail_flattened``
    views then reflect every merge that any job runs in the same work directory.
    """
    output_dir = resolve_work_dir(spark, "query_merged_tables", work_dir)
    formatted_table = KeyedTable(
        spark, f"{output_dir}/formatted", FORMATTED_MAIL_SCHEMA
    )
    flattened_table = KeyedTable(
        spark, f"{output_dir}/flattened", FLATTENED_MAIL_SCHEMA
    )
    formatted_table.replace(read_table(spark, data_dir, "formatted_mail"))
    flattened_table.replace(flattening.flatten(formatted_table.read()))
    formatted_table.expose("mail_formatted")
    flattened_table.expose("mail_flattened")

    def profile_view(view: str) -> DataFrame:
        return catalog.describe_table(
            spark, view, catalog.count_distinct_values(spark, view)
        )

    def snapshot_stats(stage: str) -> DataFrame:
        stats_df = _union_table_stats(
            {name: profile_view(f"mail_{name}") for name in ("formatted", "flattened")}
        )
        return materialize(stats_df.select(F.lit(stage).alias("stage"), "*"))

    before_df = snapshot_stats("before")
    upkeep.refresh_tables(
        read_table(spark, data_dir, "landing_records"), formatted_table, flattened_table
    )
    return before_df.unionByName(snapshot_stats("after"))


def republish_formatted(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the formatted table to a topic for a new consumer and return the published records."""
    topic = FolderTopic(
        spark, f"{resolve_work_dir(spark, 'republish_formatted', work_dir)}/topic"
    )
    topic.publish(read_table(spark, data_dir, "formatted_mail"))
    published_df = landing.parse_records(
        topic.read(topic.batches()[-1:]), ["source_mail"]
    )
    return published_df.select("id", "source_mail", "record_content")


def compact_landing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact a stored copy of the landing table to the one row per id that the merge needs."""
    output_dir = resolve_work_dir(spark, "compact_landing", work_dir)
    table = ParquetTable(
        spark, f"{output_dir}/landing_records", COMPACTED_LANDING_SCHEMA
    )
    placeholder_columns = {
        "id": F.lit(None).cast(STRING),
        "n_dropped": F.lit(None).cast(LONG),
    }
    landing_df = read_table(spark, data_dir, "landing_records")
    table.create_if_absent(landing_df.withColumns(placeholder_columns))
    table.rewrite(landing.compact_records(table.read()))
    return table.read()


def archive_by_day(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive mail by received date, merge in the landing records and return daily counts."""
    path = f"{resolve_work_dir(spark, 'archive_by_day', work_dir)}/archive"
    archive = upkeep.open_archive(
        spark, path, read_table(spark, data_dir, "formatted_mail")
    )
    return upkeep.merge_into_archive(
        archive, _read_latest_landed_records(spark, data_dir)
    )


def purge_unmonitored(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete the rows of unmonitored mailboxes from stored copies of the four mail tables."""
    output_dir = resolve_work_dir(spark, "purge_unmonitored", work_dir)
    mailboxes_df, *source_dfs = read_tables(
        spark, data_dir, "mailboxes", *TABLES_WITH_MAILBOXES
    )
    stats_by_table = {}
    for name, source_df in zip(TABLES_WITH_MAILBOXES, source_dfs):
        target_table = ParquetTable(
            spark, f"{output_dir}/{name}", INPUT_TABLE_SCHEMAS[name]
        )
        stats_by_table[name] = upkeep.purge_unmonitored_rows(
            target_table, source_df, mailboxes_df
        )
    return _union_table_stats(stats_by_table)


def formatted_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the formatted rows that fail each data quality check or that detection would miss."""
    return upkeep.audit_data_quality(read_table(spark, data_dir, "formatted_mail"))


def stream_topic_to_landing(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the topic's raw values into the landing table exactly once and return the table."""
    output_dir = resolve_work_dir(spark, "stream_topic_to_landing", work_dir)
    path = f"{output_dir}/landing"
    backfill = Backfill(spark, data_dir, output_dir)
    topic_stream = backfill.in_any_order("landing_records")
    backfill.run(ingest.start_landing, topic_stream, path)
    return ingest.read_landing(spark, path)


def stream_merge_formatted(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the landing stream into the formatted table and return the table."""
    output_dir = resolve_work_dir(spark, "stream_merge_formatted", work_dir)
    formatted_table = KeyedTable(
        spark, f"{output_dir}/formatted", FORMATTED_MAIL_SCHEMA
    )
    backfill = Backfill(spark, data_dir, output_dir)
    landing_stream = backfill.in_any_order("landing_records")
    backfill.run(ingest.start_refreshing, landing_stream, formatted_table, None)
    return formatted_table.read()


def stream_merge_flattened(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the landing stream into the formatted and flattened tables and return the latter."""
    output_dir = resolve_work_dir(spark, "stream_merge_flattened", work_dir)
    formatted_table = KeyedTable(
        spark, f"{output_dir}/formatted", FORMATTED_MAIL_SCHEMA
    )
    flattened_table = KeyedTable(
        spark, f"{output_dir}/flattened", FLATTENED_MAIL_SCHEMA
    )
    backfill = Backfill(spark, data_dir, output_dir)
    landing_stream = backfill.in_any_order("landing_records")
    backfill.run(
        ingest.start_refreshing, landing_stream, formatted_table, flattened_table
    )
    return flattened_table.read()


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the polling stream and return a log of the new and changed records emitted."""
    output_dir = resolve_work_dir(spark, "stream_drop_repeats", work_dir)
    change_log = CompactingBatchLog(
        spark, f"{output_dir}/passed_records", PASSED_RECORDS_SCHEMA
    )
    backfill = Backfill(spark, data_dir, output_dir)
    landing_stream = backfill.in_order("landing_records")
    backfill.run(ingest.start_dropping_repeats, landing_stream, change_log)
    return change_log.read().select("seq", "id", "change_type")


def _read_latest_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    landing_df = read_table(spark, data_dir, "landing_records")
    return merging.get_latest_records(landing.parse_records(landing_df))


def _union_table_stats(stats_by_table: dict[str, DataFrame]) -> DataFrame:
    labeled_dfs = (
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in stats_by_table.items()
    )
    return reduce(DataFrame.unionByName, labeled_dfs)
