"""Mail table maintenance: upserts, archiving, purging and data quality checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions import text, times
from mailscope.operators.flattening import explode_link_combinations
from mailscope.operators.landing import parse_records
from mailscope.operators.merging import upsert_rows, get_latest_records
from mailscope.scaling.joins import except_keys, lookup
from mailscope.schemas import (
    FORMATTED_MAIL_SCHEMA,
    LIST_COLUMNS,
    LONG,
    STRING,
    extend_schema,
)
from mailscope.sources.keyed_table import KeyedTable
from mailscope.sources.parquet import ParquetTable
from mailscope.workspace import materialize

# Archive rows keep the seq of their source record, if any.
ARCHIVE_SCHEMA = extend_schema(FORMATTED_MAIL_SCHEMA, seq=LONG, received_day=STRING)
UNKNOWN_DAY = "unknown"


def refresh_tables(
    landing: DataFrame, formatted: KeyedTable, flattened: KeyedTable | None = None
) -> None:
    """Upsert landing records into the formatted table, and then into the flattened table.

    Both upserts resolve conflicts by ``seq``, so they are idempotent: they are safe to rerun after
    a failure between the two, or at any later time.
    """
    latest_records = formatted.upsert(
        get_latest_records(parse_records(landing), formatted.keys)
    )
    if flattened is not None:
        refresh_flattened(latest_records, flattened)


def refresh_flattened(latest_records: DataFrame, flattened: KeyedTable) -> None:
    """Replace the flattened rows for each record's id, or delete them if it has no links."""
    flattened.upsert(
        explode_link_combinations(latest_records, "seq"), replaced=latest_records
    )


def open_archive(spark: SparkSession, path: str, formatted: DataFrame) -> ParquetTable:
    """Open the archive, partitioned by received day, initializing it from ``formatted`` if new."""
    archive = ParquetTable(spark, path, ARCHIVE_SCHEMA, split_by="received_day")
    extra_columns = {"seq": F.lit(None).cast(LONG), "received_day": _received_day()}
    archive.create_if_absent(formatted.withColumns(extra_columns))
    return archive


def merge_into_archive(archive: ParquetTable, latest_records: DataFrame) -> DataFrame:
    """Upsert records into the archive, rewriting only the partitions that gain or lose rows.

    Returns the total, incoming and replaced row counts for each day.
    """
    day = F.col("received_day")
    incoming = materialize(
        latest_records.withColumn("received_day", _received_day()).hint(
            "rebalance", day
        )
    )
    replaced_counts = materialize(
        lookup(
            archive.read().select("id", day), incoming.select("id"), ["id"], "left_semi"
        )
        .groupBy(day)
        .agg(F.count("*").alias("n_replaced"))
    )
    # Safe to collect: there is at most one row per calendar day.
    days = incoming.select(day).union(replaced_counts.select(day)).distinct()
    affected_days = [row.received_day for row in days.collect()]
    if affected_days:
        archive.rewrite(
            upsert_rows(archive.read().filter(day.isin(affected_days)), incoming),
            affected_days,
        )
    return (
        archive.read()
        .groupBy(day)
        .agg(F.count("*").alias("n_rows"), F.count("seq").alias("n_incoming"))
        .join(replaced_counts, "received_day", "left")
        .fillna(0, "n_replaced")
    )


def purge_unmonitored_rows(
    target: ParquetTable, source: DataFrame, mailboxes: DataFrame
) -> DataFrame:
    """Delete unmonitored mailboxes' rows from ``target``, initializing it from ``source`` if new.

    Returns one summary row: ``n_deleted`` rows, ``n_mailboxes`` purged, and ``n_kept`` rows.
    """
    is_new = not target.exists()
    rows = source if is_new else target.read()
    purge_counts = materialize(
        except_keys(rows.groupBy("source_mail").count(), mailboxes, ["source_mail"])
    )
    retained_rows = lookup(rows, purge_counts, ["source_mail"], "left_anti")
    if is_new:
        target.create_if_absent(retained_rows)
    elif not purge_counts.isEmpty():
        target.rewrite(retained_rows)
    retained_count = target.read().agg(F.count("*").alias("n_kept"))
    return purge_counts.unionByName(retained_count, allowMissingColumns=True).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_deleted"),
        F.count("source_mail").alias("n_mailboxes"),
        F.sum("n_kept").alias("n_kept"),
    )


def audit_data_quality(formatted: DataFrame) -> DataFrame:
    """Count the rows of the formatted table that fail each data quality check."""
    links, hosts, base_domains = map(F.col, LIST_COLUMNS)
    all_elements = F.concat(links, hosts, base_domains)
    row_checks = {
        "bad_time": times.parse_time(F.col("email_received_on")).isNull(),
        "no_sender_domain": text.is_blank(F.col("domain_name")),
        "null_in_lists": F.coalesce(F.exists(all_elements, F.isnull), F.lit(True)),
        "text_differs": F.coalesce("urls", F.lit(""))
        != text.join_list(text.empty_array_if_null(links)),
        "links_not_flattened": text.has_elements(links)
        & ~(text.has_elements(hosts) & text.has_elements(base_domains)),
    }
    counts_by_id = formatted.groupBy("id").agg(
        F.count("*").alias("n_rows"),
        F.when(F.count("*") > 1, F.count("*")).alias("repeated_id"),
        *(F.count_if(failed).alias(name) for name, failed in row_checks.items()),
    )
    check_names = ["repeated_id", *row_checks]
    totals = counts_by_id.agg(
        *(F.sum(name).alias(name) for name in ["n_rows", *check_names])
    ).fillna(0)
    return totals.unpivot("n_rows", check_names, "check_name", "n_failed").select(
        "check_name", "n_failed", "n_rows"
    )


def _received_day() -> Column:
    day = times.parse_day(F.col("email_received_on"))
    return F.coalesce(day.cast("string"), F.lit(UNKNOWN_DAY))
