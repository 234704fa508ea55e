"""Operators for inbox listings: the message ids returned by each mailbox poll."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions import text
from mailscope.scaling.joins import except_keys, lookup
from mailscope.scaling.ordered import NearestScan, scan_groups
from mailscope.schemas import MAIL_KEY

POLL_KEY = ["source_mail", "polled_at"]


def filter_monitored_mailboxes(
    df: DataFrame, mailboxes: DataFrame, *, costly: bool = False
) -> DataFrame:
    """Keep the rows whose ``source_mail`` is one of the monitored ``mailboxes``."""
    monitored = mailboxes.select("source_mail").distinct()
    filtered = lookup(df, monitored, ["source_mail"], "left_semi", costly=costly)
    return filtered.select(*df.columns)


def get_listed_ids(pages: DataFrame) -> DataFrame:
    """Return each listed ``(source_mail, id)`` with poll count, time range and ``on_last_page``."""
    id_occurrences = pages.select(
        *POLL_KEY,
        F.explode(_page_ids()).alias("id"),
        _is_last_page().alias("on_last_page")
    )
    return id_occurrences.groupBy(*MAIL_KEY).agg(
        F.count_distinct("polled_at").alias("n_polls"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
        F.bool_or("on_last_page").alias("on_last_page"),
    )


def fetch_messages(listed_ids: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the rows of ``messages`` whose key is in ``listed_ids``."""
    return messages.join(listed_ids, MAIL_KEY, "left_semi")


def failed_fetches(listed_ids: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ``get_listed_ids`` rows that have no message in their mailbox and need a retry."""
    return except_keys(listed_ids, messages, MAIL_KEY).select(
        *MAIL_KEY, "n_polls", "last_polled_at"
    )


def summarize_polls(pages: DataFrame) -> DataFrame:
    """Return each poll's page count, server size estimate, listed id count and completion flag."""
    id_counts = (
        pages.select(*POLL_KEY, F.explode_outer(_page_ids()).alias("id"))
        .groupBy(*POLL_KEY)
        .agg(F.count_distinct("id").alias("n_listed"))
    )
    return (
        _aggregate_pages_by_poll(pages)
        .join(id_counts, POLL_KEY)
        .select(*POLL_KEY, "n_pages", "estimated_total", "n_listed", "is_complete")
    )


def detect_inbox_changes(pages: DataFrame) -> DataFrame:
    """Return the ids ``added`` to or ``removed`` from each inbox between consecutive complete polls.

    Each listed id is emitted for both its own poll and the next one, so the diff is a single
    aggregation and a poll's ids are never collected into one array.
    """
    polls = scan_groups(
        _aggregate_pages_by_poll(pages).filter("is_complete").select(*POLL_KEY),
        ["source_mail"],
        ["polled_at"],
        poll_before=NearestScan("polled_at"),
        poll_after=NearestScan("polled_at", later=True),
    )

    def build_poll_entry(
        poll_col: str, previous_poll_col: str, is_present: bool
    ) -> Column:
        return F.struct(
            F.col(poll_col).alias("polled_at"),
            F.col(previous_poll_col).alias("previous_polled_at"),
            F.lit(is_present).alias("is_present"),
        )

    poll_entries = F.array(
        build_poll_entry("polled_at", "poll_before", True),
        build_poll_entry("poll_after", "polled_at", False),
    )
    return (
        lookup(pages.select(*POLL_KEY, _page_ids().alias("ids")), polls, POLL_KEY)
        .select("source_mail", "ids", F.inline(poll_entries))
        .filter(F.col("polled_at").isNotNull())
        .withColumn("id", F.explode("ids"))
        .groupBy(*POLL_KEY, "id", "previous_polled_at")
        .agg(
            F.bool_and("is_present").alias("is_new"),
            F.bool_or("is_present").alias("is_present"),
        )
        .filter(F.col("is_new") | ~F.col("is_present"))
        .withColumn(
            "change_type", F.when(F.col("is_new"), "added").otherwise("removed")
        )
        .select(*POLL_KEY, "id", "change_type", "previous_polled_at")
    )


def _aggregate_pages_by_poll(pages: DataFrame) -> DataFrame:
    distinct_pages = pages.select(
        *POLL_KEY, "page_no", "result_size_estimate", _is_last_page().alias("is_last")
    ).distinct()
    has_no_gap = (F.min("page_no") == 1) & (F.max("page_no") == F.count("*"))
    return distinct_pages.groupBy(*POLL_KEY).agg(
        F.count("*").alias("n_pages"),
        F.coalesce(F.sum("result_size_estimate"), F.lit(0)).alias("estimated_total"),
        (has_no_gap & F.max_by("is_last", "page_no")).alias("is_complete"),
    )


def _page_ids() -> Column:
    return text.distinct_values(F.col("messages.id"))


def _is_last_page() -> Column:
    return text.is_blank(F.col("next_page_token"))
