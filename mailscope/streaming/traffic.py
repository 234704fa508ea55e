"""Streaming queries that maintain traffic metrics: hourly emails per host and sender bursts."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailscope.functions import times
from mailscope.operators import bursts, mail
from mailscope.operators.landing import parse_records
from mailscope.scaling.joins import lookup
from mailscope.schemas import LONG, STRING, TIMESTAMP, struct_of
from mailscope.sources.batch_log import BatchLog
from mailscope.sources.keyed_table import KeyedTable
from mailscope.streaming.runtime import (
    DEFAULT_INTERVAL,
    deduplicate_stream,
    start_foreach_batch,
    state_on_disk,
)
from mailscope.workspace import materialize

HOURLY_HOSTS = struct_of(hour_start=TIMESTAMP, host=STRING, n_mails=LONG)
HOURLY_KEY = ["hour_start", "host"]


def start_counting_hosts(
    landing: DataFrame,
    counts: KeyedTable,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain the number of distinct emails linking to each host per local hour in ``counts``.

    Counts are aggregated in streaming state, and each batch upserts only those that changed.
    """
    parsed_df = parse_records(
        landing, ["email_received_on", "list_url_domains"]
    ).withColumn("hour_start", times.parse_hour(F.col("email_received_on")))
    hosts_df = mail.explode_hosts(parsed_df.dropna(subset="hour_start")).select(
        *HOURLY_KEY, "id"
    )
    totals_df = (
        deduplicate_stream(hosts_df)
        .groupBy(*HOURLY_KEY)
        .agg(F.count("*").alias("n_mails"))
    )

    def upsert_counts(batch_df: DataFrame, _: int) -> None:
        # Counts increase monotonically, so the count also serves as the row version.
        counts.upsert(batch_df.withColumn("seq", F.col("n_mails")))

    counts.create_if_absent()
    with state_on_disk(landing.sparkSession):
        return start_foreach_batch(
            totals_df, upsert_counts, checkpoint, interval, output_mode="update"
        )


def start_finding_bursts(
    landing: DataFrame,
    sendings: BatchLog,
    found: KeyedTable,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Detect bursts in which a sender emailed several mailboxes and upsert them into ``found``.

    A late record can merge two existing bursts, so ``sendings`` retains all send events. Each batch
    recomputes only the affected bursts and clears their other time slots, where the merged bursts
    used to start. It reads only the days around its own records, expanding the range as long as
    an affected burst reaches the boundary.
    """

    def upsert_bursts(batch_df: DataFrame, _: int) -> None:
        parsed_df = parse_records(
            batch_df, ["source_mail", "email_address", "email_received_on"]
        )
        new_batch = sendings.append(bursts.extract_send_events(parsed_df))
        new_events_df = sendings.read([new_batch])
        senders_df = new_events_df.select("sender").distinct()
        days = bursts.get_days_around_slots(new_events_df)
        history_df = sendings.read(
            [batch for batch in sendings.current_batches() if batch != new_batch]
        )
        for attempt in count():
            nearby_events_df = lookup(
                history_df.filter(history_df.day.isin(days)),
                senders_df,
                ["sender"],
                "left_semi",
            )
            events_df = new_events_df.withColumn("is_new", F.lit(True)).unionByName(
                nearby_events_df.withColumn("is_new", F.lit(False))
            )
            slots_df = materialize(bursts.find_changed_burst_slots(events_df))
            if not (missing_days := bursts.get_days_around_slots(slots_df) - days):
                break
            days |= {
                day + offset
                for day in missing_days
                for offset in range(1 - 2**attempt, 2**attempt)
            }
        version = F.lit(new_batch.number).cast("long")
        found.upsert(
            bursts.aggregate_bursts(events_df, slots_df).withColumn("seq", version),
            replaced=slots_df.withColumn("seq", version),
        )

    found.create_if_absent()
    return start_foreach_batch(landing, upsert_bursts, checkpoint, interval)
