"""Burst detection: sessionize each sender's mail with a maximum gap of 30 minutes.

Events are bucketed into time slots as long as that gap, so a slot never spans two bursts.
Sessionization runs on the slots, at most 48 per sender per day, and mail is only aggregated.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions import times
from mailscope.operators import mail
from mailscope.scaling.joins import lookup
from mailscope.schemas import LONG, MAIL_KEY, STRING, TIMESTAMP, struct_of

GAP_SECONDS = 30 * 60
SLOTS_PER_DAY = 48
MIN_MAILBOXES = 2

SLOT_KEY = ["sender", "slot"]
SEND_EVENTS_SCHEMA = struct_of(
    sender=STRING, slot=LONG, day=LONG, at=TIMESTAMP, source_mail=STRING, id=STRING
)
# A burst is keyed by its sender and its first slot.
BURSTS_SCHEMA = struct_of(
    sender=STRING,
    slot=LONG,
    burst_start=TIMESTAMP,
    burst_end=TIMESTAMP,
    n_mails=LONG,
    n_mailboxes=LONG,
)


def extract_send_events(records: DataFrame) -> DataFrame:
    """Return distinct send events (sender, time, mailbox, mail id), dropping incomplete rows."""
    event_time = F.col("at")
    slot = F.floor(times.seconds_between(times.epoch(), event_time) / GAP_SECONDS)
    return (
        mail.with_sender(records)
        .withColumn("at", times.parse_time(F.col("email_received_on")))
        .dropna(subset=["at", "source_mail"])
        .select("sender", slot.alias("slot"), event_time, *MAIL_KEY)
        .distinct()
        .withColumn("day", _slot_to_day(F.col("slot")))
    )


def get_days_around_slots(slots: DataFrame) -> set[int]:
    """Return the days of these slots and adjacent slots. Collects at most one row per day."""
    slot = F.col("slot")
    days = slots.select(
        F.explode(F.array(_slot_to_day(slot - 1), _slot_to_day(slot + 1))).alias("day")
    ).distinct()
    return {row.day for row in days.collect()}


def find_changed_burst_slots(history: DataFrame) -> DataFrame:
    """Return ``(sender, slot, first_slot)`` for all slots of bursts with an ``is_new`` event."""
    sender_window = Window.partitionBy("sender").orderBy("slot")
    gap = times.seconds_between(F.lag("last_at").over(sender_window), F.col("first_at"))
    burst_start_slot = F.when(F.coalesce(gap > GAP_SECONDS, F.lit(True)), F.col("slot"))
    return (
        history.groupBy(*SLOT_KEY)
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            F.bool_or("is_new").alias("is_new"),
        )
        .withColumn("opening_slot", burst_start_slot)
        .withColumn("first_slot", F.max("opening_slot").over(sender_window))
        .withColumn(
            "is_changed",
            F.max("is_new").over(Window.partitionBy("sender", "first_slot")),
        )
        .filter("is_changed")
        .select(*SLOT_KEY, "first_slot")
    )


def aggregate_bursts(history: DataFrame, burst_slots: DataFrame) -> DataFrame:
    """Return time range and mail and mailbox counts for multi-mailbox bursts in ``burst_slots``."""
    return (
        lookup(history, burst_slots, SLOT_KEY)
        .groupBy("sender", F.col("first_slot").alias("slot"))
        .agg(
            F.min("at").alias("burst_start"),
            F.max("at").alias("burst_end"),
            F.count_distinct("id").alias("n_mails"),
            F.count_distinct("source_mail").alias("n_mailboxes"),
        )
        .filter(F.col("n_mailboxes") >= MIN_MAILBOXES)
    )


def _slot_to_day(slot: Column) -> Column:
    return F.floor(slot / SLOTS_PER_DAY)
