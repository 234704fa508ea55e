"""Extract labels, senders, receive times and bodies from raw messages.

Rows that share ``(source_mail, id)`` are duplicate fetches of one message. They are deduplicated
only after the required fields have been extracted, so that raw payloads are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions import mime, senders, times
from mailscope.functions.binding import once
from mailscope.operators.listing import filter_monitored_mailboxes
from mailscope.schemas import MAIL_KEY

INBOX_LABEL = "INBOX"


def filter_inbox(messages: DataFrame) -> DataFrame:
    """Return the messages that have the inbox label."""
    return messages.filter(F.array_contains("label_ids", INBOX_LABEL))


def select_per_message(messages: DataFrame, **columns: Column) -> DataFrame:
    """Select the mail key and ``columns`` from raw messages, then deduplicate by mail key."""
    derived_columns = (column.alias(name) for name, column in columns.items())
    return messages.select(*MAIL_KEY, *derived_columns).dropDuplicates(MAIL_KEY)


def decode_message_body() -> Column:
    """Decode a raw message's payload into ``struct(body, fault)`` using strict parsing."""
    return mime.decode_body_strict(mime.top_level_text_parts(F.col("payload")))


def build_inbox_inventory(messages: DataFrame, mailboxes: DataFrame) -> DataFrame:
    """List the inbox messages of monitored mailboxes with their header, part and copy counts."""
    inventory = (
        filter_inbox(messages)
        .groupBy(
            *MAIL_KEY,
            "label_ids",
            "internal_date",
            F.array_size("payload.headers").alias("n_headers"),
            F.array_size("payload.parts").alias("n_parts"),
        )
        .agg(F.count("*").alias("n_copies"))
    )
    return filter_monitored_mailboxes(inventory, mailboxes, costly=True)


def extract_envelopes(messages: DataFrame, zone: str = times.LOCAL_ZONE) -> DataFrame:
    """Return the sender fields and local receive time for each valid ``From`` header."""
    from_values = F.transform(
        "payload.headers",
        lambda header: F.when(senders.is_from_header(header), header["value"]),
    )
    received_on = times.local_time_text(
        times.from_epoch_millis(F.col("internal_date")), zone
    )
    value = F.col("value")
    return (
        select_per_message(
            messages, from_values=from_values, email_recieved_on=received_on
        )
        .select("*", F.posexplode("from_values").alias("place", "value"))
        .filter(~senders.is_bad_from(value) & ~senders.is_bad_address(value))
        .withColumn("sender", senders.strict_sender(value))
        .select(
            *MAIL_KEY,
            (F.col("place") + 1).alias("header_no"),
            "sender.*",
            "email_recieved_on",
        )
    )


def extract_senders_tolerant(messages: DataFrame) -> DataFrame:
    """Return the sender of each message that has a From header, using tolerant parsing."""
    return (
        select_per_message(
            messages, value=senders.first_header(F.col("payload.headers"), "From")
        )
        .filter(F.col("value").isNotNull())
        .withColumn("sender", senders.parse_sender_lenient(F.col("value")))
        .select(*MAIL_KEY, "sender.*")
    )


def extract_bodies(messages: DataFrame) -> DataFrame:
    """Return each message's text part count and decoded ``body``, or its error in ``fault``."""
    return (
        messages.select(
            *MAIL_KEY, mime.top_level_text_parts(F.col("payload")).alias("pieces")
        )
        .withColumn("decoded", once(mime.decode_body_strict(F.col("pieces"))))
        .select(*MAIL_KEY, F.array_size("pieces").alias("n_pieces"), "decoded.*")
        .distinct()
    )
