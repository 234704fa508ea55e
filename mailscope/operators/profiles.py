"""Baseline profiles and anomaly detection for mailboxes and hosts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions import times
from mailscope.operators import mail
from mailscope.schemas import MAIL_KEY


def find_first_contacts(formatted: DataFrame) -> DataFrame:
    """Return the first message, whether it had links, and message count per mailbox and sender."""
    has_links = F.coalesce(F.exists("list_urls", F.isnotnull), F.lit(False))
    messages = (
        mail.with_sender(formatted)
        .withColumns(
            {"at": times.parse_time(F.col("email_received_on")), "has_links": has_links}
        )
        .dropna(subset="at")
        .groupBy(*MAIL_KEY, "sender")
        .agg(F.min("at").alias("at"), F.bool_or("has_links").alias("has_links"))
    )
    first_message = F.min(F.struct("at", "id", "has_links"))
    return messages.groupBy("source_mail", "sender").agg(
        first_message["id"].alias("first_id"),
        first_message["at"].cast("string").alias("first_received_on"),
        first_message["has_links"].alias("first_has_links"),
        F.count("*").alias("n_mails"),
    )


def get_top_hosts(formatted: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each mailbox's ``top_n`` link hosts and the share of its messages linking to each.

    Spark also applies the ``row_number`` limit before the shuffle, so each task shuffles only
    ``top_n`` rows even for a large mailbox.
    """
    rank_window = Window.partitionBy("source_mail").orderBy(F.desc("n_mails"), "host")
    top_hosts = (
        mail.explode_hosts(formatted)
        .groupBy("source_mail", "host")
        .agg(F.count_distinct("id").alias("n_mails"))
        .withColumn("host_no", F.row_number().over(rank_window))
        .filter(F.col("host_no") <= top_n)
    )
    totals = formatted.groupBy("source_mail").agg(F.count_distinct("id").alias("n_all"))
    share = F.col("n_mails") / F.col("n_all")
    return top_hosts.join(totals, "source_mail").select(
        "source_mail", "host_no", "host", "n_mails", share.alias("mail_share")
    )


def detect_host_spikes(formatted: DataFrame, min_mails: int = 3) -> DataFrame:
    """Return the days on which more messages linked to a host than in the entire previous week."""
    with_day = formatted.withColumn(
        "received_day", times.parse_day(F.col("email_received_on"))
    )
    daily_counts = mail.count_mails_and_mailboxes(
        mail.explode_hosts(with_day.dropna(subset="received_day")),
        "host",
        "received_day",
    )
    # Each host has at most one row per day here, so popular hosts do not skew the window.
    host_window = Window.partitionBy("host").orderBy(F.unix_date("received_day"))
    prior_week_window = host_window.rangeBetween(-7, -1)
    n_mails = F.col("n_mails")
    return daily_counts.withColumn(
        "n_week_before", F.coalesce(F.sum(n_mails).over(prior_week_window), F.lit(0))
    ).filter((n_mails >= min_mails) & (n_mails > F.col("n_week_before")))
