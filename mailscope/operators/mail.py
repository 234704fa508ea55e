"""Transformations of the formatted table that are shared across reports.

A mail is identified by ``(source_mail, id)``. It may have multiple rows, which can differ.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions.senders import sender_key
from mailscope.schemas import MAIL_KEY


def explode_non_null(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Explode ``array_col`` into the new column ``element_col``, dropping null elements."""
    return df.withColumn(element_col, F.explode(array_col)).filter(
        F.col(element_col).isNotNull()
    )


def explode_hosts(df: DataFrame) -> DataFrame:
    """Return one row per link ``host``, without normalization."""
    return explode_non_null(df, "list_url_domains", "host")


def explode_urls(df: DataFrame) -> DataFrame:
    """Return one row per link ``url``, without normalization."""
    return explode_non_null(df, "list_urls", "url")


def with_sender(df: DataFrame) -> DataFrame:
    """Keep the rows that have a sender address and add its lowercase form as ``sender``."""
    address = F.col("email_address")
    return df.filter(address != "").withColumn("sender", sender_key(address))


def get_distinct_hosts(formatted: DataFrame) -> DataFrame:
    """Return the distinct link ``host`` values."""
    return explode_hosts(formatted).select("host").distinct()


def get_sender_host_pairs(formatted: DataFrame) -> DataFrame:
    """Return the distinct ``(sender, host)`` pairs of senders and the hosts they link to."""
    return explode_hosts(with_sender(formatted)).select("sender", "host").distinct()


def count_mails_and_mailboxes(df: DataFrame, *keys: str) -> DataFrame:
    """Count distinct mails (``n_mails``) and mailboxes (``n_mailboxes``), grouped by ``keys``."""
    per_mailbox = (
        df.select(*keys, *MAIL_KEY).distinct().groupBy(*keys, "source_mail").count()
    )
    return per_mailbox.groupBy(*keys).agg(
        F.sum("count").alias("n_mails"), F.count("*").alias("n_mailboxes")
    )


def get_latest_labels(verdicts: DataFrame) -> DataFrame:
    """Return each mail's latest non-null verdict as ``label``, with its ``reviewed_at``.

    Ties are broken in favor of phishing.
    """
    verdict = F.struct("reviewed_at", F.col("is_phishing").alias("label"))
    return (
        verdicts.dropna(subset="is_phishing")
        .groupBy(*MAIL_KEY)
        .agg(F.max(verdict).alias("latest"))
        .select(*MAIL_KEY, "latest.*")
    )
