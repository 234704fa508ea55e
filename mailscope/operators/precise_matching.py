"""Match messages against URL, IP address and sender feed entries rather than whole domains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions import addresses, text, urls
from mailscope.functions.binding import once
from mailscope.operators.feed import URL_TYPE
from mailscope.operators.mail import explode_hosts, explode_urls
from mailscope.scaling.joins import lookup
from mailscope.schemas import MAIL_KEY

ADDRESS_BLOCK_TYPE = "ip-dst"
SENDER_TYPE = "email-src"


def find_page_matches(formatted: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the message links that match a page in the feed, ignoring scheme and query string."""
    feed_pages = _aggregate_feed_values(
        feed, URL_TYPE, "page", urls.url_page_key(F.col("value"))
    )
    page_key = once(urls.url_page_key(F.col("url"))).alias("page")
    links = explode_urls(formatted).select(*MAIL_KEY, "url", page_key)
    return (
        lookup(links, feed_pages, ["page"])
        .select(*MAIL_KEY, "url", *feed_pages.columns)
        .distinct()
    )


def find_ip_matches(formatted: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the IPv4 link hosts that match an address or CIDR block in the feed.

    Each address is looked up once per distinct prefix length in the feed (at most 33), which
    turns the range join into an equi-join.
    """
    ip_block = F.col("ip_block")
    prefix_length = F.col("prefix_length")
    feed_blocks = (
        feed.filter(F.col("type") == ADDRESS_BLOCK_TYPE)
        .select(text.trim(F.col("value")).alias("ip_block"))
        .filter(addresses.is_cidr_block(ip_block))
        .distinct()
        .withColumn("prefix_length", addresses.prefix_length(ip_block))
        .withColumn(
            "network",
            addresses.network_prefix(addresses.address_to_int(ip_block), prefix_length),
        )
    )
    prefix_lengths = [
        row[0] for row in feed_blocks.select(prefix_length).distinct().collect()
    ]
    host_networks = (
        explode_hosts(formatted)
        .filter(addresses.is_address(F.col("host")))
        .select(
            *MAIL_KEY, "host", addresses.address_to_int(F.col("host")).alias("number")
        )
        .withColumn(
            "prefix_length", F.explode(F.lit(prefix_lengths).cast("array<int>"))
        )
        .withColumn("network", addresses.network_prefix(F.col("number"), prefix_length))
    )
    return (
        lookup(host_networks, feed_blocks, ["prefix_length", "network"])
        .select(*MAIL_KEY, "host", "ip_block")
        .distinct()
    )


def find_sender_matches(formatted: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the messages whose sender address is in the feed, compared case-insensitively.

    Falls back to ``name`` for a bare address, because strict parsing stores it there.
    """
    feed_senders = _aggregate_feed_values(
        feed, SENDER_TYPE, "sender", F.lower(text.trim(F.col("value")))
    )
    bare_address = F.when(F.col("name").contains("@"), F.col("name"))
    address = F.coalesce(text.null_if_empty(F.col("email_address")), bare_address)
    senders = formatted.select(
        *MAIL_KEY, once(F.lower(text.trim(address))).alias("sender")
    )
    return (
        lookup(senders, feed_senders, ["sender"])
        .select(*MAIL_KEY, *feed_senders.columns)
        .distinct()
    )


def _aggregate_feed_values(
    feed: DataFrame, entry_type: str, key_column: str, key_expr: Column
) -> DataFrame:
    """Return the entry count and first listing time per non-empty value of one feed entry type."""
    return (
        feed.filter(F.col("type") == entry_type)
        .withColumn(key_column, once(key_expr))
        .filter(F.col(key_column) != "")
        .groupBy(key_column)
        .agg(
            F.count_distinct("entry_id").alias("n_entries"),
            F.min("listed_at").alias("first_listed_at"),
        )
    )
