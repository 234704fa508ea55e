"""Match mail against indicators and build alerts from the matches.

A host matches an indicator if it equals the indicator or is a subdomain of it. Exploding each host
into its parent domains turns this into an equi-join, regardless of the number of indicators.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions import mime, senders, text, urls
from mailscope.functions.domains import canonical_host, label_count, last_labels
from mailscope.operators import links
from mailscope.operators.listing import filter_monitored_mailboxes
from mailscope.operators.messages import filter_inbox, select_per_message
from mailscope.scaling.joins import is_broadcastable, lookup, filter_unseen_keys
from mailscope.schemas import MAIL_KEY
from mailscope.workspace import materialize

LINK = "link"
SENDER = "sender"


def explode_parent_domains(df: DataFrame, host_col: str = "host") -> DataFrame:
    """Explode each host into itself and its parent domains, as the join key ``indicator``."""
    depths = F.explode(F.sequence(F.lit(1), label_count(F.col(host_col))))
    return (
        df.withColumn("_depth", depths)
        .withColumn("indicator", last_labels(F.col(host_col), F.col("_depth")))
        .drop("_depth")
    )


def join_indicators(
    df: DataFrame,
    indicators: DataFrame,
    host_col: str = "host",
    *,
    costly: bool = False
) -> DataFrame:
    """Join each row to every indicator that matches the canonical host in ``host_col``.

    A small feed is broadcast. A large feed is first joined to the distinct hosts, so that ``df``
    is joined only to the listed hosts that actually occur in it. See ``lookup`` for the meaning
    of ``costly``.
    """
    if is_broadcastable(indicators):
        return lookup(explode_parent_domains(df, host_col), indicators, ["indicator"])
    if costly:
        df = materialize(df)
    candidates = explode_parent_domains(df.select(host_col).distinct(), host_col)
    matched_hosts = materialize(
        lookup(candidates, indicators, ["indicator"], costly=True)
    )
    return lookup(df, matched_hosts, [host_col])


def flag_listed(
    df: DataFrame, indicators: DataFrame, host_col: str = "host"
) -> DataFrame:
    """Add ``is_listed`` to distinct rows: whether the canonicalized host matches an indicator."""
    candidates = explode_parent_domains(
        df.withColumn("_host", canonical_host(F.col(host_col))), "_host"
    )
    indicator_flags = indicators.select("indicator", F.lit(True).alias("_known"))
    return (
        lookup(candidates, indicator_flags, ["indicator"], "left", costly=True)
        .groupBy(*df.columns)
        .agg((F.count("_known") > 0).alias("is_listed"))
    )


def extract_candidate_hosts(
    df: DataFrame, keys: Sequence[str] = tuple(MAIL_KEY)
) -> DataFrame:
    """Return ``(*keys, matched_on, host)`` for each row's canonical sender domain and link hosts."""
    sender_and_link_hosts = F.concat(
        F.array("domain_name"), text.empty_array_if_null(F.col("list_url_domains"))
    )
    return (
        df.select(*keys, F.posexplode(sender_and_link_hosts).alias("place", "host"))
        .filter(F.col("host") != "")
        .select(
            *keys,
            F.when(F.col("place") == 0, SENDER).otherwise(LINK).alias("matched_on"),
            canonical_host(F.col("host")).alias("host"),
        )
    )


def find_hits(formatted: DataFrame, indicators: DataFrame) -> DataFrame:
    """Join candidate hosts to their matching indicators. A mail may have duplicate hits."""
    return join_indicators(extract_candidate_hosts(formatted), indicators)


def with_received_on(df: DataFrame, formatted: DataFrame) -> DataFrame:
    """Add each mail's minimum ``email_received_on`` across all of its rows, matched or not."""
    received = formatted.groupBy(*MAIL_KEY).agg(
        F.min("email_received_on").alias("email_received_on")
    )
    return lookup(df, received, MAIL_KEY, "left", costly=True)


def find_matches(formatted: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return one row per mail, match source (``link`` or ``sender``), host and indicator."""
    match_cols = ["matched_on", "host", "indicator"]
    hits = find_hits(formatted, indicators).select(*MAIL_KEY, *match_cols).distinct()
    return with_received_on(hits, formatted).select(
        *MAIL_KEY, "email_received_on", *match_cols
    )


def summarize_hits(hits: DataFrame, keys: Sequence[str] = tuple(MAIL_KEY)) -> DataFrame:
    """Return the distinct hit count (``n_matches``) and sorted ``indicators`` for each key."""
    return (
        hits.select(*keys, "matched_on", "host", "indicator")
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("n_matches"), _sorted_indicators())
    )


def build_new_alerts(
    formatted: DataFrame, indicators: DataFrame, alerted: DataFrame
) -> DataFrame:
    """Build one alert for each matching mail whose ``(source_mail, id)`` is not in ``alerted``."""
    new_alerts = filter_unseen_keys(
        summarize_hits(find_hits(formatted, indicators)), alerted, MAIL_KEY
    )
    return with_received_on(new_alerts, formatted).select(
        *MAIL_KEY, "email_received_on", "n_matches", "indicators"
    )


def screen_messages(
    messages: DataFrame,
    mailboxes: DataFrame,
    redirects: DataFrame,
    indicators: DataFrame,
) -> DataFrame:
    """Match raw inbox messages of monitored mailboxes against indicators, using lenient parsing."""
    parsed = select_per_message(
        filter_inbox(messages),
        from_value=senders.first_header(F.col("payload.headers"), "From"),
        found=urls.extract_normalized_urls(mime.decode_body_lenient(F.col("payload"))),
    )
    # A null URL is a sentinel for the sender, so one pass covers both senders and links.
    is_sender = F.col("url").isNull()
    candidates = (
        filter_monitored_mailboxes(parsed, mailboxes, costly=True)
        .withColumn(
            "url", F.explode(F.array_prepend("found", F.lit(None).cast("string")))
        )
        .withColumn(
            "sender",
            F.when(is_sender, senders.parse_sender_lenient(F.col("from_value"))),
        )
        .select(*MAIL_KEY, "url", "sender.domain_name")
    )
    host = F.coalesce(
        "domain_name", urls.url_host(urls.add_default_scheme(F.col("resolved_url")))
    )
    hosts = links.with_resolved_url(
        candidates, links.get_current_targets(redirects)
    ).select(
        *MAIL_KEY, is_sender.alias("is_sender"), canonical_host(host).alias("host")
    )
    return (
        join_indicators(hosts, indicators, costly=True)
        .groupBy(*MAIL_KEY)
        .agg(
            F.bool_or("is_sender").alias("sender_listed"),
            F.count_distinct(F.when(~F.col("is_sender"), F.col("host"))).alias(
                "n_listed_hosts"
            ),
            _sorted_indicators(),
        )
    )


def _sorted_indicators() -> Column:
    return F.sort_array(F.collect_set("indicator")).alias("indicators")
