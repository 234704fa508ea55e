"""Resolve short link redirect chains, detect hidden hosts and track target changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions import text, times, urls
from mailscope.functions.domains import canonical_host
from mailscope.operators.links import extract_message_links, get_short_link_targets
from mailscope.operators.matching import join_indicators
from mailscope.scaling.joins import except_keys, lookup
from mailscope.scaling.ordered import NearestScan, scan_groups
from mailscope.schemas import MAIL_KEY
from mailscope.sources.web import (
    MAX_HOPS,
    REDIRECT_STATUSES,
    RESOLVED,
    TOO_MANY,
    UNREACHABLE,
)
from mailscope.workspace import materialize


def follow_chains(hops: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Follow each recorded URL's redirects to ``resolved``, ``unreachable`` or ``too_many``.

    Uses pointer doubling: each iteration joins pending chains to the chains that start at their
    current URL. Thirty hops therefore take five joins, and cycles need no special handling.
    """
    status = F.col("status_code")
    initial_state = (
        F.when(
            _is_redirect(), _build_chain_state(None, F.col("next_url"), None, F.lit(1))
        )
        .when(
            status.isNull(),
            _build_chain_state(F.lit(UNREACHABLE), None, None, F.lit(0)),
        )
        .otherwise(_build_chain_state(F.lit(RESOLVED), F.col("url"), status, F.lit(0)))
    )
    chains = hops.select("url", initial_state.alias("chain"))
    for _ in range((max_hops + 1).bit_length()):
        chains = materialize(_double_chains(chains))

    chain = F.col("chain")
    limit_exceeded_state = _build_chain_state(
        F.lit(TOO_MANY), None, None, F.lit(max_hops)
    )
    final_state = F.when(chain["n_hops"] > max_hops, limit_exceeded_state).otherwise(
        chain
    )
    return chains.select("url", final_state.alias("end")).select(
        "url",
        "end.outcome",
        F.col("end.at").alias("final_url"),
        "end.final_status",
        "end.n_hops",
    )


def with_recorded_chains(
    links: DataFrame, hops: DataFrame, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Add the ``recorded`` responses in each link's chain so a task can replay it independently.

    Uses pointer doubling, as in ``follow_chains``, and stops once it covers more than ``max_hops``.
    """
    current_url = F.col("at")
    recorded = F.col("recorded")
    chains = hops.dropna(subset="status_code").select(
        "url",
        F.when(_is_redirect(), F.col("next_url")).alias("at"),
        F.array(F.struct("url", "status_code", "next_url")).alias("recorded"),
    )
    for _ in range(max_hops.bit_length()):
        next_chains = chains.toDF("at", "next", "onward")
        extended_chains = lookup(
            chains.filter(current_url.isNotNull()), next_chains, ["at"], "left"
        ).select(
            "url",
            "next",
            F.array_union(recorded, text.empty_array_if_null(F.col("onward"))),
        )
        chains = materialize(chains.filter(current_url.isNull()).union(extended_chains))
    return links.join(chains.drop("at"), "url", "left")


def find_unchecked_links(parsed: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return the distinct unchecked short links in the ``urls`` of parsed messages."""
    links = parsed.select(F.explode("urls").alias("url")).filter(
        urls.is_short(F.col("url"))
    )
    return except_keys(links.distinct(), redirects, ["url"])


def summarize_unchecked_short_links(
    messages: DataFrame, redirects: DataFrame
) -> DataFrame:
    """Return each distinct unchecked short link with its message count, ``n_mails``."""
    link_counts = (
        _extract_short_links(messages).groupBy("url").agg(F.count("*").alias("n_mails"))
    )
    return except_keys(link_counts, redirects, ["url"])


def resolve_recorded(links: DataFrame, hops: DataFrame) -> DataFrame:
    """Add ``final_url`` to distinct links from recorded responses; null where a chain fails."""
    return links.join(follow_chains(hops).select("url", "final_url"), "url", "left")


def find_hidden_hosts(
    messages: DataFrame, redirects: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return the message links that redirect from an unlisted host to a listed one.

    The result depends only on the link, so it is evaluated per redirect rather than per message.
    """
    targets = get_short_link_targets(redirects).withColumnRenamed(
        "final_url", "resolved_url"
    )
    listed_targets = materialize(
        _filter_newly_listed(targets, "url", "resolved_url", indicators).withColumn(
            "host", urls.url_host(F.col("resolved_url"))
        )
    )
    return lookup(
        _extract_short_links(messages), listed_targets, ["url"], costly=True
    ).select(*MAIL_KEY, "url", "resolved_url", "host", "indicator")


def detect_target_changes(redirects: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the checks in which a link's target changed.

    ``turned_bad`` flags changes from an unlisted host to a listed one.
    """
    checks = _get_successful_checks(redirects).withColumnRenamed("final_url", "new_url")
    with_previous = scan_groups(
        checks,
        ["url"],
        ["checked_at"],
        previous_checked_at=NearestScan("checked_at"),
        old_url=NearestScan("new_url"),
    )
    changes = materialize(
        with_previous.filter(F.col("old_url") != F.col("new_url")).select(
            "url", "checked_at", "previous_checked_at", "old_url", "new_url"
        )
    )
    join_keys = ["url", "checked_at"]
    newly_listed = _filter_newly_listed(changes, "old_url", "new_url", indicators)
    flags = newly_listed.select(*join_keys, F.lit(True).alias("turned_bad"))
    return changes.join(flags, join_keys, "left").fillna(False, "turned_bad")


def resolve_links_as_of_receipt(messages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return each message's short links with their target at receive time and current target.

    The as-of join unions checks and messages into one timeline per link and scans it in order.
    """
    with_received_at = messages.withColumn(
        "received_at", times.from_epoch_millis(F.col("internal_date"))
    )
    message_events = _extract_short_links(
        with_received_at.dropna(subset="received_at"), "received_at"
    ).select(
        "url", F.col("received_at").alias("at"), F.lit(True).alias("is_mail"), *MAIL_KEY
    )
    check_events = _get_successful_checks(redirects).select(
        "url",
        F.col("checked_at").alias("at"),
        F.lit(False).alias("is_mail"),
        "final_url",
    )
    timeline = materialize(
        message_events.unionByName(check_events, allowMissingColumns=True)
    )
    targets_at_receipt = scan_groups(
        timeline,
        ["url"],
        ["at", "is_mail", *MAIL_KEY],
        target_then=NearestScan("final_url"),
    ).filter("is_mail")
    current_targets = check_events.groupBy("url").agg(
        F.max_by("final_url", "at").alias("target_now")
    )
    has_changed = F.coalesce(F.col("target_then") != F.col("target_now"), F.lit(False))
    return lookup(
        targets_at_receipt, current_targets, ["url"], "left", costly=True
    ).select(
        *MAIL_KEY,
        "url",
        F.col("at").alias("received_at"),
        "target_then",
        "target_now",
        has_changed.alias("has_changed"),
    )


def _is_redirect() -> Column:
    return F.col("status_code").isin(*REDIRECT_STATUSES) & ~text.is_blank(
        F.col("next_url")
    )


def _extract_short_links(messages: DataFrame, *passthrough_columns: str) -> DataFrame:
    return extract_message_links(messages, *passthrough_columns).filter(
        urls.is_short(F.col("url"))
    )


def _get_successful_checks(redirects: DataFrame) -> DataFrame:
    return (
        redirects.select("url", "checked_at", "final_url")
        .dropna(subset="final_url")
        .distinct()
    )


def _filter_newly_listed(
    df: DataFrame, old_url_column: str, new_url_column: str, indicators: DataFrame
) -> DataFrame:
    """Return the distinct rows where the new URL's host is listed and the old URL's host is not.

    Adds the longest ``indicator`` that the new host matches.
    """
    hosts = df.select(
        "*",
        F.posexplode(F.array(old_url_column, new_url_column)).alias("is_new", "link"),
    ).withColumn("host", canonical_host(urls.url_host(F.col("link"))))
    return (
        join_indicators(hosts.drop("link"), indicators.select("indicator"))
        .groupBy(*df.columns)
        .agg(
            F.min("is_new").alias("only_new"),
            F.max_by("indicator", F.length("indicator")).alias("indicator"),
        )
        .filter(F.col("only_new") == 1)
        .drop("only_new")
    )


def _build_chain_state(
    outcome: Column | None,
    current_url: Column | None,
    final_status: Column | None,
    n_hops: Column,
) -> Column:
    """Build a chain state struct. ``at`` is the current URL; ``outcome`` is null while pending."""
    return F.struct(
        F.lit(outcome).cast("string").alias("outcome"),
        F.lit(current_url).cast("string").alias("at"),
        F.lit(final_status).cast("int").alias("final_status"),
        n_hops.alias("n_hops"),
    )


def _double_chains(chains: DataFrame) -> DataFrame:
    chain = F.col("chain")
    next_chain = F.col("onward")
    is_pending = chain["outcome"].isNull()
    pending_chains = chains.filter(is_pending).select("url", "chain.at", "chain.n_hops")
    next_chains = chains.select(F.col("url").alias("at"), chain.alias("onward"))
    extended_state = F.coalesce(
        next_chain.withField("n_hops", next_chain["n_hops"] + F.col("n_hops")),
        _build_chain_state(F.lit(UNREACHABLE), None, None, F.col("n_hops")),
    )
    extended_chains = lookup(pending_chains, next_chains, ["at"], "left").select(
        "url", extended_state.alias("chain")
    )
    return chains.filter(~is_pending).unionByName(extended_chains)
