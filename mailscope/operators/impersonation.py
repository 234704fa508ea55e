"""Impersonation and spoofing heuristics that do not depend on the threat feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions import senders, urls
from mailscope.functions.binding import once
from mailscope.functions.domains import (
    PublicSuffixes,
    canonical_host,
    first_labels,
    label_count,
)
from mailscope.operators import mail
from mailscope.operators.messages import decode_message_body, select_per_message
from mailscope.scaling.joins import lookup
from mailscope.schemas import MAIL_KEY
from mailscope.workspace import materialize


def lookalike_domains(
    formatted: DataFrame, min_length: int = 6, min_ratio: int = 5
) -> DataFrame:
    """Find linked base domains one edit from a domain in at least ``min_ratio`` times as many mails.

    Two names have edit distance 1 if and only if deleting a character from one yields the other,
    or deleting the same position from both yields the same string. Joining on these deletion
    variants finds all such pairs. Names per join key are bounded by key length times alphabet size.
    """
    name = F.col("name")
    domain_counts = materialize(
        mail.explode_non_null(formatted, "list_base_domains", "base")
        .select(*MAIL_KEY, F.lower("base").alias("name"))
        .filter((F.length(name) >= min_length) & ~name.contains("."))
        .groupBy(name)
        .agg(F.count_distinct(*MAIL_KEY).alias("n_mails"))
    )
    lookalike_variants = _generate_deletion_variants(domain_counts, "lookalike")
    imitated_variants = _generate_deletion_variants(
        domain_counts.filter(F.col("n_mails") >= min_ratio), "imitated"
    )
    lookalike_pos = F.col("lookalike_place")
    imitated_pos = F.col("imitated_place")
    return (
        lookalike_variants.join(imitated_variants, "remainder")
        .filter(
            (lookalike_pos == imitated_pos) | (lookalike_pos == 0) | (imitated_pos == 0)
        )
        .filter(F.col("lookalike") != F.col("imitated"))
        .filter(F.col("imitated_mails") >= min_ratio * F.col("lookalike_mails"))
        .select("lookalike", "imitated", "lookalike_mails", "imitated_mails")
        .distinct()
    )


def embedded_domains(
    formatted: DataFrame, suffixes: PublicSuffixes, min_ratio: int = 5
) -> DataFrame:
    """Hosts like ``bank.example.evil.test``, whose subdomain spells out another site's domain.

    That domain must be linked in at least ``min_ratio`` times as many mails as the host.
    """
    links = mail.explode_hosts(formatted).withColumn(
        "host", canonical_host(F.col("host"))
    )
    domain_counts = (
        suffixes.with_registered_domain(links, "host", "imitated")
        .groupBy("imitated")
        .agg(F.count_distinct(*MAIL_KEY).alias("imitated_mails"))
        .filter(F.col("imitated_mails") >= min_ratio)
    )
    host_counts = links.groupBy("host").agg(
        F.count_distinct(*MAIL_KEY).alias("host_mails")
    )
    subdomain_depth = label_count(F.col("host")) - label_count(F.col("real_domain"))
    host_prefixes = (
        suffixes.with_registered_domain(host_counts, "host", "real_domain")
        .filter(subdomain_depth >= 2)
        .withColumn("n_labels", F.explode(F.sequence(F.lit(2), subdomain_depth)))
        .withColumn("opening", first_labels(F.col("host"), F.col("n_labels")))
    )
    candidates = suffixes.with_registered_domain(host_prefixes, "opening", "imitated")
    return (
        lookup(candidates, domain_counts, ["imitated"], costly=True)
        .filter(F.col("imitated") != F.col("real_domain"))
        .filter(F.col("imitated_mails") >= min_ratio * F.col("host_mails"))
        .select("host", "real_domain", "imitated", "host_mails", "imitated_mails")
        .distinct()
    )


def find_spoofed_display_names(formatted: DataFrame) -> DataFrame:
    """Find sender domains using a display name that another domain uses in more mails."""
    sender_names = formatted.select(
        *MAIL_KEY,
        F.lower(senders.unquote_name(F.col("name"))).alias("display_name"),
        F.lower("domain_name").alias("sender_domain"),
    ).filter((F.col("display_name") != "") & (F.col("sender_domain") != ""))
    usage_counts = materialize(
        mail.count_mails_and_mailboxes(sender_names, "display_name", "sender_domain")
    )
    most_used_first = F.struct(-F.col("n_mails"), "sender_domain")
    top_domains = usage_counts.groupBy("display_name").agg(
        F.min_by("sender_domain", most_used_first).alias("usual_domain"),
        F.max("n_mails").alias("usual_mails"),
    )
    return lookup(usage_counts, top_domains, ["display_name"]).filter(
        F.col("n_mails") < F.col("usual_mails")
    )


def find_sender_link_mismatches(
    formatted: DataFrame, suffixes: PublicSuffixes
) -> DataFrame:
    """Find mails that contain links, but none to the sender's base domain."""
    mails = (
        mail.explode_non_null(
            formatted.filter(F.col("domain_name") != ""), "list_base_domains", "base"
        )
        .filter(F.col("base") != "")
        .groupBy(*MAIL_KEY, F.lower("domain_name").alias("sender_domain"))
        .agg(F.sort_array(F.collect_set("base")).alias("link_bases"))
    )
    sender_base = once(F.col("base_domain")).alias("sender_base")
    return (
        suffixes.split(mails, "sender_domain")
        .select(*MAIL_KEY, "sender_domain", sender_base, "link_bases")
        .filter(~F.array_contains("link_bases", F.col("sender_base")))
    )


def find_anchor_mismatches(messages: DataFrame) -> DataFrame:
    """Count HTML anchors whose displayed and target hosts differ, per message and host pair."""
    anchor = F.col("anchor")
    anchors_with_url_text = F.filter(
        urls.find_anchors(decode_message_body()["body"]),
        lambda tag: tag.like("%>%://%"),
    )
    hosts = F.struct(
        urls.url_host(urls.anchor_text(anchor)).alias("shown_host"),
        urls.url_host(urls.anchor_target(anchor)).alias("target_host"),
    )
    return (
        select_per_message(messages, anchors=anchors_with_url_text)
        .withColumn("anchor", F.explode("anchors"))
        .withColumn("hosts", once(hosts))
        .select(*MAIL_KEY, "hosts.*")
        .filter(F.col("shown_host") != F.col("target_host"))
        .groupBy(*MAIL_KEY, "shown_host", "target_host")
        .agg(F.count("*").alias("n_anchors"))
    )


def find_reply_to_mismatches(messages: DataFrame) -> DataFrame:
    """Find messages whose Reply-To and From addresses have different domains."""
    headers = F.col("payload.headers")
    header_values = (
        messages.withColumn("reply", once(senders.first_header(headers, "Reply-To")))
        .dropna(subset="reply")
        .select(*MAIL_KEY, senders.first_header(headers, "From").alias("from"), "reply")
        .distinct()
    )
    columns: list[Column] = []
    for header in ("from", "reply"):
        header_values = header_values.withColumn(
            header, once(senders.parse_sender_lenient(F.col(header)))
        )
        columns.append(F.col(header)["email_address"].alias(f"{header}_address"))
        columns.append(F.col(header)["domain_name"].alias(f"{header}_domain"))
    from_domain = F.col("from_domain")
    reply_domain = F.col("reply_domain")
    return header_values.select(*MAIL_KEY, *columns).filter(
        (from_domain != "") & (reply_domain != "") & (from_domain != reply_domain)
    )


def _generate_deletion_variants(domain_counts: DataFrame, col_prefix: str) -> DataFrame:
    """Return each name's single-character deletions as ``remainder``; position 0 is unchanged."""
    name, pos = F.col("name"), F.col("place")
    return domain_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length(name)))
    ).select(
        name.alias(col_prefix),
        F.col("n_mails").alias(f"{col_prefix}_mails"),
        pos.alias(f"{col_prefix}_place"),
        F.concat(F.left(name, pos - 1), F.substr(name, pos + 1)).alias("remainder"),
    )
