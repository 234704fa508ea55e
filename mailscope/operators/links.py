"""Extract links from raw messages, resolve short URLs and parse their hosts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions import mime, urls
from mailscope.functions.binding import let, once
from mailscope.functions.domains import PublicSuffixes
from mailscope.operators.messages import decode_message_body, select_per_message
from mailscope.scaling.joins import is_broadcastable, lookup
from mailscope.schemas import MAIL_KEY
from mailscope.workspace import materialize


def extract_message_links(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``(source_mail, id, url_no, url)`` for each message's distinct URLs, numbered from 1.

    ``passthrough_cols`` names extra columns of ``messages`` to keep.
    """
    distinct_urls = F.array_distinct(urls.find_urls(decode_message_body()["body"]))
    return (
        select_per_message(
            messages,
            found=distinct_urls,
            **{name: F.col(name) for name in passthrough_cols}
        )
        .select("*", F.posexplode("found").alias("place", "url"))
        .select(
            *MAIL_KEY, *passthrough_cols, (F.col("place") + 1).alias("url_no"), "url"
        )
    )


def count_link_occurrences(messages: DataFrame) -> DataFrame:
    """Return ``extract_message_links`` rows with ``n_occurrences``, the URL's count in the body."""
    # Prepend the distinct URLs to the full array. A URL's first position then gives its number and
    # the remaining positions are its occurrences, which avoids a quadratic search of the array.
    body_urls = urls.find_urls(decode_message_body()["body"])
    distinct_then_all = let(
        F.col("found"), lambda all_urls: F.concat(F.array_distinct(all_urls), all_urls)
    )
    return (
        select_per_message(messages, found=body_urls)
        .select(*MAIL_KEY, F.posexplode(distinct_then_all).alias("place", "url"))
        .groupBy(*MAIL_KEY, "url")
        .agg(
            (F.min("place") + 1).alias("url_no"),
            (F.count("*") - 1).alias("n_occurrences"),
        )
        .select(*MAIL_KEY, "url_no", "url", "n_occurrences")
    )


def get_current_targets(redirects: DataFrame) -> DataFrame:
    """Return ``(url, final_url)`` for each link whose latest redirect check succeeded."""
    return (
        redirects.groupBy("url")
        .agg(F.max_by("final_url", "checked_at").alias("final_url"))
        .filter(F.col("final_url").isNotNull())
    )


def get_short_link_targets(
    redirects: DataFrame, shorteners: Sequence[str] = urls.SHORTENERS
) -> DataFrame:
    """Return the current redirect targets of short links only."""
    return get_current_targets(
        redirects.filter(urls.is_short(F.col("url"), shorteners))
    )


def with_resolved_url(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``resolved_url``: the redirect target of ``url``, falling back to ``url`` itself."""
    return (
        lookup(links, targets, ["url"], "left", costly=True)
        .withColumn("resolved_url", F.coalesce("final_url", "url"))
        .select(*links.columns, "resolved_url")
    )


def with_resolved_short_url(
    links: DataFrame, redirects: DataFrame, shorteners: Sequence[str] = urls.SHORTENERS
) -> DataFrame:
    """Add ``resolved_url``, resolving short links only. Other links bypass any shuffle join."""
    targets = get_short_link_targets(redirects, shorteners)
    if is_broadcastable(targets):
        return with_resolved_url(links, targets)
    links = materialize(links)
    is_short = F.coalesce(urls.is_short(F.col("url"), shorteners), F.lit(False))
    other_links = links.filter(~is_short).withColumn("resolved_url", F.col("url"))
    return with_resolved_url(links.filter(is_short), targets).unionByName(other_links)


def extract_resolved_links(
    messages: DataFrame,
    redirects: DataFrame,
    shorteners: Sequence[str] = urls.SHORTENERS,
) -> DataFrame:
    """Extract message links and add ``is_short``, ``resolved_url`` and the resolved ``host``."""
    links = extract_message_links(messages).withColumn(
        "is_short", urls.is_short(F.col("url"), shorteners)
    )
    resolved = with_resolved_short_url(links, redirects, shorteners)
    return resolved.withColumn("host", once(urls.url_host(F.col("resolved_url"))))


def summarize_link_hosts(links: DataFrame, suffixes: PublicSuffixes) -> DataFrame:
    """Summarize ``extract_resolved_links`` by host: public suffix, base domain and mail count."""
    counts = links.groupBy("host").agg(F.count_distinct(*MAIL_KEY).alias("n_mails"))
    return suffixes.split(counts.filter(F.col("host").isNotNull())).select(
        "host", "public_suffix", "base_domain", "n_mails"
    )


def extract_links_tolerant(messages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return ``(source_mail, id, url, host)`` for every link a recipient could follow.

    Parsing is lenient: it handles nested MIME parts and malformed mail, ignores case and accepts
    ``www.`` links. Any link with a recorded redirect target is resolved, not just short links.
    """
    body_urls = urls.extract_normalized_urls(mime.decode_body_lenient(F.col("payload")))
    links = select_per_message(messages, found=body_urls).select(
        *MAIL_KEY, F.explode("found").alias("url")
    )
    return (
        with_resolved_url(links, get_current_targets(redirects))
        .select(*MAIL_KEY, F.col("resolved_url").alias("url"))
        .distinct()
        .withColumn("host", once(urls.url_host(urls.add_default_scheme(F.col("url")))))
        .filter(F.col("host").isNotNull())
    )
