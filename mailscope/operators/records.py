"""Transform raw messages into mail records: sender, receive time, links and link domains.

``parse_messages`` decodes every message once, and ``extract_records`` enriches it through lookups.
The records to publish and the messages to quarantine are both derived from that result.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions import mime, senders, text, times, urls
from mailscope.functions.domains import PublicSuffixes
from mailscope.operators import links
from mailscope.operators.messages import decode_message_body, select_per_message
from mailscope.scaling.joins import lookup
from mailscope.schemas import (
    FORMATTED_MAIL_SCHEMA,
    MAIL_KEY,
    MAIL_MESSAGES_SCHEMA,
    QUARANTINED_MESSAGES_SCHEMA,
)

_INPUT_PARTITION = "input_partition"


def parse_messages(
    messages: DataFrame, keep_copies: bool = False, zone: str = times.LOCAL_ZONE
) -> DataFrame:
    """Parse each message into a narrow row of senders, time, ``urls`` and any error ``reason``.

    With ``keep_copies``, duplicate fetches are counted per input partition rather than globally,
    so that publishing every copy remains distributed across tasks.
    """
    from_values = F.filter("payload.headers", senders.is_from_header)["value"]
    from_values_col = F.col("from_values")
    decoded_col = F.col("decoded")
    urls_col = F.col("urls")
    reason = (
        F.when(F.exists(from_values_col, senders.is_bad_from), "bad_from")
        .when(~times.is_epoch_millis(F.col("internal_date")), "bad_date")
        .when(F.exists(from_values_col, senders.is_bad_address), "bad_address")
        .otherwise(decoded_col["fault"])
    )
    received_on = times.local_time_text(
        times.from_epoch_millis(F.col("internal_date")), zone
    )
    # Shuffle the raw payload only for messages that are expected to be quarantined.
    is_quarantine_candidate = F.col("reason").isNotNull() | F.exists(
        urls_col, urls.has_unpaired_bracket
    )
    parsed_fields = F.struct(
        F.transform(from_values_col, senders.strict_sender).alias("senders"),
        received_on.alias("email_received_on"),
        urls_col,
        F.col("reason"),
        F.when(is_quarantine_candidate, F.struct(*MAIL_MESSAGES_SCHEMA.names)).alias(
            "original"
        ),
        _input_file_hash(messages).alias("input_file"),
    )
    parsed = (
        messages.filter(F.array_contains("payload.headers.name", "From"))
        .withColumns({"from_values": from_values, "decoded": decode_message_body()})
        .withColumns(
            {
                "urls": F.array_distinct(urls.find_urls(decoded_col["body"])),
                "reason": reason,
            }
        )
        .select(*MAIL_KEY, parsed_fields.alias("facts"))
    )
    if keep_copies:
        deduplicated = (
            parsed.withColumn(_INPUT_PARTITION, F.spark_partition_id())
            .groupBy(*MAIL_KEY, _INPUT_PARTITION)
            .agg(F.first("facts").alias("facts"), F.count("*").alias("n_copies"))
        )
    else:
        deduplicated = parsed.dropDuplicates(MAIL_KEY).withColumn("n_copies", F.lit(1))
    return deduplicated.select("*", "facts.*").drop("facts")


def extract_records(
    parsed: DataFrame,
    redirects: DataFrame,
    suffixes: PublicSuffixes,
    shorteners: Sequence[str] = urls.SHORTENERS,
) -> DataFrame:
    """Enrich ``parse_messages`` output with resolved short links, hosts and base domains."""
    resolved = links.with_resolved_short_url(
        _explode_links(parsed), redirects, shorteners
    )
    enriched = _collect_link_lists(
        resolved, urls.url_host(F.col("resolved_url")), suffixes
    )
    bad_url_reason = F.when(F.exists("list_urls", urls.has_unpaired_bracket), "bad_url")
    return enriched.withColumn("reason", F.coalesce("reason", bad_url_reason))


def get_accepted_records(extracted: DataFrame) -> DataFrame:
    """Format the valid messages from ``extract_records``, one row per From header and copy."""
    return _to_formatted_rows(
        extracted.filter(F.col("reason").isNull())
        .withColumn("copy_no", F.explode(F.sequence(F.lit(1), "n_copies")))
        .select("*", F.inline("senders"))
    )


def find_changed_ids(records: DataFrame, published: DataFrame) -> DataFrame:
    """Return ``(id, digest)`` for IDs whose records are new or changed since their last ``poll``.

    The digest covers all records for an ID, since the merge chooses among them.
    """
    digests = (
        records.select(
            "id", F.xxhash64(text.digest(*FORMATTED_MAIL_SCHEMA.names)).alias("digest")
        )
        .groupBy("id")
        .agg(F.xxhash64(F.sum(F.col("digest").cast("decimal(28,0)"))).alias("digest"))
    )
    last_digests = published.groupBy("id").agg(
        F.max_by("digest", "poll").alias("last_digest")
    )
    joined = digests.join(last_digests, "id", "left")
    return joined.filter(~F.col("digest").eqNullSafe(F.col("last_digest"))).drop(
        "last_digest"
    )


def find_invalid_messages(parsed: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return the ``extract_records`` rows with a ``reason``. Validation ignores base domains."""
    extracted = extract_records(parsed, redirects, PublicSuffixes([]))
    return extracted.select(*MAIL_KEY, "reason", "original", "input_file").dropna(
        subset="reason"
    )


def rejected_messages(extracted: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each invalid raw message with its ``reason``. Materialize ``extracted`` first."""
    rejected = extracted.filter(F.col("reason").isNotNull())
    with_payload = rejected.filter(F.col("original").isNotNull()).select(
        "original.*", "reason"
    )
    # A message whose only error is in a short link's target is re-read from its input file.
    without_payload = rejected.filter(F.col("original").isNull())
    # This collects at most one row per input file.
    if file_hashes := [
        row.input_file
        for row in without_payload.select("input_file").distinct().collect()
    ]:
        candidates = messages.filter(
            _input_file_hash(messages).isin(file_hashes)
        ).select(*MAIL_MESSAGES_SCHEMA.names)
        reloaded = lookup(
            candidates, without_payload.select(*MAIL_KEY, "reason").distinct(), MAIL_KEY
        )
        with_payload = with_payload.unionByName(reloaded)
    return with_payload.dropDuplicates(MAIL_KEY).select(
        *QUARANTINED_MESSAGES_SCHEMA.names
    )


def build_records_strict(
    messages: DataFrame, redirects: DataFrame, suffixes: PublicSuffixes
) -> DataFrame:
    """Build formatted rows from raw messages using strict parsing, dropping invalid messages."""
    return get_accepted_records(
        extract_records(parse_messages(messages), redirects, suffixes)
    )


def build_records_tolerant(
    messages: DataFrame,
    redirects: DataFrame,
    suffixes: PublicSuffixes,
    zone: str = times.LOCAL_ZONE,
) -> DataFrame:
    """Build exactly one formatted row per message, leaving unparseable fields empty."""
    from_value = F.coalesce(
        senders.first_header(F.col("payload.headers"), "From"), F.lit("")
    )
    received_on = times.local_time_text(
        times.from_epoch_millis(F.col("internal_date")), zone
    )
    parsed = select_per_message(
        messages,
        from_value=from_value,
        email_received_on=F.coalesce(received_on, F.lit("")),
        urls=urls.extract_normalized_urls(mime.decode_body_lenient(F.col("payload"))),
    )
    host = urls.url_host(urls.add_default_scheme(F.col("resolved_url")))
    resolved = links.with_resolved_url(
        _explode_links(parsed), links.get_current_targets(redirects)
    )
    return _to_formatted_rows(
        _collect_link_lists(resolved, host, suffixes)
        .withColumn("list_urls", F.array_distinct("list_urls"))
        .withColumn("sender", senders.parse_sender_lenient(F.col("from_value")))
        .select("*", "sender.*")
    )


def _input_file_hash(messages: DataFrame) -> Column:
    """Hash each row's input file path for file pruning, or return 0 without file metadata."""
    try:
        return F.xxhash64(messages.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        return F.lit(0)


def _row_key(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in (*MAIL_KEY, _INPUT_PARTITION)]


def _explode_links(parsed: DataFrame) -> DataFrame:
    """Explode messages to one row per ``url``, keeping one row for messages without URLs.

    The other non-key columns are packed into ``rest``, set only on each message's first row.
    """
    keys = _row_key(parsed)
    other_fields = F.struct(
        *(name for name in parsed.columns if name not in (*keys, "urls"))
    )
    is_first = F.coalesce("place", F.lit(0)) == 0
    return parsed.select("*", F.posexplode_outer("urls").alias("place", "url")).select(
        *keys, "place", "url", F.when(is_first, other_fields).alias("rest")
    )


def _collect_link_lists(
    resolved: DataFrame, host: Column, suffixes: PublicSuffixes
) -> DataFrame:
    """Aggregate resolved ``_explode_links`` rows into URL, host and base domain arrays per message.

    No shuffle is needed while the rows are still partitioned by message, which holds unless URL
    resolution shuffled them.
    """
    keys = _row_key(resolved)
    with_domains = suffixes.split(resolved.withColumn("host", host))
    link = F.struct("place", "resolved_url", "host", "base_domain")
    per_message = with_domains.groupBy(*keys).agg(
        F.first("rest", ignorenulls=True).alias("rest"),
        F.sort_array(F.collect_list(F.when(F.col("url").isNotNull(), link))).alias(
            "links"
        ),
    )
    return per_message.select(
        *keys,
        "rest.*",
        F.col("links.resolved_url").alias("list_urls"),
        text.distinct_values(F.col("links.host")).alias("list_url_domains"),
        text.distinct_values(F.col("links.base_domain")).alias("list_base_domains"),
    )


def _to_formatted_rows(df: DataFrame) -> DataFrame:
    delimited_columns = {
        "urls": text.join_list(F.col("list_urls")),
        "url_domains": text.join_list(F.col("list_url_domains")),
        "base_domain": text.join_list(F.col("list_base_domains")),
    }
    return df.withColumns(delimited_columns).select(*FORMATTED_MAIL_SCHEMA.names)
