"""Streaming queries that match mail against the threat feed as either side arrives."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailscope.functions.domains import canonical_host, label_count
from mailscope.operators import mail, matching
from mailscope.operators.feed import filter_domain_entries
from mailscope.operators.landing import parse_records
from mailscope.scaling.heavy_hitters import get_shuffle_partitions
from mailscope.scaling.joins import filter_unseen_keys
from mailscope.schemas import LONG, MAIL_KEY, STRING, STRING_ARRAY, TIMESTAMP, struct_of
from mailscope.sources.batch_log import BatchLog
from mailscope.streaming.runtime import (
    DEFAULT_INTERVAL,
    TableReader,
    get_batch_tag,
    deduplicate_stream,
    get_first_seen_rows,
    get_or_init_checkpoint_value,
    start,
    start_foreach_batch,
    state_on_disk,
)
from mailscope.workspace import materialize

LANDED_ALERTS_SCHEMA = struct_of(
    source_mail=STRING, id=STRING, seq=LONG, n_matches=LONG, indicators=STRING_ARRAY
)
SWEPT_MAIL_SCHEMA = struct_of(
    source_mail=STRING, id=STRING, entry_id=LONG, indicator=STRING, listed_at=TIMESTAMP
)
NEW_HOSTS_SCHEMA = struct_of(
    host=STRING, seq=LONG, loaded_at=TIMESTAMP, id=STRING, source_mail=STRING
)
LIVE_MATCHES_SCHEMA = struct_of(id=STRING, host=STRING, indicator=STRING)
MAIL_HOSTS_SCHEMA = struct_of(
    source_mail=STRING,
    id=STRING,
    email_received_on=STRING,
    matched_on=STRING,
    host=STRING,
)

# Number of salt buckets per domain in the join state. The feed's state grows by this factor.
JOIN_SALTS_SETTING = "spark.mailscope.joinSalts"
_MIN_SALT_BUCKETS = 16
_TOP_LEVEL_FACTOR = 64


def start_screening(
    landing: DataFrame,
    feed: DataFrame,
    indicators: TableReader,
    sent_alerts: TableReader,
    mail_hosts: BatchLog,
    alerts: BatchLog,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append one alert per matching email, whether its record or the feed entry arrives first.

    New records are matched against all ``indicators``, which must include those already delivered
    by ``feed``. The full host history in ``mail_hosts`` is scanned only when a batch has new feed
    entries. A single query handles both cases to avoid a race condition on the same email.
    """
    record_key = [*MAIL_KEY, "email_received_on"]

    def screen_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = get_batch_tag(batch_df, batch_id)
        if alerts.find(tag):
            return
        raw_df = batch_df.filter(F.col("record_content").isNotNull()).select(
            *landing.columns
        )
        parsed_df = parse_records(
            raw_df, [*record_key, "domain_name", "list_url_domains"]
        )
        hosts_df = matching.extract_candidate_hosts(
            parsed_df.dropna(subset="source_mail"), record_key
        )
        hosts_batch = mail_hosts.find(tag) or mail_hosts.append(
            hosts_df.distinct(), tag
        )
        indicators_df = indicators().select("indicator")
        matches_df = matching.join_indicators(
            mail_hosts.read([hosts_batch]), indicators_df
        )
        new_indicators_df = materialize(
            filter_domain_entries(batch_df).select("indicator").distinct()
        )
        if not new_indicators_df.isEmpty():
            matches_df = matches_df.unionByName(
                matching.join_indicators(mail_hosts.read(), new_indicators_df)
            )
        candidates_df = _get_first_row_per_key(
            matching.summarize_hits(matches_df, record_key), MAIL_KEY, "n_matches"
        )
        alerted_df = (
            alerts.read().select(*MAIL_KEY).unionByName(sent_alerts().select(*MAIL_KEY))
        )
        alerts.append(filter_unseen_keys(candidates_df, alerted_df, MAIL_KEY), tag)

    combined_df = landing.unionByName(
        feed.select("type", "value"), allowMissingColumns=True
    )
    return start_foreach_batch(combined_df, screen_batch, checkpoint, interval)


def start_alerting(
    landing: DataFrame,
    indicators: TableReader,
    sent_alerts: TableReader,
    alerts: BatchLog,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append an alert for each email's first matching record, unless one was already sent.

    ``landing`` must arrive in ``seq`` order.
    """
    record_key = [*MAIL_KEY, "seq"]

    def find_matching_records(batch_df: DataFrame) -> DataFrame:
        parsed_df = parse_records(
            batch_df, ["source_mail", "domain_name", "list_url_domains"]
        )
        hosts_df = matching.extract_candidate_hosts(
            parsed_df.dropna(subset="source_mail"), record_key
        )
        matches_df = matching.join_indicators(
            hosts_df, indicators().select("indicator"), costly=True
        )
        return matching.summarize_hits(matches_df, record_key)

    batch_handler = _make_first_match_appender(
        find_matching_records, MAIL_KEY, "seq", alerts, sent_alerts
    )
    return start_foreach_batch(landing, batch_handler, checkpoint, interval)


def start_sweeping(
    feed: DataFrame,
    formatted: TableReader,
    swept: BatchLog,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append each matching stored email once, with the first feed entry that matches it.

    ``feed`` must arrive in ``entry_id`` order. A batch of entries small enough to broadcast needs
    one scan of the stored emails' hosts and shuffles only the matches.
    """

    def find_matching_mail(batch_df: DataFrame) -> DataFrame:
        entries_df = filter_domain_entries(batch_df).select(
            "indicator", "entry_id", "listed_at"
        )
        first_entries_df = _get_first_row_per_key(entries_df, ["indicator"], "entry_id")
        return matching.find_hits(formatted(), first_entries_df).select(
            *SWEPT_MAIL_SCHEMA.names
        )

    batch_handler = _make_first_match_appender(
        find_matching_mail, MAIL_KEY, "entry_id", swept
    )
    return start_foreach_batch(feed, batch_handler, checkpoint, interval)


def start_announcing_hosts(
    landing: DataFrame,
    formatted: DataFrame,
    announced: BatchLog,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append each link host not found in stored mail, with the first record that contains it.

    ``landing`` must arrive in ``seq`` order. Previously seen hosts are tracked in streaming state,
    so ``announced`` is never scanned.
    """
    stored_hosts_df = materialize(mail.get_distinct_hosts(formatted))
    parsed_df = parse_records(landing, ["source_mail", "list_url_domains"])
    first_seen_df = get_first_seen_rows(
        mail.explode_hosts(parsed_df).select(*NEW_HOSTS_SCHEMA.names), ["host"], "seq"
    )

    def append_new_hosts(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if it is already logged, so that its state is committed.
        tag = get_batch_tag(batch_df, batch_id)
        hosts_df = materialize(batch_df)
        if not announced.find(tag):
            announced.append(
                filter_unseen_keys(hosts_df, stored_hosts_df, ["host"]), tag
            )

    with state_on_disk(landing.sparkSession):
        return start_foreach_batch(
            first_seen_df, append_new_hosts, checkpoint, interval, "update"
        )


def start_live_matching(
    landing: DataFrame,
    feed: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append each ``(id, host, indicator)`` match once, regardless of which side arrives first.

    Both sides are retained in stream-stream join state. The join keys cannot be rebalanced later,
    so they are salted up front. Top-level domains, which most hosts share, get the most buckets.
    By default each domain is spread over a third of the tasks, enough to avoid skew from a domain
    that accounts for a third of all mail.
    """
    spark = landing.sparkSession
    configured_salts = spark.conf.get(
        JOIN_SALTS_SETTING,
        str(max(get_shuffle_partitions(spark) // 3, _MIN_SALT_BUCKETS)),
    )
    base_salts = get_or_init_checkpoint_value(
        spark, checkpoint, "salts", int(configured_salts)
    )
    is_top_level = label_count(F.col("indicator")) == 1
    n_salts = F.when(is_top_level, base_salts * _TOP_LEVEL_FACTOR).otherwise(base_salts)
    hosts_df = mail.explode_hosts(parse_records(landing, ["list_url_domains"])).select(
        "id", canonical_host(F.col("host")).alias("host")
    )
    candidates_df = matching.explode_parent_domains(
        deduplicate_stream(hosts_df)
    ).withColumn("salt", F.pmod(F.hash("id", "host"), n_salts))
    indicators = deduplicate_stream(
        filter_domain_entries(feed).select("indicator")
    ).withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
    matches_df = candidates_df.join(indicators, ["indicator", "salt"]).select(
        *LIVE_MATCHES_SCHEMA.names
    )
    writer = matches_df.writeStream.format("parquet").option("path", path)
    with state_on_disk(spark):
        return start(writer, checkpoint, interval)


def _make_first_match_appender(
    find_matches: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    order_col: str,
    log: BatchLog,
    read_existing: TableReader | None = None,
) -> Callable[[DataFrame, int], None]:
    """Build a handler that appends the first match per key not in ``log`` or ``read_existing``."""

    def append_first_matches(batch_df: DataFrame, batch_id: int) -> None:
        tag = get_batch_tag(batch_df, batch_id)
        if log.find(tag):
            return
        seen_keys_df = log.read().select(*keys)
        if read_existing is not None:
            seen_keys_df = seen_keys_df.unionByName(read_existing().select(*keys))
        log.append(
            filter_unseen_keys(
                _get_first_row_per_key(find_matches(batch_df), keys, order_col),
                seen_keys_df,
                keys,
            ),
            tag,
        )

    return append_first_matches


def _get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.min_by(value_struct, order_col).alias("first"))
        .select(*keys, "first.*")
    )
