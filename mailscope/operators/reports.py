"""Reports on feed matches by alert, indicator, mailbox, day and sender domain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions import times
from mailscope.functions.domains import canonical_host
from mailscope.operators import mail, matching
from mailscope.scaling.joins import lookup
from mailscope.schemas import MAIL_KEY
from mailscope.workspace import materialize


def alert_audit(
    formatted: DataFrame, indicators: DataFrame, sent_alerts: DataFrame
) -> DataFrame:
    """Assign a ``finding`` to every message that matches an indicator or triggered an alert.

    In order of precedence: ``missing`` (no alert), ``not_stored``, ``unfounded`` (no match),
    ``repeated`` and ``ok``.
    """
    combined = _union_all(
        sent_alerts.select(*MAIL_KEY, "sent_at").distinct(),
        formatted.select(*MAIL_KEY, F.lit(True).alias("is_stored")),
        matching.find_hits(formatted, indicators).select(
            *MAIL_KEY, F.lit(True).alias("is_matched")
        ),
    )
    n_sent = F.col("n_sent")
    finding = (
        F.when(n_sent == 0, "missing")
        .when(~F.col("is_stored"), "not_stored")
        .when(~F.col("is_matched"), "unfounded")
        .when(n_sent > 1, "repeated")
        .otherwise("ok")
    )
    return (
        combined.groupBy(*MAIL_KEY)
        .agg(
            F.count("sent_at").alias("n_sent"),
            F.min("sent_at").alias("first_sent_at"),
            _any_non_null("is_stored"),
            _any_non_null("is_matched"),
        )
        .filter((n_sent > 0) | F.col("is_matched"))
        .select(*MAIL_KEY, finding.alias("finding"), "n_sent", "first_sent_at")
    )


def retro_hunt(formatted: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return matching messages received before any of their indicators was listed, with the lag."""
    earliest_listing = F.min(
        F.struct(F.col("first_listed_at").alias("known_at"), "indicator")
    )
    first_listings = (
        matching.find_hits(formatted, indicators)
        .groupBy(*MAIL_KEY)
        .agg(earliest_listing.alias("first"))
    )
    received_at = F.col("received_at")
    known_at = F.col("known_at")
    return (
        matching.with_received_on(first_listings, formatted)
        .withColumn(
            "received_at", times.to_utc(times.parse_time(F.col("email_received_on")))
        )
        .select(*MAIL_KEY, "first.indicator", received_at, "first.known_at")
        .filter(known_at > received_at)
        .withColumn("blind_seconds", times.seconds_between(received_at, known_at))
    )


def summarize_indicator_sightings(
    formatted: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return message, mailbox and host counts and first and last seen times per indicator.

    Indicators with no sightings are included with zero counts.
    """
    seen_at = times.parse_time(F.col("email_received_on"))
    sightings = (
        matching.find_matches(formatted, indicators)
        .withColumn("seen", seen_at)
        .groupBy("indicator")
        .agg(
            F.count_distinct(*MAIL_KEY).alias("n_mails"),
            F.count_distinct("source_mail").alias("n_mailboxes"),
            F.count_distinct("host").alias("n_hosts"),
            F.min("seen").cast("string").alias("first_seen"),
            F.max("seen").cast("string").alias("last_seen"),
        )
    )
    return indicators.select("indicator").join(sightings, "indicator", "left").fillna(0)


def compute_mailbox_exposure(
    formatted: DataFrame, indicators: DataFrame, mailboxes: DataFrame
) -> DataFrame:
    """Return each monitored mailbox's match rate and its rank by number of matching messages."""
    message_counts = formatted.groupBy("source_mail").agg(
        F.count_distinct("id").alias("n_mails")
    )
    match_counts = (
        matching.find_hits(formatted, indicators)
        .groupBy("source_mail")
        .agg(
            F.count_distinct("id").alias("n_matched"),
            F.count_distinct("indicator").alias("n_indicators"),
        )
    )
    exposure = materialize(
        mailboxes.select("source_mail")
        .distinct()
        .join(message_counts, "source_mail", "left")
        .join(match_counts, "source_mail", "left")
        .fillna(0)
        .withColumn("matched_share", F.try_divide("n_matched", "n_mails"))
    )
    # Rank over a histogram of counts to avoid sorting all mailboxes in one task. Distinct counts
    # sum to at most the number of messages, so there are fewer than sqrt(2 * messages) + 1 of them.
    higher_counts_window = Window.orderBy(F.desc("n_matched")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = F.coalesce(F.sum("count").over(higher_counts_window), F.lit(0)) + 1
    ranks = (
        exposure.groupBy("n_matched")
        .count()
        .select("n_matched", rank.alias("exposure_rank"))
    )
    return lookup(exposure, ranks, ["n_matched"], "left").select(
        *exposure.columns, "exposure_rank"
    )


def compute_daily_trend(formatted: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return daily message, match and affected mailbox counts, and the rolling 7-day match rate."""
    day = F.col("received_day")
    messages = (
        _union_all(
            formatted.select(
                *MAIL_KEY, times.parse_day(F.col("email_received_on")).alias("day")
            ),
            matching.find_hits(formatted, indicators).select(
                *MAIL_KEY, F.lit(True).alias("is_matched")
            ),
        )
        .groupBy(*MAIL_KEY)
        .agg(F.min("day").alias("received_day"), _any_non_null("is_matched"))
    )
    daily_counts = (
        messages.filter(day.isNotNull())
        .groupBy(day)
        .agg(
            F.count("*").alias("n_mails"),
            F.count_if("is_matched").alias("n_matched"),
            F.count_distinct(F.when(F.col("is_matched"), F.col("source_mail"))).alias(
                "n_mailboxes_hit"
            ),
        )
    )
    # This unpartitioned window runs in one task, but over only one row per calendar day.
    week_window = Window.orderBy(F.unix_date(day)).rangeBetween(-6, 0)
    week_share = F.sum("n_matched").over(week_window) / F.sum("n_mails").over(
        week_window
    )
    return daily_counts.withColumn("week_share", week_share)


def compute_sender_domain_reputation(
    formatted: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Count messages, mailboxes and messages with a listed link per sender domain.

    ``is_listed`` flags whether the sender domain itself is listed.
    """
    keys = ["sender_domain", *MAIL_KEY]
    with_domain = formatted.withColumn(
        "sender_domain", canonical_host(F.col("domain_name"))
    ).filter(F.col("sender_domain") != "")
    hits = matching.join_indicators(
        matching.extract_candidate_hosts(with_domain, keys), indicators
    )
    per_message = (
        _union_all(with_domain.select(*keys), hits.select(*keys, "matched_on"))
        .groupBy(*keys)
        .agg(_has_match_on(matching.LINK), _has_match_on(matching.SENDER))
    )
    n_mails = F.count("*")
    n_bad_mails = F.count_if(matching.LINK)
    return per_message.groupBy("sender_domain").agg(
        n_mails.alias("n_mails"),
        F.count_distinct("source_mail").alias("n_mailboxes"),
        n_bad_mails.alias("n_bad_mails"),
        (n_bad_mails / n_mails).alias("bad_share"),
        F.bool_or(matching.SENDER).alias("is_listed"),
    )


def evaluate_detection(
    formatted: DataFrame, indicators: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of matching on link, sender or either."""
    combined = _union_all(
        mail.get_latest_labels(verdicts).select(*MAIL_KEY, "label"),
        formatted.select(*MAIL_KEY, F.lit(True).alias("is_stored")),
        matching.find_hits(formatted, indicators).select(*MAIL_KEY, "matched_on"),
    )
    label = F.col("label")
    link_match = F.col(matching.LINK)
    sender_match = F.col(matching.SENDER)
    labelled = (
        combined.groupBy(*MAIL_KEY)
        .agg(
            F.max(label).alias("label"),
            _any_non_null("is_stored"),
            _has_match_on(matching.LINK),
            _has_match_on(matching.SENDER),
        )
        .filter(F.col("is_stored") & label.isNotNull())
    )
    detectors = {
        matching.LINK: link_match,
        matching.SENDER: sender_match,
        "either": link_match | sender_match,
    }
    confusion_matrices = [
        F.struct(
            F.lit(detector).alias("detector"),
            F.count_if(prediction & label).alias("true_pos"),
            F.count_if(prediction & ~label).alias("false_pos"),
            F.count_if(~prediction & label).alias("false_neg"),
            F.count_if(~prediction & ~label).alias("true_neg"),
        )
        for detector, prediction in detectors.items()
    ]
    true_pos = F.col("true_pos")
    return (
        labelled.agg(F.array(*confusion_matrices).alias("matrices"))
        .select(F.inline("matrices"))
        .withColumn(
            "precision_rate", F.try_divide(true_pos, true_pos + F.col("false_pos"))
        )
        .withColumn(
            "recall_rate", F.try_divide(true_pos, true_pos + F.col("false_neg"))
        )
    )


def noisy_indicators(
    formatted: DataFrame, indicators: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return the indicators whose labelled matches are mostly false positives, with counts."""
    hits = (
        matching.find_hits(formatted, indicators)
        .select(*MAIL_KEY, "indicator")
        .distinct()
    )
    n_labelled = F.count("label")
    n_benign = F.count_if(~F.col("label"))
    return (
        lookup(hits, mail.get_latest_labels(verdicts), MAIL_KEY, "left", costly=True)
        .groupBy("indicator")
        .agg(
            F.count("*").alias("n_mails"),
            n_labelled.alias("n_judged"),
            n_benign.alias("n_harmless"),
            F.try_divide(n_benign, n_labelled).alias("harmless_share"),
        )
        .filter(F.col("harmless_share") > 0.5)
    )


def _union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by name so that one aggregation on their shared keys can replace joins."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def _any_non_null(column_name: str) -> Column:
    return (F.count(column_name) > 0).alias(column_name)


def _has_match_on(match_type: str) -> Column:
    return (F.count_if(F.col("matched_on") == match_type) > 0).alias(match_type)
