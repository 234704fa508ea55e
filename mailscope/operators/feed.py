"""Extract and audit indicators (phishing domains) from threat feed entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions import text, urls
from mailscope.functions.binding import once
from mailscope.operators.matching import find_hits, join_indicators
from mailscope.scaling.fanout import explode_pairs
from mailscope.scaling.joins import lookup
from mailscope.schemas import MAIL_KEY
from mailscope.workspace import materialize

DOMAIN_TYPES = ("domain", "hostname")
URL_TYPE = "url"
DOMAIN_AND_ADDRESS_TYPE = "domain|ip"

# Defanged forms of ".", ":" and "://", used in threat reports to prevent accidental clicks.
_DEFANGED_DOT = r"\[\.\]|\(\.\)|\{\.\}|\[dot\]|\(dot\)"
_DEFANGED_COLON = r"\[(:|://)\]"

# Matches values with no dot, an empty label, or an ASCII character that is invalid in host names.
_MALFORMED = r"\A[^.]*+\z|\A\.|\.\.|[\x00-\x7f&&[^a-zA-Z0-9_.-]]"


def extract_indicator() -> Column:
    """Return a feed entry's lowercase domain, or null for unsupported types and blank values.

    Only whitespace, case and trailing dots are normalized; values are not refanged or validated.
    """
    value = F.lower(text.trim(F.col("value")))
    host = F.when(F.col("type").isin(*DOMAIN_TYPES), value).when(
        F.col("type") == URL_TYPE, urls.extract_indicator_host(value)
    )
    return text.null_if_empty(text.trim_end(host, "."))


def filter_domain_entries(feed: DataFrame) -> DataFrame:
    """Keep the feed entries that contain a domain and add it as ``indicator``."""
    return feed.withColumn("indicator", once(extract_indicator())).dropna(
        subset="indicator"
    )


def get_indicators(feed: DataFrame) -> DataFrame:
    """Return each distinct indicator with its ``first_listed_at``."""
    first_listed_at = F.min("listed_at").alias("first_listed_at")
    return filter_domain_entries(feed).groupBy("indicator").agg(first_listed_at)


def refang_feed(feed: DataFrame) -> DataFrame:
    """Refang feed values and convert ``domain|ip`` entries to domain entries."""
    refanged = F.regexp_replace(F.lower("value"), _DEFANGED_DOT, ".")
    refanged = F.regexp_replace(refanged, _DEFANGED_COLON, "$1")
    has_address = F.col("type") == DOMAIN_AND_ADDRESS_TYPE
    return feed.withColumns(
        {
            "value": F.when(has_address, text.before_first(refanged, "|")).otherwise(
                refanged
            ),
            "type": F.when(has_address, "domain").otherwise(F.col("type")),
        }
    )


def find_refanged_only_matches(formatted: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the matches for mails that match an indicator only after ``refang_feed``.

    Original and refanged indicators are matched in a single pass over the mails.
    """
    original_indicators = get_indicators(feed).select(
        "indicator", F.lit(True).alias("is_plain")
    )
    all_indicators = materialize(
        original_indicators.join(get_indicators(refang_feed(feed)), "indicator", "full")
    )
    hits = materialize(find_hits(formatted, all_indicators).distinct())
    already_matched = hits.filter("is_plain").select(*MAIL_KEY).distinct()
    refanged_only = lookup(
        hits.filter(F.col("is_plain").isNull()), already_matched, MAIL_KEY, "left_anti"
    )
    return refanged_only.select(
        *MAIL_KEY, "matched_on", "host", "indicator", "first_listed_at"
    )


def build_indicator_table(feed: DataFrame) -> DataFrame:
    """Return each distinct indicator with its entry count and first and last listing times."""
    return (
        filter_domain_entries(feed)
        .groupBy("indicator")
        .agg(
            F.count_distinct("entry_id").alias("n_entries"),
            F.min("listed_at").alias("first_listed_at"),
            F.max("listed_at").alias("last_listed_at"),
        )
    )


def audit_entries(feed: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Assign each feed entry a data quality ``finding``, or ``ok`` if it passes all checks.

    In order of precedence: ``other_type``, ``blank``, ``public_suffix`` (would match unrelated
    sites), ``malformed``, and ``covered`` (redundant because a parent domain is also listed).
    """
    indicators = get_indicators(feed).select("indicator")
    covered = (
        join_indicators(indicators.withColumnRenamed("indicator", "host"), indicators)
        .filter(F.col("host") != F.col("indicator"))
        .select(F.col("host").alias("indicator"), F.lit(False).alias("is_suffix"))
    )
    suffixes = suffix_rules.select(
        F.col("rule").alias("indicator"), F.lit(True).alias("is_suffix")
    )
    flagged = materialize(
        covered.unionByName(suffixes)
        .groupBy("indicator")
        .agg(F.bool_or("is_suffix").alias("is_suffix"))
    )
    entries = feed.select(
        "entry_id", "type", extract_indicator().alias("indicator")
    ).distinct()
    finding = (
        F.when(~F.col("type").isin(*DOMAIN_TYPES, URL_TYPE), "other_type")
        .when(F.col("indicator").isNull(), "blank")
        .when(F.col("is_suffix"), "public_suffix")
        .when(F.col("indicator").rlike(_MALFORMED), "malformed")
        .when(F.col("is_suffix").isNotNull(), "covered")
        .otherwise("ok")
    )
    return lookup(entries, flagged, ["indicator"], "left", costly=True).select(
        "entry_id", "indicator", finding.alias("finding")
    )


def compute_provider_overlap(feed: DataFrame) -> DataFrame:
    """Count shared indicators per overlapping provider pair, and how many each listed first."""
    listings = (
        filter_domain_entries(feed.dropna(subset="provider"))
        .groupBy("indicator", "provider")
        .agg(F.min("listed_at").alias("listed_at"))
    )
    # Each array is bounded to one element per provider, however often the indicator was reported.
    by_indicator = listings.groupBy("indicator").agg(
        F.sort_array(F.collect_list(F.struct("provider", "listed_at"))).alias(
            "listings"
        )
    )
    overlap = (
        explode_pairs(by_indicator, "listings")
        .groupBy(
            F.col("a.provider").alias("provider_a"),
            F.col("b.provider").alias("provider_b"),
        )
        .agg(
            F.count("*").alias("n_shared"),
            F.count_if(F.col("a.listed_at") < F.col("b.listed_at")).alias("n_a_first"),
            F.count_if(F.col("b.listed_at") < F.col("a.listed_at")).alias("n_b_first"),
        )
    )
    provider_counts = listings.groupBy("provider").count()
    for side in ("a", "b"):
        overlap = overlap.join(
            provider_counts.toDF(f"provider_{side}", f"n_{side}"), f"provider_{side}"
        )
    jaccard = F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    return overlap.select(
        "provider_a",
        "provider_b",
        "n_shared",
        jaccard.alias("jaccard"),
        "n_a_first",
        "n_b_first",
    )
