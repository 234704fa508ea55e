"""Jobs that detect impersonation and relationships between senders, hosts and campaigns."""

from pyspark.sql import DataFrame, SparkSession

from mailscope.operators import cooccurrence, impersonation, networks
from mailscope.plans.inputs import read_mail_and_indicators
from mailscope.sources.inputs import read_suffixes, read_table


def lookalike_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find linked base domains that are one typo away from a much more common domain."""
    return impersonation.lookalike_domains(
        read_table(spark, data_dir, "formatted_mail")
    )


def embedded_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link hosts that impersonate a much more common domain by using it as a subdomain."""
    mail_df = read_table(spark, data_dir, "formatted_mail")
    return impersonation.embedded_domains(mail_df, read_suffixes(spark, data_dir))


def display_name_spoofing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sender domains that use a display name mostly associated with another domain."""
    return impersonation.find_spoofed_display_names(
        read_table(spark, data_dir, "formatted_mail")
    )


def sender_link_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages in which none of the links match the sender's base domain."""
    mail_df = read_table(spark, data_dir, "formatted_mail")
    return impersonation.find_sender_link_mismatches(
        mail_df, read_suffixes(spark, data_dir)
    )


def anchor_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find HTML links whose anchor text shows a different host from the link target."""
    return impersonation.find_anchor_mismatches(
        read_table(spark, data_dir, "mail_messages")
    )


def reply_to_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose Reply-To domain differs from the sender's domain."""
    return impersonation.find_reply_to_mismatches(
        read_table(spark, data_dir, "mail_messages")
    )


def host_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that co-occur in messages, to pivot from a phishing host to related hosts."""
    return cooccurrence.find_cooccurring_hosts(
        read_table(spark, data_dir, "formatted_mail")
    )


def similar_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders that link to nearly the same hosts and are likely aliases of one operator."""
    return cooccurrence.find_similar_senders(
        read_table(spark, data_dir, "formatted_mail")
    )


def campaign_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group phishing messages into campaigns by shared senders and shared phishing domains."""
    return networks.assign_campaigns(*read_mail_and_indicators(spark, data_dir))


def distance_to_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link host's distance to a known phishing host, in shared-sender hops."""
    return networks.compute_distance_to_listed(
        *read_mail_and_indicators(spark, data_dir)
    )


def host_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unlisted hosts by propagating risk from listed hosts through shared senders."""
    return networks.propagate_risk(*read_mail_and_indicators(spark, data_dir))
