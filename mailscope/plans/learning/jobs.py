"""Jobs that train models on mail, analyst verdicts and the threat feed."""

from pyspark.sql import DataFrame, SparkSession

from mailscope.models import anomalies, scoring, themes
from mailscope.models.sender_clusters import cluster_senders
from mailscope.plans.inputs import read_mail_and_indicators
from mailscope.sources.inputs import read_table, read_tables

# By default, labels on or after these dates are held out for model evaluation.
STORED_MAIL_HOLDOUT_DATE = "2024-03-08"
RAW_MAIL_HOLDOUT_DATE = "2024-04-25"


def phishing_mail_scores(
    spark: SparkSession, data_dir: str, hold_out_from: str = STORED_MAIL_HOLDOUT_DATE
) -> DataFrame:
    """Score stored mail on sender and link features, to detect phishing not listed in the feed."""
    tables = read_tables(spark, data_dir, "formatted_mail", "mail_verdicts")
    return scoring.score_mail(*tables, hold_out_from)


def lure_text_scores(
    spark: SparkSession, data_dir: str, hold_out_from: str = RAW_MAIL_HOLDOUT_DATE
) -> DataFrame:
    """Score raw messages on their text, to detect phishing lures that have no known link."""
    tables = read_tables(spark, data_dir, "mail_messages", "mail_verdicts")
    return scoring.score_lure_text(*tables, hold_out_from)


def host_name_scores(
    spark: SparkSession, data_dir: str, hold_out_from: str = STORED_MAIL_HOLDOUT_DATE
) -> DataFrame:
    """Score each link host by its lexical similarity to listed hosts."""
    return scoring.score_host_names(
        *read_mail_and_indicators(spark, data_dir), hold_out_from
    )


def sender_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into five groups by behaviour, from personal senders to bulk mailers."""
    return cluster_senders(read_table(spark, data_dir, "formatted_mail"))


def mailbox_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score newly ingested mail by how anomalous its sender, hour and hosts are for its mailbox."""
    tables = read_tables(spark, data_dir, "formatted_mail", "landing_records")
    return anomalies.score_new_mail(*tables)


def lure_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each confirmed phishing message a theme, such as parcels or refunds."""
    return themes.cluster_phishing_themes(
        *read_tables(spark, data_dir, "mail_messages", "mail_verdicts")
    )
