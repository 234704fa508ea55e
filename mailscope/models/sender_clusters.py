"""Sender clustering by mail volume, number of recipient mailboxes and link counts."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.models.clustering import k_means
from mailscope.operators import mail
from mailscope.workspace import materialize

METRIC_COLUMNS = ["n_mails", "n_mailboxes", "n_urls", "n_hosts"]

_MAX_ITERATIONS = 50
# A centre has converged once it moves less than this in the log-scaled feature space.
_TOLERANCE = 0.001


def sender_profiles(formatted: DataFrame) -> DataFrame:
    """Count the distinct mails, mailboxes, URLs and hosts for each sender."""
    df = mail.with_sender(formatted)
    url_counts = (
        mail.explode_urls(df)
        .groupBy("sender")
        .agg(F.count_distinct("url").alias("n_urls"))
    )
    host_counts = (
        mail.explode_hosts(df)
        .groupBy("sender")
        .agg(F.count_distinct("host").alias("n_hosts"))
    )
    mail_counts = mail.count_mails_and_mailboxes(df, "sender")
    return (
        mail_counts.join(url_counts, "sender", "left")
        .join(host_counts, "sender", "left")
        .fillna(0)
    )


def cluster_senders(formatted: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Return ``sender_profiles`` with a ``cluster_no``, numbered from 0 by increasing activity.

    K-means runs on log-transformed counts. Most senders share their counts with many others, so it
    is fitted on the distinct profiles, each weighted by its number of senders.
    """
    profiles = materialize(sender_profiles(formatted))
    feature_vector = array_to_vector(F.array(*map(F.log1p, METRIC_COLUMNS)))
    points = materialize(profiles.groupBy(*METRIC_COLUMNS).count()).withColumn(
        "features", feature_vector
    )
    model = k_means(
        points, n_clusters, weightCol="count", maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
    )
    activity = [centre.sum() for centre in model.centres]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    cluster_no = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    return model.assign(profiles.withColumn("features", feature_vector)).select(
        *profiles.columns, cluster_no.cast("int").alias("cluster_no")
    )
