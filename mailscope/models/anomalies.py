"""Per-mailbox anomaly scores for new mail, based on sender, hour and link hosts.

The model is a table of counts. A feature value's surprisal is -log2 of its relative frequency in
the mailbox's history. That frequency is smoothed towards the global frequency, so a mailbox with
little history falls back on the global prior, and a host never seen in any mailbox scores higher
than one that is only new to this mailbox.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions import text, times
from mailscope.functions.domains import canonical_host
from mailscope.functions.senders import sender_key
from mailscope.operators.landing import parse_records
from mailscope.scaling.joins import except_keys, lookup
from mailscope.schemas import MAIL_KEY
from mailscope.workspace import materialize

FEATURES = ("sender", "hour", "host")

# Weight of the global prior, as a pseudo-count of mails in the mailbox.
_PRIOR_MAILS = 10
_INPUT_COLUMNS = ["email_address", "email_received_on", "list_url_domains"]


def score_new_mail(formatted: DataFrame, landing: DataFrame) -> DataFrame:
    """Compute per-feature surprisal, in bits, for each mail in ``landing`` that is not yet stored.

    A mail with several hosts uses their maximum surprisal. ``anomaly_score`` sums the features.
    """
    mailbox_totals = materialize(
        formatted.groupBy("source_mail").agg(F.count_distinct("id").alias("n_history"))
    )
    n_stored = mailbox_totals.agg(F.sum("n_history")).first()[0] or 0
    mailbox_counts = materialize(
        _extract_features(formatted)
        .dropna(subset="value")
        .groupBy("source_mail", "trait", "value")
        .agg(F.count_distinct("id").alias("n_here"))
    )
    global_counts = mailbox_counts.groupBy("trait", "value").agg(
        F.sum("n_here").alias("n_anywhere")
    )

    features = _extract_features(_get_new_mail(formatted, landing))
    features = lookup(features, mailbox_totals, ["source_mail"], "left", costly=True)
    features = lookup(
        features, mailbox_counts, ["source_mail", "trait", "value"], "left", costly=True
    )
    features = lookup(
        features, global_counts, ["trait", "value"], "left", costly=True
    ).fillna(0)

    global_freq = (F.col("n_anywhere") + 1) / (n_stored + 1)
    smoothed_freq = (F.col("n_here") + _PRIOR_MAILS * global_freq) / (
        F.col("n_history") + _PRIOR_MAILS
    )
    is_new = F.col("n_here") == 0

    def when_feature(name: str, column: Column) -> Column:
        return F.when((F.col("trait") == name) & F.col("value").isNotNull(), column)

    surprisals = [
        F.coalesce(F.max(when_feature(name, -F.log2(smoothed_freq))), F.lit(0.0))
        for name in FEATURES
    ]
    return features.groupBy(*MAIL_KEY, "n_history").agg(
        (F.count_if(when_feature("sender", is_new)) > 0).alias("is_new_sender"),
        F.count_if(when_feature("host", is_new)).alias("n_new_hosts"),
        *(bits.alias(f"{name}_surprise") for name, bits in zip(FEATURES, surprisals)),
        sum(surprisals).alias("anomaly_score"),
    )


def _get_new_mail(formatted: DataFrame, landing: DataFrame) -> DataFrame:
    """Return the latest version of each mail in ``landing`` that is not in ``formatted``."""
    latest_records = (
        parse_records(landing, ["source_mail", *_INPUT_COLUMNS])
        .dropna(subset="source_mail")
        .groupBy(*MAIL_KEY)
        .agg(F.max_by(F.struct(*_INPUT_COLUMNS), "seq").alias("latest"))
    )
    return except_keys(latest_records, formatted, MAIL_KEY).select(
        *MAIL_KEY, "latest.*"
    )


def _extract_features(df: DataFrame) -> DataFrame:
    """Explode each row into ``(source_mail, id, trait, value)`` for its sender, hour and hosts."""
    stored_hosts = text.empty_array_if_null(F.col("list_url_domains"))
    hosts = text.distinct_values(F.transform(stored_hosts, canonical_host))
    hour = F.hour(times.parse_time(F.col("email_received_on"))).cast("string")
    values = F.concat(F.array(sender_key(F.col("email_address")), hour), hosts)
    feature_name = F.get(
        F.lit(list(FEATURES)), F.least(F.col("place"), F.lit(len(FEATURES) - 1))
    )
    return df.select(*MAIL_KEY, F.posexplode(values).alias("place", "value")).select(
        *MAIL_KEY, feature_name.alias("trait"), "value"
    )
