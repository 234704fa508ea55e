"""Phishing scores for mail, message text and host names.

All three models are logistic regressions on hashed tokens, so model size is independent of the
amount of training data. Rows labelled on or after a cut-off date are scored but held out from
training, which allows out-of-time evaluation.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions import times
from mailscope.functions.binding import let
from mailscope.functions.domains import canonical_host
from mailscope.models import features
from mailscope.operators import mail, matching
from mailscope.operators.messages import select_per_message
from mailscope.scaling.joins import lookup
from mailscope.schemas import MAIL_KEY
from mailscope.workspace import materialize

NEUTRAL_SCORE = 0.5

_HASHED_FEATURES = 2**16
_L2_PENALTY = 0.002
_MAX_ITERATIONS = 30


def score_mail(
    formatted: DataFrame, verdicts: DataFrame, hold_out_from: str
) -> DataFrame:
    """Score stored mail by sender and links. A mail with several rows gets their highest score."""
    input_columns = ["name", "username", "domain_name", "list_urls", "list_url_domains"]
    distinct_rows = formatted.select(*MAIL_KEY, *input_columns).distinct()
    examples = _with_verdicts(distinct_rows, verdicts, hold_out_from)
    return (
        train_and_score(
            examples.withColumn("tokens", features.mail_tokens()).drop(*input_columns)
        )
        .groupBy(*MAIL_KEY, "label", "held_out")
        .agg(F.max("score").alias("score"))
    )


def score_lure_text(
    messages: DataFrame, verdicts: DataFrame, hold_out_from: str
) -> DataFrame:
    """Score raw messages by the words in their subject and body, including words inside links."""
    tokenized = select_per_message(
        messages, tokens=features.distinct_words(features.message_text())
    )
    labelled = tokenized.join(mail.get_latest_labels(verdicts), MAIL_KEY, "left")
    return train_and_score(_mark_held_out(labelled, "reviewed_at", hold_out_from))


def score_host_names(
    formatted: DataFrame, indicators: DataFrame, hold_out_from: str
) -> DataFrame:
    """Score link hosts on lexical features only. The label is whether the feed lists the host."""
    timestamped = formatted.withColumn(
        "at", times.parse_time(F.col("email_received_on"))
    )
    hosts = (
        mail.explode_hosts(timestamped)
        .groupBy("host")
        .agg(F.min("at").alias("first_seen"))
    )
    labelled = matching.flag_listed(hosts, indicators).withColumnRenamed(
        "is_listed", "label"
    )
    tokens = let(canonical_host(F.col("host")), features.host_tokens)
    examples = _mark_held_out(labelled, "first_seen", hold_out_from)
    return train_and_score(examples.withColumn("tokens", tokens))


def train_and_score(examples: DataFrame) -> DataFrame:
    """Train on labelled rows that are not ``held_out``, then replace ``tokens`` with a ``score``.

    If either class is missing from the training rows, no model is fitted and every score is 0.5.
    """
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
        binary=True,
    )
    hashed = materialize(
        hashing_tf.transform(examples).withMetadata("features", {}).drop("tokens")
    )
    training = hashed.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    output_columns = [name for name in hashed.columns if name != "features"]
    if training.select("label").distinct().count() < 2:
        return hashed.select(*output_columns, F.lit(NEUTRAL_SCORE).alias("score"))

    regression = LogisticRegression(
        regParam=_L2_PENALTY, standardization=False, maxIter=_MAX_ITERATIONS
    )
    model = regression.fit(training.select("features", F.col("label").cast("double")))
    scored = model.transform(hashed)
    return scored.select(
        *output_columns, vector_to_array(F.col("probability"))[1].alias("score")
    )


def _with_verdicts(df: DataFrame, verdicts: DataFrame, hold_out_from: str) -> DataFrame:
    labelled = lookup(
        df, mail.get_latest_labels(verdicts), MAIL_KEY, "left", costly=True
    )
    return _mark_held_out(labelled, "reviewed_at", hold_out_from)


def _mark_held_out(df: DataFrame, time_column: str, hold_out_from: str) -> DataFrame:
    is_held_out = F.col(time_column) >= F.lit(hold_out_from).cast("timestamp_ntz")
    return df.withColumn("held_out", F.coalesce(is_held_out, F.lit(False))).drop(
        time_column
    )
