"""Clustering of confirmed phishing mail into recurring themes."""

from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailscope.models import features
from mailscope.models.clustering import k_means
from mailscope.operators import mail
from mailscope.operators.messages import select_per_message
from mailscope.scaling.joins import lookup, prefilter_by_keys
from mailscope.schemas import MAIL_KEY
from mailscope.workspace import materialize

NO_THEME = "other"

# Words are hashed into this many buckets, which bounds the vector size for any vocabulary.
_N_HASH_BUCKETS = 2**17
_MIN_MESSAGES = 2
# Minimum ratio of a word's frequency in phishing to its frequency in mail labelled benign.
_MIN_LIFT = 2
_MAX_THEME_NAME_WORDS = 3


def cluster_phishing_themes(
    messages: DataFrame, verdicts: DataFrame, n_themes: int = 8
) -> DataFrame:
    """Assign a ``theme_no`` and ``theme`` to every confirmed phishing message.

    Phishing mail is padded with ordinary text, so only words characteristic of phishing are used.
    Messages are clustered by k-means on IDF-weighted words, and each theme is named after the
    top-weighted words of its centre. Messages with no characteristic words get theme 0, ``other``.
    """
    labels = mail.get_latest_labels(verdicts).drop("reviewed_at")
    words = features.distinct_words(
        features.strip_links_and_html(features.message_text())
    )
    tokenized = select_per_message(
        prefilter_by_keys(messages, labels, MAIL_KEY), words=words
    )
    labelled = materialize(tokenized.join(labels, MAIL_KEY))
    phishing = labelled.filter("label")
    vocabulary = materialize(_build_phishing_vocabulary(labelled))
    phishing_words = phishing.select(*MAIL_KEY, F.explode("words").alias("word"))
    matched_words = materialize(lookup(phishing_words, vocabulary, ["word"]))
    unmatched = phishing.join(
        matched_words.select(*MAIL_KEY).distinct(), MAIL_KEY, "left_anti"
    ).select(*MAIL_KEY, F.lit(0).alias("theme_no"), F.lit(NO_THEME).alias("theme"))
    if matched_words.isEmpty():
        return unmatched

    vectors = materialize(_build_normalized_features(matched_words, vocabulary))
    clustered = k_means(vectors, n_themes).assign(vectors)
    assignments = materialize(
        clustered.select(
            *MAIL_KEY, "length", (F.col("prediction") + 1).alias("theme_no")
        )
    )
    themed = lookup(
        assignments,
        materialize(_build_theme_names(matched_words.join(assignments, MAIL_KEY))),
        ["theme_no"],
    )
    return themed.select(*unmatched.columns).unionByName(unmatched)


def _build_phishing_vocabulary(labelled: DataFrame) -> DataFrame:
    """Return the words typical of phishing, with a hash bucket (``slot``) and IDF ``weight``."""
    label = F.col("label")
    counts = [
        F.count_if(label).alias("n_lures"),
        F.count_if(~label).alias("n_harmless"),
    ]
    totals = labelled.agg(*counts).first()
    n_phishing = F.col("n_lures")
    n_benign = F.col("n_harmless")
    # Square the inverse document frequency so that topic words outweigh boilerplate phrases.
    weight = F.log((totals.n_lures + 1) / n_phishing) ** 2
    bucket = F.pmod(F.hash("word"), F.lit(_N_HASH_BUCKETS)).cast("string")
    return (
        labelled.select(label, F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*counts)
        .filter(~F.col("word").isin(StopWordsRemover.loadDefaultStopWords("english")))
        .filter(n_phishing >= _MIN_MESSAGES)
        .filter(
            n_phishing * float(totals.n_harmless)
            >= _MIN_LIFT * n_benign * float(totals.n_lures)
        )
        .select("word", bucket.alias("slot"), weight.alias("weight"))
    )


def _build_normalized_features(
    matched_words: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each message's L2-normalized ``features`` and its ``length`` before normalization."""
    bucket_weights = dict(
        vocabulary.groupBy("slot").agg(F.min("weight")).orderBy("slot").collect()
    )
    vectors = matched_words.groupBy(*MAIL_KEY).agg(
        F.collect_set("slot").alias("slots"),
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"),
    )
    scaling_vector = Vectors.dense(list(bucket_weights.values()))
    for transformer in (
        CountVectorizerModel.from_vocabulary(
            list(bucket_weights), "slots", "present", binary=True
        ),
        ElementwiseProduct(
            inputCol="present", outputCol="weighted", scalingVec=scaling_vector
        ),
        Normalizer(inputCol="weighted", outputCol="features"),
    ):
        vectors = transformer.transform(vectors)
    return vectors.select(*MAIL_KEY, "length", "features")


def _build_theme_names(themed_words: DataFrame) -> DataFrame:
    """Name each cluster after its centre's top words that have at least half the maximum weight."""
    rank_window = Window.partitionBy("theme_no").orderBy(F.desc("mass"), "word")
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return (
        themed_words.groupBy("theme_no", "word")
        .agg(F.round(F.sum(F.col("weight") / F.col("length")), 6).alias("mass"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= _MAX_THEME_NAME_WORDS)
        .withColumn("top", F.first("mass").over(rank_window))
        .filter(2 * F.col("mass") >= F.col("top"))
        .groupBy("theme_no")
        .agg(F.array_join(ranked_words, ", ").alias("theme"))
    )
