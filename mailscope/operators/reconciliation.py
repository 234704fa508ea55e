"""Reconcile listed messages across pipeline stages to find where they are dropped unscreened."""

from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.operators.merging import get_latest_records
from mailscope.operators.records import get_accepted_records
from mailscope.schemas import LIST_COLUMNS, MAIL_KEY


def compute_outcomes(
    ids: DataFrame, messages: DataFrame, extracted: DataFrame
) -> DataFrame:
    """Return the pipeline ``outcome``, ``n_published`` and ``n_flattened`` for each listed ID.

    ``extracted`` is the materialized extraction of the listed ``messages``. In pipeline order, the
    outcomes are ``not_fetched``, ``rejected``, ``no_sender``, ``displaced`` (superseded by another
    mailbox's message with the same ID), ``formatted_only`` and ``flattened``. Flattened row counts
    are computed from array sizes, without exploding the arrays.
    """
    published = get_accepted_records(extracted)
    n_flattened = prod(
        F.array_size(F.array_distinct(name)).cast("long") for name in LIST_COLUMNS
    )
    deduplicated = get_latest_records(published.withColumn("seq", F.lit(0)))
    stages = [
        messages.groupBy(*MAIL_KEY).agg(F.count("*").alias("n_fetched")),
        extracted.select(*MAIL_KEY, "reason"),
        published.groupBy(*MAIL_KEY).agg(F.count("*").alias("n_published")),
        deduplicated.select(*MAIL_KEY, n_flattened.alias("n_flattened")),
    ]
    for stage in stages:
        ids = ids.join(stage, MAIL_KEY, "left")
    outcome = (
        F.when(F.col("n_fetched").isNull(), "not_fetched")
        .when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("n_published").isNull(), "no_sender")
        .when(F.col("n_flattened").isNull(), "displaced")
        .when(F.col("n_flattened") == 0, "formatted_only")
        .otherwise("flattened")
    )
    return ids.select(
        *MAIL_KEY, outcome.alias("outcome"), "n_published", "n_flattened"
    ).fillna(0)
