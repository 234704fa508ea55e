"""Operators for the landing table: raw JSON from the topic, including duplicate and corrupt values.

A valid record is a single JSON object with a non-null id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions import text, wire
from mailscope.functions.binding import once
from mailscope.scaling.ordered import CountScan, NearestScan, scan_groups
from mailscope.schemas import FORMATTED_MAIL_SCHEMA
from mailscope.workspace import materialize


def parse_records(
    landing: DataFrame, columns: Sequence[str] = tuple(FORMATTED_MAIL_SCHEMA.names)
) -> DataFrame:
    """Keep the landing rows with a valid record and add the parsed ``id`` and ``columns``.

    Requesting only the required columns lets the JSON parser skip the rest.
    """
    return (
        _decode_records(landing, columns)
        .filter(_has_id())
        .select(*landing.columns, "record.*")
    )


def distinct_records(landing: DataFrame) -> DataFrame:
    """Return each distinct record with its delivery count and its first and last ``seq``."""
    return (
        parse_records(landing)
        .groupBy(*FORMATTED_MAIL_SCHEMA.names)
        .agg(
            F.count("*").alias("n_deliveries"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def get_rejected_values(landing: DataFrame) -> DataFrame:
    """Return invalid landing rows with a reason: ``no_content``, ``no_object`` or ``no_id``."""
    reason = (
        F.when(text.is_blank(F.col("record_content")), "no_content")
        .when(F.col("record").isNull(), "no_object")
        .otherwise("no_id")
    )
    rejected = _decode_records(landing, []).filter(~_has_id())
    return rejected.select("seq", reason.alias("reason"), "record_content")


def compact_records(landing: DataFrame) -> DataFrame:
    """Keep the latest raw record per id and count the records it supersedes in ``n_dropped``.

    ``landing`` must also have ``n_dropped``: null for new rows, the running total for compacted ones.
    """
    return (
        parse_records(landing.drop("id"), [])
        .groupBy("id")
        .agg(
            F.max_by(F.struct("seq", "loaded_at", "record_content"), "seq").alias(
                "kept"
            ),
            (F.sum(F.coalesce("n_dropped", F.lit(0)) + 1) - 1).alias("n_dropped"),
        )
        .select("id", "kept.*", "n_dropped")
    )


def content_digest() -> Column:
    """Hash a record's 13 parsed fields, so that duplicate records have the same digest."""
    return text.digest(*FORMATTED_MAIL_SCHEMA.names)


def build_version_history(landing: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per id, with one version per run of identical records."""
    deliveries = materialize(
        parse_records(landing).select(
            "id",
            "seq",
            "loaded_at",
            "email_address",
            "urls",
            content_digest().alias("digest"),
        )
    )
    with_previous_digest = scan_groups(
        deliveries,
        ["id"],
        ["seq"],
        digest_before=NearestScan("digest"),
        n_later=CountScan(later=True),
    )
    version_starts = with_previous_digest.filter(
        ~F.col("digest").eqNullSafe(F.col("digest_before"))
    )
    versions = scan_groups(
        materialize(version_starts.drop("digest", "digest_before")),
        ["id"],
        ["seq"],
        n_versions_before=CountScan(),
        valid_to=NearestScan("loaded_at", later=True),
        n_after_next_start=NearestScan("n_later", later=True),
    )
    return versions.select(
        "id",
        (F.col("n_versions_before") + 1).cast("int").alias("version_no"),
        F.col("seq").alias("first_seq"),
        F.col("loaded_at").alias("valid_from"),
        "valid_to",
        (F.col("n_later") - F.coalesce("n_after_next_start", F.lit(-1))).alias(
            "n_deliveries"
        ),
        "email_address",
        "urls",
    )


def detect_changed_deliveries(
    deliveries: DataFrame, previous_deliveries: DataFrame
) -> DataFrame:
    """Return the ``new`` or ``changed`` rows of ``deliveries``, labeled with ``change_type``.

    Both inputs must have ``id``, ``seq`` and ``digest``. Records with the same id and ``seq``, such
    as those from a single publish, are deduplicated and then ordered by digest.
    """
    last_known = (
        previous_deliveries.groupBy("id")
        .agg(F.max(F.struct("seq", "digest")).alias("last"))
        .select("id", "last.*", F.lit(False).alias("is_incoming"))
    )
    incoming = deliveries.dropDuplicates(["id", "seq", "digest"])
    timeline = incoming.withColumn("is_incoming", F.lit(True)).unionByName(
        last_known, allowMissingColumns=True
    )
    previous_digest = F.col("digest_before")
    order_cols = ["is_incoming", "seq", "digest"]
    change_type = F.when(previous_digest.isNull(), "new").otherwise("changed")
    return (
        scan_groups(
            materialize(timeline),
            ["id"],
            order_cols,
            digest_before=NearestScan("digest"),
        )
        .filter(F.col("is_incoming") & ~F.col("digest").eqNullSafe(previous_digest))
        .select(*deliveries.columns, change_type.alias("change_type"))
    )


def _decode_records(landing: DataFrame, columns: Sequence[str]) -> DataFrame:
    field_names = list(dict.fromkeys(["id", *columns]))
    return landing.withColumn(
        "record", once(wire.decode_record(F.col("record_content"), field_names))
    )


def _has_id() -> Column:
    return F.col("record.id").isNotNull()
