"""Merge landed records into the formatted table and preview the changes a merge would make."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.scaling.joins import lookup
from mailscope.schemas import FORMATTED_MAIL_SCHEMA

MERGE_KEY = ("id",)

# Ties between records with the same seq are broken by these columns, in ascending order.
_TIE_BREAK_COLUMNS = [
    "name",
    "email_address",
    "email_received_on",
    "urls",
    "source_mail",
]


def get_latest_records(
    records: DataFrame, keys: Sequence[str] = MERGE_KEY
) -> DataFrame:
    """Return the formatted columns and ``seq`` of the record with the highest ``seq`` per key.

    Uses an aggregation instead of a window so that duplicates are dropped before the shuffle.
    """
    # Bitwise NOT reverses the sort order of seq, so the minimum struct is the latest record.
    value_columns = [
        name
        for name in dict.fromkeys(_TIE_BREAK_COLUMNS + FORMATTED_MAIL_SCHEMA.names)
        if name not in keys
    ]
    sort_struct = F.struct(F.bitwise_not("seq").alias("seq"), *value_columns)
    return (
        records.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(sort_struct).alias("winner"))
        .select(*keys, "winner.*")
        .select(*FORMATTED_MAIL_SCHEMA.names, F.bitwise_not("seq").alias("seq"))
    )


def upsert_rows(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str] = MERGE_KEY
) -> DataFrame:
    """Upsert ``incoming`` into ``target``, replacing all existing rows for each incoming key."""
    unmatched_target = lookup(
        target, incoming.select(*keys).distinct(), keys, "left_anti"
    )
    return incoming.select(*target.columns).unionByName(unmatched_target)


def build_change_log(formatted: DataFrame, latest_records: DataFrame) -> DataFrame:
    """Classify each record as ``insert``, ``update`` or ``unchanged`` and list its changed columns.

    ``latest_records`` is read twice, so materialize it first.
    """
    columns = sorted(set(FORMATTED_MAIL_SCHEMA.names) - {"id"})
    incoming = latest_records.select("id", F.struct(*columns).alias("incoming"))
    diff_conditions = {
        name: ~F.col(name).eqNullSafe(F.col("incoming")[name]) for name in columns
    }
    changed_columns = F.array(
        *(
            F.when(F.bool_or(condition), name)
            for name, condition in diff_conditions.items()
        )
    )
    diffs = (
        lookup(formatted, incoming, ["id"])
        .groupBy("id")
        .agg(
            F.count("*").alias("n_stored"),
            F.array_compact(changed_columns).alias("changed"),
        )
    )
    change_type = (
        F.when(F.col("n_stored").isNull(), "insert")
        .when(F.array_size("changed") > 0, "update")
        .otherwise("unchanged")
    )
    return latest_records.join(diffs, "id", "left").select(
        "id",
        "seq",
        change_type.alias("change_type"),
        F.coalesce("n_stored", F.lit(0)).alias("n_stored"),
        F.coalesce("changed", F.array()).alias("changed_columns"),
    )
