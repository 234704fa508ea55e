"""Equi-joins whose left side may have hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.scaling.heavy_hitters import get_hot_key_splits, build_hot_key_predicate
from mailscope.workspace import materialize


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    costly: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup table with few rows per key.

    If ``lookup_df`` passes ``is_broadcastable``, it is broadcast and ``rows`` is not shuffled.
    Otherwise, an extra pass detects the hot keys and the join is salted for those. Set ``costly``
    if materializing ``rows`` for that pass is cheaper than computing it twice. If the materialized
    result is small, as with a micro-batch, the lookup table is filtered to its keys during the
    scan instead of being shuffled in full.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if is_broadcastable(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    if costly:
        rows = materialize(rows)
        lookup_df = prefilter_by_keys(lookup_df, rows, keys)
    return salted_join(rows, lookup_df, keys, build_hot_key_predicate(rows, keys), how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Join after salting the hot keys in ``rows`` and replicating their lookup rows per salt.

    The salt is derived from the source partition id. Unlike a row hash, it also splits duplicate
    rows, and unlike a random value, it is deterministic across task retries.
    """
    if is_hot is None:
        return rows.join(lookup_df, list(keys), how)
    if rows.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"hot keys are told by hash, so both sides need equal types in {keys}"
        )
    n_salts = get_hot_key_splits(rows.sparkSession)
    salt = F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    return (
        rows.withColumn("_salt", salt)
        .join(lookup_df.withColumn("_salt", all_salts), [*keys, "_salt"], how)
        .drop("_salt")
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if the latter is broadcastable; otherwise return ``df``."""
    if not is_broadcastable(keys_df):
        return df
    return df.join(
        F.broadcast(keys_df.select(*keys).distinct()), list(keys), "left_semi"
    )


def except_keys(
    aggregated_df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of an aggregation by ``keys`` whose key is not in ``excluded_df``.

    Avoids an anti-join because Spark may push it below the aggregation, expecting a broadcast,
    and then shuffle the skewed raw rows when the other side turns out to be too large.
    """
    excluded_keys_df = (
        excluded_df.select(*keys).distinct().withColumn("_found", F.lit(True))
    )
    return (
        aggregated_df.join(excluded_keys_df, list(keys), "left")
        .filter(F.col("_found").isNull())
        .drop("_found")
    )


def filter_unseen_keys(
    rows: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``history_df``, which may be much larger."""
    return lookup(
        rows, history_df.select(*keys).distinct(), keys, "left_anti", costly=True
    )
