"""Single-pass heavy hitter detection in bounded memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS_SETTING = "spark.mailscope.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

_MIN_SKETCH_ITEMS = 1_000
_SPLITS_PER_TASK = 4
_COUNTERS_PER_ITEM = 5
# Pre-merge sketches in this many groups so that no task receives a sketch from every other task.
_MERGE_GROUPS = 256


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_splits(spark: SparkSession) -> int:
    """Return the number of splits for hot keys: several per task, so that they hash evenly."""
    return _SPLITS_PER_TASK * get_shuffle_partitions(spark)


def find_frequent_items(df: DataFrame, item: Column, top_k: int) -> DataFrame:
    """Return ``(item, est_count, n_total)`` for up to ``top_k`` most frequent values of ``item``.

    ``item`` must not be null. Estimates never undercount, and overcount by less than
    ``n_total / top_k`` (the Misra-Gries bound for the number of counters kept).
    """
    n_counters = F.lit(top_k * _COUNTERS_PER_ITEM)
    sketches_df = (
        df.select(
            item.alias("item"), (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("item"), n_counters).alias(
                "sketch"
            ),
            F.count("*").alias("n_rows"),
        )
    )
    # Group by a constant so empty input yields no rows; an empty merge has no item type to read.
    merged_df = sketches_df.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), n_counters).alias(
            "sketch"
        ),
        F.sum("n_rows").alias("n_total"),
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return merged_df.select(F.inline(estimates).alias("item", "est_count"), "n_total")


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches the hot keys in ``df``, or None if there are none.

    A key is hot if its row count exceeds both half the average rows per shuffle partition and
    ``spark.mailscope.hotKeyRows``. Hot keys are collected to the driver only as hashes.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    threshold = F.greatest(
        F.col("n_total") / (2 * get_shuffle_partitions(spark)), F.lit(min_rows)
    )
    # There can be at most twice as many hot keys as partitions. Size the sketch for double that.
    top_k = max(4 * get_shuffle_partitions(spark), _MIN_SKETCH_ITEMS)
    hot_keys = (
        find_frequent_items(df, key_hash, top_k)
        .filter(F.col("est_count") > threshold)
        .collect()
    )
    return key_hash.isin([row.item for row in hot_keys]) if hot_keys else None
