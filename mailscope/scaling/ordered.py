"""Skew-resistant window scans over the preceding or following rows of ordered groups.

A window function sorts each group in a single task. ``scan_groups`` range-partitions hot groups,
scans each range independently, and combines the result with a summary of the preceding ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mailscope.scaling.heavy_hitters import get_hot_key_splits, build_hot_key_predicate
from mailscope.workspace import materialize

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class NearestScan:
    """Find the nearest non-null ``column`` in a group's preceding rows (following if ``later``)."""

    column: str
    later: bool = False

    def within(self, window: WindowSpec) -> Column:
        return F.last(self.column, ignorenulls=True).over(window)

    def summarize(self, sort_key: Column) -> Column:
        agg_func = F.min_by if self.later else F.max_by
        return agg_func(self.column, F.when(F.col(self.column).isNotNull(), sort_key))

    def across(self, summary: Column, window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(window)

    def combine(self, within_range: Column, across_ranges: Column) -> Column:
        return F.coalesce(within_range, across_ranges)


@dataclass(frozen=True)
class CountScan:
    """Count a group's preceding rows (following if ``later``)."""

    later: bool = False

    def within(self, window: WindowSpec) -> Column:
        return F.count("*").over(window)

    def summarize(self, sort_key: Column) -> Column:
        return F.count(sort_key)

    def across(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(window)

    def combine(self, within_range: Column, across_ranges: Column) -> Column:
        return within_range + F.coalesce(across_ranges, F.lit(0))


Scan = NearestScan | CountScan


def scan_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioning by ``keys`` and sorting by ``order_by``.

    ``keys`` must not be null and ``order_by`` must be unique within a group. ``df`` is read more
    than once, so materialize it first if it is expensive to compute.
    """
    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return _scan_within(df, keys, order_by, scans)
    non_hot_df = _scan_within(df.filter(~is_hot), keys, order_by, scans)
    return non_hot_df.unionByName(
        _scan_in_ranges(df.filter(is_hot), keys, order_by, scans)
    )


def _scan_in_ranges(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the range ids before using them twice.
    partitioned_df = df.repartitionByRange(
        get_hot_key_splits(df.sparkSession), *keys, *order_by
    )
    ranges_df = materialize(
        partitioned_df.withColumn(_RANGE_COLUMN, F.spark_partition_id())
    )
    summaries_df = ranges_df.groupBy(*keys, _RANGE_COLUMN).agg(
        *(
            scan.summarize(F.struct(*order_by)).alias(name)
            for name, scan in scans.items()
        )
    )
    prefix_cols = [
        scan.across(
            F.col(name), _build_scan_window(keys, [_RANGE_COLUMN], scan.later)
        ).alias(name)
        for name, scan in scans.items()
    ]
    prefixes_df = summaries_df.select(
        *keys, _RANGE_COLUMN, F.struct(*prefix_cols).alias("_carried")
    )
    combined_cols = {
        name: scan.combine(F.col(name), F.col("_carried")[name])
        for name, scan in scans.items()
    }
    return (
        _scan_within(ranges_df, [*keys, _RANGE_COLUMN], order_by, scans)
        .join(prefixes_df, [*keys, _RANGE_COLUMN], "left")
        .withColumns(combined_cols)
        .drop(_RANGE_COLUMN, "_carried")
    )


def _scan_within(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], scans: dict[str, Scan]
) -> DataFrame:
    return df.withColumns(
        {
            name: scan.within(_build_scan_window(keys, order_by, scan.later))
            for name, scan in scans.items()
        }
    )


def _build_scan_window(
    keys: Sequence[str], order_by: Sequence[str], later: bool
) -> WindowSpec:
    """Build a window over all preceding rows (following if ``later``), excluding the current row.

    Following rows are scanned by reversing the sort order, because Spark recomputes an
    unbounded-following frame for every row.
    """
    direction = F.desc if later else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)
