"""Fan-out helpers that distribute large explodes and joins across tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.scaling.heavy_hitters import get_shuffle_partitions
from mailscope.scaling.joins import lookup
from mailscope.workspace import materialize

# Approximate number of output rows per array block.
ROWS_PER_BLOCK = 4_096
# Approximate number of rows per block, for each join key and side, in ``block_join``.
_JOIN_BLOCK_ROWS = 512


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition rows across all shuffle partitions ahead of a fan-out.

    The partition count is explicit so that Spark does not coalesce the still-small partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def compute_block_length(rows_per_element: Column) -> Column:
    """Return the number of elements per block when each expands to ``rows_per_element`` rows."""
    return F.ceil(ROWS_PER_BLOCK / F.greatest(rows_per_element, F.lit(1))).cast("int")


def explode_block_starts(array_col: Column, block_length: Column) -> Column:
    """Return a generator expression for the 1-based start index of each block in an array."""
    return F.explode(
        F.sequence(
            F.lit(1), F.greatest(F.array_size(array_col), F.lit(1)), block_length
        )
    )


def explode_pairs(rows: DataFrame, array_col: str) -> DataFrame:
    """Explode the sorted ``array_col`` into one row per element pair, with ``a`` before ``b``.

    Intended for co-occurrence counts, where every pair is needed. Prune the arrays first.
    """
    other_cols = [name for name in rows.columns if name != array_col]
    size = F.array_size(array_col)
    block_length = F.col("_length")
    remaining = F.col("_rest")
    blocks_df = (
        rows.filter(size > 1)
        .withColumn("_length", compute_block_length(size))
        .withColumn("_start", explode_block_starts(F.col(array_col), block_length))
        .select(
            *other_cols,
            block_length,
            F.slice(array_col, F.col("_start"), size).alias("_rest"),
        )
        .transform(spread, remaining, *other_cols)
    )
    exploded_df = blocks_df.select(
        "*", F.posexplode(F.slice(remaining, 1, block_length)).alias("_place", "a")
    )
    following_items = F.slice(remaining, F.col("_place") + 2, F.array_size(remaining))
    return exploded_df.select(*other_cols, "a", F.explode(following_items).alias("b"))


def block_join(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Inner join deduplicated DataFrames on a key that may be skewed on both sides.

    Each side of a hot key is split into blocks, and each pair of blocks gets its own join key.
    This balances the work by output pairs rather than by input rows. Each side is read
    twice.
    """

    def count_blocks(rows: DataFrame, alias: str) -> DataFrame:
        return rows.groupBy(key).agg(
            F.ceil(F.count("*") / _JOIN_BLOCK_ROWS).alias(alias)
        )

    block_counts_df = count_blocks(left_df, "_left").join(
        count_blocks(right_df, "_right"), key
    )
    hot_keys_df = materialize(block_counts_df.filter(F.greatest("_left", "_right") > 1))

    def assign_blocks(
        rows: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        return (
            lookup(rows, hot_keys_df, [key], "left")
            .fillna(1, [block_col, other_block_col])
            .withColumn(block_col, F.pmod(F.xxhash64(*rows.columns), block_col))
            .withColumn(
                other_block_col,
                F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1)),
            )
            .transform(spread, key, "_left", "_right")
        )

    join_inputs = assign_blocks(left_df, "_left", "_right"), assign_blocks(
        right_df, "_right", "_left"
    )
    return DataFrame.join(*join_inputs, [key, "_left", "_right"]).drop(
        "_left", "_right"
    )
