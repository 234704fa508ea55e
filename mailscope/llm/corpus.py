"""Column expressions and joins shared by the document operators."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions.binding import let

# Composite key that identifies a document even if ``doc_id`` is null or shared by several texts.
KEY = ["id", "version"]
# Word separators, for use inside a regex character class.
SPACE = r"\x20\x09-\x0D"

_MAX_ID = 2**63 - 1
# Caps the filter in ``split_by_bloom_filter`` at this many rows of two longs, for any input size.
_BLOOM_FILTER_WORDS = 2**20
_BLOOM_FILTER_HASHES = 3


def empty_string_if_null(text: Column | str = "text") -> Column:
    """Replace nulls in ``text`` with the empty string."""
    return F.coalesce(text, F.lit(""))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``KEY``, ``doc_id``, a non-null ``text`` and ``extra_cols``. Null ids sort last."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(doc_id.isNull(), empty_string_if_null()).alias("version"),
        doc_id.alias("doc_id"),
        empty_string_if_null().alias("text"),
        *extra_cols,
    )


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``KEY`` and pack all input columns into a ``row`` struct to avoid name collisions."""
    return select_keyed_texts(docs, F.struct("*").alias("row")).select(*KEY, "row")


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``lookup_df`` on column ``on`` and rows that cannot.

    A fixed-size Bloom filter is applied during the scan, so non-matching rows and their texts
    need not be shuffled. Beyond roughly ten million keys, only the false positive rate grows.
    """
    word_index = F.pmod(F.xxhash64(on), F.lit(_BLOOM_FILTER_WORDS))
    bit_positions = (F.hash(on, F.lit(seed)) for seed in range(_BLOOM_FILTER_HASHES))
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bits).alias("_bits")
    )
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(bloom), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(bits).eqNullSafe(bits)
    return probed.filter(may_match).select(*df.columns), probed.filter(
        ~may_match
    ).select(*df.columns)


def bloom_join(df: DataFrame, lookup_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``KEY``, shuffling only the rows that pass a Bloom filter.

    ``lookup_df`` must have one row per key. ``how`` is ``inner``, ``left`` or ``left_anti``.
    A shuffle hash join avoids sorting the texts.
    """
    candidates, unmatched = split_by_bloom_filter(df, lookup_df, "id")
    joined = candidates.join(lookup_df.hint("shuffle_hash"), KEY, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_words(text: Column, separators: str = SPACE) -> Column:
    """Split ``text`` on the regex character class ``separators``, dropping empty tokens."""
    return F.array_remove(F.split(text, f"[{separators}]+"), "")


def ngrams(items: Column, width: int, combine: Callable[..., Column]) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` consecutive items.

    An array shorter than ``width`` yields one null-padded n-gram, and an empty array yields none.
    """

    def build_ngrams(tokens: Column) -> Column:
        last = F.greatest(F.array_size(tokens) - width, F.lit(0))
        starts = F.when(F.array_size(tokens) > 0, F.sequence(F.lit(0), last)).otherwise(
            F.array()
        )
        return F.transform(
            starts,
            lambda start: combine(*(F.get(tokens, start + i) for i in range(width))),
        )

    return let(items, build_ngrams)


def phrase(*parts: Column) -> Column:
    """Join words with single spaces, skipping nulls."""
    return F.concat_ws(" ", *parts)


def min_count_for_fraction(fraction: float, size: Column) -> Column:
    """Return ``ceil(fraction * size)``, using decimal arithmetic to avoid rounding errors."""
    return F.ceil(F.lit(fraction).cast("decimal(7,6)") * size.cast("int")).cast("int")
