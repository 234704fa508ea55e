"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

The LPF of a suffix is the length of its longest match that starts earlier in the corpus. An LPF of
at least ``length`` bytes marks a duplicate. A full suffix array would be many times the size of the
corpus, so it is built in buckets, and only to a depth of ``length``:

1. ``minimizers`` partition the suffixes so that equal substrings share a bucket. A bucket whose
   anchor occurs once has no duplicates. This step rules out most text without shuffling any of it.
2. The bytes of the remaining fragments are fetched and deduplicated, keeping the first occurrence.
   A bucket that is still too large for one task is split using a longer anchor.
3. Each task sorts its buckets' suffixes and computes the LPF from the previous and next smaller
   positions. It returns the unmatched suffixes; all others in these fragments are duplicates.

Hashes are only used to partition suffixes. Matches are determined by comparing bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions.binding import let
from mailscope.functions.text import empty_array_if_null
from mailscope.llm import arrays, minimizers
from mailscope.llm.corpus import KEY, bloom_join, select_keyed_texts
from mailscope.llm.execution import map_batches, stores_result
from mailscope.llm.suffix_array import longest_previous_factors, sort_suffixes
from mailscope.scaling.joins import lookup
from mailscope.workspace import materialize

_POSITION = [*KEY, "start"]
_SUFFIXES_PER_SORT = 2**17


def remove_repeats(
    docs: DataFrame,
    length: int = 200,
    keep_first: bool = True,
    bucket_suffixes: int = 2**19,
) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, n_bytes, spans, kept)`` for each row.

    A UTF-8 byte is removed if it lies in a substring of ``length`` bytes that also occurs earlier,
    ordered by ``doc_id`` and then offset, or anywhere else if ``keep_first`` is false. Matches stay
    within a text, may overlap, and are evaluated on the original input. ``spans`` holds the maximal
    removed ranges as ``(start, end)`` byte offsets. ``kept`` holds the remaining text as binary,
    because a span boundary may fall inside a character.

    Null, empty and short texts are unchanged. Duplicate rows count as one document and get the same
    result. Null ids sort last, and different texts with the same id are ordered by hash. Buckets
    with over ``bucket_suffixes`` distinct suffixes are split, which does not affect the result.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = select_keyed_texts(docs)
    rows = bloom_join(
        texts, _find_spans_to_remove(texts, length, keep_first, bucket_suffixes), "left"
    )
    spans = empty_array_if_null(F.col("spans"))
    n_bytes = F.octet_length("text").cast("long")

    def remove_spans(content: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, n_bytes)
        parts = F.zip_with(
            starts, ends, lambda start, end: content.substr(start + 1, end - start)
        )
        return F.array_join(parts.cast("array<string>"), "").cast("binary")

    deduplicated = let(F.col("text").cast("binary"), remove_spans)
    return rows.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        deduplicated.alias("kept"),
    )


@stores_result
def _find_spans_to_remove(
    texts: DataFrame, length: int, keep_first: bool, bucket_suffixes: int
) -> DataFrame:
    """Return the ``spans`` to remove for each document key that may contain duplicates."""
    candidates = _find_candidate_fragments(texts, length)
    fragments = _split_large_buckets(
        _fetch_fragments(texts, candidates, length), length, bucket_suffixes
    )
    n_suffixes = fragments.agg(F.sum("n_suffixes")).first()[0] or 0

    def find_unmatched(table: pa.Table) -> pa.Table:
        return _find_unmatched_suffixes(table, length, keep_first)

    unmatched = (
        fragments.withColumn(
            "sort", F.pmod("bucket", F.lit(n_suffixes // _SUFFIXES_PER_SORT | 1))
        )
        .groupBy("sort")
        .applyInArrow(
            find_unmatched, "id long, version long, start long, n_suffixes long"
        )
    )
    # Unmatched runs lie within candidate runs, so boundaries with an odd count delimit duplicates.
    runs = (
        candidates.select(*KEY, F.inline("fragments"))
        .drop("bucket")
        .unionByName(unmatched)
    )
    endpoints = F.array("start", F.col("start") + F.col("n_suffixes"))
    return (
        runs.select(*KEY, F.explode(endpoints).alias("border"))
        .repartition(*KEY)
        .groupBy(*KEY, "border")
        .count()
        .filter(F.col("count") % 2 == 1)
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list("border")).alias("borders"))
        .select(
            *KEY,
            let(F.col("borders"), lambda bounds: _covered_spans(bounds, length)).alias(
                "spans"
            )
        )
    )


@stores_result
def _find_candidate_fragments(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's ``fragments`` whose anchor occurs more than once in the corpus."""

    def bucket_batch(batch: pa.RecordBatch) -> dict:
        fragment_columns = minimizers.split_into_fragments(
            batch["text"], length, (length + 1) // 2
        )._asdict()
        row_indices = fragment_columns.pop("row")
        return {name: batch[name].take(row_indices) for name in KEY} | fragment_columns

    schema = "id long, version long, start long, n_suffixes long, n_anchors long, bucket long"
    fragments = materialize(map_batches(texts, bucket_batch, schema))
    shared_buckets = (
        fragments.groupBy("bucket")
        .agg(F.sum("n_anchors").alias("n"))
        .filter(F.col("n") > 1)
    )
    return (
        lookup(fragments, materialize(shared_buckets.drop("n")), ["bucket"])
        .groupBy(*KEY)
        .agg(
            F.collect_set(F.struct("start", "n_suffixes", "bucket")).alias("fragments")
        )
    )


def _fetch_fragments(texts: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    def attach_bytes(content: Column) -> Column:
        return F.transform(
            "fragments",
            lambda fragment: fragment.withField(
                "bytes",
                content.substr(fragment.start + 1, fragment.n_suffixes + length - 1),
            ),
        )

    fragments = bloom_join(texts, candidates).select(
        *KEY, F.inline(let(F.col("text").cast("binary"), attach_bytes))
    )
    return _deduplicate_fragments(fragments.withColumn("has_copy", F.lit(False)))


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each fragment and flag whether it has a duplicate."""
    first = F.min(F.struct(*_POSITION))
    last = F.max(F.struct(*_POSITION))
    return materialize(
        fragments.groupBy("bucket", "n_suffixes", "bytes")
        .agg(
            first.alias("first"),
            (F.bool_or("has_copy") | (first != last)).alias("has_copy"),
        )
        .select("first.*", "n_suffixes", "bucket", "has_copy", "bytes")
    )


def _split_large_buckets(
    fragments: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    """Split large buckets using longer anchors. At full length, each bucket holds one suffix."""
    finalized = fragments.limit(0)
    for anchor in (length - length // 10, length):
        sizes = fragments.groupBy("bucket").agg(F.sum("n_suffixes").alias("n"))
        hot_buckets = materialize(sizes.filter(F.col("n") > bucket_suffixes).drop("n"))
        if hot_buckets.isEmpty():
            break
        finalized = finalized.unionByName(
            lookup(fragments, hot_buckets, ["bucket"], "left_anti")
        )
        hot_fragments = lookup(fragments, hot_buckets, ["bucket"], "left_semi")
        rebucket = partial(_rebucket_batch, length, anchor)
        fragments = _deduplicate_fragments(
            map_batches(hot_fragments, rebucket, fragments.schema.simpleString())
        )
    return finalized.unionByName(fragments)


def _rebucket_batch(length: int, anchor: int, batch: pa.RecordBatch) -> dict:
    parts = minimizers.split_into_fragments(batch["bytes"], length, anchor)
    contents = batch["bytes"].to_pylist()
    slices = zip(parts.row, parts.start, parts.start + parts.n_suffixes + length - 1)
    return {
        **{name: batch[name].take(parts.row) for name in KEY},
        "start": batch["start"].to_numpy()[parts.row] + parts.start,
        "n_suffixes": parts.n_suffixes,
        "bucket": parts.bucket,
        "has_copy": batch["has_copy"].take(parts.row),
        "bytes": pa.array(
            (contents[row][start:end] for row, start, end in slices), pa.binary()
        ),
    }


def _find_unmatched_suffixes(
    table: pa.Table, length: int, keep_first: bool
) -> pa.Table:
    """Return runs of suffixes with no earlier match, or no match at all if not ``keep_first``."""
    table = table.sort_by([(name, "ascending") for name in ("bucket", *_POSITION)])
    data, offsets = arrays.utf8_bytes(table["bytes"].combine_chunks())
    sizes = table["n_suffixes"].to_numpy()
    fragment_idx = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(sizes))
    local_offsets = arrays.concat_ranges(0, sizes)

    # Within a bucket, suffixes are indexed in corpus order, so indices can serve as positions.
    buckets = table["bucket"].to_numpy()[fragment_idx]
    order, lcp = sort_suffixes(
        data, offsets[fragment_idx] + local_offsets, buckets, length
    )
    is_unmatched = np.empty(len(order), bool)
    is_unmatched[order] = longest_previous_factors(order, lcp, length) < length
    if not keep_first:
        is_unmatched[order] &= longest_previous_factors(-order, lcp, length) < length
        is_unmatched &= ~table["has_copy"].to_numpy()[fragment_idx]

    run_starts = np.flatnonzero(arrays.is_run_start(fragment_idx, is_unmatched))
    runs = {
        name: table[name].to_numpy()[fragment_idx[run_starts]] for name in _POSITION
    }
    runs["start"] += local_offsets[run_starts]
    runs["n_suffixes"] = np.diff(run_starts, append=len(order))
    return pa.table(runs).filter(is_unmatched[run_starts])


def _covered_spans(bounds: Column, length: int) -> Column:
    """Convert the alternating starts and ends of suffix runs into merged byte spans."""

    def is_outer_bound(bound: Column, i: Column) -> Column:
        neighbour = F.get(bounds, F.when(i % 2 == 0, i - 1).otherwise(i + 1))
        return neighbour.isNull() | (F.abs(bound - neighbour) >= length)

    def build_spans(outer_bounds: Column) -> Column:
        return F.zip_with(
            F.filter(outer_bounds, lambda _, i: i % 2 == 0),
            F.filter(outer_bounds, lambda _, i: i % 2 == 1),
            lambda start, end: F.struct(
                start.alias("start"), (end + length - 1).alias("end")
            ),
        )

    return let(F.filter(bounds, is_outer_bound), build_spans)
