"""Detect short benchmark items inside long documents, using only built-in Spark functions.

A 30-word item in a 3,000-word document has a Jaccard similarity of 1%, so matching uses
containment instead: the fraction of the item's shingles that appear in the document.

1. Items are partitioned by size. An item's signature is its ``k`` smallest shingle hashes (bottom-k
   MinHash), with ``k`` set by how many missing shingles are allowed for the partition's largest
   item. Hashes of template text, such as "which of the following is", are ranked last. Otherwise
   every document containing that phrase would join to every item containing it.
2. A document's sketch holds its hashes up to the maximum signature hash across the partitions whose
   items it is long enough to contain, so it retains every signature hash present in the document.
3. Sketches and signatures are joined on the hash. A pair is a candidate unless it misses more
   signature hashes than the allowed number of missing shingles, so there are no false negatives.
4. Candidates are verified against the actual shingles, at a cost proportional to the item's size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.functions.binding import let, once
from mailscope.functions.text import empty_array_if_null
from mailscope.llm.corpus import (
    KEY,
    min_count_for_fraction,
    bloom_join,
    select_keyed_texts,
    pack_keyed_rows,
    ngrams,
    phrase,
    split_by_bloom_filter,
    split_words,
)
from mailscope.llm.execution import stores_result
from mailscope.scaling.joins import lookup
from mailscope.workspace import materialize

# Minimum signature hits for a candidate pair, so that a single common phrase is not enough.
_MIN_HITS = 3
# Shingles found in more items than this count as template text. This does not affect results.
_TEMPLATE_ITEMS = 4


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, item_id, n_shingles, n_shared, containment)`` per document-item match.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are lowercased runs of letters and
    digits. A document matches if it contains at least a ``threshold`` fraction of the item's
    distinct ``width``-word shingles. An item with fewer words matches only documents with exactly
    those words. Null texts and texts without words never match. Duplicate rows on either side
    count once, and matches with null ids are included.
    """
    containment = (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    leaks = _compute_leaks(docs, benchmark, width, threshold)
    return leaks.select(
        "doc_id", "item_id", F.col("n_shingles").cast("long"), "n_shared", containment
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks`` and return the rest unchanged."""
    contaminated_keys = (
        _compute_leaks(docs, benchmark, width, threshold).select(*KEY).distinct()
    )
    return bloom_join(pack_keyed_rows(docs), contaminated_keys, "left_anti").select(
        "row.*"
    )


@stores_result
def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = select_keyed_texts(docs)
    items = _shingle_benchmark_items(benchmark, width, threshold)
    candidates = materialize(_find_candidates(texts, items, width))

    candidate_docs = bloom_join(texts, candidates.select(*KEY).distinct()).distinct()
    doc_shingles = candidate_docs.select(
        *KEY, "doc_id", F.explode(_shingles(width)).alias("shingle")
    )
    filtered_shingles, _ = split_by_bloom_filter(
        doc_shingles, items.select(F.explode("shingles").alias("shingle")), "shingle"
    )
    item_shingles = lookup(candidates, items.drop("hashes"), ["item"]).select(
        *KEY,
        "item",
        "item_id",
        "n_shingles",
        "n_needed",
        F.explode("shingles").alias("shingle")
    )
    # Spark cannot estimate the size of exploded arrays, so neither side is safe to broadcast.
    return (
        item_shingles.join(filtered_shingles.hint("merge"), [*KEY, "shingle"])
        .groupBy(*KEY, "doc_id", "item", "item_id", "n_shingles", "n_needed")
        .agg(F.count("*").alias("n_shared"))
        .filter(F.col("n_shared") >= F.col("n_needed"))
    )


def _shingle_benchmark_items(
    benchmark: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Deduplicate, shingle and hash the items, partitioning them by log2 of their shingle count."""
    hashes = F.sort_array(F.array_distinct(ngrams(_words(), width, F.xxhash64)))
    return materialize(
        benchmark.select("item_id", "text")
        .distinct()
        .select(
            "item_id", hashes.alias("hashes"), once(_shingles(width)).alias("shingles")
        )
        .withColumn("n_shingles", F.array_size("shingles"))
        .filter(F.col("n_shingles") > 0)
        .withColumn("n_needed", min_count_for_fraction(threshold, F.col("n_shingles")))
        .withColumn("partition", F.floor(F.log2("n_shingles")))
        .withColumn("item", F.monotonically_increasing_id())
    )


def _build_signatures(items: DataFrame) -> DataFrame:
    """Return one row per item and signature ``hash``. A match needs ``least_hits`` of them."""
    item_hashes = items.select("item", F.explode("hashes").alias("hash"))
    templates = materialize(
        item_hashes.groupBy("hash").count().filter(F.col("count") > _TEMPLATE_ITEMS)
    )
    item_templates = (
        lookup(item_hashes, templates, ["hash"], "left_semi")
        .groupBy("item")
        .agg(F.sort_array(F.collect_list("hash")).alias("shared"))
    )
    template_hashes = empty_array_if_null(F.col("shared"))
    ranked_hashes = F.concat(F.array_except("hashes", template_hashes), template_hashes)
    max_missing = F.col("n_shingles") - F.col("n_needed")
    # There are at most 31 partitions, so this is safe to broadcast.
    signature_lengths = items.groupBy("partition").agg(
        (F.max(max_missing) + _MIN_HITS).alias("k")
    )
    # max_missing + 1 hashes rule out false negatives, so pad with template hashes only that far.
    n_non_template = F.array_size("hashes") - F.array_size(template_hashes)
    length = F.greatest(F.least("k", n_non_template), max_missing + 1)
    return materialize(
        items.join(F.broadcast(signature_lengths), "partition")
        .join(item_templates, "item", "left")
        .withColumn("signature", F.slice(ranked_hashes, 1, length))
        .withColumn("least_hits", F.array_size("signature") - max_missing)
        .select(
            "item",
            "partition",
            "n_needed",
            "least_hits",
            F.explode("signature").alias("hash"),
        )
    )


def _find_candidates(texts: DataFrame, items: DataFrame, width: int) -> DataFrame:
    signatures = _build_signatures(items)
    partition_stats = signatures.groupBy("partition").agg(
        F.min("n_needed"), F.max("hash")
    )
    bounds = partition_stats.drop("partition").collect()

    def build_sketch(hashes: Column) -> Column:
        cutoffs = [
            F.when(F.array_size(hashes) >= min_size, F.lit(max_hash))
            for min_size, max_hash in bounds
        ]
        max_cutoff = F.array_max(F.array(F.lit(None).cast("long"), *cutoffs))
        return F.array_distinct(
            let(max_cutoff, lambda cutoff: F.filter(hashes, lambda h: h <= cutoff))
        )

    sketches = texts.select(
        *KEY,
        F.explode(let(ngrams(_words(), width, F.xxhash64), build_sketch)).alias("hash")
    )
    signature_hashes = signatures.select("item", "least_hits", "hash")
    # Prefilter so that few non-matches are shuffled if the benchmark is too large to broadcast.
    filtered_sketches, _ = split_by_bloom_filter(sketches, signature_hashes, "hash")
    return (
        lookup(filtered_sketches, signature_hashes, ["hash"], costly=True)
        .groupBy(*KEY, "item", "least_hits")
        .count()
        .filter(F.col("count") >= F.col("least_hits"))
        .select(*KEY, "item")
    )


def _words() -> Column:
    return split_words(F.lower("text"), r"^\p{L}\p{M}\p{N}")


def _shingles(width: int) -> Column:
    return F.array_distinct(ngrams(_words(), width, phrase))
