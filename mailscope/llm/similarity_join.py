"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical shingle sets are deduplicated, so exact duplicates add no further cost.
2. A set is pruned if too many shingles in a hash-based sample of it occur in no other set.
3. The shingles of the remaining sets are counted and sorted by ascending frequency. Sets of equal
   size that differ only in unshared shingles, such as pages with a serial number, are equivalent.
   They match the same other sets, so only one representative needs to be joined.
4. Sets are partitioned into blocks of bounded size, which co-locates most near duplicates. Each set
   also probes every block with which it shares one of its rarest shingles, as any similar set must
   share one (prefix filtering).
5. Each candidate pair of blocks is joined in one task using a ``prefix_tree``. The task returns
   link counts and a spanning forest instead of pairs, and the forests are merged into components.

Counting links is quadratic in a group's non-equivalent sets. Deduplication avoids that cost: a
large group is first compared with its most typical text (the center), and sets linked to that
center need not be compared with each other.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.llm import arrays
from mailscope.llm.corpus import (
    KEY,
    min_count_for_fraction,
    bloom_join,
    select_keyed_texts,
    pack_keyed_rows,
)
from mailscope.llm.execution import map_batches, stores_result
from mailscope.llm.prefix_tree import build_tree, find_similar_sets
from mailscope.scaling.graphs import connected_components
from mailscope.scaling.heavy_hitters import get_shuffle_partitions
from mailscope.scaling.joins import lookup
from mailscope.workspace import materialize

_DIGEST = ["digest_high", "digest_low"]
# Target number of shingles per block. Each set counts as its shingles plus a fixed overhead.
_BLOCK_SHINGLES = 2**17
_SET_OVERHEAD = 128
# A shingle is hot if the sets that have it in their prefix fill more than this many blocks.
_HOT_SHINGLE_BLOCKS = 4
# The high bits of a shingle's sort key encode its frequency as floor(2 * log2(count)).
_FREQUENCY_BITS = 6


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Group near duplicates and return ``(doc_id, n_shingles, component_id, n_links)`` per row.

    A text's shingle set is its distinct sequences of ``width`` words, with ASCII letters
    lowercased; a shorter text has one shingle. Two rows are linked if their Jaccard similarity is
    at least ``percent``. Null texts and texts without words are never linked. ``component_id`` is
    the smallest id in the connected component, and ``n_links`` counts the other rows linked
    directly. Identical rows are treated like any other duplicates. Rows with a null id are
    included, but never supply the component id.
    """
    return _assign_groups(docs, width, percent, _build_forests).drop(
        *KEY, "n_rows", "is_first"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``near_duplicate_groups`` group."""
    grouped = _assign_groups(docs, width, percent, _build_sparse_forests).filter(
        F.col("n_rows") > 1
    )
    duplicates = materialize(grouped.select(*KEY, "is_first").distinct())
    rows = pack_keyed_rows(docs)
    first_rows = bloom_join(rows, duplicates.filter("is_first")).dropDuplicates(KEY)
    return (
        bloom_join(rows, duplicates, "left_anti")
        .select("row.*")
        .union(first_rows.select("row.*"))
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = arrays.split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    # Each text is followed by zero padding, which completes the single shingle of a short text.
    starts = arrays.lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], n_words)] = arrays.text_hashes(
        words.distinct
    )[words.codes]
    hashes = arrays.mix_hashes(padded)
    for offset in range(1, width):
        hashes = arrays.mix_hashes(hashes[:-1] + padded[offset:])
    ends = starts[:-1] + np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    sorted_hashes = (
        np.sort(hashes[start:end].view(np.int64)) for start, end in zip(starts, ends)
    )
    return [np.append(row[:1], row[1:][row[1:] != row[:-1]]) for row in sorted_hashes]


@stores_result
def _assign_groups(
    docs: DataFrame,
    width: int,
    percent: int,
    link: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    texts = select_keyed_texts(docs)
    schema = (
        "id long, version long, doc_id long, digest_high long, digest_low long, n_shingles long, "
        "most_own long, lowest array<long>"
    )
    rows = materialize(
        map_batches(texts, partial(_sketch_batch, width, percent), schema)
    )
    sets = materialize(
        rows.filter(F.col("n_shingles") > 0)
        .groupBy(*_DIGEST, "most_own", F.col("n_shingles").alias("size"))
        .agg(
            F.min(F.struct(*KEY, "doc_id")).alias("first"),
            F.count("*").alias("n_copies"),
        )
        .withColumn("set", F.monotonically_increasing_id())
    )
    grouped_sets = _group_equivalent_sets(
        texts, _filter_candidate_sets(rows, sets), width, percent
    )
    groups = _resolve_components(
        sets, _link_via_representatives(grouped_sets, percent, link)
    )
    return lookup(rows.drop("lowest"), groups, _DIGEST, "left").select(
        *KEY,
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
        "n_rows",
        (F.struct(*KEY) == F.struct("first.id", "first.version")).alias("is_first"),
    )


def _sketch_batch(width: int, percent: int, batch: pa.RecordBatch) -> dict:
    """Compute each text's digest, lowest shingle hashes, and how many of those may be unshared.

    A set has at most ``k = size - min_overlap(size)`` shingles that a similar set lacks. With
    ``d = sketch_depth(size)``, its ``k + d`` lowest hashes therefore include the ``d`` lowest that
    both sets share, so two similar sets' sketches overlap by at least the smaller of their depths.
    """

    def min_overlap(size: np.ndarray) -> np.ndarray:
        return -(-percent * size // 100)

    def sketch_depth(size: np.ndarray) -> np.ndarray:
        return np.minimum(size - min_overlap(size) + 1, min_overlap(size))

    sets = shingle_sets(batch["text"], width)
    sizes = np.array([len(shingles) for shingles in sets])
    lengths = sizes - min_overlap(sizes) + sketch_depth(sizes)
    lowest_hashes = np.concatenate(
        [shingles[:length] for shingles, length in zip(sets, lengths)]
    )
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
    return {
        **{name: batch[name] for name in (*KEY, "doc_id")},
        "digest_high": digests[::2],
        "digest_low": digests[1::2],
        "n_shingles": sizes,
        "most_own": lengths - sketch_depth(min_overlap(sizes)),
        "lowest": arrays.lists(lowest_hashes, arrays.lengths_to_offsets(lengths)),
    }


def _filter_candidate_sets(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep the sets whose sketch shares enough shingles with other sets to allow a match."""
    unshared_counts = (
        rows.select("digest_high", F.explode("lowest").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("digest_high").alias("digest_high"),
            F.max("digest_high").alias("other"),
        )
        .filter(F.col("digest_high") == F.col("other"))
        .groupBy("digest_high")
        .agg(F.count("*").alias("n_own"))
    )
    return materialize(
        sets.join(unshared_counts, "digest_high", "left")
        .filter(F.zeroifnull("n_own") <= F.col("most_own"))
        .select("first.id", "first.version", "set", "size", "n_copies")
    )


@stores_result
def _build_ordered_sets(
    texts: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return each set's shared ``shingles`` in global order, with their min hash as ``home``."""

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        batch_sets = shingle_sets(batch["text"], width)
        lengths = [len(shingles) for shingles in batch_sets]
        return {
            "set": batch["set"].to_numpy().repeat(lengths),
            "shingle": np.concatenate(batch_sets),
        }

    candidate_texts = bloom_join(texts, sets).select(*KEY, "set", "text").distinct()
    set_shingles = materialize(
        map_batches(candidate_texts, explode_shingles, "set long, shingle long")
    )
    shared_shingles = materialize(
        set_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    frequency = F.least(F.floor(2 * F.log2("count")), F.lit(2**_FREQUENCY_BITS - 1))
    rank = F.shiftleft(frequency, 63 - _FREQUENCY_BITS).bitwiseOR(
        F.shiftrightunsigned("shingle", _FREQUENCY_BITS + 1)
    )
    return (
        lookup(set_shingles, shared_shingles, ["shingle"])
        .groupBy("set")
        .agg(
            F.sort_array(F.collect_list(rank)).alias("shingles"),
            F.min("shingle").alias("home"),
        )
        .join(sets.drop(*KEY), "set")
        .withColumn(
            "prefix",
            F.array_size("shingles")
            - min_count_for_fraction(percent / 100, F.col("size"))
            + 1,
        )
        .filter(F.col("prefix") > 0)
    )


@stores_result
def _group_equivalent_sets(
    texts: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return ordered sets with each equivalence class's representative (``eldest``) and ``n_rows``."""
    equivalence_key = F.struct(
        F.xxhash64("size", "shingles"), F.xxhash64("shingles", "size")
    )
    ordered = _build_ordered_sets(texts, sets, width, percent).withColumn(
        "kind", equivalence_key
    )
    equivalence_classes = materialize(
        ordered.groupBy("kind")
        .agg(
            F.min("set").alias("eldest"),
            F.sum("n_copies").alias("n_rows"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
        .drop("n")
    )
    return (
        lookup(ordered, equivalence_classes, ["kind"], "left")
        .withColumn("eldest", F.coalesce("eldest", "set"))
        .withColumn("n_rows", F.coalesce("n_rows", "n_copies"))
        .withColumn("n_shared", F.array_size("shingles").cast("long"))
        .withColumn(
            "shingles", F.when(F.col("set") == F.col("eldest"), F.col("shingles"))
        )
        .drop("kind")
    )


def _link_via_representatives(
    grouped_sets: DataFrame, percent: int, link: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Run ``link`` on the representatives only, then extend the resulting forests to all sets.

    Equivalent sets may not be similar to each other. In that case only a common match connects them.
    """
    representatives = grouped_sets.filter(F.col("set") == F.col("eldest")).select(
        "set", "shingles", "home", "size", "prefix", F.col("n_rows").alias("n_copies")
    )
    forests = link(representatives, percent)
    external_links = forests.groupBy(F.col("set").alias("eldest")).agg(
        F.sum("n_links").alias("n_outer")
    )
    are_similar = (100 + percent) * F.col("n_shared") >= 2 * percent * F.col("size")
    n_internal_links = F.when(
        are_similar, F.col("n_rows") - F.col("n_copies")
    ).otherwise(0)
    n_links = (n_internal_links + F.zeroifnull("n_outer")).alias("n_links")
    return (
        lookup(grouped_sets, materialize(external_links), ["eldest"], "left")
        .select("set", F.col("eldest").alias("root"), n_links)
        .filter(F.col("n_links") > 0)
        .unionByName(forests.withColumn("n_links", F.lit(0)))
    )


@stores_result
def _build_forests(ordered: DataFrame, percent: int) -> DataFrame:
    """Return ``(set, root, n_links)`` for each linked set in each pair of blocks."""
    blocked = _assign_blocks(ordered)
    prefixes = _prefixes(blocked, "block")
    return _join_candidate_blocks(
        blocked, _find_candidate_blocks(prefixes, prefixes, percent), percent
    )


@stores_result
def _build_sparse_forests(ordered: DataFrame, percent: int) -> DataFrame:
    """Build the same components as ``_build_forests``, skipping redundant links in large groups."""
    centers = _select_centers(ordered)
    if centers.isEmpty():
        return _build_forests(ordered, percent)
    center_links = _link_to_centers(ordered, centers, percent)
    clusters = materialize(center_links.groupBy("set").agg(F.min("root").alias("star")))
    blocked = _assign_blocks(
        ordered.join(clusters, "set", "left").withColumn(
            "home", F.coalesce("star", "home")
        )
    )
    center_clusters = materialize(
        centers.select("shingle", "center.set")
        .join(clusters, "set")
        .select("shingle", F.col("star").alias("leading"))
    )
    prefixes = materialize(
        lookup(
            _prefixes(blocked, "block", "star"), center_clusters, ["shingle"], "left"
        )
    )
    # Sets in the same cluster are already connected. Other pairs sharing a shingle stay candidates.
    in_center_cluster = (F.col("star") == F.col("leading")).eqNullSafe(True)
    internal = prefixes.filter(in_center_cluster)
    external = prefixes.filter(~in_center_cluster)
    candidates = _find_candidate_blocks(external, prefixes, percent).union(
        _find_candidate_blocks(internal, external, percent)
    )
    return _join_candidate_blocks(blocked, candidates, percent).union(center_links)


def _select_centers(ordered: DataFrame) -> DataFrame:
    """Select each hot shingle's ``center``: the most typical set that has it in its prefix."""
    frequency_sum = F.aggregate(
        "shingles",
        F.lit(0.0),
        lambda acc, rank: acc + F.shiftright(rank, 63 - _FREQUENCY_BITS),
    )
    score = F.struct(
        (frequency_sum / F.col("size")).alias("mean_frequency"), "size", "set"
    )
    scored = ordered.withColumns({"merit": score, "weight": _set_weight()})
    return materialize(
        _prefixes(scored, "merit", "weight")
        .groupBy("shingle")
        .agg(
            F.max("merit").alias("center"),
            F.sum(F.least("weight", F.lit(_BLOCK_SHINGLES))).alias("weight"),
        )
        .filter(F.col("weight") > _HOT_SHINGLE_BLOCKS * _BLOCK_SHINGLES)
        .drop("weight")
    )


@stores_result
def _link_to_centers(ordered: DataFrame, centers: DataFrame, percent: int) -> DataFrame:
    """Build forests linking each set to the top-scoring center of its prefix, if similar."""
    best_centers = materialize(
        lookup(_prefixes(ordered), centers, ["shingle"])
        .groupBy("set")
        .agg(F.max("center")["set"].alias("home"))
    )
    members = _assign_blocks(ordered.drop("home").join(best_centers, "set"))
    members = members.withColumns({"lower": F.col("home"), "upper": F.col("block")})
    pairs = members.select("lower", "upper", F.col("home").alias("set")).distinct()
    center_sets = lookup(pairs, ordered, ["set"], costly=True).withColumn(
        "block", F.col("lower")
    )
    return _join_pairs(members.unionByName(center_sets), percent)


def _set_weight() -> Column:
    return F.array_size("shingles") + _SET_OVERHEAD


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Assign each set a ``block`` by salting its ``home`` key according to the key's total weight."""
    n_blocks = F.ceil(F.sum(_set_weight()) / _BLOCK_SHINGLES)
    block_counts = materialize(sets.groupBy("home").agg(n_blocks.alias("n")))
    block = F.xxhash64("home", F.pmod(F.xxhash64("set"), "n"))
    return materialize(
        lookup(sets, block_counts, ["home"]).withColumn("block", block).drop("n")
    )


def _prefixes(sets: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each set's rarest shingles, with ``rest`` as the suffix length from each position."""
    return sets.select(
        "set",
        "size",
        *extra_columns,
        F.array_size("shingles").alias("length"),
        F.posexplode(F.slice("shingles", 1, "prefix")).alias("place", "shingle"),
    ).withColumn("rest", (F.col("length") - F.col("place")).cast("long"))


def _find_candidate_blocks(
    probe_prefixes: DataFrame, build_prefixes: DataFrame, percent: int
) -> DataFrame:
    """Return ``(set, visited)`` for each probe set and build block passing the prefix filter."""
    block_stats = build_prefixes.groupBy(
        "shingle", F.col("block").alias("visited")
    ).agg(
        F.min("size").alias("smallest"),
        F.max("rest").alias("longest"),
        F.count("*").alias("n"),
    )
    scaled_max_overlap = (100 + percent) * F.least("rest", "longest")
    return (
        lookup(probe_prefixes, materialize(block_stats), ["shingle"])
        .filter((F.col("block") != F.col("visited")) | (F.col("n") > 1))
        .filter(scaled_max_overlap >= percent * (F.col("size") + F.col("smallest")))
        .select("set", "visited")
    )


def _join_candidate_blocks(
    blocked: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    pair = {
        "lower": F.least("block", "visited"),
        "upper": F.greatest("block", "visited"),
    }
    return _join_pairs(
        blocked.join(candidates.distinct(), "set").withColumns(pair), percent
    )


def _join_pairs(sets: DataFrame, percent: int) -> DataFrame:
    def join_blocks(table: pa.Table) -> pa.Table:
        return _join_blocks(table, percent)

    return (
        sets.select("lower", "upper", "block", "set", "size", "n_copies", "shingles")
        .repartition(get_shuffle_partitions(sets.sparkSession), "lower", "upper")
        .groupBy("lower", "upper")
        .applyInArrow(join_blocks, "set long, root long, n_links long")
    )


def _join_blocks(table: pa.Table, percent: int) -> pa.Table:
    ids, blocks, sizes, n_copies = (
        table[n].to_numpy() for n in ("set", "block", "size", "n_copies")
    )
    shingles = table["shingles"].combine_chunks()
    sets = np.split(shingles.flatten().to_numpy(), arrays.list_offsets(shingles)[1:-1])
    build_rows, probe_rows = (
        np.flatnonzero(blocks == table[n][0].as_py()) for n in ("lower", "upper")
    )
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    if len(build_rows) and len(probe_rows):
        tree = build_tree([sets[row] for row in build_rows], sizes[build_rows])
        probes = [sets[row] for row in probe_rows]
        for build_idx, probe_indices in find_similar_sets(
            tree, sizes[build_rows], probes, sizes[probe_rows], percent
        ):
            row, matches = build_rows[build_idx], probe_rows[probe_indices]
            # A block self-join finds each link in both directions, so keep only one.
            matches = matches[(blocks[matches] != blocks[row]) | (matches > row)]
            n_links[row] += n_copies[matches].sum()
            n_links[matches] += n_copies[row]
            merged = np.zeros(len(ids), bool)
            merged[roots[matches]] = True
            roots[merged[roots]] = roots[row]
    return pa.table({"set": ids, "root": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


@stores_result
def _resolve_components(sets: DataFrame, forests: DataFrame) -> DataFrame:
    """Return each digest's ``n_links``, with the ``first`` row and ``n_rows`` of its component."""
    edges = forests.select(F.col("set").alias("a"), F.col("root").alias("b"))
    components = connected_components(edges).withColumnRenamed("node", "set")
    link_counts = forests.groupBy("set").agg(F.sum("n_links").alias("n_links"))
    labelled = materialize(
        sets.join(components, "set", "left")
        .join(link_counts, "set", "left")
        .withColumn("component", F.coalesce("component", "set"))
        .withColumn("n_links", F.zeroifnull("n_links") + F.col("n_copies") - 1)
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n_copies").alias("n_rows")
    )
    projected = labelled.select(*_DIGEST, "n_links", "component")
    return lookup(projected, materialize(component_stats), ["component"]).drop(
        "component"
    )
