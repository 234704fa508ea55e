"""Host co-occurrence and sender similarity by linked hosts.

Both searches return exact pairs. They deduplicate identical sets first and use prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006) to avoid generating pairs that cannot qualify.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailscope.operators import mail
from mailscope.scaling.fanout import block_join, explode_pairs
from mailscope.scaling.joins import lookup
from mailscope.scaling.ordered import CountScan, scan_groups
from mailscope.schemas import MAIL_KEY
from mailscope.workspace import materialize


def find_cooccurring_hosts(formatted: DataFrame) -> DataFrame:
    """Return host pairs that co-occur in at least two mails, with counts and lift.

    Each host is excluded from its largest mail during pair generation, which avoids a quadratic
    blowup on huge digest mails. No pair is lost: a pair found in two mails occurs in at least one
    that is the largest for neither host. The excluded occurrences are added to the counts later.
    """
    edges = materialize(
        mail.explode_hosts(formatted).select(*MAIL_KEY, "host").distinct()
    )
    mails, members = _build_host_sets(edges, MAIL_KEY)
    # Pairs in a set shared by several mails already qualify, so no host is excluded from such a set.
    single_mail_set = F.when(F.col("weight") == 1, F.struct("size", "set_id"))
    host_stats = members.groupBy("host").agg(
        F.sum("weight").alias("n_mails"),
        F.max(single_mail_set)["set_id"].alias("largest"),
    )
    pruned_sets = (
        lookup(members, host_stats, ["host"], "left")
        .filter((F.col("size") > 1) & ~F.col("set_id").eqNullSafe(F.col("largest")))
        .groupBy("set_id", "weight")
        .agg(
            F.sort_array(F.collect_list(F.struct("host", "n_mails", "largest"))).alias(
                "hosts"
            )
        )
    )
    pairs = (
        explode_pairs(pruned_sets, "hosts")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("n_both"))
    )
    n_both = F.col("n_both")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    return (
        _add_largest_set_counts(pairs, members)
        .filter(n_both >= 2)
        .withColumn("lift", n_both * float(mails.count()) / (n_a.cast("double") * n_b))
    )


def find_similar_senders(
    formatted: DataFrame, threshold: Fraction = Fraction(7, 10), min_hosts: int = 3
) -> DataFrame:
    """Return sender pairs whose link host sets have a Jaccard similarity >= ``threshold``."""
    senders, members = _build_host_sets(
        materialize(mail.get_sender_host_pairs(formatted)), ["sender"], min_hosts
    )
    identical_sets = (
        members.filter(F.col("weight") > 1)
        .select("set_id", "set_id", "size", F.lit(1.0))
        .toDF("set_a", "set_b", "n_shared", "jaccard")
        .distinct()
    )
    pairs = _verify_candidate_pairs(
        _find_candidate_pairs(members, threshold), members, threshold
    ).union(identical_sets)
    for side in ("a", "b"):
        owners = senders.select("set_id", "sender").toDF(f"set_{side}", side)
        pairs = block_join(owners, materialize(pairs), f"set_{side}")
    return pairs.filter(
        (F.col("set_a") != F.col("set_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("sender_a"),
        F.greatest("a", "b").alias("sender_b"),
        "n_shared",
        "jaccard",
    )


def _build_host_sets(
    edges: DataFrame, owner_keys: Sequence[str], min_size: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return each owner's ``set_id`` and the members of the deduplicated host sets.

    ``edges`` must hold distinct ``(*owner_keys, host)`` rows. A member row is
    ``(set_id, size, weight, host)``, where ``weight`` is the number of owners of the set. Sets are
    unbounded, so they are stored one row per host and keyed by an order-independent 128-bit hash.
    """
    hash_halves = (F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "host"))) for seed in (1, 2))
    set_id = F.unhex(F.concat(*(F.lpad(half, 16, "0") for half in hash_halves)))
    owners = materialize(
        edges.groupBy(*owner_keys)
        .agg(set_id.alias("set_id"), F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    representatives = (
        owners.groupBy("set_id", "size")
        .agg(
            F.count("*").alias("weight"), F.min(F.struct(*owner_keys)).alias("example")
        )
        .select("set_id", "size", "weight", "example.*")
    )
    return owners, materialize(
        lookup(edges, representatives, owner_keys).drop(*owner_keys)
    )


def _add_largest_set_counts(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add co-occurrences from the largest mail of each of a pair's hosts to the pair's count."""

    def build_lookup_key(side: str, set_id: Column) -> Column:
        return F.struct(set_id.alias("set_id"), F.col(f"{side}.host").alias("host"))

    largest_a = F.col("a.largest")
    largest_b = F.col("b.largest")
    lookup_keys = F.array(
        build_lookup_key("b", largest_a),
        build_lookup_key("a", F.when(~largest_a.eqNullSafe(largest_b), largest_b)),
    )
    columns = ["host_a", "host_b", "n_both", "n_a", "n_b"]
    probes = pairs.select(
        "a.host", "b.host", "n_both", "a.n_mails", "b.n_mails", F.inline(lookup_keys)
    ).toDF(*columns, "set_id", "host")
    single_mail_members = members.filter(F.col("weight") == 1).drop("size")
    return (
        lookup(probes, single_mail_members, ["set_id", "host"], "left", costly=True)
        .groupBy(*columns)
        .agg(F.count("weight").alias("n_more"))
        .withColumn("n_both", F.col("n_both") + F.col("n_more"))
        .drop("n_more")
    )


def _find_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate set pairs that share a prefix host and could reach ``threshold``.

    Implements the prefix and positional filters of PPJoin (Xiao, Wang, Lin and Yu, 2008). Hosts
    are ordered by ascending frequency, so frequent hosts rarely generate candidates.
    """
    host_frequencies = members.groupBy("host").agg(F.count("*").alias("n_sets"))
    shared_members = lookup(
        members, host_frequencies.filter(F.col("n_sets") > 1), ["host"]
    )
    ranked = scan_groups(
        shared_members, ["set_id"], ["n_sets", "host"], n_commoner=CountScan(later=True)
    )
    # If this is the rarest host that two sets share, their overlap is at most `max_overlap`.
    size, max_overlap = F.col("size"), F.col("reach")
    prefixes = materialize(
        ranked.select(
            "host", "set_id", size, (F.col("n_commoner") + 1).alias("reach")
        ).filter(_is_similar(max_overlap, size, max_overlap, threshold))
    )
    index_prefixes = prefixes.filter(_is_similar(max_overlap, size, size, threshold))
    size_a, size_b = F.col("size_a"), F.col("size_b")
    return (
        block_join(
            prefixes.toDF("host", "set_b", "size_b", "reach_b"),
            index_prefixes.toDF("host", "set_a", "size_a", "reach_a"),
            "host",
        )
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (F.col("set_a") < F.col("set_b")))
        )
        .filter(_is_similar(F.least("reach_a", "reach_b"), size_a, size_b, threshold))
        .select("set_a", "size_a", "set_b", "size_b")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Count each candidate pair's shared hosts and keep the pairs that meet ``threshold``."""
    hosts = members.select("set_id", "host")
    n_shared = F.col("n_shared")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    jaccard = n_shared / (size_a + size_b - n_shared)
    return (
        block_join(hosts.toDF("set_a", "host"), materialize(candidates), "set_a")
        .join(hosts.toDF("set_b", "host"), ["set_b", "host"], "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_shared"))
        .filter(_is_similar(n_shared, size_a, size_b, threshold))
        .select("set_a", "set_b", n_shared, jaccard.alias("jaccard"))
    )


def _is_similar(
    n_shared: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    """Check whether the Jaccard similarity is at least ``threshold``, using integer arithmetic."""
    return (
        n_shared * threshold.denominator
        >= (size_a + size_b - n_shared) * threshold.numerator
    )
