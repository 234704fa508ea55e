"""Test that the skew helpers match baseline results and spread hot keys across partitions."""

import random
from itertools import combinations, pairwise
from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mailscope.operators import cooccurrence, flattening, networks
from mailscope.scaling.fanout import explode_pairs
from mailscope.scaling.graphs import connected_components
from mailscope.scaling.heavy_hitters import (
    HOT_KEY_ROWS_SETTING,
    build_hot_key_predicate,
)
from mailscope.scaling.joins import (
    except_keys,
    is_broadcastable,
    lookup,
    filter_unseen_keys,
)
from mailscope.scaling.ordered import CountScan, NearestScan, scan_groups
from mailscope.session import configured
from tests.builders import make_input_df, make_formatted_mail
from tests.support import assert_same_rows, collect_sorted_rows

N_ROWS = 90_000
NO_BROADCAST_OR_AQE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key -1."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000)
    value = F.when(F.col("id") % 9_000 < 20, F.col("id"))
    return spark.range(0, N_ROWS, 1, 32).select(
        "id", key.alias("key"), value.alias("value")
    )


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_hot_key_predicate_matches_only_skewed_keys(skewed):
    assert collect_sorted_rows(
        skewed.filter(build_hot_key_predicate(skewed, ["key"])).select("key").distinct()
    ) == [(-1,)]
    assert build_hot_key_predicate(skewed, ["id"]) is None
    assert build_hot_key_predicate(skewed.limit(0), ["key"]) is None


def test_detects_all_hot_keys_with_many_shuffle_partitions(spark):
    df = spark.range(1_500 * 40).select((F.col("id") % 1_500).alias("key"))
    with configured(
        spark, {"spark.sql.shuffle.partitions": "2000", HOT_KEY_ROWS_SETTING: "2"}
    ):
        is_hot = build_hot_key_predicate(df, ["key"])
    assert df.filter(~is_hot).isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_join_and_spreads_duplicates_across_partitions(
    spark, skewed, how
):
    keys_df = skewed.select("key")
    lookup_df = spark.range(2_500 if how == "left_anti" else -1, 4_000).toDF("key")
    with configured(spark, NO_BROADCAST_OR_AQE_SETTINGS):
        joined_df = lookup(keys_df, lookup_df, ["key"], how)
        baseline_df = keys_df.join(lookup_df, "key", how)
        assert_same_rows(joined_df.toArrow(), baseline_df.toArrow())
        assert (
            get_max_partition_fraction(joined_df)
            < 1 / 4
            < 1 / 3
            < get_max_partition_fraction(baseline_df)
        )


def test_filter_unseen_keys_with_history_too_large_to_broadcast(spark):
    history_df = spark.range(3_000_000)
    assert not is_broadcastable(history_df)
    assert collect_sorted_rows(
        filter_unseen_keys(spark.range(2_999_998, 3_000_001), history_df, ["id"])
    ) == [(3_000_000,)]


def test_except_keys_joins_after_aggregation(spark, skewed, capsys):
    excluded_df = spark.range(5_000).toDF("key")
    remaining_df = except_keys(skewed.groupBy("key").count(), excluded_df, ["key"])
    remaining_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Join") < plan.index("count(1)")
    assert collect_sorted_rows(remaining_df) == [(-1, N_ROWS // 3)]


def test_scan_groups_matches_window_functions_and_splits_hot_key(spark, skewed):
    def build_preceding_window(order):
        return (
            Window.partitionBy("key")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    expected_df = skewed.select(
        "*",
        F.last("value", True).over(build_preceding_window(F.asc("id"))).alias("before"),
        F.last("value", True).over(build_preceding_window(F.desc("id"))).alias("after"),
        F.count("*").over(build_preceding_window(F.asc("id"))).alias("n_before"),
        F.count("*").over(build_preceding_window(F.desc("id"))).alias("n_after"),
    )
    with configured(spark, NO_BROADCAST_OR_AQE_SETTINGS):
        scanned_df = scan_groups(
            skewed,
            ["key"],
            ["id"],
            before=NearestScan("value"),
            after=NearestScan("value", later=True),
            n_before=CountScan(),
            n_after=CountScan(later=True),
        )
        assert_same_rows(scanned_df.toArrow(), expected_df.toArrow())
        assert (
            get_max_partition_fraction(scanned_df.filter(F.col("n_before") >= 0))
            < 1 / 4
        )


def test_explode_pairs_generates_all_pairs_across_blocks(spark):
    rows = [(n, list(range(n))) for n in (0, 1, 2, 200)]
    arrays_df = spark.createDataFrame(rows, "n int, items array<int>")
    expected = [(n, *pair) for n in (2, 200) for pair in combinations(range(n), 2)]
    assert collect_sorted_rows(explode_pairs(arrays_df, "items")) == expected


def test_flatten_spreads_large_mail_across_partitions(spark):
    digest_df = make_input_df(
        spark,
        "formatted_mail",
        [make_formatted_mail("a", *(f"h{n}.example" for n in range(60)))],
    )
    flattened_df = flattening.flatten(digest_df)
    assert flattened_df.count() == flattened_df.distinct().count() == 60**3
    assert get_max_partition_fraction(flattened_df) < 1 / 3


def test_sender_pairs_with_identical_hosts_are_spread_across_partitions(spark):
    hosts = ["a.example", "b.example", "c.example"]
    mails = [
        make_formatted_mail(str(n), *hosts, sender=f"s{n}@x.example")
        for n in range(4_000)
    ]
    pairs_df = cooccurrence.find_similar_senders(
        make_input_df(spark, "formatted_mail", mails)
    )
    assert pairs_df.count() == 4_000 * 3_999 // 2
    assert get_max_partition_fraction(pairs_df) < 1 / 3


def test_distance_search_over_long_chain_materializes_edges_once(spark):
    hosts = [f"h{n:02}.example" for n in range(30)]
    mails = [
        make_formatted_mail(a, a, b, sender=f"x@{a}") for a, b in pairwise(hosts)
    ] + [make_formatted_mail("z", "z.test")]
    indicators_df = spark.range(1).select(F.lit(hosts[0]).alias("indicator"))
    with mock.patch.object(
        networks, "materialize", wraps=networks.materialize
    ) as materialize_spy:
        distances_df = networks.compute_distance_to_listed(
            make_input_df(spark, "formatted_mail", mails), indicators_df
        )
    assert collect_sorted_rows(distances_df) == [
        *((host, n) for n, host in enumerate(hosts)),
        ("z.test", None),
    ]
    assert materialize_spy.call_count == 2


def test_connected_components_of_chain_star_and_isolated_node(spark):
    groups = [
        [f"chain-{n}" for n in range(400)],
        [f"star-{n}" for n in range(60)],
        ["loner"],
    ]
    chain, star, _ = groups
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        ("loner", "loner"),
    ] * 2
    random.Random(3).shuffle(edges)
    # Use tiny Arrow batches so the distributed graph contraction does nearly all the work.
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        components_df = connected_components(
            spark.createDataFrame(edges, "a string, b string")
        )
    members = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in members) == sorted(map(sorted, groups))


def test_host_cooccurrence_avoids_pair_explosion_on_large_mail(spark):
    # Generating every host pair in the digest mail would produce over a billion rows.
    hosts = [f"h{n:05}.example" for n in range(50_000)]
    host_pairs = list(zip(hosts[::2], hosts[1::2]))
    mails = [
        make_formatted_mail("digest", *hosts),
        *(make_formatted_mail(a, a, b) for a, b in host_pairs),
    ]
    pairs_df = cooccurrence.find_cooccurring_hosts(
        make_input_df(spark, "formatted_mail", mails)
    )
    assert collect_sorted_rows(pairs_df, "host_a", "host_b", "n_both") == [
        (a, b, 2) for a, b in host_pairs
    ]


def test_similar_senders_match_brute_force_jaccard(spark):
    rng = random.Random(5)
    host_pool = [f"h{n}.example" for n in range(40)]
    base_host_lists = [rng.sample(host_pool, size) for size in (3, 4, 7, 10, 17, 30)]
    hosts_by_sender = {
        f"s{n:03}@x.example": {
            h for h in rng.choice(base_host_lists) if rng.random() < 0.9
        }
        | set(rng.sample(host_pool, rng.randint(0, 2)))
        for n in range(150)
    }
    expected = [
        (a, b, len(hosts_by_sender[a] & hosts_by_sender[b]))
        for a, b in combinations(
            [name for name in hosts_by_sender if len(hosts_by_sender[name]) >= 3], 2
        )
        if 10 * len(hosts_by_sender[a] & hosts_by_sender[b])
        >= 7 * len(hosts_by_sender[a] | hosts_by_sender[b])
    ]
    mails = [
        make_formatted_mail(sender, *hosts, sender=sender)
        for sender, hosts in hosts_by_sender.items()
    ]
    pairs_df = cooccurrence.find_similar_senders(
        make_input_df(spark, "formatted_mail", mails)
    )
    assert len(expected) > 300
    assert collect_sorted_rows(pairs_df, "sender_a", "sender_b", "n_shared") == expected
