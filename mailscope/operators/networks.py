"""Graph analysis of senders, hosts and indicators: campaigns, distances and risk propagation."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from mailscope.operators import mail, matching
from mailscope.scaling.graphs import connected_components
from mailscope.scaling.heavy_hitters import build_hot_key_predicate
from mailscope.scaling.joins import except_keys, lookup, salted_join
from mailscope.schemas import LONG, MAIL_KEY, struct_of
from mailscope.sources.parquet import create_empty_df, replace_table
from mailscope.workspace import materialize, allocate_scratch_dir

_STEPS_PER_MATERIALIZATION = 5


def assign_campaigns(formatted: DataFrame, indicators: DataFrame) -> DataFrame:
    """Assign each matching message to a campaign: a connected component of senders and indicators.

    Messages are not graph nodes. Each one only connects its senders and indicators to its minimum
    indicator (``anchor``), so a campaign of a million similar messages adds only a few edges.
    """
    hits = matching.find_hits(formatted, indicators).select(*MAIL_KEY, "indicator")
    anchors = materialize(
        hits.groupBy(*MAIL_KEY).agg(
            F.min("indicator").alias("anchor"),
            F.collect_set("indicator").alias("indicators"),
        )
    )
    addresses = mail.with_sender(formatted).select(*MAIL_KEY, "sender")
    senders = lookup(addresses, anchors.drop("indicators"), MAIL_KEY)
    # Indicators are lowercase, so an uppercase prefix stops sender nodes from colliding with them.
    edges = anchors.select("anchor", F.explode("indicators")).union(
        senders.select("anchor", F.concat(F.lit("SENDER "), "sender"))
    )
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "anchor"
    )
    message_components = materialize(
        lookup(anchors.drop("indicators"), components, ["anchor"], "left")
    )
    campaign_stats = message_components.groupBy("component").agg(
        F.min("anchor").alias("campaign"),
        F.count("*").alias("n_mails"),
        F.count_distinct("source_mail").alias("n_mailboxes"),
    )
    return lookup(message_components, campaign_stats, ["component"], "left").select(
        *MAIL_KEY, "campaign", "n_mails", "n_mailboxes"
    )


def compute_distance_to_listed(
    formatted: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return each link host's shared-sender hops to the nearest listed host; null if unreachable.

    The breadth-first search runs on sender-host edges, never on host pairs. The edges are
    materialized once, and each iteration writes only the newly reached hosts.
    """
    spark = formatted.sparkSession
    hosts = materialize(
        matching.flag_listed(mail.get_distinct_hosts(formatted), indicators)
    )
    edges = materialize(mail.get_sender_host_pairs(formatted))
    distances_dir = allocate_scratch_dir(spark)
    next_frontier = previous_frontier = hosts.filter("is_listed").select("host")
    for distance in count():
        frontier = replace_table(next_frontier, f"{distances_dir}/distance={distance}")
        if frontier.isEmpty():
            break
        senders = (
            lookup(edges, frontier, ["host"], "left_semi").select("sender").distinct()
        )
        neighbours = (
            lookup(edges, senders, ["sender"], "left_semi").select("host").distinct()
        )
        # The graph is undirected, so any visited neighbour is in one of the last two frontiers.
        next_frontier = except_keys(
            neighbours, frontier.union(previous_frontier), ["host"]
        )
        previous_frontier = frontier
    distances = spark.read.schema("host string, distance int").parquet(distances_dir)
    return hosts.select("host").join(distances, "host", "left")


def propagate_risk(
    formatted: DataFrame, indicators: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute a ``risk`` score from 0 to 1 for every host that a sender links to.

    Listed hosts are fixed at 1. Each step sets a sender's risk to the mean risk of its hosts, then
    sets an unlisted host's risk to ``damping`` times the mean risk of its senders.
    """
    sender_host_pairs = materialize(mail.get_sender_host_pairs(formatted))
    flagged_hosts = matching.flag_listed(
        sender_host_pairs.select("host").distinct(), indicators
    )
    hosts = _assign_node_ids(flagged_hosts, "host_no")
    senders = _assign_node_ids(
        sender_host_pairs.select("sender").distinct(), "sender_no"
    )
    # Every step joins the edges twice, and numeric join keys are far cheaper than strings.
    edges = lookup(sender_host_pairs, hosts, ["host"], "left").drop("host")
    edges = materialize(lookup(edges, senders, ["sender"], "left").drop("sender"))
    unlisted_edges = edges.filter(~F.col("is_listed"))
    is_hot_host = build_hot_key_predicate(edges, ["host_no"])
    is_hot_sender = build_hot_key_predicate(edges, ["sender_no"])

    risk = F.when(F.col("is_listed"), 1.0).otherwise(F.coalesce("risk", F.lit(0.0)))
    host_risks = create_empty_df(
        edges.sparkSession, struct_of(host_no=LONG, risk=DoubleType())
    )
    for step in range(steps):
        if step and step % _STEPS_PER_MATERIALIZATION == 0:
            host_risks = materialize(host_risks)
        sender_risks = (
            salted_join(edges, host_risks, ["host_no"], is_hot_host, "left")
            .groupBy("sender_no")
            .agg(F.avg(risk).alias("risk"))
        )
        host_risks = (
            salted_join(
                unlisted_edges, sender_risks, ["sender_no"], is_hot_sender, "left"
            )
            .groupBy("host_no")
            .agg((damping * F.avg("risk")).alias("risk"))
        )
    return hosts.join(host_risks, "host_no", "left").select(
        "host", "is_listed", risk.alias("risk")
    )


def _assign_node_ids(nodes: DataFrame, id_column: str) -> DataFrame:
    """Add a unique numeric ID to each node, materialized so that retries cannot change it."""
    return materialize(nodes.withColumn(id_column, F.monotonically_increasing_id()))
