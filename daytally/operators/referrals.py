"""Referral graph analysis: chains, downlines and networks of accepted invitations.

An edge (link) is an accepted invitation between two distinct, non-null users. A user's parent is
the inviter on their incoming edge with the lowest invitation id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
)

from daytally.functions.codes import is_accepted, is_paid
from daytally.functions.numbers import sum_or_zero
from daytally.operators import graph
from daytally.scratch import saved


def get_referral_edges(invitations: DataFrame) -> DataFrame:
    return invitations.filter(is_accepted() & (col("inviter_id") != col("invitee_id")))


def parents(invitations: DataFrame) -> DataFrame:
    """Return every user in the referral graph as ``node``, with their ``parent`` or null."""
    endpoints = array(
        struct(col("invitee_id").alias("node"), col("id").alias("invited_in")),
        struct(col("inviter_id").alias("node"), lit(None).alias("invited_in")),
    )
    return (
        get_referral_edges(invitations)
        .select("inviter_id", inline(endpoints))
        .groupBy("node")
        .agg(min_by("inviter_id", "invited_in").alias("parent"))
    )


def trace_chains(invitations: DataFrame) -> DataFrame:
    """Return each user's parent, root and depth. Root and depth are null for cyclic chains."""
    users = saved(parents(invitations), "parents")
    has_parent = col("parent").isNotNull()
    root_users = users.filter(~has_parent).withColumns(
        {"root": col("node"), "depth": lit(0)}
    )
    return root_users.unionByName(graph.roots(users.filter(has_parent))).select(
        col("node").alias("user_id"),
        col("parent").alias("parent_id"),
        col("root").alias("root_id"),
        col("depth").cast("int"),
    )


def aggregate_downlines(invitations: DataFrame, orders: DataFrame) -> DataFrame:
    """Count each parent's direct referrals and descendants, and sum the descendants' paid fees."""
    spending = (
        orders.filter(is_paid())
        .groupBy(col("buyer_id").alias("node"))
        .agg(F.sum("fee").alias("amount"))
    )
    users = saved(
        parents(invitations).join(spending, "node", "left").fillna(0, "amount"), "users"
    )
    child_counts = users.groupBy(col("parent").alias("node")).agg(
        count("*").alias("direct_users")
    )
    return (
        child_counts.join(graph.aggregate_descendants(users), "node")
        .join(users.select("node", col("amount").alias("own_amount")), "node")
        .select(
            col("node").alias("user_id"),
            "direct_users",
            (col("size") - 1).alias("downline_users"),
            (col("amount") - col("own_amount")).alias("downline_fee"),
        )
    )


def find_networks(invitations: DataFrame) -> DataFrame:
    """Summarise the referral graph's connected components, each keyed by its minimum user id.

    ``surplus_links`` counts edges beyond the tree that legitimate referrals would form. They come
    from users invited twice or from cycles, both of which earn a reward without adding a user.
    """
    edges = get_referral_edges(invitations)
    components = graph.find_connected_components(
        edges.select("inviter_id", "invitee_id").toDF("a", "b")
    )
    inviter_totals = edges.groupBy(col("inviter_id").alias("node")).agg(
        count("*").alias("links"), F.sum("reward").alias("reward")
    )
    # Add 1 for the user with the network's minimum id, who has no row in ``components``.
    user_count = count("component") + 1
    link_count = F.sum("links")
    return (
        components.join(inviter_totals, "node", "full")
        .groupBy(coalesce("component", "node").alias("network_id"))
        .agg(
            user_count.alias("user_count"),
            link_count.alias("link_count"),
            (link_count - user_count + 1).alias("surplus_links"),
            sum_or_zero("reward").alias("reward"),
        )
    )
