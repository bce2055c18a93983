"""Identity clusters: browser sessions and back-office users linked by matched bids.

Sessions and users are the two sides of a graph with one edge per matched (session,
user) pair. Each user is tied to the smallest user of each of its sessions, which
leaves a graph of users alone with the same components and no more edges. A session
that thousands of users share is a star there, not all pairs of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotlens.functions.graph import components
from lotlens.functions.plan import cut_lineage


def link_edges(matched: DataFrame) -> DataFrame:
    """Distinct (session, user) pairs from matched rows that carry both."""
    return (
        matched.where(F.col("is_matched") & F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
        .select("session_id", "user_id")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(session_id, cluster_id) with cluster_id the smallest user id in the session's component.

    ``edges`` is read more than once, so it should be a written table.
    """
    first = edges.groupBy("session_id").agg(F.min("user_id").alias("first_user"))
    roots = components(edges.join(first, "session_id"), "user_id", "first_user")
    return first.join(roots, F.col("first_user") == F.col("node"), "left").select(
        "session_id", F.coalesce("root", "first_user").alias("cluster_id")
    )


def session_clusters(matched: DataFrame) -> DataFrame:
    """Per session in the graph: its cluster and the cluster's numbers of users and sessions."""
    edges = cut_lineage(link_edges(matched), "identity-edges")
    sessions = cut_lineage(connected_components(edges), "identity-sessions")
    users = edges.join(sessions, "session_id").select("cluster_id", "user_id").distinct()
    sizes_u = users.groupBy("cluster_id").agg(F.count("*").alias("cluster_users"))
    sizes_s = sessions.groupBy("cluster_id").agg(F.count("*").alias("cluster_sessions"))
    return sessions.join(sizes_u, "cluster_id").join(sizes_s, "cluster_id").select(
        "session_id", "cluster_id", "cluster_users", "cluster_sessions"
    )
