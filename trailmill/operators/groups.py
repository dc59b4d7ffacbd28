"""Detect groups of users who stay together (convoys; Jeung et al., VLDB 2008).

In each clock minute, close pairs link users into clusters. A group is a set of users who share a cluster
in every minute of a period. Groups are maximal: no user or adjacent minute can be added.

A period can only start in a cluster that has just gained a member, and end in one that is about to
lose a member. For each candidate start and end, users with the same sequence of clusters form a group.
This avoids iterating minute by minute, so the cost does not depend on group duration.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from trailmill.functions.clock import seconds, seconds_to_timestamp
from trailmill.functions.closeness import Closeness
from trailmill.functions.geo import COORDINATES_IN_RANGE
from trailmill.operators.proximity import ProximitySearch
from trailmill.operators.tracks import owners
from trailmill.plans.components import connected_components
from trailmill.plans.frames import aggregate
from trailmill.plans.skew import join_where
from trailmill.plans.workspace import checkpoint

# A user has at most one row per minute, so window partition size is bounded by the data's time range.
_USER_WINDOW = "OVER (PARTITION BY user_id ORDER BY minute)"
_SPELL_WINDOW = "OVER (PARTITION BY user_id, spell ORDER BY minute)"


def find_moving_groups(
    activities: DataFrame,
    points: DataFrame,
    closeness: Closeness = Closeness(),
    min_users: int = 3,
    min_minutes: int = 3,
) -> DataFrame:
    """Find all maximal groups in the track points. A close pair is assigned to the minute of its earlier fix."""
    if min_users < 2:
        raise ValueError("A group has at least two users")
    clusters = _find_clusters(
        _build_edges_per_minute(activities, points, closeness), min_users
    )
    history = checkpoint(_build_cluster_histories(clusters, min_minutes))
    periods = join_where(
        _find_group_starts(history, min_minutes),
        _find_group_ends(history),
        ["user_id", "spell", "hour"],
        f"last_minute BETWEEN first_minute + {min_minutes - 1} AND horizon",
    )
    groups = aggregate(
        periods.selectExpr("*", "trace_at_end - trace_before AS path"),
        ["first_cluster", "last_cluster", "first_minute", "last_minute", "path"],
        "array_join(sort_array(collect_list(user_id)), ',') AS members",
        "count(*) AS n_users",
        f"{_same_cluster_expr('cluster_before')} OR {_same_cluster_expr('cluster_after')} AS extendable",
    )
    return groups.where(f"n_users >= {min_users} AND NOT extendable").selectExpr(
        "members",
        f"{seconds_to_timestamp('first_minute * 60')} AS first_minute",
        f"{seconds_to_timestamp('last_minute * 60')} AS last_minute",
        "n_users",
    )


def _same_cluster_expr(cluster_column: str) -> str:
    return f"(count({cluster_column}) = count(*) AND min({cluster_column}) = max({cluster_column}))"


def _build_edges_per_minute(
    activities: DataFrame, points: DataFrame, closeness: Closeness
) -> DataFrame:
    """Build edges between nodes named `<minute> <user>`, using a single proximity search for all minutes.

    Each minute is shifted to a separate time range to prevent matches across minutes. Later fixes within
    the time threshold are copied into that range; they can be matched, but are not used as probes.
    """
    stride = 60 + 2 * closeness.seconds
    fixes = (
        points.where(COORDINATES_IN_RANGE)
        .selectExpr("activity_id", "lat", "lon", f"{seconds('date_time')} AS time")
        .selectExpr(
            "*",
            f"explode(sequence(floor((time - {closeness.seconds}) / 60), floor(time / 60))) AS minute",
        )
        .selectExpr("* EXCEPT (time)", "time - 60 * minute AS into_minute")
        .selectExpr("*", f"{stride} * minute + into_minute AS second")
    )
    search = ProximitySearch.among(fixes, closeness, owners(activities))
    node_fixes = search.fixes.selectExpr(
        "concat(minute, ' ', user_id) AS user", "second", "lat", "lon", "into_minute"
    )
    return replace(search, fixes=node_fixes).links("into_minute < 60")


def _find_clusters(edges: DataFrame, min_users: int) -> DataFrame:
    """Return `minute, user_id, cluster` for clusters of at least `min_users`. Cluster ids are unique across minutes."""
    rebalanced_edges = (
        edges.selectExpr("*", "substring_index(user_a, ' ', 1) AS minute")
        .hint("rebalance", "minute")
        .drop("minute")
    )
    members = connected_components(rebalanced_edges).toDF("node", "cluster")
    large_clusters = aggregate(members, ["cluster"], "count(*) AS n_users").where(
        f"n_users >= {min_users}"
    )
    return members.join(large_clusters, "cluster", "left_semi").selectExpr(
        "bigint(substring_index(node, ' ', 1)) AS minute",
        "substring(node, instr(node, ' ') + 1) AS user_id",
        "cluster",
    )


def _build_cluster_histories(clusters: DataFrame, min_minutes: int) -> DataFrame:
    """Build each user's cluster history per session (`spell`): a run of consecutive minutes in any cluster.

    `trace` is a running sum of the clusters' 64-bit hashes. Two users have the same sequence of clusters
    over a period if their traces changed by the same amount.
    """
    sessions = clusters.selectExpr(
        "*",
        f"minute - row_number() {_USER_WINDOW} AS spell",
        "CAST(xxhash64(cluster) AS DECIMAL(20)) AS fingerprint",
    )
    history = sessions.selectExpr(
        "*",
        f"lag(cluster) {_SPELL_WINDOW} AS cluster_before",
        f"lead(cluster) {_SPELL_WINDOW} AS cluster_after",
        f"sum(fingerprint) {_SPELL_WINDOW} AS trace",
        "min(minute) OVER (PARTITION BY user_id, spell) AS spell_start",
        "max(minute) OVER (PARTITION BY user_id, spell) AS spell_end",
    )
    return history.where(f"spell_end - spell_start >= {min_minutes - 1}")


def _find_group_starts(history: DataFrame, min_minutes: int) -> DataFrame:
    """Return the members of clusters where a group can start, with one row per hour in which it could end.

    A new group combines at least two subgroups that were separate in the previous minute, so it must end by
    the second-latest subgroup end (`horizon`). This avoids expanding users who are always in a cluster
    to the end of their session every time another user passes by.
    """
    subgroups = aggregate(
        history.selectExpr(
            "*", "IF(cluster_before IS NULL, user_id, NULL) AS newcomer"
        ),
        ["cluster", "cluster_before", "newcomer"],
        "max(spell_end) AS horizon",
    )
    end_bounds = subgroups.selectExpr(
        "cluster",
        "horizon",
        "row_number() OVER (PARTITION BY cluster ORDER BY horizon DESC) AS endurance",
    ).where("endurance = 2")
    earliest_end = f"minute + {min_minutes - 1}"
    latest_end = "least(horizon, spell_end)"
    return (
        history.join(end_bounds, "cluster")
        .where(f"{earliest_end} <= {latest_end}")
        .selectExpr(
            "user_id",
            "spell",
            "minute AS first_minute",
            "cluster AS first_cluster",
            "cluster_before",
            "trace - fingerprint AS trace_before",
            "horizon",
            f"explode(sequence(floor(({earliest_end}) / 60), floor({latest_end} / 60))) AS hour",
        )
    )


def _find_group_ends(history: DataFrame) -> DataFrame:
    """Return the members of clusters that split or lose a member in the next minute."""
    ending_clusters = aggregate(
        history, ["cluster"], f"{_same_cluster_expr('cluster_after')} AS intact"
    ).where("NOT intact")
    return history.join(ending_clusters, "cluster", "left_semi").selectExpr(
        "user_id",
        "spell",
        "floor(minute / 60) AS hour",
        "minute AS last_minute",
        "cluster AS last_cluster",
        "cluster_after",
        "trace AS trace_at_end",
    )
