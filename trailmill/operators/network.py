"""Contact graph algorithms. `contacts` is an edge list with one `user_a, user_b` row per pair of users who met."""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import seconds_to_timestamp
from trailmill.plans.components import connected_components
from trailmill.plans.frames import aggregate, symmetrize_pairs, suffix_columns
from trailmill.plans.iteration import repeat
from trailmill.plans.skew import MAX_BROADCAST_ROWS, lookup_join, get_max_group_rows
from trailmill.plans.workspace import checkpoint, stage

MIN_TIME_SENTINEL = -(2**62)


def _build_bidirectional_edges(contacts: DataFrame) -> DataFrame:
    """Return each contact as two directed edges, from `user_id` to `contact`."""
    return symmetrize_pairs(contacts, "user_a", "user_b").withColumnsRenamed(
        {"user_a": "user_id", "user_b": "contact"}
    )


def _with_group_size(members: DataFrame, group_col: str) -> DataFrame:
    """Add each group's size. Uses an aggregate and a join instead of a window, as one group may hold most users."""
    members = checkpoint(members)
    sizes = aggregate(members, [group_col], f"count(*) AS {group_col}_size")
    return members.join(sizes, group_col).select(
        "user_id", group_col, f"{group_col}_size"
    )


def contact_counts(contacts: DataFrame) -> DataFrame:
    """Return the number of contacts (degree) of each user who has at least one."""
    return aggregate(
        _build_bidirectional_edges(contacts), ["user_id"], "count(*) AS n_contacts"
    )


def find_contact_components(users: DataFrame, contacts: DataFrame) -> DataFrame:
    """Find connected components, labelled by their lowest user id. Isolated users form singleton components."""
    components = connected_components(
        contacts.where("user_a != user_b")
    ).withColumnRenamed("node", "user_id")
    all_users = users.selectExpr("id AS user_id").join(components, "user_id", "full")
    return _with_group_size(
        all_users.selectExpr("user_id", "coalesce(component, user_id) AS component"),
        "component",
    )


def compute_contact_pagerank(
    contacts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each user with at least one contact. The scores sum to 1."""
    contacts = checkpoint(contacts)
    degrees = checkpoint(contact_counts(contacts))
    uniform_score = 1 / max(degrees.count(), 1)
    edges = stage(_build_bidirectional_edges(contacts).join(degrees, "user_id"))

    def update_scores(scores: DataFrame) -> DataFrame:
        contribs = edges.join(scores, "user_id").selectExpr(
            "contact AS user_id", "score / n_contacts AS gift"
        )
        return aggregate(
            contribs,
            ["user_id"],
            f"{(1 - damping) * uniform_score}D + {damping}D * sum(gift) AS score",
        )

    scores = repeat(
        update_scores,
        degrees.selectExpr("user_id", f"{uniform_score}D AS score"),
        iterations,
    )
    return degrees.join(scores, "user_id")


def detect_contact_communities(contacts: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities using synchronous label propagation.

    Each user takes the most frequent label among their contacts and themselves. Ties are broken by lowest label.
    """
    edges = _build_bidirectional_edges(checkpoint(contacts))
    self_loops = (
        edges.select("user_id").distinct().selectExpr("user_id", "user_id AS contact")
    )
    all_edges = stage(edges.unionByName(self_loops))

    def propagate_labels(labels: DataFrame) -> DataFrame:
        neighbour_labels = all_edges.join(labels, "user_id").selectExpr(
            "contact AS user_id", "community"
        )
        label_counts = aggregate(
            neighbour_labels, ["user_id", "community"], "count(*) AS n"
        )
        return aggregate(
            label_counts,
            ["user_id"],
            "min_by(community, struct(-n, community)) AS community",
        )

    initial_labels = all_edges.where("user_id = contact").withColumnRenamed(
        "contact", "community"
    )
    return _with_group_size(
        repeat(propagate_labels, initial_labels, iterations), "community"
    )


def trace_contact_chains(
    meetings: DataFrame, source_user: str | None = None
) -> DataFrame:
    """Find the users reachable from `source_user` via time-ordered meetings, and the earliest time each is reached.

    `meetings` has columns `user_a, user_b, second`. A user can reach others only through meetings strictly after
    being reached. The default source is the user with the most contacts. Each task scans one time range and follows
    any number of hops within it. Iteration stops when no user's time improves. Each iteration scans fewer meetings:
    those in the source's connected component, after the earliest updated time, that could still improve a result.
    """
    meetings = checkpoint(meetings)
    contacts = checkpoint(meetings.select("user_a", "user_b").distinct())
    if source_user is None:
        most_connected = (
            contact_counts(contacts).orderBy(F.desc("n_contacts"), "user_id").first()
        )
        source_user = most_connected.user_id if most_connected else ""
    source = F.lit(source_user)
    components = checkpoint(connected_components(contacts))
    source_component = (
        components.where(F.col("node") == source)
        .selectExpr("max(component)")
        .first()[0]
    )
    meetings = lookup_join(
        meetings,
        components.where(F.col("component") == source_component).selectExpr(
            "node user_a"
        ),
        ["user_a"],
    )
    partitioned = meetings.repartitionByRange("second").sortWithinPartitions("second")
    meetings = stage(partitioned.withColumn("span", F.spark_partition_id()))
    propagate = partial(
        _propagate_reachability, max_users=get_max_group_rows(meetings.sparkSession)
    )

    reached = meetings.sparkSession.range(1, numPartitions=1).select(
        source.alias("user_id"),
        F.lit(MIN_TIME_SENTINEL).alias("since"),
        F.lit(True).alias("improved"),
    )
    while (
        update_stats := reached.where("improved")
        .selectExpr("count(*) AS n", "min(since) AS earliest")
        .first()
    ).n:
        pending = _get_pending_meetings(
            meetings.where(f"second > {update_stats.earliest}"), reached
        )
        updates = pending.sortWithinPartitions("second").mapInArrow(
            propagate, "user_id STRING, since BIGINT"
        )
        candidates = updates.selectExpr("*", "true AS is_offer").unionByName(
            reached.selectExpr("user_id", "since", "false AS is_offer")
        )
        reached = stage(
            aggregate(
                candidates,
                ["user_id"],
                "min(since) AS since",
                "min(since) IS DISTINCT FROM min(since) FILTER (WHERE NOT is_offer) AS improved",
            )
        )
    other_users = reached.withColumn("source_user", source).where(
        "user_id != source_user"
    )
    return other_users.selectExpr(
        "user_id", "source_user", f"{seconds_to_timestamp('since')} AS reached_at"
    )


def _get_pending_meetings(meetings: DataFrame, reached: DataFrame) -> DataFrame:
    """Return the meetings at which at least one user had not yet been reached, with the time each was reached.

    Rows with the same `span` stay in the same partition.
    """
    reached_times = reached.selectExpr("user_id AS user", "since")
    n_reached = reached.count()
    for suffix in "ab":
        meetings = lookup_join(
            meetings,
            suffix_columns(reached_times, suffix),
            [f"user_{suffix}"],
            "left",
            size=n_reached,
        )
    pending = meetings.where("(since_a <= second AND since_b <= second) IS NOT true")
    if n_reached > MAX_BROADCAST_ROWS:
        pending = pending.repartition("span")
    return pending.select("second", "user_a", "since_a", "user_b", "since_b")


def _propagate_reachability(
    batches: Iterator[pa.RecordBatch], max_users: int
) -> Iterator[pa.RecordBatch]:
    """Scan one partition's meetings in time order and yield the users reached.

    State is flushed once it holds at least `max_users` users. The next iteration finds any paths missed as a result.
    """

    def to_record_batch(reached: dict[str, int]) -> pa.RecordBatch:
        return pa.record_batch(
            {"user_id": list(reached), "since": list(reached.values())}
        )

    reached = {}
    for batch in batches:
        for second, user_a, since_a, user_b, since_b in zip(
            *batch.to_pydict().values()
        ):
            for user, since, contact in (
                (user_a, since_a, user_b),
                (user_b, since_b, user_a),
            ):
                if reached.get(user, math.inf) < second or (
                    since is not None and since < second
                ):
                    reached.setdefault(contact, second)
        if len(reached) >= max_users:
            yield to_record_batch(reached)
            reached = {}
    if reached:
        yield to_record_batch(reached)
