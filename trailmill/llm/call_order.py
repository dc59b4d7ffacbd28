"""Topological sorting of tool calls in conversations of any length.

A call stays at its own turn unless one of its dependencies comes later, in which case it moves to just after
that dependency. Its position is `(anchor, delay)`: the latest turn among the call and its transitive
dependencies, and its dependency depth at that turn. Kahn's algorithm computes positions within blocks of
consecutive calls. Most conversations fit in one block; for longer ones, each iteration propagates the
resolved positions to the calls that are still pending.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from trailmill.llm.arrays import map_rows
from trailmill.llm.spreading import settle
from trailmill.plans.frames import aggregate
from trailmill.plans.sequences import OrderedGroups
from trailmill.plans.skew import lookup_join, get_max_group_rows

_SCHEDULE_SCHEMA = "conversation STRING, call_id STRING, anchor BIGINT, delay BIGINT"

# The topological sort holds Python objects in memory, so its blocks are smaller than other groups by this factor.
_BLOCK_SHARE = 10


def schedule_calls(calls: DataFrame) -> DataFrame:
    """Return `conversation, call_id, anchor, delay, lacks_dependency` for each call that has dependencies.

    `calls` must be materialized, unique rows of `conversation, call_id, turn, depends_on`. Dependencies on calls
    missing from the conversation are ignored. Calls in or downstream of a cycle get a null position.
    """
    dependent_calls = calls.where("size(depends_on) > 0").select(
        "conversation", "call_id", "turn", "depends_on"
    )
    ordered_calls = OrderedGroups.per_group(
        dependent_calls, ["conversation"], ["turn", "call_id"]
    )
    edges_per_block = max(get_max_group_rows(calls.sparkSession) // _BLOCK_SHARE, 1)
    edges = ordered_calls.with_running_sum(n="size(depends_on)").rows.selectExpr(
        "conversation",
        "call_id",
        "turn",
        f"n DIV {edges_per_block} AS block",
        "explode(depends_on) AS needed",
    )
    # Calls without dependencies are already resolved, anchored at their own turn.
    call_lookup = calls.selectExpr(
        "conversation",
        "call_id AS needed",
        "true AS found",
        "if(size(depends_on) = 0, turn, NULL) AS anchor",
    )
    edges = settle(
        lookup_join(edges, call_lookup, ["conversation", "needed"], "left").selectExpr(
            "*", "0L AS delay"
        )
    )
    missing_dependency_flags = aggregate(
        edges, ["conversation", "call_id"], "bool_or(found IS NULL) AS lacks_dependency"
    )

    positions, pending_edges = None, edges
    while True:
        blocks = pending_edges.repartition(
            "conversation", "block"
        ).sortWithinPartitions("conversation", "block")
        new_positions = settle(map_rows(blocks, _schedule_blocks, _SCHEDULE_SCHEMA))
        positions = (
            new_positions if positions is None else positions.unionByName(new_positions)
        )
        pending_edges = pending_edges.join(
            new_positions, ["conversation", "call_id"], "left_anti"
        )
        updates = new_positions.toDF(
            "conversation", "needed", "new_anchor", "new_delay"
        )
        pending_edges = settle(
            lookup_join(pending_edges, updates, ["conversation", "needed"], "left")
        )
        if pending_edges.where("new_anchor IS NOT NULL").isEmpty():
            return missing_dependency_flags.join(
                positions, ["conversation", "call_id"], "left"
            )
        update_exprs = [
            "coalesce(new_anchor, anchor) AS anchor",
            "coalesce(new_delay, delay) AS delay",
        ]
        pending_edges = pending_edges.selectExpr(
            "conversation", "call_id", "turn", "block", "needed", "found", *update_exprs
        )


def _schedule_blocks(edges: Iterator[dict]) -> Iterator[dict]:
    for (conversation, _), block in groupby(edges, itemgetter("conversation", "block")):
        positions, in_degree, dependents = {}, defaultdict(int), defaultdict(list)
        for edge in block:
            call_id = edge["call_id"]
            positions.setdefault(call_id, (edge["turn"], 0))
            if edge["anchor"] is not None:
                positions[call_id] = max(
                    positions[call_id], (edge["anchor"], edge["delay"] + 1)
                )
            elif edge["found"]:
                in_degree[call_id] += 1
                dependents[edge["needed"]].append(call_id)
        ready = [call_id for call_id in positions if not in_degree[call_id]]
        while ready:
            call_id = ready.pop()
            anchor, delay = positions[call_id]
            yield {
                "conversation": conversation,
                "call_id": call_id,
                "anchor": anchor,
                "delay": delay,
            }
            for dependent in dependents[call_id]:
                positions[dependent] = max(positions[dependent], (anchor, delay + 1))
                in_degree[dependent] -= 1
                if not in_degree[dependent]:
                    ready.append(dependent)
