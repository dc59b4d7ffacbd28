"""Connected components by star contraction.

Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)
converge in a logarithmic number of iterations in practice, regardless of graph diameter. Each is an
aggregation and a join, so no task collects the neighbours of a high-degree node. Between iterations,
each task contracts the edges in its own partition, which resolves small components immediately.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trailmill.plans.frames import aggregate, symmetrize_pairs
from trailmill.plans.skew import get_max_group_rows
from trailmill.plans.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for each node in the two-column `edges`. A component's id is its minimum node.

    Add a self-loop to include a node that has no other edges.
    """
    parent_edges = _contract_within_partitions(edges.toDF("node", "parent"))
    while not _is_star_forest(parent_edges):
        parent_edges = _contract_within_partitions(
            _small_star(_large_star(parent_edges))
        )
    return parent_edges.distinct().toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one parent and every parent is its own parent."""
    assignments = edges.selectExpr("explode(array(node, parent)) AS node", "parent")
    return (
        aggregate(assignments, ["node"], "min(parent) != max(parent) AS disputed")
        .where("disputed")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node and its larger neighbours to the minimum node in its neighbourhood."""
    neighbours = symmetrize_pairs(edges, "node", "parent").toDF("node", "neighbour")
    min_neighbours = aggregate(
        neighbours, ["node"], "least(node, min(neighbour)) AS parent"
    )
    relinked = (
        neighbours.where("neighbour > node")
        .join(min_neighbours, "node")
        .selectExpr("neighbour AS node", "parent")
    )
    return relinked.unionByName(min_neighbours.where("node = parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum node among them."""
    min_parents = aggregate(edges, ["node"], "min(parent) AS lowest")
    relinked = edges.join(min_parents, "node").selectExpr(
        "explode(array(node, parent)) AS node", "lowest AS parent"
    )
    return relinked.distinct()


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    max_buffered_rows = get_max_group_rows(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered_rows += batch.num_rows
            if n_buffered_rows >= max_buffered_rows:
                yield contract_to_stars(pa.concat_batches(buffer))
                buffer, n_buffered_rows = [], 0
        if n_buffered_rows:
            yield contract_to_stars(pa.concat_batches(buffer))

    return stage(edges.mapInArrow(contract_partition, edges.schema))


def contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Replace `edges` with one edge from each node to the minimum node of its component within the batch."""
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    left, right = (
        pc.index_in(endpoints, nodes).to_numpy() for endpoints in edges.columns
    )
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return pa.record_batch([nodes, nodes.take(root)], schema=edges.schema)
