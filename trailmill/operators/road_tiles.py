"""Build road network links from the cell transitions of a single map tile.

Every step depends only on nearby cells. Given the transitions in its margin as well, a tile therefore produces
the same links around its own nodes as a global computation would, and its data size is bounded by its area.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa

from trailmill.functions.geo import AXES
from trailmill.plans.components import contract_to_stars

CELL_METERS = 25.0
NODE_RADIUS_METERS = 40.0

_RADIUS_CELLS = math.ceil(NODE_RADIUS_METERS / CELL_METERS)
_LINK_CELLS = 2 * _RADIUS_CELLS + 1

# A node's links depend on the degrees one hop away, which depend on the triangles two hops away, which depend on
# the nodes three hops away. Each node in turn depends on the assignments of its surrounding cells.
MARGIN_CELLS = 3 * _LINK_CELLS + 2 * _RADIUS_CELLS

LINK_SCHEMA = f"""node_a BIGINT, node_b BIGINT, meters DOUBLE, n_passes BIGINT, kmh_sum DOUBLE,
    {", ".join(f"{axis}_{end} DOUBLE" for end in "ab" for axis in AXES)}, is_home_a BOOLEAN, is_home_b BOOLEAN,
    lead_a BIGINT, lead_b BIGINT, is_cut BOOLEAN, way_meters DOUBLE, proven_meters DOUBLE"""

# Bit width and offsets of the three axis indexes packed into a cell ID.
_INDEX_BITS = 21
_SHIFTS = _INDEX_BITS * np.arange(3)

Columns = dict[str, np.ndarray]


def build_tile_links(
    tile: tuple[int, ...], transitions: pa.Table, tile_cells: int, min_passes: int
) -> pa.Table:
    """Return the links with an endpoint in the tile (`is_home`), each with the totals of its piece of a way.

    A piece is identified by the endpoints of its `lead` link and flagged `is_cut` if it leaves the tile. A link that
    crosses a boundary is returned by both tiles, but counts towards the totals only in the tile of its `node_a`.
    """
    columns = {name: transitions[name].to_numpy() for name in transitions.column_names}
    cells, cell_inverse = np.unique(
        np.r_[columns["cell_a"], columns["cell_b"]], return_inverse=True
    )
    half_range = 1 << _INDEX_BITS - 1
    indexes = ((cells[:, None] >> _SHIFTS) + half_range) % (2 * half_range) - half_range
    positions = np.column_stack(
        [np.r_[columns[f"{axis}_a"], columns[f"{axis}_b"]] for axis in AXES]
    )
    weights, centroids = _compute_weighted_centroids(
        cell_inverse, np.tile(columns["trust"], 2), positions, len(cells)
    )
    nodes = _assign_cells_to_nodes(indexes, centroids, weights)
    _, node_positions = _compute_weighted_centroids(
        nodes, weights, centroids, len(cells)
    )
    links = _prune_dead_ends(
        _remove_shortcuts(
            _build_links(columns, nodes[cell_inverse].reshape(2, -1), node_positions),
            len(cells),
        )
    )

    in_tile = (indexes // tile_cells == tile).all(axis=1)
    links = _select_rows(links, in_tile[links["a"]] | in_tile[links["b"]])
    a = links["a"]
    b = links["b"]
    lead = _find_lead_links(links, in_tile)
    owned_meters = links["meters"] * in_tile[a]
    is_proven = links["is_shared"] & (links["trust"] >= min_passes)
    return pa.table(
        {
            "node_a": cells[a],
            "node_b": cells[b],
            "meters": links["meters"],
            "n_passes": links["n_passes"].astype(np.int64),
            "kmh_sum": links["kmh_sum"],
            **{
                f"{axis}_{end}": node_positions[links[end], i]
                for end in "ab"
                for i, axis in enumerate(AXES)
            },
            "is_home_a": in_tile[a],
            "is_home_b": in_tile[b],
            "lead_a": cells[a[lead]],
            "lead_b": cells[b[lead]],
            "is_cut": _sum_by_group(lead, in_tile[a] != in_tile[b])[lead] > 0,
            "way_meters": _sum_by_group(lead, owned_meters)[lead],
            "proven_meters": _sum_by_group(lead, owned_meters * is_proven)[lead],
        }
    )


def _select_rows(columns: Columns, indexer: np.ndarray) -> Columns:
    return {name: values[indexer] for name, values in columns.items()}


def _sum_by_group(
    groups: np.ndarray, values: np.ndarray, n_groups: int = 0
) -> np.ndarray:
    return np.bincount(groups, values, n_groups).astype(float, copy=False)


def _compute_weighted_centroids(
    groups: np.ndarray, weights: np.ndarray, positions: np.ndarray, n_groups: int
) -> tuple[np.ndarray, ...]:
    """Return the total weight and weighted mean position of each group."""
    totals = _sum_by_group(groups, weights, n_groups)
    sums = np.column_stack(
        [_sum_by_group(groups, values * weights, n_groups) for values in positions.T]
    )
    return totals, sums / np.where(totals > 0, totals, 1)[:, None]


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges `[starts[i], stops[i])` into parallel arrays of range index and value."""
    sizes = stops - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + (stops - sizes.cumsum())[range_ids]


def _assign_cells_to_nodes(
    indexes: np.ndarray, centroids: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each cell's node: the highest-weight cell within the radius. Ties go to the later cell."""
    cell_ids = (indexes << _SHIFTS).sum(axis=1)
    id_order = cell_ids.argsort()
    weight_order = weights.argsort(kind="stable")
    sorted_ids = cell_ids[id_order]
    ranks = weight_order.argsort()
    best_ranks = ranks.copy()
    for dy, dz in product(range(-_RADIUS_CELLS, _RADIUS_CELLS + 1), repeat=2):
        offset_ids = cell_ids + (dy << _INDEX_BITS) + (dz << 2 * _INDEX_BITS)
        cells, neighbours = _expand_ranges(
            *sorted_ids.searchsorted(
                [offset_ids - _RADIUS_CELLS, offset_ids + _RADIUS_CELLS + 1]
            )
        )
        has_higher_rank = ranks[id_order[neighbours]] > best_ranks[cells]
        cells = cells[has_higher_rank]
        neighbours = id_order[neighbours[has_higher_rank]]
        in_radius = (
            np.linalg.norm(centroids[cells] - centroids[neighbours], axis=1)
            <= NODE_RADIUS_METERS
        )
        np.maximum.at(best_ranks, cells[in_radius], ranks[neighbours[in_radius]])
    return weight_order[best_ranks]


def _build_links(
    transitions: Columns, endpoints: np.ndarray, node_positions: np.ndarray
) -> Columns:
    """Aggregate transitions into undirected links with `trust` >= 1, sorted by their endpoints `a` < `b`."""
    link_keys, link_ids = np.unique(
        endpoints.min(axis=0) * len(node_positions) + endpoints.max(axis=0),
        return_inverse=True,
    )
    a, b = np.divmod(link_keys, len(node_positions))
    reference_trip = np.empty(len(link_keys), transitions["first_trip"].dtype)
    reference_trip[link_ids] = transitions["first_trip"]
    has_other_trip = (transitions["first_trip"] != reference_trip[link_ids]) | (
        transitions["last_trip"] != reference_trip[link_ids]
    )
    links = {
        "a": a,
        "b": b,
        "meters": np.linalg.norm(node_positions[a] - node_positions[b], axis=1),
        "is_shared": _sum_by_group(link_ids, has_other_trip) > 0,
        **{
            name: _sum_by_group(link_ids, transitions[name])
            for name in ("n_passes", "kmh_sum", "trust")
        },
    }
    return _select_rows(links, (a != b) & (links["trust"] >= 1))


def _remove_shortcuts(links: Columns, n_nodes: int) -> Columns:
    """Drop the highest-cost link of every triangle and reroute its traffic over the other two.

    The cost of a link is its length, scaled by up to a factor of two when its `trust` is low.
    """
    a = links["a"]
    b = links["b"]
    cost = links["meters"] * (1 + 1 / links["trust"])
    edge_keys = np.r_[a * n_nodes + b, b * n_nodes + a]
    order = edge_keys.argsort()
    edge_keys = edge_keys[order]
    edge_links = np.tile(np.arange(len(a)), 2)[order]
    link_ids, first_edges = _expand_ranges(
        *edge_keys.searchsorted([a * n_nodes, (a + 1) * n_nodes])
    )
    closing_keys = edge_keys[first_edges] % n_nodes * n_nodes + b[link_ids]
    second_edges = edge_keys.searchsorted(closing_keys).clip(max=len(edge_keys) - 1)
    paths = edge_links[np.column_stack([first_edges, second_edges])]
    is_shortcut = (edge_keys[second_edges] == closing_keys) & (
        cost[link_ids] > cost[paths].max(axis=1)
    )
    link_ids = link_ids[is_shortcut]
    paths = paths[is_shortcut]
    cost_order = cost[paths].sum(axis=1).argsort(kind="stable")
    shortcuts, cheapest = np.unique(link_ids[cost_order], return_index=True)
    detours = paths[cost_order[cheapest]].ravel()
    traffic = {
        name: links[name]
        + _sum_by_group(detours, links[name][shortcuts].repeat(2), len(a))
        for name in ("n_passes", "kmh_sum")
    }
    return _select_rows(links | traffic, np.delete(np.arange(len(a)), shortcuts))


def _prune_dead_ends(links: Columns) -> Columns:
    """Drop single-link dead ends, which GPS noise creates next to busy streets."""
    endpoints = np.array([links["a"], links["b"]])
    degrees = np.bincount(endpoints.ravel())[endpoints]
    return _select_rows(links, (degrees.min(axis=0) > 1) | (degrees.max(axis=0) == 2))


def _find_lead_links(links: Columns, in_tile: np.ndarray) -> np.ndarray:
    """For each link, return the lowest link index in its chain. Chains connect through degree-2 nodes in the tile."""
    endpoints = np.r_[links["a"], links["b"]]
    link_ids = np.arange(len(links["a"]))
    interior_ends = np.flatnonzero(
        (np.bincount(endpoints)[endpoints] == 2) & in_tile[endpoints]
    )
    src, dst = (
        np.tile(link_ids, 2)[interior_ends[endpoints[interior_ends].argsort()]]
        .reshape(-1, 2)
        .T
    )
    return contract_to_stars(
        pa.record_batch({"link": np.r_[link_ids, src], "lead": np.r_[link_ids, dst]})
    )["lead"].to_numpy()
