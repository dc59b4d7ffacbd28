"""Build a trie of shared conversation prefixes and count the tokens saved by processing each prefix once.

Conversations are sharded by id, so a common prefix causes no skew. Each shard maps its distinct prefix digests
to slots with a minimal perfect hash and scatters its counts into flat arrays. After the counts are merged across
shards, a node's own statistics are assigned to its owner, the shard with its lowest conversation id. Each shard
accumulates them bottom-up through an array of parent slots, and these partial sums add up to the trie's totals.

A long conversation is split into depth ranges (bands) that go to different shards. The totals of its deeper bands
are propagated to the last node of each earlier band. Building the trie shuffles no text.
"""

import math
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trailmill.llm.arrays import map_rows
from trailmill.llm.perfect_hash import ABSENT, DIGEST_BYTES, PerfectHash
from trailmill.llm.spreading import attach, scratch_space, settle
from trailmill.plans.frames import aggregate
from trailmill.plans.sequences import OrderedGroups
from trailmill.plans.skew import get_shuffle_partitions
from trailmill.schemas import column_names

_COLLISION_MESSAGE = "Two different prefixes have one digest"
_IDS_PER_PIECE = 4096
_LANE_COLUMNS = [f"lane_{n}" for n in range(DIGEST_BYTES // 4)]
_SUM_COLUMNS = ("n_leaves", "saved_tokens")
_ROLE = "coalesce(role, '') AS role"
_CONTENT = "unhex(sha2(coalesce(text, ''), 256)) AS content"

_NODE_SCHEMA = "node BINARY, parent BINARY, depth BIGINT, conv_id BIGINT, n_tokens BIGINT, n_convs BIGINT"
_NODE_COUNTS_SCHEMA = f"{_NODE_SCHEMA}, shard INT, band BIGINT, has_child BOOLEAN"
_NODE_STATS_SCHEMA = f"{_NODE_SCHEMA}, parent_conv_id BIGINT, n_children BIGINT, n_leaves BIGINT, saved_tokens BIGINT"


class PrefixTrie(NamedTuple):
    """A trie of conversation prefixes, stored as two DataFrames.

    `paths` holds the `node` that each `conv_id` reaches at each `depth`, and the corresponding `turn`, with its
    `role` and `content` (the SHA-256 of its text).

    `nodes` has one row per distinct prefix, including the empty prefix at depth 0:

    - `node` and `parent` are digests. `conv_id` and `parent_conv_id` are the lowest ids among their members, the
      conversations that start with that prefix. The root has no parent.
    - `n_convs` counts the node's members, `n_children` its children, and `n_tokens` the tokens of its last turn.
    - `n_leaves` counts the leaves of its subtree, which includes the node itself, and `saved_tokens` is the sum of
      `(n_convs - 1) * n_tokens` over that subtree.
    """

    nodes: DataFrame
    paths: DataFrame

    def ends(self) -> DataFrame:
        """Return each conversation's terminal node as `conv_id, node`. Conversations that share one are duplicates."""
        return aggregate(self.paths, ["conv_id"], "max_by(node, depth) AS node")

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Return `nodes` with the `role` and `text` of their last turn, from the `turns` used to build the trie.

        Together with `ends`, this encodes all conversations with each shared prefix stored once. Nulls become empty
        strings; only the root has a null role and text. Texts are deduplicated map-side, and hot keys are salted.
        """
        node_turns = self.nodes.join(
            self.paths.select("conv_id", "depth", "role", "content"),
            ["conv_id", "depth"],
        )
        node_turns = settle(node_turns)
        texts = turns.selectExpr(_CONTENT, "coalesce(text, '') AS text")
        content_counts = aggregate(node_turns, ["content"], "count(*) AS n_rows")
        texts = settle(
            aggregate(texts, ["content"], "any_value(text) AS text").join(
                content_counts, "content"
            )
        )
        return attach(node_turns, texts, "content", "node", "left").select(
            *self.nodes.columns, "role", "text"
        )

    def with_end_digests(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, the hash of the sorted, comma-separated ids of conversations ending there.

        The ids are sorted ascending and serialized in chunks, in parallel. SHA-256 is sequential, so all chunks of a
        node are then streamed through a single task.
        """
        sorted_ends = (
            self.ends()
            .repartitionByRange("node", "conv_id")
            .sortWithinPartitions("node", "conv_id")
        )
        numbered = sorted_ends.selectExpr(
            "*", f"monotonically_increasing_id() DIV {_IDS_PER_PIECE} AS piece"
        )
        ids = "concat_ws(',', CAST(sort_array(collect_list(conv_id)) AS ARRAY<STRING>)) AS ids"
        chunks = (
            aggregate(numbered, ["node", "piece"], ids)
            .repartition("node")
            .sortWithinPartitions("node", "piece")
        )
        digests = map_rows(
            chunks, _hash_token_chunks, "node BINARY, ends_sha256 STRING"
        )
        return self.nodes.join(digests, "node", "left").fillna(
            sha256().hexdigest(), ["ends_sha256"]
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    n_tokens: str = "octet_length(text)",
    shard_turns: int = 500_000,
    band_turns: int = 4096,
) -> PrefixTrie:
    """Build a trie from `conv_id, turn, role, text` rows. `conversations` optionally adds ids that have no turns.

    Two turns are equal if their role and full text match, treating null as empty. Turns are ordered by `turn` (nulls
    first), then role, then text digest; a duplicate row counts as another turn. `n_tokens` is a SQL expression for
    a turn's size, in bytes by default; null counts as 0. Rows with a null `conv_id` and extra columns are ignored.
    With no conversations the trie is empty and has no root. A digest collision between prefixes raises an error.
    `shard_turns` and `band_turns` bound per-task memory and do not affect the result.
    """
    paths = _build_paths(turns, conversations, n_tokens)
    n_shards = max(
        math.ceil(paths.count() / shard_turns),
        get_shuffle_partitions(turns.sparkSession),
    )
    shard_sql = f"int(pmod(xxhash64(conv_id, band), {n_shards})) AS shard"

    def map_shards(
        rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            rows.repartitionById(n_shards, "shard")
            .groupBy("shard", "band")
            .applyInArrow(func, schema)
        )

    # Replicate the last node of each band as the root of the next, with a member count of 0.
    bands = f"posexplode(sequence(greatest(depth - 1, 0) DIV {band_turns}, depth DIV {band_turns})) AS (lent, band)"
    visits = paths.drop("turn", "role", "content").selectExpr("*", bands)
    visits = visits.selectExpr("* EXCEPT (lent)", "1L - lent AS n_convs", shard_sql)
    counts = settle(
        _merge_shard_counts(map_shards(visits, _count_members, _NODE_COUNTS_SCHEMA))
    )
    deeper_sums = _sum_deeper_bands(counts, paths, band_turns).selectExpr(
        "node", "band", shard_sql, *_SUM_COLUMNS
    )
    partials = map_shards(
        counts.unionByName(deeper_sums, allowMissingColumns=True),
        _accumulate_node_stats,
        _NODE_STATS_SCHEMA,
    )
    nodes = aggregate(
        partials.selectExpr(
            "* EXCEPT (parent)", "IF(depth > 0, parent, NULL) AS parent"
        ),
        ["node", "parent", "depth", "n_tokens", "conv_id"],
        "max(parent_conv_id) AS parent_conv_id",
        "sum(n_convs) AS n_convs",
        "sum(n_children) AS n_children",
        *(f"sum({name}) FILTER (WHERE n_convs > 0) AS {name}" for name in _SUM_COLUMNS),
    )
    return PrefixTrie(nodes, paths.drop("parent", "n_tokens"))


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, n_tokens: str
) -> DataFrame:
    """Return `conv_id, depth, turn, node, role, content, parent, n_tokens` for every prefix of every conversation.

    Each digest is computed from running sums of turn hashes that include the depth. Unlike a hash chain,
    running sums can be combined across the slices of a long conversation.
    """
    hashed = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "1 AS step",
        "turn",
        _ROLE,
        _CONTENT,
        "monotonically_increasing_id() AS copy",
        f"coalesce(bigint({n_tokens}), 0) AS n_tokens",
    )
    with scratch_space() as materialize:
        hashed = materialize(hashed)
        ids = hashed.select("conv_id")
        if conversations is not None:
            ids = ids.union(
                conversations.where("conv_id IS NOT NULL").selectExpr("bigint(conv_id)")
            )
        roots = materialize(ids.distinct()).selectExpr(
            "*", "0 AS step", "0L AS n_tokens"
        )
        steps = hashed.unionByName(roots, allowMissingColumns=True)
        lanes = {
            lane: f"nvl(bigint(conv(substr(hash, {8 * n + 1}, 8), 16, 10)), 0)"
            for n, lane in enumerate(_LANE_COLUMNS)
        }
        summed = (
            OrderedGroups.per_group(
                steps, ["conv_id"], ["step", "turn", "role", "content", "copy"]
            )
            .with_running_sum(depth="step")
            .with_columns(
                hash="sha2(concat(content, binary(concat(depth, ':', role))), 256)"
            )
            .with_columns(**lanes)
            .with_running_sum(**{f"sum_{lane}": lane for lane in _LANE_COLUMNS})
        )
        node = _digest("depth", *(f"sum_{lane}" for lane in _LANE_COLUMNS))
        parent = _digest(
            "depth - 1", *(f"sum_{lane} - {lane}" for lane in _LANE_COLUMNS)
        )
        paths = summed.with_columns(node=node, parent=parent).rows
        return settle(
            paths.select(
                "conv_id",
                "depth",
                "turn",
                "node",
                "role",
                "content",
                "parent",
                "n_tokens",
            )
        )


def _digest(*numbers: str) -> str:
    return f"unhex(left(sha2(concat_ws(',', {', '.join(numbers)}), 256), {2 * DIGEST_BYTES}))"


def _count_members(visits: pa.Table) -> pa.Table:
    """Return a shard's distinct nodes, each with its member count and lowest conversation id in that shard."""
    index = PerfectHash(visits["node"])
    slots = index.slots(visits["node"])
    nodes = _select_row_per_slot(visits, slots, len(index))
    if not nodes["parent"].take(slots).equals(visits["parent"]):
        raise ValueError(_COLLISION_MESSAGE)
    counts = {
        "n_convs": _scatter_reduce(
            np.add, np.zeros(len(index), np.int64), slots, visits["n_convs"]
        ),
        "conv_id": _scatter_reduce(
            np.minimum, np.array(nodes["conv_id"]), slots, visits["conv_id"]
        ),
        "n_tokens": _scatter_reduce(
            np.maximum, np.array(nodes["n_tokens"]), slots, visits["n_tokens"]
        ),
        "has_child": _count_children(index.slots(nodes["parent"]), len(index)) > 0,
    }
    return _with_columns(nodes, counts, _NODE_COUNTS_SCHEMA)


def _merge_shard_counts(shard_counts: DataFrame) -> DataFrame:
    """Merge each node's counts across shards. Each shard contributes at most two rows per node."""
    window = "OVER (PARTITION BY node)"
    merged = shard_counts.selectExpr(
        "* EXCEPT (parent, conv_id, n_tokens, has_child)",
        f"IF(parent = min(parent) {window}, parent, raise_error('{_COLLISION_MESSAGE}')) AS parent",
        f"n_convs > 0 AND conv_id = min(conv_id) {window} AS is_owner",
        f"min(conv_id) {window} AS conv_id",
        f"max(n_tokens) {window} AS n_tokens",
        f"bool_or(has_child) {window} AS has_child",
        f"sum(n_convs) {window} AS n_members",
    )
    return merged.selectExpr(
        "* EXCEPT (has_child, n_members)",
        "bigint(is_owner AND NOT has_child) AS n_leaves",
        "IF(is_owner, (n_members - 1) * n_tokens, 0) AS saved_tokens",
    )


def _sum_deeper_bands(
    counts: DataFrame, paths: DataFrame, band_turns: int
) -> DataFrame:
    """For each conversation's last node in a `band`, sum the statistics the conversation owns in deeper bands."""
    owned = counts.where("is_owner AND band > 0").selectExpr(
        "conv_id", "band - 1 AS band", *_SUM_COLUMNS
    )
    next_band = aggregate(
        owned, ["conv_id", "band"], *(f"sum({name}) AS {name}" for name in _SUM_COLUMNS)
    )
    boundaries = paths.where(f"depth >= {band_turns} AND depth % {band_turns} = 0")
    boundaries = boundaries.selectExpr(
        "conv_id", f"depth DIV {band_turns} - 1 AS band", "node"
    )
    sums = (
        f"sum(nvl({name}, 0)) OVER (PARTITION BY conv_id ORDER BY band DESC) AS {name}"
        for name in _SUM_COLUMNS
    )
    return boundaries.join(next_band, ["conv_id", "band"], "left").selectExpr(
        *boundaries.columns, *sums
    )


def _accumulate_node_stats(rows: pa.Table) -> pa.Table:
    """Compute a shard's partial statistics per node. Rows with a null depth only carry sums from deeper bands."""
    index = PerfectHash(rows["node"])
    nodes = rows.filter(rows["depth"].is_valid())
    nodes = _select_row_per_slot(nodes, index.slots(nodes["node"]), len(index))
    slots = index.slots(rows["node"])
    parents = index.slots(nodes["parent"])
    depths = nodes["depth"].to_numpy()
    sums = {
        name: _scatter_reduce(np.add, np.zeros(len(index), np.int64), slots, rows[name])
        for name in _SUM_COLUMNS
    }
    children = np.flatnonzero(parents != ABSENT)
    children = children[np.argsort(-depths[children])]
    for level in np.split(children, np.flatnonzero(np.diff(depths[children])) + 1):
        for totals in sums.values():
            np.add.at(totals, parents[level], totals[level])
    edge_columns = {
        "n_children": _count_children(
            parents[nodes["is_owner"].to_numpy()], len(index)
        ),
        "parent_conv_id": nodes["conv_id"].take(
            pa.array(parents, mask=parents == ABSENT)
        ),
    }
    return _with_columns(nodes, sums | edge_columns, _NODE_STATS_SCHEMA)


def _select_row_per_slot(rows: pa.Table, slots: np.ndarray, n_slots: int) -> pa.Table:
    """Return one row per slot, in slot order."""
    row_indices = np.empty(n_slots, np.int64)
    row_indices[slots] = np.arange(len(slots))
    return rows.take(row_indices)


def _scatter_reduce(
    operation: np.ufunc, out: np.ndarray, slots: np.ndarray, values: pa.ChunkedArray
) -> np.ndarray:
    operation.at(out, slots, values.to_numpy())
    return out


def _count_children(parents: np.ndarray, n_slots: int) -> np.ndarray:
    return np.bincount(parents[parents != ABSENT], minlength=n_slots)


def _with_columns(nodes: pa.Table, columns: dict, schema: str) -> pa.Table:
    return pa.table(
        {
            name: columns[name] if name in columns else nodes[name]
            for name in column_names(schema)
        }
    )


def _hash_token_chunks(pieces: Iterator[dict]) -> Iterator[dict]:
    for node, chunks in groupby(pieces, itemgetter("node")):
        digest = sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            digest.update(f",{chunk['ids']}".encode())
        yield {"node": node, "ends_sha256": digest.hexdigest()}
