"""A word-level suffix tree, built as independent subtrees partitioned by variable-length prefixes.

As in ERA (Mansour et al., 2011), a prefix is extended until its suffixes fit in memory, and rare prefixes
share a group. An internal node at least `min_words` deep is a right-maximal repeat, and the minimum
document id in its subtree identifies the first occurrence. Words are compared as text, not by hash.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from trailmill.llm import parcels
from trailmill.llm.arrays import (
    RaggedArray,
    iter_rows,
    sizes_to_offsets,
    hash_ngrams,
    hash_strings,
    map_rows,
    concat_ranges,
    split_words,
)
from trailmill.llm.spreading import Materializer, attach, settle
from trailmill.plans.frames import aggregate, union_all
from trailmill.plans.skew import broadcast_if_small, get_shuffle_partitions

_POSITION_KEY = ["doc_id", "version", "start"]

# A payload of suffixes for one group, with their total `size` in words and a pivot candidate (`trunk`): the label
# with the lowest sampling key (`draw`). A row with a null `part` holds either matches, or the suffixes' common
# prefix lengths with the pivot of group `split`, along with their match frontier (`stairs`).
_GROUP_SCHEMA = f"{parcels.PAYLOAD_SCHEMA}, size BIGINT, draw DOUBLE, trunk STRING, split BIGINT, stairs BINARY"


class _Subtrees(NamedTuple):
    """The internal nodes that meet the minimum depth. Node 0 is a virtual root replacing all shallower nodes."""

    depth: np.ndarray
    parent: np.ndarray
    first_doc: np.ndarray
    parent_of_leaf: np.ndarray


def group_by_first_word(
    texts: DataFrame,
    extract_suffixes: parcels.BatchTransform,
    n_words: int,
    group_words: int,
) -> DataFrame:
    """Partition suffixes totalling about `n_words` words by first word, into groups that are half full on average."""
    n_groups = max(
        _estimate_group_count(n_words, group_words),
        get_shuffle_partitions(texts.sparkSession),
    )
    return parcels.build_partition_payloads(
        texts,
        extract_suffixes,
        "first_word",
        n_groups,
        partial(_build_group_row, 0),
        _GROUP_SCHEMA,
    )


def split_oversized_groups(
    groups: DataFrame,
    min_words: int,
    group_words: int,
    materialize: Materializer = settle,
) -> DataFrame:
    """Split groups until none exceeds `group_words` words. Matches found while splitting have a null `part`.

    Each oversized group samples one suffix as its pivot, weighted by length, and repartitions the others by the
    prefix at which they diverge from it. A passage shared by millions of documents therefore takes one pass,
    regardless of its length. As in quicksort, a pivot halves the group at least half the time, so the number of
    passes is logarithmic in the group size.
    """
    finished = []
    while True:
        groups = materialize(groups)
        agg_exprs = [
            "sum(size) AS total",
            "count(*) AS n_rows",
            "min(struct(draw, trunk)).trunk AS trunk",
        ]
        oversized = materialize(
            aggregate(groups, ["part"], *agg_exprs).where(f"total > {group_words}")
        )
        if not (n_oversized := oversized.count()):
            return (
                _with_pivot_matches(union_all([*finished, groups]), materialize)
                if finished
                else groups
            )
        oversized_keys = broadcast_if_small(oversized.select("part"), n_oversized)
        finished.append(groups.join(oversized_keys, "part", "left_anti"))
        oversized_payloads = attach(
            groups.join(oversized_keys, "part").select("part", "parcel"),
            oversized,
            "part",
            "parcel",
        )
        split = partial(_split_by_pivot, min_words=min_words, group_words=group_words)
        groups = map_rows(
            oversized_payloads.sortWithinPartitions("part"), split, _GROUP_SCHEMA
        )


def find_earlier_matches(
    groups: DataFrame, min_words: int, n_partitions: int
) -> DataFrame:
    """Return payloads of `doc_id, version, start, n_words, source_id`, partitioned by document.

    Each match is the longest prefix of a suffix that also occurs in a document with a lower id. Matches shorter
    than `min_words` words are omitted.
    """

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_group_matches(leaves, min_words)
            for leaves in parcels.read_partitions(batches)
        )

    def deserialize_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (parcels.deserialize_batch(row["parcel"]) for row in iter_rows(batches))

    suffixes = parcels.shuffle_payloads(
        groups.where("part IS NOT NULL").select("part", "parcel")
    )
    pivot_matches = parcels.build_partition_payloads(
        groups.where("part IS NULL"), deserialize_matches, "doc_id", n_partitions
    )
    return parcels.build_partition_payloads(
        suffixes, find_matches, "doc_id", n_partitions
    ).unionByName(pivot_matches)


def _estimate_group_count(n_words: int, group_words: int) -> int:
    return math.ceil(2 * n_words / group_words)


def _build_group_row(parent: int, number: int, suffixes: pa.RecordBatch) -> dict:
    seed = xxh64_intdigest(parent.to_bytes(8))
    sizes = suffixes["n_words"].to_numpy()
    hashes = hash_ngrams(
        hash_ngrams(suffixes["doc_id"].to_numpy(), 1) ^ np.uint64(seed), 1
    )
    hashes = hash_ngrams(
        (hashes >> 32) + suffixes["start"].to_numpy().astype(np.uint64), 1
    )
    sampling_keys = -np.log1p(-((hashes >> 11) / 2**53)) / sizes
    return {
        "part": (seed >> 2) + number,
        "parcel": parcels.serialize_batch(
            suffixes.select([*_POSITION_KEY, "n_words", "label"])
        ),
        "size": int(sizes.sum()),
        "draw": float(sampling_keys.min()),
        "trunk": suffixes["label"][int(sampling_keys.argmin())].as_py(),
    }


def _with_pivot_matches(groups: DataFrame, materialize: Materializer) -> DataFrame:
    """Replace the pivot overlap rows with the matches they imply.

    Suffixes separated by a split share only a prefix of the pivot, up to the shorter of their two overlaps. The
    pivot's match frontier (the minimum document id at each depth) is therefore enough to find matches between them.
    """

    def merge_frontiers(rows: Iterator[dict]) -> Iterator[dict]:
        def merge_row(acc: tuple[list, int], row: dict) -> tuple[list, int]:
            return [
                _compute_match_frontier(
                    pa.concat_batches(
                        [*acc[0], parcels.deserialize_batch(row["stairs"])]
                    )
                )
            ], acc[1] + 1

        for split_id, split_rows in groupby(rows, itemgetter("split")):
            (frontier,), n_rows = reduce(merge_row, split_rows, ([], 0))
            yield {
                "split": split_id,
                "n_rows": n_rows,
                "stairs": parcels.serialize_batch(frontier),
            }

    def resolve_matches(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            overlaps = parcels.deserialize_batch(row["parcel"])
            frontier = parcels.deserialize_batch(row["stairs"])
            frontier_idx = (
                np.searchsorted(
                    frontier["doc_id"].to_numpy(), overlaps["doc_id"].to_numpy()
                )
                - 1
            )
            if (frontier_idx >= 0).any():
                n_words = np.minimum(
                    overlaps["n_words"].to_numpy(),
                    frontier["n_words"].to_numpy()[frontier_idx],
                )
                matches = _build_match_batch(
                    overlaps, n_words, frontier["doc_id"].to_numpy()[frontier_idx]
                )
                yield {
                    "parcel": parcels.serialize_batch(matches.filter(frontier_idx >= 0))
                }

    pivot_overlaps = groups.where("split IS NOT NULL")
    partial_frontiers = parcels.shuffle_payloads(
        pivot_overlaps.select("split", "stairs"), ["split"]
    )
    frontiers = materialize(
        map_rows(
            partial_frontiers,
            merge_frontiers,
            "split BIGINT, n_rows BIGINT, stairs BINARY",
        )
    )
    matches = map_rows(
        attach(pivot_overlaps.select("split", "parcel"), frontiers, "split", "parcel"),
        resolve_matches,
        _GROUP_SCHEMA,
    )
    return groups.where("part IS NOT NULL").unionByName(materialize(matches))


def _compute_match_frontier(overlaps: pa.RecordBatch) -> pa.RecordBatch:
    """Return the documents whose pivot overlap (`n_words`) exceeds that of every lower id, sorted by id."""
    sorted_overlaps = overlaps.select(["doc_id", "n_words"]).sort_by(
        [("doc_id", "ascending"), ("n_words", "descending")]
    )
    return sorted_overlaps.filter(
        np.diff(np.maximum.accumulate(sorted_overlaps["n_words"].to_numpy()), prepend=0)
        > 0
    )


def _split_by_pivot(
    crowds: Iterator[dict], min_words: int, group_words: int
) -> Iterator[dict]:
    for group, suffixes in parcels.coalesce_by_partition(crowds):
        words = split_words(
            pa.concat_arrays([suffixes["label"], pa.array([group["trunk"]])])
        )
        suffix_idx = np.arange(len(suffixes))
        prefix_lengths = _common_prefix_lengths(
            words, suffix_idx, np.full_like(suffix_idx, len(suffix_idx))
        )
        overlaps = (
            suffixes.select(_POSITION_KEY)
            .append_column("n_words", pa.array(prefix_lengths))
            .filter(prefix_lengths >= min_words)
        )
        if len(overlaps):
            yield {
                "split": group["part"],
                "parcel": parcels.serialize_batch(overlaps),
                "stairs": parcels.serialize_batch(_compute_match_frontier(overlaps)),
            }
        diverging_idx = np.flatnonzero(prefix_lengths < words.sizes[:-1])
        diverging_words = words.items.take(
            words.bounds[diverging_idx] + prefix_lengths[diverging_idx]
        )
        # Salt the hash with the group id so that prefixes that collided in this group can be separated.
        prefix_hashes = (
            hash_strings(diverging_words)
            + hash_ngrams(prefix_lengths[diverging_idx], 1)
        ) ^ np.uint64(group["part"])
        n_groups = min(
            _estimate_group_count(group["total"], group_words), parcels.MAX_FAN_OUT
        )
        for subgroup_idx, rows in parcels.partition_batch(
            suffixes.take(diverging_idx), prefix_hashes, n_groups
        ):
            yield _build_group_row(group["part"], subgroup_idx, rows)


def _find_group_matches(suffixes: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Build a group's subtrees and find each leaf's deepest ancestor that contains an earlier document."""
    leaves = suffixes.sort_by("label")
    labels = leaves["label"]
    prefix_lengths = leaves["n_words"].to_numpy().copy()
    # Most labels duplicate the previous one, so only the distinct labels need to be split into words.
    distinct_idx = np.flatnonzero(np.r_[True, pc.not_equal(labels[1:], labels[:-1])])
    right_idx = np.arange(1, len(distinct_idx))
    prefix_lengths[distinct_idx] = np.r_[
        0,
        _common_prefix_lengths(
            split_words(labels.take(distinct_idx)), right_idx - 1, right_idx
        ),
    ]
    doc_ids = leaves["doc_id"].to_numpy()
    trees = _build_subtrees(
        np.where(prefix_lengths >= min_words, prefix_lengths, 0), doc_ids
    )
    node = trees.parent_of_leaf
    pending = np.arange(len(doc_ids))
    while len(pending):
        pending = pending[
            (node[pending] > 0) & (trees.first_doc[node[pending]] >= doc_ids[pending])
        ]
        node[pending] = trees.parent[node[pending]]
    return _build_match_batch(leaves, trees.depth[node], trees.first_doc[node]).filter(
        node > 0
    )


def _build_match_batch(
    suffixes: pa.RecordBatch, n_words: np.ndarray, source_id: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            **{name: suffixes[name] for name in _POSITION_KEY},
            "n_words": n_words,
            "source_id": source_id,
        }
    )


def _common_prefix_lengths(
    labels: RaggedArray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the length in words of the longest common prefix (LCP) of each pair of labels."""
    word_ids = labels.items.dictionary_encode().indices.to_numpy()
    min_sizes = np.minimum(labels.sizes[left_idx], labels.sizes[right_idx])
    is_mismatch = (
        word_ids[concat_ranges(labels.bounds[left_idx], min_sizes)]
        != word_ids[concat_ranges(labels.bounds[right_idx], min_sizes)]
    )
    offsets = sizes_to_offsets(min_sizes)[:-1]
    mismatch_idx = np.flatnonzero(np.r_[is_mismatch, True])
    return np.minimum(
        mismatch_idx[np.searchsorted(mismatch_idx, offsets)] - offsets, min_sizes
    )


def _build_subtrees(prefix_lengths: np.ndarray, doc_ids: np.ndarray) -> _Subtrees:
    """Build subtrees from the LCP array of the sorted leaves, keeping the rightmost path on a stack."""
    depth = [0]
    parent = [0]
    first_doc = [0]
    parent_of_leaf = []
    stack = [0]

    def push_node(node_depth: int, doc_id: int) -> None:
        stack.append(len(depth))
        depth.append(node_depth)
        parent.append(0)
        first_doc.append(doc_id)

    for doc_id, next_lcp in zip(doc_ids.tolist(), [*prefix_lengths[1:].tolist(), 0]):
        if next_lcp > depth[stack[-1]]:
            push_node(next_lcp, doc_id)
        parent_of_leaf.append(stack[-1])
        first_doc[stack[-1]] = min(first_doc[stack[-1]], doc_id)
        while depth[stack[-1]] > next_lcp:
            child = stack.pop()
            if next_lcp > depth[stack[-1]]:
                push_node(next_lcp, first_doc[child])
            parent[child] = stack[-1]
            first_doc[stack[-1]] = min(first_doc[stack[-1]], first_doc[child])
    return _Subtrees(
        *(
            np.array(values, np.int64)
            for values in (depth, parent, first_doc, parent_of_leaf)
        )
    )
