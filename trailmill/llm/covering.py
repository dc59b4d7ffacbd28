"""Hamming distance similarity join over 64-bit fingerprints, using the anchor-points algorithm.

Anchors are the codewords of a covering code, so every bit string has a home anchor within the covering radius.
Any string within a threshold of it is at most radius + threshold from that anchor. Probing all anchors within
that distance of each string therefore finds every matching pair (Afrati et al., "Anchor-Points Algorithms for
Hamming and Edit Distances Using MapReduce", 2014).

A single code over all 64 bits would need hundreds of thousands of probes per fingerprint. Instead, the bits
and the distance budget are split across segments, each covered by a Hamming code of radius 1.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.llm.arrays import RaggedArray, chunk_by_size, concat_ranges
from trailmill.llm.spreading import settle
from trailmill.plans.components import contract_to_stars
from trailmill.plans.frames import aggregate
from trailmill.plans.skew import broadcast_if_small, get_max_pairing_rows
from trailmill.plans.sorted_groups import map_sorted_groups

COVERING_RADIUS = 1

# Approximate cost of shuffling one probe row, measured in comparisons.
_COMPARISONS_PER_VISIT = 100
_COMPARISONS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Segment:
    """Up to 32 consecutive bits. Fingerprints that differ in at most `threshold` of these bits share an anchor."""

    shift: int
    width: int
    threshold: int

    @property
    def n_checks(self) -> int:
        """The number of parity checks in the longest Hamming code that fits. Extra bits reuse its columns."""
        return (self.width + 1).bit_length() - 1

    def column(self, bit: int) -> int:
        """Return the parity-check matrix column for `bit`. Every non-zero syndrome occurs, so the radius is 1."""
        return bit % (2**self.n_checks - 1) + 1

    def moves(self) -> Iterator[tuple[int, int, bool]]:
        """Yield `(syndrome, flip_mask, is_home)` for every anchor in range, plus an extra entry for the home anchor."""
        seen_syndromes = set()
        for weight in range(COVERING_RADIUS + self.threshold + 1):
            for bits in combinations(range(self.width), weight):
                syndrome = reduce(xor, map(self.column, bits), 0)
                flip_mask = sum(1 << bit for bit in bits)
                yield syndrome, flip_mask, False
                if syndrome not in seen_syndromes:
                    seen_syndromes.add(syndrome)
                    yield syndrome, flip_mask, True

    def cost(self, n_fingerprints: int) -> float:
        """Estimate the cost per fingerprint, measured in comparisons."""
        ball_volume = sum(
            math.comb(self.width, weight)
            for weight in range(COVERING_RADIUS + self.threshold + 1)
        )
        home_rows_per_anchor = n_fingerprints / 2 ** (self.width - self.n_checks)
        return (
            ball_volume
            / 2**self.n_checks
            * (_COMPARISONS_PER_VISIT + home_rows_per_anchor)
        )

    def sql(self, segment_id: int) -> str:
        bits_expr = (
            f"(shiftrightunsigned(fingerprint, {self.shift}) & {2**self.width - 1})"
        )
        parity_masks = [
            sum((self.column(bit) >> n & 1) << bit for bit in range(self.width))
            for n in range(self.n_checks)
        ]
        syndrome_expr = " + ".join(
            f"bit_count({bits_expr} & {mask}) % 2 * {2**n}"
            for n, mask in enumerate(parity_masks)
        )
        return f"struct({segment_id} AS segment, {bits_expr} AS bits, {syndrome_expr} AS syndrome)"


def split_into_segments(max_distance: int, n_segments: int) -> list[Segment]:
    """Split the 64 bits so that any pair within `max_distance` is within the threshold of at least one segment."""
    boundaries = [64 * n // n_segments for n in range(n_segments + 1)]
    budgets = [(max_distance + 1 + n) // n_segments for n in range(n_segments)]
    return [
        Segment(boundaries[n], boundaries[n + 1] - boundaries[n], budget - 1)
        for n, budget in enumerate(budgets)
        if budget
    ]


def choose_covering_code(max_distance: int, n_fingerprints: int) -> list[Segment]:
    """Return the segmentation with the lowest estimated cost.

    Wider segments have more anchors but need more probes. The choice does not affect which matches are found.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    min_segments, max_segments = (
        max(2, math.ceil((max_distance + 1) / budget)) for budget in (3, 2)
    )
    candidates = [
        split_into_segments(max_distance, n_segments)
        for n_segments in range(min_segments, max_segments + 1)
    ]
    return min(
        candidates,
        key=lambda segments: sum(segment.cost(n_fingerprints) for segment in segments),
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, segments: list[Segment]
) -> DataFrame:
    """Return `node, parent` edges spanning the connected components of `fingerprint, node` rows.

    Two rows are adjacent if they are within `max_distance`. Matching pairs are contracted to trees within each
    task, so dense clusters never produce a quadratic number of edges.
    """
    tiles = _split_into_tiles(_generate_probes(fingerprints, segments))
    compare = partial(_compare_tiles, max_distance=max_distance)
    return map_sorted_groups(
        tiles, ["anchor", "tile"], "is_home", compare, "node BIGINT, parent BIGINT"
    )


def _generate_probes(fingerprints: DataFrame, segments: list[Segment]) -> DataFrame:
    # Safe to broadcast: each mask flips at most three bits of a segment, giving at most about 11,000 rows.
    flip_masks = [
        (segment_id, *entry)
        for segment_id, segment in enumerate(segments)
        for entry in segment.moves()
    ]
    flip_masks = pa.table(
        list(zip(*flip_masks)), names=["segment", "syndrome", "flips", "is_home"]
    )
    segments_sql = ", ".join(
        segment.sql(segment_id) for segment_id, segment in enumerate(segments)
    )
    return (
        fingerprints.selectExpr("fingerprint", "node", f"inline(array({segments_sql}))")
        .join(
            F.broadcast(fingerprints.sparkSession.createDataFrame(flip_masks)),
            ["segment", "syndrome"],
        )
        .selectExpr(
            "(bits ^ flips) * 64 + segment AS anchor", "is_home", "fingerprint", "node"
        )
    )


def _split_into_tiles(probes: DataFrame) -> DataFrame:
    """Salt skewed anchors into tiles, one for each pair of a home-row bucket and a probe-row bucket."""
    max_rows = get_max_pairing_rows(probes.sparkSession)
    bucket_count_exprs = [
        f"ceil(count_if(is_home) / {max_rows}) AS n_down",
        f"ceil(count_if(NOT is_home) / {max_rows}) AS n_across",
    ]
    skewed_anchors = settle(
        aggregate(probes, ["anchor"], *bucket_count_exprs).where("n_across > 1")
    )
    hash_expr = "xxhash64(fingerprint)"
    tile_expr = f"if(is_home, pmod({hash_expr}, n_down) * n_across + pos, pos * n_across + pmod({hash_expr}, n_across))"
    return (
        probes.join(
            broadcast_if_small(skewed_anchors, skewed_anchors.count()), "anchor", "left"
        )
        .fillna(1, ["n_down", "n_across"])
        .selectExpr(
            "*", "posexplode(array_repeat(0, int(if(is_home, n_across, n_down))))"
        )
        .selectExpr(*probes.columns, f"{tile_expr} AS tile")
    )


def _compare_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare each tile's probe rows with its home rows. Home rows must be sorted last within the tile."""
    fingerprints = batch["fingerprint"].to_numpy()
    nodes = batch["node"].to_numpy()
    is_home = batch["is_home"].to_numpy(zero_copy_only=False)
    tile_idx = RaggedArray(is_home, bounds).owners
    n_candidates = np.where(
        is_home, 0, np.add.reduceat(is_home, bounds[:-1], dtype=np.int64)[tile_idx]
    )
    candidate_starts = bounds[1:][tile_idx] - n_candidates
    edges = pa.record_batch({"node": nodes[:0], "parent": nodes[:0]})
    for start, stop in chunk_by_size(n_candidates, _COMPARISONS_PER_BATCH):
        probe_idx = np.repeat(np.arange(start, stop), n_candidates[start:stop])
        home_idx = concat_ranges(candidate_starts[start:stop], n_candidates[start:stop])
        is_match = (
            np.bitwise_count(
                (fingerprints[probe_idx] ^ fingerprints[home_idx]).view(np.uint64)
            )
            <= max_distance
        )
        node = nodes[probe_idx[is_match]]
        parent = nodes[home_idx[is_match]]
        new_edges = pa.record_batch({"node": node, "parent": parent}).filter(
            node > parent
        )
        edges = contract_to_stars(pa.concat_batches([edges, new_edges]))
    return edges
