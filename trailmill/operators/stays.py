"""Stay point detection (Li et al., "Mining user similarity based on location history", 2008).

An anchor's run is the anchor point and the consecutive points after it that lie within a radius. A run that
lasts long enough is a stay, and the scan resumes after it; otherwise it resumes at the next point. Each decision
depends on the previous one, which no window function can express, so the scan runs in NumPy.
"""

from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trailmill.functions.clock import seconds, seconds_to_timestamp
from trailmill.functions.geo import COORDINATES_IN_RANGE
from trailmill.functions.vectors import chord_meters, lengths, positions
from trailmill.operators.tracks import owners, tracks
from trailmill.plans.sequences import SLICE_COLUMN, OrderedGroups
from trailmill.plans.sorted_groups import map_sorted_groups
from trailmill.plans.workspace import checkpoint

_STAY_SCHEMA = "id BIGINT, activity_id BIGINT, lat DOUBLE, lon DOUBLE, second BIGINT, last_second BIGINT, n_points BIGINT"

_MAX_ANCHOR_BATCH_SIZE = 8192


def detect_stay_points(
    activities: DataFrame,
    points: DataFrame,
    meters: float = 50.0,
    min_seconds: int = 300,
) -> DataFrame:
    """Return one row per run of points that remains within `meters` of its anchor for more than `min_seconds`."""
    thresholds = {"radius": chord_meters(meters), "min_seconds": min_seconds}
    valid_points = tracks(
        points, "lat", "lon", f"{seconds('date_time')} AS second"
    ).where(COORDINATES_IN_RANGE)
    keys = ["activity_id"]
    if valid_points.is_sliced:
        valid_points = _split_between_stays(valid_points, thresholds)
        keys = [*keys, "piece"]
    stays = map_sorted_groups(
        valid_points.rows,
        keys,
        "id",
        partial(_detect_stays_in_batch, **thresholds),
        _STAY_SCHEMA,
    )
    return stays.join(owners(activities), "activity_id").selectExpr(
        "id AS point_id",
        "activity_id",
        "user_id",
        "lat",
        "lon",
        f"{seconds_to_timestamp('second')} AS arrived_at",
        f"{seconds_to_timestamp('last_second')} AS left_at",
        "n_points",
    )


def _detect_stays_in_batch(
    batch: pa.RecordBatch, bounds: np.ndarray, radius: float, min_seconds: int
) -> pa.RecordBatch:
    xyz = positions(batch["lat"], batch["lon"])
    times = batch["second"].to_numpy()
    anchors, stops = (
        np.array(list(_find_stays(xyz, times, bounds, radius, min_seconds)), np.int64)
        .reshape(-1, 2)
        .T
    )
    anchor_rows = batch.select(["id", "activity_id", "lat", "lon", "second"]).take(
        anchors
    )
    return anchor_rows.append_column(
        "last_second", pa.array(times[stops - 1])
    ).append_column("n_points", pa.array(stops - anchors))


def _find_stays(
    xyz: np.ndarray,
    times: np.ndarray,
    bounds: np.ndarray,
    radius: float,
    min_seconds: int,
) -> Iterator[tuple[int, int]]:
    """Yield the start (inclusive) and stop (exclusive) row indices of each stay."""
    track_index = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    track_stop = bounds[1:][track_index]

    # Prefilter anchors: the first point past the minimum duration must still be within the radius. Few pass.
    offset_times = times - times.min() + track_index * (np.ptp(times) + min_seconds + 1)
    earliest_end = np.searchsorted(
        np.maximum.accumulate(offset_times), offset_times + min_seconds, side="right"
    )
    earliest_end = np.maximum(earliest_end, np.arange(len(offset_times)) + 1)
    is_duplicate = np.r_[
        False, (np.diff(offset_times) == 0) & (np.diff(xyz, axis=0) == 0).all(axis=1)
    ]
    candidates = np.flatnonzero((earliest_end < track_stop) & ~is_duplicate)
    candidates = candidates[
        lengths(xyz[earliest_end[candidates]] - xyz[candidates]) <= radius
    ]

    # Most candidates start a stay, so the scan skips their whole run. Double the batch size after each miss.
    hierarchy = _BoundingBoxHierarchy(xyz)
    cursor = 0
    batch_size = 1
    while cursor < len(candidates):
        anchors = candidates[cursor : cursor + batch_size]
        if batch_size == 1:
            stops = anchors + _count_leading_points_within(
                xyz[anchors[0] : track_stop[anchors[0]]], radius
            )
        else:
            stops = hierarchy.stretch_stops(anchors, track_stop[anchors], radius)
        matches = np.flatnonzero(times[stops - 1] - times[anchors] > min_seconds)
        if len(matches):
            yield anchors[matches[0]], stops[matches[0]]
            cursor = np.searchsorted(candidates, stops[matches[0]])
            batch_size = 1
        else:
            cursor = cursor + batch_size
            batch_size = min(2 * batch_size, _MAX_ANCHOR_BATCH_SIZE)


class _BoundingBoxHierarchy:
    """Bounding boxes of aligned power-of-two blocks of points, used to find the end of a run in few steps."""

    def __init__(self, xyz: np.ndarray):
        self.xyz = xyz
        self.n_leaves = 1 << len(xyz).bit_length()

    @cached_property
    def corners(self) -> tuple[np.ndarray, np.ndarray]:
        """Min and max corners in binary heap layout: node n has children 2n and 2n + 1; the points are the leaves."""
        low = np.pad(
            self.xyz, ((self.n_leaves, self.n_leaves - len(self.xyz)), (0, 0)), "edge"
        )
        high = low.copy()
        for level_start in self.n_leaves >> np.arange(1, self.n_leaves.bit_length()):
            low[level_start : 2 * level_start] = (
                low[2 * level_start : 4 * level_start]
                .reshape(level_start, 2, 3)
                .min(axis=1)
            )
            high[level_start : 2 * level_start] = (
                high[2 * level_start : 4 * level_start]
                .reshape(level_start, 2, 3)
                .max(axis=1)
            )
        return low, high

    def stretch_stops(
        self, anchors: np.ndarray, max_stops: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return the index of the first row after each anchor that is beyond `radius`, capped at `max_stops`.

        Blocks that lie entirely within the radius are skipped.
        """
        low, high = self.corners
        stops = anchors.copy()
        level = np.zeros_like(anchors)
        active = np.arange(len(anchors))
        while len(active):
            block = (self.n_leaves + stops[active]) >> level[active]
            anchor_xyz = self.xyz[anchors[active]]
            within_radius = (
                lengths(np.maximum(high[block] - anchor_xyz, anchor_xyz - low[block]))
                <= radius
            )
            stops[active] += within_radius << level[active]
            level[active] += np.where(within_radius, block & 1, -1)
            active = active[(level[active] >= 0) & (stops[active] < max_stops[active])]
        return np.minimum(stops, max_stops)


def _count_leading_points_within(path: np.ndarray, radius: float) -> int:
    """Count the consecutive points at the start of `path` that lie within `radius` of its first point."""
    n_checked = 0
    while n_checked < len(path):
        is_outside = lengths(path[n_checked : 2 * n_checked + 64] - path[0]) > radius
        if is_outside.any():
            return n_checked + int(is_outside.argmax())
        n_checked += len(is_outside)
    return n_checked


def _split_between_stays(
    valid_points: OrderedGroups, thresholds: dict[str, float]
) -> OrderedGroups:
    """Add a `piece` number to oversized tracks, splitting each slice at most once at a point that no stay spans."""
    split_points = map_sorted_groups(
        valid_points.slices,
        ["activity_id", SLICE_COLUMN],
        "id",
        partial(_find_split_points_in_batch, **thresholds),
        "id BIGINT",
    )
    return valid_points.mark("is_cut", checkpoint(split_points)).with_running_sum(
        piece="int(is_cut)"
    )


def _find_split_points_in_batch(
    batch: pa.RecordBatch, bounds: np.ndarray, radius: float, min_seconds: int
) -> pa.RecordBatch:
    """Return the id of at most one safe split point per slice.

    A stay that contains a point lies within two radii of it, so no stay spans the point if the track is
    within that distance only briefly.
    """
    xyz = positions(batch["lat"], batch["lon"])
    times = batch["second"].to_numpy()
    search_radius = 2.001 * radius
    split_indices = []
    for start, stop in zip(bounds[:-1], bounds[1:]):
        index = start
        while index < stop:
            run_start = (
                index
                + 1
                - _count_leading_points_within(
                    xyz[start : index + 1][::-1], search_radius
                )
            )
            run_stop = index + _count_leading_points_within(
                xyz[index:stop], search_radius
            )
            if run_start > start and (
                run_start == index
                or (
                    run_stop < stop and np.ptp(times[run_start:run_stop]) <= min_seconds
                )
            ):
                split_indices.append(index)
                break
            index = run_stop
    return batch.select(["id"]).take(np.array(split_indices, np.int64))
