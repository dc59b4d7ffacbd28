"""Track simplification with the Douglas-Peucker algorithm (Douglas and Peucker, 1973).

A span is the part of a track between two retained points. The point furthest from the 3D line segment
between them is also retained if its distance exceeds the tolerance, which splits the span in two.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trailmill.functions.geo import AXES, COORDINATES_IN_RANGE, XYZ_COLUMNS
from trailmill.functions.vectors import lengths, positions
from trailmill.plans.frames import aggregate, union_all
from trailmill.plans.skew import broadcast_if_small, find_hot_groups, get_max_group_rows
from trailmill.plans.sorted_groups import map_sorted_groups
from trailmill.plans.workspace import checkpoint, stage

_SPAN_KEYS = ["activity_id", "span"]
_POINT_COLUMNS = ["id", "activity_id", "lat", "lon"]


def simplify_tracks(
    activities: DataFrame, points: DataFrame, tolerance_meters: float = 10.0
) -> DataFrame:
    """Return the in-range points retained by simplification, unchanged. Distance ties go to the lowest id.

    Spans that are too large for one task are split in Spark until they fit, then simplified in NumPy.
    """
    max_span_rows = max(get_max_group_rows(points.sparkSession), 2)
    spans = points.where(COORDINATES_IN_RANGE).selectExpr(
        *_POINT_COLUMNS, "0L AS span", "false AS is_borrowed"
    )
    small_spans = []
    hot_groups = find_hot_groups(points, ["activity_id"], max_span_rows)
    while hot_groups:
        small_spans.append(hot_groups.outside(spans))
        spans = stage(
            _split_spans(
                hot_groups.inside(spans), hot_groups.n_groups, tolerance_meters
            )
        )
        hot_groups = find_hot_groups(spans, _SPAN_KEYS, max_span_rows)
    simplified = map_sorted_groups(
        union_all([*small_spans, spans]),
        _SPAN_KEYS,
        "id",
        partial(_simplify_batch, tolerance=tolerance_meters),
        "id BIGINT, activity_id BIGINT, lat DOUBLE, lon DOUBLE",
    )
    return simplified.join(
        activities.selectExpr("id AS activity_id"), "activity_id", "left_semi"
    ).selectExpr("id AS point_id", "activity_id", "lat", "lon")


def _split_spans(spans: DataFrame, n_spans: int, tolerance: float) -> DataFrame:
    """Split each span at its furthest point, or reduce it to its endpoints if it is within the tolerance.

    The split point is duplicated into the first half, where it is flagged `is_borrowed`.
    """
    with_xyz = spans.selectExpr("*", *XYZ_COLUMNS)
    lines = aggregate(
        with_xyz,
        _SPAN_KEYS,
        *(f"min_by({axis}, id) AS start_{axis}" for axis in AXES),
        *(f"max_by({axis}, id) - min_by({axis}, id) AS line_{axis}" for axis in AXES),
    )
    dot_product = " + ".join(f"({axis} - start_{axis}) * line_{axis}" for axis in AXES)
    squared_length = " + ".join(f"line_{axis} * line_{axis}" for axis in AXES)
    squared_distance = " + ".join(
        f"pow({axis} - start_{axis} - along * line_{axis}, 2)" for axis in AXES
    )
    with_distance = (
        with_xyz.join(broadcast_if_small(checkpoint(lines), n_spans), _SPAN_KEYS)
        .selectExpr(
            "*",
            f"least(greatest(try_divide({dot_product}, {squared_length}), 0), 1) AS along",
        )
        .selectExpr("*", f"sqrt({squared_distance}) AS meters")
    )
    splits = aggregate(
        with_distance,
        _SPAN_KEYS,
        "min(id) AS first_id",
        "max(id) AS last_id",
        f"min_by(id, struct(-meters, id)) FILTER (WHERE meters > {tolerance}D) AS split_id",
    )
    return (
        spans.join(broadcast_if_small(checkpoint(splits), n_spans), _SPAN_KEYS)
        .where("split_id IS NOT NULL OR id IN (first_id, last_id)")
        .selectExpr(
            "*",
            "explode(IF(id = split_id, array(false, true), array(false))) AS is_copy",
        )
        .selectExpr(
            *_POINT_COLUMNS,
            "IF(id >= split_id AND NOT is_copy, split_id, first_id) AS span",
            "is_borrowed OR is_copy AS is_borrowed",
        )
    )


def _simplify_batch(
    batch: pa.RecordBatch, bounds: np.ndarray, tolerance: float
) -> pa.RecordBatch:
    """Run vectorized Douglas-Peucker on all tracks in the batch, one recursion level per iteration."""
    xyz = positions(batch["lat"], batch["lon"])
    keep_mask = np.zeros(len(xyz), bool)
    keep_mask[bounds[:-1]] = keep_mask[bounds[1:] - 1] = True
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        vertices = np.flatnonzero(keep_mask)
        next_vertex = np.searchsorted(vertices, pending)
        distances = _compute_distances_to_segments(
            xyz[pending], xyz[vertices[next_vertex - 1]], xyz[vertices[next_vertex]]
        )
        max_distances = np.zeros(len(vertices))
        np.maximum.at(max_distances, next_vertex, distances)
        needs_split = max_distances[next_vertex] > tolerance
        split_candidates = np.flatnonzero(
            needs_split & (distances == max_distances[next_vertex])
        )
        _, first_per_span = np.unique(next_vertex[split_candidates], return_index=True)
        keep_mask[pending[split_candidates[first_per_span]]] = True
        pending = pending[needs_split & ~keep_mask[pending]]
    return batch.select(_POINT_COLUMNS).filter(
        keep_mask & ~batch["is_borrowed"].to_numpy(zero_copy_only=False)
    )


def _compute_distances_to_segments(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    directions = ends - starts
    offsets = points - starts
    squared_lengths = (directions * directions).sum(axis=1)
    fractions = np.divide(
        (offsets * directions).sum(axis=1),
        squared_lengths,
        out=np.zeros(len(points)),
        where=squared_lengths > 0,
    )
    return lengths(offsets - fractions.clip(0, 1)[:, None] * directions)
