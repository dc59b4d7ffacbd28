"""Movement features for tracks (based on Zheng et al., "Understanding mobility based on GPS data", 2008)."""

from pyspark.sql import DataFrame

from trailmill.functions.clock import MAX_GAP_SECONDS
from trailmill.functions.geo import COORDINATES_IN_RANGE
from trailmill.operators.tracks import (
    STEP_KM_EXPR,
    STEP_SECONDS_EXPR,
    build_segments,
    tracks,
)
from trailmill.plans.frames import aggregate
from trailmill.plans.workspace import stage

# Speeds below the first threshold count as stationary, and speeds above the second as GPS errors.
STATIONARY_KMH = 2
MAX_PLAUSIBLE_KMH = 1200

# Sentinel feature value for tracks with no usable speed. Decision trees treat it as a distinct value.
MISSING = -1.0

# Rolling windows extend CONTEXT_POINTS to either side. Tracks too long for one task are processed in blocks
# with the same amount of overlap, so the block size bounds the window partition without affecting the results.
CONTEXT_POINTS = 8
BLOCK_POINTS = 4096

_SPEED = f"""CASE WHEN gap_seconds BETWEEN 1 AND {MAX_GAP_SECONDS} AND km * 3600 <= {MAX_PLAUSIBLE_KMH} * gap_seconds
                  THEN km * 3600 / gap_seconds END"""
_MOVING_SPEED = f"IF(kmh >= {STATIONARY_KMH}, kmh, NULL)"
_QUANTILES = "percentile_approx(moving_kmh, array(0.25, 0.5, 0.75, 0.9), 200)"

TRIP_FEATURES = {
    "low_kmh": f"{_QUANTILES}[0]",
    "median_kmh": f"{_QUANTILES}[1]",
    "high_kmh": f"{_QUANTILES}[2]",
    "top_kmh": f"{_QUANTILES}[3]",
    "speed_spread": f"({_QUANTILES}[2] - {_QUANTILES}[0]) / {_QUANTILES}[1]",
    "mean_log_speed": "avg(log1p(kmh))",
    "standing_share": f"avg(int(kmh < {STATIONARY_KMH}))",
    "speed_change": "avg(abs(log1p(kmh) - log1p(previous_kmh)))",
    "timed_km": "sum(km) FILTER (WHERE kmh IS NOT NULL)",
    "timed_seconds": "sum(gap_seconds) FILTER (WHERE kmh IS NOT NULL)",
    "sampling_seconds": "avg(gap_seconds) FILTER (WHERE kmh IS NOT NULL)",
}


def _centered_window_sql(points: int) -> str:
    return f"OVER (PARTITION BY {{keys}} ORDER BY id ROWS BETWEEN {points} PRECEDING AND {points} FOLLOWING)"


_LOCAL_FEATURES = {
    "own_kmh": "kmh",
    "near_log_speed": f"avg(log_moving) {_centered_window_sql(2)}",
    "wide_log_speed": f"avg(log_moving) {_centered_window_sql(CONTEXT_POINTS)}",
    "wide_top_kmh": f"max(kmh) {_centered_window_sql(CONTEXT_POINTS)}",
    "wide_standing_share": f"avg(standing) {_centered_window_sql(CONTEXT_POINTS)}",
}
_TRACK_FEATURES = {
    "track_log_speed": "avg(log_moving)",
    "track_speed_spread": "stddev_pop(log_moving)",
    "track_standing_share": "avg(standing)",
}
POINT_FEATURES = (*_LOCAL_FEATURES, *_TRACK_FEATURES)


def compute_trip_features(points: DataFrame, *aggregates: str) -> DataFrame:
    """Compute `TRIP_FEATURES` and extra `aggregates` over each activity's segments, omitting activities with none."""
    speeds = (
        build_segments(points)
        .with_columns(kmh=_SPEED)
        .with_columns(moving_kmh=_MOVING_SPEED)
        .with_previous(previous_kmh="kmh")
    )
    feature_exprs = (
        f"double({expr}) AS {name}" for name, expr in TRIP_FEATURES.items()
    )
    return aggregate(speeds.rows, ["activity_id"], *feature_exprs, *aggregates)


def compute_point_features(points: DataFrame, *columns: str) -> DataFrame:
    """Compute `POINT_FEATURES` for each in-range point, keeping `id`, `activity_id`, `date_time` and `columns`."""
    passthrough_cols = ("id", "activity_id", "date_time", *columns)
    speeds = (
        tracks(points, "lat", "lon", "date_time", *columns)
        .where(COORDINATES_IN_RANGE)
        .with_previous(
            previous_lat="lat", previous_lon="lon", previous_time="date_time"
        )
        .with_running_sum(position="1")
        .with_columns(km=STEP_KM_EXPR, gap_seconds=STEP_SECONDS_EXPR)
        .with_columns(kmh=_SPEED)
        .with_columns(
            log_moving=f"ln({_MOVING_SPEED})", standing=f"int(kmh < {STATIONARY_KMH})"
        )
    )
    speeds_df = speeds.rows.select(
        *passthrough_cols, "position", "kmh", "log_moving", "standing"
    )
    if speeds.is_sliced:
        return _compute_features_in_blocks(stage(speeds_df)).select(
            *passthrough_cols, *POINT_FEATURES
        )
    track_feature_exprs = (
        f"{expr} OVER (PARTITION BY activity_id) AS {name}"
        for name, expr in _TRACK_FEATURES.items()
    )
    return speeds_df.selectExpr(
        *passthrough_cols, *_local_feature_exprs("activity_id"), *track_feature_exprs
    )


def _local_feature_exprs(keys: str) -> list[str]:
    return [
        f"{expr.format(keys=keys)} AS {name}" for name, expr in _LOCAL_FEATURES.items()
    ]


def _compute_features_in_blocks(speeds: DataFrame) -> DataFrame:
    first_block, last_block = (
        f"(position {sign} {CONTEXT_POINTS}) DIV {BLOCK_POINTS}" for sign in "-+"
    )
    local_features = (
        speeds.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS block"
        )
        .selectExpr("*", *_local_feature_exprs("activity_id, block"))
        .where(f"block = position DIV {BLOCK_POINTS}")
    )
    track_features = aggregate(
        speeds,
        ["activity_id"],
        *(f"{expr} AS {name}" for name, expr in _TRACK_FEATURES.items()),
    )
    return local_features.join(stage(track_features), "activity_id")
