"""Track cleaning and resampling."""

from pyspark.sql import DataFrame

from trailmill.functions.clock import MAX_GAP_SECONDS, seconds, seconds_to_timestamp
from trailmill.functions.geo import COORDINATES_IN_RANGE, distance_km
from trailmill.operators.tracks import STEP_KM_EXPR, tracks
from trailmill.plans.sequences import OrderedGroups


def with_position_faults(
    points: DataFrame, min_km: float = 1.0, min_detour: float = 5.0
) -> DataFrame:
    """Add a removal `reason` to every point: 'out_of_range', 'spike' or null.

    A spike is more than `min_km` from both of its in-range neighbours, and the path through it is more than
    `min_detour` times the direct distance between them. Neighbours may be spikes themselves.
    """
    direct_km = distance_km("previous_lat", "previous_lon", "next.lat", "next.lon")
    with_distances = (
        tracks(points, "lat", "lon", "altitude", "date_days", "date_time")
        .where(COORDINATES_IN_RANGE)
        .with_previous(previous_lat="lat", previous_lon="lon")
        .with_next(next="struct(lat, lon)")
        .with_columns(
            km_in=STEP_KM_EXPR, km_out=distance_km("lat", "lon", "next.lat", "next.lon")
        )
    )
    is_spike = f"km_in > {min_km}D AND km_out > {min_km}D AND km_in + km_out > {min_detour}D * {direct_km}"
    classified_points = with_distances.rows.selectExpr(
        *points.columns, f"IF({is_spike}, 'spike', NULL) AS reason"
    )
    invalid_points = points.where(f"{COORDINATES_IN_RANGE} IS NOT TRUE")
    return classified_points.unionByName(
        invalid_points.selectExpr(
            "*", f"IF(NOT {COORDINATES_IN_RANGE}, 'out_of_range', NULL) AS reason"
        )
    )


def resample_tracks(
    activities: DataFrame,
    points: DataFrame,
    tick_seconds: int = 60,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Interpolate each activity's position, in time order, at every multiple of `tick_seconds`.

    Points are deduplicated by timestamp, keeping the first. Gaps longer than `max_gap_seconds` are not filled.
    """
    timed_points = points.selectExpr(
        "activity_id", "id", "lat", "lon", f"{seconds('date_time')} AS second"
    )
    segment_end = (
        f"IF(next_second - second <= {max_gap_seconds}, next_second - 1, second)"
    )
    segments = (
        OrderedGroups.per_group(timed_points, ["activity_id"], ["second", "id"])
        .where(COORDINATES_IN_RANGE)
        .with_previous(previous_second="second")
        .where("second IS DISTINCT FROM previous_second")
        .with_next(next_second="second", next_lat="lat", next_lon="lon")
        .with_columns(
            first_tick=f"ceil(second / {tick_seconds})",
            last_tick=f"floor({segment_end} / {tick_seconds})",
        )
        .where("first_tick <= last_tick")
        .join(activities.selectExpr("id AS activity_id"))
    )
    ticks = segments.rows.selectExpr(
        "*", "explode(sequence(first_tick, last_tick)) AS tick_no"
    ).selectExpr(
        "*",
        f"tick_no * {tick_seconds} != second AS interpolated",
        f"(tick_no * {tick_seconds} - second) / (next_second - second) AS progress",
        "next_lon - lon AS eastward",
    )
    antimeridian_lon = (
        "pmod(lon + progress * (eastward - 360 * sign(eastward)) + 180, 360) - 180"
    )
    return ticks.selectExpr(
        "activity_id",
        f"{seconds_to_timestamp(f'tick_no * {tick_seconds}')} AS tick",
        "IF(interpolated, lat + progress * (next_lat - lat), lat) AS lat",
        f"""CASE WHEN NOT interpolated THEN lon
                 WHEN abs(eastward) > 180 THEN {antimeridian_lon}
                 ELSE lon + progress * eastward END AS lon""",
        "interpolated",
    )
