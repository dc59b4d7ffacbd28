"""DuckDB reference queries for the `gaps` operators."""

from trailmill.operators.tracks_sql import TRACK_WINDOW, POINTS_CTE

GAPS_CTE = f"""
    {POINTS_CTE},
    gaps AS (SELECT *, date_diff('second', lag(date_time) {TRACK_WINDOW}, date_time) AS gap_seconds FROM owned)
"""

POINT_TIME_GAPS = f"""
    WITH {GAPS_CTE}
    SELECT user_id, activity_id, id AS point_id, gap_seconds FROM gaps WHERE gap_seconds IS NOT NULL
"""

INVALID_ACTIVITY_COUNTS = f"""
    WITH {GAPS_CTE}
    SELECT user_id, count(DISTINCT activity_id) AS invalid_activities
    FROM gaps WHERE gap_seconds > 300 GROUP BY ALL
"""

TRIPS_SPLIT_AT_GAPS = f"""
    WITH {GAPS_CTE}
    SELECT activity_id, trip_no, user_id, min(id) AS first_point_id,
           arg_min(date_time, id) AS start_date_time, arg_max(date_time, id) AS end_date_time,
           count(*) AS n_points
    FROM (SELECT *, (1 + count(*) FILTER (gap_seconds > 300) {TRACK_WINDOW})::INT AS trip_no FROM gaps)
    GROUP BY ALL
"""
