"""DuckDB reference queries for the `duplicates` operators."""

from trailmill.operators.tracks_sql import NORMALIZED_MODE

_TRIP_KEYS = f"user_id, {NORMALIZED_MODE}, start_date_time, end_date_time"

DUPLICATE_ACTIVITIES = f"""
    SELECT user_id, min(transportation_mode) AS transportation_mode, start_date_time, end_date_time,
           count(*) AS n_copies
    FROM activities GROUP BY {_TRIP_KEYS} HAVING n_copies > 1
"""

DEDUPLICATION_REPORT = f"""
    SELECT min(id) AS activity_id, user_id, arg_min(n, id) AS n_points, count(*) - 1 AS removed_activities,
           (sum(n) - arg_min(n, id))::BIGINT AS removed_points
    FROM (
        SELECT *, (SELECT count(*) FROM trackpoints WHERE activity_id = activities.id) AS n FROM activities
    )
    GROUP BY {_TRIP_KEYS}
"""

OVERLAPPING_ACTIVITIES = """
    WITH spans AS (SELECT * FROM activities WHERE end_date_time > start_date_time)
    SELECT a.id AS activity_id, a.user_id, count(*) AS n_overlaps
    FROM spans a JOIN spans b ON a.user_id = b.user_id AND a.id != b.id
    WHERE a.start_date_time < b.end_date_time AND b.start_date_time < a.end_date_time
    GROUP BY ALL
"""
