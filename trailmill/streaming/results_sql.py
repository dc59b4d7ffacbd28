"""DuckDB reference queries for the expected results of the streaming jobs once all input is processed."""

from trailmill.operators.gaps_sql import GAPS_CTE
from trailmill.operators.tracks_sql import CELL_EXPRS, METERS_A_TO_B

_FEED_CTES = """
    judged AS (
        SELECT *, epoch(received_at - date_time) AS delay,
               (user_id IS NOT NULL AND date_time IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180) IS TRUE
                   AS is_usable
        FROM fix_feed
    ),
    usable AS (SELECT * FROM judged WHERE is_usable),
    on_time AS (
        SELECT DISTINCT device_id, user_id, date_time, lat, lon FROM usable WHERE delay BETWEEN 0 AND 600
    )
"""

CLEAN_FIXES = f"""
    WITH {_FEED_CTES}
    SELECT *, user_id IN (SELECT id FROM users) AS known_user
    FROM (
        SELECT device_id, user_id, date_time, lat, lon, coalesce(altitude, -777) AS altitude,
               min(received_at) AS received_at
        FROM usable GROUP BY ALL
    )
"""

LATEST_POSITIONS = f"""
    WITH {_FEED_CTES}
    SELECT DISTINCT ON (device_id) device_id, user_id, date_time, lat, lon
    FROM usable WHERE delay >= 0 ORDER BY device_id, date_time DESC, lat DESC, lon DESC, user_id DESC
"""

TRIP_SESSIONS = f"""
    WITH {_FEED_CTES},
    paused AS (
        SELECT *, date_time - lag(date_time) OVER (PARTITION BY device_id, user_id ORDER BY date_time) AS gap
        FROM on_time
    ),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 300 SECOND)
                      OVER (PARTITION BY device_id, user_id ORDER BY date_time) AS trip
        FROM paused
    )
    SELECT device_id, user_id, min(date_time) AS start_date_time, max(date_time) AS end_date_time,
           count(*) AS n_fixes
    FROM numbered GROUP BY device_id, user_id, trip
"""

INVALID_ACTIVITIES = f"""
    WITH {GAPS_CTE}
    SELECT activity_id, user_id, count(*) AS n_gaps, max(gap_seconds) AS max_gap_seconds,
           min(id) AS first_point_id
    FROM gaps WHERE gap_seconds > 300 GROUP BY ALL
"""

DAILY_CONTACTS = f"""
    WITH {_FEED_CTES},
    pairs AS (
        SELECT a.user_id AS user_a, b.user_id AS user_b, greatest(a.date_time, b.date_time) AS later,
               {METERS_A_TO_B} AS meters
        FROM on_time a JOIN on_time b
          ON b.date_time BETWEEN a.date_time - INTERVAL 30 SECOND AND a.date_time + INTERVAL 30 SECOND
    )
    SELECT user_a, user_b, later::DATE AS day, min(later) AS first_at, max(later) AS last_at,
           min(meters) AS min_meters
    FROM pairs WHERE user_a < user_b AND meters <= 50 GROUP BY ALL
"""

CELL_OCCUPANCY = f"""
    WITH {_FEED_CTES}
    SELECT time_bucket(INTERVAL 5 MINUTE, date_time) - to_minutes(back) AS window_start, {CELL_EXPRS},
           count(*) AS n_points, count(DISTINCT user_id) AS n_users
    FROM (SELECT *, unnest([0, 5]) AS back FROM on_time) GROUP BY ALL
"""

DAILY_DISTANCE = f"""
    WITH {_FEED_CTES},
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY user_id, device_id ORDER BY date_time) AS n
        FROM (SELECT DISTINCT ON (user_id, device_id, date_time) * FROM usable ORDER BY lat, lon)
    )
    SELECT b.user_id, b.date_time::DATE AS day, count(*) AS n_segments, sum({METERS_A_TO_B}) / 1000 AS km
    FROM numbered a JOIN numbered b ON a.user_id = b.user_id AND a.device_id = b.device_id AND b.n = a.n + 1
    WHERE b.date_time - a.date_time <= INTERVAL 300 SECOND GROUP BY ALL
"""

FEED_HEALTH = f"""
    WITH {_FEED_CTES}
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_rows,
           count(DISTINCT device_id) AS n_devices,
           count(*) FILTER (NOT is_usable) AS n_unusable,
           count(*) FILTER (is_usable AND delay < 0) AS n_ahead,
           count(*) FILTER (is_usable AND delay BETWEEN 0 AND 600) AS n_on_time,
           count(*) FILTER (is_usable AND delay > 600) AS n_late
    FROM judged GROUP BY ALL
"""
