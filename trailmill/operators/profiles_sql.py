"""DuckDB SQL reference queries for `profiles`."""

from trailmill.operators.altitude_sql import ALTITUDE_DELTAS
from trailmill.operators.gaps_sql import POINT_TIME_GAPS
from trailmill.operators.tracks_sql import SEGMENTS_CTE, meters

ACTIVITY_SUMMARY = f"""
    WITH {SEGMENTS_CTE}, steps AS ({ALTITUDE_DELTAS}), pauses AS ({POINT_TIME_GAPS})
    SELECT id AS activity_id, user_id, transportation_mode,
           date_diff('second', start_date_time, end_date_time) AS duration_seconds,
           (SELECT count(*) FROM trackpoints p WHERE p.activity_id = a.id) AS n_points,
           (SELECT coalesce(sum(km), 0) FROM segments s WHERE s.activity_id = a.id) AS km,
           (SELECT (coalesce(sum(step_feet), 0) * 0.3048)::DOUBLE FROM steps s
            WHERE s.activity_id = a.id AND step_feet > 0 AND NOT crosses_activity) AS meters_gained,
           (SELECT max(gap_seconds) FROM pauses p WHERE p.activity_id = a.id) AS max_gap_seconds
    FROM activities a
"""

USER_PROFILE = f"""
    WITH {SEGMENTS_CTE},
    days AS (SELECT DISTINCT user_id, date_time::DATE AS day FROM located),
    streaks AS (
        SELECT user_id, count(*) AS n_days
        FROM (SELECT *, day - (rank() OVER (PARTITION BY user_id ORDER BY day))::INT AS streak FROM days)
        GROUP BY user_id, streak
    ),
    centres AS (
        SELECT user_id,
               sum(cos(radians(lat)) * cos(radians(lon))) AS x,
               sum(cos(radians(lat)) * sin(radians(lon))) AS y,
               sum(sin(radians(lat))) AS z
        FROM located GROUP BY ALL HAVING sqrt(x * x + y * y + z * z) > 1e-13 * count(*)
    ),
    radii AS (
        SELECT user_id,
               sqrt(avg(pow(
                   {meters("degrees(atan2(z, sqrt(x * x + y * y)))", "degrees(atan2(y, x))", "lat", "lon")}, 2
               ))) / 1000 AS radius
        FROM located JOIN centres USING (user_id) GROUP BY ALL
    )
    SELECT id AS user_id,
           (SELECT count(*) FROM activities t WHERE t.user_id = u.id) AS n_activities,
           (SELECT count(*) FROM located t WHERE t.user_id = u.id) AS n_points,
           (SELECT count(*) FROM days t WHERE t.user_id = u.id) AS active_days,
           (SELECT coalesce(max(n_days), 0) FROM streaks t WHERE t.user_id = u.id) AS longest_streak,
           (SELECT coalesce(sum(km), 0) FROM segments t WHERE t.user_id = u.id) AS km,
           (SELECT if(radius < 0.001, 0, radius) FROM radii t WHERE t.user_id = u.id) AS gyration_km
    FROM users u
"""

MODE_SHARE_ROLLUP = f"""
    WITH {SEGMENTS_CTE},
    trips AS (
        SELECT user_id, date_trunc('month', start_date_time)::DATE AS month,
               lower(transportation_mode) AS mode,
               (SELECT coalesce(sum(km), 0) FROM segments s WHERE s.activity_id = a.id) AS km,
               count(*) OVER (PARTITION BY date_trunc('month', start_date_time)) AS in_month,
               count(*) OVER () AS in_all
        FROM activities a
    ),
    levels AS (
        SELECT 'month_mode' AS level, month, mode, user_id, km, in_month AS peers FROM trips
        UNION ALL SELECT 'month', month, NULL, user_id, km, in_month FROM trips
        UNION ALL SELECT 'mode', NULL, mode, user_id, km, in_all FROM trips
        UNION ALL SELECT 'all', NULL, NULL, user_id, km, in_all FROM trips
    )
    SELECT level, month, mode AS transportation_mode, count(*) AS n_activities,
           count(DISTINCT user_id) AS n_users, sum(km) AS km, count(*) / any_value(peers) AS share
    FROM levels GROUP BY ALL
"""
