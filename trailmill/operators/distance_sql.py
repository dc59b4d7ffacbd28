"""DuckDB reference queries for the `distance` operators."""

from trailmill.operators.tracks_sql import SEGMENTS_CTE

SEGMENT_DISTANCES = f"""
    WITH {SEGMENTS_CTE}
    SELECT user_id, activity_id, id AS point_id, transportation_mode, day, km, gap_seconds,
           CASE WHEN gap_seconds > 0 THEN km * 3600 / gap_seconds END AS kmh
    FROM segments
"""

DAILY_DISTANCE = f"""
    WITH {SEGMENTS_CTE},
    changes AS (
        SELECT *, day IS DISTINCT FROM lag(day) OVER (PARTITION BY user_id ORDER BY activity_id, id) AS is_new
        FROM segments WHERE transportation_mode IS NOT NULL
    ),
    runs AS (
        SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_id ORDER BY activity_id, id) AS run
        FROM changes
    )
    SELECT *, run = max(run) OVER (PARTITION BY user_id) AS last_run
    FROM (SELECT user_id, run, day, transportation_mode, sum(km) AS km FROM runs GROUP BY ALL)
"""

LONGEST_FINISHED_RUN = f"""
    SELECT transportation_mode, user_id AS top_user, km AS distance
    FROM ({DAILY_DISTANCE}) WHERE NOT last_run
    QUALIFY row_number() OVER (PARTITION BY transportation_mode ORDER BY round(km, 6) DESC, user_id) = 1
"""

LONGEST_CALENDAR_DAY = f"""
    WITH {SEGMENTS_CTE}
    SELECT transportation_mode, user_id AS top_user, day, km AS distance
    FROM (SELECT transportation_mode, user_id, day, sum(km) AS km FROM segments GROUP BY ALL)
    WHERE transportation_mode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transportation_mode ORDER BY round(km, 6) DESC, user_id, day) = 1
"""
