"""DuckDB SQL reference queries for `proximity`."""

from trailmill.operators.tracks_sql import METERS_A_TO_B, POINTS_CTE

PAIRS_CTE = f"""
    {POINTS_CTE},
    pairs AS MATERIALIZED (
        SELECT a.user_id AS user_a, a.id AS point_a, a.activity_id AS activity_a,
               b.user_id AS user_b, b.id AS point_b, b.activity_id AS activity_b,
               least(a.date_time, b.date_time) AS earlier, greatest(a.date_time, b.date_time) AS later,
               {METERS_A_TO_B} AS meters
        FROM located a JOIN located b
          ON b.date_time BETWEEN a.date_time - INTERVAL 30 SECOND AND a.date_time + INTERVAL 30 SECOND
        WHERE a.user_id != b.user_id AND meters <= 50
    ),
    links AS MATERIALIZED (SELECT DISTINCT user_a AS user_id, user_b AS contact FROM pairs)
"""

CLOSE_POINT_PAIRS = f"""
    WITH {PAIRS_CTE}
    SELECT user_a, point_a, user_b, point_b, date_diff('second', earlier, later) AS seconds_apart,
           meters AS meters_apart
    FROM pairs WHERE user_a < user_b
"""

CLOSE_USER_COUNT = (
    f"WITH {PAIRS_CTE} SELECT count(DISTINCT user_a) AS n_users FROM pairs"
)
