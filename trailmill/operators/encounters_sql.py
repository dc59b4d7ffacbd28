"""DuckDB reference queries for the `encounters` operators."""

from trailmill.operators.proximity_sql import PAIRS_CTE

ENCOUNTER_EPISODES = f"""
    WITH {PAIRS_CTE},
    paused AS (
        SELECT *, later - lag(later) OVER (PARTITION BY user_a, user_b ORDER BY later) AS pause
        FROM pairs WHERE user_a < user_b
    ),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 300 SECOND)
                      OVER (PARTITION BY user_a, user_b ORDER BY later) AS episode
        FROM paused
    )
    SELECT user_a, user_b, min(later) AS started_at, max(later) AS ended_at, count(*) AS n_pairs,
           min(meters) AS min_meters
    FROM numbered GROUP BY user_a, user_b, episode
"""

TRAVEL_COMPANIONS = f"""
    WITH {PAIRS_CTE},
    sizes AS (SELECT activity_id AS activity_a, count(*) AS n FROM located GROUP BY ALL HAVING n >= 2),
    shares AS (
        SELECT activity_a, activity_b, user_a, user_b, count(DISTINCT point_a) / any_value(n) AS share
        FROM pairs JOIN sizes USING (activity_a) GROUP BY ALL HAVING share >= 0.5
    )
    SELECT a.activity_a, a.activity_b, a.user_a, a.user_b, a.share AS share_a, b.share AS share_b
    FROM shares a JOIN shares b ON a.activity_a = b.activity_b AND a.activity_b = b.activity_a
    WHERE a.activity_a < a.activity_b
"""
