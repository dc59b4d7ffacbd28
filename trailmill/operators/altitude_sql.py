"""DuckDB SQL reference queries for `altitude`."""

from trailmill.operators.tracks_sql import TRACK_WINDOW, POINTS_CTE

ALTITUDE_DELTAS = f"""
    WITH {POINTS_CTE}
    SELECT user_id, activity_id, id AS point_id,
           altitude::BIGINT - lag(altitude) OVER everything AS step_feet,
           activity_id != lag(activity_id) OVER everything AS crosses_activity
    FROM owned WHERE altitude != -777
    WINDOW everything AS (ORDER BY activity_id, id)
    QUALIFY step_feet IS NOT NULL
"""


def _altitude_gain_ranking_sql(predicate: str) -> str:
    return f"""
        SELECT (row_number() OVER (ORDER BY feet DESC, user_id))::INT AS user_rank,
               user_id, (feet * 0.3048)::DOUBLE AS meters_gained
        FROM (SELECT user_id, sum(step_feet) AS feet FROM ({ALTITUDE_DELTAS}) WHERE {predicate} GROUP BY ALL)
        QUALIFY user_rank <= 15
    """


GAIN_ACROSS_ACTIVITIES = _altitude_gain_ranking_sql("step_feet > 0")

GAIN_WITHIN_ACTIVITIES = _altitude_gain_ranking_sql(
    "step_feet > 0 AND NOT crosses_activity"
)

FILLED_ALTITUDES = f"""
    WITH numbered AS (SELECT id, activity_id, altitude, row_number() {TRACK_WINDOW} AS n FROM trackpoints),
    known AS (SELECT * FROM numbered WHERE altitude != -777)
    SELECT p.id AS point_id, p.activity_id,
           coalesce(
               round((a.altitude * (b.n - p.n) + b.altitude * (p.n - a.n)) / (b.n - a.n)),
               a.altitude,
               b.altitude
           )::INT AS altitude_feet,
           ['none', 'nearest', 'between'][1 + (a.n IS NOT NULL)::INT + (b.n IS NOT NULL)::INT] AS method
    FROM numbered p
    ASOF LEFT JOIN known a ON a.activity_id = p.activity_id AND p.n > a.n
    ASOF LEFT JOIN known b ON b.activity_id = p.activity_id AND p.n < b.n
    WHERE p.altitude = -777
"""
