"""DuckDB SQL reference query for the exact result that `areas` approximates."""

from trailmill.operators.tracks_sql import CELL_EXPRS, POINTS_CTE

EXACT_SIMILAR_USERS = f"""
    WITH {POINTS_CTE},
    cells AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS n
        FROM (SELECT DISTINCT user_id, {CELL_EXPRS} FROM located)
    )
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) / (any_value(a.n + b.n) - count(*)) AS jaccard
    FROM cells a JOIN cells b USING (cell_y, cell_x)
    WHERE a.user_id < b.user_id GROUP BY ALL HAVING jaccard >= 0.5
"""
