"""DuckDB SQL equivalents of the `places` operators."""

from trailmill.operators.tracks_sql import CELL_EXPRS, ENDPOINTS_CTE

HOME_AND_WORK_CELLS = f"""
    WITH {ENDPOINTS_CTE},
    counts AS (
        SELECT user_id,
               CASE WHEN hour(date_time) NOT BETWEEN 6 AND 16 THEN 'home'
                    WHEN hour(date_time) BETWEEN 6 AND 11 AND isodow(date_time) <= 5 THEN 'work' END AS role,
               {CELL_EXPRS}, count(*) AS n_arrivals
        FROM arrivals GROUP BY ALL
    )
    SELECT *, n_arrivals / sum(n_arrivals) OVER (PARTITION BY user_id, role) AS share
    FROM counts WHERE role IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, role ORDER BY n_arrivals DESC, cell_y, cell_x) = 1
"""

INTERESTING_PLACES = f"""
    WITH RECURSIVE {ENDPOINTS_CTE},
    scored_visits AS (
        SELECT DISTINCT 1 AS step, user_id, {CELL_EXPRS}, 1::DOUBLE AS experience FROM arrivals
        UNION ALL
        SELECT step + 1, user_id, cell_y, cell_x, sum(score) OVER (PARTITION BY user_id)
        FROM (
            SELECT *, sum(experience) OVER (PARTITION BY cell_y, cell_x) / sum(experience) OVER () AS score
            FROM scored_visits WHERE step < 10
        )
    )
    SELECT cell_y, cell_x, count(*) AS n_visitors, sum(experience) / sum(sum(experience)) OVER () AS score
    FROM scored_visits WHERE step = 10 GROUP BY cell_y, cell_x
"""
