"""DuckDB SQL equivalents of the `maps` operators."""

from trailmill.operators.tracks_sql import (
    NORMALIZED_MODE,
    CELL_EXPRS,
    ENDPOINTS_CTE,
    POINTS_CTE,
    SEGMENTS_CTE,
)

DENSITY_GRID = f"""
    WITH {POINTS_CTE}
    SELECT (1000 // coarseness)::INT AS cells_per_degree,
           floor(floor(lat * 1000) / coarseness)::INT AS cell_y,
           floor(floor(lon * 1000) / coarseness)::INT AS cell_x,
           count(*) AS n_points, count(DISTINCT activity_id) AS n_activities,
           count(DISTINCT user_id) AS n_users
    FROM (SELECT *, unnest([1, 10, 100, 1000]) AS coarseness FROM located) GROUP BY ALL
"""

ORIGIN_DESTINATION_FLOWS = f"""
    WITH {ENDPOINTS_CTE}
    SELECT floor(a.lat * 100)::INT AS origin_y, floor(a.lon * 100)::INT AS origin_x,
           floor(b.lat * 100)::INT AS dest_y, floor(b.lon * 100)::INT AS dest_x,
           count(*) AS n_trips, count(DISTINCT a.user_id) AS n_users,
           median(epoch(b.date_time - a.date_time)) AS median_seconds
    FROM departures a JOIN arrivals b ON a.activity_id = b.activity_id AND a.id != b.id
    GROUP BY ALL
"""

CELL_SPEED_PROFILE = f"""
    WITH {SEGMENTS_CTE}
    SELECT {CELL_EXPRS}, hour(date_time)::INT AS hour_of_day, count(*) AS n_segments,
           count(DISTINCT user_id) AS n_users, median(km * 3600 / gap_seconds) AS median_kmh
    FROM segments WHERE {NORMALIZED_MODE} IN ('bus', 'car', 'taxi') AND gap_seconds BETWEEN 1 AND 300
    GROUP BY ALL
"""

BUSIEST_CELLS = f"""
    SELECT {CELL_EXPRS}, count(*) AS approx_points
    FROM trackpoints WHERE abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY cell_y, cell_x QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
"""

EXACT_CELL_VISITORS = f"""
    WITH {POINTS_CTE}
    SELECT cell_y, cell_x, month, count(*) AS n_points, count(DISTINCT user_id) AS n_users
    FROM (SELECT user_id, {CELL_EXPRS}, date_trunc('month', date_time)::DATE AS month FROM located)
    GROUP BY cell_y, cell_x, ROLLUP (month)
"""
