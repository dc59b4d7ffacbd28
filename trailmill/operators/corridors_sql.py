"""DuckDB SQL reference query for `corridors`."""

from trailmill.operators.tracks_sql import TRACK_WINDOW, POINTS_CTE

FREQUENT_CORRIDORS = f"""
    WITH RECURSIVE {POINTS_CTE},
    entered AS (
        SELECT *, floor(lat * 100)::INT || ',' || floor(lon * 100)::INT AS cell FROM located
        QUALIFY cell IS DISTINCT FROM lag(cell) {TRACK_WINDOW}
    ),
    paths AS (SELECT activity_id, user_id, cell, row_number() {TRACK_WINDOW} AS n FROM entered),
    parts AS (
        SELECT activity_id, user_id, n, [cell] AS cells FROM paths
        UNION ALL
        SELECT paths.activity_id, paths.user_id, paths.n, list_append(cells, cell)
        FROM parts JOIN paths ON paths.activity_id = parts.activity_id AND paths.n = parts.n + 1
        WHERE NOT list_contains(cells, cell)
    ),
    frequent AS (
        SELECT cells, count(DISTINCT activity_id) AS n_activities, count(DISTINCT user_id) AS n_users
        FROM parts WHERE len(cells) >= 3 GROUP BY ALL HAVING n_users >= 3
    )
    SELECT array_to_string(cells, ';') AS cells, len(cells)::INT AS n_cells, n_activities, n_users
    FROM frequent ANTI JOIN (SELECT unnest([cells[2:], cells[:-2]]) AS cells FROM frequent) USING (cells)
"""
