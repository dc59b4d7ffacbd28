"""DuckDB SQL reference query for `clusters`."""

from trailmill.operators.tracks_sql import ENDPOINTS_CTE, METERS_A_TO_B

PLACE_CLUSTERS = f"""
    WITH RECURSIVE {ENDPOINTS_CTE},
    neighbours AS MATERIALIZED (
        SELECT a.activity_id, b.activity_id AS other FROM arrivals a JOIN arrivals b ON {METERS_A_TO_B} <= 50
    ),
    core AS MATERIALIZED (SELECT activity_id FROM neighbours GROUP BY ALL HAVING count(*) >= 5),
    reachable AS (
        SELECT activity_id, activity_id AS origin FROM core
        UNION
        SELECT other, origin FROM reachable JOIN core USING (activity_id) JOIN neighbours USING (activity_id)
    )
    SELECT activity_id,
           CASE WHEN activity_id IN (FROM core) THEN 'core'
                WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS kind,
           min(origin) AS cluster_id
    FROM arrivals LEFT JOIN reachable USING (activity_id) GROUP BY activity_id
"""
