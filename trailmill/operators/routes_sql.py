"""DuckDB SQL reference queries for `routes`."""

from trailmill.operators.tracks_sql import ENDPOINTS_CTE, METERS_A_TO_B

SIMILAR_ROUTES = f"""
    WITH {ENDPOINTS_CTE},
    trips AS (SELECT activity_id FROM located GROUP BY ALL HAVING count(*) >= 2),
    candidates AS MATERIALIZED (
        SELECT a.activity_id AS one, b.activity_id AS other
        FROM departures a JOIN departures b ON a.activity_id != b.activity_id AND {METERS_A_TO_B} <= 200
        WHERE one IN (FROM trips) AND other IN (FROM trips)
        INTERSECT
        SELECT a.activity_id, b.activity_id FROM arrivals a JOIN arrivals b ON {METERS_A_TO_B} <= 200
    ),
    nearest AS (
        SELECT one, other, a.id, a.user_id = b.user_id AS same_user, min({METERS_A_TO_B}) AS meters
        FROM candidates JOIN located a ON a.activity_id = one JOIN located b ON b.activity_id = other
        GROUP BY ALL
    )
    SELECT least(one, other) AS activity_a, greatest(one, other) AS activity_b, same_user,
           max(meters) AS hausdorff_meters
    FROM nearest GROUP BY ALL HAVING hausdorff_meters <= 200
"""
