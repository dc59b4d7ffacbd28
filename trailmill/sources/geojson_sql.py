"""DuckDB reference query for the expected result of reading exported GeoJSON features back."""

from trailmill.operators.tracks_sql import SEGMENTS_CTE

FEATURE_DESCRIPTIONS = f"""
    WITH {SEGMENTS_CTE}
    SELECT activity_id, user_id, transportation_mode,
           if(count(*) = 1, 'Point', 'LineString') AS geometry_type, count(*) AS n_points,
           arg_min(lon, id) AS first_lon, arg_min(lat, id) AS first_lat, coalesce(sum(km), 0) AS km
    FROM located LEFT JOIN (SELECT id, km FROM segments) USING (id) GROUP BY ALL
"""
