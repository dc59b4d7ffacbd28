"""DuckDB SQL reference query for `comparing`. Compares points directly instead of using checksums."""

from trailmill.ingest.building_sql import LOAD_CTES

_PATH_AGG = "list((lat, lon, altitude, date_days, date_time) ORDER BY p.id) AS path"

FILES_AGAINST_STORED_TRIPS = f"""
    WITH {LOAD_CTES},
    sent AS (SELECT activity_id AS id, {_PATH_AGG} FROM new_points p GROUP BY activity_id),
    kept AS (SELECT activity_id AS id, {_PATH_AGG} FROM trackpoints p GROUP BY activity_id)
    SELECT user_id, file_name, max(len(d.path)) AS n_points, count(s.id) AS n_activities,
           count(*) FILTER (s.path = d.path) AS n_identical,
           coalesce(min(s.id) FILTER (s.path = d.path), min(s.id)) AS activity_id,
           CASE WHEN n_identical > 0 THEN 'stored' WHEN n_activities = 0 THEN 'new' ELSE 'differs' END AS verdict
    FROM (FROM new_activities JOIN sent USING (id)) d
    LEFT JOIN (FROM activities LEFT JOIN kept USING (id)) s USING (user_id, start_date_time, end_date_time)
    GROUP BY user_id, file_name
"""
