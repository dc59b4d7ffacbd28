"""DuckDB SQL reference queries for `merge`."""

from trailmill.ingest.building_sql import LOAD_CTES
from trailmill.ingest.parsing_sql import LABEL_CTES

MERGE_REPORT = f"""
    WITH {LOAD_CTES},
    delivered AS (
        SELECT * FROM new_trips
        QUALIFY file_name = min(file_name) OVER (PARTITION BY user_id, start_date_time, end_date_time)
    ),
    known AS (
        SELECT activities.*, count(altitude) AS n_points, coalesce(sum(altitude), 0)::BIGINT AS altitude_sum
        FROM activities LEFT JOIN trackpoints ON activities.id = activity_id GROUP BY ALL
    )
    SELECT user_id, start_date_time, end_date_time, k.id AS stored_id,
           if(k.id IS NULL, d.transportation_mode, k.transportation_mode) AS transportation_mode,
           CASE WHEN k.id IS NULL THEN 'inserted' WHEN d.id IS NULL THEN 'kept' ELSE 'replaced' END AS action,
           coalesce(d.n_points, k.n_points) AS n_points,
           coalesce(d.altitude_sum, k.altitude_sum) AS altitude_sum
    FROM known k FULL JOIN delivered d USING (user_id, start_date_time, end_date_time)
"""

MODE_CHANGES = f"""
    WITH {LABEL_CTES}
    SELECT id AS activity_id, user_id, a.transportation_mode AS old_mode,
           coalesce(l.transportation_mode, a.transportation_mode) AS transportation_mode,
           CASE WHEN l.transportation_mode IS NOT NULL AND a.transportation_mode IS NULL THEN 'filled'
                WHEN l.transportation_mode != a.transportation_mode THEN 'changed' ELSE 'kept' END AS action
    FROM activities a LEFT JOIN first_labels l USING (user_id, start_date_time, end_date_time)
"""
